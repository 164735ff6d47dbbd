"""Cluster keywords into topics by their words and the pages their searchers view.

Words alone cannot tell that "kettle" is related to "toaster", or that "buy tent" is unrelated to
"buy sofa". Each keyword is therefore first embedded using its words and all the pages, products and
categories that its searchers view. Each word is then embedded as the mean of the keywords
containing it, and these word embeddings smooth the vectors of keywords with few views.
"""

from __future__ import annotations

from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    lit,
    map_from_arrays,
    map_from_entries,
    pmod,
    row_number,
    sequence,
    signum,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from touchledger.functions import commerce
from touchledger.functions.commerce import round_to_cents
from touchledger.functions.text import strip_or_empty, words
from touchledger.models.segments import with_cluster
from touchledger.operators.attribution import TIME_ORDER, VISITOR_KEY, sale_totals
from touchledger.operators.hits import is_touch, parse_hits
from touchledger.plans.joins import materialize_lookup
from touchledger.plans.scratch import materialize
from touchledger.plans.timeline import Timeline, latest
from touchledger.rules import DEFAULT_RULES, Rules

# Weight of each token kind, reflecting how informative it is about a keyword's topic.
_KIND_WEIGHTS = {"category": 1.0, "page": 0.6, "product": 0.3, "word": 0.1}
_DIMENSIONS = 128
_WORDS_PER_LABEL = 3


def _count_views_by_keyword(hits: DataFrame, rules: Rules) -> DataFrame:
    """Aggregate hits by the visitor's latest search keyword, page and product list."""
    views = parse_hits(hits, rules).select(
        "ip",
        *TIME_ORDER,
        "keyword",
        "revenue",
        strip_or_empty("pagename").alias("page"),
        "product_list",
    )
    return (
        Timeline.of(views, VISITOR_KEY, TIME_ORDER)
        .scan(searched=latest(col("keyword")))
        .rows.where(col("searched").isNotNull())
        .groupBy(col("searched").alias("keyword"), "page", "product_list")
        .agg(
            F.count("*").alias("views"),
            count_if(is_touch()).alias("touches"),
            *sale_totals(),
        )
    )


def _count_token_views(views: DataFrame, rules: Rules) -> DataFrame:
    """Sum ``views`` by ``keyword``, token ``kind`` and ``token``."""

    def extract_item_field(field: str) -> Column:
        items = commerce.items("product_list")
        revenue_index = rules.revenue_index
        return transform(
            items, lambda item: commerce.item_columns(item, revenue_index)[field]
        )

    token_arrays = {
        "category": extract_item_field("category"),
        "page": array("page"),
        "product": extract_item_field("product"),
        "word": words("keyword"),
    }
    tokens_by_kind = map_from_arrays(
        lit(list(token_arrays)), array(*token_arrays.values())
    )
    return (
        views.select(
            "keyword", "views", explode(tokens_by_kind).alias("kind", "tokens")
        )
        .select(
            "keyword", "views", "kind", explode(array_distinct("tokens")).alias("token")
        )
        .where((col("token") != "") | (col("kind") == "word"))
        .groupBy("keyword", "kind", "token")
        .agg(F.sum("views").alias("views"))
    )


def _with_unit_vector(df: DataFrame, vector: Column) -> DataFrame:
    normalizer = Normalizer(inputCol="unscaled", outputCol="point")
    return normalizer.transform(df.withColumn("unscaled", vector)).drop("unscaled")


def _vectorize_tokens(tokens: DataFrame) -> DataFrame:
    """Build a fixed-size unit vector for each keyword by feature hashing its tokens.

    Tokens shared by many keywords, such as the home page, are downweighted.
    """
    token_hash = xxhash64("kind", "token")
    kind_weights = map_from_arrays(
        lit(list(_KIND_WEIGHTS)), lit([*_KIND_WEIGHTS.values()])
    )
    rarity = 1 - col("count") / (tokens.select("keyword").distinct().count() + 1)
    weight = kind_weights[col("kind")] * rarity**2 * signum(token_hash)
    sparse_vectors = materialize(
        tokens.join(
            materialize_lookup(tokens.groupBy("kind", "token").count()),
            ["kind", "token"],
        )
        .groupBy("keyword", pmod(token_hash, _DIMENSIONS).cast("int").alias("axis"))
        .agg(F.sum(col("views") * weight).alias("value"))
        .groupBy("keyword")
        .agg(map_from_entries(collect_list(struct("axis", "value"))).alias("values"))
    )
    indices = sequence(lit(0), lit(_DIMENSIONS - 1))
    dense_array = transform(indices, lambda i: coalesce(col("values")[i], lit(0.0)))
    return _with_unit_vector(sparse_vectors, array_to_vector(dense_array)).select(
        "keyword", "point"
    )


def _embed_keywords(tokens: DataFrame) -> DataFrame:
    """Embed each keyword as a unit vector combining its token vector and its word embeddings."""
    vector = col("point")
    keyword_vectors = _vectorize_tokens(tokens)
    keyword_words = keyword_vectors.withColumn(
        "word", explode(array_distinct(words("keyword")))
    )
    # A word that occurs in every topic has a mean vector with a small norm, so its weight is low.
    squared_norm = aggregate(
        vector_to_array(vector), lit(0.0), lambda acc, x: acc + x * x
    )
    word_embeddings = materialize(
        keyword_words.groupBy("word")
        .agg(Summarizer.mean(vector).alias("point"))
        .withColumn("weight", squared_norm**2)
    )
    weighted_sums = (
        keyword_words.drop("point")
        .join(materialize_lookup(word_embeddings), "word")
        .select("keyword", "point", "weight")
        .union(keyword_vectors.withColumn("weight", lit(1.0)))
        .groupBy("keyword")
        .agg(Summarizer.sum(vector, col("weight")).alias("sum"))
    )
    return _with_unit_vector(weighted_sums, col("sum")).drop("sum")


def assign_topics(
    hits: DataFrame, rules: Rules = DEFAULT_RULES, topics: int = 16
) -> DataFrame:
    """Return each keyword's ``topic`` with its touches, sales and exact revenue across engines."""
    views = materialize(_count_views_by_keyword(hits, rules))
    keyword_totals = views.groupBy("keyword").agg(
        *(F.sum(name).alias(name) for name in ("touches", "sales", "revenue"))
    )
    embeddings = materialize(
        _embed_keywords(materialize(_count_token_views(views, rules)))
    )
    clustered = with_cluster(embeddings, col("point"), topics, "topic")
    return clustered.select("keyword", "topic").join(keyword_totals, "keyword")


def _label_topics(keywords: DataFrame) -> DataFrame:
    """Label each topic with words that are frequent within it and rare in other topics."""
    count = col("count")
    distinctiveness = count * F.pow(
        count / F.sum(count).over(Window.partitionBy("word")), 2
    )
    rank = row_number().over(
        Window.partitionBy("topic").orderBy(desc("distinction"), "word")
    )
    ranked_words = sort_array(collect_list(struct("place", "word")))["word"]
    return (
        keywords.select(
            "topic", explode(array_distinct(words("keyword"))).alias("word")
        )
        .groupBy("topic", "word")
        .count()
        .withColumn("distinction", distinctiveness)
        .withColumn("place", rank)
        .where(col("place") <= _WORDS_PER_LABEL)
        .groupBy("topic")
        .agg(array_join(ranked_words, ", ").alias("label"))
    )


def keyword_topics(
    hits: DataFrame, rules: Rules = DEFAULT_RULES, topics: int = 16
) -> DataFrame:
    """Return each topic's label, most searched keyword, traffic and credited revenue."""
    keywords = materialize(assign_topics(hits, rules, topics))
    totals = keywords.groupBy("topic").agg(
        F.min(struct(-col("touches"), "keyword"))["keyword"].alias("top_keyword"),
        F.count("*").alias("keywords"),
        F.sum("touches").alias("touches"),
        F.sum("sales").alias("sales"),
        round_to_cents(F.sum("revenue")).alias("revenue"),
    )
    return _label_topics(keywords).join(totals, "topic")
