"""Predict product categories for new keywords from the products on past search landings."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
)

from touchledger.functions.text import SPACE_PATTERN, words
from touchledger.models.holdout import received_before_holdout
from touchledger.operators.hits import search_touches, with_line_items
from touchledger.plans.scratch import materialize
from touchledger.rules import DEFAULT_RULES, Rules


def label_keywords(touches: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Label each keyword with the most frequent product category across its touches."""
    return (
        with_line_items(touches.select("keyword", "product_list"), rules)
        .where((col("category") != "") & (col("product") != ""))
        .groupBy("keyword", "category")
        .count()
        .groupBy("keyword")
        .agg(F.min(struct(-col("count"), "category"))["category"].alias("label"))
    )


def _with_tokens(keywords: DataFrame) -> DataFrame:
    """Add ``tokens``: the keyword's words and character 4-grams, which tolerate most typos."""
    padded = concat(
        lit(" "), regexp_replace("keyword", f"{SPACE_PATTERN}+", " "), lit(" ")
    )
    char_ngrams = regexp_extract_all(padded, lit("(?s)(?=(.{4}))."), 1)
    return keywords.withColumn("tokens", array_union(words("keyword"), char_ngrams))


def train_category_classifier(labelled: DataFrame) -> PipelineModel | None:
    """Fit a naive Bayes classifier from ``keyword`` to ``label``. Return None for empty input."""
    examples = materialize(_with_tokens(labelled))
    if examples.isEmpty():
        return None
    stages = [
        StringIndexer(inputCol="label", outputCol="label_no"),
        HashingTF(
            inputCol="tokens", outputCol="features", numFeatures=1 << 15, binary=True
        ),
        NaiveBayes(labelCol="label_no", smoothing=0.1),
    ]
    fitted_stages = Pipeline(stages=stages).fit(examples).stages
    label_converter = IndexToString(
        inputCol="prediction", outputCol="category", labels=fitted_stages[0].labels
    )
    return PipelineModel([*fitted_stages[1:], label_converter])


def classify_keywords(model: PipelineModel | None, keywords: DataFrame) -> DataFrame:
    """Add the predicted ``category`` for each ``keyword``."""
    if model is None:
        return keywords.withColumn("category", lit(None).cast("string"))
    return model.transform(_with_tokens(keywords)).select(*keywords.columns, "category")


def keyword_category_model(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Classify keywords first seen in the last two weeks, including the actual label if known."""
    is_training = col("is_training")
    training_flag = received_before_holdout(hits).alias("is_training")
    touches = materialize(
        search_touches(hits, rules, "product_list", training_flag).select(
            "keyword", "product_list", is_training
        )
    )
    model = train_category_classifier(label_keywords(touches.where(is_training), rules))
    new_keywords = (
        touches.groupBy("keyword")
        .agg(F.max(is_training).alias("is_training"))
        .where(~is_training)
        .join(label_keywords(touches.where(~is_training), rules), "keyword", "left")
    )
    return classify_keywords(model, new_keywords.select("keyword", "label"))
