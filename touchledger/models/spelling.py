"""Spelling groups: connected components of keywords linked by an edit distance of one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    first,
    length,
    lit,
    overlay,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
)

from touchledger.functions.commerce import round_to_cents
from touchledger.operators.attribution import (
    compute_keyword_outcomes,
    extract_attribution_events,
)
from touchledger.plans.components import connected_components
from touchledger.plans.scratch import materialize
from touchledger.plans.sizing import get_shuffle_parallelism
from touchledger.plans.timeline import Timeline, overall
from touchledger.rules import DEFAULT_RULES, Rules

# In shorter keywords, a single edit tends to produce a different word rather than a typo.
MIN_LENGTH = 5


def _digest(text: Column) -> Column:
    return substring(unhex(sha2(text, 256)), 1, 16)


def build_spelling_edges(keywords: DataFrame) -> DataFrame:
    """Build edges (``a``, ``b``) that connect the ``node`` values of keywords one edit apart.

    Each keyword uses itself and its single-character deletions as blocking keys. Within a block,
    keywords with the same deleted position differ by a substitution, and each differs from the key
    itself by an insertion. Each links to just one member of its block, avoiding pairwise
    comparisons. Block size is bounded by key length times alphabet size, regardless of log size.
    """
    keyword = col("keyword")
    deleted_pos = col("lost")
    variant = when(deleted_pos == 0, keyword).otherwise(
        overlay(keyword, lit(""), deleted_pos, 1)
    )
    variant_window = Window.partitionBy("variant").orderBy(deleted_pos)
    first_member = first(struct("lost", "node")).over(variant_window)
    same_position_node = F.min("node").over(variant_window.rangeBetween(0, 0))
    return (
        keywords.where(length(keyword) >= MIN_LENGTH)
        .repartition(get_shuffle_parallelism(keywords.sparkSession))
        .withColumn("lost", explode(sequence(lit(0), length(keyword))))
        .select("node", "lost", _digest(variant).alias("variant"))
        .select(
            col("node").alias("a"),
            when(first_member["lost"] == 0, first_member["node"])
            .otherwise(same_position_node)
            .alias("b"),
        )
    )


def keyword_spelling_groups(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each keyword with its group's most searched spelling, size and revenue."""
    rarity = (-col("touches")).alias("rarity")
    # Misspellings cluster around popular keywords, so sort those first.
    node = struct(rarity, _digest(col("keyword")).alias("digest"))
    keywords = materialize(
        compute_keyword_outcomes(extract_attribution_events(hits, rules)).withColumn(
            "node", node
        )
    )
    group_members = keywords.join(
        connected_components(build_spelling_edges(keywords)), "node", "left"
    ).select(
        coalesce("component", "node")["digest"].alias("group"),
        "keyword",
        rarity,
        "revenue",
    )
    groups = Timeline.of(group_members, ["group"], ["keyword"]).scan(
        main=overall(F.min, struct("rarity", "keyword")),
        group_size=overall(F.sum, lit(1)),
        group_revenue=overall(F.sum, col("revenue")),
    )
    return groups.rows.select(
        "keyword",
        col("main.keyword").alias("main_keyword"),
        "group_size",
        round_to_cents("group_revenue").alias("group_revenue"),
    )
