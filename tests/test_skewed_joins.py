"""Test that lookup joins split a hot key holding a third of the rows when broadcasts are off."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    element_at,
    format_string,
    inline,
    lit,
    rand,
    struct,
    when,
)

from tests.support import START, make_hits_df
from touchledger.analytics.products import products_bought_together
from touchledger.jobs.restatement import merge_hits
from touchledger.models.suggestions import suggest_products
from touchledger.models.topics import assign_topics
from touchledger.plans import scratch, walks
from touchledger.plans.components import connected_components
from touchledger.plans.timeline import MIN_SLICE_ROWS_SETTING

NUM_ROWS = 6000


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with size thresholds scaled down for the small test datasets."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "2k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "1.5")
    session.conf.set(MIN_SLICE_ROWS_SETTING, "200")
    return session


class SkewJoinKeys(set):
    """Join keys for which adaptive query execution (AQE) split skewed partitions."""

    def run(self, df: DataFrame) -> None:
        execution = df._jdf.queryExecution()
        execution.toRdd().count()
        for keys in re.findall(
            r"Join\(skew=true\) \[(.*?)\]", execution.executedPlan().toString()
        ):
            self.add(re.sub(r"#\w+", "", keys))


@pytest.fixture
def split(monkeypatch) -> SkewJoinKeys:
    """Return a skew join key collector that also inspects every intermediate table's plan."""
    skew_keys = SkewJoinKeys()
    original_copy_to = scratch._copy_to
    monkeypatch.setattr(
        scratch,
        "_copy_to",
        lambda df, folder: skew_keys.run(df) or original_copy_to(df, folder),
    )
    return skew_keys


def row_id() -> Column:
    return col("id")


def skewed_key(prefix: str) -> Column:
    return when(row_id() % 3 == 0, "hot").otherwise(concat(lit(prefix), row_id()))


def make_hit_log(session, **columns: Column) -> DataFrame:
    exprs = {
        "hit_seq": row_id(),
        "hit_time_gmt": START + row_id(),
        "ip": row_id(),
    } | columns
    df = session.range(NUM_ROWS).select(
        *(expr.alias(name) for name, expr in exprs.items())
    )
    empty_df = make_hits_df(session, [])
    return df.to(empty_df.select(list(exprs)).schema).unionByName(
        empty_df, allowMissingColumns=True
    )


def search_referrer(keyword: Column) -> Column:
    return concat(lit("http://www.google.com/?q="), keyword)


def purchase_columns(*products: Column) -> dict[str, Column]:
    items = (format_string("Goods;%s;1;5;", product) for product in products)
    return {"event_list": lit("1"), "product_list": concat_ws(",", *items)}


def test_merge_hits_uses_skew_join_for_hot_ip(session, split, tmp_path):
    visitor = when(row_id() % 3 == 0, 0).otherwise(row_id() % 300)
    hits = make_hit_log(session, ip=visitor, referrer=search_referrer(row_id()))
    merge_hits(hits.where("hit_seq % 10 > 0"), str(tmp_path))
    merge_hits(hits, str(tmp_path))
    assert "ip, day" in split


def test_markov_chain_uses_skew_join_for_hub_state(session, split, monkeypatch):
    monkeypatch.setattr(walks, "STEPS_PER_PASS", 2)
    next_state = when(row_id() % 3 == 0, 0).otherwise((row_id() + 1) % NUM_ROWS)
    edges = [(row_id(), next_state, 9), (row_id(), lit(None), 1), (lit(0), row_id(), 1)]
    structs = (
        struct(src.alias("state"), dst.alias("next"), lit(n).alias("count"))
        for src, dst, n in edges
    )
    transitions = session.range(NUM_ROWS).select(
        inline(array(*structs)), lit(1.0).alias("reward")
    )
    with pytest.raises(walks.NotConvergedError):
        walks.compute_expected_rewards(transitions, max_passes=1)
    assert {"state", "next"} <= split

    values = session.range(NUM_ROWS).select(
        row_id().alias("state"), rand(0).alias("value")
    )
    skewed_transitions = scratch.materialize(
        transitions.where("count = 9").withColumn("chance", lit(0.9))
    )
    updated_df = walks._apply_bellman_updates(
        skewed_transitions, values.withColumn("unfinished", lit(1.0))
    )
    updated_df.collect()
    assert (
        updated_df._jdf.queryExecution().executedPlan().toString().count("skew=true")
        == 2
    )


def test_connected_components_uses_skew_join_for_hub_nodes(session, split):
    edges = session.range(NUM_ROWS).selectExpr(
        "IF(id % 3 = 0, -1, 2 * id) AS a",
        f"IF(id % 3 = 1, {2 * NUM_ROWS}, 2 * id + 1) AS b",
    )
    split.run(
        connected_components(
            edges.union(session.range(3).selectExpr("-1 - id", "-2 - id"))
        )
    )
    assert {"a", "b", "component"} <= split


def test_assign_topics_uses_skew_join_for_frequent_word(session, split):
    assign_topics(
        make_hit_log(
            session,
            referrer=search_referrer(concat(skewed_key("a"), lit("+b"), row_id())),
        )
    )
    assert {"word", "kind, token"} <= split


def test_suggest_products_uses_skew_join_for_frequent_word(session, split):
    keyword = concat(skewed_key("a"), lit("+b"), row_id())
    split.run(
        suggest_products(
            make_hit_log(
                session, referrer=search_referrer(keyword), **purchase_columns(row_id())
            )
        )
    )
    assert "word" in split


def test_products_bought_together_uses_skew_join_for_best_sellers(session, split):
    best_seller = element_at(lit(["a", "z", "n"]), (row_id() % 3 + 1).cast("int"))
    hits = make_hit_log(
        session, **purchase_columns(best_seller, concat(lit("m"), row_id()))
    )
    split.run(products_bought_together(hits))
    assert {"product_a", "product_b"} <= split
