"""Test the skew-resistant primitives against simple single-node reference implementations."""

from __future__ import annotations

import random
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    desc,
    explode,
    lag,
    last,
    lead,
    lit,
    row_number,
    sequence,
    spark_partition_id,
)

from tests.support import collect_sorted_rows
from touchledger.plans import scratch, walks
from touchledger.plans.components import connected_components
from touchledger.plans.joins import materialize_lookup
from touchledger.plans.literals import literal_table
from touchledger.plans.numbering import with_position
from touchledger.plans.scratch import (
    RollingTable,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from touchledger.plans.sizing import is_small
from touchledger.plans.timeline import (
    Timeline,
    following,
    latest,
    overall,
    previous,
    running_count,
    running_sum,
)
from touchledger.plans.walks import NotConvergedError, compute_expected_rewards


def skewed_rows(spark, num_rows: int):
    """Generate rows where about half share a hot key and about half have a tied or null time."""
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", "warm", f"cold {rng.randrange(200)}"]),
            rng.choice([None, 7, rng.randrange(1000), rng.randrange(-(2**63), 2**63)]),
            seq,
            rng.randrange(100) if rng.random() < 0.02 else None,
        )
        for seq in range(num_rows)
    ]
    return literal_table(spark, rows, "key string, time bigint, seq bigint, value int")


def test_sliced_timeline_matches_window_functions(strained_spark):
    df = skewed_rows(strained_spark, 4000)
    value, seq = col("value"), col("seq")
    timeline = Timeline.of(df, ["key"], ["time", "seq"])
    assert timeline.is_cut
    scanned = timeline.scan(
        last=latest(value),
        before=previous(value),
        after=following(value),
        total=running_sum(seq),
        most=overall(F.max, value),
    ).scan(odd=running_count(col("last") % 2 == 1))

    window = Window.partitionBy("key").orderBy("time", "seq")
    expected = df.select(
        "*",
        last(value, ignorenulls=True).over(window).alias("last"),
        lag(value).over(window),
        lead(value).over(window),
        F.sum(seq).over(window),
        F.max(value).over(Window.partitionBy("key")),
    ).withColumn("odd", count_if(col("last") % 2 == 1).over(window))
    assert collect_sorted_rows(scanned.rows) == collect_sorted_rows(expected)


def test_rows_with_same_key_and_time_are_spread_across_partitions(strained_spark):
    df = strained_spark.range(30_000).withColumns({"key": lit("hot"), "time": lit(7)})
    numbered = Timeline.of(df, ["key"], ["time", "id"]).scan(n=running_count()).rows
    misnumbered = count_if(col("n") != col("id") + 1)
    partition_stats = numbered.groupBy(spark_partition_id()).agg(
        F.count("*"), misnumbered
    )
    assert all(
        size < 18_000 and errors == 0 for _, size, errors in partition_stats.collect()
    )


def test_input_of_unknown_size_is_not_small(spark):
    assert is_small(spark.range(10))
    assert not is_small(spark.range(10**9).where("id < 10"))
    assert not is_small(spark.createDataFrame([(1,)], "id int"))


@pytest.mark.parametrize("within", [[], ["key"]], ids=["overall", "per key"])
def test_with_position_matches_row_number(strained_spark, within):
    df = skewed_rows(strained_spark, 4000)
    order = [desc("time"), "seq"]
    expected = df.select(
        row_number().over(Window.partitionBy(*within).orderBy(*order)), "*"
    )
    assert collect_sorted_rows(with_position(df, order, within)) == collect_sorted_rows(
        expected
    )


def input_file_paths(df) -> list[Path]:
    return [Path(uri.removeprefix("file:")) for uri in df.inputFiles()]


def test_rolling_table_keeps_only_latest_version(spark):
    table = RollingTable()
    first = table.store(spark.range(3))
    second = table.store(first.where("id > 0"))
    assert not any(path.exists() for path in input_file_paths(first))
    assert collect_sorted_rows(second) == [(1,), (2,)]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_paths = input_file_paths(materialize(spark.range(3)))
        assert all(path.exists() for path in inner_paths)
    assert not any(path.exists() for path in inner_paths)
    assert outer_df.count() == 3


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(300)] + [(2000, n) for n in range(1900, 2100)]
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3300, 3600)) for _ in range(300)
    ]
    components: dict[int, frozenset] = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components |= dict.fromkeys(merged, merged)

    labels = connected_components(literal_table(spark, edges, "a int, b int"))
    actual = labels.groupBy("component").agg(collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in actual) == sorted(
        map(sorted, set(components.values()))
    )


def exact_solution(transitions: list[tuple], num_states: int) -> np.ndarray:
    counts = np.zeros((num_states, num_states))
    totals = np.zeros(num_states)
    rewards = np.zeros(num_states)
    for state, next_state, count, reward in transitions:
        totals[state] += count
        rewards[state] += reward
        if next_state is not None:
            counts[state, next_state] += count
    return np.linalg.solve(np.diag(totals) - counts, rewards)


def assert_matches_exact_solution(
    spark, transitions: list[tuple], num_states: int, **options
) -> None:
    df = literal_table(
        spark, transitions, "state int, next int, count bigint, reward double"
    )
    values = [
        value
        for _, value in collect_sorted_rows(compute_expected_rewards(df, **options))
    ]
    assert values == pytest.approx(
        exact_solution(transitions, num_states), rel=1e-8, abs=1e-9
    )


def test_expected_rewards_for_cyclic_chain_with_terminal_states(spark):
    rng = random.Random(3)
    transitions = [(state, None, 400, rng.choice([0.0, 900.0])) for state in range(40)]
    transitions += [
        (s, t, rng.randint(1, 16), 0.0)
        for s in range(40)
        for t in rng.sample(range(40), 3)
    ]
    transitions += [(s, s + 40, 90, 0.0) for s in range(20)] + [
        (s, None, 1, 7.0) for s in range(40, 60)
    ]
    transitions += [(s, (s + 1) % 40, 500, 0.0) for s in range(40)]
    assert_matches_exact_solution(spark, transitions, 60)
    with pytest.raises(NotConvergedError):
        assert_matches_exact_solution(spark, transitions, 60, max_passes=1)


def test_expected_rewards_for_long_chain_with_high_probability_loops(spark):
    chain = [(state, state + 1, 1, 0.0) for state in range(1500)]
    loops = [(1500, 1501, 10**5, 0.0), (1501, 1500, 10**5, 0.0), (1501, 1502, 1, 0.0)]
    tail = [(1502, 1502, 10**9, 0.0), (1502, None, 2, 84.0)]
    assert_matches_exact_solution(spark, chain + loops + tail, 1503)


def test_expected_rewards_avoids_broadcast_joins(spark, monkeypatch):
    plans, original_copy_to = [], scratch._copy_to

    def capture_plan_and_copy(df, folder):
        execution = df._jdf.queryExecution()
        execution.toRdd().count()
        plans.append(execution.executedPlan().toString())
        return original_copy_to(df, folder)

    monkeypatch.setattr(scratch, "_copy_to", capture_plan_and_copy)
    monkeypatch.setattr(walks, "STEPS_PER_PASS", 2)
    assert_matches_exact_solution(
        spark, [*((n, n + 1, 1, 0.0) for n in range(5)), (5, None, 1, 7.0)], 6
    )
    assert any("Join" in plan for plan in plans)
    assert not any("BroadcastExchange" in plan for plan in plans)


def is_broadcast(df, lookup_df) -> bool:
    return (
        "BroadcastHashJoin"
        in df.join(lookup_df, "id", "left")._jdf.queryExecution().toString()
    )


def test_lookup_is_broadcast_only_if_materialized_size_is_within_threshold(
    spark, strained_spark
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    small_df = session.range(10)
    large_df = small_df.select(explode(sequence("id", lit(20_000)))).select(
        F.hash("col").alias("id")
    )
    assert is_broadcast(
        small_df,
        materialize_lookup(session.range(10**6).selectExpr("id % 3 AS id").distinct()),
    )
    assert not is_broadcast(small_df, materialize_lookup(large_df))
    assert not is_broadcast(
        strained_spark.range(10), materialize_lookup(strained_spark.range(3).distinct())
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "table")
