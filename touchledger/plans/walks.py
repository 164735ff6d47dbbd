"""Compute expected rewards for an absorbing Markov chain with distributed value iteration.

The chain is a table of transitions: ``state``, ``next`` (null on absorption), the transition
probability ``chance``, and the ``reward`` it contributes to its state's expected value. Each
iteration joins the transitions to the current values to look one step further ahead. Each value
also carries ``unfinished``, the probability of not yet being absorbed, which bounds the remaining
error.

Iterations are batched into passes, each a single Spark plan that shuffles the transitions once.
Between passes, lineage is truncated and the chain is reduced without changing its solution.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from touchledger.plans.joins import materialize_lookup
from touchledger.plans.scratch import RollingTable, materialize, materialize_result

STEPS_PER_PASS = 12
MAX_PASSES = 200

# Minimum fraction of converged states that justifies rewriting the transition table.
_CONVERGED_FRACTION = 0.2
# Contract linear chains when a pass leaves more than this fraction of the previous error bound.
_SLOW_PROGRESS = 0.5


class NotConvergedError(RuntimeError):
    """Raised when an iterative solver does not reach its tolerance within the pass limit."""


def compute_expected_rewards(
    transition_counts: DataFrame, tolerance: float = 1e-11, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Return the expected total reward (``value``) of a random walk from each ``state``.

    ``transition_counts`` holds the observed ``count`` and total ``reward`` per ``state`` and
    ``next``. Every non-null ``next`` must also appear as a state, and absorption must be reachable
    from every state. The error in each value is at most ``tolerance`` times the largest value.
    Raises :class:`NotConvergedError` if that bound is not reached within ``max_passes``.
    """

    def solve() -> DataFrame:
        transition_table = RollingTable()
        value_table = RollingTable()
        converged_dfs = []
        transitions = transition_table.store(
            _normalize_transitions(
                transition_counts.withColumnRenamed("count", "chance")
            )
        )
        states = transitions.select("state").distinct()
        values = states.withColumns({"value": lit(0.0), "unfinished": lit(1.0)})
        error_bound = 1.0
        is_converged = col("unfinished") == 0
        for _ in range(max_passes):
            values = value_table.store(_apply_bellman_updates(transitions, values))
            previous_error_bound = error_bound
            error_bound, converged_fraction = values.agg(
                F.max("unfinished"), avg(is_converged.cast("int"))
            ).first()
            if error_bound is None or error_bound <= tolerance:
                return reduce(DataFrame.union, converged_dfs, values).select(
                    "state", "value"
                )
            if converged_fraction >= _CONVERGED_FRACTION:
                converged_dfs.append(materialize(values.where(is_converged)))
                transitions = transition_table.store(
                    _eliminate_converged_states(transitions, converged_dfs[-1])
                )
            if error_bound > _SLOW_PROGRESS * previous_error_bound:
                transitions = transition_table.store(
                    _normalize_transitions(_contract_chains(transitions))
                )
        raise NotConvergedError(
            f"After {max_passes} passes, {error_bound:.3g} of a walk is unfinished"
        )

    return materialize_result(transition_counts.sparkSession, solve)


def _force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join. A broadcast would collect all states on every iteration."""
    return df.hint("merge")


def _apply_bellman_updates(transitions: DataFrame, values: DataFrame) -> DataFrame:
    # Join absorbing transitions to their own state with probability 0 to avoid null-key skew.
    # Filter explicitly: Spark infers it for all but the last iteration, preventing shuffle reuse.
    is_absorbing = col("next").isNull()
    edges = transitions.select(
        col("state").alias("source"),
        coalesce("next", "state").alias("state"),
        when(is_absorbing, 0.0).otherwise(col("chance")).alias("chance"),
        "reward",
    ).where(col("source").isNotNull())
    update_exprs = (
        F.sum(col("reward") + col("chance") * col("value")).alias("value"),
        F.sum(col("chance") * col("unfinished")).alias("unfinished"),
    )
    for _ in range(STEPS_PER_PASS):
        # Grouping by a struct hides the output partitioning, forcing the next join to shuffle the
        # values itself. Spark can only split a join's skewed partitions in that case.
        by_source = edges.join(_force_shuffle_join(values), "state").groupBy(
            struct("source").alias("key")
        )
        values = by_source.agg(*update_exprs).selectExpr(
            "key.source AS state", "value", "unfinished"
        )
    return values


def _eliminate_converged_states(
    transitions: DataFrame, settled: DataFrame
) -> DataFrame:
    """Drop converged states. Transitions into them become absorbing and earn their value."""
    converged_values = settled.select(col("state").alias("target"), "value")
    return (
        transitions.join(_force_shuffle_join(settled), "state", "left_anti")
        .withColumn("target", coalesce("next", "state"))
        .join(_force_shuffle_join(converged_values), "target", "left")
        .select(
            "state",
            when(col("value").isNull(), col("next")).alias("next"),
            "chance",
            (col("reward") + col("chance") * coalesce("value", lit(0.0))).alias(
                "reward"
            ),
        )
    )


def _normalize_transitions(transitions: DataFrame) -> DataFrame:
    """Normalize each state's transition weights to probabilities, removing self-loops exactly."""
    is_self_loop = col("state").eqNullSafe(col("next"))
    transitions = transitions.withColumns(
        {
            "next": when(~is_self_loop, col("next")),
            "chance": when(is_self_loop, 0.0).otherwise(col("chance")),
        }
    )
    outgoing_totals = materialize_lookup(
        transitions.groupBy("state").agg(F.sum("chance").alias("leaving"))
    )
    normalized_cols = {
        name: col(name) / col("leaving") for name in ("chance", "reward")
    }
    return (
        transitions.join(_force_shuffle_join(outgoing_totals), "state")
        .withColumns(normalized_cols)
        .drop("leaving")
    )


def _contract_chains(transitions: DataFrame) -> DataFrame:
    """Rewrite transitions to bypass states that have at most one successor.

    This halves long chains and reduces cycles to self-loops, the two structures on which value
    iteration converges slowly. The solution is unchanged, and no state's out-degree increases.
    """
    probability = col("chance")
    pass_through_states = materialize_lookup(
        transitions.groupBy(col("state").alias("via"))
        .agg(
            count("next").alias("ways"),
            F.max("next").alias("via_next"),
            F.sum(when(col("next").isNull(), 0.0).otherwise(probability)).alias(
                "via_chance"
            ),
            F.sum("reward").alias("via_reward"),
        )
        .where(col("ways") <= 1)
    )
    continue_probability = probability * coalesce("via_chance", lit(1.0))
    continuing_transition = struct(
        when(col("via").isNull(), col("next")).otherwise(col("via_next")).alias("next"),
        continue_probability.alias("chance"),
        col("reward"),
    )
    absorbing_transition = struct(
        lit(None).alias("next"),
        (probability - continue_probability).alias("chance"),
        (probability * coalesce("via_reward", lit(0.0))).alias("reward"),
    )
    return materialize(
        transitions.join(
            _force_shuffle_join(pass_through_states), col("next") == col("via"), "left"
        )
        .select("state", inline(array(continuing_transition, absorbing_transition)))
        .groupBy("state", "next")
        .agg(*(F.sum(name).alias(name) for name in ("chance", "reward")))
    )
