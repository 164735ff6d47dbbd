"""Per-visitor last-touch state, kept in Spark's state store so each batch reads only its own keys.

A stateful function processes all rows for a key in one task. To limit skew, each task first
pre-aggregates its events to a few rows per visitor, and the function only reads and updates the
stored touch. Attribution itself uses regular DataFrame operations.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from touchledger.operators.attribution import ENGINE_KEYWORD_KEY


def with_earlier_touches(events: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each buyer's last touch from previous batches to the batch, flagged ``is_earlier``.

    ``order_by`` lists the columns that sort events by arrival. Rows that tie on these columns must
    come from the same partition and already be in order, like the lines of a file split.
    """
    state_columns = [*order_by, *ENGINE_KEYWORD_KEY]
    serialized_columns = [*order_by, "line", *ENGINE_KEYWORD_KEY]
    output_columns = pd.Index(["ip", *state_columns])
    null_row = pd.DataFrame(
        [[None] * len(output_columns)], columns=output_columns, dtype=object
    )

    # Each column adds conversion overhead per visitor, so serialize a touch as one JSON column.
    # A sale has no touch and is encoded as an empty array.
    def pre_aggregate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        offset = 0
        for pdf in batches:
            pdf = pdf.assign(line=range(offset, offset + len(pdf))).sort_values(
                [*order_by, "line"]
            )
            offset += len(pdf)
            last_touches = pdf[pdf["keyword"].notna()].drop_duplicates(
                "ip", keep="last"
            )
            serialized_touches = map(
                json.dumps,
                zip(
                    *(last_touches[name].tolist() for name in serialized_columns),
                    strict=True,
                ),
            )
            buyers = pdf["ip"][pdf["keyword"].isna()].unique()
            summaries = [
                *zip(last_touches["ip"], serialized_touches, strict=True),
                *((ip, "[]") for ip in buyers),
            ]
            yield pd.DataFrame(summaries, columns=["ip", "touch"])

    # A worker buffers state updates until it has a full batch of output rows to send with them.
    # Emit a row for every visitor, even an all-null one, to keep that buffer bounded.
    def update_state(key: tuple, summaries: Iterator[pd.DataFrame], state: GroupState):
        has_sale, last_touch = False, []
        for pdf in summaries:
            for touch in map(json.loads, pdf["touch"]):
                has_sale = has_sale or not touch
                last_touch = max(last_touch, touch)
        if has_sale and state.exists:
            yield pd.DataFrame(
                [(*key, *state.get)], columns=output_columns, dtype=object
            )
        else:
            yield null_row
        if last_touch:
            state.update(
                (*last_touch[: len(order_by)], *last_touch[-len(ENGINE_KEYWORD_KEY) :])
            )

    earlier_touches = (
        events.select("ip", *state_columns)
        .mapInPandas(pre_aggregate, "ip string, touch string")
        .groupBy("ip")
        .applyInPandasWithState(
            update_state,
            events.select("ip", *state_columns).schema.toNullable(),
            events.select(state_columns).schema.toNullable(),
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .where(col("keyword").isNotNull())
    )
    return events.withColumn("is_earlier", lit(False)).unionByName(
        earlier_touches.withColumn("is_earlier", lit(True)), allowMissingColumns=True
    )
