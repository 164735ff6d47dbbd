"""Two-week forecast of daily sales and revenue per engine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    datediff,
    floor,
    lit,
    posexplode,
    when,
)

from touchledger.analytics.breakdowns import with_sale_date
from touchledger.models.holdout import HOLDOUT_DAYS
from touchledger.operators.attribution import (
    AttributionVariant,
    credit_sales_by_variant,
    extract_attribution_events,
)
from touchledger.plans.scratch import materialize
from touchledger.rules import DEFAULT_RULES, Rules

# The full history is used, with weekly weights that decay exponentially at this half-life.
HALF_LIFE_WEEKS = 13


def _decay_weights(num_weeks: int) -> np.ndarray:
    return 0.5 ** (np.arange(num_weeks)[::-1] / HALF_LIFE_WEEKS)


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values)
    midpoints = np.cumsum(weights[order]) - weights[order] / 2
    return float(np.interp(weights.sum() / 2, midpoints, values[order]))


def forecast_daily_counts(history: np.ndarray, horizon_days: int) -> np.ndarray:
    """Forecast daily counts as a linear trend with multiplicative day-of-week seasonality.

    ``history`` must cover whole weeks. Each component is a recency-weighted median, so the forecast
    is robust to outliers such as promotions or tracking outages.
    """
    weeks = history.reshape(-1, 7)
    # The first week may be partial if the log started midweek.
    valid_idx = np.flatnonzero(weeks.any(axis=1))
    if len(valid_idx) > 1 and not weeks[valid_idx[0], 0]:
        valid_idx = valid_idx[1:]
    if not len(valid_idx):
        return np.zeros(horizon_days)
    active_weeks = weeks[valid_idx]
    weights = _decay_weights(len(weeks) - valid_idx[0])
    normalized_weeks = active_weeks / active_weeks.mean(axis=1, keepdims=True)
    seasonality = np.array(
        [
            _weighted_median(weekday, weights[valid_idx - valid_idx[0]])
            for weekday in normalized_weeks.T
        ]
    )
    if not seasonality.all():
        return np.full(
            horizon_days,
            np.average(weeks[valid_idx[0] :].mean(axis=1), weights=weights),
        )

    levels = np.median(weeks[valid_idx[0] :] / seasonality, axis=1)
    earlier, later = np.triu_indices(len(levels), k=1)
    slopes = (levels[later] - levels[earlier]) / (later - earlier)
    slope = (
        _weighted_median(slopes, weights[earlier] * weights[later])
        if len(slopes)
        else 0.0
    )
    current_level = _weighted_median(
        levels + slope * np.arange(len(levels), 0, -1), weights
    )
    day_offsets = np.arange(horizon_days)
    return (
        np.maximum(current_level + slope * (day_offsets // 7), 0.0)
        * seasonality[day_offsets % 7]
    )


def forecast_engines(
    daily_sales: DataFrame, start_date: Column, horizon_days: int, history_days: int
) -> DataFrame:
    """Forecast ``horizon_days`` days from ``start_date`` for each engine in ``daily_sales``.

    Uses the preceding ``history_days`` days as history. Sales dated before the log started are
    excluded because it does not cover those days. Small engines are too sparse to model, so total
    daily sales are forecast and then allocated in proportion to each engine's share.
    """
    age = datediff(start_date, "sale_date")
    is_in_history = age.between(1, history_days)
    history = np.zeros((max(history_days, 1) + 6) // 7 * 7)
    for days_ago, sales in (
        daily_sales.where(is_in_history).groupBy(age).sum("sales").collect()
    ):
        history[-days_ago] = sales
    weighted_total = history @ _decay_weights(len(history) // 7).repeat(7)
    scale_factors = (
        forecast_daily_counts(history, horizon_days) / (weighted_total or 1)
    ).tolist()
    weight = when(
        is_in_history, 0.5 ** (floor((age - 1) / 7) / HALF_LIFE_WEEKS)
    ).otherwise(0.0)
    return (
        daily_sales.groupBy("domain")
        .agg(*(F.sum(weight * col(name)).alias(name) for name in ("sales", "revenue")))
        .select("*", posexplode(lit(scale_factors)).alias("day", "scale"))
        .select(
            "domain",
            date_add(start_date, "day").alias("sale_date"),
            (col("sales") * col("scale")).alias("forecast_sales"),
            (col("revenue") * col("scale")).alias("forecast_revenue"),
        )
    )


def engine_sales_forecast(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Backtest: forecast the last two weeks from hits received earlier, and join the actuals."""
    min_date, max_date = hits.agg(
        *(f("received_at").cast("date") for f in (F.min, F.max))
    ).first()
    history_days = (max_date - min_date).days + 1 - HOLDOUT_DAYS if min_date else 0
    holdout_start = date_sub(lit(max_date).cast("date"), HOLDOUT_DAYS - 1)
    variants = {
        "training": AttributionVariant.of_events(
            col("received_at").cast("date") < holdout_start
        ),
        "actual": AttributionVariant.of_events(lit(True)),
    }
    daily_sales = materialize(
        credit_sales_by_variant(
            extract_attribution_events(hits, rules, "received_at"),
            variants,
            "log",
            "hit_time",
        )
        .transform(with_sale_date)
        .groupBy("log", "domain", "sale_date")
        .agg(count("*").alias("sales"), F.sum("revenue").alias("revenue"))
    )
    return (
        forecast_engines(
            daily_sales.where("log = 'training'"),
            holdout_start,
            HOLDOUT_DAYS,
            history_days,
        )
        .join(daily_sales.where("log = 'actual'"), ["domain", "sale_date"], "left")
        .fillna(0)
        .select(
            "domain",
            "sale_date",
            "sales",
            "revenue",
            "forecast_sales",
            "forecast_revenue",
        )
    )
