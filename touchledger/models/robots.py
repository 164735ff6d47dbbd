"""Robot detection based on behaviour rather than the declared user agent.

A *device* is an (IP, user agent) pair, so one robot does not flag everyone behind a proxy. There
are five signals: a hit can be part of a burst, a search or a shopping event, and a page transition
can be quick or lack a referrer. Devices are modelled as a mixture of humans and robots, and each
component's signal rates are fitted to the log with expectation-maximisation (EM).
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    create_map,
    explode,
    floor,
    greatest,
    lit,
    md5,
    struct,
    tanh,
    unhex,
    when,
    xxhash64,
)

from touchledger.functions.commerce import round_to_cents, has_event, total
from touchledger.functions.text import strip_or_empty
from touchledger.functions.times import is_dated
from touchledger.operators.attribution import (
    ENGINE_KEYWORD_KEY,
    TIME_ORDER,
    VISITOR_KEY,
    latest_touch,
    extract_attribution_events,
)
from touchledger.operators.hits import (
    is_sale,
    is_touch,
    with_touch,
    with_visitor_and_time,
)
from touchledger.plans.joins import materialize_lookup
from touchledger.plans.scratch import materialize
from touchledger.plans.timeline import Timeline, latest, previous
from touchledger.rules import CART_EVENT, CHECKOUT_EVENT, DEFAULT_RULES, Rules

log = logging.getLogger(__name__)

# Maps each signal to the denominator column of its rate.
SIGNALS = {
    "quick": "moves",
    "burst": "hits",
    "unreferred": "moves",
    "search": "hits",
    "shopping": "hits",
}
QUICK_SECONDS = 2
# A burst is at least BURST_HITS hits in one tumbling window of BURST_SECONDS.
BURST_HITS, BURST_SECONDS = 5, 10

# Dropping a customer is worse than keeping a robot, so require odds above 99 to 1.
_MIN_LOG_ODDS = math.log(99)
# Robots are fast by definition. Without these lower bounds, the robot component would drift
# towards a subset of humans on a log with no robots.
_MIN_ROBOT_RATES = (0.5, 0.5, 0.0, 0.0, 0.0)
_TOLERANCE = 1e-4
_PRIOR_WEIGHT = 20


@dataclass(frozen=True)
class Mixture:
    """Mixture parameters: the robot share of devices and each component's ``SIGNALS`` rates."""

    robot_share: float = 0.01
    robot_rates: tuple[float, ...] = (0.9, 0.7, 0.7, 0.3, 0.01)
    human_rates: tuple[float, ...] = (0.1, 0.01, 0.1, 0.2, 0.2)

    def log_odds(self) -> Column:
        """Return the posterior log-odds that a device profile belongs to a robot."""
        logit = lit(math.log(self.robot_share / (1 - self.robot_share)))
        for signal, robot_rate, human_rate in zip(
            SIGNALS, self.robot_rates, self.human_rates, strict=True
        ):
            logit += col(signal) * math.log(robot_rate / human_rate)
            logit += (col(SIGNALS[signal]) - col(signal)) * math.log(
                (1 - robot_rate) / (1 - human_rate)
            )
        return logit

    def distance(self, other: Mixture) -> float:
        return math.dist(
            self.robot_rates + self.human_rates, other.robot_rates + other.human_rates
        )


def _device_id() -> Column:
    return unhex(md5(concat_ws("\n", "ip", strip_or_empty("user_agent")))).alias(
        "device"
    )


def build_device_profiles(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count ``hits``, page transitions (``moves``) and each signal per ``device``."""
    hit_time = col("hit_time")
    prev_hit = col("before")
    shopping_codes = (CART_EVENT, CHECKOUT_EVENT, rules.purchase_event)
    views = with_touch(with_visitor_and_time(hits), rules).select(
        _device_id(),
        when(is_dated(hit_time), hit_time).alias("hit_time"),
        "hit_seq",
        xxhash64("page_url").alias("page"),
        (strip_or_empty("referrer") == "").alias("unreferred"),
        is_touch().alias("search"),
        greatest(
            *(has_event(col("event_list"), code) for code in shopping_codes)
        ).alias("shopping"),
    )
    gap_seconds = hit_time - prev_hit["hit_time"]
    is_transition = gap_seconds.isNotNull() & (col("page") != prev_hit["page"])
    is_burst = col("slot").isNotNull() & (col("hits") >= BURST_HITS)
    return (
        Timeline.of(views, ["device"], TIME_ORDER)
        .scan(before=previous(struct("hit_time", "page")))
        .rows.groupBy("device", floor(hit_time / BURST_SECONDS).alias("slot"))
        .agg(
            count("*").alias("hits"),
            count_if(is_transition).alias("moves"),
            count_if(is_transition & (gap_seconds <= QUICK_SECONDS)).alias("quick"),
            count_if(is_transition & col("unreferred")).alias("unreferred"),
            *(count_if(signal).alias(signal) for signal in ("search", "shopping")),
        )
        .withColumn("burst", when(is_burst, col("hits")).otherwise(0))
        .groupBy("device")
        .agg(*(F.sum(name).alias(name) for name in ("hits", "moves", *SIGNALS)))
    )


def _run_em_step(mixture: Mixture, profile_counts: DataFrame) -> Mixture:
    """Run one EM iteration, smoothing the estimates slightly towards the default parameters."""
    robot_probability = 0.5 + tanh(mixture.log_odds() / 2) / 2

    def weighted_totals(weight: Column) -> Column:
        sums = {
            name: F.sum(col("count") * weight * col(name))
            for name in profile_counts.columns[:-1]
        }
        return struct(
            *(coalesce(value, lit(0.0)).alias(n) for n, value in sums.items())
        )

    def smooth_rate(numerator: float, denominator: float, prior_rate: float) -> float:
        return (numerator + _PRIOR_WEIGHT * prior_rate) / (denominator + _PRIOR_WEIGHT)

    def estimate_rates(sums: Row, prior_rates: tuple[float, ...]) -> tuple[float, ...]:
        signal_priors = zip(SIGNALS.items(), prior_rates, strict=True)
        return tuple(
            smooth_rate(sums[signal], sums[total_col], prior_rate)
            for (signal, total_col), prior_rate in signal_priors
        )

    robot_totals, human_totals = profile_counts.agg(
        weighted_totals(robot_probability), weighted_totals(1 - robot_probability)
    ).first()
    prior = Mixture()
    return Mixture(
        smooth_rate(
            robot_totals.devices,
            robot_totals.devices + human_totals.devices,
            prior.robot_share,
        ),
        tuple(
            map(max, estimate_rates(robot_totals, prior.robot_rates), _MIN_ROBOT_RATES)
        ),
        estimate_rates(human_totals, prior.human_rates),
    )


def fit_mixture(profiles: DataFrame) -> Mixture:
    """Fit the human/robot mixture, pre-aggregating identical profiles to keep EM iterations cheap.

    Each iteration increases a bounded objective, so the rates converge. Logs a warning if the
    fitted model flags no devices, since nothing was then learned about robots.
    """
    group_cols = lit(1).alias("devices"), "hits", "moves", *SIGNALS
    profile_counts = materialize(profiles.groupBy(*group_cols).count())
    prev_mixture = Mixture()
    mixture = _run_em_step(Mixture(), profile_counts)
    while mixture.distance(prev_mixture) >= _TOLERANCE:
        prev_mixture = mixture
        mixture = _run_em_step(mixture, profile_counts)
    if profile_counts.where(mixture.log_odds() > _MIN_LOG_ODDS).isEmpty():
        log.warning(
            "No device behaves like a robot, so the robots' rates are only a guess"
        )
    return mixture


def detect_robot_devices(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the profiles of devices classified as robots with high confidence."""
    profiles = materialize(build_device_profiles(hits, rules))
    return profiles.where(fit_mixture(profiles).log_odds() > _MIN_LOG_ODDS)


def robot_filtered_revenue(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute touches, sales and revenue per engine and keyword, with and without robots.

    Attribution is recomputed: a customer's sale credited to a robot's search from the same IP is
    reassigned to the latest human search.
    """
    is_human = col("is_robot").isNull()
    is_raw = col("is_raw")
    robots = materialize_lookup(
        detect_robot_devices(hits, rules).select("device", lit(True).alias("is_robot"))
    )
    events = (
        extract_attribution_events(hits, rules, _device_id())
        .join(robots, "device", "left")
        .drop("device")
    )
    timeline = Timeline.of(events, VISITOR_KEY, TIME_ORDER).scan(
        raw=latest_touch(*ENGINE_KEYWORD_KEY),
        human=latest(when(is_human & is_touch(), struct(*ENGINE_KEYWORD_KEY))),
    )
    touch_by_variant = create_map(
        lit(True), "raw", lit(False), when(is_human, col("human"))
    )

    def build_metrics(prefix: str, condition: Column) -> list[Column]:
        return [
            count_if(condition & is_touch()).alias(f"{prefix}touches"),
            count_if(condition & is_sale()).alias(f"{prefix}sales"),
            round_to_cents(total("revenue", condition & is_sale())).alias(
                f"{prefix}revenue"
            ),
        ]

    return (
        timeline.rows.select(
            "keyword", "revenue", explode(touch_by_variant).alias("is_raw", "owner")
        )
        .where(col("owner").isNotNull())
        .groupBy("owner.domain", "owner.keyword")
        .agg(*build_metrics("", ~is_raw), *build_metrics("raw_", is_raw))
    )
