"""Conversion propensity model for search touches, using point-in-time features."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    floor,
    lit,
    log2,
    regexp_extract_all,
    transform,
)

from touchledger.functions.text import strip_or_empty, words
from touchledger.models.holdout import received_before_holdout
from touchledger.operators.attribution import (
    VISITOR_KEY,
    AttributionVariant,
    credit_sales_by_variant,
    extract_attribution_events,
)
from touchledger.operators.hits import is_sale, is_touch
from touchledger.plans.scratch import materialize
from touchledger.plans.timeline import Timeline, running_count
from touchledger.rules import DEFAULT_RULES, Rules

# Number of feature hashing buckets. Hashing keeps every token regardless of vocabulary size.
_NUM_FEATURES = 1 << 18
# Inverse variance of the prior on each weight. Shrinks the weights of rare features towards zero.
_PRIOR_PRECISION = 10


def _feature_tokens() -> Column:
    """Encode the features available when a touch arrives as a bag of tokens."""

    def log_bucket_token(col_name: str) -> Column:
        return concat(lit(f"{col_name} "), floor(log2(col(col_name) + 1)))

    user_agent_words = regexp_extract_all(
        strip_or_empty("user_agent"), lit(r"\p{L}{3,}"), 0
    )
    return concat(
        words("keyword"),
        transform(user_agent_words, lambda word: concat(lit("browser "), word)),
        array(
            lit("any touch"),
            concat(lit("engine "), "domain"),
            log_bucket_token("earlier_touches"),
            log_bucket_token("earlier_sales"),
        ),
    )


def extract_touch_features(events: DataFrame) -> DataFrame:
    """Build each touch's features (``traits``) from only its own hit and those received earlier."""
    # Each touch gets an uncounted lookup row that sorts before the events with the same timestamp,
    # so it sees only the visitor's strictly earlier events.
    is_counted = col("counts")
    is_lookup = ~col("counts")
    expanded_events = events.withColumn("counts", explode(lit([False, True]))).where(
        is_counted | is_touch()
    )
    history = Timeline.of(
        expanded_events, VISITOR_KEY, ["received_at", "counts", "hit_seq"]
    ).scan(
        earlier_touches=running_count(is_counted & is_touch()),
        earlier_sales=running_count(is_counted & is_sale()),
    )
    return history.rows.where(is_lookup).select(
        "hit_seq", "received_at", _feature_tokens().alias("traits")
    )


def with_conversion_label(touches: DataFrame, credited_touches: DataFrame) -> DataFrame:
    """Add the ``converted`` label: whether a touch's ``hit_seq`` is in ``credited_touches``."""
    positives = credited_touches.select("hit_seq", lit(True).alias("converted"))
    return touches.join(positives, "hit_seq", "left").fillna(False, "converted")


def train_propensity(examples: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression on labelled touch features, or return None for empty input."""
    examples = materialize(
        examples.select("traits", col("converted").cast("int").alias("label"))
    )
    num_examples = examples.count()
    if not num_examples:
        return None
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    classifier = LogisticRegression(
        regParam=_PRIOR_PRECISION / num_examples,
        standardization=False,
        maxIter=100,
        tol=1e-5,
    )
    return Pipeline(stages=[hashing_tf, classifier]).fit(examples)


def score_touches(model: PipelineModel | None, touches: DataFrame) -> DataFrame:
    """Add ``score``, the conversion probability predicted from each touch's features."""
    if model is None:
        return touches.withColumn("score", lit(0.0))
    score = vector_to_array(col("probability"))[1]
    return model.transform(touches).select(*touches.columns, score.alias("score"))


def touch_sale_propensity(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Train on all but the last two weeks, and return scores and labels for the holdout touches."""
    is_training = received_before_holdout(hits)
    events = materialize(
        extract_attribution_events(hits, rules, "received_at", "user_agent")
    )
    touches = materialize(extract_touch_features(events))
    event_filters = {"training": is_training, "whole": lit(True)}
    variants = {
        name: AttributionVariant.of_events(predicate, ["hit_seq"])
        for name, predicate in event_filters.items()
    }
    credited_touches = materialize(
        credit_sales_by_variant(events, variants, "log").drop("revenue").distinct()
    )

    training_set = with_conversion_label(
        touches.where(is_training), credited_touches.where("log = 'training'")
    )
    holdout_set = with_conversion_label(
        touches.where(~is_training), credited_touches.where("log = 'whole'")
    )
    return score_touches(train_propensity(training_set), holdout_set).select(
        "hit_seq", "converted", "score"
    )
