"""Visitor segmentation by browsing, search and spending behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    count_if,
    lit,
    log1p,
    stddev_pop,
)

from touchledger.operators.attribution import sale_totals
from touchledger.operators.hits import drop_blank_visitors, is_touch, parse_hits
from touchledger.plans.scratch import materialize
from touchledger.rules import DEFAULT_RULES, Rules

FEATURES = ("hits", "touches", "active_days", "sales", "revenue")


def with_cluster(
    df: DataFrame, features: Column, num_clusters: int, output_col: str
) -> DataFrame:
    """Add each row's k-means cluster ID as ``output_col``. ``features`` must be an ML vector."""
    if df.isEmpty():
        return df.withColumn(output_col, lit(0))
    features_df = df.withColumn("features", features)
    # The block solver fails if there are fewer distinct points than clusters.
    k_means = KMeans(
        k=num_clusters,
        predictionCol=output_col,
        maxIter=30,
        tol=5e-3,
        seed=0,
        solver="row",
    )
    return k_means.fit(features_df).transform(features_df).drop("features")


def build_visitor_profiles(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the five ``FEATURES`` for each non-blank IP."""
    return (
        parse_hits(drop_blank_visitors(hits), rules)
        .groupBy("ip")
        .agg(
            count("*").alias("hits"),
            count_if(is_touch()).alias("touches"),
            count_distinct("hit_date").alias("active_days"),
            *sale_totals(),
        )
    )


def visitor_segments(
    hits: DataFrame, rules: Rules = DEFAULT_RULES, segments: int = 5
) -> DataFrame:
    """Cluster visitors on log-transformed features scaled to unit variance."""
    profiles = materialize(build_visitor_profiles(hits, rules))
    log_features = [log1p(name) for name in FEATURES]
    stddevs = profiles.agg(*map(stddev_pop, log_features)).first()
    scaled = [
        feature / max(stddev or 0.0, 1e-6)
        for feature, stddev in zip(log_features, stddevs, strict=True)
    ]
    return with_cluster(profiles, array_to_vector(array(*scaled)), segments, "segment")
