"""Segment users by login behaviour, as a basis for per-segment policies."""

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    datediff,
    lit,
)

from fallow.functions.aggregates import fraction_if
from fallow.functions.clock import is_weekend, start_of_day
from fallow.operators.signals import get_logins_with_day, deduplicate_events
from fallow.policy import TOKEN_LOGIN, Policy
from fallow.storage.scratch import materialize_and_count

log = logging.getLogger(__name__)

FEATURES = ("token_share", "weekend_share", "day_share", "idle_share")
# K-means can converge to a poor local optimum, so keep the lowest-cost model from this many runs.
KMEANS_RESTARTS = 3


def build_usage_profiles(audit: DataFrame, policy: Policy) -> DataFrame:
    """Compute four login features in [0, 1] for each email over the lookback window."""
    recent_logins = get_logins_with_day(audit, policy).filter(
        col("event_time") >= start_of_day(policy.lookback_start)
    )
    return (
        deduplicate_events(
            recent_logins,
            "email",
            "day",
            (col("action_name") == TOKEN_LOGIN).alias("by_token"),
        )
        .groupBy("email")
        .agg(
            fraction_if(col("by_token")).alias("token_share"),
            fraction_if(is_weekend("day")).alias("weekend_share"),
            (count_distinct("day") / (policy.lookback_days + 1)).alias("day_share"),
            (datediff(lit(policy.as_of), F.max("day")) / policy.lookback_days).alias(
                "idle_share"
            ),
        )
    )


def segment_users(
    audit: DataFrame, policy: Policy, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Return each recent user's profile and k-means `segment`, with segments numbered by ascending token share."""
    profiles, user_count = materialize_and_count(build_usage_profiles(audit, policy))
    segment = (
        _nearest_centroid(_fit_centroids(profiles, num_segments, seed))
        if user_count
        else lit(0)
    )
    segmented = profiles.withColumn("segment", segment)
    for summary in describe_segments(segmented).collect():
        log.info("usage segment %s", summary.asDict())
    return segmented


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return the number of `users` and the feature means for each segment."""
    means = (avg(feature).alias(feature) for feature in FEATURES)
    return segmented.groupBy("segment").agg(count("*").alias("users"), *means)


def _fit_centroids(
    profiles: DataFrame, num_segments: int, seed: int
) -> list[list[float]]:
    feature_vectors = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(profiles)

    def fit_kmeans(restart: int) -> KMeansModel:
        return KMeans(k=num_segments, seed=seed + restart, maxIter=60, tol=1e-3).fit(
            feature_vectors
        )

    with_session_context = inheritable_thread_target(profiles.sparkSession)
    with ThreadPoolExecutor(KMEANS_RESTARTS) as pool:
        futures = [
            pool.submit(with_session_context(fit_kmeans), restart)
            for restart in range(KMEANS_RESTARTS)
        ]
    best_model = min(
        (future.result() for future in futures),
        key=lambda model: model.summary.trainingCost,
    )
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    distances = array(
        *(
            sum(
                (col(feature) - value) ** 2
                for feature, value in zip(FEATURES, centroid)
            )
            for centroid in centroids
        )
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")
