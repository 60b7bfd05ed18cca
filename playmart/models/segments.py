"""Listener segmentation by time-of-day and weekend activity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_if, lit

from playmart.functions.clock import utc_hour, utc_weekday
from playmart.functions.events import plays
from playmart.jobs import job
from playmart.sources import datasets
from playmart.storage.scratch import materialize

SEGMENTS = 6


def listening_shares(log: DataFrame) -> DataFrame:
    """Compute each user's share of plays in each six-hour UTC period and on weekends."""
    hour = utc_hour("ts")
    periods = {
        "night_share": hour.between(0, 5),
        "morning_share": hour.between(6, 11),
        "afternoon_share": hour.between(12, 17),
        "evening_share": hour.between(18, 23),
        "weekend_share": utc_weekday("ts").isin(0, 6),
    }
    shares = [
        (count_if(cond) / count("*")).alias(name) for name, cond in periods.items()
    ]
    return plays(log, "user_id").groupBy("user_id").agg(*shares)


def segment_listeners(
    log: DataFrame, max_segments: int = SEGMENTS, seed: int = 0
) -> DataFrame:
    """Return each user's listening shares and zero-based k-means ``segment``."""
    shares = materialize(listening_shares(log))
    features = array_to_vector(array(*shares.columns[1:]))
    points = (
        shares.groupBy(*shares.columns[1:]).count().withColumn("features", features)
    )
    num_clusters = points.limit(max_segments).count()
    if num_clusters < 2:
        return shares.withColumn("segment", lit(0))
    k_means = KMeans(
        k=num_clusters,
        initSteps=4,
        maxIter=40,
        tol=2e-3,
        seed=seed,
        weightCol="count",
        predictionCol="segment",
    )
    return (
        k_means.fit(points)
        .transform(shares.withColumn("features", features))
        .drop("features")
    )


@job()
def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into at most six segments by when they listen."""
    return segment_listeners(datasets.activity_log(spark, data_dir))
