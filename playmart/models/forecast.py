"""Week-ahead forecast of hourly play counts.

Uses seasonal exponential smoothing: each hour of the week is a weighted mean of the same hour in
all previous weeks, with two adjustments. Recent days are missing late-arriving events, so each day
is weighted by its estimated completeness. Hourly counts are noisy, so each estimate is shrunk
towards the mean for that hour on days of the same type (weekday or weekend).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_sub,
    datediff,
    dayofweek,
    explode,
    greatest,
    lit,
    sequence,
)

from playmart.functions.clock import (
    HOUR_MS,
    slot,
    slot_start,
    utc_date,
    utc_hour,
    utc_weekday,
)
from playmart.functions.events import plays
from playmart.jobs import job
from playmart.sources import datasets
from playmart.storage.scratch import materialize

FORECAST_START = dt.date(2021, 1, 18)
HOURS_PER_WEEK = 7 * 24
WEEKLY_DECAY = 0.9
SIMILAR_DAY_SHRINKAGE = 0.25
MAX_DELAY_DAYS = 60


def _decay_weight(age_days: Column) -> Column:
    return F.pow(lit(WEEKLY_DECAY), age_days / 7)


def _seasonal_means(
    history: DataFrame, start: dt.date, max_delay_days: int
) -> DataFrame:
    """Compute weighted ``mean`` plays by weekday and hour from ``hour_no``/``log_date`` counts."""
    ts, age = col("hour_no") * HOUR_MS, col("age")
    valid_history = history.withColumns(
        {
            "age": datediff(lit(start), utc_date(ts)),
            "delay": datediff("log_date", utc_date(ts)),
        }
    ).where((age > 0) & (F.abs("delay") <= max_delay_days))

    # Events with a given delay have arrived only for days older than that delay.
    max_age = valid_history.agg(datediff(lit(start), F.min("log_date"))).scalar()
    delay_share = col("plays") / valid_history.agg(F.sum("count")).scalar()
    effective_days = (
        valid_history.groupBy(greatest("delay", lit(0)).alias("delay"))
        .agg(F.sum("count").alias("plays"))
        .select("delay", delay_share.alias("share"), max_age.alias("oldest"))
        .withColumn("age", explode(sequence(lit(1), "oldest")))
        .where(age > col("delay"))
        .groupBy((dayofweek(date_sub(lit(start), age)) - 1).alias("weekday"))
        .agg(F.sum(_decay_weight(age) * col("share")).alias("days"))
    )
    return (
        valid_history.groupBy(
            utc_weekday(ts).alias("weekday"), utc_hour(ts).alias("hour")
        )
        .agg(F.sum(_decay_weight(age) * col("count")).alias("plays"))
        .join(effective_days, "weekday")
        .select("weekday", "hour", (col("plays") / col("days")).alias("mean"))
    )


def forecast_week(
    log: DataFrame, start: dt.date, max_delay_days: int = MAX_DELAY_DAYS
) -> DataFrame:
    """Return actual, previous-week baseline and forecast plays for the 168 hours from ``start``.

    The baseline and the forecast use only events delivered before ``start``.

    Plays whose event date and delivery date differ by more than ``max_delay_days`` are treated as
    clock errors and excluded from training.
    """
    by_hour = plays(log).groupBy(slot("ts", HOUR_MS).alias("hour_no"), "log_date")
    hourly_counts = materialize(by_hour.count())
    history = hourly_counts.where(col("log_date") < start)
    hour_no = col("hour_no")
    actual = hourly_counts.groupBy("hour_no").agg(F.sum("count").alias("actual_plays"))
    baseline = history.groupBy((hour_no + HOURS_PER_WEEK).alias("hour_no")).agg(
        F.sum("count").alias("baseline_plays")
    )

    first_hour = (start - dt.date(1970, 1, 1)).days * 24
    ts = hour_no * HOUR_MS
    day_type_mean = avg("mean").over(
        Window.partitionBy("hour", col("weekday").isin(0, 6))
    )
    forecast = (1 - SIMILAR_DAY_SHRINKAGE) * col(
        "mean"
    ) + SIMILAR_DAY_SHRINKAGE * day_type_mean
    return (
        log.sparkSession.range(first_hour, first_hour + HOURS_PER_WEEK, numPartitions=1)
        .toDF("hour_no")
        .withColumns({"weekday": utc_weekday(ts), "hour": utc_hour(ts)})
        .join(actual, "hour_no", "left")
        .join(baseline, "hour_no", "left")
        .join(
            _seasonal_means(history, start, max_delay_days), ["weekday", "hour"], "left"
        )
        .fillna(0)
        .select(
            slot_start(ts, HOUR_MS).alias("hour_start"),
            "actual_plays",
            "baseline_plays",
            forecast.alias("forecast_plays"),
        )
    )


@job()
def forecast_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly plays for the last week of the log, alongside the actual counts."""
    return forecast_week(datasets.activity_log(spark, data_dir), FORECAST_START)
