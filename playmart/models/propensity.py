"""Churn and upgrade propensity models.

Both are logistic regressions on point-in-time *snapshots*: a user's features as of a given date,
labelled with the outcome over the next four weeks. To prevent data leakage, training uses only
snapshots whose label window ends by the cutoff, so events logged from then on cannot affect scores.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    log1p,
    sqrt,
    struct,
    when,
)

from playmart.functions.events import is_play
from playmart.jobs import job
from playmart.sources import datasets
from playmart.storage.scratch import materialize

CUTOFF = dt.date(2020, 12, 28)
HORIZON_DAYS = 28
TRAINING_DAYS_BACK = (28, 42, 56)
REGULARISATION = 0.01

# Pseudo-count added to rate denominators to avoid extreme rates for users with few requests.
PRIOR_REQUESTS = 30


def build_snapshots(log: DataFrame, cutoff: dt.date) -> DataFrame:
    """Build features and labels per user and snapshot date (``days_back`` from the cutoff).

    The log is pre-aggregated by user and day, and all snapshots reuse that aggregate.
    """
    page = col("page")
    daily_activity = (
        log.where(col("user_id").isNotNull())
        .where(col("log_date") < cutoff + dt.timedelta(HORIZON_DAYS))
        .groupBy("user_id", "log_date")
        .agg(
            count("*").alias("requests"),
            count_if(is_play()).alias("plays"),
            count_if(page == "Plans").alias("plan_views"),
            count_if(page == "Upgrade").alias("upgrades"),
            F.max(struct("ts", "event_id", "level")).alias("last"),
        )
    )
    age = col("age")
    is_past = age > 0

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(col_name)).otherwise(0))

    return (
        daily_activity.withColumn("days_back", explode(lit([0, *TRAINING_DAYS_BACK])))
        .withColumn("age", datediff(lit(cutoff), "log_date") - col("days_back"))
        .where(age > -HORIZON_DAYS)
        .groupBy("user_id", "days_back")
        .agg(
            sum_if("requests", is_past).alias("requests"),
            sum_if("plays", is_past).alias("past_plays"),
            sum_if("plays", age.between(1, 28)).alias("month_plays"),
            sum_if("plan_views", is_past).alias("plan_views"),
            count_if(is_past).alias("active_days"),
            count_if(age.between(1, 28)).alias("month_days"),
            count_if(age.between(1, 7)).alias("week_days"),
            F.min(when(is_past, age)).alias("idle_days"),
            F.max(age).alias("tenure_days"),
            F.max(when(is_past, col("last")))["level"].alias("level"),
            (sum_if("plays", ~is_past) == 0).alias("churned"),
            (sum_if("upgrades", ~is_past) > 0).alias("upgraded"),
        )
        .where(col("requests") > 0)
    )


def _fit_and_score(
    df: DataFrame,
    features: Sequence[Column],
    extra_col: str,
    label_col: str,
    score_col: str,
) -> DataFrame:
    """Fit on the earlier snapshots and score those at the cutoff."""
    data = materialize(
        df.select(
            "user_id",
            "days_back",
            extra_col,
            label_col,
            array(*features).alias("inputs"),
        )
    ).withColumn("features", array_to_vector(col("inputs")))
    train = data.where(col("days_back") > 0).withColumn(
        "label", col(label_col).cast("double")
    )
    current = data.where(col("days_back") == 0)

    num_examples, num_positives = train.agg(count("*"), count_if(label_col)).first()
    if 0 < num_positives < num_examples:
        model = LogisticRegression(regParam=REGULARISATION, tol=1e-4).fit(train)
        current = model.transform(current)
        probability = vector_to_array(col("probability"))[1]
    else:  # Training needs both classes, so fall back to the smoothed base rate.
        probability = lit((num_positives + 1) / (num_examples + 2))
    return current.select("user_id", extra_col, label_col, probability.alias(score_col))


def score_churn(log: DataFrame, cutoff: dt.date) -> DataFrame:
    """Return each listener's churn probability and label (no plays for 28 days from ``cutoff``)."""
    listeners = build_snapshots(log, cutoff).where(col("past_plays") > 0)
    columns = [
        "idle_days",
        "tenure_days",
        "week_days",
        "month_days",
        "active_days",
        "past_plays",
    ]
    features = [log1p(name) for name in columns]
    return _fit_and_score(
        listeners, features, "past_plays", "churned", "churn_probability"
    )


def score_upgrades(log: DataFrame, cutoff: dt.date) -> DataFrame:
    """Return each free user's upgrade probability and label for the 28 days from ``cutoff``."""
    free_users = build_snapshots(log, cutoff).where(col("level") == "free")
    view_rate = sqrt(col("plan_views") / (col("requests") + PRIOR_REQUESTS))
    features = [log1p(name) for name in ("idle_days", "month_plays", "plan_views")] + [
        view_rate
    ]
    return _fit_and_score(
        free_users, features, "plan_views", "upgraded", "upgrade_probability"
    )


@job()
def predict_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the churn model and score every listener."""
    return score_churn(datasets.activity_log(spark, data_dir), CUTOFF)


@job()
def predict_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the upgrade propensity model and score every free user."""
    return score_upgrades(datasets.activity_log(spark, data_dir), CUTOFF)
