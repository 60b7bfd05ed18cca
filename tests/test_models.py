"""Models outperform their baselines on held-out days of the sample log, without data leakage."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql.functions import col

from playmart.functions.events import plays
from playmart.models import forecast, propensity, recommendations
from playmart.models.artist_graphs import rank_artists_by_flow
from playmart.models.segments import segment_listeners
from playmart.sources import datasets
from tests.building import collect_multiset, make_log_df

CUTOFF = propensity.CUTOFF


@pytest.fixture(scope="module")
def log(spark, sample_data):
    return datasets.activity_log(spark, str(sample_data / "sf0.1"))


@pytest.fixture(scope="module")
def small_log(spark, sample_data):
    return datasets.activity_log(spark, str(sample_data / "sf0.01"))


def table(df):
    return df.toArrow().to_pandas()


def before(log, cutoff=CUTOFF):
    return log.where(col("log_date") < cutoff)


def compute_auc(labels, scores):
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(labels) - num_positives))


@pytest.mark.parametrize(
    ("score", "outcome", "probability", "least"),
    [
        (propensity.score_churn, "churned", "churn_probability", 0.75),
        (propensity.score_upgrades, "upgraded", "upgrade_probability", 0.6),
    ],
)
def test_propensity_models_meet_min_auc_without_leakage(
    log, score, outcome, probability, least
):
    scores_pdf = table(score(log, CUTOFF).orderBy("user_id"))
    assert scores_pdf[probability].between(0, 1).all()
    assert compute_auc(scores_pdf[outcome], scores_pdf[probability]) >= least

    history_only_pdf = table(score(before(log), CUTOFF).orderBy("user_id"))
    assert np.allclose(
        scores_pdf[probability], history_only_pdf[probability], atol=1e-6
    )


def test_propensity_features_and_labels_respect_cutoff_and_horizon(spark):
    def make_event(day_offset, **overrides):
        return {"log_date": CUTOFF + dt.timedelta(day_offset), **overrides}

    log = make_log_df(
        spark,
        make_event(-1, user_id=1, level="paid"),
        make_event(-1, user_id=1, page="Plans"),
        make_event(27, user_id=1),
        make_event(28, user_id=1, page="Upgrade"),
        make_event(-1, user_id=2),
        make_event(-2, user_id=2, level=None),
        make_event(28, user_id=2),
        make_event(-1, user_id=3, page="Home"),
        make_event(0, user_id=3, page="Upgrade"),
        make_event(0, user_id=4),
        make_event(-1, user_id=None),
    )
    churn = collect_multiset(
        propensity.score_churn(log, CUTOFF), "user_id", "past_plays", "churned"
    )
    assert churn == {(1, 1, False): 1, (2, 2, True): 1}
    upgrades = collect_multiset(
        propensity.score_upgrades(log, CUTOFF), "user_id", "plan_views", "upgraded"
    )
    assert upgrades == {(1, 1, False): 1, (3, 0, True): 1}


def test_recommendations_beat_popularity_baseline(log):
    recs_pdf = table(
        recommendations.backtest(log, CUTOFF).orderBy("user_id", "position")
    )
    plays_pdf = table(
        plays(log, "user_id", "artist").select("user_id", "artist", "log_date")
    )
    is_history = plays_pdf.log_date < CUTOFF
    history = plays_pdf[is_history].groupby("user_id").artist.agg(set)
    holdout = plays_pdf[~is_history].groupby("user_id").artist.agg(set)
    listener_counts = plays_pdf[is_history].groupby("artist").user_id.nunique()
    popular_artists = list(
        listener_counts.sort_values(ascending=False, kind="stable").index
    )

    baseline_hits = 0
    assert set(recs_pdf.user_id) == set(history.index)
    for user_id, user_recs in recs_pdf.groupby("user_id"):
        seen_artists, holdout_artists = history[user_id], holdout.get(user_id, set())
        assert (
            list(user_recs.position) == list(range(1, 11))
            and user_recs.score.is_monotonic_decreasing
        )
        assert len(set(user_recs.artist) - seen_artists) == 10
        assert list(user_recs.is_hit) == [
            artist in holdout_artists for artist in user_recs.artist
        ]
        unseen_artists = [
            artist
            for artist in popular_artists[: len(seen_artists) + 10]
            if artist not in seen_artists
        ]
        baseline_hits += len(set(unseen_artists[:10]) & holdout_artists)
    assert recs_pdf.is_hit.sum() > 1.2 * baseline_hits


def test_recommendations_return_top_k_or_all_unseen_artists(spark):
    artists_by_user = {1: range(1200), 2: range(3, 1200), 3: [5]}
    events = [
        {"user_id": u, "artist": str(n), "session_id": n}
        for u in artists_by_user
        for n in artists_by_user[u]
    ]
    recs_df = recommendations.recommend(make_log_df(spark, *events))
    assert collect_multiset(recs_df, "user_id") == {(2,): 3, (3,): 10}


def test_segment_clusters_are_compact_and_converged(log):
    users_pdf = table(segment_listeners(log))
    features = users_pdf.filter(like="_share").to_numpy()
    centroids = users_pdf.filter(like="_share").groupby(users_pdf.segment).mean()
    sq_distances = ((features[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(features)), centroids.index.get_indexer(users_pdf.segment)
    ]

    assert set(users_pdf.segment) <= set(range(6))
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.4 * ((features - features.mean(axis=0)) ** 2).sum()
    )


def test_fewer_distinct_users_than_segments(spark):
    segments_df = segment_listeners(
        make_log_df(spark, {}, {"user_id": 2}, {"user_id": 3, "ts": -1})
    )
    by_user = {row.user_id: row for row in segments_df.collect()}
    assert by_user[1].segment == by_user[2].segment != by_user[3].segment
    assert (by_user[1].night_share, by_user[3].evening_share) == (1, 1)


def test_forecast_beats_seasonal_naive_baseline_without_leakage(log):
    start = forecast.FORECAST_START
    forecast_pdf = table(forecast.forecast_week(log, start).orderBy("hour_start"))
    predictions_pdf = forecast_pdf[["forecast_plays", "baseline_plays"]]
    mae = predictions_pdf.sub(forecast_pdf.actual_plays, axis=0).abs().mean()
    assert len(forecast_pdf) == 168 and (forecast_pdf.forecast_plays >= 0).all()
    assert mae.forecast_plays < 0.8 * mae.baseline_plays

    plays_pdf = table(plays(log).select("ts", "log_date"))
    play_hours = plays_pdf.ts.astype("datetime64[ms]").dt.floor("h")
    shifted_hours = play_hours[plays_pdf.log_date < start] + np.timedelta64(7, "D")
    for column, hours in {
        "actual_plays": play_hours,
        "baseline_plays": shifted_hours,
    }.items():
        expected_counts = hours.value_counts().reindex(
            forecast_pdf.hour_start, fill_value=0
        )
        assert list(forecast_pdf[column]) == list(expected_counts)

    history_only_pdf = table(
        forecast.forecast_week(before(log, start), start).orderBy("hour_start")
    )
    assert np.allclose(forecast_pdf.forecast_plays, history_only_pdf.forecast_plays)


def test_flow_counts_transitions_between_different_artists_once(spark):
    session = [
        ("A", 1),
        ("A", 2),
        ("B", 2),
        ("A", 2),
        (None, 3),
        ("A", 4),
        ("B", 10**9),
    ]
    events = [{"artist": artist, "ts": ts} for artist, ts in session]
    ranked_df = rank_artists_by_flow(
        make_log_df(spark, *events, {"artist": "C", "session_id": 2})
    )
    assert {row.artist: row[1:] for row in ranked_df.collect()} == {
        "A": (1, 2, pytest.approx(1 / 2.15, rel=1e-3)),
        "B": (2, 1, pytest.approx(1 / 2.15, rel=1e-3)),
        "C": (0, 0, pytest.approx(0.15 / 2.15, rel=1e-3)),
    }
