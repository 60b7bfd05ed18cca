"""Check that physical plans scale: skew handling, pushdown, pruning and shuffle avoidance."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, spark_partition_id, when, xxhash64

from playmart.jobs import all_jobs
from playmart.operators import similarity
from playmart.operators.joins import skew_join
from playmart.operators.salting import spread_join
from playmart.plans import star
from playmart.plans.loading import read_related_rows, filter_new_keys
from playmart.sources import datasets
from playmart.storage.scratch import materialize
from playmart.streaming.counts import (
    ARTIST_WINDOWS,
    SEEN_EVENTS,
    count_artist_windows,
    count_hourly_activity,
)
from tests.building import (
    collect_multiset,
    make_catalog_df,
    get_final_plan,
    make_log_df,
)


@pytest.fixture(scope="module")
def data_dir(sample_data):
    return str(sample_data / "sf0.001")


def find_log_scans(plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "activity_log" in line
    ]


def test_skew_join_splits_hot_key_despite_aggregations_on_join_key(spark, as_if_large):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 500).alias("key")
    fact_df = spark.range(60_000, numPartitions=8).select(
        skewed_key, xxhash64("id").alias("value")
    )
    lookup_df = spark.range(1000).groupBy((col("id") % 500).alias("key")).count()

    def get_aggregation_plan(joined_df):
        return get_final_plan(
            joined_df.groupBy("key").agg(F.max(col("value") % col("count")))
        )

    assert "skew=true" not in get_aggregation_plan(fact_df.join(lookup_df, "key"))
    assert "skew=true" in get_aggregation_plan(skew_join(fact_df, lookup_df, "key"))


def test_skewed_artist_is_salted_above_broadcast_limit(spark, as_if_large):
    artists = ["Band A", "Band A", "Alias", "1:Band A", None]
    log = make_log_df(
        spark, *[{"ts": n * 400, "artist": artists[n % 5]} for n in range(1000)]
    )
    songs = [{"song_id": f"SO{n}"} for n in range(40)]
    catalog = make_catalog_df(spark, {"artist_name": "Alias"}, *songs)
    songplay_join = star.SongplayJoin.of(log, catalog)
    song_artists_df = star.select_song_artists(catalog)
    salted_df = songplay_join.balanced(
        log, song_artists_df, broadcast_limit=0, rows_per_task=200
    ).rows()

    assert collect_multiset(salted_df) == collect_multiset(
        songplay_join.balanced(log, song_artists_df).rows()
    )
    assert (
        get_max_partition_fraction(salted_df)
        < 0.25
        < get_max_partition_fraction(songplay_join.rows())
    )


def test_fact_build_scans_log_once_with_pushdown_and_column_pruning(
    spark, data_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    log, catalog = datasets.log_and_catalog(spark, data_dir)
    catalog_with_aliases = catalog.union(
        catalog.limit(5).withColumn("artist_name", lit("Alias"))
    )
    (scan,) = find_log_scans(
        get_final_plan(star.build_songplay_rows(log, catalog_with_aliases))
    )
    assert "EqualTo(page,NextSong)" in scan
    assert "first_name" not in scan


def get_max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_plays_catalog_join_is_balanced_across_partitions(spark, configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    make_log_df(spark, *[{}] * 600).write.parquet(
        str(tmp_path / "activity_log.parquet")
    )
    songs = [{"song_id": f"SO{n}"} for n in range(300)]
    make_catalog_df(spark, *songs).write.parquet(str(tmp_path / "song_catalog.parquet"))
    joined_df = all_jobs()["join_plays_catalog"].run(spark, str(tmp_path))
    assert joined_df.count() == joined_df.distinct().count() == 600 * 300
    assert get_max_partition_fraction(joined_df) < 0.3


@pytest.mark.parametrize("mask_bits", [0, 63], ids=["in baskets", "by masks"])
def test_item_similarity_join_is_balanced_across_partitions(
    spark, configure, monkeypatch, mask_bits
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    joined_dfs = []

    def spread_join_spy(*args):
        joined_dfs.append(spread_join(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(similarity, "spread_join", spread_join_spy)
    basket_items_df = spark.range(20 * 400).select(
        col("id") % 20, floor(col("id") / 20)
    )
    basket_items_df = basket_items_df.toDF("basket", "item").where(
        F.hash("basket", "item") % 4 != 0
    )
    similarity.nearest_by_jaccard(basket_items_df, 10, 2, mask_bits=mask_bits)
    assert get_max_partition_fraction(joined_dfs[-1]) < 0.3


def test_merge_prunes_partitions_and_does_not_shuffle_existing_rows(
    spark, warehouse, as_if_large
):
    log = make_log_df(spark, {}, {"artist": "Solo B"}, {"ts": 0})
    for load in ("first", "second"):
        count_artist_windows(warehouse, log, load=load)
    table = warehouse.table(ARTIST_WINDOWS)
    batch_df = materialize(table.read().where("artist = 'Solo B'"))

    related_df = read_related_rows(table, batch_df, ARTIST_WINDOWS.key)
    plan = get_final_plan(related_df)
    assert collect_multiset(related_df, "artist", "plays") == {("Solo B", 2): 4}
    assert "Window" in plan and "Exchange" not in plan[: plan.index(table.files_name)]
    assert not [path for path in related_df.inputFiles() if "event_period=1969" in path]


def test_event_deduplication_shuffles_only_the_batch(spark, warehouse, as_if_large):
    count_hourly_activity(
        warehouse, make_log_df(spark, {}, {"user_id": 2}), load="first"
    )
    seen_table = warehouse.table(SEEN_EVENTS)
    batch_df = materialize(
        seen_table.read().union(seen_table.read().withColumn("digest", lit(b"new")))
    )
    new_events_df = filter_new_keys(seen_table, batch_df)
    plan = get_final_plan(new_events_df)
    assert collect_multiset(new_events_df, "digest") == {(b"new",): 2}
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan
