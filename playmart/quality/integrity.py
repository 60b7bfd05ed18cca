"""Star schema integrity checks: rule violations, unmatched rows and join fan-out."""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from playmart.functions.events import is_play, plays
from playmart.jobs import job
from playmart.operators import rules
from playmart.operators.joins import skew_join
from playmart.plans import star
from playmart.quality import integrity_sql
from playmart.schema import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
    USERS,
    Field,
    Table,
)
from playmart.sources import datasets
from playmart.storage.scratch import materialize

DIMENSION_KEYS = {
    USERS: "user_id",
    SONGS: "song_id",
    ARTISTS: "artist_id",
    TIME: "start_time",
}

# Map each staging column to its target field in the star schema. If a column has several targets,
# the fact table has the strictest rules, so its fields come last and take precedence.
_LOG_TARGETS = {
    **{name: USERS.field(name) for name in USERS.columns},
    **{name: SONGPLAYS.field(name) for name in star.PLAY_COLUMNS},
}
_CATALOG_TARGETS = {
    **{name: SONGS.field(name) for name in SONGS.columns},
    **{
        source: ARTISTS.field(name)
        for name, source in star.ARTIST_SOURCE_COLUMNS.items()
    },
    **{name: SONGPLAYS.field(name) for name in star.SONG_ARTIST_COLUMNS},
}


def _sum_or_zero(value: Column | str, condition: Column | None = None) -> Column:
    value = col(value) if isinstance(value, str) else value
    return zeroifnull(F.sum(value if condition is None else when(condition, value)))


def _count_failures(
    source_table: str,
    df: DataFrame,
    staging_table: Table,
    target_fields: Mapping[str, Field],
) -> DataFrame:
    results = []
    for name, target_field in target_fields.items():
        staging_field = staging_table.field(name)
        needs_null_check = target_field.required and not staging_field.required
        field = dataclasses.replace(target_field, name=name, required=needs_null_check)
        results += [
            struct(
                lit(source_table).alias("source_table"),
                lit(name).alias("column_name"),
                lit(check.rule).alias("rule"),
                count("*").alias("rows_checked"),
                count_if(check.failed).alias("rows_failed"),
            )
            for check in rules.build_field_checks(field, staging_field.type)
        ]
    return df.agg(array(*results).alias("results")).select(inline("results"))


def count_rule_violations(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count staging rows that violate each applicable star schema rule, in one scan per table."""
    return _count_failures(
        "activity_log", plays(log), STAGING_EVENTS, _LOG_TARGETS
    ).union(_count_failures("song_catalog", catalog, STAGING_SONGS, _CATALOG_TARGETS))


def check_dimension_key(
    table: Table, dimension: DataFrame, fact_counts: DataFrame
) -> DataFrame:
    """Return one row of key uniqueness and referential integrity metrics for a dimension.

    ``fact_counts`` holds the number of fact rows per key in its ``facts`` column.
    """
    key = DIMENSION_KEYS[table]
    dim_count = col("count")
    fact_count = col("facts")
    return (
        dimension.groupBy(key)
        .count()
        .join(fact_counts, key, "full")
        .select(
            lit(table.name).alias("dimension"),
            _sum_or_zero(dim_count).alias("dimension_rows"),
            count(dim_count).alias("distinct_keys"),
            count_if(dim_count > 1).alias("repeated_keys"),
            count_if(fact_count.isNull()).alias("unused_keys"),
            _sum_or_zero(fact_count, dim_count.isNull()).alias("orphan_facts"),
            _sum_or_zero(dim_count * fact_count).alias("joined_rows"),
        )
    )


def check_star_keys(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Run :func:`check_dimension_key` on all four dimensions without building the fact table."""
    fact_join = star.SongplayJoin.of(log, catalog).accepted().map_sides(materialize)
    dimensions = star.dimension_rows(log, catalog)
    checks = [
        check_dimension_key(table, dimensions[table], fact_join.counts(key))
        for table, key in DIMENSION_KEYS.items()
    ]
    return reduce(DataFrame.union, checks)


def reconcile_plays(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each log date, count plays by catalog match status and the rows the join produces.

    The log is pre-aggregated by day and song, so a hot key has one row per day in each join.
    """
    songs = star.rename_catalog_join_keys(catalog)
    known_songs = songs.select("artist", "song", lit(True).alias("is_known")).distinct()
    known_artists = songs.groupBy("artist").agg(count("*").alias("catalog_rows"))
    has_artist = col("artist").isNotNull()
    in_catalog = col("catalog_rows").isNotNull()
    return (
        log.groupBy("log_date", "artist", "song")
        .agg(count("*").alias("events"), count_if(is_play()).alias("plays"))
        .join(known_songs, ["artist", "song"], "left")
        .groupBy("log_date", "artist")
        .agg(
            _sum_or_zero("events").alias("events"),
            _sum_or_zero("plays").alias("plays"),
            _sum_or_zero("plays", col("is_known")).alias("matched"),
        )
        .join(known_artists, "artist", "left")
        .groupBy("log_date")
        .agg(
            _sum_or_zero("events").alias("events"),
            _sum_or_zero("plays").alias("plays"),
            _sum_or_zero("plays", ~has_artist).alias("no_artist"),
            _sum_or_zero("plays", has_artist & ~in_catalog).alias("unknown_artist"),
            _sum_or_zero(col("plays") - col("matched"), in_catalog).alias(
                "artist_only"
            ),
            _sum_or_zero("matched").alias("title_matched"),
            _sum_or_zero(col("plays") * col("catalog_rows")).alias("joined_rows"),
        )
    )


def measure_join_fanout(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the rows each artist name produces when plays are joined to the catalog."""
    play_counts = plays(log, "artist").groupBy("artist").agg(count("*").alias("plays"))
    catalog_counts = (
        star.rename_catalog_join_keys(catalog)
        .groupBy("artist")
        .agg(
            count("*").alias("catalog_rows"),
            count_distinct("song_id").alias("song_ids"),
            count_distinct("artist_id").alias("artist_ids"),
        )
    )
    fanout = play_counts.join(catalog_counts, "artist")
    fanout = fanout.withColumn("joined_rows", col("plays") * col("catalog_rows"))
    total_rows = fanout.agg(F.sum("joined_rows")).scalar()
    return fanout.withColumn("share", col("joined_rows") / total_rows)


def find_duplicate_song_ids(catalog: DataFrame) -> DataFrame:
    """Return song IDs that share a title, artist name and year, with the ID to keep per group."""
    natural_key = ["title", "artist_name", "year"]
    song_ids = catalog.select(*natural_key, "song_id").dropna().distinct()
    id_counts = song_ids.groupBy(*natural_key).agg(
        F.min("song_id").alias("kept_song_id"), count("*").alias("id_count")
    )
    return skew_join(song_ids, id_counts.where(col("id_count") > 1), natural_key)


@job(integrity_sql.RULE_VIOLATIONS)
def star_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staging rows that would violate each column rule before loading the star schema."""
    return count_rule_violations(*datasets.log_and_catalog(spark, data_dir))


@job(integrity_sql.DIMENSION_KEY_CHECKS)
def star_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and unused dimension keys, and orphaned fact rows."""
    return check_star_keys(*datasets.log_and_catalog(spark, data_dir))


@job(integrity_sql.RECONCILED_PLAYS)
def play_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each log date's plays with the catalog, reporting unmatched plays and fan-out."""
    return reconcile_plays(*datasets.log_and_catalog(spark, data_dir))


@job(integrity_sql.JOIN_FANOUT)
def artist_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the play-to-catalog join fan-out per artist name before building the fact table."""
    return measure_join_fanout(*datasets.log_and_catalog(spark, data_dir))


@job(integrity_sql.DUPLICATE_SONG_IDS)
def duplicate_song_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find songs with multiple IDs, which the top-songs report silently merges."""
    return find_duplicate_song_ids(datasets.song_catalog(spark, data_dir))
