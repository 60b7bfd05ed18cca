"""Write the fact table in a single pass, with gapless ids.

The fact table is several times the size of the log, so its rows are neither shuffled nor copied.
Only the plays are shuffled, once, into partitions aligned with the table's buckets, and songs are
replicated to the partitions that contain their artist. A single task then joins each partition,
assigns its ids and writes it.

Within a bucket, plays are co-located by artist, which limits song replication and keeps files
compact. Only rows for songs with multiple artist names need another shuffle, for deduplication.
Existing fact rows have no artist name, so plays that may already be loaded are partitioned by user,
session and start time instead, and only their rows are sorted and compared.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import ExitStack
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from playmart.functions.clock import seconds_to_timestamp_ntz
from playmart.functions.events import plays
from playmart.operators import rules
from playmart.operators.joins import flag_matching_keys, narrow_to_keys, skew_join
from playmart.operators.salting import ROWS_PER_TASK, SaltPlan
from playmart.plans import star
from playmart.plans.loading import next_id, prepare_reject_writer, read_related_rows
from playmart.plans.star import PART_COLUMN
from playmart.schema import SONGPLAYS
from playmart.storage.scratch import Scratch
from playmart.storage.warehouse import StoredTable, Warehouse, new_load_name

# Roughly the number of fact rows that one task can sort in a few hundred megabytes.
ROWS_PER_PART = 600_000

# Artists are hash partitioned, which only balances well if each partition gets several splits.
_SPLITS_PER_PARTITION = 16

# Flags plays whose user, session and start time may already exist in the fact table.
_SEEN_COLUMN = "is_seen"


def _play_key_hash(start_time: Column) -> Column:
    id_columns = [col(name).cast("string") for name in ("user_id", "session_id")]
    return xxhash64(*id_columns, start_time)


class _FactPartitioner(ExitStack):
    """Splits each fact table bucket into size-bounded partitions based on its expected row count.

    Row counts can be skewed by a hot user, session or artist. Cached DataFrames are unpersisted
    when the ``with`` block exits.
    """

    def __init__(self, log: DataFrame, song_artists: DataFrame, buckets: int):
        super().__init__()
        self._bucket = pmod(F.hash(col("user_id").cast("string")), lit(buckets))
        self._group = {"bucket": self._bucket, "name_hash": xxhash64("artist")}
        play_counts = (
            plays(log, "artist").withColumns(self._group).groupBy(*self._group).count()
        )
        song_counts = (
            song_artists.groupBy(self._group["name_hash"])
            .count()
            .toDF("name_hash", "songs")
        )
        estimated_rows = col("count") * coalesce("songs", lit(1))
        split_size = ROWS_PER_PART / _SPLITS_PER_PARTITION
        # Only artists needing multiple splits are collected individually: a few per partition at most.
        group_stats = (
            play_counts.join(song_counts.hint("merge"), "name_hash", "left")
            .groupBy(
                "bucket",
                when(estimated_rows > split_size, col("name_hash")).alias("name_hash"),
            )
            .agg(
                F.sum(estimated_rows).alias("rows"),
                ceil(F.sum(estimated_rows) / split_size).alias("pieces"),
            )
            .collect()
        )
        self._busy = pa.Table.from_pylist(
            [group.asDict() for group in group_stats if group.name_hash is not None],
            pa.schema(
                {"bucket": pa.int32(), "name_hash": pa.int64(), "pieces": pa.int64()}
            ),
        )
        bucket_sizes = [0] * buckets
        for group in group_stats:
            bucket_sizes[group.bucket] += group.rows
        mean_size = max(sum(bucket_sizes) / buckets, 1)
        self._counts = [
            max(math.ceil(n / ROWS_PER_PART), round(n / mean_size), 1)
            for n in bucket_sizes
        ]

    def deal(self, rows: DataFrame, start_time: Column) -> DataFrame:
        """Partition fact rows by user, session and start time, so duplicates are co-located."""
        return self._placed(rows, _play_key_hash(start_time))

    def deal_by_artist(self, played: DataFrame, start_time: Column) -> DataFrame:
        """Partition plays by artist, so song replication does not grow with the partition count.

        Plays flagged as seen go to the partitions that :meth:`deal` assigns to their existing rows.
        """
        skewed_artists = broadcast(played.sparkSession.createDataFrame(self._busy))
        plays_with_splits = played.withColumns(self._group).join(
            skewed_artists, list(self._group), "left"
        )
        salt = pmod(_play_key_hash(start_time), coalesce("pieces", lit(1)))
        partition_key = F.hash("artist") + salt
        if _SEEN_COLUMN in played.columns:
            partition_key = when(
                col(_SEEN_COLUMN), _play_key_hash(start_time)
            ).otherwise(partition_key)
        return self._placed(plays_with_splits, partition_key).select(
            *played.columns, PART_COLUMN
        )

    def _placed(self, rows: DataFrame, place: Column) -> DataFrame:
        num_partitions, offset = (
            expr(f"array({', '.join(map(str, values))})")[self._bucket]
            for values in (self._counts, accumulate(self._counts, initial=0))
        )
        return self.gather(
            rows.withColumn(
                PART_COLUMN, (offset + pmod(place, num_partitions)).cast("int")
            )
        )

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition by the assigned partition id, so co-partitioned joins need no shuffle."""
        return rows.repartitionById(sum(self._counts), PART_COLUMN)

    def hold(self, rows: DataFrame, *order: str) -> DataFrame:
        """Sort and cache repartitioned rows. Unlike writing files, this preserves partitioning."""
        rows = rows.sortWithinPartitions(PART_COLUMN, *order).persist(
            StorageLevel.DISK_ONLY
        )
        self.callback(rows.unpersist)
        rows.count()
        return rows


def _deduplicate_song_artists(catalog: DataFrame, scratch: Scratch) -> DataFrame:
    """Return distinct song and artist name pairs; ``is_only`` flags songs with a single name.

    The catalog is shuffled once. Only records of songs with multiple artist names are re-read.
    """
    song_artists = star.select_song_artists(catalog)
    first_artists = scratch.keep(star.get_first_artist_per_song(song_artists))
    ambiguous_songs = first_artists.where("NOT is_only")
    candidates = narrow_to_keys(song_artists, ambiguous_songs, star.SONG_ARTIST_COLUMNS)
    ambiguous_pairs = scratch.keep(
        skew_join(
            candidates, ambiguous_songs, star.SONG_ARTIST_COLUMNS, "semi"
        ).distinct()
    )
    return first_artists.where("is_only").unionByName(
        ambiguous_pairs.withColumn("is_only", lit(False))
    )


def _songs_by_part(played: DataFrame, song_artists: DataFrame) -> DataFrame:
    """Replicate each song-artist row for every partition that contains plays of its artist."""
    partition_artists = played.select(PART_COLUMN, "artist").distinct()
    (max_partition_id,) = played.agg(F.max(PART_COLUMN)).first()
    (max_songs_per_artist,) = (
        song_artists.groupBy(F.hash("artist")).count().agg(F.max("count")).first()
    )
    # Salting adds two shuffles of the artist names, so use it only when a key may be skewed.
    if ((max_partition_id or 0) + 1) * (max_songs_per_artist or 0) <= ROWS_PER_TASK:
        return skew_join(partition_artists, song_artists.hint("merge"), "artist")
    partition_artists = partition_artists.withColumn("name", col("artist"))
    salt_plan = SaltPlan(partition_artists, song_artists, "artist", ROWS_PER_TASK)
    salted_songs = salt_plan.replicate(song_artists).hint("merge")
    joined_df = skew_join(
        salt_plan.scatter(partition_artists, by=[PART_COLUMN]), salted_songs, "artist"
    )
    return joined_df.drop("artist").withColumnRenamed("name", "artist")


def _read_overlapping_facts(
    fact_table: StoredTable, played: DataFrame, song_artists: DataFrame
) -> DataFrame:
    """Read a superset of the existing fact rows that these plays and songs could duplicate."""
    typed_plays = rules.cast_to_schema(
        played.withColumn("start_time", seconds_to_timestamp_ntz("start_time")),
        SONGPLAYS,
    )
    existing_df = read_related_rows(
        fact_table, typed_plays, ["session_id", "start_time"]
    )
    return narrow_to_keys(existing_df, song_artists, ["song_id"]).select(
        *SONGPLAYS.data_columns
    )


def _mark_seen(played: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Flag plays whose key hash may match an existing row. False positives are possible."""
    played = played.withColumn(
        "moment", _play_key_hash(seconds_to_timestamp_ntz("start_time"))
    )
    existing_keys = existing_df.select(
        _play_key_hash(col("start_time")).alias("moment")
    )
    return flag_matching_keys(played, existing_keys, ["moment"], _SEEN_COLUMN).drop(
        "moment"
    )


def _not_among(rows: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Anti-join against the existing rows in the same partition, using null-safe equality.

    A row hash decides nearly every comparison, so the sort key does not need a copy of the full row.
    """
    row_hash = xxhash64(*SONGPLAYS.data_columns)
    rows, existing_df = (
        df.withColumn("digest", row_hash) for df in (rows.drop("artist"), existing_df)
    )
    join_keys = [PART_COLUMN, "start_time", "digest"]
    non_key_columns = [name for name in SONGPLAYS.data_columns if name not in join_keys]
    join_conditions = [col(name) == col(f"stored_{name}") for name in join_keys]
    join_conditions += [
        col(name).eqNullSafe(col(f"stored_{name}")) for name in non_key_columns
    ]
    existing_df = existing_df.toDF(*[f"stored_{name}" for name in existing_df.columns])
    return rows.join(existing_df.hint("merge"), join_conditions, "anti").drop("digest")


def _assign_ids(
    rows: DataFrame, partition_sizes: dict[int, int], first_id: int
) -> DataFrame:
    """Assign ids from a contiguous range per partition. A retried task reuses the same range."""
    # Any ordering works; reusing the last join's sort order avoids another sort.
    sort_column = "artist" if "artist" in rows.columns else "start_time"
    start_ids = list(accumulate(partition_sizes.values(), initial=first_id))[:-1]
    offsets = pa.table(
        {
            PART_COLUMN: pa.array(partition_sizes, pa.int32()),
            "start": pa.array(start_ids, pa.int64()),
        }
    )
    row_id = (
        col("start")
        + row_number().over(Window.partitionBy(PART_COLUMN).orderBy(sort_column))
        - 1
    )
    rows_with_offsets = rows.join(
        broadcast(rows.sparkSession.createDataFrame(offsets)), PART_COLUMN
    )
    return rows_with_offsets.withColumn(SONGPLAYS.generated_id, row_id).drop("artist")


def append_facts(
    warehouse: Warehouse,
    log: DataFrame,
    catalog: DataFrame,
    *,
    load: str | None = None,
    strict: bool = False,
    new_rejects: bool = False,
    only_new: bool = False,
    per: Sequence[str] = (),
) -> StoredTable:
    """Append valid fact rows from a log and catalog, and write invalid ones to ``rejected_rows``.

    Args:
        strict: Raise :class:`LoadRefused` and write nothing if any row is invalid.
        new_rejects: Do not record previously rejected rows again.
        only_new: Skip rows that already exist in the fact table.
        per: Log columns to add to the deduplication key. Rows that differ in these columns are all
            retained, even if their stored values are identical.
    """
    fact_table = warehouse.table(SONGPLAYS)
    load = load or new_load_name()
    if fact_table.has_load(load):
        return fact_table
    with ExitStack() as stack:
        scratch = stack.enter_context(Scratch(warehouse.spark))
        song_artists = _deduplicate_song_artists(catalog, scratch)
        partitioner = stack.enter_context(
            _FactPartitioner(log, song_artists, fact_table.buckets)
        )
        skip_existing = only_new and bool(fact_table.loads())
        plays_df = star.select_play_columns(log, per)
        if (
            not only_new
        ):  # Incremental batches are too small to justify prefiltering by artist.
            plays_df = narrow_to_keys(plays_df, song_artists, ["artist"])
        if skip_existing:
            existing_df = _read_overlapping_facts(fact_table, plays_df, song_artists)
            existing_df = partitioner.hold(
                partitioner.deal(existing_df, col("start_time")), "start_time"
            )
            plays_df = _mark_seen(plays_df, existing_df)
        plays_df = partitioner.deal_by_artist(
            plays_df, seconds_to_timestamp_ntz("start_time")
        )
        plays_df = partitioner.hold(
            star.deduplicate_plays(plays_df), "artist", "user_id", "start_time"
        )
        songs_df = partitioner.hold(
            partitioner.gather(_songs_by_part(plays_df, song_artists)), "artist"
        )
        unique_df, ambiguous_df = star.SongplayJoin.with_credits(
            plays_df, songs_df
        ).rows_by_kind()
        ambiguous_df = partitioner.deal(
            ambiguous_df.drop(_SEEN_COLUMN), col("start_time")
        )
        ambiguous_df = partitioner.hold(
            star.deduplicate_rows(ambiguous_df), "start_time"
        )
        fact_dfs = [unique_df, ambiguous_df]
        if skip_existing:
            new_df, seen_df = (
                unique_df.where(col(_SEEN_COLUMN) == is_seen).drop(_SEEN_COLUMN)
                for is_seen in (False, True)
            )
            fact_dfs = [
                new_df,
                _not_among(seen_df, existing_df),
                _not_among(ambiguous_df, existing_df),
            ]

        is_invalid, has_invalid_rows = (
            rules.violates_any_rule(fact_dfs[0], SONGPLAYS),
            False,
        )
        valid_dfs, first_id = [], next_id(fact_table)
        for df in fact_dfs:
            partition_stats = (
                df.groupBy(PART_COLUMN)
                .agg(count_if(~is_invalid), bool_or(is_invalid))
                .collect()
            )
            partition_sizes = {
                partition_id: size for partition_id, size, _ in partition_stats if size
            }
            valid_dfs.append(
                _assign_ids(df.where(~is_invalid), partition_sizes, first_id)
            )
            first_id += sum(partition_sizes.values())
            has_invalid_rows |= any(
                any_invalid for _, _, any_invalid in partition_stats
            )
        invalid_df = (
            unique_df.drop("artist", _SEEN_COLUMN)
            .unionByName(ambiguous_df)
            .where(is_invalid)
            if has_invalid_rows
            else None
        )
        write_rejects = prepare_reject_writer(
            warehouse, SONGPLAYS, invalid_df, load, strict=strict, only_new=new_rejects
        )
        fact_table.append(
            reduce(DataFrame.unionByName, valid_dfs),
            load,
            gathered=True,
            meanwhile=write_rejects,
        )
    return fact_table
