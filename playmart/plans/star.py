"""Build the rows of the five star schema tables from a staged log and catalog.

The builders return *candidates*: deduplicated rows, before column validation and id assignment.
String comparisons are exact and nulls are treated as equal throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    dayofweek,
    explode,
    expr,
    getbit,
    lit,
    sequence,
    shiftleft,
    shiftright,
)

from playmart.functions.clock import (
    calendar_parts,
    seconds_to_timestamp_ntz,
    to_epoch_seconds,
)
from playmart.functions.events import plays
from playmart.operators import rules
from playmart.operators.joins import BROADCAST_LIMIT_BYTES, is_small, skew_join
from playmart.operators.salting import ROWS_PER_TASK, SaltPlan
from playmart.schema import ARTISTS, SONGPLAYS, SONGS, TIME, USERS, Table

# Maps each artist dimension column to its source column in the catalog.
ARTIST_SOURCE_COLUMNS = {
    "artist_id": "artist_id",
    "name": "artist_name",
    "location": "artist_location",
    "latitude": "artist_latitude",
    "longitude": "artist_longitude",
}

# Columns passed through to the fact table from the play event and from the catalog record.
PLAY_COLUMNS = ("user_id", "level", "session_id", "location", "user_agent")
SONG_ARTIST_COLUMNS = ("song_id", "artist_id")

# Optional partition column that a writer adds to plays and songs; used as an extra join key.
PART_COLUMN = "part"


def rename_catalog_join_keys(catalog: DataFrame) -> DataFrame:
    """Rename the catalog's artist name and title to ``artist`` and ``song`` to match the log."""
    return catalog.withColumnsRenamed({"artist_name": "artist", "title": "song"})


def select_song_artists(catalog: DataFrame) -> DataFrame:
    """Select the ``artist`` name and ids of every catalog record with a non-null artist name."""
    song_artists = catalog.withColumn("artist", col("artist_name")).where(
        col("artist").isNotNull()
    )
    return song_artists.select("artist", *SONG_ARTIST_COLUMNS)


def get_first_artist_per_song(song_artists: DataFrame) -> DataFrame:
    """Return each song's first ``artist`` in sort order, with ``is_only`` if it has no other."""
    return song_artists.groupBy(*SONG_ARTIST_COLUMNS).agg(
        F.min("artist").alias("artist"),
        (F.min("artist") == F.max("artist")).alias("is_only"),
    )


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows, keeping the earliest ``first_log_date`` of each."""
    key_columns = [name for name in df.columns if name != "first_log_date"]
    return df.groupBy(*key_columns).agg(F.min("first_log_date").alias("first_log_date"))


def select_play_columns(log: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Select the fact columns of plays with an artist, with ``start_time`` in epoch seconds."""
    log_date = col("log_date") if "log_date" in log.columns else lit(None).cast("date")
    start_time = to_epoch_seconds("ts").alias("start_time")
    return plays(log, "artist").select(
        *per, start_time, *PLAY_COLUMNS, "artist", log_date.alias("first_log_date")
    )


def deduplicate_plays(plays_df: DataFrame) -> DataFrame:
    """Deduplicate the output of :func:`select_play_columns` and cast it to the fact schema."""
    plays_df = deduplicate_rows(plays_df).withColumn(
        "start_time", seconds_to_timestamp_ntz("start_time")
    )
    return rules.cast_to_schema(plays_df, SONGPLAYS)


@dataclass(frozen=True)
class SongplayJoin:
    """The two sides of the fact table join, prepared for joining or counting.

    Artist name is the only join key, so each play fans out to one row per song under that name.
    The result is several times the size of the log, so both sides are deduplicated before the
    join. Joined rows can then be duplicates only if their song is listed under multiple artist
    names, so only the rows of those few songs are deduplicated again.
    """

    plays: DataFrame
    under_one_name: DataFrame
    under_several_names: DataFrame

    @classmethod
    def of(
        cls, log: DataFrame, catalog: DataFrame, per: Sequence[str] = ()
    ) -> SongplayJoin:
        """Prepare both sides. The log columns in ``per`` are added to the deduplication key."""
        song_artists = select_song_artists(catalog)
        first_artists = get_first_artist_per_song(song_artists)
        return cls(
            deduplicate_plays(select_play_columns(log, per)),
            first_artists.where("is_only").drop("is_only"),
            skew_join(
                song_artists,
                first_artists.where(~col("is_only")),
                SONG_ARTIST_COLUMNS,
                "semi",
            ).distinct(),
        )

    @classmethod
    def with_credits(cls, plays_df: DataFrame, song_artists: DataFrame) -> SongplayJoin:
        """Build from :func:`deduplicate_plays` rows and distinct song artists with ``is_only``."""
        sides = song_artists.where("is_only"), song_artists.where("NOT is_only")
        return cls(plays_df, *[side.drop("is_only") for side in sides])

    def map_sides(self, transform: Callable[[DataFrame], DataFrame]) -> SongplayJoin:
        """Apply ``transform`` to each side. Extra columns are carried into the joined rows."""
        sides = (self.plays, self.under_one_name, self.under_several_names)
        return SongplayJoin(*map(transform, sides))

    def accepted(self) -> SongplayJoin:
        """Return the join without the rows that fail the fact table's validation rules."""
        return self.map_sides(lambda side: rules.accepted(side, SONGPLAYS))

    def balanced(
        self,
        log: DataFrame,
        song_artists: DataFrame,
        broadcast_limit: int = BROADCAST_LIMIT_BYTES,
        rows_per_task: int = ROWS_PER_TASK,
    ) -> SongplayJoin:
        """Mitigate join skew so that all tasks produce roughly the same number of rows.

        Sizes are estimated from the raw ``log`` and ``song_artists``, the catalog columns on the
        song sides. If the song sides are small they are broadcast, since the plays are already
        evenly distributed. Otherwise, keys with too many plays times songs for a task are salted.
        """
        song_sides = (self.under_one_name, self.under_several_names)
        if is_small(song_artists, broadcast_limit):
            return SongplayJoin(self.plays, *map(broadcast, song_sides))
        salt_plan = SaltPlan(
            plays(log), song_artists.distinct(), "artist", rows_per_task
        )
        salted_plays = salt_plan.scatter(self.plays, by=["start_time", "session_id"])
        return SongplayJoin(salted_plays, *map(salt_plan.replicate, song_sides))

    def rows(self) -> DataFrame:
        """Return the distinct fact rows, each with the ``first_log_date`` it arrived on."""
        unique_df, ambiguous_df = self.rows_by_kind()
        return unique_df.drop("artist").unionByName(ambiguous_df)

    def rows_by_kind(self) -> list[DataFrame]:
        """Split :meth:`rows` into songs with one artist name (keeping ``artist``) and the rest."""
        return [self._matched(self.under_one_name), self._ambiguous_rows()]

    def counts(self, *columns: str) -> DataFrame:
        """Return the fact row count, as ``facts``, grouped by ``columns``.

        Multiplies the per-artist counts of the two sides to avoid materializing the full join.
        """

        def count_by_artist(side: DataFrame, count_alias: str) -> DataFrame:
            group_columns = [name for name in columns if name in side.columns]
            return side.groupBy("artist", *group_columns).agg(
                count("*").alias(count_alias)
            )

        side_counts = count_by_artist(self.plays, "plays"), count_by_artist(
            self.under_one_name, "songs"
        )
        return (
            skew_join(*side_counts, "artist")
            .select(*columns, (col("plays") * col("songs")).alias("facts"))
            .union(self._ambiguous_rows().select(*columns, lit(1)))
            .groupBy(*columns)
            .agg(F.sum("facts").alias("facts"))
        )

    def _ambiguous_rows(self) -> DataFrame:
        return deduplicate_rows(self._matched(self.under_several_names).drop("artist"))

    def _matched(self, songs: DataFrame) -> DataFrame:
        if PART_COLUMN in songs.columns:
            return self.plays.join(songs.hint("merge"), [PART_COLUMN, "artist"])
        return skew_join(self.plays, songs, "artist")


def build_songplay_rows(
    log: DataFrame, catalog: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Build fact candidates by joining plays, truncated to the second, to songs on artist name."""
    return (
        SongplayJoin.of(log, catalog, per)
        .balanced(log, select_song_artists(catalog))
        .rows()
    )


def build_user_rows(log: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Build user candidates. A user with plays under two levels or names gets two rows."""
    return plays(log).select(*per, *USERS.columns).distinct()


def build_song_rows(catalog: DataFrame) -> DataFrame:
    """Build song candidates. A song with conflicting records gets one row per version."""
    return catalog.select(*SONGS.columns).distinct()


def select_artist_columns(catalog: DataFrame) -> DataFrame:
    """Select the catalog's artist columns under their dimension names; coordinates stay strings."""
    return catalog.select(
        *[col(source).alias(name) for name, source in ARTIST_SOURCE_COLUMNS.items()]
    )


def artist_rows(catalog: DataFrame) -> DataFrame:
    """Build artist candidates, deduplicated as strings; later rounding can create duplicates."""
    return select_artist_columns(catalog).distinct()


def build_time_rows(
    log: DataFrame, per: Sequence[str] = (), *, real_weekday: bool = False
) -> DataFrame:
    """Build one row with calendar columns for each distinct second in which a play started.

    By default ``weekday`` duplicates the week number, as existing reports may rely on that legacy
    behaviour. With ``real_weekday`` it is 0 for Sunday to 6 for Saturday instead.
    """
    start_times = (
        plays(log).select(*per, to_epoch_seconds("ts").alias("start_time")).distinct()
    )
    return _add_calendar_columns(start_times, real_weekday)


def build_range_partitioned_time_rows(log: DataFrame) -> DataFrame:
    """Build the :func:`build_time_rows` output, range-partitioned by time for a sorted write.

    The seconds are dense, so they are shuffled as 64-bit bitmaps. Spark would estimate the result
    size from the bitmaps, so write the result out before joining it.
    """
    num_partitions = log.sparkSession.sparkContext.defaultParallelism
    start_times = (
        plays(log)
        .select(to_epoch_seconds("ts").alias("second"))
        .groupBy(shiftright("second", 6).alias("span"))
        .agg(expr("bit_or(shiftleft(1L, int(coalesce(second, 0) & 63)))").alias("bits"))
        .repartitionByRange(num_partitions, "span")
        .withColumn("place", explode(sequence(lit(0), lit(63))))
        .where(getbit("bits", "place") == 1)
        .select((shiftleft("span", 6) + col("place")).alias("start_time"))
    )
    return _add_calendar_columns(start_times)


def _add_calendar_columns(
    start_times: DataFrame, real_weekday: bool = False
) -> DataFrame:
    date_parts = calendar_parts("start_time")
    weekday = (
        (dayofweek("start_time") - 1).cast("smallint")
        if real_weekday
        else date_parts["week"]
    )
    timestamps = start_times.withColumn(
        "start_time", seconds_to_timestamp_ntz("start_time")
    )
    return timestamps.withColumns({**date_parts, "weekday": weekday})


def build_dimension_candidates(
    log: DataFrame, catalog: DataFrame
) -> dict[Table, DataFrame]:
    """Build the candidate rows for the four dimensions, in load order."""
    return {
        USERS: build_user_rows(log),
        SONGS: build_song_rows(catalog),
        ARTISTS: artist_rows(catalog),
        TIME: build_time_rows(log),
    }


def dimension_rows(log: DataFrame, catalog: DataFrame) -> dict[Table, DataFrame]:
    """Return the valid rows for each of the four dimensions without writing them."""
    candidates = build_dimension_candidates(log, catalog)
    return {table: rules.accepted(df, table) for table, df in candidates.items()}
