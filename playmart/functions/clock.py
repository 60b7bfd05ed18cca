"""UTC calendar arithmetic on epoch milliseconds.

Everything is integer or zone-free arithmetic, so no result depends on the session's time zone. A
clock that no timestamp can show, such as one in nanoseconds, gives null rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    date_from_unix_date,
    dayofmonth,
    expr,
    hour,
    lit,
    month,
    pmod,
    struct,
    timestamp_add,
    trunc,
    weekofyear,
    when,
    year,
)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_EPOCH_WEEKDAY = 4  # 1970-01-01 was a Thursday.

# About 285,000 years, a little less than a timestamp can hold.
_MAX_EPOCH_SECONDS = 9 * 10**12


def to_epoch_seconds(ts: Column | str) -> Column:
    """Epoch seconds, with the milliseconds cut toward zero."""
    return call_function("div", ts, lit(SECOND_MS))


def slot(ts: Column | str, width_ms: int) -> Column:
    """Number of the ``width_ms`` interval that holds ``ts``; interval 0 starts at the epoch."""
    ts = col(ts) if isinstance(ts, str) else ts
    return call_function("div", ts, lit(width_ms)) - (ts % width_ms < 0).cast("int")


def _null_if_out_of_range(value: Column | str, limit: int) -> Column:
    value = col(value) if isinstance(value, str) else value
    return when(value.between(-limit, limit), value)


def seconds_to_timestamp_ntz(seconds: Column | str) -> Column:
    """The zone-free timestamp that shows the UTC wall clock at these epoch seconds."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add(
        "SECOND", _null_if_out_of_range(seconds, _MAX_EPOCH_SECONDS), epoch
    )


def slot_start(ts: Column | str, width_ms: int) -> Column:
    """The zone-free timestamp at which the interval of :func:`slot` starts."""
    return seconds_to_timestamp_ntz(slot(ts, width_ms) * (width_ms // SECOND_MS))


def utc_date(ts: Column | str) -> Column:
    """The UTC day that holds ``ts``."""
    day = _null_if_out_of_range(
        slot(ts, DAY_MS), _MAX_EPOCH_SECONDS * SECOND_MS // DAY_MS
    )
    return date_from_unix_date(day.cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The UTC hour of the day, 0 to 23."""
    return pmod(slot(ts, HOUR_MS), lit(24)).cast("int")


def utc_weekday(ts: Column | str) -> Column:
    """The UTC day of the week, 0 for Sunday to 6 for Saturday."""
    return pmod(slot(ts, DAY_MS) + _EPOCH_WEEKDAY, lit(7)).cast("int")


def utc_week(ts: Column | str) -> Column:
    """The Monday of the UTC week that holds ``ts``."""
    return trunc(utc_date(ts), "week")


def period_starts(day: str, grains: list[str]) -> Column:
    """An array with one ``(grain, period_start)`` per grain, for the periods that hold ``day``.

    Grains are ``day``, ``week`` (from Monday), ``month``, ``year`` and ``total``, which has a
    null start.
    """
    starts = {"day": col(day), "total": lit(None).cast("date")}
    return array(
        *[
            struct(
                lit(grain).alias("grain"),
                starts.get(grain, trunc(day, grain)).alias("period_start"),
            )
            for grain in grains
        ]
    )


def calendar_parts(timestamp: Column | str) -> dict[str, Column]:
    """Hour, day of the month, ISO-8601 week, month and calendar year, as small integers."""
    parts = {
        "hour": hour,
        "day": dayofmonth,
        "week": weekofyear,
        "month": month,
        "year": year,
    }
    return {
        name: extract(timestamp).try_cast("smallint") for name, extract in parts.items()
    }
