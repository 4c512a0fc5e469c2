"""Column expressions on plant time: slices, production days, clock shifts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def hhmm_minutes(col: Column | str) -> Column:
    """Minutes after midnight of an ``HH:mm`` or ``HH:mm:ss`` text; NULL when malformed."""
    col = _c(col)
    hours = F.substring(col, 1, 2).try_cast("int")
    minutes = F.substring(col, 4, 2).try_cast("int")
    ok = col.rlike(r"^\d{2}:\d{2}")
    return F.when(ok, hours * 60 + minutes)


def hhmmss_seconds(col: Column | str) -> Column:
    """Seconds after midnight of an ``HH:mm:ss`` text (seconds optional)."""
    col = _c(col)
    secs = F.coalesce(F.substring(col, 7, 2).try_cast("int"), F.lit(0))
    return hhmm_minutes(col) * 60 + secs


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp, free of time zones."""
    return F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, {ts})") if isinstance(ts, str) else \
        F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), ts)


def seconds_of_day(ts: Column | str) -> Column:
    """Seconds since midnight, with fractions, of a wall-clock timestamp."""
    ts = _c(ts)
    return F.timestamp_diff("MICROSECOND", F.to_timestamp_ntz(F.to_date(ts)), ts) / F.lit(1_000_000.0)


def time_slice(ts: Column | str, minutes: int = 2) -> Column:
    """``HH:mm`` label of the end of the timestamp's bucket of ``minutes``.

    08:00:00 falls in 08:00-08:02 and reads ``08:02``; 23:58:00 reads ``24:00``.
    """
    ts = _c(ts)
    minute_of_day = F.hour(ts) * 60 + F.minute(ts)
    end = (F.floor(minute_of_day / minutes) + 1) * minutes
    return F.format_string("%02d:%02d", (end / 60).cast("int"), (end % 60).cast("int"))


def production_day(ts: Column | str, start_time: Column | str) -> Column:
    """Production day of a timestamp under a plant's day start (``HH:mm``).

    The calendar date when the clock time is at or after the start, else the
    day before; without a start time, always the day before.
    """
    ts = _c(ts)
    start = hhmm_minutes(start_time)
    on_or_after = seconds_of_day(ts) >= start * 60
    return F.when(on_or_after, F.to_date(ts)).otherwise(F.date_sub(F.to_date(ts), 1))


def shift_back(ts: Column | str, minutes: Column | int) -> Column:
    """The timestamp moved ``minutes`` earlier (the plant clock, whose day
    starts at 00:00 at the plant's scheduled start)."""
    ts = _c(ts)
    m = F.lit(minutes) if isinstance(minutes, int) else minutes
    return F.timestamp_add("MINUTE", -m, ts)


def offset_day(ts: Column | str, minutes: Column | int) -> Column:
    """Date of the timestamp minus a fixed offset in minutes."""
    return F.to_date(shift_back(ts, minutes))


def plant_clock_slice(ts: Column | str, start_time: Column | str, minutes: int = 2) -> Column:
    """Slice label on the plant clock: shift back by the day start, then slice.
    NULL when there is no start time."""
    start = hhmm_minutes(start_time)
    return F.when(start.isNotNull(), time_slice(shift_back(ts, start), minutes))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Hours, with fractions, from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)) / F.lit(3_600_000_000.0)


def tenth_second_bucket(ts: Column | str) -> Column:
    """Index of the 0.1 s interval holding the timestamp (truncation, not rounding)."""
    return F.floor(epoch_micros(_c(ts)) / F.lit(100_000))
