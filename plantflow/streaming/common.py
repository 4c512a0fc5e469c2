"""Shared pieces of the streaming jobs.

Passage times are plant wall-clock values without a time zone; watermarks
need instants, so the event time is the wall clock read as UTC, which is
exact and free of daylight-saving gaps.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.functions.clock import epoch_micros

EPOCH_NTZ = _dt.datetime(1970, 1, 1)


def event_instant(ts: str) -> Column:
    """The wall-clock timestamp as an instant (read as UTC)."""
    return F.timestamp_micros(epoch_micros(ts))


def with_event_time(df: DataFrame, ts: str, lateness: str, as_of: _dt.datetime | None = None) -> DataFrame:
    """Adds the event time ``_ev`` of a stream, and its watermark.

    A row dated ahead would move the watermark and make all others late, so those
    from more than a day after ``as_of`` (by default, the clock) are left to the
    intake's quarantine and to batch runs.
    """
    now = F.localtimestamp() if as_of is None else F.lit(as_of)
    return (df.where(F.col(ts) <= now + F.expr("INTERVAL 1 DAY")).withColumn("_ev", event_instant(ts))
            .withWatermark("_ev", lateness))


def wall_clock(instant: Column) -> Column:
    """The wall-clock timestamp of an instant made by ``event_instant``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit(EPOCH_NTZ))


def wall_clock_of_ms(ms: int) -> _dt.datetime:
    """Wall clock of a watermark given in epoch milliseconds."""
    return EPOCH_NTZ + _dt.timedelta(milliseconds=ms)


def read_stream(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """Streams the Parquet table ``name`` below ``root``: a table folder is
    watched for new files; a single file is picked out of its folder."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def watermark_ms(query) -> int | None:
    """The query's last event-time watermark in epoch milliseconds."""
    progress = query.lastProgress or {}
    wm = (progress.get("eventTime") or {}).get("watermark")
    if not wm:
        return None
    t = _dt.datetime.strptime(wm.replace("Z", ""), "%Y-%m-%dT%H:%M:%S.%f")
    return int((t - EPOCH_NTZ).total_seconds() * 1000)
