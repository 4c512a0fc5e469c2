"""Streaming two-minute passage counts per plant and checkpoint.

Passages are read as a stream in arrival order.  Counts are kept per
(plant, checkpoint, two-minute window) in checkpointed state; a 12-day
watermark admits rows that arrive up to 12 days late.  Windows are appended
to the result table once the watermark passes them, so each is written
exactly once, and a restart resumes from the checkpoint without losing or
repeating rows.

A bounded replay (a backfill of a fixed set of files) ends with windows still
open inside the watermark; ``flush_open_windows`` writes those, counted from
the source rows after the last closed window, next to the stream's table.  A
live stream never calls it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow import rules as R
from plantflow import schemas
from plantflow.functions import clock
from plantflow.operators import passages as P
from plantflow.sources import sinks
from plantflow.streaming.common import event_instant, read_stream, wall_clock, watermark_ms, with_event_time

LATENESS = "12 days"
SLICE = "2 minutes"
COLUMNS = ["plant", "cal_date", "status0", "time_slice", "passages"]


def countable(passages: DataFrame) -> DataFrame:
    """Valid passages with a plant and a time."""
    df = P.with_plant(P.valid(passages))
    return df.where(F.col("plant").isNotNull() & F.col("mdatumzeit").isNotNull())


def _labelled(windowed: DataFrame) -> DataFrame:
    start = wall_clock(F.col("window.start"))
    return windowed.select("plant", F.to_date(start).alias("cal_date"), "status0",
                           clock.time_slice(start).alias("time_slice"), "passages")


def slice_counts(passages: DataFrame, lateness: str = LATENESS, as_of: _dt.datetime | None = None) -> DataFrame:
    """Window counts over a (streaming or batch) passage DataFrame."""
    df = countable(passages)
    if passages.isStreaming:
        df = with_event_time(df, "mdatumzeit", lateness, as_of)
    else:
        df = df.withColumn("_ev", event_instant("mdatumzeit"))
    counts = df.groupBy("plant", "status0", F.window("_ev", SLICE)).agg(
        F.count(F.lit(1)).alias("passages"))
    return _labelled(counts)


def run_slice_stream(spark: SparkSession, root: str, sink: str, checkpoint: str,
                     bounded: bool = True, as_of: _dt.datetime | None = None) -> int | None:
    """Streams the passages below ``root`` into ``sink`` (Parquet, append).

    With ``bounded`` the stream processes what is there and stops; the final
    watermark (epoch ms) is returned.
    """
    stream = read_stream(spark, root, "passages", schemas.PASSAGES)
    writer = (slice_counts(stream, as_of=as_of).writeStream.outputMode("append").format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if bounded else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if not bounded:
        return None
    query.awaitTermination()
    return watermark_ms(query)


def _label_end():
    """Wall-clock end of a labelled window ('24:00' ends at the next midnight)."""
    at = F.concat_ws(" ", F.col("cal_date").cast("string"), F.col("time_slice")).try_cast("timestamp_ntz")
    return F.when(F.col("time_slice") == "24:00", F.to_timestamp_ntz(F.date_add("cal_date", 1))).otherwise(at)


def flush_open_windows(spark: SparkSession, source: str, closed: str, out: str) -> None:
    """Writes to ``out`` the windows the stream has not appended to ``closed``
    (end of a bounded replay).  The watermark closes windows in time order, so
    these are the windows ending after the last appended one; they are counted
    from the source rows inside them."""
    done = spark.read.schema(_SCHEMA).parquet(closed)
    last_end = done.select(F.max(_label_end())).first()[0]
    rows = spark.read.schema(schemas.PASSAGES).parquet(source)
    if last_end is not None:
        rows = rows.where(F.col("mdatumzeit") >= F.lit(last_end))
    tail = slice_counts(rows)
    if last_end is not None:
        tail = tail.where(_label_end() > F.lit(last_end))
    tail.write.mode("overwrite").parquet(out)


_SCHEMA = "plant string, cal_date date, status0 string, time_slice string, passages bigint"


def passage_slice_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Replays the passages through the stream, flushes what is still open
    and returns all windows."""
    base = sinks.fresh_location(spark, "passage_slice_stream")
    source = f"{root.rstrip('/')}/passages.parquet"
    run_slice_stream(spark, root, f"{base}/closed", f"{base}/checkpoint", as_of=R.AS_OF)
    flush_open_windows(spark, source, f"{base}/closed", f"{base}/open")
    closed = spark.read.schema(_SCHEMA).parquet(f"{base}/closed")
    return closed.unionByName(spark.read.schema(_SCHEMA).parquet(f"{base}/open")).select(*COLUMNS)
