"""Line-stop sessions: runs of continuous flow at each checkpoint.

A new session starts where the gap to the previous passage time at the same
site and checkpoint exceeds 30 minutes.  The stream keeps open sessions in
checkpointed state (Spark session windows with a watermark) and appends each
session once it has closed.  The gap before a session is derived when the
session table is read, from the previous session's end, so the stream itself
needs no cross-session state.

The batch form numbers sessions per key and day and carries the session
count across days from a small per-day summary, so a checkpoint with a whole
site's traffic is never one window partition.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantflow import rules as R
from plantflow import schemas
from plantflow.operators.ranking import previous_row
from plantflow.sources import sinks
from plantflow.streaming.common import read_stream, wall_clock, watermark_ms, with_event_time

KEYS = ["werk", "status0"]
GAP_MINUTES = 30
LATENESS = "12 days"
COLUMNS = ["werk", "status0", "session_start", "session_end", "passages", "gap_before_min"]


def session_rows(passages: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Sessions (start, end, passages) of a batch of passages, without gaps."""
    df = passages.where(F.col("mdatumzeit").isNotNull()).select(*KEYS, "mdatumzeit")
    prev = previous_row(df, KEYS, "mdatumzeit", "mdatumzeit", ["mdatumzeit"])
    gap = F.timestamp_diff("MICROSECOND", F.col("prev_mdatumzeit"), F.col("mdatumzeit"))
    starts = prev.withColumn("_new", F.when(F.col("prev_mdatumzeit").isNull()
                                            | (gap > gap_minutes * 60_000_000), 1).otherwise(0)) \
                 .withColumn("_day", F.to_date("mdatumzeit"))
    # Session number: starts so far within the day plus starts of earlier days.
    w = Window.partitionBy(*KEYS, "_day").orderBy("mdatumzeit").rowsBetween(Window.unboundedPreceding, 0)
    starts = starts.withColumn("_local", F.sum("_new").over(w))
    per_day = starts.groupBy(*KEYS, "_day").agg(F.sum("_new").alias("_n"))
    wd = Window.partitionBy(*KEYS).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.withColumn("_off", F.coalesce(F.sum("_n").over(wd), F.lit(0))).drop("_n")
    numbered = starts.join(offsets, [*KEYS, "_day"]).withColumn("_sid", F.col("_off") + F.col("_local"))
    return numbered.groupBy(*KEYS, "_sid").agg(
        F.min("mdatumzeit").alias("session_start"), F.max("mdatumzeit").alias("session_end"),
        F.count(F.lit(1)).alias("passages")).drop("_sid")


def with_gaps(sessions: DataFrame) -> DataFrame:
    """Adds the minutes since the previous session's end at the same key."""
    w = Window.partitionBy(*KEYS).orderBy("session_start")
    gap = F.timestamp_diff("MICROSECOND", F.lag("session_end").over(w), F.col("session_start")) / F.lit(6e7)
    return sessions.withColumn("gap_before_min", gap).select(*COLUMNS)


def line_stop_sessions(passages: DataFrame) -> DataFrame:
    """Sessions with their gaps, computed in batch."""
    return with_gaps(session_rows(passages))


def session_stream(passages: DataFrame, gap_minutes: int = GAP_MINUTES,
                   lateness: str = LATENESS, as_of: _dt.datetime | None = None) -> DataFrame:
    """Closed sessions of a streaming passage DataFrame."""
    # A gap of exactly the limit still continues the session, so the window
    # gap is the limit plus one microsecond.
    df = with_event_time(passages.where(F.col("mdatumzeit").isNotNull()), "mdatumzeit", lateness, as_of)
    gap = f"{gap_minutes * 60 * 1_000_000 + 1} microseconds"
    agg = df.groupBy(*KEYS, F.session_window("_ev", gap)).agg(
        F.min("_ev").alias("_a"), F.max("_ev").alias("_b"), F.count(F.lit(1)).alias("passages"))
    return agg.select(*KEYS, wall_clock(F.col("_a")).alias("session_start"),
                      wall_clock(F.col("_b")).alias("session_end"), "passages")


def run_session_stream(spark: SparkSession, root: str, sink: str, checkpoint: str,
                       as_of: _dt.datetime | None = None) -> int | None:
    """Appends closed sessions from a bounded replay of the passages below ``root``; returns
    the final watermark (epoch ms)."""
    # A busy checkpoint's rows become sessions where they are read, before they meet.
    spark.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    stream = read_stream(spark, root, "passages", schemas.PASSAGES)
    query = (session_stream(stream, as_of=as_of).writeStream.outputMode("append").format("parquet")
             .option("path", sink).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return watermark_ms(query)


_SCHEMA = ("werk string, status0 string, session_start timestamp_ntz, "
           "session_end timestamp_ntz, passages bigint")


def flush_open_sessions(spark: SparkSession, source: str, closed: str, out: str) -> None:
    """Writes to ``out`` the sessions still open at the end of a bounded
    replay: those made of rows later than the last closed session of their key."""
    rows = spark.read.schema(schemas.PASSAGES).parquet(source).where(F.col("mdatumzeit").isNotNull())
    done = spark.read.schema(_SCHEMA).parquet(closed)
    last = done.groupBy(*KEYS).agg(F.max("session_end").alias("_last"))
    tail = rows.join(last, KEYS, "left").where(F.col("_last").isNull() | (F.col("mdatumzeit") > F.col("_last")))
    session_rows(tail.drop("_last")).write.mode("overwrite").parquet(out)


def line_stop_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    """Replays the passages through the session stream, flushes the open
    sessions and returns all sessions with their gaps."""
    base = sinks.fresh_location(spark, "line_stop_sessions")
    source = f"{root.rstrip('/')}/passages.parquet"
    run_session_stream(spark, root, f"{base}/closed", f"{base}/checkpoint", as_of=R.AS_OF)
    flush_open_sessions(spark, source, f"{base}/closed", f"{base}/open")
    closed = spark.read.schema(_SCHEMA).parquet(f"{base}/closed")
    return with_gaps(closed.unionByName(spark.read.schema(_SCHEMA).parquet(f"{base}/open")))
