"""Shift calendar and output per shift segment.

Shift headers and segments are small, dated per shop and day; passages are
matched to segments with an equi-join on (plant, shop letter, day) against
the segment rows expanded to the calendar days they touch, plus a time-range
condition, so the large side is never shuffled against a range predicate.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow import rules as R
from plantflow.functions import clock, text
from plantflow.functions import plant as PL
from plantflow.operators import joins as J
from plantflow.operators import passages as P
from plantflow.sources import sinks
from plantflow.sources.tables import Tables

V = list(R.VEHICLE)


def shop_letter(shop: str = "shopname"):
    """The 4th character of the shop name if it is A, B or P, else the 5th if so."""
    c4 = F.substring(shop, 4, 1)
    c5 = F.substring(shop, 5, 1)
    return F.when(c4.isin("A", "B", "P"), c4).when(c5.isin("A", "B", "P"), c5)


def shift_calendar(segments: DataFrame, days: DataFrame,
                   since: _dt.date = _dt.date(2024, 12, 1)) -> DataFrame:
    """Dated shift segments with start and end timestamps, working hours and
    cleaned names (repeats kept)."""
    d = days.where(F.col("shiftdate") >= F.lit(since))
    df = segments.join(d, ["werk", "shiftid"], "inner")
    day = F.to_timestamp_ntz(F.col("shiftdate"))
    start = F.timestamp_add("SECOND", clock.hhmmss_seconds("starttime"), day)
    end0 = F.timestamp_add("SECOND", clock.hhmmss_seconds("endtime"), day)
    end = F.when(clock.hhmmss_seconds("endtime") <= clock.hhmmss_seconds("starttime"),
                 F.timestamp_add("DAY", F.lit(1), end0)).otherwise(end0)
    df = df.withColumn("start_time", start).withColumn("end_time", end)
    hours = clock.hours_between("start_time", "end_time")
    working = F.round(F.when(hours > R.SHIFT_BREAK_OVER_HOURS, hours - R.SHIFT_BREAK_HOURS)
                      .otherwise(hours), 2)
    pfh2 = F.col("plantcode") == "PFH2"
    override = F.col("shopname").isin(*R.SHIFT_SHOP_OVERRIDES)
    plant = F.when(pfh2 & override, F.lit("CPH1")).otherwise(PL.lookup("plantcode", R.SHIFT_PLANTS))
    factory = (F.when(F.col("plantcode") == "PFH1", F.lit("PFH1"))
                .when(pfh2 & override, F.lit("PFH1"))
                .when(pfh2, F.lit("PFH2"))
                .otherwise(F.coalesce(PL.lookup("shopname", R.SHIFT_LINE_SHOPS), F.col("plantcode"))))
    return df.select(
        "werk", "shiftid", plant.alias("plant"), factory.alias("factory"), "plantcode", "shopname",
        shop_letter().alias("shopname_t"), "seqno", "starttime", "endtime",
        working.alias("workinghours"), "start_time", "end_time", "shiftname",
        text.strip_markers("shiftname", R.SHIFT_NAME_STRIP_ANYWHERE, R.SHIFT_NAME_STRIP_INNER)
        .alias("shiftname_new"), "isneedbreak", "shiftdate")


SEGMENT_KEY = ["plant", "shopname", "shiftid", "seqno", "shiftdate"]


def shift_output(passages: DataFrame, calendar: DataFrame) -> DataFrame:
    """Vehicles and passages completed in each dated shift segment."""
    segs = calendar.select(*SEGMENT_KEY, "shopname_t", "start_time", "end_time",
                           "workinghours").distinct()
    # Each segment touches at most two calendar days (it lasts at most 24 h).
    seg_days = segs.withColumn("_day", F.explode(F.sequence(
        F.to_date("start_time"), F.to_date(F.timestamp_add("MICROSECOND", F.lit(-1), F.col("end_time"))))))
    letter = PL.lookup("status0", R.SHIFT_OUTPUT_CHECKPOINTS)
    p = P.with_plant(passages).where(F.col("plant").isNotNull() & F.col("mdatumzeit").isNotNull()) \
        .withColumn("shopname_t", letter).where(F.col("shopname_t").isNotNull()) \
        .withColumn("_day", F.to_date("mdatumzeit")).select("plant", "shopname_t", "_day", "mdatumzeit", *V)
    sd = seg_days
    hits = p.join(sd, ["plant", "shopname_t", "_day"], "inner") \
            .where((F.col("mdatumzeit") >= F.col("start_time")) & (F.col("mdatumzeit") < F.col("end_time")))
    counts = hits.groupBy(*SEGMENT_KEY).agg(
        F.count(F.lit(1)).alias("passages"),
        F.count_distinct(*V).alias("vehicles"))
    out = segs.join(counts, SEGMENT_KEY, "left")
    return out.select(*SEGMENT_KEY[:4], "shiftdate", "start_time", "end_time",
                      F.coalesce("vehicles", F.lit(0)).cast("bigint").alias("vehicles"),
                      F.coalesce("passages", F.lit(0)).cast("bigint").alias("passages"),
                      F.when(F.col("workinghours") > 0,
                             F.coalesce("passages", F.lit(0)) / F.col("workinghours")).alias("per_hour"))


def shift_calendar_job(spark: SparkSession, root: str, source: str = "all") -> DataFrame:
    """Writes the calendar into (source, shiftdate) partitions and reads it back."""
    t = Tables(spark, root)
    cal = shift_calendar(t.shift_segments, t.shift_days)
    tagged = cal.withColumn("source", F.lit(source))
    target = sinks.fresh_location(spark, "shift_calendar")
    sinks.overwrite_partitions(tagged, target, ["source", "shiftdate"])
    return sinks.read_back(spark, target, schema=tagged.schema).select(*cal.columns)


def shift_output_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return shift_output(t.passages, shift_calendar(t.shift_segments, t.shift_days))
