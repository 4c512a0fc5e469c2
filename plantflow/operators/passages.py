"""Passage operators: validity, plant, checkpoint labels and production day.

These are the steps every shop-floor report starts from.  All of them are
narrow (row-local) except the production day, which joins one row per plant.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow import rules as R
from plantflow.functions import clock, plant as P


def valid(df: DataFrame, order_col: str = "knr1") -> DataFrame:
    """Production passages only: the order number is present and its third
    character is not ``9`` (test orders)."""
    return df.where(P.is_valid_order(order_col))


def at_checkpoints(df: DataFrame, statuses: Sequence[str], col: str = "status0") -> DataFrame:
    """Rows whose checkpoint is listed (case-sensitive)."""
    return df.where(F.col(col).isin(*statuses))


def with_plant(df: DataFrame, plant_rules: Sequence[R.PlantRule] = R.PLANT_RULES,
               out: str = "plant") -> DataFrame:
    """Adds the plant of each passage; the first matching site rule wins."""
    return df.withColumn(out, P.plant_of(plant_rules))


def with_labels(df: DataFrame, names: Mapping[str, str] = R.REPORTING_NAMES,
                shops: Mapping[str, str] = R.SHOPS) -> DataFrame:
    """Adds the shop letter ``status0_s`` and reporting name ``status0_t``."""
    return df.withColumn("status0_s", P.shop_of("status0", shops)) \
             .withColumn("status0_t", P.reporting_name("status0", names))


def schedule_periods(schedule: DataFrame) -> DataFrame:
    """One row per plant with all periods of its effective-dated schedule."""
    period = F.struct("start_date", "end_date", F.col("start_time").alias("day_start"), F.col("end_time").alias("day_end"))
    return (schedule.where(F.col("start_date") <= F.col("end_date"))
            .groupBy(F.col("factory").alias("_sched_plant")).agg(F.sort_array(F.collect_list(period)).alias("_periods")))


def with_production_day(df: DataFrame, schedule: DataFrame, ts: str = "mdatumzeit",
                        plant: str = "plant", out: str = "plant_date") -> DataFrame:
    """Adds the production day of ``ts`` under the plant's schedule.

    The production day is the calendar date when the clock time is at or after
    the scheduled start of the day, else the day before; with no covering
    schedule row it is always the day before.  ``day_start`` and ``day_end``
    carry the matching row's times (NULL without one).  An overlap of schedule
    rows yields one output row per covering row.

    Each row gets its plant's periods and looks its own day up among them, so a
    period without an end costs no more than one of a day.
    """
    keyed = df.withColumn("_cal_day", F.to_date(F.col(ts)))
    periods = schedule_periods(schedule)
    joined = keyed.join(periods, keyed[plant] == periods["_sched_plant"], "left")
    covering = F.filter("_periods", lambda p: F.col("_cal_day").between(p["start_date"], p["end_date"]))
    joined = joined.select(*keyed.columns, F.explode_outer(covering).alias("_period"))
    joined = joined.select(*keyed.columns, "_period.day_start", "_period.day_end")
    start = clock.hhmm_minutes("day_start")
    secs = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    day = F.when(secs >= start * 60, F.col("_cal_day")).otherwise(F.date_sub("_cal_day", 1))
    return joined.withColumn(out, day).drop("_cal_day")


def passage_rows(passages: DataFrame, schedule: DataFrame) -> DataFrame:
    """Passages with a plant and a production day (``plant_date``)."""
    df = with_plant(passages).where(F.col("plant").isNotNull() & F.col("mdatumzeit").isNotNull())
    return with_production_day(df, schedule)


def latest_schedule(schedule: DataFrame) -> DataFrame:
    """The schedule row with the latest start date per plant, even a future one."""
    best = schedule.groupBy("factory").agg(
        F.max_by(F.struct("start_time", "end_time"),
                 F.struct("start_date", "end_date", "start_time")).alias("s"))
    return best.select(F.col("factory").alias("plant"),
                       F.col("s.start_time").alias("start_time"),
                       F.col("s.end_time").alias("end_time"))
