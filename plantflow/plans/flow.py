"""How vehicles move between shops: kept sequences and expected completion."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantflow import rules as R
from plantflow.operators import passages as P
from plantflow.plans import wip
from plantflow.sources.tables import Tables

V = list(R.VEHICLE)


def _hours(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(3_600_000_000.0)


def sequence_stability(passages: DataFrame) -> DataFrame:
    """How well assembly keeps the order in which bodies left the paint shop.

    A vehicle counts on the day of its first M100 after its first L500.  Pairs in
    swapped order are counted bit by bit: two numbers are in the wrong order if,
    at the highest bit in which they differ, the one that comes first has it set.
    Each vehicle so meets a running sum per bit, never every other vehicle.
    """
    rows = P.with_plant(P.valid(passages)).where(F.col("plant").isNotNull() & F.col("mdatumzeit").isNotNull())
    left = rows.where("status0 = 'L500'").groupBy("plant", *V).agg(F.min("mdatumzeit").alias("left_paint"))
    entered = (rows.where("status0 = 'M100'").join(left, ["plant", *V]).where("mdatumzeit >= left_paint")
               .groupBy("plant", *V, "left_paint").agg(F.min("mdatumzeit").alias("entered"))
               .withColumn("cal_date", F.to_date("entered")))
    day = ["plant", "cal_date"]

    def number(time: str) -> Column:
        return F.row_number().over(Window.partitionBy(*day).orderBy(time, *V)).cast("long")

    numbered = (entered.select(*day, *V, "left_paint", number("entered").alias("place"))
                .select(*day, "place", number("left_paint").alias("before")))
    shift = F.abs(F.col("place") - F.col("before"))
    days = numbered.groupBy(*day).agg(
        F.count("*").alias("vehicles"), F.count_if(shift == 0).alias("in_place"), F.avg(shift).alias("mean_shift"),
        F.max(shift).alias("max_shift"))
    bits = (numbered.join(days.select(*day, F.length(F.bin("vehicles")).alias("bits")), day)
            .select(*day, "place", "before", F.explode(F.sequence(F.lit(0), F.col("bits") - 1)).alias("bit"))
            .select(*day, "place", "bit", F.expr("shiftright(before, bit) & 1").alias("is_set"),
                    F.expr("shiftright(before, bit + 1)").alias("higher")))
    ahead = Window.partitionBy(*day, "bit", "higher").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    swapped = (bits.select(*day, "is_set", F.sum("is_set").over(ahead).alias("larger_ahead")).groupBy(*day)
               .agg(F.coalesce(F.sum(F.when(F.col("is_set") == 0, F.col("larger_ahead"))), F.lit(0)).alias("swapped_pairs")))
    return days.join(swapped, day)


def completion_forecast(counted: DataFrame, aging: DataFrame) -> DataFrame:
    """Hours that vehicles in progress still need to final inspection.

    ``counted`` holds the passages of all vehicles with their plants, ``aging``
    the latest milestone of those in progress.  The typical time is the median of
    what earlier vehicles took from the same milestone in the same plant.
    """
    names = {status: column[:-len("_time")] for status, column in R.MILESTONES if status not in ("Z900", R.SHIP_CHECKPOINT)}
    done = counted.where("status0 = 'Z900'").groupBy("plant", *V).agg(F.min("mdatumzeit").alias("done"))
    taken = (counted.where(F.col("status0").isin(*names)).join(done, ["plant", *V]).where("mdatumzeit < done")
             .groupBy("plant", *V, "status0", "done").agg(F.max("mdatumzeit").alias("passed"))
             .withColumn("hours", _hours(F.col("passed"), F.col("done"))))
    # Equal times are counted first, so the median holds each distinct one only once.
    name = F.element_at(F.create_map(*[F.lit(x) for pair in names.items() for x in pair]), F.col("status0"))
    typical = (taken.groupBy("plant", name.alias("last_milestone"), "hours").agg(F.count("*").alias("n"))
               .groupBy("plant", "last_milestone").agg(F.sum("n").alias("finished"),
                                                       F.percentile("hours", 0.5, F.col("n")).alias("typical_hours")))
    return (aging.where(F.col("last_milestone").isin(*names.values())).join(typical, ["plant", "last_milestone"], "left")
            .select(*V, "plant", "last_milestone", "age_hours", F.coalesce("finished", F.lit(0)).alias("finished"),
                    "typical_hours", (F.col("typical_hours") - F.col("age_hours")).alias("remaining_hours")))


def sequence_stability_job(spark: SparkSession, root: str) -> DataFrame:
    return sequence_stability(Tables(spark, root).passages)


def completion_forecast_job(spark: SparkSession, root: str, as_of: _dt.datetime = R.AS_OF) -> DataFrame:
    t = Tables(spark, root)
    buffer = wip.wip_buffer(t.passages, t.vehicle_orders, t.plant_schedule)
    return completion_forecast(wip.counted_passages(t.passages, t.vehicle_orders), wip.wip_aging(buffer, as_of))
