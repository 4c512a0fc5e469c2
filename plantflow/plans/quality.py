"""Quality over whole vehicles: direct runs, measurement control, options that go
with failures, and the build history behind a complaint."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantflow import rules as R
from plantflow.operators import passages as P
from plantflow.plans import facts, gates, wip
from plantflow.session import scaling_session
from plantflow.sources import sinks
from plantflow.sources.tables import Tables

V = list(R.VEHICLE)
LEARNED_BEFORE = _dt.date(2025, 1, 1)
NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"
SIGMAS = 3
EPSILON = 1e-9
CHARACTERISTIC = ["werk", "result_name", "msr_value_id", "unit"]
NO_DAY = _dt.date(9999, 12, 31)


def finished_vehicles(passages: DataFrame, schedule: DataFrame) -> DataFrame:
    """Vehicles that passed final inspection without a diversion, with the plant
    and production day of their first such passage."""
    flags = facts.diversion_flags(passages.where(F.col("mdatumzeit").isNotNull()))
    diverted = P.at_checkpoints(P.valid(passages), R.DIVERSION_CHECKPOINTS).select(*V).distinct()
    final = flags.where((F.col("status0") == "Z900") & (F.col("is_zp8") == 1)).select(*V).distinct()
    final = final.join(diverted, V, "left_anti")
    rows = P.passage_rows(P.valid(passages).where(F.col("status0") == "Z900"), schedule).join(final, V, "left_semi")
    first = rows.groupBy(*V).agg(F.min(F.struct("mdatumzeit", "plant", "plant_date")).alias("first"))
    return first.select(*V, "first.plant", "first.plant_date")


def direct_run_rate(finished: DataFrame, gate_rows: DataFrame) -> DataFrame:
    """Share of finished vehicles that never failed at a gate, per plant and day."""
    failed = gate_rows.where((F.col("bhg") > 0) | (F.col("torque_bhg") > 0)).select(*V).distinct()
    marked = finished.join(failed.withColumn("failed", F.lit(1)), V, "left")
    days = marked.groupBy("plant", "plant_date").agg(
        F.count("*").alias("vehicles"), F.count(F.when(F.col("failed").isNull(), 1)).alias("direct"))
    return days.withColumn("direct_rate", F.col("direct") / F.col("vehicles"))


def same_characteristic(prefix: str) -> Column:
    """Whether a row's characteristic is the one in the columns with a prefix, a missing unit being one of its own."""
    same = F.lit(True)
    for c in CHARACTERISTIC:
        same = same & F.col(c).eqNullSafe(F.col(f"{prefix}{c}"))
    return same


def readings_of(measurements: DataFrame) -> DataFrame:
    """Distinct measurements whose value is a plain number, as ``reading``."""
    number = F.trim("value")
    return measurements.distinct().where(number.rlike(NUMBER)).select(
        *V, *CHARACTERISTIC[1:], "capture_time", F.to_date("capture_time").alias("cal_date"),
        number.cast("double").alias("reading"))


def measurement_control_chart(measurements: DataFrame, since: _dt.date = LEARNED_BEFORE) -> DataFrame:
    """Daily means and readings outside the limits learned from earlier readings.

    Values that are not plain numbers are no readings.  A measurement without a
    unit is a characteristic of its own.
    """
    readings = readings_of(measurements)
    past = readings.where(F.col("cal_date") < F.lit(since)).groupBy(*CHARACTERISTIC).agg(
        F.count("*").alias("n"), F.avg("reading").alias("centre"), F.stddev_samp("reading").alias("spread"))
    past = past.where("n > 1").select(*[F.col(c).alias(f"_{c}") for c in CHARACTERISTIC], "centre",
                                      (F.col("centre") - SIGMAS * F.col("spread")).alias("lower"),
                                      (F.col("centre") + SIGMAS * F.col("spread")).alias("upper"))
    out = (F.col("reading") < F.col("lower") - EPSILON) | (F.col("reading") > F.col("upper") + EPSILON)
    recent = readings.where(F.col("cal_date") >= F.lit(since)).join(past, same_characteristic("_"), "left")
    return recent.groupBy(*CHARACTERISTIC, "cal_date").agg(
        F.count("*").alias("readings"), F.avg("reading").alias("day_mean"), F.first("centre").alias("centre"),
        F.first("lower").alias("lower"), F.first("upper").alias("upper"), F.sum(out.cast("bigint")).alias("outside"))


def retest_before_shipping(measurements: DataFrame, in_progress: DataFrame) -> DataFrame:
    """Vehicles in progress whose latest reading of a characteristic fell on a day
    when some readings of it were out of limits.

    A later reading on a better day clears the vehicle for that characteristic.
    """
    suspect = measurement_control_chart(measurements).where("outside > 0").select(
        *[F.col(c).alias(f"_{c}") for c in (*CHARACTERISTIC, "cal_date")], "readings", "outside")
    latest = (readings_of(measurements).join(in_progress.select(*V).distinct(), V, "left_semi")
              .groupBy(*V, *CHARACTERISTIC[1:]).agg(F.max("capture_time").alias("last_reading")))
    same_day = same_characteristic("_") & (F.to_date("last_reading") == F.col("_cal_date"))
    return latest.join(suspect, same_day).select(*V, *CHARACTERISTIC[1:], "last_reading", "readings", "outside")


def option_failure_lift(orders: DataFrame, results: DataFrame) -> DataFrame:
    """Failure rate of each test with and without each vehicle option.

    Orders move to their vehicle's task as they are, without repeats, and are split
    into codes only there: the codes are many times as many rows as the orders.
    A vehicle with options also counts under the empty code, which no option has:
    what is counted there are all vehicles, so tests and options meet only once.
    """
    codes = F.split("pnrstring", " ")
    ordered = (orders.where(F.exists(codes, lambda code: code != ""))
               .select("werk", "spj", F.col("kanr0").alias("kanr"), "pnrstring").dropna(subset=V).distinct())
    options = ordered.repartition(*V).select(*V, F.explode(F.array_union(codes, F.array(F.lit("")))).alias("option")).distinct()
    tested = (results.where(F.col("result_value_id").isin(R.RESULT_PASS, R.RESULT_FAIL) & F.col("result_name").isNotNull())
              .groupBy(*V, "result_name").agg(F.max((F.col("result_value_id") == R.RESULT_FAIL).cast("bigint")).alias("fail")))
    rows = tested.join(options, V).groupBy("werk", "result_name", "option").agg(
        F.count("*").alias("tested"), F.sum("fail").alias("failed"))
    test = Window.partitionBy("werk", "result_name")
    totals = [F.max(F.when(F.col("option") == "", F.col(c))).over(test).alias(f"all_{c}") for c in ("tested", "failed")]
    rows = rows.select("*", *totals).where("option <> ''").select(
        "werk", "result_name", "option", "tested", "failed", (F.col("failed") / F.col("tested")).alias("fail_rate"),
        (F.col("all_tested") - F.col("tested")).alias("other_tested"),
        (F.col("all_failed") - F.col("failed")).alias("other_failed"))
    other_rate = F.when(F.col("other_failed") > 0, F.col("other_failed") / F.col("other_tested"))
    return rows.withColumn("lift", F.col("fail_rate") / other_rate)


def vehicle_events(t: Tables) -> DataFrame:
    """Every distinct event of every vehicle, whatever table reports it."""
    sources = [("passage", t.passages, "mdatumzeit", "status0", "geraetename3"),
               ("result", t.test_results, "capture_time", "result_name", "result_value_id"),
               ("check", t.vehicle_checks, "capture_time", "check_name", "check_value_id"),
               ("defect", t.defects, "defect_ts", "type_id", "defectstate"),
               ("scan", t.part_scans, "station_ts", "module", "meldekz")]
    parts = [df.select(*V, F.col(time).alias("event_time"), F.lit(name).alias("source"), F.col(code).alias("code"),
                       F.col(value).alias("value")) for name, df, time, code, value in sources]
    events = parts[0]
    for part in parts[1:]:
        events = events.unionByName(part)
    return events.distinct()


def vehicle_timeline(events: DataFrame) -> DataFrame:
    """Numbers each vehicle's events in time.

    Events are numbered within a day and moved on by the number of earlier ones,
    so a vehicle with a very long history is spread over its days.
    """
    keyed = events.withColumn("_day", F.coalesce(F.to_date("event_time"), F.lit(NO_DAY)))
    order = [F.col(c).asc_nulls_last() for c in ("event_time", "source", "code", "value")]
    numbered = keyed.withColumn("_n", F.row_number().over(Window.partitionBy(*V, "_day").orderBy(*order)))
    earlier = Window.partitionBy(*V).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = keyed.groupBy(*V, "_day").agg(F.count("*").alias("_events"))
    days = days.select(*V, "_day", F.coalesce(F.sum("_events").over(earlier), F.lit(0)).alias("_before"))
    return numbered.join(days, [*V, "_day"]).select(
        *V, (F.col("_before") + F.col("_n")).alias("event_no"), "event_time", "source", "code", "value")


# ---------------------------------------------------------------- jobs

def direct_run_rate_job(spark: SparkSession, root: str) -> DataFrame:
    # Gate rows compress to about a hundredth of what sorting them takes.
    g = gates.GateInputs(Tables(scaling_session(spark, part="2m"), root))
    return direct_run_rate(finished_vehicles(g.t.passages, g.t.plant_schedule), gates.history_gates(g))


def measurement_control_chart_job(spark: SparkSession, root: str) -> DataFrame:
    return measurement_control_chart(Tables(spark, root).test_measurements)


def retest_before_shipping_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return retest_before_shipping(t.test_measurements, wip.wip_buffer(t.passages, t.vehicle_orders, t.plant_schedule))


def option_failure_lift_job(spark: SparkSession, root: str) -> DataFrame:
    # A vehicle's codes take many times the room of its order, which is what is shuffled.
    t = Tables(scaling_session(spark, part="2m"), root)
    return option_failure_lift(t.vehicle_orders, t.test_results)


def vehicle_timeline_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the history of all vehicles as a table and reads it back."""
    timeline = vehicle_timeline(vehicle_events(Tables(spark, root)))
    target = sinks.fresh_location(spark, "vehicle_timeline")
    sinks.overwrite_table(timeline, target)
    return sinks.read_back(spark, target, schema=timeline.schema)
