"""Operational reports over passages, orders, results and defects.

All are grouped aggregates (combined map-side before the shuffle) or windows
whose partitions include a day, so no single busy vehicle or checkpoint has
to fit in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantflow import rules as R
from plantflow.functions import plant as PL
from plantflow.operators import joins as J
from plantflow.operators import passages as P
from plantflow.operators.ranking import previous_row
from plantflow.sources.tables import Tables

V = list(R.VEHICLE)

# Reporting names counted by the daily throughput report.
THROUGHPUT_NAMES = {"R500": "ZP5", "L500": "ZP5A", "M100": "M01", "Z700": "ZP7",
                    "Z900": "ZP8", "V900": "V900"}


def daily_throughput(passages: DataFrame, schedule: DataFrame) -> DataFrame:
    """Vehicles and passages per plant, production day and reporting checkpoint."""
    df = P.valid(passages).withColumn("status0_t", PL.lookup("status0", THROUGHPUT_NAMES))
    df = P.with_plant(df).where(F.col("plant").isNotNull() & F.col("mdatumzeit").isNotNull()
                                & F.col("status0_t").isNotNull())
    df = P.with_production_day(df, schedule, out="cal_date")
    return df.groupBy("plant", "cal_date", "status0_t").agg(
        F.count_distinct(*V).alias("vehicles"), F.count(F.lit(1)).alias("passages"))


def orphan_passages(passages: DataFrame, orders: DataFrame) -> DataFrame:
    """Valid passages whose order is missing, per site, day and checkpoint."""
    keys = orders.select("werk", "spj", F.col("knr").alias("knr1")).distinct()
    orphans = P.valid(passages).join(keys, ["werk", "spj", "knr1"], "left_anti")
    return orphans.groupBy("werk", F.to_date("mdatumzeit").alias("cal_date"), "status0").agg(
        F.count(F.lit(1)).alias("orphans"), F.count_distinct(*V).alias("vehicles"))


def duplicate_passages_report(passages: DataFrame) -> DataFrame:
    """Rows delivered more than once (all columns equal, NULLs equal) per site and day."""
    copies = passages.groupBy(*passages.columns).agg(F.count(F.lit(1)).alias("_n"))
    out = copies.groupBy("werk", "mdatum").agg(F.sum("_n").alias("total_rows"),
                                               F.count(F.lit(1)).alias("distinct_rows"))
    return out.withColumn("extra_copies", F.col("total_rows") - F.col("distinct_rows"))


def defect_location_grid(defects: DataFrame, cell_mm: float = 100.0) -> DataFrame:
    """Defects and open defects per site, type and body-coordinate cell."""
    df = defects.where(F.col("coordinate_x").isNotNull() & F.col("coordinate_y").isNotNull())
    df = df.withColumn("cell_x", F.floor(F.col("coordinate_x") / cell_mm).cast("bigint")) \
           .withColumn("cell_y", F.floor(F.col("coordinate_y") / cell_mm).cast("bigint"))
    return df.groupBy("werk", "type_id", "cell_x", "cell_y").agg(
        F.count(F.lit(1)).alias("defects"),
        F.count(F.when(~F.col("defectstate").eqNullSafe("2"), 1)).alias("open_defects"))


def defect_pareto(defects: DataFrame, texts: DataFrame, top: int = 10) -> DataFrame:
    """The most frequent defect types per site and month, with labels and shares."""
    labels = J.texts(texts, kind="DEFTYPE", lang="zh").groupBy("werk", "id") \
        .agg(F.min("text_ascii").alias("type_text"))
    df = defects.withColumn("month_start", F.trunc(F.to_date("defect_ts"), "month"))
    counts = df.groupBy("werk", "month_start", "type_id").agg(F.count(F.lit(1)).alias("defects"))
    w = Window.partitionBy("werk", "month_start")
    ranked = counts.withColumn("type_rank", F.row_number().over(
        w.orderBy(F.col("defects").desc(), F.col("type_id").asc_nulls_last()))) \
        .withColumn("share", F.col("defects") / F.sum("defects").over(w)) \
        .where(F.col("type_rank") <= top)
    lab = labels.select(F.col("werk").alias("_w"), F.col("id").alias("_id"), "type_text")
    out = ranked.join(lab, (ranked["werk"] == lab["_w"]) & (ranked["type_id"] == lab["_id"]), "left")
    return out.select("werk", "month_start", "type_id", "type_text", "defects", "type_rank", "share")


def defect_repair_time(defects: DataFrame) -> DataFrame:
    """Closed defects per site, type and month with mean and longest hours to close."""
    df = defects.where((F.col("defectstate") == "2") & F.col("defectclose_ts").isNotNull()
                       & (F.col("defectclose_ts") >= F.col("defect_ts")))
    hours = F.timestamp_diff("MICROSECOND", F.col("defect_ts"), F.col("defectclose_ts")) / F.lit(3.6e9)
    df = df.withColumn("_h", hours).withColumn("month_start", F.trunc(F.to_date("defect_ts"), "month"))
    return df.groupBy("werk", "type_id", "month_start").agg(
        F.count(F.lit(1)).alias("closed"), F.avg("_h").alias("mean_hours"), F.max("_h").alias("max_hours"))


def station_cycle_time(passages: DataFrame) -> DataFrame:
    """Spacing in seconds between consecutive distinct passage times per site,
    checkpoint and day."""
    df = passages.where(F.col("mdatumzeit").isNotNull()) \
        .select("werk", "status0", F.to_date("mdatumzeit").alias("cal_date"), "mdatumzeit").distinct()
    w = Window.partitionBy("werk", "status0", "cal_date").orderBy("mdatumzeit")
    gap = F.timestamp_diff("MICROSECOND", F.lag("mdatumzeit").over(w), F.col("mdatumzeit")) / F.lit(1e6)
    df = df.withColumn("_gap", gap)
    return df.groupBy("werk", "status0", "cal_date").agg(
        F.count(F.lit(1)).alias("passages"), F.avg("_gap").alias("mean_gap_s"),
        F.max("_gap").cast("double").alias("max_gap_s"))


def model_mix_daily(passages: DataFrame, orders: DataFrame, models: DataFrame,
                    schedule: DataFrame) -> DataFrame:
    """Share of each model series among vehicles starting assembly per plant and day."""
    df = P.at_checkpoints(P.valid(passages), ["M100"])
    df = P.with_plant(df).where(F.col("plant").isNotNull() & F.col("mdatumzeit").isNotNull())
    df = P.with_production_day(df, schedule, out="cal_date")
    df = J.attach_order(df, orders, ["modell"])
    df = J.lookup_model(df, models)
    veh = df.select("plant", "cal_date", "series_name", *V).distinct()
    per_series = veh.groupBy("plant", "cal_date", "series_name").agg(F.count(F.lit(1)).alias("vehicles"))
    per_day = veh.select("plant", "cal_date", *V).distinct().groupBy("plant", "cal_date") \
        .agg(F.count(F.lit(1)).alias("_day_vehicles"))
    out = per_series.join(per_day, ["plant", "cal_date"])
    return out.select("plant", "cal_date", "series_name", "vehicles",
                      (F.col("vehicles") / F.col("_day_vehicles")).alias("share"))


def retest_rate(results: DataFrame) -> DataFrame:
    """Vehicles tested, failed and recovered per site, test and month."""
    df = results.withColumn("month_start", F.trunc(F.to_date("capture_time"), "month"))
    fail = (F.col("result_value_id") == R.RESULT_FAIL).cast("int")
    per_vehicle = df.groupBy("werk", "result_name", "month_start", *V).agg(
        F.max(F.coalesce(fail, F.lit(0))).alias("_failed"),
        F.max_by(F.col("result_value_id"), F.struct("capture_time", F.coalesce(fail, F.lit(0)))).alias("_last"))
    return per_vehicle.groupBy("werk", "result_name", "month_start").agg(
        F.count(F.lit(1)).alias("tested"),
        F.sum("_failed").alias("failed"),
        F.count(F.when((F.col("_failed") == 1) & (F.col("_last") == R.RESULT_PASS), 1)).alias("recovered"),
    ).withColumn("failed", F.col("failed").cast("bigint")) \
     .withColumn("fail_rate", F.col("failed") / F.col("tested"))


def route_order_breaches(passages: DataFrame, route=R.STANDARD_ROUTE) -> DataFrame:
    """Consecutive passages of a vehicle that run backwards along the route."""
    idx = F.array_position(F.array(*[F.lit(s) for s in route]), F.col("status0"))
    df = passages.where(F.col("status0").isin(*route)).select(*V, "status0", "mdatumzeit").distinct()
    df = previous_row(df, V, "mdatumzeit", "status0", ["status0", "mdatumzeit"])
    prev_idx = F.array_position(F.array(*[F.lit(s) for s in route]), F.col("prev_status0"))
    return df.where(F.col("prev_status0").isNotNull() & (idx < prev_idx)).select(
        *V, F.col("prev_status0").alias("from_status"), F.col("status0").alias("to_status"),
        F.col("prev_mdatumzeit").alias("from_time"), F.col("mdatumzeit").alias("to_time")).distinct()


def body_to_ship_lead_time(passages: DataFrame) -> DataFrame:
    """Hours from a vehicle's first R100 to its first V900 at or after it."""
    df = P.valid(passages).where(F.col("mdatumzeit").isNotNull())
    r100 = df.where(F.col("status0") == "R100").groupBy(*V).agg(F.min("mdatumzeit").alias("r100_time"))
    v900 = P.with_plant(df.where(F.col("status0") == "V900")).select(*V, "mdatumzeit", "plant")
    pairs = v900.join(r100, V).where(F.col("mdatumzeit") >= F.col("r100_time"))
    first = pairs.groupBy(*V, "r100_time").agg(F.min(F.struct("mdatumzeit", "plant")).alias("_v"))
    hours = F.timestamp_diff("MICROSECOND", F.col("r100_time"), F.col("_v.mdatumzeit")) / F.lit(3.6e9)
    return first.select(*V, F.col("_v.plant").alias("plant"), "r100_time",
                        F.col("_v.mdatumzeit").alias("v900_time"), hours.alias("lead_hours"))


def lead_time_quantiles(lead: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of lead time per plant."""
    q = F.percentile_approx("lead_hours", [0.5, 0.9, 0.99], accuracy)
    return lead.groupBy("plant").agg(F.count(F.lit(1)).alias("vehicles"), q.alias("_q")).select(
        "plant", "vehicles", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


def approx_daily_vehicles(passages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct vehicles per plant and calendar day (HyperLogLog++)."""
    df = P.with_plant(passages).where(F.col("plant").isNotNull() & F.col("mdatumzeit").isNotNull())
    return df.groupBy("plant", F.to_date("mdatumzeit").alias("cal_date")).agg(
        F.approx_count_distinct(F.xxhash64(*V), rsd).cast("double").alias("vehicles"))


def audit_sample(passages: DataFrame, schedule: DataFrame, seed: int = 42,
                 fraction: float = 0.01) -> DataFrame:
    """A repeatable random sample of ceil(n * fraction) distinct vehicles per
    plant and production day among those finishing Z700."""
    df = P.at_checkpoints(P.valid(passages), ["Z700"])
    df = P.with_plant(df).where(F.col("plant").isNotNull() & F.col("mdatumzeit").isNotNull())
    df = P.with_production_day(df, schedule, out="cal_date")
    veh = df.select("plant", "cal_date", *V).distinct() \
        .withColumn("_r", F.xxhash64(F.lit(seed), *V))
    w = Window.partitionBy("plant", "cal_date")
    ranked = veh.withColumn("_n", F.count(F.lit(1)).over(w)) \
                .withColumn("_k", F.row_number().over(w.orderBy("_r", *V)))
    return ranked.where(F.col("_k") <= F.ceil(F.col("_n") * fraction)).select("plant", "cal_date", *V)


# ---------------------------------------------------------------- jobs

def daily_throughput_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return daily_throughput(t.passages, t.plant_schedule)


def orphan_passages_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orphan_passages(t.passages, t.vehicle_orders)


def duplicate_passages_report_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_passages_report(Tables(spark, root).passages)


def defect_location_grid_job(spark: SparkSession, root: str) -> DataFrame:
    return defect_location_grid(Tables(spark, root).defects)


def defect_pareto_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return defect_pareto(t.defects, t.quality_texts)


def defect_repair_time_job(spark: SparkSession, root: str) -> DataFrame:
    return defect_repair_time(Tables(spark, root).defects)


def station_cycle_time_job(spark: SparkSession, root: str) -> DataFrame:
    return station_cycle_time(Tables(spark, root).passages)


def model_mix_daily_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return model_mix_daily(t.passages, t.vehicle_orders, t.model_catalog, t.plant_schedule)


def retest_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return retest_rate(Tables(spark, root).test_results)


def route_order_breaches_job(spark: SparkSession, root: str) -> DataFrame:
    return route_order_breaches(Tables(spark, root).passages)


def body_to_ship_lead_time_job(spark: SparkSession, root: str) -> DataFrame:
    return body_to_ship_lead_time(Tables(spark, root).passages)


def lead_time_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return lead_time_quantiles(body_to_ship_lead_time(Tables(spark, root).passages))


def approx_daily_vehicles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_vehicles(Tables(spark, root).passages)


def audit_sample_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audit_sample(t.passages, t.plant_schedule)
