"""Fact tables: labelled passages, results, checks, defects and open scans.

Each function takes DataFrames and returns a lazy DataFrame; the ``*_job``
functions read the tables under one folder and, where the fact is a stored
table, write it with the required overwrite semantics and return what they
read back.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow import rules as R
from plantflow.functions import clock, text
from plantflow.functions import plant as PL
from plantflow.operators import joins as J
from plantflow.operators import passages as P
from plantflow.operators.ranking import first_rows, number_rows
from plantflow.sources import sinks
from plantflow.sources.tables import Tables, register_sources, scan_table

V = list(R.VEHICLE)


# ---------------------------------------------------------------- passages

def passage_labels(passages: DataFrame) -> DataFrame:
    """Valid passages of the fact checkpoints with plant, shop and reporting name."""
    df = P.at_checkpoints(P.valid(passages), R.FACT_CHECKPOINTS)
    df = P.with_labels(P.with_plant(df))
    return df.select(*V, "status0", "mdatumzeit", "plant", "status0_s", "status0_t")


def passage_production_day(passages: DataFrame, schedule: DataFrame) -> DataFrame:
    """Every passage with a plant and a time, with its production day and the
    schedule row's start and end time."""
    df = P.passage_rows(passages, schedule)
    return df.select(*V, "status0", "mdatumzeit", "plant", F.col("plant_date").alias("cal_date"),
                     F.col("day_start").alias("start_time"), F.col("day_end").alias("end_time"))


def passage_repeat_numbering(passages: DataFrame, schedule: DataFrame) -> DataFrame:
    """Numbers repeated passages within (vehicle, reporting name, production day)."""
    df = P.at_checkpoints(P.valid(passages), R.FACT_CHECKPOINTS)
    df = P.with_production_day(P.with_plant(df), schedule, out="cal_date")
    df = df.withColumn("status0_t", PL.reporting_name("status0"))
    df = number_rows(df, [*V, "status0_t", "cal_date"],
                     ["mzeit", "mdatumzeit", "status0", "geraetename3"])
    return df.select(*V, "status0", "mdatumzeit", "mzeit", "cal_date", F.col("rn").cast("int"))


def diversion_flags(passages: DataFrame) -> DataFrame:
    """Z900 passages of vehicles that were diverted (any Z897/Z898/Z89X
    passage) get ``z89x_flag`` 0; ``is_zp8`` marks final-inspection rows that
    count."""
    df = P.valid(passages)
    diverted = (P.at_checkpoints(df, R.DIVERSION_CHECKPOINTS).select(*V).distinct()
                .withColumn("_diverted", F.lit(1)))
    flagged = df.join(diverted, V, "left")
    flag = F.when((F.col("status0") == "Z900") & F.col("_diverted").isNotNull(), 0).otherwise(1)
    name = PL.reporting_name("status0")
    return flagged.select(
        *V, "status0", "mdatumzeit", name.alias("status0_t"), flag.cast("int").alias("z89x_flag"),
        F.when((flag == 1) & name.isin("ZP8", "Z89X"), 1).otherwise(0).cast("int").alias("is_zp8"))


def line_propagation(passages: DataFrame) -> DataFrame:
    """CPA3 assembly-shop passages with every line the vehicle was seen on at M100."""
    cpa3 = passages.where((F.col("werk") == "78") & F.col("fanlage2").contains("CP3"))
    line = PL.lookup("anlbgr3", R.CPA3_ASSEMBLY_LINES)
    lines = (cpa3.where(F.col("status0") == "M100").select(*V, line.alias("factory"))
             .where(F.col("factory").isNotNull()).distinct())
    shop_a = [k for k, v in R.SHOPS.items() if v == "A"]
    rows = P.at_checkpoints(cpa3, shop_a)
    return rows.join(lines, V, "inner").select(*V, "status0", "mdatumzeit", "factory")


# ---------------------------------------------------------------- orders

def vin_assembly(orders: DataFrame) -> DataFrame:
    """VIN of each order from its seven fragments (NULL if one is missing)."""
    return J.distinct_orders(orders).select("werk", "spj", "knr", "kanr0", text.vin().alias("vin"))


def model_lookup(orders: DataFrame, models: DataFrame) -> DataFrame:
    """Series name and brand of each order's trimmed model code."""
    df = J.lookup_model(J.distinct_orders(orders), models)
    return df.select("werk", "spj", "knr", "code_6", "series_name", "brand")


def transfer_codes(orders: DataFrame, priority=R.TRANSFER_CODE_PRIORITY) -> DataFrame:
    """Highest-priority transfer option of every order (NULL when none)."""
    code = None
    for werk, codes in priority.items():
        cond = F.col("werk") == werk
        pick = text.first_option("pnrstring", codes)
        code = F.when(cond, pick) if code is None else code.when(cond, pick)
    return J.distinct_orders(orders).select("werk", "spj", "knr", code.alias("transfer_code"))


def option_flags(orders: DataFrame, options=R.SPACING_OPTIONS) -> DataFrame:
    """Orders with any spacing option, one flag column per option."""
    flags = [text.option_flag("pnrstring", o).alias(f"opt_{o.lower()}") for o in options]
    df = J.distinct_orders(orders).select("werk", "spj", "knr", *flags)
    any_flag = F.coalesce(*[F.col(f"opt_{o.lower()}") for o in options]).isNotNull()
    return df.where(any_flag)


# ---------------------------------------------------------------- results and checks

def anchors(passages: DataFrame, status: str = "A700") -> DataFrame:
    """Anchor passages of valid orders with their plant: one row per passage."""
    df = P.with_plant(P.at_checkpoints(P.valid(passages), [status]))
    return df.select(*V, F.col("plant").alias("anchor_plant"))


def recode_plant(col: str, mapping=R.RESULT_PLANT_RECODE):
    return PL.lookup(col, mapping).otherwise(F.col(col)) if mapping else F.col(col)


def measurement_match(results: DataFrame, measurements: DataFrame) -> DataFrame:
    """Results with every measurement of the same vehicle and test in the same
    tenth of a second; results without one appear once."""
    r = results.withColumn("_bucket", clock.tenth_second_bucket("capture_time"))
    m = measurements.select(*V, "result_name", "msr_value_id", "value", "unit",
                            F.col("capture_time").alias("msr_time"),
                            clock.tenth_second_bucket("capture_time").alias("_bucket"))
    return r.join(m, [*V, "result_name", "_bucket"], "left").drop("_bucket")


def verdict_rows(results: DataFrame, passages: DataFrame, schedule: DataFrame) -> DataFrame:
    """Distinct results with plant and production day, for verdicts that need
    neither measurements nor labels."""
    df = results.join(anchors(passages).distinct(), V, "inner")
    df = P.with_production_day(df, schedule, ts="capture_time", plant="anchor_plant")
    return df.select(*V, recode_plant("anchor_plant").alias("plant"), "capture_time", "plant_date", "result_name",
                     "result_value_id", "geraetename", "day_start").distinct()


def result_rows(results: DataFrame, measurements: DataFrame, texts: DataFrame,
                passages: DataFrame, schedule: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct enriched result rows, by default with the schedule start
    ``day_start`` that produced ``plant_date`` (used to put them on the plant
    clock)."""
    # The output keeps only the anchor's plant, and identical rows collapse,
    # so one anchor row per (vehicle, plant) gives the same result without
    # the fan-out of repeated anchor passages.
    anc = anchors(passages).distinct()
    df = results.join(anc, V, "inner")
    df = measurement_match(df, measurements)
    df = J.decode(df, J.texts(texts, kind=None, lang="zh"), "result_name", "text_ascii")
    df = P.with_production_day(df, schedule, ts="capture_time", plant="anchor_plant")
    df = df.withColumn("plant", recode_plant("anchor_plant"))
    df = df.withColumn("cal_date", F.to_date("capture_time"))
    return df.select(*(columns or [*RESULT_FACT_COLUMNS, "day_start"])).distinct()


RESULT_FACT_COLUMNS = ["werk", "spj", "kanr", "plant", "capture_time", "plant_date", "cal_date",
                       "result_name", "result_value_id", "geraetename", "user_id", "value", "unit",
                       "msr_value_id", "text_ascii"]


def result_fact(results, measurements, texts, passages, schedule) -> DataFrame:
    """Test results with measurements, label, plant and production day."""
    return result_rows(results, measurements, texts, passages, schedule, RESULT_FACT_COLUMNS)


def check_rows(checks: DataFrame, texts: DataFrame, passages: DataFrame,
               schedule: DataFrame) -> DataFrame:
    """Checks joined to every anchor passage of their vehicle (repeats kept),
    with label, plant, production day and ``day_start``."""
    df = checks.join(anchors(passages), V, "inner")
    df = J.decode(df, J.texts(texts, kind="CHECK", lang="zh"), "check_name", "t_check_name")
    df = P.with_production_day(df, schedule, ts="capture_time", plant="anchor_plant")
    return df.withColumn("plant", recode_plant("anchor_plant")) \
             .withColumn("cal_date", F.to_date("capture_time"))


CHECK_FACT_COLUMNS = ["werk", "spj", "kanr", "plant", "check_name", "capture_time", "plant_date",
                      "cal_date", "t_check_name", "check_value_id", "geraetename", "user_id",
                      "kanr_mdatumzeit", "lastcheck"]


def check_fact(checks, texts, passages, schedule) -> DataFrame:
    """Manual checks with label, plant and production day; duplicates kept."""
    return check_rows(checks, texts, passages, schedule).select(*CHECK_FACT_COLUMNS)


def result_fact_site(results, measurements, texts, werk: str, plant: str, offset_minutes: int,
                     since: _dt.datetime, until: _dt.datetime = R.AS_OF) -> DataFrame:
    """One site's result fact straight from raw tables, with a fixed day offset."""
    r = results.where((F.col("werk") == werk) & (F.col("capture_time") >= F.lit(since))
                      & (F.col("capture_time") < F.lit(until)))
    m = measurements.where(F.col("werk") == werk)
    df = measurement_match(r, m)
    df = J.decode(df, J.texts(texts.where(F.col("werk") == werk), kind=None, lang="zh"),
                  "result_name", "text_ascii")
    df = df.withColumn("plant", F.lit(plant)) \
           .withColumn("plant_date", clock.offset_day("capture_time", offset_minutes)) \
           .withColumn("cal_date", F.to_date("capture_time"))
    return df.select(*RESULT_FACT_COLUMNS).distinct()


def check_fact_site(checks, texts, werk: str, plant: str, offset_minutes: int,
                    since: _dt.datetime, until: _dt.datetime = R.AS_OF) -> DataFrame:
    """One site's check fact straight from raw tables, without anchors."""
    c = checks.where((F.col("werk") == werk) & (F.col("capture_time") >= F.lit(since))
                     & (F.col("capture_time") < F.lit(until)))
    df = J.decode(c, J.texts(texts.where(F.col("werk") == werk), kind="CHECK", lang="zh"),
                  "check_name", "t_check_name")
    df = df.withColumn("plant", F.lit(plant)) \
           .withColumn("plant_date", clock.offset_day("capture_time", offset_minutes)) \
           .withColumn("cal_date", F.to_date("capture_time"))
    return df.select("werk", "spj", "kanr", "plant", "check_name", "capture_time", "plant_date",
                     "cal_date", "t_check_name", "check_value_id", "geraetename", "user_id",
                     "lastcheck")


# ---------------------------------------------------------------- defects and scans

DEFECT_LABELS = (("MAINGROUP", "supergroup_id", "maingroup_text"),
                 ("DEFTYPE", "type_id", "type_text"),
                 ("LOC", "loc_id", "loc_text"),
                 ("LOCPOS", "locpos_id", "locpos_text"))


def defect_fact(defects: DataFrame, texts: DataFrame, bizdate: _dt.date = R.BIZDATE,
                as_of: _dt.datetime = R.AS_OF) -> DataFrame:
    """Defects since the first of the month before ``bizdate`` with their five
    labels decoded (the position label in any language, repeats kept)."""
    first = _dt.date(bizdate.year - (bizdate.month == 1), (bizdate.month - 2) % 12 + 1, 1)
    df = defects.where((F.col("defect_ts") >= F.lit(_dt.datetime.combine(first, _dt.time())))
                       & (F.col("defect_ts") < F.lit(as_of)))
    for kind, id_col, out in DEFECT_LABELS:
        df = J.decode(df, J.texts(texts, kind=kind, lang="zh", distinct=True), id_col, out)
    df = J.decode(df, J.texts(texts, kind="POS", lang=None), "pos_id", "pos_text")
    return df.select("werk", "spj", "kanr", "defect_ts", "defectstate", "defectclose_ts",
                     "coordinate_x", "coordinate_y", "eqs_reading_open", "eqs_reading_close",
                     "maingroup_text", "type_text", "loc_text", "locpos_text", "pos_text",
                     F.to_date("defect_ts").alias("cal_date"))


def open_scans(scans: DataFrame, closing=R.CLOSING_SCAN_CODES) -> DataFrame:
    """Latest scan per (vehicle, module) when it leaves the module open."""
    df = scans.where(F.col("station_ts").isNotNull())
    latest = first_rows(df, [*V, "module"],
                        [F.col("station_ts").desc(), F.col("meldekz").desc_nulls_last()])
    return latest.where(F.col("meldekz").isNotNull() & ~F.col("meldekz").isin(*closing)) \
                 .select(*V, "module", "meldekz", "station_ts")


# ---------------------------------------------------------------- jobs

def _stored(spark: SparkSession, name: str, df: DataFrame, by: list[str] | None) -> DataFrame:
    """Writes a fact to a fresh location (partitioned by ``by``) and reads it back."""
    target = sinks.fresh_location(spark, name)
    if by:
        sinks.overwrite_partitions(df, target, by)
    else:
        sinks.overwrite_table(df, target)
    return sinks.read_back(spark, target, schema=df.schema).select(*df.columns)


def passage_labels_job(spark: SparkSession, root: str) -> DataFrame:
    return passage_labels(Tables(spark, root).passages)


def passage_production_day_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return passage_production_day(t.passages, t.plant_schedule)


def passage_repeat_numbering_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return passage_repeat_numbering(t.passages, t.plant_schedule)


def diversion_flags_job(spark: SparkSession, root: str) -> DataFrame:
    return diversion_flags(Tables(spark, root).passages)


def line_propagation_job(spark: SparkSession, root: str) -> DataFrame:
    return line_propagation(Tables(spark, root).passages)


def vin_assembly_job(spark: SparkSession, root: str) -> DataFrame:
    return vin_assembly(Tables(spark, root).vehicle_orders)


def model_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return model_lookup(t.vehicle_orders, t.model_catalog)


def transfer_codes_job(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, "transfer_codes", transfer_codes(Tables(spark, root).vehicle_orders), None)


def option_flags_job(spark: SparkSession, root: str) -> DataFrame:
    return option_flags(Tables(spark, root).vehicle_orders)


def measurement_match_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    df = measurement_match(t.test_results, t.test_measurements)
    return df.select(*V, "result_name", "capture_time", "result_value_id", "msr_value_id",
                     "value", "unit", "msr_time")


def result_fact_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    df = result_fact(t.test_results, t.test_measurements, t.quality_texts, t.passages,
                     t.plant_schedule)
    return _stored(spark, "result_fact", df, ["werk", "cal_date"])


def check_fact_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    df = check_fact(t.vehicle_checks, t.quality_texts, t.passages, t.plant_schedule)
    return _stored(spark, "check_fact", df, ["werk", "cal_date"])


def check_fact_rewrite_job(spark: SparkSession, root: str,
                           since: _dt.date = _dt.date(2025, 1, 25)) -> DataFrame:
    """Full write, then two identical reruns of the recent partitions only."""
    t = Tables(spark, root)
    df = check_fact(t.vehicle_checks, t.quality_texts, t.passages, t.plant_schedule)
    cols = ["werk", "spj", "kanr", "plant", "check_name", "capture_time", "plant_date",
            "cal_date", "t_check_name", "check_value_id"]
    target = sinks.fresh_location(spark, "check_fact_rewrite")
    sinks.overwrite_partitions(df, target, ["werk", "cal_date"])
    recent = df.where(F.col("cal_date") >= F.lit(since))
    for _ in range(2):
        sinks.overwrite_partitions(recent, target, ["werk", "cal_date"])
    return sinks.read_back(spark, target, schema=df.schema).select(*cols)


def result_fact_site_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    df = result_fact_site(t.test_results, t.test_measurements, t.quality_texts, "C5", "CPY", 300,
                          R.AS_OF - _dt.timedelta(days=7))
    return _stored(spark, "result_fact_site", df, ["werk", "cal_date"])


def check_fact_site_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    df = check_fact_site(t.vehicle_checks, t.quality_texts, "C5", "CPY", 300,
                         R.AS_OF - _dt.timedelta(days=30))
    return _stored(spark, "check_fact_site", df, ["werk", "cal_date"])


def defect_fact_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _stored(spark, "defect_fact", defect_fact(t.defects, t.quality_texts),
                   ["werk", "cal_date"])


def open_scans_job(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, "open_scans", open_scans(Tables(spark, root).part_scans), None)


def refresh_result_fact(spark: SparkSession, table: str, start: _dt.date | None, end: _dt.date,
                        sources: Mapping[str, str]) -> None:
    """Rebuilds the capture days ``start`` to ``end`` of a named result fact.

    ``sources`` gives the catalog name of each input table.  Only results are
    limited to the days; their vehicles' anchors count whenever they happened.
    The table is created when it does not exist; other days stay as they are, and
    a day whose results were withdrawn is emptied.
    """
    t = {name: scan_table(spark, source) for name, source in sources.items()}
    results = t["test_results"].where(F.col("capture_time") < F.lit(_dt.datetime.combine(end, _dt.time())
                                                                    + _dt.timedelta(days=1)))
    if start is not None:
        results = results.where(F.col("capture_time") >= F.lit(_dt.datetime.combine(start, _dt.time())))
    fact = result_fact(results, t["test_measurements"], t["quality_texts"], t["passages"], t["plant_schedule"])
    days = F.col("cal_date") <= F.lit(end)
    sinks.overwrite_partitions(fact, table, ["werk", "cal_date"],
                               within=days if start is None else days & (F.col("cal_date") >= F.lit(start)))


def result_fact_refresh_job(spark: SparkSession, root: str, start: _dt.date = _dt.date(2025, 1, 5),
                            end: _dt.date = _dt.date(2025, 1, 20), filled: _dt.date = _dt.date(2025, 1, 10),
                            table: str | None = None) -> DataFrame:
    """Fills a named table up to one day, then refreshes a range of days twice, as
    an hourly run and its restart do."""
    t = Tables(spark, root)
    run = uuid.uuid4().hex[:8]
    names = {n: f"{n}_{run}" for n in ("test_results", "test_measurements", "quality_texts", "plant_schedule")}
    register_sources(spark, {view: getattr(t, n) for n, view in names.items()})
    names["passages"] = f"anchor_passages_{run}"
    sinks.overwrite_table(P.at_checkpoints(t.passages, ["A700"]), names["passages"])
    table = table or f"result_fact_{run}"
    refresh_result_fact(spark, table, None, filled, names)
    for _ in range(2):
        refresh_result_fact(spark, table, start, end, names)
    spark.sql(f"DROP TABLE {names['passages']}")
    return spark.table(table).select(*RESULT_FACT_COLUMNS)
