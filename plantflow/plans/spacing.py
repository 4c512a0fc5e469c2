"""Line spacing: positions of constrained vehicles at assembly start and the
gap to the previous vehicle of the same rule.

Positions are global over the horizon, but never computed in one partition:
rows are numbered per day and offset by the sizes of earlier days, and the
previous position of a rule stream is found per block and carried across
blocks from a small summary.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow import rules as R
from plantflow.operators import joins as J
from plantflow.operators.ranking import global_dense_rank, global_row_number, previous_in_stream
from plantflow.sources import sinks
from plantflow.sources.tables import Tables


def m100_window(passages: DataFrame, where: Column, as_of: _dt.datetime = R.AS_OF,
                days: int = R.SPACING_DAYS) -> DataFrame:
    """M100 passages of one line in the trailing ``days`` (from midnight)."""
    start = _dt.datetime.combine(as_of.date() - _dt.timedelta(days=days), _dt.time())
    return passages.where(where & (F.col("status0") == "M100")
                          & (F.col("mdatumzeit") >= F.lit(start)) & (F.col("mdatumzeit") < F.lit(as_of)))


def dense_line_positions(passages: DataFrame, werk: str = "C6", as_of: _dt.datetime = R.AS_OF) -> DataFrame:
    """Dense global position of every M100 passage at one site."""
    df = m100_window(passages, F.col("werk") == werk, as_of)
    return global_dense_rank(df.select("werk", "spj", "kanr", "knr1", "mdatumzeit"), "mdatumzeit")


def rule_matches(df: DataFrame, rules) -> DataFrame:
    """One row per (vehicle row, matching rule), with the rule's name in
    ``description`` and its minimum gap in ``min_gap``."""
    model = F.trim(F.col("modell"))
    entries = []
    for r in rules:
        cond = F.lit(True)
        if r.models:
            cond = cond & model.isin(*r.models)
        if r.option:
            cond = cond & F.col("pnrstring").contains(r.option)
        entries.append(F.when(cond, F.struct(F.lit(r.name).alias("description"),
                                             F.lit(r.min_gap).cast("int").alias("min_gap"))))
    matched = df.withColumn("_rules", F.filter(F.array(*entries), lambda x: x.isNotNull()))
    return matched.withColumn("_r", F.explode("_rules")).drop("_rules") \
                  .select("*", "_r.description", "_r.min_gap").drop("_r")


def spacing_by_row(passages: DataFrame, orders: DataFrame, rules=R.CPA3_SPACING_RULES,
                   as_of: _dt.datetime = R.AS_OF) -> DataFrame:
    """CPA3: position of each (passage, rule) row and gap to the rule's previous row."""
    df = m100_window(passages, (F.col("werk") == "78") & F.col("fanlage2").contains("CP3"), as_of)
    df = J.attach_order(df, orders, ["modell", "pnrstring", "farbau"], how="inner") \
          .withColumnRenamed("knr1", "knr")
    df = rule_matches(df, rules)
    df = global_row_number(df, "mdatumzeit", ["mdatumzeit", "spj", "knr", "description", "kanr"])
    df = previous_in_stream(df, ["description"], "car_num")
    return df.select("description", "werk", "spj", "knr", "modell", "mdatumzeit", "car_num",
                     "last_car_num", (F.col("car_num") - F.col("last_car_num")).alias("dif_num"),
                     "min_gap")


def spacing_violations(by_row: DataFrame) -> DataFrame:
    """Rows placed closer to the previous vehicle of their rule than allowed."""
    return by_row.where((F.col("last_car_num") > 0) & F.col("min_gap").isNotNull()
                        & (F.col("dif_num") < F.col("min_gap"))) \
                 .select("description", "werk", "spj", "knr", "mdatumzeit", "car_num", "dif_num",
                         F.col("min_gap").cast("int"))


def spacing_by_time(passages: DataFrame, orders: DataFrame, models: DataFrame, colours: DataFrame,
                    werk: str = "C6", as_of: _dt.datetime = R.AS_OF) -> DataFrame:
    """CPH: dense positions (equal times share one) and gaps for every rule stream.

    ``models`` says which model codes, with which option, a rule covers; two
    more streams hold the vehicles with one option and those with a contrasting
    roof.  A passage delivered twice counts once in the rule and option streams;
    the roof stream keeps it, so it can show gap 0.
    """
    df = m100_window(passages, (F.col("werk") == werk) & (F.substring("knr1", 3, 1) != "9"), as_of)
    df = J.attach_order(df, orders, ["modell", "pnrstring", "farbau"], how="left") \
          .withColumnRenamed("knr1", "knr")
    df = global_dense_rank(df, "mdatumzeit").select(
        "werk", "spj", "kanr", "knr", F.trim("modell").alias("modell"), "farbau", "pnrstring", "mdatumzeit", "car_num")
    covered = models.select("description", F.col("six_code").alias("modell"), "car_kind", "pr").distinct()
    by_model = df.join(covered, "modell").where(F.col("pr").isNull() | F.col("pnrstring").contains(F.col("pr")))
    no_kind = F.lit(None).cast("string").alias("car_kind")
    by_option = df.where(F.col("pnrstring").contains(R.CPH_SPACING_OPTION)).select(
        "*", F.lit(R.CPH_SPACING_OPTION).alias("description"), no_kind)
    roofs = df.join(colours.distinct(), df["farbau"] == colours["colour"], "left_semi").select(
        "*", F.lit("roof colour").alias("description"), no_kind)
    streams = by_model.drop("pr").unionByName(by_option).distinct().unionByName(roofs)
    streams = previous_in_stream(streams, ["description"], "car_num")
    return streams.select("description", "car_kind", "werk", "spj", "knr", "modell", "farbau",
                          "mdatumzeit", "car_num", "last_car_num",
                          (F.col("car_num") - F.col("last_car_num")).alias("dif_num"))


def _store_plant(spark: SparkSession, df: DataFrame, carplant: str, name: str) -> DataFrame:
    """Overwrites the plant's partition of the spacing table only."""
    target = sinks.fresh_location(spark, name)
    tagged = df.withColumn("carplant", F.lit(carplant))
    sinks.overwrite_partitions(tagged, target, ["carplant"])
    return sinks.read_back(spark, target, schema=tagged.schema).where(
        F.col("carplant") == carplant).select(*df.columns)


def dense_line_positions_job(spark: SparkSession, root: str) -> DataFrame:
    return dense_line_positions(Tables(spark, root).passages)


def spacing_by_row_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    df = spacing_by_row(t.passages, t.vehicle_orders)
    cols = ["description", "werk", "spj", "knr", "modell", "mdatumzeit", "car_num",
            "last_car_num", "dif_num"]
    return _store_plant(spark, df.select(*cols), "CPA3", "spacing_by_row")


def spacing_by_time_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _store_plant(spark, spacing_by_time(t.passages, t.vehicle_orders, t.spacing_models, t.roof_colours), "CPH", "spacing_by_time")


def spacing_violations_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return spacing_violations(spacing_by_row(t.passages, t.vehicle_orders))
