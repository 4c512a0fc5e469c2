"""Operators on small rows built here, against brute-force Spark windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from plantflow.functions import clock
from plantflow.operators.ranking import (global_dense_rank, global_row_number, previous_in_stream,
                                         previous_row)


def _times(spark):
    # Made-up passage times over three days, with ties and a repeated row.
    base = dt.datetime(2025, 1, 1, 22, 0)
    rows = []
    for i in range(60):
        t = base + dt.timedelta(minutes=37 * (i % 23) + 5 * i)
        rows.append(("78", f"K{i % 5}", t, ["A", "B", "C"][i % 3]))
    rows.append(rows[3])
    rows.append(("78", "K1", rows[7][2], "Z"))
    return spark.createDataFrame(rows, "werk string, kanr string, ts timestamp_ntz, rule string")


def test_global_row_number_equals_one_window(spark):
    df = _times(spark)
    got = global_row_number(df, "ts", ["ts", "kanr", "rule"], out="n")
    want = df.withColumn("n", F.row_number().over(Window.orderBy("ts", "kanr", "rule")).cast("bigint"))
    # Equal rows may swap their numbers.
    columns = ["ts", "kanr", "rule", "n"]
    assert sorted(got.select(*columns).collect()) == sorted(want.select(*columns).collect())


def test_global_dense_rank_equals_one_window(spark):
    df = _times(spark)
    got = global_dense_rank(df, "ts", out="n").select("ts", "n").distinct()
    want = df.withColumn("n", F.dense_rank().over(Window.orderBy("ts")).cast("bigint")).select("ts", "n").distinct()
    assert sorted(got.collect()) == sorted(want.collect())


def test_previous_in_stream_equals_lag(spark):
    df = _times(spark)
    numbered = df.withColumn("pos", F.row_number().over(Window.orderBy("ts", "kanr", "rule")).cast("bigint"))
    got = previous_in_stream(numbered, ["rule"], "pos", out="prev")
    want = numbered.withColumn("prev", F.coalesce(F.lag("pos").over(Window.partitionBy("rule").orderBy("pos")),
                                                  F.lit(0)).cast("bigint"))
    assert sorted(got.select("pos", "prev").collect()) == sorted(want.select("pos", "prev").collect())


def test_previous_row_equals_lag_across_days(spark):
    df = _times(spark).dropDuplicates()
    got = previous_row(df, ["kanr"], "ts", "rule", ["rule", "ts"])
    w = Window.partitionBy("kanr").orderBy("ts", "rule")
    want = df.withColumn("prev_rule", F.lag("rule").over(w)).withColumn("prev_ts", F.lag("ts").over(w))
    cols = ["kanr", "ts", "rule", "prev_rule", "prev_ts"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())


def test_time_slice_and_plant_clock(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 8, 0), "05:30"),
                                (dt.datetime(2025, 1, 1, 23, 58), "05:30"),
                                (dt.datetime(2025, 1, 1, 5, 30), "05:30"),
                                (dt.datetime(2025, 1, 1, 5, 29), "05:30"),
                                (dt.datetime(2025, 1, 1, 5, 29), None)],
                               "ts timestamp_ntz, start string")
    out = df.select(clock.time_slice("ts").alias("s"),
                    clock.plant_clock_slice("ts", "start").alias("p")).collect()
    assert [r.s for r in out] == ["08:02", "24:00", "05:32", "05:30", "05:30"]
    assert [r.p for r in out] == ["02:32", "18:30", "00:02", "24:00", None]


def test_production_day_boundary(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 2, 5, 29, 59), "05:30"),
                                (dt.datetime(2025, 1, 2, 5, 30, 0), "05:30"),
                                (dt.datetime(2025, 1, 2, 12, 0), None)], "ts timestamp_ntz, start string")
    out = [r.d for r in df.select(clock.production_day("ts", "start").alias("d")).collect()]
    assert out == [dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2025, 1, 1)]
