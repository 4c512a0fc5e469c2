"""Vehicle-wide quality reports, credited passages and shipped vehicles on made-up rows."""

from __future__ import annotations

import datetime as dt
import re
import statistics
import uuid

from pyspark.sql import functions as F

from plantflow import schemas
from plantflow.operators import passages as P
from plantflow.plans import facts, gates, quality
from plantflow.sources.tables import Tables, conform

T0 = dt.datetime(2025, 1, 10, 8, 0)
NTZ = "timestamp_ntz"


def table(spark, name: str, rows: list[dict]):
    """Rows of a source table; columns not given are null."""
    fields = [f for f in schemas.TABLES[name].fields if any(f.name in r for r in rows)]
    schema = type(schemas.TABLES[name])(fields)
    return conform(spark.createDataFrame([tuple(r.get(f.name) for f in fields) for r in rows], schema), schemas.TABLES[name])


def vehicle(kanr: str, **more) -> dict:
    return {"werk": "78", "spj": "2025", "kanr": kanr, **more}


def test_control_chart_limits(spark):
    def row(value, day, unit="mm"):
        return vehicle("1", result_name="T", msr_value_id="1", unit=unit, value=value, capture_time=day)
    old = [dt.datetime(2024, 12, d) for d in (1, 2, 3, 4)]
    rows = [row(v, d) for v, d in zip((" 1.0", "2", "+3.0 ", "DLQ"), old)] + [
        row("9", T0), row("2.0", T0), row("2.0", T0), row("1e5", T0), row(None, T0), row("5", T0, None)]
    found = {r.unit: r for r in quality.measurement_control_chart(table(spark, "test_measurements", rows)).collect()}
    spread = statistics.stdev([1, 2, 3])
    got = found["mm"]
    assert (got.readings, got.day_mean, got.centre, got.outside) == (2, 5.5, 2.0, 1)
    assert abs(got.upper - (2 + 3 * spread)) < 1e-12
    assert (found[None].readings, found[None].lower, found[None].outside) == (1, None, None)


def test_option_lift(spark):
    orders = table(spark, "vehicle_orders", [
        {"werk": "78", "spj": "2025", "knr": k, "kanr0": k, "pnrstring": o}
        for k, o in (("1", "AA1 BB2 AA1"), ("2", "AA1"), ("3", "BB2"), ("4", " "), ("5", None))])
    results = table(spark, "test_results", [
        vehicle(k, result_name="T", result_value_id=v, capture_time=T0)
        for k, v in (("1", "13"), ("1", "10"), ("2", "10"), ("3", "10"), ("4", "13"), ("5", "13"), ("2", "99"))])
    found = {r.option: r for r in quality.option_failure_lift(orders, results).collect()}
    assert set(found) == {"AA1", "BB2"}
    assert tuple(found["AA1"])[3:] == (2, 1, 0.5, 1, 0, None)


def test_option_lift_of_odd_rows(spark):
    orders = table(spark, "vehicle_orders", [
        {"werk": w, "spj": "2025", "knr": "1", "kanr0": k, "pnrstring": o}
        for w, k, o in (("78", "1", " AA1  BB2"), ("78", "1", " AA1  BB2"), ("78", "1", "AA1 CC3"), ("78", "2", "aa1"), ("78", "3", ""),
                        ("78", None, "AA1"), (None, "1", "AA1"))])
    results = table(spark, "test_results", [
        {"werk": w, "spj": "2025", "kanr": k, "result_name": n, "result_value_id": v}
        for w, k, n, v in (("78", "1", "T", "13"), ("78", "1", "T", "13"), ("78", "2", "T", "13"), ("78", "3", "T", "10"),
                           ("78", "1", None, "13"), ("78", None, "T", "13"), (None, "1", "T", "10"), ("78", "2", "U", None))])
    found = quality.option_failure_lift(orders, results)
    assert sorted(map(tuple, found.collect())) == [
        ("78", "T", option, 1, 1, 1.0, 1, 1, 1.0) for option in ("AA1", "BB2", "CC3", "aa1")]
    # Orders are shuffled whole, not as one row for each of their codes.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Exchange hashpartitioning\(werk#\d+, spj#\d+, kanr#\d+, option#", plan)
    assert quality.option_failure_lift(orders.limit(0), results).count() == 0


def test_timeline_numbers_all_events(spark, small_dir):
    found = quality.vehicle_timeline(quality.vehicle_events(Tables(spark, small_dir))).toPandas()
    keys = ["werk", "spj", "kanr"]
    assert (found.groupby(keys).event_no.max() == found.groupby(keys).size()).all()
    ordered = found.sort_values([*keys, "event_no"])
    times = ordered.event_time.fillna(dt.datetime(2200, 1, 1))
    assert times.groupby([ordered[k] for k in keys]).apply(lambda t: t.is_monotonic_increasing).all()


def test_direct_runs(spark):
    finished = spark.createDataFrame([("78", "1", k, "CPM", T0.date()) for k in "abc"],
                                     "werk string, spj string, kanr string, plant string, plant_date date")
    rows = spark.createDataFrame([("78", "1", "a", 1, None), ("78", "1", "a", 0, None), ("78", "1", "b", 0, 2), ("78", "1", "c", 0, 0)],
                                 "werk string, spj string, kanr string, bhg int, torque_bhg long")
    assert [tuple(r)[2:] for r in quality.direct_run_rate(finished, rows).collect()] == [(3, 1, 1 / 3)]


def test_refreshed_days_equal_the_fact(spark, small_dir):
    t = Tables(spark, small_dir)
    want = facts.result_fact(t.test_results, t.test_measurements, t.quality_texts, t.passages, t.plant_schedule)
    want = want.where("cal_date <= DATE'2025-01-20'")
    found = facts.result_fact_refresh_job(spark, small_dir)
    assert found.exceptAll(want).count() == 0 and want.exceptAll(found).count() == 0


def test_withdrawn_days_are_emptied(spark, small_dir):
    t = Tables(spark, small_dir)
    names = ("test_results", "test_measurements", "quality_texts", "passages", "plant_schedule")
    sources, target = {n: f"{n}_withdrawn" for n in names}, f"results_{uuid.uuid4().hex[:8]}"
    for name, view in sources.items():
        getattr(t, name).createOrReplaceTempView(view)
    facts.refresh_result_fact(spark, target, None, dt.date(2025, 1, 20), sources)
    full = spark.table(target).collect()
    assert ("78", dt.date(2025, 1, 10)) in {(r.werk, r.cal_date) for r in full}
    # Made up for the test: all results from the tenth on and one earlier day of another site are withdrawn.
    left = t.test_results.where("NOT (werk = '78' AND capture_time >= '2025-01-10')").where("NOT (werk = 'CS' AND capture_time < '2025-01-06')")
    left.createOrReplaceTempView(sources["test_results"])
    facts.refresh_result_fact(spark, target, dt.date(2025, 1, 10), dt.date(2025, 1, 12), sources)
    found = spark.table(target).collect()
    days = [dt.date(2025, 1, d) for d in (10, 11, 12)]
    assert sorted(found, key=repr) == sorted((r for r in full if not (r.werk == "78" and r.cal_date in days)), key=repr)
    spark.sql(f"DROP TABLE {target}")


def test_final_inspections_have_a_slice(spark, small_dir):
    t = Tables(spark, small_dir)
    rows = gates.gate_zp8(t.passages, t.plant_schedule)
    covered = P.with_production_day(rows.select("plant", "capture_time"), t.plant_schedule, ts="capture_time")
    assert rows.where("day_start IS NOT NULL").count() > 0
    assert rows.where("day_start IS NULL").count() == covered.where(F.col("day_start").isNull()).count()


def test_direct_runs_shuffle_into_small_parts(spark, small_dir):
    """Sorting a part takes many times its compressed size."""
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    own = quality.direct_run_rate_job(spark, small_dir).sparkSession
    assert own.conf.get(size) == "2m" != spark.conf.get(size)
