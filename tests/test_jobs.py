"""Jobs with sinks and streams: reruns, restarts and stream-equals-batch."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from plantflow import rules as R
from plantflow.operators import passages as P
from plantflow.plans import facts, intake
from plantflow.sources.tables import Tables
from plantflow.streaming import sessions, slices, state
from tests.compare import assert_same


def _same(a, b):
    assert_same(a, b.toPandas())


def test_check_fact_rewrite_keeps_every_partition(spark, sf_dir):
    t = Tables(spark, sf_dir)
    full = facts.check_fact(t.vehicle_checks, t.quality_texts, t.passages, t.plant_schedule)
    rewritten = facts.check_fact_rewrite_job(spark, sf_dir)
    _same(rewritten, full.select(*rewritten.columns))


def test_result_fact_read_back_equals_plan(spark, sf_dir):
    t = Tables(spark, sf_dir)
    plan = facts.result_fact(t.test_results, t.test_measurements, t.quality_texts, t.passages,
                             t.plant_schedule)
    _same(facts.result_fact_job(spark, sf_dir), plan)


def test_slice_stream_equals_batch(spark, sf_dir):
    batch = slices.slice_counts(Tables(spark, sf_dir).passages)
    _same(slices.passage_slice_stream_job(spark, sf_dir), batch.select(*slices.COLUMNS))


def test_session_stream_equals_batch(spark, sf_dir):
    batch = sessions.line_stop_sessions(Tables(spark, sf_dir).passages)
    _same(sessions.line_stop_sessions_job(spark, sf_dir), batch)


def test_wip_state_stream_equals_batch(spark, sf_dir):
    p = Tables(spark, sf_dir).passages
    valid = P.with_plant(P.valid(p)).where("plant IS NOT NULL")
    shipped = valid.where("status0 = 'V900'").select("plant", "werk", "spj", "kanr").distinct()
    assert valid.where("status0 = 'V900' AND mdatumzeit IS NULL").count() > 0
    rows = valid.where(F.col("mdatumzeit").isNotNull() & F.col("status0").isin(*state.MILESTONE_CODES))
    agg = rows.groupBy("plant", "werk", "spj", "kanr").agg(F.max(F.struct("mdatumzeit", "status0")).alias("m"))
    want = agg.join(shipped, ["plant", "werk", "spj", "kanr"], "left_anti").select(
        "werk", "spj", "kanr", "plant", F.col("m.status0").alias("last_status"),
        F.col("m.mdatumzeit").alias("last_time"))
    _same(state.wip_state_stream_job(spark, sf_dir), want)


def test_alert_stream_equals_batch(spark, tmp_path):
    # Made-up test results: repeated failures, an exact repeat and a late row.
    base = dt.datetime(2025, 1, 10, 8, 0)
    rows = []
    for k in range(4):
        for i in range(k + 1):
            rows.append(("78", "2024", f"K{k}", base + dt.timedelta(hours=3 * i + k), "T-1", "13", "D1", "u"))
    rows.append(rows[-1])
    rows.append(("78", "2024", "K3", base - dt.timedelta(days=2), "T-1", "13", "D1", "u"))
    rows.append(("78", "2024", "K3", base, "T-1", "10", "D1", "u"))
    from plantflow.schemas import TEST_RESULTS
    folder = tmp_path / "tables"
    spark.createDataFrame(rows, TEST_RESULTS).coalesce(1).write.parquet(str(folder / "test_results.parquet"))
    got = state.repeat_failure_alerts_job(spark, str(folder))
    want = state.repeat_failure_alerts(spark.read.parquet(str(folder / "test_results.parquet")))
    _same(got, want)
    assert got.count() == 2


def test_passage_intake_is_idempotent(spark, sf_dir):
    got = intake.passage_intake_job(spark, sf_dir)
    raw = Tables(spark, sf_dir).passages
    want = raw.where(F.col("mdatumzeit").isNotNull() & (F.col("mdatumzeit") < F.lit(R.AS_OF))).distinct()
    _same(got, want)


def test_every_gate_has_passes_and_failures(spark, sf_dir):
    from plantflow.plans import gates
    g = gates.GateInputs(Tables(spark, sf_dir))
    rows = gates.all_gates(g).groupBy("checkpoint").agg(
        F.sum("hg").alias("hg"), F.sum("bhg").alias("bhg"), F.sum("zs").alias("zs")).collect()
    names = {r.checkpoint for r in rows}
    assert {"Road", "Water", "VP1", "VP2", "VP3", "Filling", "ZP8", "ZP5", "ZP5A", "ALS", "Rolling",
            "ZP7", "Torque"} <= names
    assert all(r.zs > 0 for r in rows if r.checkpoint != "Torque")


def test_odd_tables_exist_for_other_tests():
    assert os.environ.get("TEST_DATA_DIR")
