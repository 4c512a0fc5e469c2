"""Approximate and random queries against exact brute-force versions."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from plantflow.operators import passages as P
from plantflow.plans import reports
from plantflow.sources.tables import Tables

V = ["werk", "spj", "kanr"]


def test_approx_daily_vehicles_within_five_percent(spark, sf_dir):
    t = Tables(spark, sf_dir)
    got = {(r.plant, r.cal_date): r.vehicles for r in reports.approx_daily_vehicles(t.passages).collect()}
    rows = P.with_plant(t.passages).where(F.col("plant").isNotNull() & F.col("mdatumzeit").isNotNull())
    exact = rows.groupBy("plant", F.to_date("mdatumzeit").alias("d")).agg(F.count_distinct(*V).alias("n"))
    want = {(r.plant, r.d): r.n for r in exact.collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


def test_lead_time_quantiles_rank_error(spark, sf_dir):
    t = Tables(spark, sf_dir)
    lead = reports.body_to_ship_lead_time(t.passages)
    q = reports.lead_time_quantiles(lead).collect()
    values = {}
    for r in lead.select("plant", "lead_hours").collect():
        values.setdefault(r.plant, []).append(r.lead_hours)
    for r in q:
        xs = np.sort(np.array(values[r.plant]))
        assert r.vehicles == len(xs)
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = p * len(xs)
            lo = np.searchsorted(xs, v, side="left")
            hi = np.searchsorted(xs, v, side="right")
            gap = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert gap <= 0.01 * len(xs) + 1


def test_audit_sample_sizes_and_repeatability(spark, sf_dir):
    t = Tables(spark, sf_dir)
    a = reports.audit_sample(t.passages, t.plant_schedule)
    b = reports.audit_sample(t.passages, t.plant_schedule)
    assert sorted(a.collect()) == sorted(b.collect())
    df = P.with_plant(P.at_checkpoints(P.valid(t.passages), ["Z700"])).where(
        F.col("plant").isNotNull() & F.col("mdatumzeit").isNotNull())
    df = P.with_production_day(df, t.plant_schedule, out="cal_date")
    strata = df.select("plant", "cal_date", *V).distinct().groupBy("plant", "cal_date").count().collect()
    sizes = {(r.plant, r.cal_date): r["count"] for r in a.groupBy("plant", "cal_date").count().collect()}
    for r in strata:
        assert sizes[(r.plant, r.cal_date)] == math.ceil(r["count"] / 100)
    members = df.select("plant", "cal_date", *V).distinct()
    assert a.join(members, ["plant", "cal_date", *V], "left_anti").count() == 0
