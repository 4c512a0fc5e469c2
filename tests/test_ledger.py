"""The gate ledger, kept by plant day, against one computed from all history."""

from __future__ import annotations

import datetime as dt

from plantflow import rules as R
from plantflow.plans import gates

FIRST, LAST = dt.date(2025, 1, 20), dt.date(2025, 1, 22)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def whole_ledger(t, first, last):
    """The same days, with every gate reading all tables in full."""
    g = gates.GateInputs(t)
    g.first, g.last = first, last
    return gates.gate_ledger(g)


def test_latest_result_with_a_plant_decides(spark):
    """Of two failures at one time, the row that knows its plant counts."""
    at = dt.datetime(2025, 1, 10, 8)
    schema = "werk string, spj string, kanr string, plant string, capture_time timestamp_ntz, plant_date date, result_name string, " \
             "result_value_id string, day_start string"
    results = spark.createDataFrame([("78", "1", "a", plant, at, at.date(), R.VP3_COUNTED_TEST, "13", None) for plant in (None, "CPM")], schema)
    passages = spark.createDataFrame([("78", "1", "a", "Z700", at, "CPM", at.date(), None)],
                                     "werk string, spj string, kanr string, status0 string, mdatumzeit timestamp_ntz, plant string, "
                                     "plant_date date, day_start string")
    found = gates.gate_vp3_counted(passages, results, passages)
    assert sorted((r.bhg, r.zs) for r in found.collect()) == [(0, 1), (1, 0)]
