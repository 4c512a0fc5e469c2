"""Streams over several deliveries, restarts and passages with a wrong date."""

from __future__ import annotations

import datetime as dt

import pytest

from plantflow import schemas
from plantflow.streaming import sessions, slices

AS_OF = dt.datetime(2025, 2, 1)


def delivered(spark, folder, days, extra=()):
    """Made-up passages of one vehicle, four an hour apart on each day, and some others."""
    times = [dt.datetime(2025, 1, d, 8 + k) for d in days for k in range(4)] + list(extra)
    rows = [("78", "2025", "1", "1010", None, "M100", "MEB", None, None, t.date(), t.strftime("%H:%M:%S"), t) for t in times]
    spark.createDataFrame(rows, schemas.PASSAGES).coalesce(1).write.mode("append").parquet(f"{folder}/passages.parquet")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("kind", ["slices", "sessions"])
def test_a_wrong_date_makes_no_later_passage_late(spark, tmp_path, kind):
    run = slices.run_slice_stream if kind == "slices" else sessions.run_session_stream
    source, closed, left = f"{tmp_path}/passages.parquet", f"{tmp_path}/closed", f"{tmp_path}/open"
    delivered(spark, tmp_path, range(1, 10), [dt.datetime(2095, 1, 1)])
    run(spark, str(tmp_path), closed, f"{tmp_path}/checkpoint", as_of=AS_OF)
    for days in (range(5, 20), range(15, 31)):
        delivered(spark, tmp_path, days)
        run(spark, str(tmp_path), closed, f"{tmp_path}/checkpoint", as_of=AS_OF)
    appended = spark.read.parquet(closed).count()
    assert appended > 10
    passages = spark.read.schema(schemas.PASSAGES).parquet(source)
    if kind == "slices":
        slices.flush_open_windows(spark, source, closed, left)
        wanted = slices.slice_counts(passages)
    else:
        sessions.flush_open_sessions(spark, source, closed, left)
        wanted = sessions.session_rows(passages)
    found = spark.read.parquet(closed).unionByName(spark.read.parquet(left))
    assert rows(found.select(*wanted.columns)) == rows(wanted)
