"""The connector for exported tables and the comparison of a source with its copy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import datasource as D
from plantflow.sources import export
from plantflow.sources.tables import scan_source

SCHEMA = "werk string, mdatum date, n int"
D1, D2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)


def exported(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/export")
    export.register(spark)

    def read(where=None):
        schema = spark.createDataFrame([], SCHEMA).schema
        return scan_source(spark, "table_export", {"path": f"{folder}/export"}, where, schema)
    return read


def test_conditions_reach_the_source(spark, tmp_path):
    rows = [("A", D1, 1), ("A", D2, 2), ("B", D1, 3), (None, D2, None), ("A", None, 5)]
    read = exported(spark, tmp_path, rows)
    assert sorted(map(tuple, read().collect()), key=repr) == sorted(rows, key=repr)
    cases = {"werk = 'A' AND mdatum = DATE'2025-01-02'": [2], "werk IN ('A', 'B') AND n >= 2": [2, 3, 5], "mdatum IS NULL": [5],
             "n IS NOT NULL AND n < 3": [1, 2], "werk LIKE 'A%' AND n <> 2": [1, 5], "n > 100": []}
    for where, wanted in cases.items():
        assert sorted(r.n for r in read(where).collect()) == wanted
    # Spark applies no condition of its own once the source has taken them all.
    plan = read("werk = 'A' AND n >= 2")._jdf.queryExecution().executedPlan().toString()
    assert "Filter (" not in plan


def test_reader_takes_what_it_can_apply():
    reader = export.ExportReader("unused", D.StructType([]))
    taken, left = D.EqualTo(("werk",), "A"), D.StringStartsWith(("werk",), "A")
    assert list(reader.pushFilters([taken, left])) == [left] and reader.pushed == [taken]
