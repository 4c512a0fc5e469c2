"""Comparing a source with its stored copy and loading differing days again."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantflow.sources.releases import PART, Releases

DAY = ("werk", "mdatum")


def reconciliation(source: DataFrame, stored: DataFrame, by: Sequence[str] = DAY) -> DataFrame:
    """Rows of both sides per ``by``, and how many of each side the other lacks.

    Rows match if all columns are equal, NULL equal to NULL, each with one row at
    most.  Equal rows are counted where they are read, so only their counts meet.
    """
    def side(rows: DataFrame, ours: int) -> DataFrame:
        return rows.select(*source.columns, F.lit(ours).alias("_source"), F.lit(1 - ours).alias("_stored"))

    counts = (side(source, 1).unionByName(side(stored, 0)).groupBy(*source.columns)
              .agg(F.sum("_source").alias("_source"), F.sum("_stored").alias("_stored")))
    extra = F.col("_source") - F.col("_stored")
    return (counts.groupBy(*by).agg(
        F.sum("_source").alias("source_rows"), F.sum("_stored").alias("stored_rows"),
        F.sum(F.greatest(extra, F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(-extra, F.lit(0))).alias("surplus_rows"))
        .withColumn("reload", (F.col("missing_rows") + F.col("surplus_rows") > 0).cast("int")))


def day_part(by: Sequence[str] = DAY) -> Column:
    """The part of a stored table that holds a site's day."""
    return F.concat_ws("_", *[F.coalesce(F.col(c).cast("string"), F.lit("none")) for c in by])


def load_again(store: Releases, table: str, report: DataFrame, read: Callable[[Column], DataFrame],
               by: Sequence[str] = DAY) -> int:
    """Replaces the days that a report names by what the source holds now.

    ``read`` reads the source under a condition on ``by``; it is called once.
    Returns the number of days.
    """
    days = report.where("reload = 1").select(*by, day_part(by).alias(PART)).collect()
    if days:
        # The lists are simple enough for the source to apply; the pairs are exact.
        lists = [F.col(c).isin([d[c] for d in days]) for c in by if all(d[c] is not None for d in days)]
        pairs = day_part(by).isin([d[PART] for d in days])
        rows = read(reduce(lambda a, b: a & b, lists, pairs))
        store.publish({table: (rows.withColumn(PART, day_part(by)), [d[PART] for d in days])})
    return len(days)
