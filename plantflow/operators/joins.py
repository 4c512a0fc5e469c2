"""Join helpers: order attachment and lookups.

Joins are declared without hints: Spark broadcasts a side when its size
statistics allow it and re-plans at run time, so a lookup that outgrows memory
is shuffled instead of failing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow import rules as R


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per order; the order table delivers some orders twice as
    identical rows."""
    return orders.dropDuplicates(list(R.ORDER))


def attach_order(df: DataFrame, orders: DataFrame, columns: Sequence[str],
                 how: str = "left", order_col: str = "knr1") -> DataFrame:
    """Adds order columns by (werk, spj, knr = ``order_col``)."""
    o = distinct_orders(orders).select(
        F.col("werk").alias("_o_werk"), F.col("spj").alias("_o_spj"),
        F.col("knr").alias("_o_knr"), *columns)
    cond = ((df["werk"] == o["_o_werk"]) & (df["spj"] == o["_o_spj"])
            & (df[order_col] == o["_o_knr"]))
    return df.join(o, cond, how).drop("_o_werk", "_o_spj", "_o_knr")


def canonical_models(models: DataFrame) -> DataFrame:
    """One catalog row per exact code: the smallest series name in binary
    order, with its brand."""
    return models.groupBy("code_6").agg(
        F.min_by(F.struct("modell", "brand"), F.struct("modell", "brand")).alias("m")) \
        .select("code_6", F.col("m.modell").alias("series_name"), F.col("m.brand").alias("brand"))


def lookup_model(df: DataFrame, models: DataFrame, code_col: str = "modell",
                 default: str = R.DEFAULT_SERIES) -> DataFrame:
    """Adds ``code_6`` (trimmed model code), ``series_name`` (default when
    unknown) and ``brand``; the catalog is de-duplicated."""
    cat = canonical_models(models).withColumnRenamed("code_6", "_cat_code")
    keyed = df.withColumn("code_6", F.trim(F.col(code_col)))
    out = keyed.join(cat, keyed["code_6"] == cat["_cat_code"], "left").drop("_cat_code")
    return out.withColumn("series_name", F.coalesce(F.col("series_name"), F.lit(default)))


def texts(quality_texts: DataFrame, kind: str | None = None, lang: str | None = "zh",
          distinct: bool = False) -> DataFrame:
    """Label rows of one type and language (``None`` means any)."""
    q = quality_texts
    if kind is not None:
        q = q.where(F.col("type") == kind)
    if lang is not None:
        q = q.where(F.col("lang_id") == lang)
    q = q.select("werk", "id", "text_ascii")
    return q.distinct() if distinct else q


def decode(df: DataFrame, labels: DataFrame, id_col: str, out: str) -> DataFrame:
    """Left join of per-site labels on (werk, id); each matching label is a row."""
    lab = labels.select(F.col("werk").alias("_l_werk"), F.col("id").alias("_l_id"),
                        F.col("text_ascii").alias(out))
    cond = (df["werk"] == lab["_l_werk"]) & (df[id_col] == lab["_l_id"])
    return df.join(lab, cond, "left").drop("_l_werk", "_l_id")
