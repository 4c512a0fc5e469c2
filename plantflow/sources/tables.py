"""Readers: typed table scans, connector scans, catalog scans and JDBC scans."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantflow import schemas


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in declared order, cast once.

    A column the source lacks becomes a typed NULL; extra source columns drop.
    ``try_cast`` keeps a malformed value from failing the whole job under ANSI
    mode: it turns into NULL and can be quarantined downstream.
    """
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        name = present.get(field.name.lower())
        if name is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif df.schema[name].dataType == field.dataType:
            cols.append(F.col(name).alias(field.name))
        else:
            cols.append(F.col(name).try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``{root}/{name}.parquet`` under its declared schema."""
    schema = schema or schemas.TABLES[name]
    return conform(spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet"), schema)


class Tables:
    """Lazy, typed handles on the shop-floor tables below one folder.

    Each attribute is a DataFrame; nothing is read until an action runs, and
    Catalyst prunes columns and pushes filters into each Parquet scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]


def scan_source(spark: SparkSession, fmt: str, options: Mapping[str, str] | None = None,
                where: Column | str | None = None, schema: T.StructType | None = None,
                path: str | None = None) -> DataFrame:
    """Generic connector scan with an optional filter pushed to the source."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if options:
        reader = reader.options(**options)
    df = reader.load(path) if path else reader.load()
    return df.where(where) if where is not None else df


def register_sources(spark: SparkSession, name_to_df: Mapping[str, DataFrame],
                     where: Column | str | None = None) -> dict[str, DataFrame]:
    """Name a family of DataFrames as temporary views, all under one filter."""
    out = {}
    for name, df in name_to_df.items():
        if where is not None:
            df = df.where(where)
        df.createOrReplaceTempView(name)
        out[name] = df
    return out


def scan_table(spark: SparkSession, name: str, where: Column | str | None = None) -> DataFrame:
    """Catalog table scan; partition filters in ``where`` prune partitions."""
    df = spark.table(name)
    return df.where(where) if where is not None else df


def scan_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None,
              column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Database table scan; with a numeric ``column`` and bounds it reads in
    ``num_partitions`` parallel ranges instead of one connection."""
    props = dict(properties or {})
    if column is not None:
        return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                               numPartitions=num_partitions or 8, properties=props)
    return spark.read.jdbc(url, table, properties=props)
