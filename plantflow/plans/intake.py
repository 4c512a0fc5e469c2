"""Loading raw passages and merging order changes.

The passage load reads under the declared schema (one cast on entry), sends
rows that cannot be placed in time to a quarantine with a reason, keeps one
copy of each delivered row and writes the accepted rows partitioned by site
and date with a dynamic overwrite, so a rerun or a restart rewrites the same
partitions with the same rows.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow import rules as R
from plantflow import schemas
from plantflow.sources import sinks
from plantflow.sources.releases import Releases
from plantflow.sources.tables import conform


def intake_reason(as_of: _dt.datetime):
    """Why a passage is quarantined, or NULL when it is accepted."""
    ts = F.col("mdatumzeit")
    return F.when(ts.isNull(), F.lit("missing passage time")) \
            .when(ts >= F.lit(as_of), F.lit("passage time in the future"))


def split_intake(raw: DataFrame, as_of: _dt.datetime = R.AS_OF) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, one copy each; quarantined rows with ``reason``)."""
    typed = conform(raw, schemas.PASSAGES).withColumn("_reason", intake_reason(as_of))
    accepted = typed.where(F.col("_reason").isNull()).drop("_reason").dropDuplicates()
    quarantine = typed.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return accepted, quarantine


def load_passages(spark: SparkSession, source: str, target: str,
                  as_of: _dt.datetime = R.AS_OF) -> DataFrame:
    """Loads the Parquet passages at ``source`` into ``target``: accepted rows
    partitioned by (werk, mdatum), quarantined rows below ``target/quarantine``.
    Idempotent: running it again leaves both tables as they were."""
    raw = spark.read.schema(schemas.PASSAGES).parquet(source)
    accepted, quarantine = split_intake(raw, as_of)
    sinks.overwrite_partitions(accepted, f"{target}/accepted", ["werk", "mdatum"])
    sinks.overwrite_table(quarantine, f"{target}/quarantine")
    return sinks.read_back(spark, f"{target}/accepted", schema=accepted.schema).select(*accepted.columns)


def passage_intake_job(spark: SparkSession, root: str) -> DataFrame:
    """Loads the passages twice into one target (a rerun) and returns the table."""
    target = sinks.fresh_location(spark, "passage_intake")
    source = f"{root.rstrip('/')}/passages.parquet"
    load_passages(spark, source, target)
    return load_passages(spark, source, target)


def merge_orders(store: Releases, batch: DataFrame, table: str = "vehicle_orders", keys: Sequence[str] = R.ORDER) -> None:
    """Inserts new keys and replaces existing ones: a batch row replaces the
    stored row in full.  Merging the same batch again changes nothing."""
    sinks.merge(store, table, batch.dropDuplicates(list(keys)), keys)
