"""Writers: table and partition overwrites, snapshots, JDBC loads, keyed merges.

Every writer runs exactly one Spark job over a lazy plan.  Results are written
to durable storage and read back, rather than cached, so a lost executor only
re-runs its tasks and two sinks fed from one snapshot can never disagree.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantflow.sources.releases import PART, Releases, part_of, values


def work_dir(spark: SparkSession) -> str:
    """Shared folder for written intermediate and output tables.

    Uses the cluster's ``spark.checkpoint.dir``.  Only a local session without
    that setting gets a fresh temporary folder, which it then also uses as its
    checkpoint folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    base = tempfile.mkdtemp(prefix="plantflow-")
    spark.sparkContext.setCheckpointDir(base)
    return base


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, empty location for one run of one job below the work folder."""
    stamp = _dt.datetime.now().strftime("%Y%m%dT%H%M%S")
    return f"{work_dir(spark)}/plantflow/{name}/{stamp}-{uuid.uuid4().hex[:8]}"


def _is_path(target: str) -> bool:
    return "/" in target or ":" in target


def overwrite_table(df: DataFrame, target: str, fmt: str = "parquet") -> None:
    """Replace all rows of a table (catalog name) or of a table folder (path).

    For a catalog table the columns are selected in the table's order, because
    ``insertInto`` is positional.
    """
    if _is_path(target):
        df.write.mode("overwrite").format(fmt).save(target)
        return
    spark = df.sparkSession
    if spark.catalog.tableExists(target):
        order = spark.table(target).columns
        df.select(*order).write.insertInto(target, overwrite=True)
    else:
        df.write.mode("overwrite").format(fmt).saveAsTable(target)


def overwrite_partitions(df: DataFrame, target: str, by: Sequence[str], fmt: str = "parquet",
                         within: Column | None = None) -> None:
    """Replace only the partitions present in ``df``; all others survive.

    The ``dynamic`` overwrite mode holds for this write alone.  Rerunning the same write leaves the table as it
    was.  Partitions of a catalog table that fulfil ``within`` are emptied if ``df`` has no rows for them.
    """
    by = list(by)
    found = Observation()
    if within is not None:
        df = df.observe(found, F.collect_set(F.struct(*by)).alias("partitions"))
    # Rebalance on the partition columns: each task writes few folders, and
    # adaptive execution splits a hot partition (a busy site-day) into several
    # files instead of one oversized task.
    ordered = df.select(*[c for c in df.columns if c not in by], *by).hint("rebalance", *by)
    if _is_path(target):
        (ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*by).format(fmt).save(target))
        return
    spark = df.sparkSession
    if spark.catalog.tableExists(target):
        # Inserts into a catalog table follow the session's mode, not the writer's.
        setting = "spark.sql.sources.partitionOverwriteMode"
        before = spark.conf.get(setting)
        spark.conf.set(setting, "dynamic")
        try:
            ordered.select(*spark.table(target).columns).write.insertInto(target, overwrite=True)
        finally:
            spark.conf.set(setting, before)
        if within is not None:
            _empty_partitions(spark, target, by, within, {tuple(p) for p in found.get["partitions"]})
    else:
        ordered.write.mode("overwrite").partitionBy(*by).format(fmt).saveAsTable(target)


def _empty_partitions(spark: SparkSession, table: str, by: list[str], within: Column, but: set[tuple]) -> None:
    """Empties the partitions that fulfil ``within``, except some."""
    rows = spark.table(table)
    for partition in rows.where(within).select(*by).distinct().collect():
        if tuple(partition) not in but:
            which = ", ".join(f"`{c}` = {_literal(partition[c])}" for c in by)
            nothing = spark.createDataFrame([], rows.drop(*by).schema)
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({which}) SELECT * FROM {{nothing}}", nothing=nothing)


def _literal(value: object) -> str:
    if value is None:
        return "NULL"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def save_snapshot(df: DataFrame, target: str, fmt: str = "parquet") -> None:
    """Replace schema and rows of a snapshot table."""
    if _is_path(target):
        df.write.mode("overwrite").format(fmt).save(target)
    else:
        df.write.mode("overwrite").format(fmt).saveAsTable(target)


def read_back(spark: SparkSession, target: str, fmt: str = "parquet",
              schema: StructType | None = None) -> DataFrame:
    """Read a table written by one of the writers here.

    With ``schema`` the partition columns keep their declared types instead of
    the ones Spark would infer from folder names (a site code ``78`` must stay
    text).
    """
    if not _is_path(target):
        return spark.table(target)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(target)


def jdbc_replace(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    """Drop, recreate and load a database table."""
    df.write.mode("overwrite").jdbc(url, table, properties=dict(properties or {}))


def jdbc_reload(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
                batchsize: int = 10000, num_partitions: int = 8) -> None:
    """Empty a database table, keeping its definition, and load it in batches.

    ``num_partitions`` bounds the number of concurrent connections; each task
    inserts ``batchsize`` rows per round trip in its own transaction.
    """
    props = dict(properties or {})
    props.update({"truncate": "true", "batchsize": str(batchsize)})
    df.write.mode("overwrite").option("numPartitions", num_partitions).jdbc(url, table, properties=props)


def serving_reload(df: DataFrame, target: str, batchsize: int = 10000, url: str | None = None,
                   properties: Mapping[str, str] | None = None) -> None:
    """Truncate-and-reload of a serving table.

    With a JDBC ``url`` the rows go to the database in batches; otherwise the
    serving copy is a Parquet table folder written with files of at most
    ``batchsize`` rows.
    """
    if url is not None:
        jdbc_reload(df, url, target, properties, batchsize=batchsize)
        return
    df.write.mode("overwrite").option("maxRecordsPerFile", batchsize).parquet(target)


def publish(df: DataFrame, store: Releases, snapshot: str, serving: str, after: Callable[[], None] | None = None,
            batchsize: int = 10000, url: str | None = None,
            properties: Mapping[str, str] | None = None) -> DataFrame:
    """Stores a snapshot and its serving copy, then calls a hook.

    The serving copy is loaded from the written snapshot, not recomputed, and
    readers see both change at once: if either can't be written, both stay as
    they were.  It is a table of ``store`` in files of at most ``batchsize`` rows
    or, with a JDBC ``url``, one of that database.  ``after`` runs last.
    """
    entries = store.stage(snapshot, df.withColumn(PART, F.lit("all")), ["all"])
    written = store.staged(entries, df.schema)
    if url is None:
        entries += store.stage(serving, written.withColumn(PART, F.lit("all")), ["all"], maxRecordsPerFile=batchsize)
    else:
        jdbc_reload(written, url, serving, properties, batchsize=batchsize)
    store.commit(entries)
    if after is not None:
        after()
    return store.read(snapshot, df.schema)


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert or replace rows by key: a batch row replaces the target row in full.

    Target rows whose key is in the batch are removed with an anti join, then
    the batch is appended.  Applying the same batch twice gives the same table.
    The batch must hold one row per key.
    """
    keys = list(keys)
    kept = target.join(updates.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(updates.select(*target.columns))


def merge(store: Releases, table: str, updates: DataFrame, keys: Sequence[str], parts: int = 64) -> None:
    """Merges a batch into a table kept in ``parts`` by key.

    Only parts that hold a key of the batch are read and written; a table keeps
    the number of parts that it started with.
    """
    touched = values(updates.select(part_of(keys, parts).alias(PART)))
    merged = upsert(store.read(table, updates.schema, touched), updates, keys)
    store.publish({table: (merged.withColumn(PART, part_of(keys, parts)), touched)})


def take_rows(df: DataFrame, n: int, order: Sequence[str] | None = None) -> DataFrame:
    """Any ``n`` rows, or the first ``n`` in ``order`` for a repeatable pick."""
    return (df.orderBy(*order) if order else df).limit(n)
