"""Keyed state kept from streams: vehicles in progress and repeat-failure alerts.

The state is stored in parts by vehicle, and each batch of rows is merged into the
parts that it touches by joins and grouping, so a batch of any size takes few jobs
and no call per key.  State, marks and alerts of a batch are released together.
The result does not depend on the order in which rows arrive, and a batch that is
replayed after a restart changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantflow import rules as R
from plantflow import schemas
from plantflow.operators import passages as P
from plantflow.sources import sinks
from plantflow.sources.releases import PART, Releases, part_of, values
from plantflow.streaming.common import read_stream

V = list(R.VEHICLE)
MILESTONE_CODES = [s for s, _ in R.MILESTONES]


def stored_batch(store: Releases, rows: DataFrame, parts: int) -> tuple[DataFrame, list[str]]:
    """A batch's rows, written once and read back, and the parts of the state that they touch."""
    place = sinks.fresh_location(store.spark, "new_state")
    sinks.overwrite_table(rows, place)
    new = sinks.read_back(store.spark, place, schema=rows.schema)
    return new, values(new.select(part_of(V, parts).alias(PART)))


def follow(store: Releases, root: str, table: str, take: Callable[[Releases, DataFrame], None],
           checkpoint: str) -> StreamingQuery:
    """Takes in all rows of a table below ``root`` that arrived since the last run with this checkpoint."""
    stream = read_stream(store.spark, root, table, schemas.TABLES[table])
    return (stream.writeStream.foreachBatch(lambda rows, _: take(store, rows))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# ---------------------------------------------------------------- vehicles in progress

IN_PROGRESS, SHIPPED = "in_progress", "shipped"
IN_PLANT = ["plant", *V]
WIP_STATE = "werk string, spj string, kanr string, plant string, last_status string, last_time timestamp_ntz"


def _latest(rows: DataFrame) -> DataFrame:
    """The latest milestone per plant and vehicle, and whether it has shipped."""
    last = F.when(F.col("last_time").isNotNull(), F.struct("last_time", "last_status"))
    return (rows.groupBy(*IN_PLANT).agg(F.max(last).alias("last"), F.bool_or("shipped").alias("shipped"))
            .select(*V, "plant", "last.last_status", "last.last_time", "shipped"))


def latest_milestones(passages: DataFrame) -> DataFrame:
    """What some passages tell about each vehicle; a shipping passage counts even without a time."""
    shipping = F.col("status0") == R.SHIP_CHECKPOINT
    df = P.with_plant(P.valid(passages)).where(
        F.col("plant").isNotNull() & (F.col("mdatumzeit").isNotNull() | shipping) & F.col("status0").isin(*MILESTONE_CODES))
    return _latest(df.select(*IN_PLANT, F.col("status0").alias("last_status"), F.col("mdatumzeit").alias("last_time"),
                             shipping.alias("shipped")))


def take_passages(store: Releases, passages: DataFrame, parts: int = 16) -> None:
    """Brings the vehicles in progress up to date with a batch of passages.

    The state of a vehicle that ships is removed.  Only its key stays, among the
    shipped ones, so that passages arriving later don't start new state.
    """
    new, touched = stored_batch(store, latest_milestones(passages), parts)
    if not touched:
        return
    shipped = (store.read(SHIPPED, new.select(*IN_PLANT).schema, touched)
               .unionByName(new.where("shipped").select(*IN_PLANT)).distinct())
    known = store.read(IN_PROGRESS, WIP_STATE, touched).withColumn("shipped", F.lit(False))
    open_ = _latest(known.unionByName(new)).join(shipped, IN_PLANT, "left_anti").select(*known.drop("shipped").columns)
    store.publish({IN_PROGRESS: (open_.withColumn(PART, part_of(V, parts)), touched),
                   SHIPPED: (shipped.withColumn(PART, part_of(V, parts)), touched)})


def wip_state_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Takes in the passages as a stream and returns the vehicles still in progress."""
    base = sinks.fresh_location(spark, "wip_state_stream")
    store = Releases(spark, f"{base}/store")
    follow(store, root, "passages", take_passages, f"{base}/checkpoint").awaitTermination()
    return store.read(IN_PROGRESS, WIP_STATE)


# ---------------------------------------------------------------- repeat failures

FAILURES, ALERTS, RAISED = "failures", "alerts", "raised_alerts"
TEST = [*V, "result_name"]
ALERT = "werk string, spj string, kanr string, result_name string, third_fail_time timestamp_ntz, failures long"


def take_results(store: Releases, results: DataFrame, parts: int = 16) -> None:
    """Brings failures and alerts up to date with a batch of test results.

    ``raised_alerts`` gets each alert once, with the batch that brings the third
    failure; failures that arrive later only correct the row in ``alerts``.
    """
    fails = results.where(F.col("result_value_id") == R.RESULT_FAIL)
    touched = values(fails.select(part_of(V, parts).alias(PART)))
    if not touched:
        return
    failures = store.read(FAILURES, fails.schema, touched).unionByName(fails).distinct()
    entries = store.stage(FAILURES, failures.withColumn(PART, part_of(V, parts)), touched)
    alerts = third_failures(store.staged(entries, fails.schema))
    staged = store.stage(ALERTS, alerts.withColumn(PART, part_of(V, parts)), touched)
    raised = store.staged(staged, ALERT).join(store.read(ALERTS, ALERT, touched), TEST, "left_anti")
    batch = sinks.fresh_location(store.spark, RAISED).rsplit("/", 1)[1]
    store.commit(entries + staged + store.stage_part(RAISED, raised, batch))


def repeat_failure_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    """Takes in the test results as a stream and returns the alerts."""
    base = sinks.fresh_location(spark, "repeat_failure_alerts")
    store = Releases(spark, f"{base}/store")
    follow(store, root, "test_results", take_results, f"{base}/checkpoint").awaitTermination()
    return store.read(ALERTS, ALERT)


def repeat_failure_alerts(results: DataFrame) -> DataFrame:
    """The third distinct failure per (vehicle, test) and their count."""
    return third_failures(results.where(F.col("result_value_id") == R.RESULT_FAIL).distinct())


def third_failures(fails: DataFrame) -> DataFrame:
    """The same of failures that are known to be distinct, for which their keys and times are enough."""
    counts = fails.groupBy(*TEST).agg(F.count(F.lit(1)).alias("failures")).where("failures >= 3")
    w = Window.partitionBy(*TEST).orderBy("capture_time")
    third = fails.select(*TEST, "capture_time").withColumn("_k", F.row_number().over(w)).where(F.col("_k") == 3) \
        .select(*TEST, F.col("capture_time").alias("third_fail_time"))
    return third.join(counts, TEST).select(*TEST, "third_fail_time", "failures")
