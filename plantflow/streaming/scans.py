"""Open modules, kept up to date from a stream of scans.

The store holds the latest scan of every module of every vehicle, in parts by
vehicle.  A batch of scans is compared with the parts it touches; history is not
read again, and no state grows inside the stream.  The latest of several scans
doesn't depend on the order in which they arrive, so late scans and batches that
are replayed after a restart do no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantflow import rules as R
from plantflow import schemas
from plantflow.sources import sinks
from plantflow.sources.releases import PART, Releases, part_of, values
from plantflow.streaming.common import read_stream

V = list(R.VEHICLE)
MODULE = [*V, "module"]
TABLE = "latest_scans"


def latest_scans(scans: DataFrame) -> DataFrame:
    """The latest scan per module; of several at one time the greatest code, none being the least."""
    return (scans.where(F.col("station_ts").isNotNull()).groupBy(*MODULE)
            .agg(F.max(F.struct("station_ts", "meldekz")).alias("scan")).select(*MODULE, "scan.*"))


def take_scans(store: Releases, scans: DataFrame, parts: int = 16) -> None:
    """Brings the latest scans up to date with a batch of new ones."""
    new = latest_scans(scans)
    place = sinks.fresh_location(store.spark, "new_scans")
    sinks.overwrite_table(new, place)
    new = sinks.read_back(store.spark, place, schema=new.schema)
    touched = values(new.select(part_of(V, parts).alias(PART)))
    if touched:
        latest = latest_scans(store.read(TABLE, new.schema, touched).unionByName(new))
        store.publish({TABLE: (latest.withColumn(PART, part_of(V, parts)), touched)})


def open_modules(store: Releases, closing=R.CLOSING_SCAN_CODES) -> DataFrame:
    """Modules that their latest scan leaves open."""
    schema = latest_scans(store.spark.createDataFrame([], schemas.PART_SCANS)).schema
    latest = store.read(TABLE, schema)
    return latest.where(F.col("meldekz").isNotNull() & ~F.col("meldekz").isin(*closing)) \
                 .select(*MODULE, "meldekz", "station_ts")


def follow_scans(store: Releases, root: str, checkpoint: str) -> StreamingQuery:
    """Takes in all scans below ``root`` that arrived since the last run with this checkpoint."""
    stream = read_stream(store.spark, root, "part_scans", schemas.PART_SCANS)
    return (stream.writeStream.foreachBatch(lambda scans, _: take_scans(store, scans))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def open_scan_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Takes in the scans as a stream and returns the open modules."""
    base = sinks.fresh_location(spark, "open_scan_stream")
    store = Releases(spark, f"{base}/store")
    follow_scans(store, root, f"{base}/checkpoint").awaitTermination()
    return open_modules(store)
