"""Exact deduplication of texts with stateful streaming.

Texts are equal when they are the same after every run of ASCII white space is
replaced by one space.  A stream over the fingerprints keeps one state entry
per digest on disk (RocksDB), without expiry: the group's size, its smallest
document id and the address (file and row) of that document's content.  Only
rows that hit an existing entry have their full bytes compared; should two
texts share a digest, they are told apart by their bytes.

Defined results: a null text counts as empty; empty texts are equal to each
other; of rows that repeat a document id with the same text, the first stays; a
null id sorts after all others; an empty table gives an empty result; long texts
are compared whole; further columns may have any names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.llm.membership import AT, key_bitmap, located, stored, unlocated, with_membership, without_rows
from plantflow.sources.sinks import fresh_location

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _groups(spark: SparkSession, log: str, schema, state: str) -> DataFrame:
    """Streams the fingerprint log into keyed state and reads the state back.

    The state folder outlives the run: streaming more log files into it later
    continues where it stopped.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    # Each store would otherwise reserve 4 MB of disk for its manifest.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage", "true")
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB", "100")
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *AT))
    query = (session.readStream.schema(schema).parquet(log)
             .groupBy("digest").agg(first.alias("first"), F.count("*").alias("rows"))
             .writeStream.outputMode("update").format("noop")
             .option("checkpointLocation", state).trigger(availableNow=True).start())
    query.awaitTermination()
    entries = session.read.format("statestore").load(state)
    first, rows = [F.col("value")[f] for f in entries.schema["value"].dataType.names]
    found = entries.select(F.col("key.digest").alias("digest"), first["doc_id"].alias("keep_id"),
                           *[first[c].alias(f"keep{c}") for c in AT], rows.alias("group_size"))
    path = fresh_location(spark, "exact_dedup_groups")
    found.write.parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def judged(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document: its address, digest, group and whether it stays.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    """
    return _judged(located(docs), digest)


def _judged(rows: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    spark = rows.sparkSession
    content = rows.select("doc_id", *AT, normalised(F.col("text")).alias("content"))
    content = content.withColumn("digest", digest(F.col("content")))
    log = fresh_location(spark, "exact_dedup_log")
    prints = content.drop("content")
    prints.write.parquet(log)
    prints = spark.read.schema(prints.schema).parquet(log)
    if prints.isEmpty():
        groups = prints.select("digest", F.col("doc_id").alias("keep_id"),
                               *[F.col(c).alias(f"keep{c}") for c in AT], F.lit(0).cast("long").alias("group_size"))
    else:
        groups = _groups(spark, log, prints.schema, fresh_location(spark, "exact_dedup_state"))

    shared = groups.where("group_size > 1").select("digest")
    hits = (with_membership(content, ["digest"], key_bitmap(shared, ["digest"]), "_hit")
            .where("_hit").drop("_hit"))
    texts = hits.groupBy("digest", "content").agg(F.count("*").alias("rows"))
    clashes = stored(texts.groupBy("digest").agg(F.count("*").alias("texts")).where("texts > 1")
                     .select("digest"), "exact_dedup_clashes")

    verdict = prints.join(groups, "digest")
    if not clashes.isEmpty():
        verdict = (verdict.join(clashes, "digest", "left_anti")
                   .unionByName(_by_content(hits.join(clashes, "digest", "left_semi"), verdict.columns)))
    same_row = F.lit(True)
    for c in AT:
        same_row = same_row & (F.col(c) == F.col(f"keep{c}"))
    return verdict.withColumn("kept", same_row).drop(*[f"keep{c}" for c in AT])


def _by_content(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Groups of the few rows whose digest stands for several texts."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *AT))
    groups = rows.groupBy("digest", "content").agg(first.alias("first"), F.count("*").alias("group_size"))
    groups = groups.select("digest", "content", F.col("first.doc_id").alias("keep_id"),
                           *[F.col(f"first.{c}").alias(f"keep{c}") for c in AT], "group_size")
    return rows.join(groups, ["digest", "content"]).select(*columns)


def deduplicate(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns."""
    rows = located(docs)
    gone = stored(_judged(rows).where("NOT kept").select(*AT), "exact_dedup_gone")
    return unlocated(without_rows(rows, gone, AT), docs.columns)


def exact_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat an earlier one: one row per document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return judged(docs).select("doc_id", "keep_id", "group_size", "kept",
                               F.col("digest").alias("text_sha256"))
