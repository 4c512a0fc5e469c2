"""A session whose shuffles keep tasks small, however large the tables are."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Enough to keep a part of some hundred GB small; adaptive execution joins small parts again.
SHUFFLE_PARTS = 1000


def scaling_session(spark: SparkSession, part: str = "16m") -> SparkSession:
    """A session with the settings of ``spark`` that shuffles into many small parts.

    With a fixed number of parts, a task's share and so its memory grow with the
    tables.  Files are read in small pieces for the same reason.  Rows of one busy
    vehicle, which share a part, are split among tasks where a join allows it.

    ``part``: shuffled bytes that one task aims to read.  They are compressed; rows
    that repeat much take many times that room once a task sorts them.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.sql.") and spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(SHUFFLE_PARTS))
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "32m")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", part)
    session.conf.set("spark.sql.files.maxPartitionBytes", "16m")
    return session
