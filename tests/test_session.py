"""Shuffles of a scaling session follow the amount of data."""

from __future__ import annotations

from pyspark.sql import functions as F

from plantflow.session import scaling_session


def test_large_shuffles_get_more_tasks(spark):
    """The test's own session has eight parts, whatever the size."""
    session = scaling_session(spark)
    assert session.conf.get("spark.sql.shuffle.partitions") == spark.conf.get("spark.sql.shuffle.partitions") == "8"
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    session.conf.set(size, "64k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k")
    groups = [s.range(400_000).selectExpr("id * 7 AS id").groupBy("id").count()
              .select(F.spark_partition_id().alias("task")).distinct().count() for s in (spark, session)]
    assert groups[0] <= 8 < groups[1]
    assert spark.conf.get(size) != "64k"
