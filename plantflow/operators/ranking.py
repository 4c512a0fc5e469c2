"""Top-1 per group, latest state and global line positions.

Top-1 filters sit directly on the window so Catalyst inserts a group limit
before the shuffle (a partial top-1 per task), which keeps a hot key from
carrying all its rows across the network.  Global positions are numbered per
day and offset by the sizes of earlier days, so no step ever needs the whole
table in one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


ColumnOrName = Column | str


def _cols(cols: Sequence[ColumnOrName]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def first_rows(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]) -> DataFrame:
    """The first row per key under ``order`` (which should be total)."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def first_with_ties(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]) -> DataFrame:
    """Every row tied for first place per key."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn("_rk", F.rank().over(w)).where(F.col("_rk") == 1).drop("_rk")


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName],
                out: str = "rn") -> DataFrame:
    """Numbers rows from 1 within each key, keeping all rows."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn(out, F.row_number().over(w))


def global_row_number(df: DataFrame, ts: str, order: Sequence[ColumnOrName],
                      out: str = "car_num") -> DataFrame:
    """Position of each row in one global order that starts with ``ts``.

    Rows are numbered within each calendar day of ``ts``; each day then adds the
    number of rows of all earlier days.  The per-day counts are one row per day,
    so the offset table is tiny.
    """
    day = F.to_date(F.col(ts))
    keyed = df.withColumn("_day", day)
    counts = keyed.groupBy("_day").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_day").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))).select("_day", "_off")
    w = Window.partitionBy("_day").orderBy(*_cols(order))
    numbered = keyed.withColumn("_local", F.row_number().over(w))
    return (numbered.join(offsets, "_day")
            .withColumn(out, (F.col("_off") + F.col("_local")).cast("bigint"))
            .drop("_day", "_off", "_local"))


def global_dense_rank(df: DataFrame, ts: str, out: str = "car_num") -> DataFrame:
    """Dense rank of ``ts`` over all rows: equal times share a position.

    Ranked per day, then offset by the number of distinct times of earlier
    days.
    """
    keyed = df.withColumn("_day", F.to_date(F.col(ts)))
    distinct_times = keyed.select("_day", ts).distinct()
    counts = distinct_times.groupBy("_day").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_day").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))).select("_day", "_off")
    w = Window.partitionBy("_day").orderBy(F.col(ts))
    ranked = keyed.withColumn("_local", F.dense_rank().over(w))
    return (ranked.join(offsets, "_day")
            .withColumn(out, (F.col("_off") + F.col("_local")).cast("bigint"))
            .drop("_day", "_off", "_local"))


def previous_in_stream(df: DataFrame, stream: Sequence[str], position: str,
                       out: str = "last_car_num", default: int = 0) -> DataFrame:
    """Previous ``position`` within the same stream (``default`` for the first).

    Computed per stream and block of positions, so no stream lands in one task;
    the first row of a block takes the last position of the stream's previous
    block, from a small per-(stream, block) summary.
    """
    stream = list(stream)
    # Blocks of consecutive positions split a long stream into bounded pieces.
    keyed = df.withColumn("_blk", F.floor(F.col(position) / F.lit(1 << 16)))
    w = Window.partitionBy(*stream, "_blk").orderBy(position)
    local = keyed.withColumn("_prev", F.lag(position, 1).over(w))
    last_of_block = keyed.groupBy(*stream, "_blk").agg(F.max(position).alias("_last"))
    wb = Window.partitionBy(*stream).orderBy("_blk")
    carry = last_of_block.withColumn("_carry", F.lag("_last", 1).over(wb)).select(*stream, "_blk", "_carry")
    return (local.join(carry, [*stream, "_blk"], "left")
            .withColumn(out, F.coalesce(F.col("_prev"), F.col("_carry"), F.lit(default)).cast("bigint"))
            .drop("_blk", "_prev", "_carry"))


def previous_row(df: DataFrame, keys: Sequence[str], ts: str, tie: str,
                 carry: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Adds, for each row, the ``carry`` columns of the row before it within
    ``keys`` in (``ts``, ``tie``) order; rows with a NULL ``ts`` are dropped.

    The window runs per key and calendar day, so one busy key (a vehicle
    passed through stations thousands of times, or a checkpoint with a whole
    site's traffic) is spread over its days.  The first row of a day takes the
    last row of the key's previous day from a per-(key, day) summary.
    """
    keys = list(keys)
    carry = list(carry)
    rows = df.where(F.col(ts).isNotNull()).withColumn("_day", F.to_date(F.col(ts)))
    w = Window.partitionBy(*keys, "_day").orderBy(F.col(ts), F.col(tie))
    for c in carry:
        rows = rows.withColumn(f"_lag_{c}", F.lag(c, 1).over(w))
    rows = rows.withColumn("_first", F.row_number().over(w) == 1)
    last = rows.groupBy(*keys, "_day").agg(
        F.max_by(F.struct(*carry), F.struct(F.col(ts), F.col(tie))).alias("_last"))
    wd = Window.partitionBy(*keys).orderBy("_day")
    carried = last.withColumn("_carry", F.lag("_last", 1).over(wd)).select(*keys, "_day", "_carry")
    out = rows.join(carried, [*keys, "_day"], "left")
    for c in carry:
        out = out.withColumn(prefix + c, F.when(F.col("_first"), F.col(f"_carry.{c}"))
                             .otherwise(F.col(f"_lag_{c}")))
    return out.drop("_day", "_first", "_carry", *[f"_lag_{c}" for c in carry])
