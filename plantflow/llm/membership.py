"""Row addresses and bounded key filters, so that large texts are not shuffled.

Dropping or picking a few rows of a wide table by key normally shuffles the
whole table.  Here the keys are first folded into a bitmap of fixed size
(``SLOTS`` bits, 8 MB), which is broadcast; only rows whose slot is set can
have a partner and take part in the exact join, the rest pass by untouched.
A full bitmap makes the join larger, never wrong.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.sources.sinks import fresh_location

SLOTS = 1 << 26
AT = ["_file", "_row"]
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to the shared work folder and reads it back: cuts the plan
    and survives the loss of any executor."""
    path = fresh_location(df.sparkSession, name)
    passing = _passing.get()
    if passing is not None:
        passing.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Removes, at the end of the block, the tables that ``stored`` wrote within it.

    Nothing that is still lazy by then may read them.
    """
    made: list[str] = []
    token = _passing.set(made)
    try:
        yield
    finally:
        _passing.reset(token)
        settings = spark.sparkContext._jsc.hadoopConfiguration()
        for table in made:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
            path.getFileSystem(settings).delete(path, True)


def free_name(name: str, columns: Iterable[str]) -> str:
    """``name``, lengthened until no column is called so."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def _moved(columns: list[str]) -> dict[str, str]:
    """Other names for the columns that are called like an address."""
    names: dict[str, str] = {}
    for c in columns:
        if c.lower() in AT:
            names[c] = free_name(c, [*columns, *AT, *names.values()])
    return names


def located(df: DataFrame) -> DataFrame:
    """Adds the address of every row: its file and the row's index in it.

    A DataFrame that is not a plain file scan is stored first.  Columns that are
    called like an address move aside; ``unlocated`` brings them back.
    """
    moved = _moved(df.columns)
    own = [F.col(c).alias(moved.get(c, c)) for c in df.columns]
    at = [F.col("_metadata.file_path").alias(AT[0]), F.col("_metadata.row_index").alias(AT[1])]
    try:
        return df.select(*own, *at)
    except AnalysisException:
        return stored(df, "located").select(*own, *at)


def unlocated(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of a located table as they were, without addresses."""
    moved = _moved(columns)
    return rows.select(*[F.col(moved.get(c, c)).alias(c) for c in columns])


def _slot(keys: list[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(SLOTS))


def key_bitmap(df: DataFrame, keys: list[str]) -> DataFrame:
    """The set of keys as at most 2,049 bitmaps of 4 KB each."""
    slots = df.select(_slot(keys).alias("slot"))
    return (slots.groupBy(F.bitmap_bucket_number("slot").alias("_bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("_bits")))


def with_membership(df: DataFrame, keys: list[str], bitmap: DataFrame, name: str) -> DataFrame:
    """Adds a boolean: false where the row's key is surely not in the bitmap."""
    slot = _slot(keys)
    position = F.bitmap_bit_position(slot)
    bucket, bits = free_name("_bucket", df.columns), free_name("_bits", df.columns)
    byte = F.conv(F.hex(F.substring(bits, (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10)
    joined = df.join(F.broadcast(bitmap.toDF(bucket, bits)), F.bitmap_bucket_number(slot) == F.col(bucket), "left")
    hit = F.getbit(byte.cast("int"), (position % 8).cast("int")) == 1
    return joined.withColumn(name, F.coalesce(hit, F.lit(False))).drop(bucket, bits)


def without_rows(df: DataFrame, gone: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``df`` whose keys are not in ``gone``."""
    maybe = free_name("_maybe", df.columns)
    marked = with_membership(df, keys, key_bitmap(gone, keys), maybe)
    doubtful = marked.where(F.col(maybe)).join(gone.select(*keys), keys, "left_anti")
    return marked.where(~F.col(maybe)).unionByName(doubtful).select(*df.columns)
