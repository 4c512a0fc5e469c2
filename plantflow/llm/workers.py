"""Settings for operators that hand texts to Python workers."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

from plantflow.shipping import ship_package

BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_PER_BATCH = 512


def prepare_workers(spark: SparkSession) -> None:
    """Sends the package's code along with tasks and keeps batches small.

    Texts can be long, and a worker and its executor each hold a whole batch.  A
    session that asks for smaller batches still gets them.
    """
    ship_package(spark)
    if not 0 < int(spark.conf.get(BATCH_SETTING)) <= TEXTS_PER_BATCH:
        spark.conf.set(BATCH_SETTING, str(TEXTS_PER_BATCH))


def joined(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Puts batches of short rows together until they hold at least ``rows``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def give_back_memory() -> None:
    """Returns freed memory to the system, since later tasks reuse the worker."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def tidy(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``work`` over a task's batches, giving memory back at its end."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        give_back_memory()

    return run
