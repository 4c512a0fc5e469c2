"""Connector for exported tables that applies simple conditions itself.

Register it once, then read with ``scan_source(spark, "table_export", ...)``:
conditions that compare a column with constants reach the reader, which skips
row groups by their statistics and hands Spark matching rows only.  Every row
group is a piece of work of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark.sql import SparkSession
from pyspark.sql import datasource as D
from pyspark.sql.types import StructType

from plantflow.shipping import ship_package

COMPARED = {D.EqualTo: "__eq__", D.GreaterThan: "__gt__", D.GreaterThanOrEqual: "__ge__", D.LessThan: "__lt__",
            D.LessThanOrEqual: "__le__"}


def condition(found: D.Filter) -> pc.Expression | None:
    """The condition for the source, or None if Spark has to apply it."""
    if isinstance(found, D.Not) or len(getattr(found, "attribute", ())) != 1:
        return None
    field = pc.field(found.attribute[0])
    if isinstance(found, D.In):
        return field.isin([v for v in found.value if v is not None])
    if isinstance(found, D.IsNotNull):
        return ~field.is_null()
    if isinstance(found, D.IsNull):
        return field.is_null()
    compare = COMPARED.get(type(found))
    return getattr(field, compare)(found.value) if compare else None


class RowGroup(D.InputPartition):
    def __init__(self, path: str, number: int):
        self.path = path
        self.number = number


class ExportReader(D.DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path = path
        self.columns = schema.names
        self.pushed: list[D.Filter] = []

    def pushFilters(self, filters: list[D.Filter]) -> Iterator[D.Filter]:
        for found in filters:
            if condition(found) is None:
                yield found
            else:
                self.pushed.append(found)

    def where(self) -> pc.Expression | None:
        return reduce(lambda a, b: a & b, map(condition, self.pushed)) if self.pushed else None

    def partitions(self) -> list[RowGroup]:
        """The row groups that may hold matching rows; one that is empty if none does."""
        groups = [RowGroup(piece.path, piece.row_groups[0].id)
                  for file in ds.dataset(self.path).get_fragments(filter=self.where())
                  for piece in file.split_by_row_group(filter=self.where())]
        return groups or [RowGroup("", -1)]

    def read(self, partition: RowGroup) -> Iterator[pa.RecordBatch]:
        if partition.path:
            whole = ds.dataset(self.path)
            piece = whole.format.make_fragment(partition.path, whole.filesystem, row_groups=[partition.number])
            for batch in piece.to_batches(schema=whole.schema, columns=self.columns, filter=self.where()):
                if batch.num_rows:
                    yield batch


class TableExport(D.DataSource):
    """Option ``path``: a Parquet file or folder; a schema has to be given."""

    @classmethod
    def name(cls) -> str:
        return "table_export"

    def reader(self, schema: StructType) -> ExportReader:
        return ExportReader(self.options["path"], schema)


def register(spark: SparkSession) -> None:
    """Makes the connector known to a session and lets conditions reach it."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(TableExport)
