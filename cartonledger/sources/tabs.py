"""Workbook tabs as a table that decodes only what a query asks for.

An allocation form has a cover, summaries and notes around its product sheets.  Filters on the
tab's name or position and on the file are handed down to the scan: tabs that they leave out are
neither unpacked nor parsed, and the workbooks of other files are passed over.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceReader, EqualTo, Filter, GreaterThan, GreaterThanOrEqual, In,
                                    InputPartition, IsNotNull, LessThan, LessThanOrEqual)

from cartonledger.session import ship_package
from cartonledger.sinks.files import file_system
from cartonledger.sources.xlsx import WorkbookError, iter_cells

CELLS = "file_id long, sheet string, sheet_no int, row_no int, col_no int, value string"
COMPARISONS = {EqualTo: operator.eq, GreaterThan: operator.gt, GreaterThanOrEqual: operator.ge,
               LessThan: operator.lt, LessThanOrEqual: operator.le, In: lambda value, given: value in given,
               IsNotNull: lambda value, _: True}
# The largest workbooks have some megabytes, so a task holds few at a time.
WORKBOOKS_AT_ONCE = 16


@dataclass
class RowGroup(InputPartition):
    """A part of a Parquet file with uploads."""

    path: str
    number: int


class TabReader(DataSourceReader):
    """Cells of the uploads under ``path``, after the filters that Spark hands down."""

    def __init__(self, path: str):
        self.path = path
        self.tests: dict[str, list[tuple[type, object]]] = {"file_id": [], "sheet": [], "sheet_no": []}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take the filters on file and tab, and leave the others to Spark."""
        for given in filters:
            name = given.attribute[0] if len(getattr(given, "attribute", ())) == 1 else None
            if name in self.tests and type(given) in COMPARISONS:
                self.tests[name].append((type(given), getattr(given, "value", None)))
            else:
                yield given

    def accepts(self, name: str, value: object) -> bool:
        return all(value is not None and COMPARISONS[kind](value, given) for kind, given in self.tests[name])

    def partitions(self) -> list[RowGroup]:
        store, path = file_system(self.path)
        return [RowGroup(part.path, group.id) for part in ds.dataset(path, filesystem=store).get_fragments()
                for group in part.row_groups]

    def read(self, partition: RowGroup) -> Iterator[tuple]:
        store, _ = file_system(self.path)
        with store.open_input_file(partition.path) as data:
            for batch in pq.ParquetFile(data).iter_batches(WORKBOOKS_AT_ONCE, [partition.number], ["file_id", "content"]):
                for upload in batch.to_pylist():
                    if self.accepts("file_id", upload["file_id"]):
                        yield from self._cells(**upload)

    def _cells(self, file_id: int | None, content: bytes | None) -> list[tuple]:
        try:
            return [(file_id, *cell) for cell in iter_cells(content or b"", self._wanted)]
        except WorkbookError:
            return []

    def _wanted(self, sheet: str | None, sheet_no: int) -> bool:
        return self.accepts("sheet", sheet) and self.accepts("sheet_no", sheet_no)


class WorkbookTabs(DataSource):
    """Source of workbook cells, read from a Parquet table of uploads."""

    @classmethod
    def name(cls) -> str:
        return "workbook_tabs"

    def schema(self) -> str:
        return CELLS

    def reader(self, schema) -> TabReader:
        return TabReader(self.options["path"])


def scan_tabs(spark: SparkSession, path: str) -> DataFrame:
    """Cells of the workbooks in the uploads table at ``path`` (``file_id``, ``content``).

    Unreadable workbooks have no cells; ``xlsx.ingest_rejects`` lists them.  A workbook that is
    damaged only in tabs that the query leaves out still gives the others.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WorkbookTabs)
    return spark.read.format("workbook_tabs").load(path)
