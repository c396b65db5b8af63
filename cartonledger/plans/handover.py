"""The leader report as files to hand over: a workbook per week, and a table with the leader's own labels."""

from __future__ import annotations

import datetime as dt
import io
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cartonledger.plans.report import EXPORT_SCHEMA, workbooks_from
from cartonledger.plans.summaries import label_specs
from cartonledger.session import ship_package
from cartonledger.sinks.files import FILE_COLUMNS, read_files, write_files
from cartonledger.sources.xlsx import tab_sizes

# ---------------------------------------------------------------- workbooks


def write_workbooks(report: DataFrame, path: str) -> str:
    """Save one workbook per branch, week and leader; returns their folder.

    A workbook stands at ``branch_id=<id>/week=<Saturday>/<leader>Sum.xlsx``.  A second run
    replaces all of them; a stopped one leaves the earlier ones in force.
    """
    def named(books: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for book in books:
            paths = [f"branch_id={b.branch_id}/week={b.week}/{quote(b.leader, ' ')}Sum.xlsx" for b in book.itertuples()]
            yield pd.DataFrame({"file_path": paths, "content": book["content"]})

    return write_files(workbooks_from(report).mapInPandas(named, FILE_COLUMNS), path)


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """The saved workbooks with their numbers of tabs and data rows, counted in the files."""
    def counted(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in files:
            rows = []
            for file in batch.itertuples():
                branch, week, name = file.file_path.split("/")
                lines, leader = tab_sizes(file.content), unquote(name.removesuffix("Sum.xlsx"))
                rows.append((int(branch.partition("=")[2]), dt.date.fromisoformat(week.partition("=")[2]), leader,
                             f"{leader}Sum.xlsx", len(lines), sum(lines) - len(lines), file.content))
            yield pd.DataFrame(rows, columns=EXPORT_SCHEMA.names)

    ship_package(spark)
    return read_files(spark, path, "*.xlsx").mapInPandas(counted, EXPORT_SCHEMA)


# ---------------------------------------------------------------- labelled tables

LABELLED = pa.schema([
    ("branch_id", pa.int64()), ("leader", pa.string()), ("week", pa.date32()), ("sheet", pa.string()),
    ("sku", pa.string()), ("flavor", pa.string()), ("position", pa.int32()), ("label", pa.string()),
    ("amount", pa.decimal128(18, 4))])

LABELLED_DDL = ("branch_id bigint, leader string, week date, sheet string, sku string, flavor string, "
                "position int, label string, amount decimal(18,4)")


def write_labelled_tables(report: DataFrame, path: str) -> str:
    """Write one table per branch and leader, with that leader's bilingual labels as column names.

    A table is the folder ``branch_id=<id>/leader=<name>`` below the returned one: ``week``,
    ``sheet`` and the twelve report columns.  All are written by one job, a file per week, so no
    task holds more than one leader's week.  A second run replaces all tables.
    """
    specs = label_specs()

    def labelled(rows: pa.Table) -> pa.Table:
        branch, leader, week = (rows[c][0].as_py() for c in ("branch_id", "leader", "week"))
        table = (rows.sort_by([("sheet_no", "ascending"), ("sheet", "ascending"), ("row_no", "ascending")])
                 .select(["week", "sheet", *(column for _, column, _ in specs)])
                 .rename_columns(["week", "sheet", *(label.replace("{leader}", leader) for _, _, label in specs)]))
        out = io.BytesIO()
        pq.write_table(table, out)
        return pa.table({"file_path": [f"branch_id={branch}/leader={quote(leader, ' ')}/{week}.parquet"],
                         "content": [out.getvalue()]})

    ship_package(report.sparkSession)
    return write_files(report.groupBy("branch_id", "leader", "week").applyInArrow(labelled, FILE_COLUMNS), path)


def read_labelled_tables(spark: SparkSession, path: str) -> DataFrame:
    """All labelled tables as one: a row per written row and amount column, with the label found there."""
    def long(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in files:
            for file in batch.to_pylist():
                branch, leader, _ = file["file_path"].split("/")
                table = pq.read_table(io.BytesIO(file["content"]))
                week, sheet, sku, flavor, *amounts = table.columns
                for position, (label, amount) in enumerate(zip(table.column_names[4:], amounts, strict=True), start=3):
                    same = [int(branch.partition("=")[2]), unquote(leader.partition("=")[2])]
                    columns = [*([value] * len(table) for value in same), week, sheet, sku, flavor,
                               [position] * len(table), [label] * len(table), amount]
                    yield from pa.table(columns, schema=LABELLED).to_batches()

    return read_files(spark, path, "*.parquet").mapInArrow(long, LABELLED_DDL)
