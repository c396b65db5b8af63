"""Additional allocations, sales reports and rosters that arrive as workbooks.

The first tab is the table: row 1 names the columns, in any order and case.  Workbooks are
decoded on the executors; the rest is grouping and joining of their cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartonledger.functions.text import lenient_number
from cartonledger.sinks import tables as sink
from cartonledger.sources import xlsx

# Needed columns of each kind of workbook, as their headers read in lower case.
NEEDED = {
    "additional": ["sku", "manager", "ca_allo", "tx_allo"],
    "sales": ["sku", "item name", "sales person", "warehouse", "usage unit", "quantity"],
    "roster": ["sales", "team"],
}
NUMBERS = ["ca_allo", "tx_allo", "quantity"]
HEADERS = list(dict.fromkeys(name for names in NEEDED.values() for name in names))
ROW_KEY = ["file_id", "branch_id", "week", "kind", "row_no"]


def column_of(header: str) -> str:
    return header.replace(" ", "_")


def flat_rows(workbooks: DataFrame, decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows of all flat workbooks, and the rejected workbooks with the reason.

    ``decoded`` holds the cells and read errors of ``workbooks``.  Sheet rows without a value
    in a needed column give no row.  A workbook that lacks a needed column is rejected.
    """
    files = (workbooks.where(F.col("kind").isin(*NEEDED))
             .select("file_id", "branch_id", "week", "kind", "file_name").distinct())
    needed = F.create_map(*[x for kind, names in NEEDED.items()
                            for x in (F.lit(kind), F.array(*map(F.lit, names)))])
    first_tab = decoded.where("sheet_no = 0 and value is not null")
    headers = (first_tab.where("row_no = 1")
               .groupBy("file_id", F.lower("value").alias("header")).agg(F.min("col_no").alias("col_no")))
    errors = decoded.where("reason is not null").groupBy("file_id").agg(F.min("reason").alias("reason"))
    checked = (files.join(errors, "file_id", "left")
               .join(headers.groupBy("file_id").agg(F.collect_set("header").alias("present")), "file_id", "left")
               .withColumn("missing", F.array_except(needed[F.col("kind")],
                                                     F.coalesce("present", F.array().cast("array<string>"))))
               .withColumn("reason", F.coalesce("reason", F.when(F.size("missing") > 0, F.concat(
                   F.lit("missing columns: "), F.concat_ws(", ", "missing"))))))
    rejects = checked.where("reason is not null").select("file_id", "file_name", "reason")
    usable = (checked.where("reason is null").select("file_id", "branch_id", "week", "kind")
              .join(headers, "file_id").where(F.array_contains(needed[F.col("kind")], F.col("header"))))

    def read(header: str) -> F.Column:
        value = F.max(F.when(F.col("header") == header, F.col("value")))
        return (lenient_number(value) if header in NUMBERS else value).alias(column_of(header))

    rows = (first_tab.where("row_no > 1").join(usable, ["file_id", "col_no"])
            .groupBy(*ROW_KEY).agg(*map(read, HEADERS)))
    return rows, rejects


def write_flat_tables(workbooks: DataFrame, path: str) -> None:
    """Write the tables ``additional``, ``sales``, ``roster`` and ``rejects`` under ``path``."""
    flat = workbooks.where(F.col("kind").isin(*NEEDED))
    decoded = sink.stage(xlsx.decode_uploads(flat), "flat-cells")
    rows, rejects = flat_rows(flat, decoded)
    for kind, names in NEEDED.items():
        sink.write_replace(rows.where(F.col("kind") == kind).select(*ROW_KEY, *map(column_of, names)),
                           f"{path}/{kind}")
    sink.write_replace(rejects, f"{path}/rejects")


def read_flat_tables(spark, path: str) -> DataFrame:
    """The rows of all three tables, with null for the columns of other kinds."""
    parts = [spark.read.parquet(f"{path}/{kind}") for kind in NEEDED]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    return rows.select(*ROW_KEY, *map(column_of, HEADERS))
