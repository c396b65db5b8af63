"""Fixed schemas of the input tables and of the main results.

Inputs are always read with these schemas, so a file with a drifted or
inferred type fails at the scan instead of deep inside a join.
"""

from __future__ import annotations

from pyspark.sql import types as T

QTY = T.DecimalType(18, 4)

FORM_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("branch_id", T.LongType()),
    T.StructField("week", T.DateType()),
    T.StructField("alloc_round", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

FORM_CELLS = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("sheet_no", T.IntegerType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("col_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

FORM_UPLOADS = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("branch_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("uploaded_at", T.TimestampNTZType()),
    T.StructField("content", T.BinaryType()),
])

ADDITIONAL_ALLOCATIONS = T.StructType([
    T.StructField("branch_id", T.LongType()),
    T.StructField("week", T.DateType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("sku", T.StringType()),
    T.StructField("manager", T.StringType()),
    T.StructField("ca_allo", T.StringType()),
    T.StructField("tx_allo", T.StringType()),
])

SALES_ORDERS = T.StructType([
    T.StructField("order_no", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("branch_id", T.LongType()),
    T.StructField("week", T.DateType()),
    T.StructField("order_ts", T.TimestampNTZType()),
    T.StructField("customer", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("sales_person", T.StringType()),
    T.StructField("warehouse", T.StringType()),
    T.StructField("usage_unit", T.StringType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("memo", T.StringType()),
])

SALES_ROSTER = T.StructType([
    T.StructField("branch_id", T.LongType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("sales", T.StringType()),
    T.StructField("team", T.StringType()),
])

LEADERS = T.StructType([
    T.StructField("branch_id", T.LongType()),
    T.StructField("leader", T.StringType()),
    T.StructField("list_pos", T.IntegerType()),
])

INTAKE_WORKBOOKS = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("branch_id", T.LongType()),
    T.StructField("week", T.DateType()),
    T.StructField("kind", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("uploaded_at", T.TimestampNTZType()),
    T.StructField("content", T.BinaryType()),
])

# Additions and roster of a district in one table, told apart by ``kind``.
DISTRICT_LISTS = T.StructType([
    T.StructField("branch_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("week", T.DateType()),
    T.StructField("sku", T.StringType()),
    T.StructField("manager", T.StringType()),
    T.StructField("ca_allo", T.StringType()),
    T.StructField("tx_allo", T.StringType()),
    T.StructField("sales", T.StringType()),
    T.StructField("team", T.StringType()),
])

INPUTS = {
    "form_files": FORM_FILES,
    "form_cells": FORM_CELLS,
    "form_uploads": FORM_UPLOADS,
    "additional_allocations": ADDITIONAL_ALLOCATIONS,
    "sales_orders": SALES_ORDERS,
    "sales_roster": SALES_ROSTER,
    "leaders": LEADERS,
    "form_archive": FORM_FILES,
    "form_archive_cells": FORM_CELLS,
    "intake_workbooks": INTAKE_WORKBOOKS,
    "intake_leaders": LEADERS,
    "district_files": FORM_FILES,
    "district_cells": FORM_CELLS,
    "district_lists": DISTRICT_LISTS,
    "district_sales": SALES_ORDERS,
    "district_leaders": LEADERS,
}

CELL_COLUMNS = [f.name for f in FORM_CELLS.fields]

BALANCE_COLUMNS = ["branch_id", "week", "sheet", "sku", "leader", "location",
                   "flavor", "sat", "wed", "extra", "sold", "total"]

REPORT_MEASURES = ["sat", "wed", "extra", "sold", "total"]

REPORT_COLUMNS = (["branch_id", "week", "leader", "sheet", "sheet_no", "row_no",
                   "sku", "flavor"]
                  + [f"ca_{m}" for m in REPORT_MEASURES]
                  + [f"tx_{m}" for m in REPORT_MEASURES])
