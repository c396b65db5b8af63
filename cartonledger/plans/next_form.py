"""Next week's blank Saturday form as a workbook: every current SKU, every listed leader in both blocks."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartonledger.operators.forms import FormModel
from cartonledger.plans.balance import balance_keys
from cartonledger.session import ship_package
from cartonledger.sinks.files import FILE_COLUMNS, read_files, write_files
from cartonledger.sources.xlsx import build_workbook, decode_uploads

# Tabs that stand before the product sheets of every form.
FRONT_TABS = ("Cover", "Summary", "Guide", "Totals")


def write_next_forms(model: FormModel, path: str) -> str:
    """Save one blank form per branch, ``branch_id=<id>/<Saturday>.xlsx``, and return their folder.

    A form is for the week after the branch's latest one with selected sheets and has those sheets
    with their SKUs and flavors.  A second run replaces the forms.
    """
    latest = model.sat_sheets.groupBy("branch_id").agg(F.max("week").alias("week"))
    names = F.transform(F.array_sort(F.collect_list(F.struct("list_pos", "leader"))), lambda item: item["leader"])
    leaders = (model.leaders.where("leader is not null").groupBy("branch_id", "leader")
               .agg(F.min("list_pos").alias("list_pos")).groupBy("branch_id").agg(names.alias("leaders")))
    lines = (model.sat_sheets.join(latest, ["branch_id", "week"]).select("branch_id", "week", "sheet", "sheet_no")
             .join(balance_keys(model).drop("sheet_no"), ["branch_id", "week", "sheet"], "left")
             .join(leaders, "branch_id", "left"))

    def form(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows.iloc[0]
        people = [] if first["leaders"] is None else list(first["leaders"])
        tabs, sheets = [], set(rows["sheet"])
        for name in FRONT_TABS:
            while name in sheets:
                name += "_"
            tabs.append((name, []))
        for (_, sheet), part in rows.groupby(["sheet_no", "sheet"]):
            part = part[part["sku"].notna()].sort_values("sku")
            body = [[sku] if flavor is None else [sku, flavor] for sku, flavor in zip(part["sku"], part["flavor"])]
            tabs.append((sheet, [[], ["SKU", "Flavor", "Type", *people, "Stock", "Type", *people], *body]))
        week = first["week"] + pd.Timedelta(days=7)
        return pd.DataFrame({"file_path": [f"branch_id={first['branch_id']}/{week}.xlsx"],
                             "content": [build_workbook(tabs)]})

    ship_package(model.leaders.sparkSession)
    return write_files(lines.groupBy("branch_id").applyInPandas(form, FILE_COLUMNS), path)


def read_next_forms(spark: SparkSession, path: str) -> DataFrame:
    """One row per cell of the saved forms."""
    files = read_files(spark, path, "*.xlsx").select(
        F.regexp_extract("file_path", "branch_id=(-?[0-9]+)/", 1).cast("long").alias("file_id"),
        F.regexp_extract("file_path", "/(.*)[.]xlsx", 1).alias("file_name"), "content")
    return decode_uploads(files).select(F.col("file_id").alias("branch_id"), F.to_date("file_name").alias("week"),
                                        "sheet", "sheet_no", "row_no", "col_no", "value")
