"""The balance as it would stand had everyone written tabs, names, units and places correctly."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartonledger.functions.text import QTY_TYPE, box_to_carton, location_of, pack_size, strip_space
from cartonledger.operators import sales as S
from cartonledger.operators.forms import form_version_select
from cartonledger.plans.balance import KEY, MEASURES, allocation_balance, balance_with_positions
from cartonledger.plans.checks import sales_quarantine
from cartonledger.plans.repairs import leader_header_repair, tab_rename_match, with_repaired_headers
from cartonledger.sinks.tables import write_replace
from cartonledger.sources.tables import Inputs

# Other ways to write a unit, and other names of a location.
UNITS = {"ctn": "carton"}
PLACES = {"texas": "tx"}


def usual_packs(sales: DataFrame) -> DataFrame:
    """The pack size that most distinct lines of a SKU have; of equally common ones the smallest."""
    packs = (sales.where("sku is not null").dropDuplicates(["order_no", "line_no"])
             .select("sku", pack_size("item_name").alias("pack")).where("pack is not null")
             .groupBy("sku", "pack").agg(F.count("*").alias("lines")))
    return packs.groupBy("sku").agg(F.max_by("pack", F.struct("lines", -F.col("pack"))).alias("usual_pack"))


def uncounted_sales_repair(sales: DataFrame, roster: DataFrame, leaders: DataFrame) -> DataFrame:
    """Sales lines that count for nobody as written but do when read leniently.

    White space around unit, warehouse and team and the case of units and roster names don't
    matter, ``ctn`` is a carton and Texas is ``tx``; a box line without pack size takes the usual
    one of its SKU.  ``cartons`` is the count of one of the line's ``copies``.
    """
    aside = sales_quarantine(sales, roster, leaders).select("order_no", "line_no", "reason", "copies")
    lines = (sales.dropDuplicates(["order_no", "line_no"]).join(aside, ["order_no", "line_no"])
             .join(usual_packs(sales), "sku", "left"))
    unit, place = F.lower(strip_space("usage_unit")), strip_space("warehouse")
    location = location_of(place)
    for written, meant in UNITS.items():
        unit = F.when(unit == written, meant).otherwise(unit)
    for written, meant in PLACES.items():
        location = F.when(F.lower(place).startswith(written), meant).otherwise(location)
    boxes = box_to_carton(F.coalesce(pack_size("item_name"), F.col("usual_pack")), "quantity")
    cartons = (F.when(unit == "box", boxes.try_cast(QTY_TYPE))
               .when(unit == "carton", F.col("quantity").try_cast(QTY_TYPE)))
    read = (lines.withColumns({"location": location, "cartons": cartons, "sales_person": F.lower("sales_person")})
            .where("location is not null and cartons is not null"))
    # The first of the names that differ only by case counts, as it does in the roster.
    names = (S.roster_dedupe(roster).groupBy("branch_id", F.lower("sales").alias("sales"))
             .agg(F.min("pos").alias("row_no"), F.min_by(F.struct(strip_space("team").alias("team")), "pos")["team"]
                  .alias("team")))
    return (S.with_team_leader(read, names).join(S.listed_leaders(leaders), ["branch_id", "leader"], "left_semi")
            .select("order_no", "line_no", "branch_id", "week", "sku", "leader", "location", "cartons", "reason",
                    "copies"))


def write_repairs(inputs: Inputs, path: str) -> None:
    """Find every repair and keep each kind as a table under ``path``: tabs, headers and sales."""
    write_replace(tab_rename_match(inputs.form_files, inputs.form_cells), f"{path}/tabs")
    write_replace(leader_header_repair(inputs.form_files, inputs.form_cells, inputs.leaders), f"{path}/headers")
    write_replace(uncounted_sales_repair(inputs.sales, inputs.roster, inputs.leaders), f"{path}/sales")


def repaired_balance(inputs: Inputs, path: str) -> DataFrame:
    """The balance with the repairs stored at ``path``, next to each key's total as sent.

    Matched Wednesday tabs take the name of their Saturday sheet, headers read as repaired, white
    space around managers is ignored, and recovered sales lines count.  The inputs stay as they are.
    """
    spark = inputs.form_cells.sparkSession
    tabs, headers, sales = (spark.read.parquet(f"{path}/{name}") for name in ("tabs", "headers", "sales"))
    renamed = (form_version_select(inputs.form_files).where("alloc_round = 'wed'").join(tabs, ["branch_id", "week"])
               .select("file_id", F.col("wed_sheet").alias("sheet"), "sat_sheet"))
    cells = (with_repaired_headers(inputs.form_cells, headers).join(renamed, ["file_id", "sheet"], "left")
             .withColumn("sheet", F.coalesce("sat_sheet", "sheet")).select(*inputs.form_cells.columns))
    fixed = replace(inputs, form_cells=cells,
                    additional=inputs.additional.withColumn("manager", strip_space("manager")))
    recovered = sales.select("branch_id", "week", "sku", "leader", "location",
                             (F.col("cartons") * F.col("copies")).cast(QTY_TYPE).alias("sold"))
    sold = S.cartons_sold(inputs.sales, inputs.roster, inputs.leaders).unionByName(recovered)
    both = (balance_with_positions(fixed, sold=sold).select(*KEY, *MEASURES, "total", F.lit(True).alias("repaired"))
            .unionByName(allocation_balance(inputs).select(*KEY, *MEASURES, "total", F.lit(False).alias("repaired"))))
    as_sent = F.max(F.when(~F.col("repaired"), F.col("total"))).over(Window.partitionBy(*KEY))
    return both.withColumn("total_as_sent", as_sent).where("repaired").drop("repaired")
