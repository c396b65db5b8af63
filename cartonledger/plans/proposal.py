"""Next week's Saturday form: whole cartons per sheet, SKU, leader and location, within the stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartonledger.functions.text import QTY_TYPE, lenient_number
from cartonledger.operators.forms import FormModel
from cartonledger.plans.balance import balance_with_positions, form_model
from cartonledger.sources.tables import Inputs, inputs_of_weeks


def stock_on_form(model: FormModel) -> DataFrame:
    """Stock of every SKU as typed on the selected Saturday sheets (``branch_id, week, sheet, sku, stock``).

    It is the column headed ``stock``; of several rows with one SKU the largest number counts.
    """
    columns = (model.headers.where("name = 'stock' and alloc_round = 'sat'")
               .select("file_id", "sheet", "col_no"))
    return (model.data_cells.select("file_id", "sheet", "row_no", "col_no", "value")
            .join(columns, ["file_id", "sheet", "col_no"])
            .join(model.kept, ["file_id", "sheet", "row_no"])
            .groupBy("branch_id", "week", "sheet", "sku").agg(F.max(lenient_number("value")).alias("stock")))


def share_whole_cartons(needs: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Add ``qty``: whole cartons for each row of a group by the method of the largest remainder.

    A group gets the sum of its ``need`` rounded up, but at most its ``stock`` rounded down; a
    null or negative stock is none.  Each row first gets the whole part of its share; the cartons
    left go to the largest remainders, ties in the given order.  All of it is exact arithmetic.
    """
    every = Window.partitionBy(*group)
    units = "cast(need * 10000 as decimal(18,0))"
    shared = (needs.withColumns({
        "all_units": F.sum(F.expr(units)).over(every),
        "cartons": F.greatest(F.lit(0), F.least(F.floor(F.coalesce("stock", F.lit(0))),
                                                F.ceil(F.sum("need").over(every)))).cast("decimal(14,0)")})
        .withColumns({"whole": F.expr(f"coalesce({units} * cartons div nullif(all_units, 0), 0)"),
                      "rest": F.expr(f"coalesce({units} * cartons % nullif(all_units, 0), 0)")}))
    place = F.row_number().over(every.orderBy(F.desc("rest"), *order))
    left = F.col("cartons") - F.sum("whole").over(every)
    return (shared.withColumn("qty", (F.col("whole") + (place <= left).cast("int")).cast("bigint"))
            .drop("all_units", "cartons", "whole", "rest"))


def allocation_proposal(inputs: Inputs, sold: DataFrame, forecast: DataFrame) -> DataFrame:
    """Propose the form of the week after each branch's latest Saturday form.

    ``sold`` and ``forecast`` hold the cartons sold per week and those expected next, per branch,
    SKU, leader and location.  A leader needs what is expected less what is left over from the
    latest week; an overdrawn balance counts as nothing left.  A SKU on several sheets is proposed on the first of them only
    and gets 0 on the others.  One row per sheet, SKU, listed leader and location, with the
    ``forecast``, ``left_over``, ``need`` and ``stock`` behind ``qty``.
    """
    sheets = form_model(inputs).sat_sheets
    latest = sheets.groupBy("branch_id").agg(F.max("week").alias("week"))
    current = inputs_of_weeks(inputs, latest)
    model = form_model(current)
    person = Window.partitionBy("branch_id", "sku", "leader", "location")
    # Extras and sales stand on every sheet that has the SKU, allocations on their own.
    left = F.sum(F.col("sat") + F.col("wed")).over(person) + F.max("extra").over(person) - F.max("sold").over(person)
    first = F.min(F.struct("sheet_no", "sheet")).over(Window.partitionBy("branch_id", "sku"))["sheet"]
    positions = current.leaders.groupBy("branch_id", "leader").agg(F.min("list_pos").alias("list_pos"))
    rows = (balance_with_positions(current, model, sold=sold)
            .withColumns({"left_over": F.greatest(left, F.lit(0)).cast(QTY_TYPE), "here": F.col("sheet") == first})
            .join(forecast.select("branch_id", "sku", "leader", "location", "forecast"),
                  ["branch_id", "sku", "leader", "location"], "left")
            .join(stock_on_form(model), ["branch_id", "week", "sheet", "sku"], "left")
            .join(positions, ["branch_id", "leader"]))
    expected = F.coalesce(F.col("forecast").try_cast(QTY_TYPE), F.lit(0))
    need = F.when(F.col("here"), F.greatest(expected - F.col("left_over"), F.lit(0))).otherwise(0).cast(QTY_TYPE)
    proposed = share_whole_cartons(rows.withColumn("need", need), ["branch_id", "sheet", "sku"],
                                   ["list_pos", "leader", "location"])
    return proposed.select("branch_id", F.date_add("week", 7).alias("week"), "sheet", "sku", "leader", "location",
                           "flavor", expected.cast(QTY_TYPE).alias("forecast"), "left_over", "need", "stock", "qty")
