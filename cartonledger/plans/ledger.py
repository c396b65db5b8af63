"""Every entry behind a balance: form cells, additions and sales lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartonledger.functions.text import QTY_TYPE, lenient_number
from cartonledger.operators.sales import IS_COUNTED, listed_leaders, measured_lines, with_team_leader
from cartonledger.plans.balance import KEY, balance_keys, form_model
from cartonledger.sources.tables import Inputs

# What tells entries apart; fields that a source lacks are null.
ENTRY = {"file_id": "bigint", "row_no": "int", "col_no": "int", "order_no": "string", "line_no": "int"}


def balance_ledger(inputs: Inputs) -> DataFrame:
    """One row per balance row and entry that counts in it; the amounts of a row add up to its total.

    Sales are negative and stand once per order line with the number of their ``copies``.  What
    counts on several sheets or for several leaders stands under each.
    """
    model = form_model(inputs)
    sheets = balance_keys(model).select("branch_id", "week", "sku", "sheet")
    of_sku = ["branch_id", "week", "sku"]

    def entries(rows: DataFrame, source, copies=F.lit(1)) -> DataFrame:
        fields = [(F.col(name) if name in rows.columns else F.lit(None)).cast(kind).alias(name)
                  for name, kind in ENTRY.items()]
        return rows.select(*KEY, source.alias("source"), *fields, copies.cast("bigint").alias("copies"),
                           F.col("amount").cast(QTY_TYPE).alias("amount"))

    cells = model.owned_numbers.where("number is not null").withColumn("amount", F.col("number"))
    by_location = F.explode(F.array(*(F.struct(F.lit(place).alias("location"), lenient_number(f"{place}_allo")
                                               .alias("amount")) for place in model.locations)))
    extra = (inputs.additional.withColumn("leader", F.lower("manager"))
             .join(listed_leaders(inputs.leaders), ["branch_id", "leader"], "left_semi")
             .select("branch_id", "week", "sku", "leader", "row_no", by_location.alias("part"))
             .select("*", "part.*").where("amount is not null").join(sheets, of_sku))
    # Read before copies are counted: what a line amounts to is shorter than its texts.
    line = F.struct("branch_id", "week", "sku", "sales_person", "location", "unit", "amount")
    lines = (measured_lines(inputs.sales, model.locations).groupBy("order_no", "line_no")
             .agg(F.any_value(line).alias("line"), F.count("*").alias("copies"))
             .select("order_no", "line_no", "copies", "line.*").where(IS_COUNTED).where("amount is not null"))
    sold = (with_team_leader(lines, inputs.roster, people=inputs.sales)
            .join(listed_leaders(inputs.leaders), ["branch_id", "leader"], "left_semi")
            .withColumn("amount", -F.col("amount") * F.col("copies")).join(sheets, of_sku))
    return reduce(DataFrame.unionByName, [entries(cells, F.col("alloc_round")), entries(extra, F.lit("extra")),
                                          entries(sold, F.lit("sold"), F.col("copies"))])
