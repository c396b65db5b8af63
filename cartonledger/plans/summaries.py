"""Reports built on the balance: alerts, weekly totals, trends and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartonledger.functions.text import QTY_TYPE
from cartonledger.operators.forms import LOCATIONS, FormModel
from cartonledger.operators.sales import listed_leaders

SERIES = ["branch_id", "sheet", "sku", "leader", "location"]


def negative_balance_alerts(balance: DataFrame) -> DataFrame:
    """Balance rows where more cartons were sold than allocated."""
    return (balance.where(F.col("total") < 0)
            .withColumn("shortfall", (-F.col("total")).cast(QTY_TYPE)))


def _sums(names=("sat", "wed", "extra", "sold", "total")):
    return [F.sum(n).cast(QTY_TYPE).alias(n) for n in names]


def leader_week_summary(balance: DataFrame) -> DataFrame:
    """Each leader's totals per branch, week and location."""
    return (balance.groupBy("branch_id", "week", "leader", "location")
            .agg(*_sums(), F.count("*").alias("n_rows"),
                 F.count(F.when(F.col("total") < 0, 1)).alias("n_negative")))


def sheet_week_summary(balance: DataFrame) -> DataFrame:
    """Totals per product sheet and week over all leaders and locations."""
    return (balance.groupBy("branch_id", "week", "sheet")
            .agg(F.count_distinct("sku").alias("n_skus"), *_sums()))


def oversold_top_skus(balance: DataFrame, k: int = 10) -> DataFrame:
    """The k most oversold (sheet, SKU) pairs of each branch and week."""
    per_sku = (balance.groupBy("branch_id", "week", "sheet", "sku")
               .agg(F.sum("total").cast(QTY_TYPE).alias("total"))
               .where(F.col("total") < 0))
    rank = F.row_number().over(Window.partitionBy("branch_id", "week")
                               .orderBy("total", "sheet", "sku"))
    return (per_sku.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
            .select("branch_id", "week", "rank", "sheet", "sku", "total"))


def balance_running_total(balance: DataFrame) -> DataFrame:
    """Each balance row with the running total of its key over the weeks."""
    w = (Window.partitionBy(*SERIES).orderBy("week")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return balance.select(
        "branch_id", "week", "sheet", "sku", "leader", "location", "total",
        F.sum("total").over(w).cast(QTY_TYPE).alias("running_total"),
        F.count("*").over(w).cast("int").alias("weeks_seen"))


def allocation_week_change(balance: DataFrame) -> DataFrame:
    """Allocation of each key against the previous week it was allocated."""
    w = Window.partitionBy(*SERIES).orderBy("week")
    allocated = (F.col("sat") + F.col("wed") + F.col("extra")).cast(QTY_TYPE)
    return (balance.withColumn("allocated", allocated)
            .withColumn("prev_week", F.lag("week").over(w))
            .withColumn("prev_allocated", F.lag("allocated").over(w))
            .select("branch_id", "week", "sheet", "sku", "leader", "location", "allocated",
                    "prev_week", "prev_allocated",
                    (F.col("allocated") - F.col("prev_allocated")).cast(QTY_TYPE).alias("change")))


def sell_through(balance: DataFrame) -> DataFrame:
    """Share of each leader's weekly allocation that was sold."""
    return (balance.groupBy("branch_id", "week", "leader", "location")
            .agg(F.sum(F.col("sat") + F.col("wed") + F.col("extra")).cast(QTY_TYPE)
                 .alias("allocated"),
                 F.sum("sold").cast(QTY_TYPE).alias("sold"))
            .withColumn("ratio", F.when(F.col("allocated") != 0,
                                        F.col("sold").cast("double")
                                        / F.col("allocated").cast("double"))))


def form_skus(model: FormModel) -> DataFrame:
    """Distinct (branch_id, week, sku) kept on any selected sheet of either round."""
    return model.kept.select("branch_id", "week", "sku").distinct()


def unmatched_sales_skus(model: FormModel, sold: DataFrame, extra: DataFrame) -> DataFrame:
    """Cartons sold and extra allocations whose SKU is on no selected sheet."""
    on_forms = form_skus(model)
    cols = ["branch_id", "week", "sku", "leader", "location"]
    sold_rows = sold.select(*cols, F.lit("sold").alias("source"), F.col("sold").alias("qty"))
    extra_rows = extra.select(*cols, F.lit("extra").alias("source"), "qty")
    return (sold_rows.unionByName(extra_rows)
            .join(on_forms, ["branch_id", "week", "sku"], "left_anti"))


def sku_on_many_sheets(model: FormModel) -> DataFrame:
    """SKUs kept on two or more selected sheets of one week."""
    sheets = model.kept.select("branch_id", "week", "sku", "sheet").distinct()
    return (sheets.groupBy("branch_id", "week", "sku")
            .agg(F.count("*").cast("int").alias("n_sheets"),
                 F.sort_array(F.collect_list("sheet")).alias("sheets"))
            .where(F.col("n_sheets") >= 2))


def sold_reconciliation(model: FormModel, sold: DataFrame, balance: DataFrame) -> DataFrame:
    """Where counted cartons went: onto forms, off forms, or counted again."""
    on_forms = form_skus(model)
    totals = sold.groupBy("branch_id", "week").agg(F.sum("sold").alias("sold_total"))
    off = (sold.join(on_forms, ["branch_id", "week", "sku"], "left_anti")
           .groupBy("branch_id", "week").agg(F.sum("sold").alias("sold_off_forms")))
    in_balance = balance.groupBy("branch_id", "week").agg(F.sum("sold").alias("sold_in_balance"))
    zero = F.lit(0).cast(QTY_TYPE)
    return (totals.join(off, ["branch_id", "week"], "left")
            .join(in_balance, ["branch_id", "week"], "left")
            .select("branch_id", "week",
                    F.col("sold_total").cast(QTY_TYPE).alias("sold_total"),
                    F.coalesce("sold_off_forms", zero).cast(QTY_TYPE).alias("sold_off_forms"),
                    F.coalesce("sold_in_balance", zero).cast(QTY_TYPE).alias("sold_in_balance")))


# Report column labels: (column, label template) in report order; {loc} is
# the location code and {leader} the leader as listed.
LABEL_TEMPLATES = [
    ("sku", "sku"),
    ("flavor", "flavor/口味"),
    ("{loc}_sat", "{loc} {leader} Sat/周六"),
    ("{loc}_wed", "{loc} {leader} Wed/周三"),
    ("{loc}_extra", "{loc} {leader} Additional/额外分配"),
    ("{loc}_sold", "{loc} {leader} quantity"),
    ("{loc}_total", "{loc} {leader} Total/总数"),
]


def label_specs(locations: tuple[str, ...] = LOCATIONS) -> list[tuple[int, str, str]]:
    """(position, column, label template with {leader}) in report order."""
    specs = [(c, t) for c, t in LABEL_TEMPLATES if "{loc}" not in c]
    for loc in locations:
        specs += [(c.format(loc=loc), t.replace("{loc}", loc))
                  for c, t in LABEL_TEMPLATES if "{loc}" in c]
    return [(i + 1, c, t) for i, (c, t) in enumerate(specs)]


def report_labels(leaders: DataFrame, locations: tuple[str, ...] = LOCATIONS) -> DataFrame:
    """Bilingual report column labels of every listed leader, in order."""
    specs = F.array(*[
        F.struct(F.lit(pos).alias("position"), F.lit(col).alias("column"),
                 F.lit(tmpl).alias("tmpl"))
        for pos, col, tmpl in label_specs(locations)])
    return (listed_leaders(leaders)
            .select("branch_id", "leader", F.explode(specs).alias("s"))
            .select("branch_id", "leader", F.col("s.position").alias("position"),
                    F.col("s.column").alias("column"),
                    F.replace(F.col("s.tmpl"), F.lit("{leader}"), F.col("leader")).alias("label")))
