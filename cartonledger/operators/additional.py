"""The additional allocation sheet: extra cartons per SKU, leader and location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartonledger.functions.text import QTY_TYPE, lenient_number
from cartonledger.operators.sales import listed_leaders

# Amount column of each location on the additional sheet.
AMOUNT_COLUMNS = {"ca": "ca_allo", "tx": "tx_allo"}


def additional_by_sku(additional: DataFrame, leaders: DataFrame,
                      amount_columns: dict[str, str] = AMOUNT_COLUMNS) -> DataFrame:
    """Extra allocation per branch, week, SKU, leader and location.

    The manager text is lower-cased but not trimmed, so ``'Bram '`` matches
    no leader.  Every kept sheet row gives one amount per location (possibly
    null); a key's amount is the sum of its non-null amounts, 0 if none.
    """
    amounts = F.array(*[F.struct(F.lit(loc).alias("location"),
                                 lenient_number(col).alias("qty"))
                        for loc, col in amount_columns.items()])
    rows = (additional.where(F.col("sku").isNotNull())
            .withColumn("leader", F.lower("manager"))
            .join(listed_leaders(leaders), ["branch_id", "leader"], "left_semi")
            .select("branch_id", "week", "sku", "leader", F.explode(amounts).alias("a")))
    return (rows.groupBy("branch_id", "week", "sku", "leader",
                         F.col("a.location").alias("location"))
            .agg(F.coalesce(F.sum("a.qty"), F.lit(0)).cast(QTY_TYPE).alias("qty")))
