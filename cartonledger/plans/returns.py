"""The sale that each returned line gives back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUYER = ["branch_id", "customer", "sku"]


def returns_to_sales(sales: DataFrame) -> DataFrame:
    """Each line with a negative quantity and the latest earlier sale of that customer and SKU.

    Sales and returns are laid out on one time line per customer, SKU and month, and each return
    looks back to the last sale.  Returns without one in their month take the last sale of the
    months before, kept as one row per month, so a customer who buys all day long is spread over
    many tasks.  At equal times the largest ``order_no``, then ``line_no``, is the latest.
    """
    lines = (sales.select("order_no", "line_no", *BUYER, "week", "order_ts", "quantity", "sales_person")
             .dropDuplicates(["order_no", "line_no"]).where("quantity < 0 or quantity > 0")
             .withColumns({"is_sale": F.col("quantity") > 0, "month": F.date_trunc("month", "order_ts")}))
    sale = F.struct("order_ts", "order_no", "line_no", "week", "sales_person")
    matched = F.col("customer").isNotNull() & F.col("sku").isNotNull()
    # At equal times returns come first, so that only earlier sales are behind them.
    line = (Window.partitionBy(*BUYER, "month").orderBy("order_ts", "is_sale", "order_no", "line_no")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (lines.where(matched).withColumn("sale", F.last(F.when(F.col("is_sale"), sale), True).over(line))
              .where(~F.col("is_sale")))
    months = Window.partitionBy(*BUYER).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    last = F.max(F.when(F.col("is_sale"), sale))
    before = (lines.where(matched).groupBy(*BUYER, "month").agg(last.alias("last"))
              .withColumn("before", F.last("last", True).over(months))
              .where("before is not null").select(*BUYER, "month", "before"))
    found = (placed.join(before, [*BUYER, "month"], "left").withColumn("sale", F.coalesce("sale", "before"))
             .drop("before"))
    alone = lines.where(~matched & ~F.col("is_sale")).withColumn("sale", F.lit(None).cast(found.schema["sale"].dataType))
    days = F.floor(F.timestamp_diff("SECOND", F.col("sale.order_ts"), F.col("order_ts")) / 86400).cast("int")
    return (found.unionByName(alone)
            .select("order_no", "line_no", "branch_id", "week", "quantity", F.col("sale.order_no").alias("sale_order_no"),
                    F.col("sale.line_no").alias("sale_line_no"), F.col("sale.week").alias("sale_week"),
                    F.col("sale.sales_person").alias("sale_person"), days.alias("days")))
