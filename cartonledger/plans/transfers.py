"""Settling oversold SKUs from cartons that other leaders have left."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartonledger.functions.text import QTY_TYPE

GROUP = ["branch_id", "week", "sheet", "sku", "location"]


def transfer_plan(balance: DataFrame, leaders: DataFrame) -> DataFrame:
    """Who hands how many cartons to whom, in the order of the leaders' list.

    The cartons to give and the cartons needed are laid out on one line each.  Between two
    neighbouring ends on either line, one leader gives and one needs, so no leader is
    compared with every other.
    """
    listed = leaders.groupBy("branch_id", "leader").agg(F.min("list_pos").alias("list_pos"))
    line = Window.partitionBy(*GROUP, "gives").orderBy("list_pos", "leader").rowsBetween(
        Window.unboundedPreceding, 0)
    ends = (balance.where("total <> 0").join(listed, ["branch_id", "leader"])
            .withColumn("gives", F.col("total") > 0)
            .withColumn("end", F.sum(F.abs("total")).over(line))
            .groupBy(*GROUP, "end").agg(F.max(F.when(F.col("gives"), F.col("leader"))).alias("giver"),
                                        F.max(F.when(~F.col("gives"), F.col("leader"))).alias("taker")))
    along = Window.partitionBy(*GROUP).orderBy("end")
    onward = along.rowsBetween(0, Window.unboundedFollowing)
    return (ends.select(*GROUP, F.first("giver", ignorenulls=True).over(onward).alias("from_leader"),
                        F.first("taker", ignorenulls=True).over(onward).alias("to_leader"),
                        (F.col("end") - F.coalesce(F.lag("end").over(along), F.lit(0))).cast(QTY_TYPE)
                        .alias("cartons"))
            .where("from_leader is not null and to_leader is not null"))
