"""Next week's cartons sold from all past weeks, and how far such forecasts miss.

A series is one SKU, leader and location of a branch.  Its forecast is an exponentially
weighted average of its past weeks, those without sales counting as 0.  How much the latest
week weighs (``alpha``) is learnt per branch: the value that would have missed least so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["branch_id", "sku", "leader", "location"]

# Weights of the latest week to choose from; the first one holds while nothing was learnt.
ALPHAS = (0.5, 0.3, 0.7, 0.1, 0.9)


def _past_averages(sales: F.Column, alpha: float) -> F.Column:
    """For each week of ``sales``, the weighted average of the weeks before it; 0 for the first."""
    def step(state, amount):
        weeks = F.size(state["averages"])
        weight = (1 - F.pow(F.lit(1 - alpha), weeks)) / alpha
        average = F.when(weeks == 0, F.lit(0.0)).otherwise(state["total"] / F.nullif(weight, F.lit(0.0)))
        return F.struct((state["total"] * (1 - alpha) + amount).alias("total"),
                        F.concat(state["averages"], F.array(average)).alias("averages"))

    start = F.struct(F.lit(0.0).alias("total"), F.array().cast("array<double>").alias("averages"))
    return F.aggregate(sales, start, step, lambda state: state["averages"])


def held_out_errors(sold: DataFrame) -> DataFrame:
    """Summed misses per branch and week with sales but the first, for every ``alpha``.

    Each week is forecast from the weeks before it, for all series seen up to then.
    """
    span = sold.groupBy("branch_id").agg(F.min("week").alias("first_week"), F.max("week").alias("last_week"))
    week_no = (F.datediff("week", "first_week") / 7).cast("int")
    last_no = (F.datediff("last_week", "first_week") / 7).cast("int")
    series = (sold.join(span, "branch_id").withColumns({"week_no": week_no, "last_no": last_no})
              .where("last_no > 0").groupBy(*SERIES, "first_week", "last_no")
              .agg(F.min("week_no").alias("since"), F.map_from_entries(F.collect_list(
                  F.struct("week_no", F.col("sold").cast("double")))).alias("by_week"))
              .withColumn("sales", F.transform(F.sequence(F.lit(0), "last_no"), lambda i: F.coalesce(
                  F.try_element_at("by_week", i), F.lit(0.0)))))
    forecasts = [_past_averages(F.col("sales"), a).alias(f"model_{k}") for k, a in enumerate(ALPHAS)]
    weeks = (series.select("*", *forecasts)
             .withColumn("i", F.explode(F.sequence(F.greatest("since", F.lit(1)), "last_no"))))
    actual = F.col("sales")[F.col("i")]
    missed = {"naive": F.col("sales")[F.col("i") - 1],
              **{f"model_{k}": F.col(f"model_{k}")[F.col("i")] for k in range(len(ALPHAS))}}
    return (weeks.groupBy("branch_id", F.expr("date_add(first_week, 7 * i)").alias("week"))
            .agg(F.count("*").alias("n_series"), *(F.sum(F.abs(f - actual)).alias(n) for n, f in missed.items()))
            .join(sold.select("branch_id", "week").distinct(), ["branch_id", "week"], "left_semi"))


def _least_missed(errors: list[F.Column]) -> F.Column:
    """Place in ``ALPHAS`` of the smallest error; the first of equals."""
    return F.array_min(F.array(*(F.struct(F.coalesce(e, F.lit(0.0)).alias("error"), F.lit(k).alias("k"))
                                 for k, e in enumerate(errors))))["k"]


def forecast_backtest(sold: DataFrame) -> DataFrame:
    """Mean miss per held-out week of the forecast and of assuming last week's sales again.

    ``alpha`` is chosen from earlier weeks only, so later sales change nothing.
    """
    earlier = Window.partitionBy("branch_id").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    models = [f"model_{k}" for k in range(len(ALPHAS))]
    chosen = held_out_errors(sold).withColumn("k", _least_missed([F.sum(m).over(earlier) for m in models]))
    return chosen.select("branch_id", "week", "n_series", (F.col("naive") / F.col("n_series")).alias("naive_error"),
                         (F.array(*models)[F.col("k")] / F.col("n_series")).alias("model_error"))


def demand_forecast(sold: DataFrame) -> DataFrame:
    """Next week's cartons per branch, SKU, leader and location, with the ``alpha`` used.

    The forecast week is the branch's latest week with sales plus 7 days.
    """
    best = _least_missed([F.sum(f"model_{k}") for k in range(len(ALPHAS))])
    learnt = (held_out_errors(sold).groupBy("branch_id").agg(best.alias("k"))
              .select("branch_id", F.array(*map(F.lit, ALPHAS))[F.col("k")].alias("alpha")))
    span = (sold.groupBy("branch_id").agg(F.max("week").alias("last_week"), F.min("week").alias("first_week"))
            .join(learnt, "branch_id", "left").withColumn("alpha", F.coalesce("alpha", F.lit(ALPHAS[0]))))
    rest = 1 - F.col("alpha")
    weight = F.pow(rest, F.datediff("last_week", "week") / 7)
    total_weight = (1 - F.pow(rest, F.datediff("last_week", "first_week") / 7 + 1)) / F.col("alpha")
    return (sold.join(span.withColumn("total_weight", total_weight), "branch_id")
            .groupBy(*SERIES, "last_week", "alpha", "total_weight")
            .agg(F.sum(weight * F.col("sold").cast("double")).alias("weighted"),
                 F.count("*").cast("int").alias("weeks_with_sales"))
            .select("branch_id", F.date_add("last_week", 7).alias("forecast_week"), "sku", "leader", "location",
                    (F.col("weighted") / F.col("total_weight")).alias("forecast"),
                    "weeks_with_sales", "alpha"))
