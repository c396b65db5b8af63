"""Connected components of a large graph of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartonledger.llm.batches import stage


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id it reaches) of every node but those.

    ``links`` has two id columns, in any direction and with repeats.  Each round links the
    larger neighbours of every node to its smallest one, then the smaller ones; the rounds
    end when nothing changes, after about the logarithm of the longest path.
    """
    a, b = (F.col(c) for c in links.columns)
    state, before = stage(links.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("component"))
                          .where("id <> component").distinct(), "links"), None
    while True:
        summary = tuple(state.agg(F.count("*"), F.sum(F.xxhash64("id", "component") % 1_000_000_007)).first())
        if summary == before or not summary[0]:
            return state
        before = summary
        both = state.union(state.select("component", "id"))
        lowest = both.groupBy("id").agg(F.least(F.min("component"), F.first("id")).alias("low"))
        large = (both.where("component > id").join(lowest, "id")
                 .select(F.col("component").alias("id"), F.col("low").alias("component")).distinct())
        lowest = large.groupBy("id").agg(F.min("component").alias("low"))
        small = (large.join(lowest, "id").select(F.col("component").alias("id"), "low")
                 .where("id <> low").union(lowest).distinct())
        state = stage(small.select("id", F.col("low").alias("component")), "links")
