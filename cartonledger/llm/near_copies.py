"""Groups of near copies: an exact similarity join on word shingles.

Equal shingle sets are one text.  A text can only have a partner when few of its shingles
are its own, which one count over a fixed quarter of all shingles decides for most.  The
others are gathered by their rarest shared shingles, and within such a cluster partners are
searched by T-occurrence: short inverted lists are merged in a heap, long ones are probed
for the remaining candidates only (DivideSkip), and texts that reach the required overlap
are linked.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable
from itertools import groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartonledger.llm.batches import map_batches, mix, stage, utf8, window_hashes, word_hashes
from cartonledger.llm.components import components

# Sets up to this size are counted with all shingles, larger ones with a quarter.
SMALL_SET = 128
# Shingles that one search holds in memory; larger clusters are searched in blocks.
BLOCK_SHINGLES = 2_000_000
# Up to so many text numbers go to every task, so that whole texts needn't be shuffled to them.
BROADCAST_TEXTS = 2_000_000
# Weight of merging against probing in the choice of the long lists.
MERGE_WEIGHT = 0.0085


def shingles_of(data: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text is one run."""
    hashes = word_hashes(data.lower().split())
    if 0 < len(hashes) < size:
        return mix(window_hashes(hashes, len(hashes)) + np.uint64(len(hashes)))
    return np.unique(window_hashes(hashes, size))


def fingerprint(shingles: np.ndarray) -> tuple[int, int]:
    value = xxhash.xxh3_128_intdigest(shingles.tobytes())
    return (value >> 64) - (1 << 63), (value & (1 << 64) - 1) - (1 << 63)


def text_prints(documents: DataFrame, size: int) -> DataFrame:
    """Set size and fingerprint of every document."""

    def start() -> Callable:
        def work(ids, keys, texts):
            sets = [shingles_of(data, size) for data in texts]
            return [ids, keys, list(map(len, sets)), *zip(*map(fingerprint, sets), strict=True)]

        return work

    rows = documents.select("doc_id", F.xxhash64("text").alias("row_text"), utf8("text").alias("text"))
    return map_batches(rows, start, "doc_id long, row_text long, n_shingles long, print_high long, print_low long")


def counted_shingles(documents: DataFrame, size: int) -> DataFrame:
    """The shingles that are counted, with the fingerprint of their text.

    They are hashed again rather than kept: as stored numbers they would take more room
    than the documents.
    """

    def start() -> Callable:
        def work(texts):
            sets = [shingles_of(data, size) for data in texts]
            return [[fingerprint(s)[0] for s in sets],
                    [(s if len(s) <= SMALL_SET else s[s & np.uint64(3) == 0]).view(np.int64) for s in sets]]

        return work

    rows = map_batches(documents.select(utf8("text").alias("text")), start, "print_high long, counted array<long>")
    return rows.select("print_high", F.explode("counted").alias("shingle"))


def with_possible_partner(counted: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Texts with few enough shingles of their own to have a partner; none with one is lost."""
    own = (counted.groupBy("shingle").agg(F.min("print_high").alias("print_high"), F.max("print_high").alias("other"))
           .where("print_high = other").groupBy("print_high")
           .agg(F.count("*").alias("own"), F.count_if(F.col("shingle").bitwiseAND(3) == 0).alias("own_quarter")))
    spare = F.floor(F.col("n_shingles") * (100 - percent) / 100)
    # Partners of a set up to this size are small sets too, whose shingles are all counted.
    own_count = F.when(F.col("n_shingles") <= SMALL_SET * percent // 100, F.col("own")).otherwise(F.col("own_quarter"))
    return (texts.where("n_shingles > 0").join(own, "print_high", "left")
            .where(F.coalesce(own_count, F.lit(0)) <= spare).drop("own", "own_quarter"))


def shingle_sets(documents: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """The whole shingle sets of the given texts, read at their first document."""

    def start() -> Callable:
        def work(ids, prints, texts):
            sets = [shingles_of(data, size) for data in texts]
            right = [fingerprint(s)[0] == p for s, p in zip(sets, prints, strict=True)]
            return [[x for x, good in zip(column, right, strict=True) if good]
                    for column in (ids, [len(s) for s in sets], [s.view(np.int64) for s in sets])]

        return work

    chosen = texts.select(F.col("first_doc").alias("doc_id"), "print_high")
    if chosen.count() <= BROADCAST_TEXTS:
        chosen = F.broadcast(chosen)
    rows = documents.select("doc_id", utf8("text").alias("text")).join(chosen, "doc_id")
    return map_batches(rows.select("doc_id", "print_high", "text"), start,
                       "doc_id long, n_shingles long, shingles array<long>")


def clusters(sets: DataFrame, percent: int) -> DataFrame:
    """Group texts that share one of their rarest shingles; linked texts always do.

    Of two sets that overlap enough, the first ``spare + 1`` shingles in one common order
    have a shingle in common.  The order is by frequency, so frequent ones seldom count.
    """
    rows = sets.select("doc_id", "n_shingles", F.explode("shingles").alias("shingle"))
    frequency = rows.groupBy("shingle").agg(F.count("*").alias("texts"))
    ranked = rows.join(frequency.where("texts > 1"), "shingle").withColumns({
        "place": F.row_number().over(Window.partitionBy("doc_id").orderBy("texts", "shingle")),
        "shared": F.count("*").over(Window.partitionBy("doc_id"))})
    spare = F.floor(F.col("n_shingles") * (100 - percent) / 100)
    # Read twice below; without the written table all shingles would be shuffled twice.
    rarest = stage(ranked.where(F.col("place") + F.col("n_shingles") - F.col("shared") <= spare + 1)
                   .select("doc_id", "shingle"), "rarest-shingles")
    low = rarest.groupBy("shingle").agg(F.min("doc_id").alias("low"))
    return components(rarest.join(low, "shingle").where("doc_id <> low").select("doc_id", "low"))


class Groups:
    """Union-find over the texts of one search."""

    def __init__(self, count: int):
        self.parent = list(range(count))

    def root(self, item: int) -> int:
        while self.parent[item] != item:
            self.parent[item] = self.parent[self.parent[item]]
            item = self.parent[item]
        return item


def search_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all texts whose overlap is at least ``percent`` of their union.

    Each text looks for partners of its own size or larger.  Texts that are connected
    already are not compared again.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    everything = np.concatenate([sets[i] for i in order])
    owners = np.repeat(np.arange(len(order)), sizes)
    by_shingle = np.argsort(everything, kind="stable")
    ranks = np.empty(len(everything), np.int64)
    values = everything[by_shingle]
    fresh = np.concatenate(([True], values[1:] != values[:-1]))
    ranks[by_shingle] = np.cumsum(fresh) - 1
    bounds = np.append(np.flatnonzero(fresh), len(values))
    lists, lengths = owners[by_shingle], np.diff(bounds)
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    groups, links = Groups(len(order)), []
    for text, size in enumerate(sizes.tolist()):
        needed = -(-2 * percent * size // (100 + percent))
        mine = ranks[offsets[text]:offsets[text + 1]]
        mine = mine[lengths[mine] > 1]
        if len(mine) < needed:
            continue
        mine = mine[np.argsort(-lengths[mine], kind="stable")]
        long = min(needed - 1, int(needed / (MERGE_WEIGHT * math.log(lengths[mine[0]]) + 1)))
        short = [lists[bounds[r]:bounds[r + 1]] for r in mine[long:]]
        merged = groupby(heapq.merge(*(part[np.searchsorted(part, text + 1):].tolist() for part in short)))
        own = groups.root(text)
        found = [(other, count) for other, same in merged
                 if (count := sum(1 for _ in same)) >= needed - long and groups.root(other) != own]
        if not found:
            continue
        others, counts = (np.array(c) for c in zip(*found, strict=True))
        for left, rank in zip(range(long, 0, -1), mine[:long], strict=True):
            enough = counts + left >= needed
            others, counts = others[enough], counts[enough]
            if not len(others):
                break
            part = lists[bounds[rank]:bounds[rank + 1]]
            at = np.minimum(np.searchsorted(part, others), len(part) - 1)
            counts = counts + (part[at] == others)
        for other, overlap in zip(others.tolist(), counts.tolist(), strict=True):
            if 100 * overlap >= percent * (size + int(sizes[other]) - overlap):
                if groups.root(other) != groups.root(text):
                    groups.parent[groups.root(other)] = groups.root(text)
                    links.append((order[text], order[other]))
    return links


def cluster_links(sets: DataFrame, percent: int, block_shingles: int) -> DataFrame:
    """Search every cluster; those beyond ``block_shingles`` in pairs of blocks of similar size."""
    step = math.log(100 / percent) + 1e-9 if percent < 100 else 1.0
    sized = sets.withColumn("size_class", F.floor(F.log("n_shingles") / step))
    weight = sized.groupBy("cluster", "size_class").agg(F.sum("n_shingles").alias("weight"))
    whole = weight.groupBy("cluster").agg(F.sum("weight").alias("total"), F.map_from_entries(F.collect_list(
        F.struct("size_class", F.ceil(2 * F.col("weight") / block_shingles).alias("blocks")))).alias("blocks"))
    mine, above, below = (F.coalesce(F.try_element_at("blocks", F.col("size_class") + d), F.lit(0)) for d in (0, 1, -1))
    block = F.pmod(F.xxhash64("doc_id"), mine)

    def units(count, name):
        """Names of the pairs of this text's block with every block of a size class."""
        return F.when(count > 0, F.transform(F.sequence(F.lit(0).cast("long"), count - 1), name)) \
            .otherwise(F.array().cast("array<string>"))

    level, own = F.col("size_class"), F.col("block")
    same = units(mine, lambda k: F.concat_ws("/", level, F.least(k, own), F.greatest(k, own)))
    upper = units(above, lambda k: F.concat_ws("/", level, F.lit("up"), own, k))
    lower = units(below, lambda k: F.concat_ws("/", level - 1, F.lit("up"), k, own))
    spread = (sized.join(whole, "cluster").withColumn("block", block)
              .withColumn("unit", F.explode(F.when(F.col("total") <= block_shingles, F.array(F.lit("all")))
                                            .otherwise(F.concat(same, upper, lower))))
              .select("cluster", "unit", "doc_id", "shingles"))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["doc_id"].to_numpy()
        links = search_links([np.asarray(s) for s in group["shingles"]], percent)
        return pd.DataFrame([(ids[a], ids[b]) for a, b in links], columns=["a", "b"]).astype("int64")

    return spread.groupBy("cluster", "unit").applyInPandas(search, "a long, b long")


def group_near_copies(documents: DataFrame, size: int = 5, percent: int = 80,
                      block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """``n_shingles`` and ``component_id`` of every document (``doc_id``, text hash ``row_text``).

    Documents link when the intersection of their sets of ``size``-word shingles is at least
    ``percent`` percent of the union; the component is the smallest id reachable by links.
    No link between different texts is lost.  Null and empty texts have no shingles and are
    alone; repeated rows share a component; rows with a null id join a component but never
    name one; an empty table gives no rows; other columns are ignored.
    """
    counts = stage(text_prints(documents, size), "text-prints")
    prints = ["print_high", "print_low", "n_shingles"]
    texts = counts.where("doc_id is not null").groupBy(*prints).agg(F.min("doc_id").alias("first_doc"))
    possible = stage(with_possible_partner(counted_shingles(documents, size), texts, percent), "possible-partners")
    sets = stage(shingle_sets(documents, possible, size), "shingle-sets")
    clustered = (clusters(sets, percent).withColumnRenamed("component", "cluster"))
    leaders = clustered.select(F.col("cluster").alias("id")).distinct().withColumn("cluster", F.col("id"))
    members = clustered.select("id", "cluster").union(leaders).withColumnRenamed("id", "doc_id")
    linked = components(cluster_links(sets.join(members, "doc_id"), percent, block_shingles))
    named = (texts.join(linked.withColumnRenamed("id", "first_doc"), "first_doc", "left")
             .select(*prints, F.coalesce("component", "first_doc").alias("component")))
    return counts.join(named, prints, "left").select(
        "doc_id", "row_text", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))
