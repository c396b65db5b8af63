"""Removal of long passages that an earlier document already has.

Runs of ``window`` words are the edges of a de Bruijn graph over the corpus.  Consecutive
runs that share their smallest k-mer hash form a path; equal paths of different documents
are found by one join, whole, without listing their edges.  Only where documents share a
k-mer but differ around it, the graph branches: those paths are read again at their source
coordinates and compared edge by edge.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartonledger.llm.batches import BASE, ROW_KEY, keyed, map_batches, mix, stage, utf8, window_hashes, word_hashes

KMER = 16


@lru_cache(maxsize=1)
def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    out = []
    for base in (BASE, pow(BASE, -1, 2 ** 64)):
        factors = np.full(count + 1, base, np.uint64)
        factors[0] = 1
        out.append(np.cumprod(factors, dtype=np.uint64))
    return tuple(out)


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every ``size`` consecutive values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:len(values) - width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def anchors_of(hashes: np.ndarray, window: int) -> np.ndarray:
    """For every run of ``window`` words, its smallest k-mer hash."""
    return sliding_minimum(window_hashes(hashes, KMER), window - KMER + 1)


def paths_of(words: list[bytes], window: int) -> tuple[np.ndarray, ...]:
    """Anchor, hash of all words, first run and number of runs of every path of a text."""
    if len(words) < window:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    hashes = word_hashes(words)
    anchors = anchors_of(hashes, window)
    starts = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
    ends = np.append(starts[1:], len(anchors))
    up, down = powers(1 << max(12, len(words).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes) * up[:len(hashes)], dtype=np.uint64)))
    body = mix((sums[ends + window - 1] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return anchors[starts].view(np.int64), body.view(np.int64), starts, ends - starts


def graph_paths(rows: DataFrame, window: int) -> DataFrame:
    def start() -> Callable:
        def work(ids, keys, texts):
            out = [paths_of(data.split(), window) for data in texts]
            counts = [len(o[0]) for o in out]
            return [np.repeat(np.array(ids, np.int64), counts), np.repeat(np.array(keys, np.int64), counts),
                    *(np.concatenate([o[i] for o in out]) for i in range(4))]

        return work

    return map_batches(rows.select(*ROW_KEY, utf8("text").alias("text")), start,
                       "row_doc long, row_text long, anchor long, body long, start long, runs long")


def branch_edges(rows: DataFrame, branches: DataFrame, window: int) -> DataFrame:
    """The runs of the branching paths, hashed one by one from the texts."""

    def start() -> Callable:
        def work(ids, keys, texts, starts, runs):
            out = []
            for doc, key, data, at, count in zip(ids, keys, texts, starts, runs, strict=True):
                hashes = word_hashes(data.split())
                places = np.concatenate([np.arange(s, s + n) for s, n in zip(at, count, strict=True)])
                edges, anchors = window_hashes(hashes, window)[places], anchors_of(hashes, window)[places]
                out.append((np.full(len(places), doc), np.full(len(places), key), anchors.view(np.int64),
                            edges.view(np.int64), places))
            return [np.concatenate(c) for c in zip(*out, strict=True)]

        return work

    per_row = branches.groupBy(*ROW_KEY).agg(F.collect_list(F.struct("start", "runs")).alias("paths"))
    texts = (rows.select(*ROW_KEY, utf8("text").alias("text")).join(per_row, ROW_KEY)
             .select(*ROW_KEY, "text", "paths.start", "paths.runs"))
    return map_batches(texts, start, "row_doc long, row_text long, anchor long, edge long, start long")


def repeated_ranges(rows: DataFrame, window: int) -> DataFrame:
    """Word ranges (``start`` to ``stop``) whose every run also starts in a smaller document."""
    paths = stage(graph_paths(rows, window), "paths")
    shared = paths.groupBy("anchor").agg(F.min("row_doc").alias("low"), F.max("row_doc").alias("high"))
    common = stage(paths.join(shared.where("low < high").select("anchor"), "anchor"), "shared-paths")
    first = common.groupBy("anchor", "body").agg(F.min("row_doc").alias("first_doc"))
    branching = first.groupBy("anchor").agg(F.count("*").alias("bodies"), F.min("first_doc").alias("lowest"))
    judged = common.join(first, ["anchor", "body"])
    whole = (judged.where("first_doc < row_doc")
             .select(*ROW_KEY, "start", (F.col("start") + F.col("runs") + window - 1).alias("stop")))
    branches = judged.where("first_doc = row_doc").join(branching.where("bodies > 1"), "anchor")
    edges = stage(branch_edges(rows, branches, window), "edges")
    owners = edges.groupBy("anchor", "edge").agg(F.min("row_doc").alias("first_doc"), F.max("row_doc").alias("last"))
    single = (edges.join(owners.where("first_doc < last"), ["anchor", "edge"]).where("first_doc < row_doc")
              .select(*ROW_KEY, "start", (F.col("start") + window).alias("stop")))
    return whole.union(single)


def remove_repeats(documents: DataFrame, window: int = 50) -> DataFrame:
    """Drop every word inside a run of ``window`` words that also starts in a smaller ``doc_id``.

    One row per document: ``n_words``, ``n_removed`` and ``kept`` (the other words, joined by
    one space).  Runs are judged on the input, not on what is left.  Null and empty texts have
    no words; rows with a null id count as the smallest document; rows with equal ids never
    remove each other's words; an empty table gives no rows; other columns are ignored.
    """
    rows = keyed(documents.select("doc_id", "text"))
    ranges = repeated_ranges(rows, window).groupBy(*ROW_KEY).agg(
        F.collect_set(F.struct("start", "stop")).alias("ranges"))

    def start() -> Callable:
        def work(ids, texts, starts, stops):
            out = []
            for data, begin, end in zip(texts, starts, stops, strict=True):
                words = data.split()
                kept = words
                if begin:
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, begin, 1)
                    np.add.at(change, end, -1)
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                out.append((len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "replace")))
            return [ids, *zip(*out, strict=True)]

        return work

    texts = (rows.select("doc_id", *ROW_KEY, utf8("text").alias("text")).join(ranges, ROW_KEY, "left")
             .select("doc_id", "text", "ranges.start", "ranges.stop"))
    return map_batches(texts, start, "doc_id long, n_words long, n_removed long, kept string")
