"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A run of three letters is the product
of their vectors, the first rotated twice and the second once; a text is the sum of its
runs, and so is a language's prototype over its training texts.  A text gets the
language whose prototype has the largest cosine with it.

All of this is linear in the runs, so the dot product of a text and a prototype is the
sum of one precomputed number per run, and no text vector has to be built.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartonledger.llm.batches import map_batches

DIMENSIONS = 1024
# Letter symbols: 0 for anything that is no letter, 1 to 26 for a to z, the rest shared by
# all other letters through their code point.
SYMBOLS = 96
SEED = 20_011


@lru_cache(maxsize=1)
def letter_symbols() -> np.ndarray:
    """Symbol of every code point of the planes with letters; these are folded to lower case."""
    table = np.zeros(0x40000, np.int32)
    for point in range(len(table)):
        char = chr(point)
        if char.isalpha():
            low = ord(char.lower()[0])
            table[point] = low - 96 if 97 <= low <= 122 else 27 + low % (SYMBOLS - 27)
    return table


def letter_runs(text: str) -> np.ndarray:
    """Number of every run of three symbols; gaps between words count as one symbol each."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    symbols = letter_symbols()[np.minimum(points, 0x3FFFF)]
    symbols = np.concatenate(([0], symbols, [0]))
    symbols = symbols[np.concatenate(([True], (symbols[1:] > 0) | (symbols[:-1] > 0)))]
    if len(symbols) < 3:
        return np.empty(0, np.int64)
    return (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]


@lru_cache(maxsize=1)
def letter_vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters' vectors, rotated twice, once and not at all."""
    signs = np.random.default_rng(SEED).integers(0, 2, (SYMBOLS, DIMENSIONS)) * 2 - 1
    plain = signs.astype(np.float32)
    return np.roll(plain, 2, axis=1), np.roll(plain, 1, axis=1), plain


def bundle(counts: np.ndarray) -> np.ndarray:
    """Sum of the run vectors, each as often as counted."""
    first, second, third = letter_vectors()
    by_pair = (counts.reshape(-1, SYMBOLS).astype(np.float32) @ third).reshape(SYMBOLS, SYMBOLS, DIMENSIONS)
    return np.einsum("ad,bd,abd->d", first, second, by_pair, optimize=True).astype(np.float64)


def prototypes(labelled: DataFrame) -> dict[str, list[float]]:
    """Unit prototype vector of every value of ``lang`` over all rows (``lang``, ``text``).

    Partial sums per task and language are added up by Spark; only one vector per
    language reaches the driver.
    """

    def start() -> Callable:
        def work(langs, texts):
            found = {}
            for lang, text in zip(langs, texts, strict=True):
                runs = letter_runs(text)
                if len(runs):
                    found.setdefault(lang, []).append(runs)
            out = [(lang, bundle(np.bincount(np.concatenate(runs), minlength=SYMBOLS ** 3)).tolist())
                   for lang, runs in found.items()]
            return [list(c) for c in zip(*out, strict=True)] if out else [[], []]

        return work

    known = labelled.where("lang is not null and text is not null").select("lang", "text")
    parts = map_batches(known, start, "lang string, bundle array<double>")
    rows = (parts.select("lang", F.posexplode("bundle")).groupBy("lang", "pos").agg(F.sum("col").alias("col"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "col"))).alias("bundle")).collect())
    vectors = {row["lang"]: np.array([x["col"] for x in row["bundle"]]) for row in rows}
    return {lang: (v / (np.linalg.norm(v) or 1)).tolist() for lang, v in sorted(vectors.items())}


def run_scores(vectors: np.ndarray) -> np.ndarray:
    """Dot product of every run's vector with every prototype (one row per run)."""
    first, second, third = letter_vectors()
    scores = np.empty((SYMBOLS, SYMBOLS, SYMBOLS, len(vectors)), np.float32)
    for number, vector in enumerate(vectors):
        weighted = third * vector.astype(np.float32)
        for a in range(SYMBOLS):
            scores[a, :, :, number] = (second * first[a]) @ weighted.T
    return scores.reshape(-1, len(vectors))


def identify_languages(documents: DataFrame, profiles: dict[str, list[float]]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every document's ``doc_id``.

    The score is the cosine of text and prototype, taking distinct run vectors as
    orthogonal.  Texts without a letter, null texts, and all texts when there is no
    profile get ``und`` and 0; equal scores go to the alphabetically first language.
    Repeated rows are predicted alike; an empty table gives no rows.
    """
    names = list(profiles)

    def start() -> Callable:
        scores = run_scores(np.array([profiles[n] for n in names])) if names else None

        def work(ids, texts):
            out = []
            for text in texts:
                runs = letter_runs(text) if text and names else ()
                if not len(runs):
                    out.append(("und", 0.0))
                    continue
                sums = scores[runs].sum(axis=0, dtype=np.float64)
                runs = np.sort(runs)
                edges = np.flatnonzero(np.diff(runs, prepend=-1, append=-1))
                size = np.sqrt(DIMENSIONS * float((np.diff(edges) ** 2).sum()))
                best = int(sums.argmax())
                out.append((names[best], float(min(1.0, max(0.0, sums[best] / size)))))
            return [ids, *zip(*out, strict=True)]

        return work

    return map_batches(documents.select("doc_id", "text"), start,
                       "doc_id long, lang_pred string, score double")
