"""Benchmark decontamination by latent semantic retrieval.

Benchmark items are cut into passages and weighted by TF-IDF, with document frequencies
from the whole corpus.  A randomised singular value decomposition of the passage matrix
gives every benchmark word a short latent vector.  Windows of the documents are projected
with the same vectors and look up the passages that point the same way in an index of
clustered directions, so their cost hardly depends on the number of items.  What is near is
checked word by word: the longest common subsequence with the item, and the item's answer,
decide.  So reworded and reordered copies are found as well as verbatim ones.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartonledger.llm.batches import map_batches, utf8
from cartonledger.llm.corpus_words import document_frequencies, words_of

PASSAGE = 16  # words of a passage and of a document window
STEP = 8  # words between windows
RANK = 128  # latent dimensions at most
OVERSAMPLE = 16
PROBES = 4  # clusters of passages that a window is compared with
CHUNK = 16_384  # windows or words handled at once
BLOCK_BYTES = 4 * 1024 * 1024  # benchmark text held in memory at once
SENTENCE_END = re.compile(rb"[.!?]\s+|\n")


def passages_of(words: list, step: int = STEP // 2) -> list[tuple[int, list]]:
    """Start and words of overlapping passages; the last one ends with the text."""
    last = max(0, len(words) - PASSAGE)
    return [(at, words[at:at + PASSAGE]) for at in [*range(0, last, step), last]] if words else []


def answer_of(data: bytes) -> list[bytes]:
    """Words of the last sentence, where question-and-answer items keep the answer."""
    return next((words for part in reversed(SENTENCE_END.split(data)) if (words := words_of(part))), [])


def common_subsequence(item: list[bytes], other: list[bytes]) -> int:
    """Length of the longest common subsequence, with one bit per word of ``item``."""
    masks = defaultdict(int)
    for i, word in enumerate(item):
        masks[word] |= 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in other:
        hit = row & masks.get(word, 0)
        row = (row + hit | row - hit) & full
    return len(item) - row.bit_count()


def gram_product(texts: list[bytes], number: dict[bytes, int], scale: np.ndarray,
                 thin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of (passages' matrix transposed) x (matrix) x ``thin`` for the words of some passages."""
    words = [text.split() for text in texts]
    sizes = np.array([len(w) for w in words])
    terms = np.fromiter((number[w] for text in words for w in text), np.int64, sizes.sum())
    weighted = thin[terms] * scale[terms, None]
    projected = np.add.reduceat(weighted, np.cumsum(sizes) - sizes)
    order = np.argsort(terms, kind="stable")
    found, first = np.unique(terms[order], return_index=True)
    passage = np.repeat(np.arange(len(texts)), sizes)[order]
    return found, np.add.reduceat(projected[passage], first) * scale[found, None]


def latent_words(passages: DataFrame, weights: dict[bytes, float], rank: int) -> np.ndarray:
    """Latent vector of every word: the right singular vectors of the passages' TF-IDF matrix.

    Spark multiplies the distributed matrix by its transpose and a thin matrix; the driver
    only holds matrices of vocabulary size by rank.
    """
    number = {word: i for i, word in enumerate(weights)}
    scale = np.array(list(weights.values()), np.float32)

    def times_gram(thin: np.ndarray) -> np.ndarray:
        thin = thin.astype(np.float32)

        def start() -> Callable:
            def work(texts):
                total = {}
                for at in range(0, len(texts), 1000):
                    for term, part in zip(*gram_product(texts[at:at + 1000], number, scale, thin), strict=True):
                        total[term] = total[term] + part if term in total else part
                return [list(total), [part.tobytes() for part in total.values()]]

            return work

        out = np.zeros(thin.shape)
        for part in map_batches(passages.select("words"), start, "term int, part binary").toLocalIterator():
            out[part["term"]] += np.frombuffer(part["part"], np.float32)
        return out

    width = min(len(number), rank + OVERSAMPLE)
    basis = np.random.default_rng(5).standard_normal((len(number), width))
    for _ in range(2):
        basis = np.linalg.qr(times_gram(basis))[0]
    values, vectors = np.linalg.eigh(basis.T @ times_gram(basis))
    best = values > max(values.max(initial=0.0), 0.0) * 1e-9
    return (basis @ vectors[:, best][:, ::-1][:, :rank]).astype(np.float32)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


class Directions:
    """Unit vectors in clusters, so that a search compares a vector with few of them."""

    def __init__(self, vectors: np.ndarray):
        draw = np.random.default_rng(7)
        count = max(1, math.isqrt(len(vectors)))
        self.centres = vectors[draw.choice(len(vectors), count, replace=False)]
        for _ in range(4):
            nearest = self.nearest(vectors)
            sums = np.zeros_like(self.centres)
            np.add.at(sums, nearest, vectors)
            filled = np.bincount(nearest, minlength=count) > 0
            self.centres[filled] = unit(sums[filled])
        nearest = self.nearest(vectors)
        self.order = np.argsort(nearest, kind="stable")
        self.ends = np.cumsum(np.bincount(nearest, minlength=count))
        self.vectors = vectors[self.order]

    def nearest(self, rows: np.ndarray) -> np.ndarray:
        return np.concatenate([(rows[at:at + CHUNK] @ self.centres.T).argmax(axis=1)
                               for at in range(0, len(rows), CHUNK)])

    def search(self, rows: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, vector and cosine of the pairs that reach ``cosine`` in the clusters nearest to each row."""
        probes = min(PROBES, len(self.centres))
        clusters = np.argpartition(rows @ -self.centres.T, probes - 1, axis=1)[:, :probes].ravel()
        order = np.argsort(clusters, kind="stable")
        bounds = np.searchsorted(clusters[order], np.arange(len(self.centres) + 1))
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float32))]
        for cluster in np.flatnonzero(np.diff(bounds)):
            asking = order[bounds[cluster]:bounds[cluster + 1]] // probes
            first = self.ends[cluster - 1] if cluster else 0
            values = rows[asking] @ self.vectors[first:self.ends[cluster]].T
            row, column = np.nonzero(values >= cosine)
            found.append((asking[row], self.order[first + column], values[row, column]))
        return tuple(np.concatenate(parts) for parts in zip(*found, strict=True))


class PassageIndex:
    """Latent directions of all benchmark passages, and the items' words.

    ``items`` are pairs of id and text; an id may have several texts.  Items under
    ``min_words`` words have no direction of their own and are looked up by their words.
    """

    def __init__(self, items: list[tuple[int, bytes]], weights: dict[bytes, float], latent: np.ndarray,
                 min_words: int = 8):
        texts = [(item, words_of(data), answer_of(data)) for item, data in sorted(items)]
        self.items = [text for text in texts if len(text[1]) >= min_words]
        self.short = defaultdict(list)
        for item, words, _ in texts:
            if 0 < len(words) < min_words:
                self.short[words[0]].append((item, words))
        self.number = {word: i for i, word in enumerate(weights)}
        # The last row stands for all words outside the benchmark.
        self.vectors = np.zeros((len(weights) + 1, latent.shape[1]), np.float32)
        self.vectors[:-1] = latent * np.array(list(weights.values()), np.float32)[:, None]
        starts = [(i, words) for i, (_, text, _) in enumerate(self.items) for _, words in passages_of(text)]
        self.owner = np.array([i for i, _ in starts])
        self.distinct = np.array([len(set(words)) for _, words in starts])
        self.own_words = np.zeros(1 << (16 * sum(len(text) for _, text, _ in self.items)).bit_length(), bool)
        for i, (_, text, _) in enumerate(self.items):
            self.own_words[self.slot(np.array(i), np.array([self.number[w] for w in text]))] = True
        self.directions = Directions(unit(np.array(
            [self.vectors[[self.number[w] for w in words]].sum(axis=0) for _, words in starts]))) if starts else None

    def windows(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the words, and the latent direction of the window at every ``STEP`` words.

        Both sides of a cosine are measured in the latent space: it keeps less of every
        text's length the more items there are, but equal texts keep equal directions.
        """
        steps = -(-len(words) // STEP)
        # Words outside the benchmark fill up the last window.
        terms = np.full(steps * STEP + PASSAGE, len(self.number))
        terms[:len(words)] = np.fromiter(map(self.number.get, words, repeat(len(self.number))), np.int64, len(words))
        total = self.vectors[terms[:steps * STEP:STEP]]
        for i in range(1, STEP):
            total += self.vectors[terms[i:steps * STEP:STEP]]
        total[:-1] += total[1:].copy()
        return terms, unit(total[:max(1, steps - 1)])

    def near(self, texts: list[list[bytes]], cosine: float) -> dict[tuple[int, int], dict[int, float]]:
        """For text and item numbers, the start and cosine of every window near a passage of the item."""
        found = defaultdict(dict)
        waiting, size = [], 0
        for i, words in enumerate(texts if self.directions else []):
            if words:
                waiting.append((i, *self.windows(words)))
                size += len(waiting[-1][2])
            if size >= CHUNK:
                self._look_up(waiting, cosine, found)
                waiting, size = [], 0
        if waiting:
            self._look_up(waiting, cosine, found)
        return found

    def _look_up(self, waiting: list[tuple[int, np.ndarray, np.ndarray]], cosine: float, found: dict) -> None:
        """Add the windows near a passage that have at least half as many different words of the item."""
        rows = np.concatenate([directions for *_, directions in waiting])
        terms = np.concatenate([part for _, part, _ in waiting])
        text = np.repeat([i for i, *_ in waiting], [len(directions) for *_, directions in waiting])
        start = np.concatenate([np.arange(len(directions)) * STEP for *_, directions in waiting])
        sizes = np.array([len(part) for _, part, _ in waiting])
        place = start + np.repeat(np.cumsum(sizes) - sizes, [len(directions) for *_, directions in waiting])
        for at in range(0, len(rows), CHUNK):
            row, passage, values = self.directions.search(rows[at:at + CHUNK], cosine)
            for part in range(0, len(row), CHUNK):
                where, item = at + row[part:part + CHUNK], self.owner[passage[part:part + CHUNK]]
                words = np.sort(terms[place[where][:, None] + np.arange(PASSAGE)], axis=1)
                own = self.own_words[self.slot(item[:, None], words)]
                own[:, 1:] &= words[:, 1:] != words[:, :-1]
                enough = np.flatnonzero(2 * np.count_nonzero(own, axis=1) >= self.distinct[passage[part:part + CHUNK]])
                for i, name, begin, value in zip(text[where[enough]].tolist(), item[enough].tolist(),
                                                 start[where[enough]].tolist(), values[part + enough].tolist(),
                                                 strict=True):
                    seen = found[i, name]
                    seen[begin] = max(value, seen.get(begin, 0.0))

    def slot(self, item: np.ndarray, term: np.ndarray) -> np.ndarray:
        """Place of an item's word in the table of own words; two may share a place, which only adds candidates."""
        key = (item * len(self.vectors) + term).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return key >> np.uint64(65 - len(self.own_words).bit_length())

    def leaks(self, texts: list[list[bytes]], cosine: float, share: float,
              answer_share: float) -> Iterator[tuple[int, int, int, float, float]]:
        """Text number, item, start, cosine and common share of every item that a text holds.

        A text may quote a part of an item in one place and hold all of it in another, so
        the near windows are checked, nearest first, until one has the item around it.
        """
        best = {}
        for (i, item), windows in self.near(texts, cosine).items():
            name, text, answer = self.items[item]
            for start, value in sorted(windows.items(), key=lambda window: (-window[1], window[0])):
                region = texts[i][max(0, start - len(text)):start + PASSAGE + len(text)]
                # No more words can be in order than are there at all.
                if sum(map(set(region).__contains__, text)) < min(share, answer_share) * len(text):
                    continue
                common = common_subsequence(text, region) / len(text)
                if common >= share or common >= answer_share and len(answer) < len(text) and (
                        common_subsequence(answer, region) >= share * len(answer)):
                    best[i, name] = max(best.get((i, name), (0.0, 0.0, 0)), (common, value, -start))
                    break
        for i, words in enumerate(texts if self.short else []):
            for start, word in enumerate(words):
                for name, text in self.short.get(word, ()):
                    if words[start:start + len(text)] == text:
                        best[i, name] = max(best.get((i, name), (0.0, 0.0, 0)), (1.0, 1.0, -start))
        for (i, name), (common, value, start) in best.items():
            yield i, name, -start, value, common


def find_leaks(documents: DataFrame, benchmark: DataFrame, cosine: float = 0.65, share: float = 0.8,
               answer_share: float = 0.65, rank: int = RANK, min_words: int = 8,
               block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Pairs of documents and benchmark items they contain, verbatim or reworded.

    ``item_id``, ``start_word`` (window, counting words without punctuation), ``cosine`` and
    ``common``: the share of the item's words found in order near the window.  An item leaks
    when ``common`` reaches ``share``, or ``answer_share`` with its last sentence present.
    Items under ``min_words`` words leak only where their words stand together unchanged.

    Null and empty texts hold nothing, and items without a word are in no document; repeated
    documents are reported each, an item once per document even if it has several texts;
    without documents or items there are no rows; other columns are ignored.  The benchmark
    is searched in blocks of about ``block_bytes`` of text, with one pass over the documents for each.
    """
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    count = documents.count()
    found = None
    for block in range(blocks):
        # All texts of an item are in one block.
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        part = _leaks_of([(r["item_id"], r["text"].encode()) for r in rows], documents, count,
                         cosine, share, answer_share, rank, min_words)
        found = part if found is None else found.unionByName(part)
    return found


def _leaks_of(items: list[tuple[int, bytes]], documents: DataFrame, count: int, cosine: float, share: float,
              answer_share: float, rank: int, min_words: int) -> DataFrame:
    """Leaks of the items of one block."""
    spark = documents.sparkSession
    long = [words for _, data in items if len(words := words_of(data)) >= min_words]
    vocabulary = sorted({w for words in long for w in words})
    frequencies = document_frequencies(documents, frozenset(vocabulary)) if long else {}
    weights = {w: math.log((1 + count) / (1 + frequencies.get(w, 0))) + 1e-3 for w in vocabulary}
    passages = spark.createDataFrame(
        [(b" ".join(passage),) for words in long for _, passage in passages_of(words)], "words binary")
    latent = latent_words(passages, weights, rank) if long else np.zeros((0, 1), np.float32)
    shared = spark.sparkContext.broadcast(PassageIndex(items, weights, latent, min_words))

    def start() -> Callable:
        def work(ids, keys, texts):
            leaks = shared.value.leaks([words_of(data) for data in texts], cosine, share, answer_share)
            return [*zip(*((ids[i], keys[i], *leak) for i, *leak in leaks), strict=True)] or [[]] * 6

        return work

    texts = documents.select("doc_id", F.xxhash64("text").alias("row_text"), utf8("text").alias("text"))
    return map_batches(texts, start, "doc_id long, row_text long, item_id long, start_word int, "
                                     "cosine double, common double")
