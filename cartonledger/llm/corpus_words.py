"""Words without punctuation, and in how many documents they occur."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartonledger.llm.batches import map_batches, utf8

# ASCII letters folded to lower case; every other ASCII character but digits separates words.
WORD_BYTES = bytes(b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else
                   b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))


def words_of(data: bytes) -> list[bytes]:
    return data.translate(WORD_BYTES).split()


def document_frequencies(documents: DataFrame, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """In how many documents each word of the (small) vocabulary occurs, over all documents."""

    def start() -> Callable:
        def work(texts):
            counts = Counter(w for data in texts for w in vocabulary.intersection(words_of(data)))
            return [list(counts), list(counts.values())]

        return work

    parts = map_batches(documents.select(utf8("text").alias("text")), start, "word binary, n long")
    return {bytes(r["word"]): r["n"] for r in parts.groupBy("word").agg(F.sum("n").alias("n")).collect()}
