"""Quality rules from how a public subword vocabulary reads a text.

Ordinary prose of a language spends a steady number of characters per token and
spreads its tokens with a steady entropy for its length.  Symbol junk, shouting,
word salad and repetition leave these bands, which are learnt per language (or per
script where no language is given) and length from the quartiles of all documents.
Groups too small for a band of their own take one from a wider group.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartonledger.llm.batches import map_batches, stage, utf8, window_hashes, word_hashes, worker_model

SYMBOLS = b"#*$%&|<>"
# Bytes that are no word character of their own: white space and UTF-8 continuation bytes.
NOT_COUNTED = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
REPEAT_WINDOW = 8
CACHED_WORDS = 450_000
# Pieces 3 to 258 of a byte-fallback vocabulary stand for single bytes.
BYTE_PIECES = slice(3, 259)

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "script int, chars_per_token double, fallback_share double, entropy double")


class WordPieces:
    """Token ids (unsigned 16-bit) of single words, remembered per worker."""

    def __init__(self, path: str):
        import sentencepiece
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.known: dict[bytes, bytes] = {}

    def __call__(self, documents: list[list[bytes]]) -> list[np.ndarray]:
        new = list({word for words in documents for word in words if word not in self.known})
        ids = self.model.encode([w.decode("utf-8", "replace") for w in new], num_threads=1) if new else []
        codes = {w: np.array(i, np.uint16).tobytes() for w, i in zip(new, ids, strict=True)}
        if len(self.known) < CACHED_WORDS:
            self.known.update(codes)
            codes = self.known
        else:
            codes = ChainMap(codes, self.known) if codes else self.known
        return [np.frombuffer(b"".join(map(codes.__getitem__, words)), np.uint16) for words in documents]


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words inside runs of ``window`` words that occur at least twice in the text."""
    runs = window_hashes(word_hashes(words), window)
    if len(runs) < 2:
        return 0
    order = np.argsort(runs, kind="stable")
    same = runs[order][1:] == runs[order][:-1]
    if not same.any():
        return 0
    twice = np.zeros(len(runs), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:len(runs)] += twice
    edges[window:window + len(runs)] -= twice
    return int((np.cumsum(edges) > 0).sum())


def script_of(data: bytes) -> int:
    """The block of 256 code points most letters come from; all CJK ideographs count as one."""
    points = np.frombuffer(data.decode("utf-8", "replace").encode("utf-32-le"), "<u4") >> 8
    points = points[points > 0] if (points > 0).mean() > 0.5 else points
    blocks = np.where((points >= 0x34) & (points < 0xA0), 0x4E, points)
    return int(np.bincount(blocks).argmax()) if len(blocks) else 0


def measure(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """One row of counts and token measures per document (``doc_id``, ``lang``, row key)."""

    def start() -> Callable:
        pieces = worker_model(WordPieces, vocabulary_path)

        def work(ids, langs, texts, *keys):
            words = [data.split() for data in texts]
            rows = []
            for data, parts, tokens, lang in zip(texts, words, pieces(words) if words else [], langs,
                                                 strict=True):
                lines = [line for line in data.split(b"\n") if line.strip()]
                chars = len(data.translate(None, NOT_COUNTED))
                counts, total = np.bincount(tokens, minlength=259), max(1, len(tokens))
                shares = counts[counts > 0] / total
                rows.append((len(parts), chars, len(data) - len(data.translate(None, SYMBOLS)),
                             len(lines) - len(set(lines)), repeated_words(parts),
                             script_of(data), chars / total,
                             float(counts[BYTE_PIECES].sum()) / total,
                             float(-(shares * np.log2(shares)).sum())))
            return [ids, langs, *keys, *zip(*rows, strict=True)]

        return work

    rows = documents.select("doc_id", "lang", utf8("text").alias("text"),
                            F.coalesce("doc_id", F.lit(-1)).alias("row_doc"),
                            F.xxhash64("text").alias("row_text"))
    return map_batches(rows, start, f"doc_id long, lang string, row_doc long, row_text long, {MEASURES}")


def quality_bands(good: DataFrame, min_group: int) -> DataFrame:
    """Quartiles of the measures for every ``band_group``.

    They come from the first that has ``min_group`` documents: the group, the group with the
    next shorter and longer ones, the whole language.  Failing these, all documents of the
    script count, however few: other scripts take other numbers of characters per token.
    """
    def name(kind: str, *parts):
        return F.concat_ws("/", F.lit(kind), *parts)

    own, near = name("length", "family", "length"), [name("lengths", "family", F.col("length") + d) for d in (0, -1, 1)]
    family, script = name("family", "family"), name("script", "script")
    names = [f"{c}_quartiles" for c in ("chars_per_token", "entropy", "fallback_share")]
    quartiles = [F.percentile_approx(n.removesuffix("_quartiles"), [0.25, 0.5, 0.75], 10_000).alias(n) for n in names]
    bands = (good.withColumn("band", F.explode(F.array(own, *near, family, script))).groupBy("band")
             .agg(F.count("*").alias("group_size"), *quartiles)
             .where((F.col("group_size") >= min_group) | F.col("band").startswith("script/")))
    choices = (good.select("band_group", "family", "length", "script").distinct()
               .select("band_group", F.posexplode(F.array(own, near[0], family, script)).alias("place", "band")))
    return (choices.join(bands, "band").groupBy("band_group")
            .agg(F.min_by(F.struct(*names), "place").alias("chosen")).select("band_group", "chosen.*"))


def judge_quality(documents: DataFrame, vocabulary_path: str, min_words: int = 20,
                  max_repeat_percent: int = 30, char_width: float = 6, entropy_width: float = 5,
                  fallback_excess: float = 0.25, min_group: int = 50) -> DataFrame:
    """Judge every document: counts, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words or too many repeated words.  Of the
    rest, a document is rejected when its characters per token or token entropy lie
    further from the median of its group than ``char_width`` or ``entropy_width`` half
    interquartile ranges on the low side, or its byte-fallback share exceeds the median
    by ``fallback_excess``.  Groups are language (or script) and power of two of the
    length; those with under ``min_group`` documents are judged by a wider group.  A null
    or empty text has no words and fails; repeated rows are judged alike; an empty table gives
    no rows; other columns are ignored.
    """
    measured = stage(measure(documents, vocabulary_path), "quality-measures").withColumns({
        "base_failed": (F.col("n_words") < min_words)
        | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")),
        "family": F.coalesce("lang", F.concat(F.lit("script "), F.col("script"))),
        "length": F.floor(F.log2(F.greatest("n_words", F.lit(1))))}).withColumn(
        "band_group", F.concat_ws("/", "family", "length", "script"))
    bands = quality_bands(measured.where(~F.col("base_failed")), min_group)

    def too_low(name: str, width: float):
        q = F.col(f"{name}_quartiles")
        return F.col(name) < q[1] - width * (q[2] - q[0]) / 2

    odd = (too_low("chars_per_token", char_width) | too_low("entropy", entropy_width)
           | (F.col("fallback_share") > F.col("fallback_share_quartiles")[1] + fallback_excess))
    judged = measured.join(bands, "band_group", "left")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", (~F.col("base_failed") & ~F.coalesce(odd, F.lit(False))).alias("kept"),
                         "chars_per_token", "fallback_share", "entropy", "row_doc", "row_text")
