"""Token counts of whole texts under a byte-level pair-merging vocabulary.

Texts are cut into pre-tokens (a word with the space before it, a number, a run of signs).  The
new pre-tokens of a batch are held as one ragged numpy array of symbols.  In every step each
sequence merges all places of its lowest-rank pair at once; when no pair is left, the surviving
symbols are the tokens.  A worker remembers the counts of the words it has seen.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartonledger.llm.batches import map_batches, worker_model

# The split pattern of byte-level vocabularies.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Words whose count a worker remembers, and symbols merged at once (a longer word is taken alone).
CACHED_WORDS, SYMBOLS = 400_000, 2_000_000

NONE = np.iinfo(np.int32).max


class PairMerger:
    """Merges pairs of symbols in the order of their ranks, many sequences at a time."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [byte for byte in range(256) if byte not in shown]
        # Vocabulary files write a byte that can't be shown as a character from 256 on.
        names = {byte: chr(byte) for byte in shown} | {byte: chr(256 + i) for i, byte in enumerate(hidden)}
        self.of_byte = np.array([vocabulary[names[byte]] for byte in range(256)], np.int32)
        pairs = np.array([(vocabulary[a] << 32) | vocabulary[b] for a, b in merges], np.int64)
        self.by_pair = np.argsort(pairs)
        self.pairs = pairs[self.by_pair]
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int32)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, ``NONE`` where the vocabulary doesn't merge it."""
        wanted = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.by_pair[at], NONE).astype(np.int32)

    def counts(self, words: list[bytes]) -> np.ndarray:
        """Tokens of every word."""
        left = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words), dtype=np.int32), left)
        rank = np.full(len(symbols), NONE, np.int32)  # of the pair that starts at each symbol
        inner = np.flatnonzero(owner[:-1] == owner[1:])
        rank[inner] = self.ranks(symbols[inner], symbols[inner + 1])
        while len(symbols):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(first, append=len(owner))
            lowest = np.repeat(np.minimum.reduceat(rank, first), sizes)
            at = np.flatnonzero((rank == lowest) & (rank != NONE))
            # In a run of one repeated symbol pairs overlap: take every second from the left.
            runs = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(runs, np.diff(runs, append=len(at)))) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            np.subtract.at(left, owner[at], 1)
            keep = lowest != NONE  # sequences without a pair are done
            keep[at + 1] = False
            at = (np.cumsum(keep) - 1)[at]
            symbols, owner, rank = symbols[keep], owner[keep], rank[keep]
            changed = np.zeros(len(symbols), bool)
            changed[at] = changed[np.maximum(at - 1, 0)] = True
            changed = np.flatnonzero(changed)
            rank[changed] = NONE
            changed = changed[changed + 1 < len(owner)]
            changed = changed[owner[changed] == owner[changed + 1]]
            rank[changed] = self.ranks(symbols[changed], symbols[changed + 1])
        return left


class TokenCounter:
    """Number of tokens of whole texts; special tokens in a text count as one each.

    Words are remembered as they stand in a text: ``word`` after a space, a line break and
    ``word``, or ``^`` and ``word`` at the start of the text.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        merges = [tuple(pair) if isinstance(pair, list) else tuple(pair.split(" "))
                  for pair in stored["model"]["merges"]]
        self.merger = PairMerger(stored["model"]["vocab"], merges)
        self.marks = [token["content"] for token in stored["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(self.marks, key=len, reverse=True))))
        self.pre_tokens = regex.compile(PRE_TOKEN)
        self.as_sign = _newer_letters(Tokenizer.from_file(path))
        self.known: dict[str, int] = {}

    def pre_tokenized(self, text: str) -> list[bytes]:
        """The pre-tokens of a text as UTF-8."""
        if text.isascii():
            return [part.encode() for part in self.pre_tokens.findall(text)]
        seen = text.translate(self.as_sign)
        return [text[m.start():m.end()].encode() for m in self.pre_tokens.finditer(seen)]

    def learn(self, words: list[str]) -> dict[str, int]:
        """Counts of new words."""
        parts, extra = [], []
        for word in words:
            # A full stop or comma that ends a word is a token of its own.
            closed = word[-1:] in (".", ",") and word[-2:-1].isascii() and word[-2:-1].isalnum()
            body = word[:-1] if closed else word
            extra.append(closed)
            if body.isascii() and body.isalpha():
                parts.append([b" " + body.encode()])
            elif body[:1] == "^":
                parts.append(self.pre_tokenized(body[1:]))
            else:
                parts.append(self.pre_tokenized(body if body[:1] == "\n" else " " + body))
        distinct = list({part for pieces in parts for part in pieces})
        count_of, start, size = {}, 0, 0
        for end, part in enumerate(distinct, 1):
            size += len(part)
            if size >= SYMBOLS or end == len(distinct):
                chosen = distinct[start:end]
                count_of.update(zip(chosen, self.merger.counts(chosen).tolist(), strict=True))
                start, size = end, 0
        found = {word: more + sum(map(count_of.__getitem__, pieces))
                 for word, pieces, more in zip(words, parts, extra, strict=True)}
        if len(self.known) < CACHED_WORDS:
            self.known.update(found)
        return found

    @staticmethod
    def words(text: str) -> list[str]:
        """``text`` cut before every space or line break that is the only white space between two words.

        A pre-token always starts there.  Texts with any other white space are cut only before
        spaces that end a run of white space, where one starts as well.
        """
        parts = ("^" + text).replace("\n", " \n").split(" ")
        single = not any(pair in text for pair in ("  ", " \n", "\n ", "\n\n"))
        if not single or len(parts) != len(text.split()) or text[0].isspace():
            parts = regex.split(r" (?=\S)", "^" + text)
        return parts

    def __call__(self, texts: list[str]) -> list[int]:
        """Tokens of every text."""
        totals, parts = [], []
        for text in texts:
            pieces = self.special.split(text) if any(mark in text for mark in self.marks) else [text]
            totals.append(len(pieces) - 1)
            parts.append([word for piece in pieces for word in self.words(piece)])
        known = self.known
        fresh = list({word for words in parts for word in words if word not in known})
        new = self.learn(fresh) if fresh else {}
        if not new.keys() <= known.keys():
            return [total + sum(known[w] if w in known else new[w] for w in words)
                    for total, words in zip(totals, parts, strict=True)]
        return [total + sum(map(known.__getitem__, words)) for total, words in zip(totals, parts, strict=True)]


def _newer_letters(tokenizer) -> dict[int, str]:
    """Letters and digits that the tokenizer, with its older Unicode tables, takes for signs."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    table = {}
    for kind in (r"\p{L}+", r"\p{N}+"):
        known = "".join(regex.findall(kind, every))
        # The tokenizer cuts where the kind of character changes: every second piece is signs.
        for _, (start, end) in tokenizer.pre_tokenizer.pre_tokenize_str(known)[1::2]:
            table.update(dict.fromkeys(map(ord, known[start:end]), "!"))
    return table


def count_tokens(documents: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every document's whole text.

    ``tokenizer_path`` names a byte-level vocabulary in JSON that every executor can read.  No
    begin or end tokens are added.  A null text counts as empty; repeated rows and null ids are
    counted like others; an empty table gives no rows; other columns are ignored.
    """
    def start() -> Callable:
        counter = worker_model(TokenCounter, tokenizer_path)
        return lambda ids, sizes, texts: (ids, sizes, counter(texts))

    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    counted = map_batches(rows, start, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
