"""Packing of tokenised documents into training sequences of a fixed length.

Each document becomes its token ids and an end id; longer ones are cut into full
pieces and a rest.  Pieces are packed by best-fit decreasing: longest first, each
into the open sequence with the least room that still takes it, found through a
segment tree over remaining capacities.  Groups of pieces of bounded total length
are packed independently, so a group leaves at most about one sequence unfilled.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartonledger.llm.batches import map_batches, stage, worker_model

# Words whose token ids a worker remembers; others are encoded again when they recur.
CACHED_WORDS = 450_000

# Tokens packed together.  Every piece counts PIECE_WEIGHT more, which also bounds
# the number of pieces of a group when documents are tiny.
GROUP_TOKENS = 16_000_000
PIECE_WEIGHT = 64

PIECE_COLUMNS = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordTokenizer:
    """Token ids of whole texts, remembering the ids of words.

    For tokenizers that never join characters across a space: the ids of a text
    are then the ids of its space-separated parts in order.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {"": b""}
        self.marks = {mark: self._encode([mark])[0] for mark in ".,"}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        """Ids of new words; one trailing full stop or comma is looked up on its own.

        Not after a letter whose lower case ends in an accent, as that joins the sign.
        """
        bodies = {}
        for word in words:
            body = word[:-1] if word[-1] in self.marks and word[-2:-1].lower().isalnum() else word
            bodies[word] = body.lower() if body.isascii() and "<|" not in body else body
        known = self.known
        new = list({body for body in bodies.values() if body not in known})
        ids = dict(zip(new, self._encode(new), strict=True))
        out = {}
        for word, body in bodies.items():
            code = known[body] if body in known else ids[body]
            out[word] = code + self.marks[word[-1]] if len(word) != len(body) else code
        if len(known) < CACHED_WORDS:
            known.update(out)
        return out

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of every text."""
        parts = [text.replace("\n", " ").split(" ") for text in texts]
        known = self.known
        fresh = {word for words in parts for word in words if word not in known}
        missing = self._learn(fresh) if fresh else {}
        if not missing or missing.keys() <= known.keys():
            return [b"".join(map(known.__getitem__, words)) for words in parts]
        return [b"".join([known[w] if w in known else missing[w] for w in words]) for words in parts]


def token_pieces(documents: DataFrame, tokenizer_path: str, length: int, end_id: int,
                 with_ids: bool = False) -> DataFrame:
    """Cut every document's ids, closed by ``end_id``, into pieces of at most ``length``."""
    end, width = np.array([end_id], "<u4").tobytes(), 4 * length

    def start() -> Callable:
        tokenizer = worker_model(WordTokenizer, tokenizer_path)

        def work(ids, texts):
            rows = []
            for doc_id, code in zip(ids, tokenizer([t or "" for t in texts]), strict=True):
                code += end
                for piece, at in enumerate(range(0, len(code), width)):
                    part = code[at:at + width]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), part))
            return list(zip(*rows, strict=True))[:6 if with_ids else 5]

        return work

    ddl = PIECE_COLUMNS + (", ids binary" if with_ids else "")
    return map_batches(documents.select("doc_id", "text"), start, ddl)


class OpenBins:
    """Open sequences by remaining room, in a segment tree over the rooms."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.filled = bytearray(2 * self.size)
        self.bins: list[list] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, item) -> None:
        self.bins[room].append(item)
        node = self.size + room
        while node and not self.filled[node]:
            self.filled[node] = 1
            node >>= 1

    def tightest(self, needed: int):
        """Take out the sequence with the least room of at least ``needed``: (room, item)."""
        filled, node = self.filled, self.size + needed
        if not filled[node]:
            while node > 1 and (node & 1 or not filled[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if filled[2 * node] else 2 * node + 1
        room = node - self.size
        item = self.bins[room].pop()
        if not self.bins[room]:
            filled[node] = 0
            node >>= 1
            while node and not (filled[2 * node] or filled[2 * node + 1]):
                filled[node] = 0
                node >>= 1
        return room, item


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    bins, count = OpenBins(capacity), 0
    for at in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[at])
        found = bins.tightest(length)
        if found is None:
            found = capacity, count
            count += 1
        room, number = found
        sequence[at], offset[at] = number, capacity - room
        if room > length:
            bins.add(room - length, number)
    return sequence, offset


def pack_documents(documents: DataFrame, tokenizer_path: str, length: int = 4096,
                   end_id: int = 1, group_tokens: int = GROUP_TOKENS,
                   with_ids: bool = False) -> DataFrame:
    """Place every document in sequences of at most ``length`` tokens.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length``, ``ids_crc32``, ``sequence_id``, ``offset`` and, when asked
    for, the ``ids`` themselves.  A null or empty text is the end id alone; repeated
    rows are packed each; an empty table gives no rows; other columns are ignored.
    """
    pieces = token_pieces(documents, tokenizer_path, length, end_id, with_ids)
    pieces = stage(pieces.withColumn("place", F.monotonically_increasing_id()), "token-pieces")
    weight = pieces.select(F.sum(F.col("length") + PIECE_WEIGHT)).first()[0] or 0
    groups = max(1, -(-weight // group_tokens))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_fit_decreasing(group["length"].to_numpy(), length)
        first = int(group["pack_group"].iloc[0]) << 32
        return group.drop(columns="pack_group").assign(sequence_id=first + sequence, offset=offset)

    # Packing needs lengths only; the ids, by far the most bytes, join their places afterwards.
    schema = PIECE_COLUMNS + ", place long, sequence_id long, offset long"
    spread = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    packed = (pieces.drop("ids").withColumn("pack_group", spread).groupBy("pack_group")
              .applyInPandas(pack, schema))
    if with_ids:
        packed = packed.join(pieces.select("place", "ids"), "place")
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset",
                         *(["ids"] if with_ids else []))
