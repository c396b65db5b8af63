"""Licence notices in documents, through a positional index of their rare words.

The index lists, for every word of the known notices, the notices and positions it has.
A notice is looked up by its rarest words (by inverse document frequency over the whole
corpus): so many that one of them stands in place wherever enough of the notice does.  Each
occurrence tells where the notice would start, and its mandatory key phrase must stand there.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame

from cartonledger.llm.batches import map_batches, utf8
from cartonledger.llm.corpus_words import document_frequencies, words_of

# Phrases that name a licence by themselves.
NAMED = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Label, key phrase and wording of usual notices.
NOTICES = [
    ("mit", "mit license", "released under the mit license"),
    ("mit", "hereby granted free of charge", "permission is hereby granted free of charge to any person "
     "obtaining a copy of this software and associated documentation files"),
    ("apache", "apache license", "licensed under the apache license version 2 0"),
    ("gpl", "general public license", "licensed under the gnu general public license version 3"),
    ("gpl", "gnu gpl", "licensed under the gnu gpl version 3"),
    ("lgpl", "lesser general public license", "licensed under the gnu lesser general public license"),
    ("agpl", "affero general public license", "licensed under the gnu affero general public license"),
    ("bsd", "bsd license", "released under the bsd license"),
    ("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary "
     "forms with or without modification are permitted provided that the following conditions are met"),
    ("mpl", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    ("epl", "eclipse public license", "made available under the terms of the eclipse public license"),
    ("isc", "isc license", "released under the isc license"),
    ("unlicense", "released into the public domain", "this is free and unencumbered software released into "
     "the public domain"),
    ("cc-by", "cc by 4", "licensed under cc by 4 0"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc-by-nd", "cc by nd", "licensed under cc by nd 4 0"),
    ("cc0", "cc0", "dedicated to the public domain under cc0 1 0"),
    ("proprietary", "all rights reserved", "copyright all rights reserved"),
]
# Share of a notice's words (by weight) that must stand in place around its key phrase.
MIN_SHARE = 0.5


def places(words: list[bytes], phrase: list[bytes]) -> list[int]:
    """Every position where the phrase's words stand one after another."""
    out, at, first, size = [], -1, phrase[0], len(phrase)
    for _ in range(words.count(first)):
        at = words.index(first, at + 1)
        if words[at:at + size] == phrase:
            out.append(at)
    return out


class NoticeIndex:
    """Postings of the notices' words, with weights from the corpus."""

    def __init__(self, frequencies: dict[bytes, int], documents: int, notices=None):
        self.notices = [(label, key.encode().split(), text.encode().split())
                        for label, key, text in notices or NOTICES]
        self.weights = {w: math.log((1 + documents) / (1 + frequencies.get(w, 0))) + 1e-6
                        for _, _, words in self.notices for w in words}
        self.postings = defaultdict(list)
        for number, (_, _, words) in enumerate(self.notices):
            rare = self.rarest(set(words))
            for position, word in enumerate(words):
                if word in rare:
                    self.postings[word].append((number, position))

    def rarest(self, words: set[bytes]) -> set[bytes]:
        """The rarest words, until the others weigh less than ``MIN_SHARE`` of all."""
        rest = whole = sum(self.weights[w] for w in words)
        rare = set()
        for word in sorted(words, key=lambda w: (-self.weights[w], w)):
            if rest < (MIN_SHARE - 1e-9) * whole:
                break
            rare.add(word)
            rest -= self.weights[word]
        return rare

    def match(self, words: list[bytes]) -> dict[str, float]:
        """Best share in place of every label whose notice the words contain."""
        starts = {(number, at - position) for at, word in enumerate(words) if word in self.postings
                  for number, position in self.postings[word]}
        found = {}
        for number, start in starts:
            label, key, text = self.notices[number]
            in_place = {w for i, w in enumerate(text) if 0 <= start + i < len(words) and words[start + i] == w}
            if len(in_place) < min(2, len(text)):
                continue
            whole = sum(self.weights[w] for w in set(text))
            share = sum(self.weights[w] for w in in_place) / whole
            begin = max(0, start)
            if share >= MIN_SHARE and places(words[begin:start + len(text) + len(key)], key):
                found[label] = max(share, found.get(label, 0.0))
        return found


def scan_licences(documents: DataFrame, notices: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Licence labels of every document.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: number and first and last
    position of the phrases in ``NAMED``; ``base_labels`` and ``labels`` (with those of
    matched notices), sorted and joined by commas; ``score``: best share of a notice that
    stands in place, 0 without any.  Null and empty texts have no words; repeated rows are
    scanned alike; an empty table gives no rows; other columns are ignored.
    """
    vocabulary = frozenset(w for _, _, text in notices or NOTICES for w in text.encode().split())
    frequencies = document_frequencies(documents, vocabulary)
    index = NoticeIndex(frequencies, documents.count(), notices)
    named = [(phrase.encode().split(), label) for phrase, label in NAMED.items()]

    def start() -> Callable:
        def work(ids, texts):
            rows = []
            for data in texts:
                words = words_of(data)
                hits = {(at, label) for phrase, label in named for at in places(words, phrase)}
                starts, base = [at for at, _ in hits], {label for _, label in hits}
                matched = index.match(words)
                rows.append((len(words), len(hits), min(starts, default=None), max(starts, default=None),
                             ",".join(sorted(base)), ",".join(sorted(base | matched.keys())),
                             min(1.0, max(matched.values(), default=0.0))))
            return [ids, *zip(*rows, strict=True)]

        return work

    return map_batches(documents.select("doc_id", utf8("text").alias("text")), start,
                       "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                       "base_labels string, labels string, score double")
