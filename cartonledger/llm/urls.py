"""URL filter: allow and block rules by host and path, and a learnt verdict for the rest.

Host names run words together (``cheappillsnow``).  They are cut into words by the most
probable segmentation under unigram probabilities (Viterbi), and a multinomial naive
Bayes model scores the words of host and path.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartonledger.llm.batches import map_batches

LOWER = {upper: upper + 32 for upper in range(65, 91)}
HOST_END, PATH_END = re.compile(r"[/?#]"), re.compile(r"[?#]")

# Host words that mark training hosts as unwanted: gambling, pills, adult, spam, tracking.
SEED_TERMS = frozenset(
    "casino poker bet bets betting gambling jackpot slots roulette lottery pills viagra cialis pharma "
    "porn sex xxx adult escort nude spam spammer malware phishing warez crack ads adserver track tracker "
    "tracking clickbait payday loans replica".split())
TRAINING_HOSTS = 20_000  # distinct hosts the model is fitted on, chosen by hash
MAX_WORD = 24
# Log odds from which a URL is blocked.
BLOCK_ODDS = 4.0


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A to Z lower-cased) and path; both empty without ``://``."""
    at = url.find("://") if url else -1
    if at < 0:
        return "", ""
    rest = url[at + 3:]
    end = HOST_END.search(rest)
    if not end:
        return rest.translate(LOWER), ""
    return rest[:end.start()].translate(LOWER), PATH_END.split(rest[end.start():], maxsplit=1)[0]


class Segmenter:
    """Most probable words of a run of letters, with Zipf probabilities by vocabulary rank."""

    def __init__(self, vocabulary_path: str):
        with open(vocabulary_path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        ranked = [w[:-4] for w in sorted(vocabulary, key=vocabulary.get) if w.endswith("</w>")]
        words = [w for w in ranked if w.isalpha() and (len(w) > 1 or w in "aix")]
        total = sum(1 / (rank + 10) for rank in range(len(words)))
        self.weights = {w: -math.log((rank + 10) * total) for rank, w in enumerate(words)}
        self.known: dict[str, list[str]] = {}

    def weight(self, word: str) -> float:
        """Log probability; unknown words lose with every letter."""
        return self.weights.get(word, -12.0 - 2.5 * len(word))

    def __call__(self, letters: str) -> list[str]:
        if letters in self.known:
            return self.known[letters]
        best = [(0.0, 0)]
        for end in range(1, len(letters) + 1):
            best.append(max((best[start][0] + self.weight(letters[start:end]), start)
                            for start in range(max(0, end - MAX_WORD), end)))
        words, end = [], len(letters)
        while end:
            start = best[end][1]
            words.append(letters[start:end])
            end = start
        if len(self.known) < 200_000:
            self.known[letters] = words[::-1]
        return words[::-1]

    def tokens(self, host: str, path: str) -> list[str]:
        """Words of host and path, told apart by a prefix; numbers count as one word."""
        return [f"{part}:{word}" for part, text in (("host", host), ("path", path.lower()))
                for run in re.findall(r"[^\W\d_]+|\d+", text)
                for word in (["0"] if run.isdigit() else self(run))]


@lru_cache(maxsize=1)
def segmenter(vocabulary_path: str) -> Segmenter:
    return Segmenter(vocabulary_path)


def fit_model(pages: DataFrame, vocabulary_path: str, training_hosts: int = TRAINING_HOSTS) -> dict[str, float]:
    """Log odds of being unwanted per word, and of a host as such under the empty word.

    Hosts are labelled by whether a word of their name is one of ``SEED_TERMS``.  Counts
    are smoothed by the words' general probability, so unseen words say nothing.
    """

    def split() -> Callable:
        return lambda urls: [*zip(*map(split_url, urls), strict=True)]

    def count() -> Callable:
        cut = segmenter(vocabulary_path)

        def work(hosts, paths):
            out = []
            for host, path in zip(hosts, paths, strict=True):
                words = cut.tokens(host, path)
                bad = any(word[5:] in SEED_TERMS for word in words if word.startswith("host:"))
                out += [(word, bad) for word in ["", *words]]
            return [*zip(*out, strict=True)]

        return work

    hosts = (map_batches(pages.select("url"), split, "host string, path string").where("host <> ''")
             .groupBy("host").agg(F.min("path").alias("path")).orderBy(F.xxhash64("host"), "host").limit(training_hosts))
    rows = map_batches(hosts, count, "word string, bad boolean").groupBy("word", "bad").count().collect()
    counts = {bad: {r["word"]: r["count"] for r in rows if r["bad"] == bad} for bad in (True, False)}
    totals = {bad: sum(c.values()) or 1 for bad, c in counts.items()}
    cut, odds = segmenter(vocabulary_path), {}
    for word in counts[True].keys() | counts[False].keys():
        general = math.exp(cut.weight(word.split(":", 1)[-1]))
        share = {bad: counts[bad].get(word, 0) / totals[bad] + general for bad in (True, False)}
        odds[word] = math.log(share[True] / share[False])
    odds[""] = math.log((counts[True].get("", 0) + 1) / (counts[False].get("", 0) + 1))
    return odds


class Rules:
    """Rules ``host/path`` by host; the longest one that fits a URL decides."""

    def __init__(self, rules: dict[str, str]):
        self.by_host: dict[str, list[tuple[str, str, str]]] = {}
        for rule, verdict in rules.items():
            host, slash, path = rule.partition("/")
            self.by_host.setdefault(host, []).append((slash + path, rule, verdict))

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        fitting, rest = [], host
        while True:
            fitting += [(len(r), r, v) for start, r, v in self.by_host.get(rest, ()) if path.startswith(start)]
            dot = rest.find(".")
            if dot < 0:
                return max(fitting)[1:] if fitting else None
            rest = rest[dot + 1:]


def judge_urls(pages: DataFrame, rules: dict[str, str], vocabulary_path: str,
               training_hosts: int = TRAINING_HOSTS, block_odds: float = BLOCK_ODDS) -> DataFrame:
    """Judge the ``url`` of every page: ``host``, ``path``, ``rule``, ``verdict`` and ``odds``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; a rule holds for its host and all
    subdomains where the path starts with the rule's.  Other URLs are blocked when the
    model's log odds reach ``block_odds``.  Null URLs and those without ``://`` have an empty
    host and path and are allowed; repeated rows are judged alike; an empty table gives no
    rows; other columns are ignored.
    """
    odds = fit_model(pages, vocabulary_path, training_hosts)

    def start() -> Callable:
        cut, known = segmenter(vocabulary_path), Rules(rules)

        def work(ids, urls):
            rows = []
            for url in urls:
                host, path = split_url(url)
                score = odds[""] + sum(odds.get(word, 0.0) for word in cut.tokens(host, path)) if host else 0.0
                rule, verdict = known.find(host, path) or (None, "block" if score >= block_odds else "allow")
                rows.append((host, path, rule, verdict, score))
            return [ids, *zip(*rows, strict=True)]

        return work

    return map_batches(pages.select("page_id", "url"), start,
                       "page_id long, host string, path string, rule string, verdict string, odds double")
