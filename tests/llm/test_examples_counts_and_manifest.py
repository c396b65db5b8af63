"""Fill-in-the-middle examples, token counts and the manifest against plain versions."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartonledger.llm.fill_in_middle import fill_in_middle, restored_text
from cartonledger.llm.manifest import addresses, climb, prove_documents
from cartonledger.llm.token_counts import TokenCounter, count_tokens
from tests.llm.samples import ODD_TEXTS, SCHEMA, documents, odd, prose

BYTE_VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_example(doc_id, text, percent: int, spm_percent: int) -> tuple:
    """One example by slicing a list of lines."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    n, key = len(lines), sha("7:" + ("" if doc_id is None else str(doc_id)))
    draws = [int(key[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= percent:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((draws[0] % (n + 1), draws[1] % (n + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if draws[3] % 100 < spm_percent:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("percent, spm_percent", [(100, 50), (40, 0)])
@odd
def test_middles_are_cut_as_by_slicing(spark, texts, percent, spm_percent):
    draw = random.Random(4)
    texts = texts and [*texts, "a\nb<S>c", "<<P\n>S>\n\n<M", "$1\\2\n\\\n$", "\U0001F600\r\n x\x85\n" * 9, "\n",
                       "line\n" * 60_000, *("\n".join(prose(i, draw.randrange(9)) for i in range(n)) for n in range(40))]
    docs = documents(spark, texts)
    docs = docs.unionByName(docs.where("doc_id = 3").withColumn("doc_id", F.lit(None).cast("long")))
    docs = docs.unionByName(docs.where("doc_id = 5"))
    made = fill_in_middle(docs, percent=percent, suffix_first_percent=spm_percent)
    rows = made.withColumn("restored", restored_text()).collect()
    sources = [(r.doc_id, r.text or "") for r in docs.collect()]
    assert sorted(map(repr, (tuple(r)[:-1] for r in rows))) == sorted(
        repr(plain_example(*source, percent, spm_percent)) for source in sources)
    assert sorted(sha(r.restored) for r in rows) == sorted(sha(text) for _, text in sources)


@odd
def test_token_counts_equal_the_tokenizer(spark, texts):
    draw = random.Random(5)
    signs = [*"ab \n\t '!.,12Zé文՘字\x1c\x85\xa0", "<|endoftext|>", "'s", "  ", "the ", "aaaa", "<|", "\U0001F600"]
    texts = texts and [*texts, *("".join(draw.choices(signs, k=draw.randrange(60))) for _ in range(3_000)),
                       "word " * 1_024, "word " * 1_025]
    expected = Tokenizer.from_file(BYTE_VOCABULARY)
    rows = count_tokens(documents(spark, texts), BYTE_VOCABULARY).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in rows} == {
        i: (len((t or "").encode()), len(expected.encode(t or "", add_special_tokens=False).ids))
        for i, t in enumerate(texts)}
    assert all(r.over_limit == (r.n_tokens > 1024) for r in rows)


def test_counts_stay_right_when_no_more_words_are_remembered(monkeypatch):
    monkeypatch.setattr("cartonledger.llm.token_counts.CACHED_WORDS", 5)
    monkeypatch.setattr("cartonledger.llm.token_counts.SYMBOLS", 7)
    counter, expected = TokenCounter(BYTE_VOCABULARY), Tokenizer.from_file(BYTE_VOCABULARY)
    for seed in range(4):
        texts = [prose(seed * 9 + i, 50) for i in range(9)]
        assert counter(texts) == [len(e.ids) for e in expected.encode_batch(texts, add_special_tokens=False)]


def plain_tree(nodes: list[str]) -> list[list[str]]:
    """All levels of a tree from the leaves to the root."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(pair)) for pair in itertools.batched(levels[-1], 2)])
    return levels


def siblings(levels: list[list[str]], at: int) -> list[str]:
    return [level[at >> i ^ 1] for i, level in enumerate(levels[:-1]) if (at >> i ^ 1) < len(level)]


def plain_leaf(row, **changed) -> str:
    values = [changed.get(c, row[c]) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def test_addresses_are_a_recursive_layout():
    def order(levels, depth=0, node=0):
        """Nodes of a subtree, top half first."""
        if levels == 1:
            return [(depth, node)]
        top = levels // 2
        found = order(top, depth, node)
        for below in range(node << top, (node + 1) << top):
            found += order(levels - top, depth + top, below)
        return found

    for levels in range(1, 10):
        at = {place: (depth, node) for depth, row in enumerate(addresses(levels)) for node, place in enumerate(row)}
        assert [at[i] for i in range(len(at))] == order(levels)


@pytest.mark.parametrize("levels", [2, 9], ids=["many tiers", "one tier"])
@odd
def test_proofs_equal_a_plain_tree(spark, texts, levels):
    names = [None, "en", "de", "", "é", "zz"]
    rows = [(i, t, names[min(i % 9, 5)], None if i % 5 == 0 else "made-up", None if i % 4 == 0 else i, "x")
            for i, t in enumerate(texts and ODD_TEXTS * 2)]
    docs = spark.createDataFrame(rows[::-1], SCHEMA).repartition(5)
    shown = F.when(F.col("doc_id") % 3 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    got = {r.doc_id: r for r in prove_documents(docs, {"n_chars": shown}, True, levels).collect()}

    sources = [dict(zip(docs.columns, row, strict=True)) for row in rows]
    langs = sorted({s["lang"] for s in sources}, key=lambda v: (v is not None, (v or "").encode()))
    members = {lang: [s for s in sources if s["lang"] == lang] for lang in langs}
    trees = {lang: plain_tree([plain_leaf(s) for s in members[lang]]) for lang in langs}
    whole = plain_tree([trees[lang][-1][0] for lang in langs]) if langs else []
    assert len(got) == len(sources)
    for number, lang in enumerate(langs):
        for at, source in enumerate(members[lang]):
            row, leaf = got[source["doc_id"]], plain_leaf(source)
            tampered = source["doc_id"] % 3 == 0 and source["n_chars"] is not None
            path = siblings(trees[lang], at) + siblings(whole, number)
            assert (row.leaf, row.subroot, row.root) == (leaf, trees[lang][-1][0], whole[-1][0])
            assert row.proof_sha256 == sha("".join(path))
            assert [step[1:] for step in row.steps if step != "="] == path
            assert row.verified == (row.folded_root == row.root) == (not tampered)
            assert climb(leaf, row.steps) == row.root


def test_rows_with_repeated_or_null_ids_are_proved_each(spark):
    docs = documents(spark, ["a", "b", "c"])
    docs = docs.unionByName(docs).unionByName(docs.withColumn("doc_id", F.lit(None).cast("long")))
    rows = prove_documents(docs).collect()
    assert len(rows) == 9 and all(r.verified for r in rows) and len({r.root for r in rows}) == 1


def test_a_tree_may_be_one_document(spark):
    row = prove_documents(documents(spark, ["alone"])).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == sha("")


def test_ragged_merging_takes_overlapping_pairs_from_the_left():
    counter = TokenCounter(BYTE_VOCABULARY)
    words = [b"a" * n for n in range(1, 70)]
    expected = Tokenizer.from_file(BYTE_VOCABULARY)
    assert counter.merger.counts(words).tolist() == [
        len(expected.encode(w.decode(), add_special_tokens=False).ids) for w in words]
    assert counter.merger.counts([]).dtype == np.int64
