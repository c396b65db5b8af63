"""Operators with exact results against plain brute-force versions."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cartonledger.llm import identifiers, queries
from cartonledger.llm.licences import scan_licences
from cartonledger.llm.near_copies import group_near_copies
from cartonledger.llm.packing import pack_documents
from cartonledger.llm.quality import judge_quality
from cartonledger.llm.repeats import remove_repeats
from tests.llm.samples import ODD_TEXTS, documents, odd, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts_with_copies() -> list:
    """Prose with shared passages, near copies and exact copies."""
    base, passage = prose(1, 300).split(), prose(2, 80).split()
    out = list(ODD_TEXTS)
    for i in range(30):
        copy = list(base)
        for at in range(i % 7):
            copy[(37 * i + 41 * at) % len(copy)] = f"edit{i}"
        out.append(" ".join(copy))
        out.append(" ".join(prose(100 + i, 60).split() + passage[i % 9:60 + i % 20] + prose(200 + i, 30).split()))
    return [*out, out[20], out[21].upper(), prose(1, 49), prose(1, 50), prose(1, 51)]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_ids_stay_out_of_the_packing_itself(spark):
    packed = pack_documents(documents(spark, ["a b", "c"]), vocabulary("word_bpe_49k.json"), with_ids=True)
    plan = packed._jdf.queryExecution().optimizedPlan().toString().splitlines()
    groups = next(i for i, line in enumerate(plan) if "FlatMapGroupsInPandas" in line)
    assert "ids" in packed.columns and " ids#" not in plan[groups] + plan[groups + 1]


@odd
def test_packing_keeps_every_id_in_place(spark, texts):
    texts = texts and [*texts, prose(3, 9000), "<|endoftext|> it's, isn't. A.B, '1234'", "ÀÉ. İI Σς, word.*** x", "İ, İ. aİ,"]
    path = vocabulary("word_bpe_49k.json")
    rows = pack_documents(documents(spark, texts), path, with_ids=True).collect()
    tokenizer, by_doc = Tokenizer.from_file(path), defaultdict(list)
    for row in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert row.length == len(row.ids) // 4 and row.ids_crc32 == zlib.crc32(row.ids)
        assert row.start == len(by_doc[row.doc_id]) and row.piece * 4096 == row.start
        by_doc[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert dict(by_doc) == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
                            for i, t in enumerate(texts)}
    filled = defaultdict(int)
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled[row.sequence_id]
        filled[row.sequence_id] += row.length
    assert max(filled.values(), default=0) <= 4096
    assert len(filled) <= -(-sum(filled.values()) // 4096) + 1


@pytest.mark.parametrize("texts", [[], ODD_TEXTS, [prose(5, 40) + " " + "x y " * 30, "a\nb\na\n\n\na # $"]])
def test_quality_counts(spark, texts):
    rows = judge_quality(documents(spark, texts), vocabulary("piece_bpe_32k.model")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        inside = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(inside)
        assert row.base_failed == (len(words) < 20 or 100 * len(inside) > 30 * len(words))
        assert not (row.base_failed and row.kept)


def removed(texts: list, window: int) -> list[tuple[int, int, str]]:
    first, words = {}, [WORD.findall(t or "") for t in texts]
    for doc, w in enumerate(words):
        for i in range(len(w) - window + 1):
            first.setdefault(tuple(w[i:i + window]), doc)
    out = []
    for doc, w in enumerate(words):
        gone = {i + j for i in range(len(w) - window + 1) if first[tuple(w[i:i + window])] < doc
                for j in range(window)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


@pytest.mark.parametrize("texts", [[], texts_with_copies()], ids=["empty table", "copies and odd rows"])
def test_repeats_against_all_windows(spark, texts):
    rows = remove_repeats(documents(spark, texts)).collect()
    assert [(r.n_words, r.n_removed, r.kept) for r in sorted(rows)] == removed(texts, 50)


def groups(texts: list, size: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = []
    for text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("block", [2_000_000, 900], ids=["one block", "many blocks"])
@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_near_copies_against_all_pairs(spark, size, percent, block):
    texts = texts_with_copies()
    rows = group_near_copies(documents(spark, texts), size, percent, block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == groups(texts, size, percent)


def test_near_copies_of_nothing(spark):
    assert group_near_copies(documents(spark, [])).collect() == []


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
         "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def passes(kind: str, match: str) -> bool:
    digits = [int(c) for c in match if c.isdigit()]
    doubled = [d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits))]
    return {"email": True, "ip": kind != "ip" or all(int(p) < 256 for p in match.split(".")),
            "card": 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]


# Made-up addresses and numbers.
PLAIN_CASES = [
    "a@b.cc_d@e.f x@y @z.org a@@b.c a.b+c@d-e.f.g. me@host", "1.2.3.4.5.6.7.8 999.1.1.1 256.1.1.1.1 01.002.3.4",
    "4111 1111 1111 1111, 4111-1111-1111-1111 8 4111111111111111 41111111111111112", "+1 (415) 555-2671+49 30 123456 (",
    "+1) 2 +12 +123456789012345678 +1....2.3.4.5.6.7.8.9", "9" * 3000, "a" * 3000 + "@", ".".join(["1"] * 999)]


def test_plain_identifiers_against_their_patterns():
    for text in PLAIN_CASES:
        expected = [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text) if passes(k, m[0])]
        assert identifiers.plain_identifiers(text) == expected, text[:60]


@odd
def test_licence_words_and_phrases(spark, texts):
    texts = texts and [*texts, "MIT License, the mit-license; Apache\nLicense x mit licenses",
                       "GNU General Public License general public license"]
    rows = scan_licences(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                           re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id] or ""))
        hits = [(i, label) for phrase, label in (("mit license", "mit"), ("apache license", "apache"),
                                                 ("general public license", "gpl"))
                for i in range(len(words)) if words[i:i + phrase.count(" ") + 1] == phrase.split()]
        places = [i for i, _ in hits]
        assert (row.n_words, row.n_base) == (len(words), len(hits))
        assert (row.first_word, row.last_word) == (min(places, default=None), max(places, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in hits}))
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))


def test_digest_of_identifier_spans(spark, data_dir):
    rows = queries.personal_identifiers(spark, f"{data_dir}/odd").collect()
    texts = {r.doc_id: r.text or "" for r in queries.table(spark, f"{data_dir}/odd", "documents").collect()}
    for row in rows:
        spans = [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, texts[row.doc_id])
                 if passes(k, m[0])]
        text = ",".join(f"{k}:{s}:{e}" for k, s, e in spans)
        assert row.base_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[0] == k for s in spans) for k in PLAIN]
