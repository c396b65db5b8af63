"""Operators that learn or search: planted cases, held-out accuracy and odd rows."""

from __future__ import annotations

import os
import random
import time

import numpy as np

from cartonledger.llm.html_blocks import blocks
from cartonledger.llm.html_extraction import default_model, extract_main_text, label, training_pages
from cartonledger.llm.identifiers import identifiers, redact
from cartonledger.llm.language import identify_languages, letter_runs, prototypes
from cartonledger.llm.leaks import PassageIndex, common_subsequence, find_leaks
from cartonledger.llm.licences import NOTICES, NoticeIndex, scan_licences
from cartonledger.llm.quality import judge_quality
from cartonledger.llm.urls import Rules, judge_urls, split_url
from tests.llm.samples import ODD_TEXTS, documents, odd, prose


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_leaks_verbatim_and_reworded(spark):
    items = [prose(i, 40, vocabulary=5000) for i in range(12)]
    words = items[3].split()
    reworded = " ".join(w for i, w in enumerate(words) if i % 9)  # every ninth word gone
    texts = [*ODD_TEXTS, *(prose(50 + i, 200, vocabulary=5000) for i in range(20)), "Six short words, NO more.",
             f"{prose(90, 77, 5000)} {items[1].upper()} {prose(91, 50, 5000)}", f"{prose(92, 30, 5000)} {reworded}", items[2]]
    # An item without words, a short one, a repeated one and one with two texts.
    benchmark = spark.createDataFrame([*enumerate(items), (99, None), (None, "x"), (97, "..."), (98, "short words no more"),
                                       (1, items[1]), (1, items[2])], "item_id long, text string")
    last = len(texts)
    expected = {(last - 4, 98), (last - 3, 1), (last - 2, 3), (last - 1, 1), (last - 1, 2)}
    for block_bytes in (1 << 20, 2000):
        found = [(r.doc_id, r.item_id) for r in find_leaks(documents(spark, texts), benchmark, block_bytes=block_bytes).collect()]
        assert sorted(found) == sorted(expected)
    assert find_leaks(documents(spark, []), benchmark).collect() == []
    assert find_leaks(documents(spark, texts), benchmark.limit(0)).collect() == []


def test_leaks_among_thousands_of_items(spark):
    """Every item is hidden in a document, half of them with every seventh word gone."""
    items = {i: prose(i, 15 + i % 45, 5000).split() for i in range(2000)}
    hidden = {i: words if i % 2 else [w for at, w in enumerate(words) if at % 7 != 3] for i, words in items.items()}
    texts = [f"{prose(5000 + i, 60 + i % 8, 5000)} {' '.join(words)} {prose(9000 + i, 50, 5000)}" for i, words in hidden.items()]
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(documents(spark, texts), benchmark).collect()}
    assert sum((i, i) in found for i in range(1, 2000, 2)) >= 980
    assert sum((i, i) in found for i in range(0, 2000, 2)) >= 900
    assert all(i == item for i, item in found)


def test_leak_behind_a_nearer_part_of_it():
    item = [b"w%d" % i for i in range(64)]
    other = [b"x%d" % i for i in range(600)]
    # The part starts with a window, the whole item between two.
    text = [*item[:32], *other[:304], *other[:4], *item[:40], b"changed", *item[41:], *other]
    index = PassageIndex([(7, b" ".join(item))], dict.fromkeys(item, 1.0), np.eye(64, dtype=np.float32))
    windows = index.near([text], 0.65)[0, 0]
    assert max(windows, key=lambda start: (windows[start], -start)) < 32
    assert [(found, common) for _, found, _, _, common in index.leaks([text], 0.65, 0.8, 0.65)] == [(7, 63 / 64)]


def test_common_subsequence_against_table():
    draw = random.Random(4)
    for _ in range(50):
        a, b = ([draw.choice([b"a", b"b", b"c"]) for _ in range(draw.randint(1, 70))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            row = [0, *row][:1] + row[1:]
            before, row = row, [0]
            for j, y in enumerate(b):
                row.append(before[j] + 1 if x == y else max(before[j + 1], row[j]))
        assert common_subsequence(a, b) == row[-1]


def test_languages_held_out(spark):
    # Made-up languages that differ in their syllables.
    def text(lang: int, seed: int) -> str:
        draw = random.Random(seed)
        return " ".join("".join(draw.choice([["ka", "to", "mi"], ["sch", "ein", "ung"], ["té", "ou", "la"]][lang])
                                for _ in range(3)) for _ in range(30))

    texts = [text(i % 3, i) for i in range(60)]
    labelled = documents(spark, texts, {i: f"l{i % 3}" for i in range(60)})
    profiles = prototypes(labelled.where("doc_id < 30"))
    assert all(r.lang_pred == f"l{r.doc_id % 3}" and 0 < r.score <= 1
               for r in identify_languages(labelled, profiles).collect())
    odd_rows = {r.doc_id: r.lang_pred for r in identify_languages(documents(spark, [None, "", "12 !", "а"]), profiles).collect()}
    assert [odd_rows[i] for i in range(3)] == ["und"] * 3 and odd_rows[3] != "und"
    assert prototypes(labelled.limit(0)) == {}
    assert identify_languages(labelled.limit(0), {}).collect() == []


def test_quality_rejects_symbol_junk_only(spark):
    texts = [prose(i, 130) for i in range(300)]
    texts += [" ".join(w + "%$#"[i % 3] * 3 for i, w in enumerate(prose(1000 + n, 130).split())) for n in range(6)]
    kept = {r.doc_id: r.kept for r in judge_quality(documents(spark, texts), vocabulary("piece_bpe_32k.model")).collect()}
    assert not any(kept[i] for i in range(300, 306))
    assert sum(kept[i] for i in range(300)) >= 297


def test_quality_rejects_symbol_junk_of_small_groups(spark):
    texts = [prose(i, 130) for i in range(60)]
    texts += [" ".join(w + "%$#"[i % 3] * 3 for i, w in enumerate(prose(1000 + n, (130, 600)[n % 2]).split())) for n in range(4)]
    texts += [prose(2000, 130), prose(2001, 600)]
    rows = judge_quality(documents(spark, texts, {60: "rare", 62: "rare", 64: "rare"}), vocabulary("piece_bpe_32k.model")).collect()
    kept = {r.doc_id: r.kept for r in rows}
    assert [kept[i] for i in range(60, 66)] == [False] * 4 + [True] * 2


def test_urls_by_rule_and_model(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
    known = Rules(rules)
    assert known.find("a.example.com", "/en/1") == ("example.com/en/", "block")
    assert known.find("x.www.example.com", "/en/1") == ("www.example.com/en/", "allow")
    assert known.find("example.com", "") is None and known.find("xcom", "/") is None
    assert split_url("HTTP://A.Com?x://b/") == ("a.com", "") and split_url("no") == split_url(None) == ("", "")
    # Made-up hosts.
    urls = [None, "", "mailto:x", *(f"https://{h}.example.org/en/{i}" for i in range(20) for h in
                                    ("green-garden", "casino-win", "daily-news", "cheap-pills", "river-walk"))]
    urls += ["http://casinowin.org/", "http://cheappillscasino.org/a", "http://gardennews.org/b"]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    verdicts = {r.page_id: r.verdict for r in judge_urls(pages, rules, vocabulary("word_bpe_49k.json")).collect()}
    assert [verdicts[i] for i in (0, 1, 2, 3, 4, 5, 6)] == ["allow"] * 4 + ["block", "allow", "block"]
    assert [verdicts[len(urls) - i] for i in (3, 2, 1)] == ["block", "block", "allow"]
    assert judge_urls(pages.limit(0), rules, vocabulary("word_bpe_49k.json")).collect() == []


def test_main_text_of_pages(spark):
    pages = training_pages(200, seed=5)
    right = sum(a == b for page, labels in pages for a, b in zip(label(page, default_model()), labels, strict=True))
    assert right >= 0.98 * sum(len(labels) for _, labels in pages)
    html = ("<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a href=/>Home</a></nav>"
            "<article><h1>Made&nbsp;up  title</h1><p>First &amp; last\n line, <b>bold</b> text.<p>Short.<aside>More news"
            "</aside><div class='comments'><p>Nice post!</p></div></article><footer>&copy; site</footer>")
    rows = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "u", ""), (4, "u", "a < b"), (1, "u", html)],
                                 "page_id long, url string, html string")
    texts = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(rows).collect()}
    text = "Made up title\nFirst & last line, bold text.\nShort."
    assert texts[1] == (text, len(text)) and texts[2] == texts[3] == ("", 0)
    assert extract_main_text(rows.limit(0)).collect() == []


def test_blocks_after_empty_drawings_and_open_heads():
    cases = {'<body><svg class="a>b"/><p>One<svg viewBox="0 0 1 1"><path/>no</svg> two<svg/> three<p>Four': ["One two three", "Four"],
             "<html><head><title>A <b>title</b></title><meta charset=utf-8><p>One<div>Two</div>": ["One", "Two"],
             "<head>\n<title>T</title>\nBare text<p>Two": ["Bare text", "Two"],
             "<head><title>T</title></head><body>One": ["One"]}
    for html, texts in cases.items():
        assert [block.text for block in blocks(html)] == texts, html


def test_disguised_identifiers_map_back():
    # Made-up addresses and numbers.
    cases = {"mail john [at] example [dot] com now": ("email", "john [at] example [dot] com"),
             "j.doe at example dot com": ("email", "j.doe at example dot com"),
             "jоhn@exаmple.com": ("email", "jоhn@exаmple.com"), "at ４１１１ 1111 1111 1111": ("card", "４１１１ 1111 1111 1111"),
             "call plus four nine one five one two three four five six now": ("phone", "plus four nine one five one two three four five six")}
    for text, (kind, source) in cases.items():
        plain, more = identifiers(text)
        assert [(k, text[s:e]) for k, s, e in plain + more] == [(kind, source)], text
    number = "five{0}five{0}five{0}one{0}two{0}three{0}four{0}five{0}six{0}seven"
    assert [redact(f"call {number.format(sign)}.") for sign in (", ", ",", "-", " ")] == ["call <phone>."] * 4
    assert redact("call " + "-".join(["five"] * 10)) == redact("call " + "FİVE fıve " * 5).strip() == "call <phone>"
    assert redact("a juan arroba correo.es") == "a <email>"
    for text in ("look at example.com dot", "one two three go", "слово и дело", "meet at noon (dot)"):
        assert identifiers(text) == ([], [])
    assert redact("a@b.cc and +1 (415) 555-2671.") == "<email> and <phone>." and redact(None) is None


def test_every_notice_of_a_long_list():
    # A made-up list of third-party notices.
    text = " and ".join(f"part{i} {notice}" for i, (_, _, notice) in enumerate(NOTICES))
    common = {b"the": 900, b"to": 900, b"and": 900, b"of": 900, b"under": 300, b"license": 40, b"public": 90}
    assert NoticeIndex(common, 1000).match(text.encode().split()).keys() == {label for label, _, _ in NOTICES}


@odd
def test_licence_notices(spark, texts):
    texts = texts and [*texts, f"{prose(1, 30)} Permission is hereby granted, free of charge, to any person obtaining a copy "
                       "of this software and associated documentation files", "Licensed under CC BY-NC 4.0.", "license to copy"]
    labels = {r.doc_id: r.labels for r in scan_licences(documents(spark, texts)).collect()}
    assert [labels[i] for i in range(len(texts))] == [""] * (len(texts) - 3) + ["mit", "cc-by-nc", ""] * bool(texts)


def test_unclosed_tags_neither_stall_nor_swallow_a_page():
    started = time.monotonic()
    for opening in ("<svg ", '<svg "', "<script ", "<object>", "<!--"):
        blocks(opening * (1_000_000 // len(opening)))
    assert time.monotonic() - started < 10
    assert [b.text for b in blocks("<p>one</p><object data=x><p>two</p><p>a<svg x='<b'/>b</p>")] == ["one", "two", "ab"]


def test_letters_of_the_highest_planes_count():
    assert len(letter_runs("\U00030000\U00031350")) == 2
