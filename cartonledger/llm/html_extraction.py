"""Main text of web pages: a linear-chain conditional random field over leaf blocks.

Every block is labelled text or surroundings from its ancestors, class names, length and
links, together with its neighbours' labels.  The field is trained on labelled pages and
decoded by Viterbi.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from cartonledger.llm.batches import map_batches
from cartonledger.llm.html_blocks import Block, blocks

TAGS = ("article main section nav header footer aside form button label select ul ol table figure blockquote "
        "h1 h2 h3 h4 p pre dl").split()
# Groups of words in class, id and role values.
NAME_GROUPS = {name: re.compile(rf"(?:^|[\s_-])(?:{words})(?:$|[\s_-])") for name, words in {
    "menu": "nav|navbar|navigation|menu|breadcrumbs?|pagination|pager|tabs?",
    "foot": "foot|footer|copyright|legal|imprint",
    "head": "masthead|topbar|site-header|logo|branding",
    "side": "side|sidebar|aside|widget|related|recommended|popular|trending|teasers?|more",
    "advert": "ad|ads|advert|advertisement|adsense|sponsor|sponsored|promo|promotion",
    "notice": "cookie|cookies|consent|gdpr|notice|alert|banner|modal|popup|overlay|paywall|warning|message",
    "sign_up": "newsletter|subscribe|subscription|signup|login|register|search",
    "comment": "comments?|reply|replies|respond|discussion|disqus|feedback|reviews?",
    "share": "share|sharing|social|follow|toolbar|tools",
    "body": "content|article|post|entry|story|main|body|text|prose"}.items()}
FEATURES = ["always", *TAGS, *NAME_GROUPS, "linked", "half linked", "one word", "to 4 words", "to 12 words",
            "to 40 words", "longer", "sentence end", "copyright sign"]
NUMBER = {name: i for i, name in enumerate(FEATURES)}


def features(block: Block) -> list[int]:
    """Numbers of the features that hold for a block."""
    size = block.text.count(" ") + 1
    found = [0, *(NUMBER[t] for t in set(block.tags) if t in NUMBER)]
    if block.names:
        found += [NUMBER[g] for g, pattern in NAME_GROUPS.items() if pattern.search(block.names)]
    if block.link_share > 0.3:
        found.append(NUMBER["linked" if block.link_share > 0.8 else "half linked"])
    found.append(NUMBER["one word" if size == 1 else "to 4 words" if size < 5 else "to 12 words" if size < 13
                        else "to 40 words" if size < 41 else "longer"])
    if block.text[-1] in ".!?…:\"”":
        found.append(NUMBER["sentence end"])
    if "©" in block.text:
        found.append(NUMBER["copyright sign"])
    return found


# Page parts for the training pages: {s} a few words, {t} a sentence, {c} a paragraph.
SURROUNDINGS = """
<nav><ul><li><a href="/">{s}</a></li><li><a href="/a">{s}</a></li><li><a href="/b">{s}</a></li></ul></nav>
<div class="menu"><a href="/">{s}</a><a href="/a">{s}</a></div>
<div class="breadcrumb"><a href="/">{s}</a> {s}</div>
<header><a href="/">{s}</a><p>{t}</p></header>
<div class="site-header"><h2>{s}</h2></div>
<div class="ad">{t}</div>
<div class="ad">{c}</div>
<div class="sponsored"><p>{t}</p><a href="/x">{s}</a></div>
<aside><h3>{s}</h3><p>{t}</p><p>{c}</p></aside>
<div class="sidebar"><h3>{s}</h3><ul><li><a href="/c">{s}</a></li><li>{t}</li></ul></div>
<div class="widget related"><a href="/d">{t}</a><a href="/e">{t}</a></div>
<div class="cookie-notice"><p>{t}</p><button>{s}</button></div>
<div id="consent"><p>{c}</p></div>
<div class="alert notice">{t}</div>
<form><label>{s}</label><input name="q"><button>{s}</button></form>
<form class="newsletter"><p>{t}</p><input><button>{s}</button></form>
<div class="share social"><a href="/f">{s}</a><a href="/g">{s}</a></div>
<section id="comments"><h3>{s}</h3><div class="comment"><p>{t}</p></div><div class="comment"><p>{c}</p></div></section>
<ol class="comment-list"><li><p>{c}</p></li><li><p>{t}</p></li></ol>
<footer><p>&copy; {t}</p></footer>
<footer>&copy; {s} &middot; {c}</footer>
<footer>{t}<a href="/h">{s}</a></footer>
<div class="footer">{t}</div>
""".strip().splitlines()
TEXT = """
<h1>{s}</h1>
<header><h1>{s}</h1></header>
<h2>{s}</h2>
<p>{s}.</p>
<p>{t}</p>
<p>{c}</p>
<p>{c}</p>
<p><b>{c}<br>
<p>{t} <a href="/i">{s}</a> {t}</p>
<p>{s}</p>
<ul><li>{t}</li><li>{s}</li></ul>
<ol><li>{t}</li><li>{c}</li></ol>
<blockquote><p>{t}</p></blockquote>
<pre>{t}</pre>
<table><tr><th>{s}</th><td>{t}</td></tr></table>
<figure><figcaption>{t}</figcaption></figure>
""".strip().splitlines()
CONTAINERS = [("<article>", "</article>"), ("<main>", "</main>"), ("<main><article>", "</article></main>"),
              ('<div class="content">', "</div>"), ('<div id="post-body">', "</div>"),
              ('<div class="entry">', "</div>"), ('<section class="article">', "</section>"), ("<div>", "</div>")]
MARK = "\x02"  # starts every word of the surroundings in training pages


def training_pages(count: int, seed: int = 7) -> list[tuple[list[Block], list[int]]]:
    """Pages put together from the parts above, as blocks and labels (1: text)."""
    draw = random.Random(seed)

    def fill(part: str, mark: str) -> str:
        def words(low: int, high: int) -> str:
            return " ".join(mark + "x" * draw.randint(2, 9) for _ in range(draw.randint(low, high)))

        return re.sub(r"\{(\w)\}", lambda m: {"s": lambda: words(1, 5), "t": lambda: words(4, 16) + ".",
                                              "c": lambda: words(15, 90) + "."}[m[1]](), part)

    def around(high: int) -> str:
        return "".join(fill(draw.choice(SURROUNDINGS), MARK) for _ in range(draw.randint(0, high)))

    pages = []
    for _ in range(count):
        opening, closing = draw.choice(CONTAINERS)
        text = "".join(fill(draw.choice(TEXT), "") + (around(1) if draw.random() < 0.12 else "")
                       for _ in range(draw.randint(1, 14)))
        page = blocks(f"<body>{around(4)}{opening}{text}{around(1)}{closing}{around(4)}</body>")
        if page:
            pages.append(([b._replace(text=b.text.replace(MARK, "")) for b in page],
                          [int(MARK not in b.text) for b in page]))
    return pages


def train(pages: list[tuple[list[Block], list[int]]], rounds: int = 150, rate: float = 0.5,
          decay: float = 1e-3) -> tuple[list[float], list[list[float]]]:
    """Weights of the features for ``text`` against ``surroundings``, and of label pairs.

    Maximises the conditional likelihood of the labels by gradient steps (AdaGrad); the
    expected labels come from the forward-backward recursion over all pages at once.
    """
    longest = max(len(labels) for _, labels in pages)
    x = np.zeros((len(pages), longest, len(FEATURES)))
    y, there = np.zeros((len(pages), longest), int), np.zeros((len(pages), longest), bool)
    for i, (page, labels) in enumerate(pages):
        there[i, :len(labels)], y[i, :len(labels)] = True, labels
        for j, block in enumerate(page):
            x[i, j, features(block)] = 1
    pairs_there = there[:, 1:]
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[:, :-1][pairs_there], y[:, 1:][pairs_there]), 1)
    weights, pairs = np.zeros(len(FEATURES)), np.zeros((2, 2))
    sums = [np.full(weights.shape, 1e-8), np.full(pairs.shape, 1e-8)]
    for _ in range(rounds):
        own = np.stack([np.zeros(y.shape), x @ weights], axis=2)
        forward, backward = own.copy(), np.zeros_like(own)
        for t in range(1, longest):
            step = np.logaddexp.reduce(forward[:, t - 1, :, None] + pairs, axis=1) + own[:, t]
            forward[:, t] = np.where(there[:, t, None], step, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            step = np.logaddexp.reduce(pairs + (own[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
            backward[:, t] = np.where(there[:, t + 1, None], step, 0)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)
        text = np.exp(forward[:, :, 1] + backward[:, :, 1] - total[:, None]) * there
        both = np.exp(forward[:, :-1, :, None] + pairs + (own + backward)[:, 1:, None, :] - total[:, None, None, None])
        steps = [np.einsum("pt,ptf->f", (y - text) * there, x) / len(pages) - decay * weights,
                 (seen - (both * pairs_there[:, :, None, None]).sum(axis=(0, 1))) / len(pages) - decay * pairs]
        for value, step, total_step in zip((weights, pairs), steps, sums, strict=True):
            total_step += step ** 2
            value += rate * step / np.sqrt(total_step)
    return weights.tolist(), pairs.tolist()


@lru_cache(maxsize=1)
def default_model() -> tuple[list[float], list[list[float]]]:
    return train(training_pages(400))


def label(page: list[Block], model: tuple[list[float], list[list[float]]]) -> list[int]:
    """Most probable labels of a page's blocks (Viterbi)."""
    weights, ((aa, ab), (ba, bb)) = model
    low, high, back = 0.0, 0.0, []
    for number, block in enumerate(page):
        own = sum(map(weights.__getitem__, features(block)))
        if number:
            from_low, from_high = high + ba > low + aa, high + bb > low + ab
            back.append((from_low, from_high))
            low, high = (high + ba if from_low else low + aa), (high + bb if from_high else low + ab) + own
        else:
            high = own
    labels = [int(high > low)] if page else []
    for step in reversed(back):
        labels.append(int(step[labels[-1]]))
    return labels[::-1]


def extract_main_text(pages: DataFrame, model: tuple[list[float], list[list[float]]] | None = None) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and its length ``n_chars``.

    Text blocks are joined in page order by line breaks.  Null and empty pages, and pages
    without a text block, give an empty text; repeated rows are extracted alike; an empty
    table gives no rows; other columns are ignored.
    """
    fitted = model or default_model()

    def start() -> Callable:
        def work(ids, urls, sources):
            texts = []
            for html in sources:
                page = blocks(html or "")
                texts.append("\n".join(b.text for b, kept in zip(page, label(page, fitted), strict=True) if kept))
            return [ids, urls, texts, list(map(len, texts))]

        return work

    return map_batches(pages.select("page_id", "url", "html"), start,
                       "page_id long, url string, text string, n_chars long")
