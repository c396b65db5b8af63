"""Leaf text blocks of an HTML page, with their ancestors and link share."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol "
    "option p pre section select summary table tbody td textarea tfoot th thead title tr ul".split())
# Tags that end an open one of the same group: a new paragraph ends the last, and so on.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
            "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
INSIDE_PARAGRAPH = frozenset({"button", "label", "select", "option", "textarea"})
# Any other tag, and any text, ends an open head.
HEAD_TAGS = frozenset("head title base basefont bgsound link meta noframes html".split())

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b(?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+(?<=/)>"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe)\b(?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+>"
    r".*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^<>\"']++|\"[^\"<]*+\"|'[^'<]*+')*+)>"
    r"|<[!?/a-z][^<>]*>", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)


class Block(NamedTuple):
    text: str
    tags: tuple[str, ...]  # open block elements, outermost first
    names: str  # their class, id and role values
    link_share: float


def blocks(html: str) -> list[Block]:
    """Text between block-level tags, references decoded and white space folded."""
    found, stack, pieces = [], [], []
    at = linked = 0
    in_link = False

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        tags = tuple(tag for tag, _ in stack)
        if text and "head" not in tags:
            found.append(Block(text, tags, " ".join(n for _, n in stack if n), min(1.0, linked / len(text))))
        pieces.clear()
        linked = 0

    def close(tag: str) -> None:
        for depth in range(len(stack) - 1, -1, -1):
            if stack[depth][0] == tag:
                del stack[depth:]
                return

    for token in TOKEN.finditer(html):
        if token.start() > at:
            if stack and stack[-1][0] == "head" and not html[at:token.start()].isspace():
                close("head")
            pieces.append(html[at:token.start()])
            linked += in_link * (token.start() - at)
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag and not token["end"] and tag not in HEAD_TAGS and stack and stack[-1][0] == "head":
            close("head")
        if tag == "a":
            in_link = not token["end"]
        elif tag == "br":
            pieces.append(" ")
        elif tag in BLOCK_TAGS:
            flush()
            if token["end"]:
                close(tag)
                continue
            if stack and (stack[-1][0] in SIBLINGS.get(tag, ()) or stack[-1][0] == "p" and tag not in INSIDE_PARAGRAPH):
                stack.pop()
            if tag == "body":
                close("head")
            if tag != "hr":
                names = " ".join(n.strip("\"'") for n in NAMES.findall(token["attributes"])) if token["attributes"] else ""
                stack.append((tag, names.lower()))
    pieces.append(html[at:])
    flush()
    return found
