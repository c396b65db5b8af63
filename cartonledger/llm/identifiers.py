"""Personal identifiers, also where they are disguised.

Plain e-mail addresses, IPv4 addresses, card and phone numbers are matched as typed.
Disguised ones (look-alike letters, spelled digits, ``name [at] host [dot] org``) are
found in a normalised text: small transducers rewrite the disguises and record where
every rewritten piece came from, so each finding maps back to the source characters.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartonledger.llm.batches import map_batches
from cartonledger.session import ship_package

KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match starts at the first digit of its digits, so long digit strings stay linear.
ADDRESS = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
GROUPED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
INTERNATIONAL = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

# Letters of other scripts that look like Latin ones, in the order of the string below them.
LOOK_ALIKES = "АВЕКМНОРСТХаеорсухіјѕԁɡΑΒΕΖΗΙΚΜΝΟΡΤΥΧορν"
LATIN = "ABEKMHOPCTXaeopcyxijsdgABEZHIKMNOPTYXopv"
FOLDS = dict(zip(map(ord, LOOK_ALIKES), LATIN, strict=True))
FOLDS |= {0xFF00 + i: chr(0x20 + i) for i in range(1, 95)}  # full-width forms
FOLDS |= {zero + i: str(i) for zero in (0x660, 0x6F0, 0x966) for i in range(10)}
FOLDED = re.compile("[" + "".join(map(re.escape, map(chr, FOLDS))) + "]")

# The digits 0 to 9 in English, German, French and Spanish.
SPELLED = {word: str(digit) for words in (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve") for digit, word in enumerate(words.split())}
SPELLED |= {"oh": "0"}
# Letters that match i and s when case is ignored, but stay themselves in lower case.
PLAIN_CASE = str.maketrans("İıſ", "iis")
DIGIT_WORD = "(?:" + "|".join(sorted(SPELLED, key=len, reverse=True)) + ")"
DIGIT_RUN = re.compile(rf"(?:\bplus[ -]+|\+[ ]?)?\b{DIGIT_WORD}(?:[ ,-]{{1,2}}{DIGIT_WORD})++\b", re.I)
MIN_SPELLED = 4
# Spelled runs of this many digits are phone numbers even without a plus.
SPELLED_PHONE = (10, 15)

# Words for the signs; ``point`` counts in brackets only, being too common alone.
AT_WORDS, DOT_WORDS, BARE_DOTS = "at|arroba|arobase", "dot|punkt|punto|point", "dot|punkt|punto"
OPEN, CLOSE = r"[ ]?[\[({<][ ]?", r"[ ]?[\])}>][ ]?"
DOT = rf"(?:{OPEN}(?:{DOT_WORDS}|\.){CLOSE}|[ ](?:{BARE_DOTS})[ ])"
AT = rf"(?:{OPEN}(?:{AT_WORDS}|@){CLOSE}|[ ](?:{AT_WORDS})[ ]|@)"
DISGUISED_EMAIL = re.compile(
    rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9_%+-]{{1,64}}(?:(?:\.|{DOT})[A-Za-z0-9_%+-]{{1,64}}){{0,4}}{AT}"
    rf"[A-Za-z0-9-]{{1,63}}(?:(?:\.|{DOT})[A-Za-z0-9-]{{1,63}}){{1,5}}", re.I)
SEPARATOR = re.compile(rf"(?P<at>{AT})|(?P<dot>{DOT})", re.I)
BRACKETED = re.compile(rf"[\[({{<][ ]?(?:{AT_WORDS}|{DOT_WORDS}|@|\.)[ ]?[\])}}>]", re.I)
MARK_WORDS = frozenset(BARE_DOTS.split("|") + ["arroba", "arobase"])


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at)
        start = at
        while domain and start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at:
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def plain_identifiers(text: str) -> list[tuple[str, int, int]]:
    """Identifiers as typed: leftmost matches without overlap, kind by kind."""
    found = [("email", *span) for span in emails(text)] if "@" in text else []
    if not DIGIT.search(text):
        return found
    found += [("ip", *m.span()) for m in ADDRESS.finditer(text)
              if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
    for m in GROUPED_DIGITS.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in INTERNATIONAL.finditer(text)
                  if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


class Rewrite:
    """A normalised text that remembers the source characters of every piece."""

    def __init__(self, text: str, pieces: list[tuple[int, int, str]]):
        """``pieces``: source start, source end and replacement, in order, without overlap."""
        out, at, length = [], 0, 0
        self.starts, self.sources, self.replaced = [], [], []
        for start, end, new in [*pieces, (len(text), len(text), "")]:
            for source, stop, part, changed in ((at, start, text[at:start], False), (start, end, new, True)):
                if part:
                    self.starts.append(length)
                    self.sources.append((source, stop))
                    self.replaced.append(changed)
                    out.append(part)
                    length += len(part)
            at = end
        self.text = "".join(out)

    def source(self, start: int, end: int) -> tuple[int, int, bool]:
        """Source span of a normalised span, and whether anything in it was rewritten."""
        first, last = bisect_right(self.starts, start) - 1, bisect_right(self.starts, end - 1) - 1
        begin = self.sources[first][0] + (0 if self.replaced[first] else start - self.starts[first])
        stop = self.sources[last][1] if self.replaced[last] else self.sources[last][0] + end - self.starts[last]
        return begin, stop, any(self.replaced[first:last + 1])


def spelled_pieces(text: str) -> Iterator[tuple[int, int, str]]:
    for run in DIGIT_RUN.finditer(text):
        words = re.findall(DIGIT_WORD, run[0], re.I)
        if len(words) >= MIN_SPELLED:
            plus = "+" if run[0][:1] == "+" or run[0][:4].lower() == "plus" else ""
            yield *run.span(), plus + "".join(SPELLED[w.translate(PLAIN_CASE).lower()] for w in words)


def email_pieces(text: str) -> Iterator[tuple[int, int, str]]:
    for found in DISGUISED_EMAIL.finditer(text):
        marks = list(SEPARATOR.finditer(text, *found.span()))
        # "look at example.com" is no address: a bare "at" needs a disguised dot too.
        bare = any(m["at"] and m["at"].strip().lower() == "at" for m in marks)
        if not bare or any(m["dot"] for m in marks):
            yield from ((*m.span(), "@" if m["at"] else ".") for m in marks)


def disguised_identifiers(text: str) -> list[tuple[str, int, int]]:
    """Identifiers that only show in the normalised text, as spans of the source."""
    folded = text if text.isascii() or not FOLDED.search(text) else text.translate(FOLDS)
    pieces = list(spelled_pieces(folded))
    phones = [("phone", start, end) for start, end, digits in pieces
              if digits.isdigit() and SPELLED_PHONE[0] <= len(digits) <= SPELLED_PHONE[1]]
    if not MARK_WORDS.isdisjoint(folded.lower().split()) or BRACKETED.search(folded):
        spelled = list(pieces)
        pieces += [p for p in email_pieces(folded) if not any(s < p[1] and p[0] < e for s, e, _ in spelled)]
    if not pieces and folded is text:
        return []
    rewrite = Rewrite(folded, sorted(pieces))
    found = []
    for kind, start, end in plain_identifiers(rewrite.text):
        begin, stop, changed = rewrite.source(start, end)
        if changed or folded[begin:stop] != text[begin:stop]:
            found.append((kind, begin, stop))
    return found + [p for p in phones if not any(s < p[2] and p[1] < e for _, s, e in found)]


def identifiers(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Plain identifiers, and the disguised ones that overlap none of their kind."""
    plain = plain_identifiers(text)
    more = [d for d in disguised_identifiers(text)
            if not any(k == d[0] and s < d[2] and d[1] < e for k, s, e in plain)]
    return plain, more


def find_identifiers(documents: DataFrame) -> DataFrame:
    """Spans of every document: ``plain`` and ``spans`` (all), as ``kind:start:end``.

    Offsets count code points, the end is exclusive; spans are ordered by kind, then
    start.  Null and empty texts have none; repeated rows are searched alike; an empty
    table gives no rows; other columns are ignored.
    """

    def start() -> Callable:
        def order(span):
            return KINDS.index(span[0]), span[1]

        def work(ids, texts):
            both = [identifiers(text or "") for text in texts]
            return [ids, [["%s:%d:%d" % s for s in sorted(plain, key=order)] for plain, _ in both],
                    [["%s:%d:%d" % s for s in sorted(plain + more, key=order)] for plain, more in both]]

        return work

    return map_batches(documents.select("doc_id", "text"), start,
                       "doc_id long, plain array<string>, spans array<string>")


def redact(text: str | None) -> str | None:
    """Replace every identifier by its kind in angle brackets; overlapping ones by the first kind."""
    if text is None:
        return None
    out, at = [], 0
    for kind, start, end in sorted((s for found in identifiers(text) for s in found), key=lambda s: s[1:]):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


def redact_documents(documents: DataFrame) -> DataFrame:
    """The documents with identifiers replaced in ``text`` and ``n_chars`` counted again."""
    ship_package(documents.sparkSession)

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return texts.map(redact)

    changed = documents.withColumn("text", redacted("text"))
    return changed.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
