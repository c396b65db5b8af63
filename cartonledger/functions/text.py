"""Column expressions for text as people type it into forms and reports.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace sees it: Java's \s, the Unicode
# separator classes (no-break space, ideographic space, ...), the
# information separators U+001C..U+001F and NEL U+0085.
WHITE_SPACE = r"\s\p{Z}\x{1C}-\x{1F}\x{85}"

# Full-width digits as typed by CJK input methods, and their ASCII values.
FULL_WIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"

# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Bars per box: the first run of digits (ASCII or full-width) followed by
# white space and "bar" in any case.  There is deliberately no word boundary
# ("3 barrels" gives 3).
# Full-width digits are U+FF10..U+FF19, written as a range (a list of the
# characters makes Java's matcher several times slower).
PACK_PATTERN = rf"([0-9\x{{FF10}}-\x{{FF19}}]+)[{WHITE_SPACE}]+(?i:bar)"

BARS_PER_CARTON = 200

QTY_TYPE = "decimal(18,4)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (Unicode-aware)."""
    return F.regexp_replace(_col(c), rf"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$", "")


def lenient_number(c: Column | str) -> Column:
    """Typed-in text to ``decimal(18,4)``; unreadable text becomes null.

    White space around the number is ignored.  Values are rounded half away
    from zero to 4 decimals; values beyond ``decimal(18,4)`` become null.
    """
    text = strip_space(c)
    # Nearly all numbers are typed plainly; the tests for other forms take ten times as long.
    plain = _col(c).rlike(r"^-?[0-9]{1,14}\z")
    # An exponent far beyond the text's length decides the value alone; expanding
    # such a number would take minutes.
    exponent = F.regexp_extract(text, "[eE]([+-]?)0*([0-9]*)$", 2)
    extreme = (F.length(exponent) > 4) | (exponent.try_cast("int") > F.length(text) + 30)
    tiny = text.rlike("[eE]-") | ~F.regexp_extract(text, "^([^eE]*)", 1).rlike("[1-9]")
    value = (F.when(F.coalesce(extreme, F.lit(False)), F.when(tiny, F.lit(0).cast(QTY_TYPE)))
             .otherwise(text.try_cast(QTY_TYPE)))
    return F.when(plain, _col(c).try_cast(QTY_TYPE)).when(text.rlike(NUMBER_PATTERN), value)


def pack_size(item_name: Column | str) -> Column:
    """Bars per box found in a free-text item name, null when absent.

    Only the matched digits are mapped from full-width to ASCII; mapping the
    whole text first finds the same match but costs a character lookup per
    character of every name.
    """
    digits = F.regexp_extract(_col(item_name), PACK_PATTERN, 1)
    return F.when(digits != "", F.translate(digits, FULL_WIDTH_DIGITS, ASCII_DIGITS)
                  .try_cast("int"))


def box_to_carton(pack: Column | str, quantity: Column | str,
                  bars_per_carton: int = BARS_PER_CARTON) -> Column:
    """Cartons for a box line: pack x boxes / bars_per_carton, half to even.

    Rounding happens per line, before any sum.  Null pack or quantity gives
    null.
    """
    raw = _col(pack) * _col(quantity) / F.lit(float(bars_per_carton))
    return F.bround(raw, 0).try_cast("bigint")


def location_of(warehouse: Column | str, locations: tuple[str, ...] = ("ca", "tx")) -> Column:
    """Location whose code starts the lower-cased, untrimmed warehouse text."""
    lowered = F.lower(_col(warehouse))
    expr = None
    for loc in locations:
        cond = lowered.startswith(loc)
        expr = F.when(cond, F.lit(loc)) if expr is None else expr.when(cond, F.lit(loc))
    return expr


def starts_with_any(c: Column | str, prefixes: tuple[str, ...]) -> Column:
    """Case-sensitive, untrimmed prefix test against several prefixes."""
    col = _col(c)
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | col.startswith(p)
    return F.coalesce(cond, F.lit(False))
