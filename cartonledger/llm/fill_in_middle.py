"""Fill-in-the-middle examples: cut texts in three at random units and move the middle to the end.

A unit is what a pattern matches, a line by default.  ``regexp_count`` gives the number of
units, two draws from a hash of the document id give the places to cut, and one pattern per row
with counted possessive groups, ``unit{a}`` and ``unit{b-a}``, takes prefix, middle and suffix in
a single match.  Possessive groups repeat in a loop and never give text back, so texts of any
number of lines match without deep recursion.  All of it is built-in Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE = r"[^\n]*\n|[^\n]+"

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# How each form arranges prefix ($1), middle ($2) and suffix ($3), and how to undo it.
ARRANGED = {"psm": f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2", "spm": f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2"}
UNDONE = {"psm": (rf"(?s)\A{PREFIX}(.*){SUFFIX}(.*){MIDDLE}(.*)\z", "$1$3$2"),
          "spm": (rf"(?s)\A{SUFFIX}(.*){PREFIX}(.*){MIDDLE}(.*)\z", "$2$3$1")}


def fill_in_middle(documents: DataFrame, unit: str = LINE, percent: int = 100,
                   suffix_first_percent: int = 50, seed: int = 7) -> DataFrame:
    """One example per document: ``doc_id``, ``n`` units, ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``.

    ``percent`` of the documents are rearranged, ``suffix_first_percent`` of those as ``spm`` and
    the others as ``psm``; the draws depend on ``seed`` and ``doc_id`` alone.  A null text counts
    as empty.  Empty texts and texts that already hold a marker stay as they are (``plain``, with
    null lengths).  Rows with a null id draw as one id; repeated rows give equal examples; an
    empty table gives no rows; other columns are ignored.
    """
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)

    def draw(number: int) -> Column:
        return F.conv(F.substring("key", 8 * number + 1, 8), 16, 10).cast("long")

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), key.alias("key"))
    counted = texts.withColumn("n", F.regexp_count("text", F.lit(unit)).cast("long"))
    cuts = counted.withColumns({"one": draw(0) % (F.col("n") + 1), "other": draw(1) % (F.col("n") + 1)})
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains("text", F.lit(mark))
    form = (F.when((F.col("text") == "") | marked | (draw(2) % 100 >= percent), "plain")
            .when(draw(3) % 100 < suffix_first_percent, "spm").otherwise("psm"))
    first, second = F.least("one", "other"), F.greatest("one", "other")
    pattern = F.format_string(rf"(?s)\A((?:{unit}){{%d}}+)((?:{unit}){{%d}}+)(.*)\z".replace("%d", "%s"),
                              first.cast("string"), (second - first).cast("string"))
    arranged = F.when(F.col("form") == "spm", ARRANGED["spm"]).otherwise(ARRANGED["psm"])
    output = (F.when(F.col("form") == "plain", F.col("text"))
              .otherwise(F.regexp_replace("text", F.col("pattern"), arranged)))
    built = (cuts.withColumns({"form": form, "pattern": pattern}).withColumn("output", output))
    # No marker stands in the text, so each stands in the output once and its place gives the lengths.
    at = {mark: F.instr("output", mark) for mark in (PREFIX, SUFFIX, MIDDLE)}
    after_prefix = F.when(F.col("form") == "psm", at[SUFFIX]).otherwise(at[MIDDLE])
    lengths = {"prefix_chars": after_prefix - at[PREFIX] - len(PREFIX),
               "middle_chars": F.length("output") - at[MIDDLE] - len(MIDDLE) + 1}
    return built.select("doc_id", "n", "form", *(F.when(F.col("form") != "plain", value).cast("long").alias(name)
                                                 for name, value in lengths.items()), "output")


def restored_text(output: str = "output", form: str = "form") -> Column:
    """The text an example was made from, rebuilt from the example alone."""
    text = F.col(output)
    for name, (pattern, order) in UNDONE.items():
        text = F.when(F.col(form) == name, F.regexp_replace(output, pattern, order)).otherwise(text)
    return text
