"""Slips in hand-typed forms: renamed tabs, misspelt leader headers, amounts with a digit too many.

Each function lists what it finds and leaves the received cells as they are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartonledger.functions.text import lenient_number, starts_with_any
from cartonledger.operators.forms import (FIRST_DATA_ROW, HEADER_ROW, SHEET_RANGE, SKU_PREFIXES, FormModel,
                                          header_lowercase)
from cartonledger.operators.sales import listed_leaders

BRANCH_WEEK = ["branch_id", "week"]

# Headers of every form that are no leader's.
FIXED_HEADERS = ("sku", "flavor", "type")


# ---------------------------------------------------------------- tabs

def sheet_sku_sets(cells: DataFrame, sheets: DataFrame, prefixes: tuple[str, ...] = SKU_PREFIXES) -> DataFrame:
    """``sheets`` (``file_id, sheet, ...``) with one row per distinct accepted SKU on them."""
    columns = (cells.where((F.col("row_no") == HEADER_ROW) & (F.lower("value") == "sku"))
               .groupBy("file_id", "sheet").agg(F.min("col_no").alias("col_no")))
    return (cells.where((F.col("row_no") >= FIRST_DATA_ROW) & starts_with_any("value", prefixes))
            .select("file_id", "sheet", "col_no", F.col("value").alias("sku"))
            .join(columns.join(sheets, ["file_id", "sheet"]), ["file_id", "sheet", "col_no"])
            .drop("col_no").distinct())


def tab_rename_match(form_files: DataFrame, cells: DataFrame, min_similarity: float = 0.5,
                     prefixes: tuple[str, ...] = SKU_PREFIXES, bounds: tuple[int, int] = SHEET_RANGE) -> DataFrame:
    """Wednesday sheets that belong to a Saturday sheet although their tab has another name.

    Considered are selected Saturday sheets without a Wednesday sheet, and Wednesday sheets whose
    name no Saturday sheet has.  Only sheets that share a SKU meet, through a join on the SKU; the
    most similar pair (SKUs in common over SKUs on either) is taken first, ties by name.
    """
    model = FormModel(form_files, cells, None, prefixes, bounds)
    rounds = {r: model.sheets.where(F.col("alloc_round") == r).select(*BRANCH_WEEK, "file_id", "sheet")
              for r in ("sat", "wed")}
    unpaired = (model.pairing.where("wed_file_id is null")
                .select(*BRANCH_WEEK, F.col("sat_file_id").alias("file_id"), "sheet"))
    free = rounds["wed"].join(rounds["sat"], [*BRANCH_WEEK, "sheet"], "left_anti")

    def skus(sheets: DataFrame, name: str) -> DataFrame:
        found = sheet_sku_sets(cells, sheets, prefixes).drop("file_id").withColumnRenamed("sheet", f"{name}_sheet")
        size = F.count("*").over(Window.partitionBy(*BRANCH_WEEK, f"{name}_sheet"))
        return found.withColumn(f"{name}_size", size)

    pairs = (skus(unpaired, "sat").join(skus(free, "wed"), [*BRANCH_WEEK, "sku"])
             .groupBy(*BRANCH_WEEK, "sat_sheet", "wed_sheet", "sat_size", "wed_size")
             .agg(F.count("*").alias("n_common"))
             .withColumn("similarity", F.col("n_common") / (F.col("sat_size") + F.col("wed_size") - F.col("n_common")))
             .where(F.col("similarity") >= min_similarity))

    def take(taken: Column, pair: Column) -> Column:
        """Take the pair unless one of its sheets is taken."""
        known = F.exists(taken, lambda t: (t["sat_sheet"] == pair["sat_sheet"]) | (t["wed_sheet"] == pair["wed_sheet"]))
        return F.when(known, taken).otherwise(F.concat(taken, F.array(pair)))

    # A workbook has few tabs, so the similar pairs of one week are a short list.
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("similarity")).alias("rank"), "sat_sheet", "wed_sheet",
                                                  "n_common", "similarity")))
    return (pairs.groupBy(*BRANCH_WEEK).agg(ranked.alias("pairs"))
            .select(*BRANCH_WEEK, F.explode(F.aggregate("pairs", F.slice("pairs", 1, 0), take)).alias("match"))
            .select(*BRANCH_WEEK, "match.sat_sheet", "match.wed_sheet", "match.n_common", "match.similarity"))


# ---------------------------------------------------------------- headers

def _without_one(word: str) -> Column:
    """The word and every text that lacks one of its characters."""
    text = F.col(word)
    shorter = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(
        F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.array_distinct(F.concat(F.array(text), shorter))


def _single_slip(word: Column, name: Column) -> Column:
    """One character missing, added or replaced, or two neighbours swapped."""
    swapped = F.exists(F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(
        F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.lit(1)), F.substring(word, i, F.lit(1)),
        F.substring(word, i + 2, F.length(word))) == name)
    return (F.levenshtein(word, name) == 1) | ((F.length(word) == F.length(name)) & (word != name) & swapped)


def leader_header_repair(form_files: DataFrame, cells: DataFrame, leaders: DataFrame) -> DataFrame:
    """Header cells that no leader owns because the name in them is misspelt, and how they should read.

    A header counts when its leading letters are a single slip away from exactly one listed leader
    of the branch.  Names and words meet through the texts that remain when one character is left
    out, so no header is compared with every leader.
    """
    files = form_files.select("file_id", "branch_id").distinct()
    heads = header_lowercase(cells).where("header is not null").join(files, "file_id")
    names = (listed_leaders(leaders).where("leader is not null").withColumn("name", F.lower("leader")))
    lengths = names.select("branch_id", F.length("name").alias("length")).distinct()
    texts = (heads.where(~F.col("header").isin(*FIXED_HEADERS)).select("branch_id", "header").distinct()
             .withColumn("word", F.regexp_extract("header", r"^\p{L}+", 0)).where("word <> ''"))
    owned = (texts.join(lengths, "branch_id")
             .select("branch_id", "header", F.substring("header", F.lit(1), F.col("length")).alias("name"))
             .join(names, ["branch_id", "name"], "left_semi"))
    near = (texts.join(lengths.select("branch_id", F.explode(F.expr("sequence(length - 1, length + 1)")).alias("length"))
                       .distinct(), (texts["branch_id"] == lengths["branch_id"])
                       & (F.length("word") == F.col("length")), "left_semi")
            .join(owned, ["branch_id", "header"], "left_anti"))
    pairs = (near.withColumn("part", F.explode(_without_one("word")))
             .join(names.withColumn("part", F.explode(_without_one("name"))), ["branch_id", "part"])
             .where(_single_slip(F.col("word"), F.col("name"))))
    repairs = (pairs.groupBy("branch_id", "header", "word").agg(F.collect_set("leader").alias("found"))
               .where(F.size("found") == 1).withColumn("leader", F.col("found")[0])
               .withColumn("repaired", F.concat("leader", F.substring("header", F.length("word") + 1, F.length("header")))))
    return (heads.join(repairs, ["branch_id", "header"])
            .select("file_id", "sheet", "col_no", "branch_id", "header", "leader", "repaired"))


def with_repaired_headers(cells: DataFrame, repairs: DataFrame) -> DataFrame:
    """``cells`` as they would read with the headers of ``leader_header_repair``."""
    is_header = F.coalesce(F.col("row_no") == HEADER_ROW, F.lit(False))
    heads = (cells.where(is_header).join(repairs.select("file_id", "sheet", "col_no", "repaired"),
                                         ["file_id", "sheet", "col_no"], "left")
             .withColumn("value", F.coalesce("repaired", "value")))
    return cells.where(~is_header).unionByName(heads.select(*cells.columns))


# ---------------------------------------------------------------- amounts

def quantity_slips(model: FormModel, factor: float = math.sqrt(10), min_amounts: int = 5) -> DataFrame:
    """Allocated amounts that look like they have a digit too many or too few.

    What a column usually gets of a SKU is the median over the weeks.  How much busier or quieter
    than usual the SKU is in a week is the median over its columns, so seasonal SKUs pass.  Reported
    are amounts more than ``factor`` away from usual times season, in columns with at least
    ``min_amounts`` amounts of the SKU.
    """
    owned = model.leader_columns.select("file_id", "sheet", "col_no", "name").distinct()
    amounts = (model.data_cells.select("file_id", "sheet", "row_no", "col_no", "value")
               .join(owned, ["file_id", "sheet", "col_no"]).join(model.kept, ["file_id", "sheet", "row_no"])
               .withColumn("amount", lenient_number("value")).where("amount > 0")
               .withColumn("size", F.col("amount").cast("double")))
    product = ["branch_id", "alloc_round", "sheet", "sku"]
    series, season = Window.partitionBy(*product, "name"), Window.partitionBy(*product, "week")
    usual = amounts.withColumns({"usual": F.median("size").over(series), "n_amounts": F.count("*").over(series)})
    expected = usual.withColumn("expected", F.col("usual") * F.median(F.col("size") / F.col("usual")).over(season))
    slip = (F.when(F.col("size") > F.col("expected") * factor, "high")
            .when(F.col("size") < F.col("expected") / factor, "low"))
    return (expected.withColumn("slip", slip).where((F.col("n_amounts") >= min_amounts) & F.col("slip").isNotNull())
            .select("file_id", "sheet", "row_no", "col_no", "branch_id", "week", "alloc_round", "sku", "name",
                    "amount", "expected", "slip"))
