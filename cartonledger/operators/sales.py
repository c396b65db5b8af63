"""Sales report lines: team attribution, unit conversion and cartons sold.

Attribution follows the roster: a salesperson text belongs to the team of the
*first listed* roster name it contains (case-sensitive), whatever the match
length.  The substring join is written as an equi-join: each distinct
salesperson text is cut into its substrings of exactly the lengths that occur
among the branch's roster names, and those are joined to the names.  That
needs no pairwise comparison of texts and names, and skewed salespeople are
reduced to one distinct text before anything is exploded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartonledger.functions.text import (BARS_PER_CARTON, QTY_TYPE, box_to_carton,
                                         location_of, pack_size)

UNKNOWN_TEAM = "Unknown"

# Of measured lines, those that carry cartons to a location.
IS_COUNTED = "location is not null and unit = 'carton'"


def listed_leaders(leaders: DataFrame) -> DataFrame:
    """Distinct (branch_id, leader) of the leaders list."""
    return leaders.select("branch_id", "leader").distinct()


def roster_dedupe(roster: DataFrame) -> DataFrame:
    """One roster entry per exact name: its first row and its last team."""
    return (roster.where(F.col("sales").isNotNull())
            .groupBy("branch_id", "sales")
            .agg(F.min("row_no").alias("pos"),
                 F.max_by("team", "row_no").alias("team")))


def contained_names(texts: DataFrame, text_col: str, names: DataFrame,
                    name_col: str) -> DataFrame:
    """Pairs (branch_id, text, name) where the name is a substring of the text.

    Each distinct text is cut into its substrings of exactly the lengths that
    occur among the branch's names and equi-joined to the names, so only
    matching pairs are ever produced.  Case-sensitive; null texts match
    nothing; an empty name is contained in every text.
    """
    texts = texts.select("branch_id", text_col).where(F.col(text_col).isNotNull()).distinct()
    names = names.select("branch_id", name_col).where(F.col(name_col).isNotNull()).distinct()
    lengths = names.select("branch_id", F.length(name_col).alias("_len")).distinct()
    text_len = F.length(text_col)
    starts = F.when(F.col("_len") == 0, F.array(F.lit(1))).otherwise(
        F.sequence(F.lit(1), text_len - F.col("_len") + 1))
    pieces = (texts.join(lengths, "branch_id")
              .where(F.col("_len") <= text_len)
              .select("branch_id", text_col, "_len", F.explode(starts).alias("_start"))
              .select("branch_id", text_col,
                      F.expr(f"substring(`{text_col}`, _start, _len)").alias(name_col))
              .distinct())
    return pieces.join(names, ["branch_id", name_col])


def team_lookup_for(people: DataFrame, roster: DataFrame) -> DataFrame:
    """Team of each distinct (branch_id, sales_person) of ``people``.

    ``matched`` is the roster name with the smallest position contained in
    the text; without one (or for a null text) ``matched`` is null and the
    team is ``Unknown``.
    """
    names = roster_dedupe(roster)
    people = people.select("branch_id", "sales_person").distinct()
    best = (contained_names(people, "sales_person", names, "sales")
            .join(names, ["branch_id", "sales"])
            .groupBy("branch_id", "sales_person")
            .agg(F.min_by(F.struct("sales", "team"), "pos").alias("best"))
            .select(F.col("branch_id").alias("_b"), F.col("sales_person").alias("_sp"), "best"))
    cond = (F.col("branch_id") == F.col("_b")) & F.col("sales_person").eqNullSafe(F.col("_sp"))
    return (people.join(best, cond, "left")
            .select("branch_id", "sales_person",
                    F.col("best.sales").alias("matched"),
                    F.when(F.col("best").isNull(), F.lit(UNKNOWN_TEAM))
                    .otherwise(F.col("best.team")).alias("team")))


def with_team_leader(lines: DataFrame, roster: DataFrame, people: DataFrame | None = None) -> DataFrame:
    """Add ``leader``, the lower-cased team of each row's salesperson text.

    The join is null-safe, so a null salesperson gets team ``Unknown``.  ``people``, where
    given, has every salesperson of the lines and spares computing the lines twice.
    """
    teams = team_lookup_for(lines if people is None else people, roster).select(
        F.col("branch_id").alias("_b"), F.col("sales_person").alias("_sp"),
        F.lower("team").alias("leader"))
    cond = (lines["branch_id"] == teams["_b"]) & lines["sales_person"].eqNullSafe(teams["_sp"])
    return lines.join(teams, cond).drop("_b", "_sp")


def team_lookup(sales: DataFrame, roster: DataFrame) -> DataFrame:
    """Team of every distinct salesperson text of the sales report."""
    return team_lookup_for(sales, roster)


def pack_sizes(sales: DataFrame) -> DataFrame:
    """Bars per box for every distinct non-null item name."""
    return (sales.select("item_name").where(F.col("item_name").isNotNull()).distinct()
            .select("item_name", pack_size("item_name").alias("pack")))


def box_cartons(sales: DataFrame, bars_per_carton: int = BARS_PER_CARTON) -> DataFrame:
    """Cartons of every distinct box line (unit exactly ``box``)."""
    lines = (sales.where(F.col("usage_unit") == "box")
             .select("order_no", "line_no", "item_name", "quantity")
             .dropDuplicates(["order_no", "line_no"]))
    pack = pack_size("item_name")
    return lines.select("order_no", "line_no", pack.alias("pack"), "quantity",
                        box_to_carton(pack, "quantity", bars_per_carton).alias("cartons"))


def with_counted_units(sales: DataFrame, bars_per_carton: int = BARS_PER_CARTON) -> DataFrame:
    """Add ``unit`` and ``amount``: box lines restated in cartons.

    Where the unit is exactly ``box`` the unit becomes ``carton`` and the
    amount the rounded cartons (null without pack size or quantity, or beyond the type); other
    lines keep unit and quantity.  Applying it again changes nothing.
    """
    is_box = F.col("usage_unit") == "box"
    cartons = box_to_carton(pack_size("item_name"), "quantity", bars_per_carton)
    return sales.withColumns({
        "unit": F.when(is_box, F.lit("carton")).otherwise(F.col("usage_unit")),
        "amount": F.when(is_box, cartons.try_cast(QTY_TYPE))
        .otherwise(F.col("quantity").try_cast(QTY_TYPE)),
    })


def unit_normalize(sales: DataFrame, bars_per_carton: int = BARS_PER_CARTON) -> DataFrame:
    """One row per distinct sales line with its unit and amount in cartons."""
    lines = sales.dropDuplicates(["order_no", "line_no"])
    return with_counted_units(lines, bars_per_carton).select(
        "order_no", "line_no", "unit", "amount")


def warehouse_locations(sales: DataFrame, locations: tuple[str, ...] = ("ca", "tx")) -> DataFrame:
    """Location of every distinct warehouse text, null included."""
    return (sales.select("warehouse").distinct()
            .select("warehouse", location_of("warehouse", locations).alias("location")))


def measured_lines(sales: DataFrame, locations: tuple[str, ...] = ("ca", "tx"),
                   bars_per_carton: int = BARS_PER_CARTON) -> DataFrame:
    """All sales rows with ``unit``, ``amount`` and ``location``."""
    return with_counted_units(sales, bars_per_carton).withColumn("location", location_of("warehouse", locations))


def counted_lines(sales: DataFrame, locations: tuple[str, ...] = ("ca", "tx"),
                  bars_per_carton: int = BARS_PER_CARTON) -> DataFrame:
    """Sales rows that carry cartons to a location, before team attribution.

    Every row counts, repeats included; ``amount`` may be null (a box line
    without pack size), in which case it adds nothing to a sum.
    """
    return measured_lines(sales, locations, bars_per_carton).where(IS_COUNTED)


def attributed_lines(sales: DataFrame, roster: DataFrame, leaders: DataFrame,
                     locations: tuple[str, ...] = ("ca", "tx"),
                     bars_per_carton: int = BARS_PER_CARTON) -> DataFrame:
    """Counted sales rows with the listed leader their salesperson belongs to."""
    lines = counted_lines(sales, locations, bars_per_carton)
    return (with_team_leader(lines, roster)
            .join(listed_leaders(leaders), ["branch_id", "leader"], "left_semi"))


def cartons_sold(sales: DataFrame, roster: DataFrame, leaders: DataFrame,
                 locations: tuple[str, ...] = ("ca", "tx"),
                 bars_per_carton: int = BARS_PER_CARTON) -> DataFrame:
    """Cartons sold per branch, report week, SKU, leader and location.

    Lines are first summed per salesperson text (map-side partial
    aggregation absorbs hot SKUs and dominant salespeople), then attributed
    to teams, so the team join sees one row per distinct salesperson, week,
    SKU and location instead of one per sales line.
    """
    lines = counted_lines(sales, locations, bars_per_carton)
    per_person = (lines.groupBy("branch_id", "week", "sku", "sales_person", "location")
                  .agg(F.sum("amount").alias("amount")))
    return (with_team_leader(per_person, roster)
            .join(listed_leaders(leaders), ["branch_id", "leader"], "left_semi")
            .groupBy("branch_id", "week", "sku", "leader", "location")
            .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(QTY_TYPE).alias("sold")))
