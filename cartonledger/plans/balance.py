"""The weekly balance: allocations of both rounds, extras and cartons sold.

For every branch, week, selected product sheet, SKU on the sheet, listed
leader and location::

    total = sat + wed + extra - sold

The plan is one union of contributions followed by one aggregation on the
balance key: a zero row per key (so every SKU of a sheet appears for every
leader and location), the allocation sums of both rounds, and the extras and
cartons sold copied onto each sheet that carries the SKU.  Every input is
aggregated before it is joined, so the hot SKU or the biggest sheet reaches
the final shuffle as a handful of partial sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartonledger.functions.text import QTY_TYPE
from cartonledger.operators import forms
from cartonledger.operators.additional import additional_by_sku
from cartonledger.operators.forms import LOCATIONS, SHEET_RANGE, SKU_PREFIXES
from cartonledger.operators.sales import cartons_sold
from cartonledger.schemas import BALANCE_COLUMNS, REPORT_MEASURES
from cartonledger.sources.tables import Inputs

KEY = ["branch_id", "week", "sheet", "sku", "leader", "location"]
LEADER_WEEK = ["branch_id", "week", "leader"]
MEASURES = ["sat", "wed", "extra", "sold"]


def _zero() -> F.Column:
    return F.lit(0).cast(QTY_TYPE)


def form_model(inputs: Inputs, prefixes: tuple[str, ...] = SKU_PREFIXES,
               bounds: tuple[int, int] = SHEET_RANGE,
               locations: tuple[str, ...] = LOCATIONS) -> forms.FormModel:
    """The shared form tables of one set of inputs."""
    return forms.FormModel(inputs.form_files, inputs.form_cells, inputs.leaders,
                           prefixes, bounds, locations)


def sheet_skus(model: forms.FormModel) -> DataFrame:
    """Distinct SKU of kept rows per round and selected sheet, with its flavor.

    flavor is the smallest non-null flavor text of the SKU's rows.
    """
    return (model.kept
            .groupBy("branch_id", "week", "alloc_round", "sheet", "sku")
            .agg(F.min("flavor").alias("flavor")))


def allocation_facts(model: forms.FormModel) -> DataFrame:
    """Sums of leader cells per round, sheet, SKU, leader and location.

    Only keys with at least one owned cell appear; nulls are skipped.
    """
    return (model.owned_numbers
            .groupBy("branch_id", "week", "alloc_round", "sheet", "sku", "leader", "location")
            .agg(F.sum("number").alias("qty")))


def allocation_long(model: forms.FormModel) -> DataFrame:
    """One quantity per round, sheet, SKU, listed leader and location (0 if none)."""
    key = ["branch_id", "week", "alloc_round", "sheet", "sku", "leader", "location"]
    dense = sheet_skus(model).join(model.leaders_by_location, "branch_id")
    return (dense.join(allocation_facts(model), key, "left")
            .select(*key, "flavor", F.coalesce("qty", _zero()).cast(QTY_TYPE).alias("qty")))


def rounds_outer_join(model: forms.FormModel) -> DataFrame:
    """Saturday and Wednesday allocation rows side by side by key.

    Written as one aggregation over both rounds instead of a full outer
    join, so each key is shuffled once.
    """
    is_sat = F.col("alloc_round") == "sat"
    is_wed = F.col("alloc_round") == "wed"
    return (allocation_long(model).groupBy(*KEY)
            .agg(F.max(F.when(is_sat, F.col("qty"))).alias("sat_qty"),
                 F.max(F.when(is_wed, F.col("qty"))).alias("wed_qty"),
                 F.max(F.when(is_sat, F.col("flavor"))).alias("sat_flavor"),
                 F.max(F.when(is_wed, F.col("flavor"))).alias("wed_flavor"))
            .select(*KEY, "sat_qty", "wed_qty", "sat_flavor", "wed_flavor"))


def distinct_skus(model: forms.FormModel) -> DataFrame:
    """Number of distinct kept SKUs of each selected sheet over both rounds."""
    sheets = model.sat_sheets.select("branch_id", "week", "sheet")
    counts = (model.kept.groupBy("branch_id", "week", "sheet")
              .agg(F.count_distinct("sku").alias("n_skus")))
    return (sheets.join(counts, ["branch_id", "week", "sheet"], "left")
            .select("branch_id", "week", "sheet",
                    F.coalesce("n_skus", F.lit(0)).cast("bigint").alias("n_skus")))


def balance_keys(model: forms.FormModel) -> DataFrame:
    """(branch_id, week, sheet, sheet_no, sku, flavor) of every balance SKU.

    flavor is the Saturday flavor, else the Wednesday one, else null; sheet_no
    is the sheet's position in the current Saturday file.
    """
    return (model.kept.groupBy("branch_id", "week", "sheet", "sku")
            .agg(F.coalesce(F.min(F.when(F.col("alloc_round") == "sat", F.col("flavor"))),
                            F.min(F.when(F.col("alloc_round") == "wed", F.col("flavor"))))
                 .alias("flavor"),
                 F.max("sat_sheet_no").alias("sheet_no")))


def _part(df: DataFrame, **given) -> DataFrame:
    """One contribution to the balance union, with nulls for absent columns."""
    types = {"flavor": "string", "sheet_no": "int", **{m: QTY_TYPE for m in MEASURES}}
    cols = [*KEY]
    for name, typ in types.items():
        cols.append(given[name].alias(name) if name in given
                    else F.lit(None).cast(typ).alias(name))
    return df.select(*cols)


def balance_with_positions(inputs: Inputs, model: forms.FormModel | None = None,
                           extra: DataFrame | None = None, sold: DataFrame | None = None,
                           together: list[str] = KEY) -> DataFrame:
    """The balance with the sheet's tab position as an extra column.

    ``extra`` and ``sold`` are summed from the inputs unless given.  Rows equal in ``together``, a part
    of the key, come out of one task, so later steps on groups of them need no shuffle.
    """
    model = model or form_model(inputs)
    if extra is None:
        extra = additional_by_sku(inputs.additional, inputs.leaders)
    if sold is None:
        sold = cartons_sold(inputs.sales, inputs.roster, inputs.leaders, model.locations)
    keys = balance_keys(model)
    sku_sheets = keys.select("branch_id", "week", "sku", "sheet")
    zeros = _part(keys.join(model.leaders_by_location, "branch_id"),
                  flavor=F.col("flavor"), sheet_no=F.col("sheet_no"),
                  **{m: _zero() for m in MEASURES})
    facts = allocation_facts(model)
    alloc = _part(facts, sat=F.when(F.col("alloc_round") == "sat", F.col("qty")),
                  wed=F.when(F.col("alloc_round") == "wed", F.col("qty")))
    extra = _part(extra.join(sku_sheets, ["branch_id", "week", "sku"]), extra=F.col("qty"))
    sold = _part(sold.join(sku_sheets, ["branch_id", "week", "sku"]), sold=F.col("sold"))
    # Dealt out first: a few sheet rows become a zero row for every leader and location, which
    # the tasks that make them would otherwise all sort to aggregate what is already summed.
    parts = zeros.unionByName(alloc).unionByName(extra).unionByName(sold).repartition(*together)
    summed = parts.groupBy(*KEY).agg(
        F.max("flavor").alias("flavor"), F.max("sheet_no").alias("sheet_no"),
        *[F.coalesce(F.sum(m), _zero()).cast(QTY_TYPE).alias(m) for m in MEASURES])
    total = (F.col("sat") + F.col("wed") + F.col("extra") - F.col("sold")).cast(QTY_TYPE)
    return summed.withColumn("total", total)


def allocation_balance(inputs: Inputs, model: forms.FormModel | None = None) -> DataFrame:
    """Remaining cartons per branch, week, sheet, SKU, listed leader and location."""
    return balance_with_positions(inputs, model).select(*BALANCE_COLUMNS)


def side_by_side_from(balance: DataFrame, with_position: bool = False) -> DataFrame:
    """CA and TX measures of a balance on one row per sheet, SKU and leader."""
    groups = ["branch_id", "week", "sheet", "sku", "leader"]
    aggs = [F.max("flavor").alias("flavor")]
    if with_position:
        aggs.append(F.max("sheet_no").alias("sheet_no"))
    for loc in LOCATIONS:
        for m in REPORT_MEASURES:
            aggs.append(F.coalesce(F.sum(F.when(F.col("location") == loc, F.col(m))), _zero())
                        .cast(QTY_TYPE).alias(f"{loc}_{m}"))
    return balance.groupBy(*groups).agg(*aggs)


def side_by_side(inputs: Inputs) -> DataFrame:
    """Each leader's CA and TX balance of a SKU on one row."""
    return side_by_side_from(allocation_balance(inputs))


def leader_report_from(inputs: Inputs) -> DataFrame:
    """Two-location report rows per leader and sheet, numbered by SKU.

    One task has all sheets of a leader's week, from the balance to the files written from the report.
    """
    wide = side_by_side_from(balance_with_positions(inputs, together=LEADER_WEEK), with_position=True)
    row_no = F.row_number().over(
        Window.partitionBy("branch_id", "week", "leader", "sheet").orderBy("sku"))
    cols = ["branch_id", "week", "leader", "sheet", "sheet_no", "row_no", "sku", "flavor"]
    cols += [f"{loc}_{m}" for loc in LOCATIONS for m in REPORT_MEASURES]
    return wide.withColumn("row_no", row_no.cast("int")).select(*cols)
