"""Allocation forms: current versions, selected sheets, headers and leader columns.

Forms arrive as spreadsheet cells (``file_id, sheet, sheet_no, row_no,
col_no, value``).  Row 2 is the header, data starts on row 3.  Each sheet has
a CA block and then a TX block of leader columns that repeat the same names,
so repeated header names are numbered (``mira``, ``mira.1``) and a leader's
first ``.1`` column starts the TX block.

Headers stay values in a long table, so any number of differently shaped
sheets of all branches and weeks run through one plan.  Only header cells
(row 2) go through window functions; data cells only meet equi-joins on
``(file_id, sheet, col_no)`` and ``(file_id, sheet, row_no)``, which spread a
big sheet over all of its rows and columns.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartonledger.functions.text import lenient_number, starts_with_any
from cartonledger.operators.sales import listed_leaders

ROUNDS = ("sat", "wed")
LOCATIONS = ("ca", "tx")
SKU_PREFIXES = ("B", "C")
SHEET_RANGE = (4, 15)
HEADER_ROW = 2
FIRST_DATA_ROW = 3


# ---------------------------------------------------------------- versions

def form_version_select(form_files: DataFrame) -> DataFrame:
    """The current file of every (branch_id, week, alloc_round).

    Highest version wins, then the latest ``received_at``, then the largest
    ``file_id``; a file listed twice counts once (duplicates don't change a
    maximum or a distinct count, so no separate de-duplication pass is run).
    """
    best = F.max(F.struct("version", "received_at", "file_id"))
    return (form_files.groupBy("branch_id", "week", "alloc_round")
            .agg(best.alias("m"), F.count_distinct("version").cast("int").alias("n_versions"))
            .select("branch_id", "week", "alloc_round",
                    F.col("m.file_id").alias("file_id"),
                    F.col("m.version").alias("version"),
                    F.col("m.received_at").alias("received_at"),
                    "n_versions"))


def file_sheets(cells: DataFrame) -> DataFrame:
    """Distinct (file_id, sheet, sheet_no) of a cells table."""
    return cells.select("file_id", "sheet", "sheet_no").distinct()


def sheet_diff(form_files: DataFrame, cells: DataFrame) -> DataFrame:
    """Sheet names found in only one of a week's two current files."""
    sheets = FormModel(form_files, cells, None).sheets.select(
        "branch_id", "week", "alloc_round", "sheet")
    both = (sheets.select("branch_id", "week", "alloc_round").distinct()
            .groupBy("branch_id", "week").agg(F.count("*").alias("n"))
            .where(F.col("n") == 2).drop("n"))
    per_name = (sheets.join(both, ["branch_id", "week"], "left_semi")
                .groupBy("branch_id", "week", "sheet")
                .agg(F.collect_set("alloc_round").alias("rounds")))
    return (per_name.where(F.size("rounds") == 1)
            .select("branch_id", "week", "sheet", F.col("rounds")[0].alias("only_in")))


# ---------------------------------------------------------------- headers

def header_lowercase(cells: DataFrame) -> DataFrame:
    """Header cells (row 2) of every sheet, lower-cased, untrimmed."""
    return (cells.where(F.col("row_no") == HEADER_ROW)
            .select("file_id", "sheet", "col_no", F.lower("value").alias("header")))


def header_dedupe(cells: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Number repeated header names of a sheet: ``a``, ``a.1``, ``a.2``.

    ``keep`` names extra columns of ``cells`` to carry along.
    """
    nth = F.row_number().over(
        Window.partitionBy("file_id", "sheet", "header").orderBy("col_no"))
    heads = (cells.where(F.col("row_no") == HEADER_ROW)
             .select("file_id", "sheet", "col_no", *(keep or []),
                     F.lower("value").alias("header")))
    return (heads
            .withColumn("n", nth)
            .withColumn("name", F.when(F.col("header").isNull(), F.lit(None).cast("string"))
                        .when(F.col("n") == 1, F.col("header"))
                        .otherwise(F.concat(F.col("header"), F.lit("."),
                                            (F.col("n") - 1).cast("string"))))
            .drop("n"))


class FormModel:
    """The selected sheets of all current forms and what is derived from them.

    Each intermediate table is built once and reused, so a plan that needs
    the selected sheets, their headers and their rows in several places
    holds identical sub-plans that Spark computes once (exchange reuse).
    """

    def __init__(self, form_files: DataFrame, cells: DataFrame, leaders: DataFrame,
                 prefixes: tuple[str, ...] = SKU_PREFIXES,
                 bounds: tuple[int, int] = SHEET_RANGE,
                 locations: tuple[str, ...] = LOCATIONS):
        self.form_files = form_files
        self.cells = cells
        self.leaders = leaders
        self.prefixes = prefixes
        self.bounds = bounds
        self.locations = locations

    @cached_property
    def current(self) -> DataFrame:
        return form_version_select(self.form_files)

    @cached_property
    def sheets(self) -> DataFrame:
        """Sheets of every current file that has cells, with its round."""
        cur = self.current.select("branch_id", "week", "alloc_round", "file_id")
        return cur.join(file_sheets(self.cells), "file_id")

    @cached_property
    def sat_sheets(self) -> DataFrame:
        lo, hi = self.bounds
        return (self.sheets.where((F.col("alloc_round") == "sat")
                                  & F.col("sheet_no").between(lo, hi))
                .select("branch_id", "week", "file_id", "sheet", "sheet_no"))

    @cached_property
    def pairing(self) -> DataFrame:
        """One row per selected Saturday sheet with its Wednesday pair, if any."""
        return (self.selected.groupBy("branch_id", "week", "sheet")
                .agg(*[F.max(F.when(F.col("alloc_round") == r, F.col(c))).alias(f"{r}_{c}")
                       for r in ROUNDS for c in ("file_id", "sheet_no")])
                .select("branch_id", "week", "sheet", "sat_file_id", "sat_sheet_no",
                        "wed_file_id", "wed_sheet_no"))

    @cached_property
    def selected(self) -> DataFrame:
        """Selected sheets of both rounds, one row per (file_id, sheet).

        Columns: branch_id, week, alloc_round, file_id, sheet, sheet_no and
        sat_sheet_no, the position of the sheet in the Saturday file.  A
        Wednesday sheet is selected when the Saturday file has a selected
        sheet of exactly the same name; one window over the sheet name does
        the pairing without a self-join.
        """
        lo, hi = self.bounds
        is_sat = (F.col("alloc_round") == "sat") & F.col("sheet_no").between(lo, hi)
        sat_no = F.max(F.when(is_sat, F.col("sheet_no"))).over(
            Window.partitionBy("branch_id", "week", "sheet"))
        return (self.sheets.withColumn("sat_sheet_no", sat_no)
                .where(F.col("sat_sheet_no").isNotNull()
                       & ((F.col("alloc_round") == "wed") | is_sat))
                .select("branch_id", "week", "alloc_round", "file_id", "sheet",
                        "sheet_no", "sat_sheet_no"))

    @cached_property
    def headers(self) -> DataFrame:
        """De-duplicated header names of the selected sheets."""
        ids = self.selected.select("file_id", "sheet", "branch_id", "week", "alloc_round",
                                   "sat_sheet_no")
        return header_dedupe(self.cells.where(F.col("row_no") == HEADER_ROW).join(
            ids, ["file_id", "sheet"]), keep=["branch_id", "week", "alloc_round", "sat_sheet_no"])

    @cached_property
    def leader_columns(self) -> DataFrame:
        """Columns owned by listed leaders, with CA or TX block.

        A leader owns every column whose name starts with the leader's name.
        The prefix test is an equi-join of every prefix of a header name with
        the leader names, so no header is compared with every leader.  Owned
        columns before the leader's first ``.1`` column are CA, that one and
        later ones TX.
        """
        heads = self.headers.where(F.col("name").isNotNull())
        prefixes = heads.select(
            "file_id", "sheet", "col_no", "branch_id", "week", "alloc_round", "name",
            F.explode(F.sequence(F.lit(0), F.length("name"))).alias("k")
        ).withColumn("leader", F.expr("substring(name, 1, k)"))
        owned = prefixes.join(listed_leaders(self.leaders), ["branch_id", "leader"]).drop("k")
        cut = F.min(F.when(F.col("name").endswith(".1"), F.col("col_no"))).over(
            Window.partitionBy("file_id", "sheet", "leader"))
        return (owned.withColumn("cut", cut)
                .withColumn("location", F.when(F.col("cut").isNotNull()
                                               & (F.col("col_no") >= F.col("cut")), F.lit("tx"))
                            .otherwise(F.lit("ca")))
                .select("file_id", "sheet", "col_no", "leader", "branch_id", "week",
                        "alloc_round", "name", "location"))

    @cached_property
    def key_columns(self) -> DataFrame:
        """Column number of the first ``sku`` and ``flavor`` column per sheet."""
        ids = ["file_id", "sheet", "branch_id", "week", "alloc_round", "sat_sheet_no"]
        return (self.headers.where(F.col("name").isin("sku", "flavor"))
                .groupBy(*ids, "name").agg(F.min("col_no").alias("col_no"))
                .withColumnRenamed("name", "role"))

    @cached_property
    def data_cells(self) -> DataFrame:
        return self.cells.where(F.col("row_no") >= FIRST_DATA_ROW)

    @cached_property
    def rows(self) -> DataFrame:
        """Data rows of the selected sheets with SKU and flavor text.

        Rows with a cell in the SKU or flavor column only; sku may be null.
        """
        ids = ["file_id", "sheet", "branch_id", "week", "alloc_round", "sat_sheet_no"]
        return (self.data_cells.join(self.key_columns, ["file_id", "sheet", "col_no"])
                .groupBy(*ids, "row_no")
                .agg(F.max(F.when(F.col("role") == "sku", F.col("value"))).alias("sku"),
                     F.max(F.when(F.col("role") == "flavor", F.col("value"))).alias("flavor"),
                     F.max(F.when(F.col("role") == "sku", F.col("col_no"))).alias("sku_col")))

    @cached_property
    def kept(self) -> DataFrame:
        """Data rows whose SKU starts with an accepted prefix."""
        return self.rows.where(starts_with_any("sku", self.prefixes))

    @cached_property
    def owned_numbers(self) -> DataFrame:
        """Numbers of kept-row cells in leader columns, one row per cell and owner."""
        owners = self.leader_columns.select("file_id", "sheet", "col_no", "leader", "location")
        rows = self.kept.select("file_id", "sheet", "row_no", "sku",
                                "branch_id", "week", "alloc_round")
        data = self.data_cells.select("file_id", "sheet", "row_no", "col_no", "value")
        return (data.join(owners, ["file_id", "sheet", "col_no"])
                .join(rows, ["file_id", "sheet", "row_no"])
                .withColumn("number", lenient_number("value")))

    @cached_property
    def leaders_by_location(self) -> DataFrame:
        return leaders_by_location(self.leaders, self.locations)


def sheet_range(form_files: DataFrame, cells: DataFrame,
                bounds: tuple[int, int] = SHEET_RANGE) -> DataFrame:
    """Product sheets of each current Saturday file by tab position."""
    return FormModel(form_files, cells, None, bounds=bounds).sat_sheets


def sheet_pairing(form_files: DataFrame, cells: DataFrame,
                  bounds: tuple[int, int] = SHEET_RANGE) -> DataFrame:
    """Each selected Saturday sheet with the same-named current Wednesday sheet."""
    return FormModel(form_files, cells, None, bounds=bounds).pairing


def leader_columns(form_files: DataFrame, cells: DataFrame, leaders: DataFrame,
                   bounds: tuple[int, int] = SHEET_RANGE) -> DataFrame:
    """Columns of the selected sheets owned by listed leaders, with location."""
    return FormModel(form_files, cells, leaders, bounds=bounds).leader_columns


def sku_prefix_filter(form_files: DataFrame, cells: DataFrame,
                      prefixes: tuple[str, ...] = SKU_PREFIXES,
                      bounds: tuple[int, int] = SHEET_RANGE) -> DataFrame:
    """(file_id, sheet, row_no, sku) of every kept data row."""
    return FormModel(form_files, cells, None, prefixes, bounds).kept.select(
        "file_id", "sheet", "row_no", "sku")


def cell_numbers(cells: DataFrame) -> DataFrame:
    """Every data cell (row 3 on) read as a lenient number."""
    return (cells.where(F.col("row_no") >= FIRST_DATA_ROW)
            .select("file_id", "sheet", "row_no", "col_no",
                    lenient_number("value").alias("number")))


def leaders_by_location(leaders: DataFrame, locations: tuple[str, ...] = LOCATIONS) -> DataFrame:
    """Listed leaders, each once per location."""
    return listed_leaders(leaders).withColumn(
        "location", F.explode(F.array(*[F.lit(loc) for loc in locations])))


def row_sum(model: FormModel) -> DataFrame:
    """Per kept row, listed leader and location: the sum of the leader's cells."""
    sums = (model.owned_numbers
            .groupBy("file_id", "sheet", "row_no", "leader", "location")
            .agg(F.sum("number").alias("qty")))
    rows = model.kept.select("file_id", "sheet", "row_no", "sku", "branch_id")
    dense = rows.join(model.leaders_by_location, "branch_id")
    return (dense.join(sums, ["file_id", "sheet", "row_no", "leader", "location"], "left")
            .select("file_id", "sheet", "row_no", "leader", "location", "sku",
                    F.coalesce("qty", F.lit(0)).cast("decimal(18,4)").alias("qty")))


def sku_window_total(model: FormModel) -> DataFrame:
    """Each row_sum row with the total of all rows of the same SKU."""
    w = Window.partitionBy("file_id", "sheet", "sku", "leader", "location")
    return (row_sum(model)
            .withColumnRenamed("qty", "row_qty")
            .withColumn("sku_qty", F.sum("row_qty").over(w).cast("decimal(18,4)")))


def template_complete(model: FormModel) -> DataFrame:
    """Listed leaders owning no column of a location on a selected sheet."""
    sel = model.selected.select("branch_id", "week", "alloc_round", "file_id", "sheet")
    expected = sel.join(model.leaders_by_location, "branch_id")
    owned = (model.leader_columns
             .select("file_id", "sheet", "leader", "location").distinct())
    return (expected.join(owned, ["file_id", "sheet", "leader", "location"], "left_anti")
            .select("branch_id", "week", "alloc_round", "sheet", "leader", "location"))


# ---------------------------------------------------------------- alignment

def _paired_names(form_files: DataFrame, cells: DataFrame,
                  bounds: tuple[int, int] = SHEET_RANGE) -> DataFrame:
    """Non-null header names of both rounds of sheets paired in both rounds.

    A name stands once per sheet, at its first column: a typed ``ann.1`` may equal a numbered one.
    """
    pairs = (FormModel(form_files, cells, None, bounds=bounds).pairing
             .where(F.col("wed_file_id").isNotNull()))
    sat = pairs.select("branch_id", "week", "sheet", F.col("sat_file_id").alias("file_id"),
                       F.lit("sat").alias("alloc_round"))
    wed = pairs.select("branch_id", "week", "sheet", F.col("wed_file_id").alias("file_id"),
                       F.lit("wed").alias("alloc_round"))
    heads = header_dedupe(cells.where(F.col("row_no") == HEADER_ROW)).where(
        F.col("name").isNotNull())
    return (heads.join(sat.unionByName(wed), ["file_id", "sheet"])
            .groupBy("branch_id", "week", "sheet", "alloc_round", "name").agg(F.min("col_no").alias("col_no")))


def column_diff(form_files: DataFrame, cells: DataFrame,
                bounds: tuple[int, int] = SHEET_RANGE) -> DataFrame:
    """Header names one round of a paired sheet has and the other lacks."""
    names = _paired_names(form_files, cells, bounds)
    per_name = (names.groupBy("branch_id", "week", "sheet", "name")
                .agg(F.collect_set("alloc_round").alias("rounds")))
    return (per_name.where(F.size("rounds") == 1)
            .select("branch_id", "week", "sheet", "name",
                    F.when(F.col("rounds")[0] == "sat", F.lit("wed"))
                    .otherwise(F.lit("sat")).alias("missing_in")))


def schema_align(form_files: DataFrame, cells: DataFrame,
                 bounds: tuple[int, int] = SHEET_RANGE) -> DataFrame:
    """Both rounds of a paired sheet listed with the union of their names."""
    names = _paired_names(form_files, cells, bounds)
    union = names.select("branch_id", "week", "sheet", "name").distinct()
    rounds = union.withColumn("alloc_round", F.explode(F.array(*[F.lit(r) for r in ROUNDS])))
    own = names.select("branch_id", "week", "sheet", "alloc_round", "name",
                       F.lit(False).alias("own"))
    return (rounds.join(own, ["branch_id", "week", "sheet", "alloc_round", "name"], "left")
            .select("branch_id", "week", "sheet", "alloc_round", "name",
                    F.col("own").isNull().alias("added")))


def column_order(form_files: DataFrame, cells: DataFrame,
                 bounds: tuple[int, int] = SHEET_RANGE) -> DataFrame:
    """Position of every aligned column: added names follow their anchor.

    For each added name, the anchor is the nearest earlier name (in the other
    round's order) that the round owns; the result order sorts by (anchor
    position in the own round, own-before-added, other-round position).
    """
    names = _paired_names(form_files, cells, bounds).select(
        "branch_id", "week", "sheet", "alloc_round", "name", "col_no")
    key = ["branch_id", "week", "sheet"]
    own = names.select(*key, "alloc_round", "name", F.col("col_no").alias("own_col"))
    other = names.select(*key, F.when(F.col("alloc_round") == "sat", F.lit("wed"))
                         .otherwise(F.lit("sat")).alias("alloc_round"),
                         "name", F.col("col_no").alias("other_col"))
    merged = own.join(other, [*key, "alloc_round", "name"], "full")
    # Anchor of an added name: the last own column seen before it in the
    # other round's column order.
    donor_order = Window.partitionBy(*key, "alloc_round").orderBy(
        F.col("other_col").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    anchor = F.last("own_col", ignorenulls=True).over(donor_order)
    placed = (merged.withColumn("added", F.col("own_col").isNull())
              .withColumn("anchor", F.when(F.col("added"), anchor).otherwise(F.col("own_col")))
              .withColumn("anchor", F.coalesce("anchor", F.lit(0))))
    pos = F.row_number().over(Window.partitionBy(*key, "alloc_round").orderBy(
        "anchor", F.col("added").cast("int"), F.col("other_col").asc_nulls_last()))
    return placed.select(*key, "alloc_round", "name", pos.alias("pos"), "added")
