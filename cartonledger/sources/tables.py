"""Read the weekly input tables with their fixed schemas."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from cartonledger import schemas
from cartonledger.session import size_shuffles


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table, stored as ``<folder>/<name>.parquet``."""
    return spark.read.schema(schemas.INPUTS[name]).parquet(f"{folder}/{name}.parquet")


@dataclass
class Inputs:
    """The weekly inputs of all branches as lazy DataFrames.

    ``cells`` may be replaced (``with_cells``) by a table that also holds the
    cells of freshly decoded uploads.
    """

    form_files: DataFrame
    form_cells: DataFrame
    additional: DataFrame
    sales: DataFrame
    roster: DataFrame
    leaders: DataFrame
    uploads: DataFrame | None = None
    extra: dict = field(default_factory=dict)

    def with_cells(self, cells: DataFrame) -> "Inputs":
        return Inputs(self.form_files, cells, self.additional, self.sales,
                      self.roster, self.leaders, self.uploads, dict(self.extra))

    def with_form_files(self, form_files: DataFrame) -> "Inputs":
        return Inputs(form_files, self.form_cells, self.additional, self.sales,
                      self.roster, self.leaders, self.uploads, dict(self.extra))

    def with_sales(self, sales: DataFrame) -> "Inputs":
        return Inputs(self.form_files, self.form_cells, self.additional, sales,
                      self.roster, self.leaders, self.uploads, dict(self.extra))


def read_inputs(spark: SparkSession, folder: str) -> Inputs:
    """All input tables of one folder.

    The session's initial shuffle partition count is sized from the tables'
    stored size (see ``session.size_shuffles``).
    """
    size_shuffles(spark, [f"{folder}/{name}.parquet" for name in schemas.INPUTS])
    return Inputs(
        form_files=read_table(spark, folder, "form_files"),
        form_cells=read_table(spark, folder, "form_cells"),
        additional=read_table(spark, folder, "additional_allocations"),
        sales=read_table(spark, folder, "sales_orders"),
        roster=read_table(spark, folder, "sales_roster"),
        leaders=read_table(spark, folder, "leaders"),
        uploads=read_table(spark, folder, "form_uploads"),
    )


def read_district(spark: SparkSession, folder: str) -> Inputs:
    """The inputs of a district whose offices type their forms by hand.

    Its additions and roster are one table, ``district_lists``; rows of other kinds are ignored.
    """
    size_shuffles(spark, [f"{folder}/{name}.parquet" for name in schemas.INPUTS])
    lists = read_table(spark, folder, "district_lists")
    kinds = {kind: lists.where(lists.kind == kind).select(*(lists[f.name].cast(f.dataType) for f in schema.fields))
             for kind, schema in (("additional", schemas.ADDITIONAL_ALLOCATIONS), ("roster", schemas.SALES_ROSTER))}
    return Inputs(form_files=read_table(spark, folder, "district_files"),
                  form_cells=read_table(spark, folder, "district_cells"), additional=kinds["additional"],
                  sales=read_table(spark, folder, "district_sales"), roster=kinds["roster"],
                  leaders=read_table(spark, folder, "district_leaders"))


def inputs_of_weeks(inputs: Inputs, weeks: DataFrame) -> Inputs:
    """The inputs restricted to the given (branch_id, week) pairs.

    Forms, additions and sales are kept for those pairs only, cells for the
    kept forms, roster and leaders for their branches; a balance computed on
    the result equals the full balance on those pairs.
    """
    bw = weeks.select("branch_id", "week")
    branches = bw.select("branch_id").distinct()
    files = inputs.form_files.join(bw, ["branch_id", "week"], "left_semi")
    return Inputs(
        form_files=files,
        form_cells=inputs.form_cells.join(files.select("file_id").distinct(), "file_id",
                                          "left_semi"),
        additional=inputs.additional.join(bw, ["branch_id", "week"], "left_semi"),
        sales=inputs.sales.join(bw, ["branch_id", "week"], "left_semi"),
        roster=inputs.roster.join(branches, "branch_id", "left_semi"),
        leaders=inputs.leaders.join(branches, "branch_id", "left_semi"),
        uploads=inputs.uploads, extra=dict(inputs.extra))
