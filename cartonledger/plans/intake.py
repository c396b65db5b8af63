"""The leader report straight from each branch-week's raw workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartonledger import schemas
from cartonledger.plans import balance as B
from cartonledger.plans.report import RejectedUploads
from cartonledger.sinks import tables as sink
from cartonledger.sources import xlsx
from cartonledger.sources.flat import NEEDED, flat_rows
from cartonledger.sources.tables import Inputs

FORM_KINDS = ("sat", "wed")


def report_from_workbooks(workbooks: DataFrame, leaders: DataFrame, rejects_path: str,
                          allow_rejects: bool = False) -> DataFrame:
    """Every listed leader's report from forms, additions, sales reports and rosters.

    Of each branch, week and kind the newest usable workbook counts, so an unusable re-send
    changes nothing.  Rejected workbooks are written to ``rejects_path`` with the reason;
    unless ``allow_rejects``, they make the run fail.
    """
    known = workbooks.where(F.col("kind").isin(*FORM_KINDS, *NEEDED))
    decoded = sink.stage(xlsx.decode_uploads(known), "intake-cells")
    rows, flat_rejects = flat_rows(known, decoded)
    unreadable = decoded.where("reason is not null").select("file_id", "file_name", "reason")
    sink.write_replace(unreadable.unionByName(flat_rejects).distinct(), rejects_path)
    rejects = workbooks.sparkSession.read.parquet(rejects_path)
    if not allow_rejects and (names := [r.file_name for r in rejects.limit(5).collect()]):
        raise RejectedUploads(f"unusable workbooks, for example {names}; "
                              "pass allow_rejects=True to report them and go on")
    newest = Window.partitionBy("branch_id", "week", "kind").orderBy(
        *(F.col(c).desc() for c in ("version", "uploaded_at", "file_id")))
    current = (known.drop("content").distinct().join(rejects, "file_id", "left_anti")
               .withColumn("place", F.row_number().over(newest)).where("place = 1").drop("place"))
    # A roster holds for its own week only, so every branch-week is a branch of its own here.
    branch_week = F.struct("branch_id", "week").alias("branch_id")
    rows = rows.join(current.select("file_id"), "file_id", "left_semi")

    def of_kind(kind: str, *columns) -> DataFrame:
        return rows.where(F.col("kind") == kind).select(branch_week, "week", *columns)

    forms = current.where(F.col("kind").isin(*FORM_KINDS))
    inputs = Inputs(
        form_files=forms.select("file_id", branch_week, "week", F.col("kind").alias("alloc_round"), "version",
                                "file_name", F.col("uploaded_at").alias("received_at")),
        form_cells=decoded.where("reason is null").select(*schemas.CELL_COLUMNS)
        .join(forms.select("file_id"), "file_id", "left_semi"),
        additional=of_kind("additional", "row_no", "sku", "manager", F.col("ca_allo").cast("string"),
                           F.col("tx_allo").cast("string")),
        sales=of_kind("sales", "sku", "item_name", "sales_person", "warehouse", "usage_unit",
                      F.col("quantity").cast("double")),
        roster=of_kind("roster", "row_no", "sales", "team").drop("week"),
        leaders=leaders.join(current.select("branch_id", "week").distinct(), "branch_id")
        .select(branch_week, "leader", "list_pos"))
    return B.leader_report_from(inputs).withColumn("branch_id", F.col("branch_id.branch_id"))
