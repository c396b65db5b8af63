"""Files handed to leaders: workbooks, tables under their own labels, and the sink that writes them."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cartonledger.plans import balance as B
from cartonledger.plans import handover as HO
from cartonledger.plans.summaries import report_labels
from cartonledger.sinks.files import FILE_COLUMNS, read_files, write_files
from tests.builders import golden_inputs


@pytest.fixture(scope="module")
def two_branches(spark):
    """The hand-made report, and the same leaders in a second branch with other amounts."""
    report = B.leader_report_from(golden_inputs(spark))
    other = report.withColumns({"branch_id": F.lit(2).cast("long"), "ca_total": (F.col("ca_total") + 100).cast(
        "decimal(18,4)"), "leader": F.regexp_replace("leader", "bob", "bob / 李")})
    return report.unionByName(other).cache()


def files_below(folder: str) -> set[str]:
    return {os.path.relpath(os.path.join(base, name), folder) for base, _, names in os.walk(folder)
            for name in names if not name.startswith((".", "_"))}


def test_tables_carry_their_own_leaders_labels(spark, two_branches, scratch):
    HO.write_labelled_tables(two_branches.withColumn("ca_sat", (F.col("ca_sat") * 0).cast("decimal(18,4)")), scratch)
    folder = HO.write_labelled_tables(two_branches, scratch)  # replaces the first
    labels = {(r.branch_id, r.leader, r.position): r for r in
              report_labels(two_branches.select("branch_id", "leader")).collect()}
    for branch, leader, name in ((1, "ann", "ann"), (2, "bob / 李", "bob %2F %E6%9D%8E")):
        table = spark.read.parquet(f"{folder}/branch_id={branch}/leader={name}")
        assert table.columns == ["week", "sheet", *(labels[branch, leader, i].label for i in range(1, 13))]
        assert table.count() == 4
    report = {(r.branch_id, r.leader, r.sku): r for r in two_branches.collect()}
    rows = HO.read_labelled_tables(spark, scratch).collect()
    assert len(rows) == 10 * len(report)
    for row in rows:
        spec = labels[row.branch_id, row.leader, row.position]
        source = report[row.branch_id, row.leader, row.sku]
        assert (row.label, row.amount, row.flavor) == (spec.label, source[spec.column], source.flavor)


def test_a_failed_write_leaves_no_file_and_the_earlier_ones_in_force(spark, scratch):
    good = spark.createDataFrame([("a/1.bin", b"first"), ("a/2.bin", b"second")], FILE_COLUMNS)
    write_files(good, scratch)
    with pytest.raises(Exception, match="made to fail"):
        write_files(good.union(good.limit(1).selectExpr("raise_error('made to fail')", "content")), scratch)
    assert {(r.file_path, bytes(r.content)) for r in read_files(spark, scratch).collect()} == {
        ("a/1.bin", b"first"), ("a/2.bin", b"second")}
    assert os.listdir(scratch) == ["v=1"]
    with pytest.raises(FileNotFoundError):
        read_files(spark, f"{scratch}/nothing")
