"""The balance on a hand-worked example, and its properties on real tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartonledger import session
from cartonledger.plans import balance as B
from cartonledger.sources.tables import read_inputs
from tests.builders import GOLDEN_BALANCE, golden_inputs


def test_golden_balance(spark):
    inputs = golden_inputs(spark)
    got = {(r.leader, r.sku, r.location): r for r in B.allocation_balance(inputs).collect()}
    assert len(got) == 16
    for leader, sku, flavor, ca, tx in GOLDEN_BALANCE:
        for loc, values in (("ca", ca), ("tx", tx)):
            row = got[(leader, sku, loc)]
            assert row.flavor == flavor
            assert tuple(int(getattr(row, m)) for m in ("sat", "wed", "extra", "sold", "total")) \
                == values, (leader, sku, loc)


def test_golden_report_layout(spark):
    rows = B.leader_report_from(golden_inputs(spark)).orderBy("leader", "row_no").collect()
    assert [(r.leader, r.row_no, r.sku) for r in rows] == [
        ("ann", 1, "B001"), ("ann", 2, "B003"), ("ann", 3, "C002"), ("ann", 4, "C005"),
        ("bob", 1, "B001"), ("bob", 2, "B003"), ("bob", 3, "C002"), ("bob", 4, "C005")]
    assert all(r.sheet_no == 4 for r in rows)
    first = rows[0]
    assert (first.ca_total, first.tx_total) == (14, 8)


def test_balance_key_unique_and_law(spark, data_dir):
    bal = B.allocation_balance(read_inputs(spark, f"{data_dir}/sf0.001"))
    key = ["branch_id", "week", "sheet", "sku", "leader", "location"]
    assert bal.groupBy(*key).count().where("count > 1").count() == 0
    bad = bal.where(F.col("total") != F.col("sat") + F.col("wed") + F.col("extra") - F.col("sold"))
    assert bad.count() == 0


def test_balance_ignores_partitioning(spark, data_dir):
    inputs = read_inputs(spark, f"{data_dir}/sf0.001")
    base = sorted(B.allocation_balance(inputs).collect())
    spread = inputs.with_cells(inputs.form_cells.repartition(7)).with_sales(
        inputs.sales.repartition(5, "sku"))
    assert sorted(B.allocation_balance(spread).collect()) == base


def test_absent_wednesday_counts_zero(spark):
    inputs = golden_inputs(spark)
    sat_only = inputs.with_form_files(inputs.form_files.where("alloc_round = 'sat'"))
    rows = B.allocation_balance(sat_only).collect()
    assert {r.sku for r in rows} == {"B001", "B003", "C002"}
    assert all(r.wed == 0 for r in rows)


def test_balance_rows_are_dealt_out_before_they_are_sorted(spark):
    plan = B.allocation_balance(golden_inputs(spark))._jdf.queryExecution().sparkPlan().toString().splitlines()
    union = next(i for i, line in enumerate(plan) if "Union" in line)
    assert "Exchange hashpartitioning" in plan[union - 1]


def test_shuffles_grow_with_the_input(spark, tmp_path, monkeypatch):
    with open(tmp_path / "large", "wb") as file:  # takes no room on disk
        file.truncate(2 * 2**30)
    kept = {key: spark.conf.get(key, None) for key in (session.INITIAL_PARTITIONS_KEY, session.MERGED_SIZE_KEY)}
    monkeypatch.setattr(spark, "_cartonledger_sized", True, raising=False)
    try:
        spark.conf.unset(session.MERGED_SIZE_KEY)
        assert session.size_shuffles(spark, [str(tmp_path / "large")]) == 128
        assert int(spark.conf.get(session.MERGED_SIZE_KEY)) == 16 * 2**20
        spark.conf.set(session.MERGED_SIZE_KEY, "5m")
        session.size_shuffles(spark, [str(tmp_path / "large")])
        assert spark.conf.get(session.MERGED_SIZE_KEY) == "5m"
    finally:
        for key, value in kept.items():
            spark.conf.set(key, value) if value else spark.conf.unset(key)


def test_leader_report_is_shuffled_once_after_the_balance_is_put_together(spark):
    plan = B.leader_report_from(golden_inputs(spark))._jdf.queryExecution().executedPlan().toString().splitlines()
    union = next(i for i, line in enumerate(plan) if "Union" in line)
    assert sum("Exchange" in line for line in plan[:union]) == 1
