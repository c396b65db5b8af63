"""The entries behind a balance, the balance after repairs, and next week's blank form."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartonledger.plans import balance as B
from cartonledger.plans import next_form, repaired
from cartonledger.plans.ledger import balance_ledger
from cartonledger.sources.tables import Inputs
from tests.builders import BRANCH, WEEK, form_cells, golden_inputs, make_inputs, sale


def test_entries_add_up_to_every_balance(spark):
    inputs = golden_inputs(spark)
    inputs.sales = inputs.sales.union(inputs.sales.where("order_no = 'SO1'"))  # exported twice
    ledger = balance_ledger(inputs).cache()
    totals = {tuple(r[:6]): r.total for r in B.allocation_balance(inputs).select(*B.KEY, "total").collect()}
    sums = {tuple(r[:6]): r.amount for r in ledger.groupBy(*B.KEY).agg(F.sum("amount").alias("amount")).collect()}
    assert {key: sums.get(key, Decimal(0)) for key in totals} == totals and sums.keys() <= totals.keys()
    mint = ledger.where("sku = 'B001' and leader = 'ann' and location = 'ca'").collect()
    assert sorted((r.source, r.file_id, r.row_no, r.col_no, r.order_no, r.copies, int(r.amount)) for r in mint
                  if r.source != "sold") == [("extra", None, 2, None, None, 1, 1), ("extra", None, 3, None, None, 1, 2),
                                             ("sat", 11, 3, 4, None, 1, 10), ("sat", 11, 3, 5, None, 1, 2),
                                             ("wed", 12, 3, 4, None, 1, 4)]
    assert {(r.order_no, r.copies, int(r.amount)) for r in mint if r.source == "sold"} == {
        ("SO1", 2, -6), ("SO2", 1, 0), ("SO3", 1, -2)}


def hand_typed(spark) -> Inputs:
    """One week with a renamed tab, a misspelt header, a padded manager and odd units; all made up."""
    files = [(1, BRANCH, WEEK, "sat", 1, "s", dt.datetime(2027, 1, 2)),
             (2, BRANCH, WEEK, "wed", 1, "w", dt.datetime(2027, 1, 6))]
    sat = ["SKU", "Flavor", "Mira", "Bram", "Stock", "Mira", "Bram"]
    cells = (form_cells(1, [("Bars", 4, [sat, ["B1", "Mint", 5, 1, 9, 2, 1], ["B2", None, 1, 1, 9, 1, 1]])])
             + form_cells(2, [("bars ", 4, [["SKU", "Flavor", "Mria", "Bram"], ["B1", "Mint", 7, 3], ["B2", None, 1, 1]])]))
    sales = [sale(1, "B1", "10 bars", "KIM LEE", "CA", "carton", 2), sale(2, "B1", "no size", "Kim", "CA", "box", 40),
             sale(2, "B1", "no size", "Kim", "CA", "box", 40), sale(3, "B1", "10 bars", "Kim", " Texas 2", " CTN", 4),
             sale(4, "B1", "10 bars", "Kim", "CA", "carton", 1), sale(5, "B1", "20 bars", "nobody", "NJ", "carton", 1),
             sale(6, "B2", "no size", "Kim", "CA", "box", 40)]
    return make_inputs(spark, files, cells, [(BRANCH, WEEK, 2, "B1", "Mira ", "10", None)], sales,
                       [(BRANCH, 2, "Kim", " Mira"), (BRANCH, 3, "Kim", "Mira "), (BRANCH, 4, "kim", "Bram")],
                       [(BRANCH, "mira", 2), (BRANCH, "bram", 1)])


def test_lines_are_recovered_when_read_leniently(spark):
    inputs = hand_typed(spark)
    found = repaired.uncounted_sales_repair(inputs.sales, inputs.roster, inputs.leaders).collect()
    # SO2 takes 10 bars, the usual size of B1; no line of B2 has one; SO5 has no place.
    assert {(r.order_no, r.leader, r.location, int(r.cartons), r.copies) for r in found} == {
        ("SO1", "mira", "ca", 2, 1), ("SO2", "mira", "ca", 2, 2), ("SO3", "mira", "tx", 4, 1), ("SO4", "mira", "ca", 1, 1)}


def test_repairs_change_the_balance_but_not_the_inputs(spark, scratch):
    inputs = hand_typed(spark)
    repaired.write_repairs(inputs, scratch)
    rows = {(r.sku, r.leader, r.location): r for r in repaired.repaired_balance(inputs, scratch).collect()}
    mint = rows["B1", "mira", "ca"]
    assert [int(v) for v in (mint.sat, mint.wed, mint.extra, mint.sold, mint.total, mint.total_as_sent)] == [
        5, 7, 10, 7, 15, 5]
    assert len(rows) == 8 and rows["B1", "bram", "ca"].total == 4 and rows["B1", "bram", "ca"].total_as_sent == 1


def test_next_form_has_every_sku_and_leader(spark, scratch):
    inputs = hand_typed(spark)
    next_form.write_next_forms(B.form_model(inputs), scratch)
    next_form.write_next_forms(B.form_model(inputs), scratch)
    cells = next_form.read_next_forms(spark, scratch).collect()
    assert {(r.branch_id, r.week, r.sheet, r.sheet_no) for r in cells} == {
        (BRANCH, WEEK + dt.timedelta(7), "Bars", 4)}
    rows = {}
    for r in sorted(cells, key=lambda r: (r.row_no, r.col_no)):
        rows.setdefault(r.row_no, []).append(r.value)
    assert rows == {2: ["SKU", "Flavor", "Type", "bram", "mira", "Stock", "Type", "bram", "mira"],
                    3: ["B1", "Mint"], 4: ["B2"]}


@pytest.mark.parametrize("query", [balance_ledger])
def test_sales_lines_are_shuffled_once(spark, query):
    plan = query(golden_inputs(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(order_no") == 1
