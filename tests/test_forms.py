"""Header numbering, leader columns, alignment and validation on made-up forms."""

from __future__ import annotations

import datetime as dt

from cartonledger.operators import forms as FM
from tests.builders import BRANCH, WEEK, form_cells, golden_inputs, make_inputs


def test_header_dedupe_numbers_repeats(spark):
    cells = spark.createDataFrame(
        [(1, "s", 0, 2, 1, "a"), (1, "s", 0, 2, 2, "A"), (1, "s", 0, 2, 3, "a"),
         (1, "s", 0, 2, 4, None), (1, "s", 0, 2, 5, " a")],
        "file_id long, sheet string, sheet_no int, row_no int, col_no int, value string")
    got = [(r.col_no, r.name) for r in FM.header_dedupe(cells).orderBy("col_no").collect()]
    assert got == [(1, "a"), (2, "a.1"), (3, "a.2"), (4, None), (5, " a")]


def test_leader_columns_prefix_and_blocks(spark):
    inputs = golden_inputs(spark)
    model = FM.FormModel(inputs.form_files, inputs.form_cells, inputs.leaders)
    got = sorted((r.file_id, r.col_no, r.leader, r.location)
                 for r in model.leader_columns.collect())
    assert got == [(11, 4, "ann", "ca"), (11, 5, "ann", "ca"), (11, 6, "bob", "ca"),
                   (11, 9, "ann", "tx"), (11, 10, "bob", "tx"),
                   (12, 4, "ann", "ca"), (12, 5, "bob", "ca"),
                   (12, 8, "ann", "tx"), (12, 9, "bob", "tx")]


def _two_round_inputs(spark, sat_header, wed_header, leaders=()):
    files = [(1, BRANCH, WEEK, "sat", 1, "s", dt.datetime(2027, 1, 2)),
             (2, BRANCH, WEEK, "wed", 1, "w", dt.datetime(2027, 1, 6))]
    cells = (form_cells(1, [("P", 4, [sat_header]), ("OnlySat", 5, [sat_header])])
             + form_cells(2, [("P", 6, [wed_header]), ("OnlyWed", 7, [wed_header])]))
    return make_inputs(spark, files, cells, leaders=leaders)


def test_column_order_places_added_after_anchor(spark):
    inputs = _two_round_inputs(spark, ["sku", "a", "b", "c"], ["sku", "c", "d"])
    order = FM.column_order(inputs.form_files, inputs.form_cells)
    wed = [(r.name, r.added) for r in
           order.where("alloc_round = 'wed' and sheet = 'P'").orderBy("pos").collect()]
    assert wed == [("sku", False), ("a", True), ("b", True), ("c", False), ("d", False)]
    sat = [r.name for r in order.where("alloc_round = 'sat'").orderBy("pos").collect()]
    assert sat == ["sku", "a", "b", "c", "d"]
    diff = {(r.name, r.missing_in) for r in
            FM.column_diff(inputs.form_files, inputs.form_cells).collect()}
    assert diff == {("a", "wed"), ("b", "wed"), ("d", "sat")}


def test_sheet_diff_and_pairing_any_position(spark):
    inputs = _two_round_inputs(spark, ["sku"], ["sku"])
    diff = {(r.sheet, r.only_in) for r in
            FM.sheet_diff(inputs.form_files, inputs.form_cells).collect()}
    assert diff == {("OnlySat", "sat"), ("OnlyWed", "wed")}
    pairs = {(r.sheet, r.wed_sheet_no) for r in
             FM.sheet_pairing(inputs.form_files, inputs.form_cells).collect()}
    assert pairs == {("P", 6), ("OnlySat", None)}


def test_template_complete_lists_missing_blocks(spark):
    inputs = golden_inputs(spark)
    extra_leader = inputs.leaders.unionByName(
        spark.createDataFrame([(BRANCH, "cy", 3)], inputs.leaders.schema))
    model = FM.FormModel(inputs.form_files, inputs.form_cells, extra_leader)
    got = {(r.alloc_round, r.leader, r.location) for r in FM.template_complete(model).collect()}
    assert got == {("sat", "cy", "ca"), ("sat", "cy", "tx"), ("wed", "cy", "ca"),
                   ("wed", "cy", "tx")}


def test_a_typed_number_may_repeat_a_numbered_name(spark):
    inputs = _two_round_inputs(spark, ["sku", "ann", "ann.1", "ann"], ["sku", "ann"])
    sheet = "sheet = 'P'"
    aligned = FM.schema_align(inputs.form_files, inputs.form_cells).where(sheet)
    assert sorted((r.alloc_round, r.name, r.added) for r in aligned.collect()) == [
        ("sat", "ann", False), ("sat", "ann.1", False), ("sat", "sku", False),
        ("wed", "ann", False), ("wed", "ann.1", True), ("wed", "sku", False)]
    order = FM.column_order(inputs.form_files, inputs.form_cells).where(sheet).orderBy("alloc_round", "pos")
    assert [(r.alloc_round, r.name, r.pos) for r in order.collect()] == [
        ("sat", "sku", 1), ("sat", "ann", 2), ("sat", "ann.1", 3),
        ("wed", "sku", 1), ("wed", "ann", 2), ("wed", "ann.1", 3)]
