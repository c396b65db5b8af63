"""Renamed tabs, misspelt headers and slipped digits in hand-typed forms; periods of reach; the proposal."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from fractions import Fraction

import duckdb
import pytest

from cartonledger import run
from cartonledger.operators import forms as FM
from cartonledger.plans import repairs
from cartonledger.plans.proposal import allocation_proposal, share_whole_cartons
from cartonledger.operators.sales import cartons_sold
from cartonledger.sources.tables import read_district
from tests.builders import BRANCH, WEEK, form_cells, golden_inputs, make_inputs

HEADER = ["SKU", "Flavor", "Type", "Ann"]


def two_forms(spark, sat: dict[str, list[str]], wed: dict[str, list[str]], leaders=()):
    """Both rounds of one week with the given SKUs per tab."""
    files = [(1, BRANCH, WEEK, "sat", 1, "s", dt.datetime(2027, 1, 2)),
             (2, BRANCH, WEEK, "wed", 1, "w", dt.datetime(2027, 1, 6))]
    cells = [cell for file_id, tabs in ((1, sat), (2, wed)) for cell in form_cells(file_id, [
        (name, 4 + i, [HEADER, *([sku, "x", "A", 1] for sku in skus)]) for i, (name, skus) in enumerate(tabs.items())])]
    return make_inputs(spark, files, cells, leaders=leaders)


def test_renamed_tabs_go_to_the_most_similar_sheet(spark):
    skus = [f"B{i}" for i in range(10)]
    inputs = two_forms(spark, {"Bars": skus, "Cups": skus[:6], "Same": skus, "Gone": ["C1", "C2"]},
                       {"old bars": skus[:5], "bars ": skus[:9], "Same": skus, "New": ["C1", "C3", "C4", "X1"]})
    found = repairs.tab_rename_match(inputs.form_files, inputs.form_cells).collect()
    # 'bars ' has 9 of 10 SKUs of Bars; 'old bars' then is left with Cups, 5 of 6.
    assert {(r.sat_sheet, r.wed_sheet, r.n_common, r.similarity) for r in found} == {
        ("Bars", "bars ", 9, 0.9), ("Cups", "old bars", 5, 5 / 6)}


def plain_matches(rows: list, least: float) -> set:
    """Greedy one-to-one matching over all pairs of tabs."""
    skus = defaultdict(set)
    for r in rows:
        skus[r.branch_id, r.week, r.alloc_round, r.sheet].add(r.sku)
    pairs = [(-len(a & b) / len(a | b), s[3], w[3], s[:2]) for s, a in skus.items() if s[2] == "sat"
             for w, b in skus.items() if w[2] == "wed" and w[:2] == s[:2]]
    taken, matches = set(), set()
    for rank, sat, wed, week in sorted(p for p in pairs if -p[0] >= least):
        if not {(*week, "sat", sat), (*week, "wed", wed)} & taken:
            taken |= {(*week, "sat", sat), (*week, "wed", wed)}
            matches.add((*week, sat, wed, -rank))
    return matches


@pytest.mark.parametrize("least", [0.5, 0.05])
def test_tab_matches_equal_a_comparison_of_all_pairs(spark, data_dir, least):
    district = read_district(spark, f"{data_dir}/sf0.001")
    model = FM.FormModel(district.form_files, district.form_cells, None)
    pairing, sheets = model.pairing.collect(), model.sheets.collect()
    sat_names = {(r.branch_id, r.week, r.sheet) for r in sheets if r.alloc_round == "sat"}
    wanted = {(r.sat_file_id, r.sheet) for r in pairing if r.wed_file_id is None}
    wanted |= {(r.file_id, r.sheet) for r in sheets
               if r.alloc_round == "wed" and (r.branch_id, r.week, r.sheet) not in sat_names}
    chosen = spark.createDataFrame([(r.branch_id, r.week, r.alloc_round, r.file_id, r.sheet) for r in sheets
                                    if (r.file_id, r.sheet) in wanted],
                                   "branch_id long, week date, alloc_round string, file_id long, sheet string")
    rows = repairs.sheet_sku_sets(district.form_cells, chosen).collect()
    got = repairs.tab_rename_match(district.form_files, district.form_cells, least).collect()
    assert got and {(r.branch_id, r.week, r.sat_sheet, r.wed_sheet, r.similarity) for r in got} == plain_matches(
        rows, least)


def test_misspelt_headers_are_one_slip_from_one_leader(spark):
    leaders = [(BRANCH, name, i) for i, name in enumerate(["mira", "toni", "tomi", "li", "Åsa"])]
    heads = ["SKU", "Mria VIP", "mra", "Miraa", "mirra-2", "nira", "Tovi", "tonni", "l", "m", "imar", "åsb", None, "2mria", "type"]
    inputs = make_inputs(spark, [(1, BRANCH, WEEK, "sat", 1, "s", dt.datetime(2027, 1, 2))] * 2,
                         form_cells(1, [("P", 4, [heads])]), leaders=leaders)
    found = repairs.leader_header_repair(inputs.form_files, inputs.form_cells, inputs.leaders).collect()
    # 'tovi' is one slip from two leaders, 'miraa' starts with one, 'imar' is two slips away.
    assert {r.header: r.repaired for r in found} == {
        "mria vip": "mira vip", "mra": "mira", "mirra-2": "mira-2", "nira": "mira", "tonni": "toni", "l": "li",
        "åsb": "Åsa"}


def test_slipped_digits_are_found_and_busy_weeks_left_alone(spark):
    files, cells = [], []
    for n in range(8):
        week = WEEK + dt.timedelta(7 * n)
        files.append((n, BRANCH, week, "sat", 1, "s", dt.datetime(2027, 1, 2)))
        amounts = [20, 30, 40] if n != 5 else [100, 150, 200]  # five times as much in a busy week
        if n == 2:
            amounts[1] = 300
        if n == 6:
            amounts[2] = 4
        cells += form_cells(n, [("P", 4, [["SKU", "Ann", "Ann VIP", "Bob"], ["B1", *amounts]])])
    inputs = make_inputs(spark, files, cells, leaders=[(BRANCH, "ann", 1), (BRANCH, "bob", 2)])
    found = repairs.quantity_slips(FM.FormModel(inputs.form_files, inputs.form_cells, inputs.leaders)).collect()
    assert {(r.file_id, r.name, int(r.amount), r.slip) for r in found} == {(2, "ann vip", 300, "high"),
                                                                           (6, "bob", 4, "low")}


def plain_shares(needs: list[Fraction], stock) -> list[int]:
    """Largest remainders with exact fractions."""
    total, cartons = sum(needs), max(0, min(math.floor(stock or 0), math.ceil(sum(needs))))
    shares = [need * cartons / total if total else Fraction(0) for need in needs]
    given = [math.floor(share) for share in shares]
    for i in sorted(range(len(needs)), key=lambda i: (given[i] - shares[i], i))[:cartons - sum(given)]:
        given[i] += 1
    return given


def test_whole_cartons_equal_largest_remainders(spark):
    draw, rows, expected = random.Random(6), [], {}
    for group in range(300):
        needs = [Fraction(draw.choice([0, 0, 5000, 10000, draw.randrange(900_000)]), 10000)
                 for _ in range(draw.randrange(1, 9))]
        stock = draw.choice([None, -3, 0, 7.9, 50, 10**9])
        for i, qty in enumerate(plain_shares(needs, Fraction(str(stock)) if stock else stock)):
            rows.append((group, i, f"{float(needs[i]):.4f}", None if stock is None else str(stock)))
            expected[group, i] = qty
    needs = spark.createDataFrame(rows, "g int, i int, need string, stock string").selectExpr(
        "g", "i", "cast(need as decimal(18,4)) need", "cast(stock as decimal(18,4)) stock")
    assert {(r.g, r.i): r.qty for r in share_whole_cartons(needs, ["g"], ["i"]).collect()} == expected


def test_the_proposal_covers_needs_within_the_stock(spark):
    inputs = golden_inputs(spark)
    forecast = spark.createDataFrame(
        [(BRANCH, "B001", "ann", "ca", 40.0), (BRANCH, "B001", "bob", "tx", 100.0), (BRANCH, "C002", "ann", "tx", 5.5),
         (BRANCH, "C005", "ann", "tx", 9.0)], "branch_id long, sku string, leader string, location string, forecast double")
    sold = cartons_sold(inputs.sales, inputs.roster, inputs.leaders)
    rows = allocation_proposal(inputs, sold, forecast).collect()
    assert len(rows) == 16 and {r.week for r in rows} == {WEEK + dt.timedelta(7)}
    # B001: 26 and 100 needed with 99 in stock; C002: 2.5 needed; C005 is on no Saturday sheet, so without stock.
    assert {(r.sku, r.leader, r.location): r.qty for r in rows if r.qty} == {
        ("B001", "ann", "ca"): 20, ("B001", "bob", "tx"): 79, ("C002", "ann", "tx"): 3}
