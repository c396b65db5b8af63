"""Inputs from workbooks, balances by form version and transfers, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from cartonledger import schemas
from cartonledger.plans.intake import report_from_workbooks
from cartonledger.plans.transfers import transfer_plan
from cartonledger.sources.flat import read_flat_tables, write_flat_tables
from tests.builders import BRANCH, WEEK, form_cells

SENT = dt.datetime(2027, 1, 8, 9, 0)


def test_transfers_follow_the_leaders_list(spark):
    rng = random.Random(3)
    leaders = [(BRANCH, f"leader {i}", i // 2) for i in range(7)]
    balance = [(BRANCH, WEEK, "Bars", sku, name, "ca", Decimal(rng.randint(-6, 6)) / 2)
               for sku in "abcdefghij" for _, name, _ in leaders]
    expected, groups = [], defaultdict(list)
    for row in balance:
        groups[row[3]].append([row[4], row[6]])
    for sku, sides in groups.items():
        for taker in sides:
            for giver in sides:
                moved = min(-taker[1], giver[1])
                if moved > 0:
                    expected.append((sku, giver[0], taker[0], moved))
                    taker[1] += moved
                    giver[1] -= moved
    plan = transfer_plan(
        spark.createDataFrame(balance, "branch_id long, week date, sheet string, sku string, leader string, "
                                       "location string, total decimal(18,4)"),
        spark.createDataFrame(leaders, schemas.LEADERS))
    assert expected and sorted((r.sku, r.from_leader, r.to_leader, r.cartons) for r in plan.collect()) == sorted(expected)
