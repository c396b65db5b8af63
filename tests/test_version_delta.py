"""How a re-sent form moves the balance, against balances of each version.

All forms, names and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal

from cartonledger import schemas
from cartonledger.plans import balance as B
from cartonledger.sources.tables import inputs_of_weeks
from tests.builders import BRANCH, SAT_FORM, WEEK, form_cells, golden_inputs

KEY = ["branch_id", "week", "sheet", "sku", "leader", "location"]


def _resent(spark):
    """The golden inputs plus a second Saturday version: one cell changed, one SKU added."""
    inputs = golden_inputs(spark)
    v2 = [list(r) for r in SAT_FORM]
    v2[1][3] = 20                                   # B001, Ann's first CA column: 10 -> 20
    v2.append(["B007", "Kiwi", "A", 4, None, None, 99, "A", None, None])
    files = inputs.form_files.unionByName(spark.createDataFrame(
        [(13, BRANCH, WEEK, "sat", 2, "sat-v2.xlsx", dt.datetime(2027, 1, 3, 9, 0))],
        schemas.FORM_FILES))
    cells = inputs.form_cells.unionByName(spark.createDataFrame(
        form_cells(13, [("Cover", 0, [["Cover"]]), ("Bars", 4, v2)]), schemas.FORM_CELLS))
    return inputs.with_form_files(files).with_cells(cells)


def _totals(df):
    return {tuple(r[k] for k in KEY): r["total"] for r in df.collect()}


def test_restricted_inputs_give_the_same_balance_there(spark):
    inputs = _resent(spark)
    weeks = spark.createDataFrame([(BRANCH, WEEK)], "branch_id bigint, week date")
    assert (_totals(B.allocation_balance(inputs_of_weeks(inputs, weeks)))
            == _totals(B.allocation_balance(inputs)))
