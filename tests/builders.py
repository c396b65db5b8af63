"""Small hand-made inputs for tests.

All names, SKUs and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from cartonledger import schemas
from cartonledger.sources.tables import Inputs

WEEK = dt.date(2027, 1, 2)
BRANCH = 1


def form_cells(file_id: int, sheets: list[tuple[str, int, list[list]]]) -> list[tuple]:
    """Cells of a form: per sheet (name, position, rows from row 2 on).

    Row 1 holds a title; ``None`` entries are blank cells (no cell row).
    """
    out = []
    for name, sheet_no, rows in sheets:
        out.append((file_id, name, sheet_no, 1, 1, "Weekly form"))
        for r, row in enumerate(rows, start=2):
            for c, value in enumerate(row, start=1):
                if value is not None:
                    out.append((file_id, name, sheet_no, r, c, str(value)))
    return out


def make_inputs(spark, files, cells, additional=(), sales=(), roster=(), leaders=()) -> Inputs:
    def df(rows, schema):
        return spark.createDataFrame(list(rows), schema)

    return Inputs(
        form_files=df(files, schemas.FORM_FILES),
        form_cells=df(cells, schemas.FORM_CELLS),
        additional=df(additional, schemas.ADDITIONAL_ALLOCATIONS),
        sales=df(sales, schemas.SALES_ORDERS),
        roster=df(roster, schemas.SALES_ROSTER),
        leaders=df(leaders, schemas.LEADERS),
        uploads=df([], schemas.FORM_UPLOADS),
    )


def sale(n, sku, item, person, warehouse, unit, qty, week=WEEK, branch=BRANCH,
         ts=dt.datetime(2027, 1, 3, 10, 0)):
    return (f"SO{n}", 1, branch, week, ts, "Shop", sku, item, person, warehouse, unit,
            None if qty is None else float(qty), 1.0, 1.0, "")


SAT_FORM = [
    ["SKU", "Flavor", "Type", "Ann", "Ann VIP", "Bob", "Stock", "Type", "ANN", "Bob"],
    ["B001", "Mint", "A", 10, 2, 1, 99, "A", 5, None],
    ["C002", "Mango", "A", None, None, 4, 99, "A", 3, 2],
    ["B003", "Grape", "A", 7, None, None, 99, "A", None, None],
    ["b004", "Lime", "A", 1, None, None, 99, "A", None, None],
    [None, "note", None, 1, None, None, None, None, None, None],
    ["Total", None, None, 19, 2, 5, None, None, 8, 2],
]

WED_FORM = [
    ["SKU", "Flavor", "Type", "Ann", "Bob", "Stock", "Type", "Ann", "Bob"],
    ["B001", "Mint", "A", 4, None, 99, "A", 1, None],
    ["C002", "Mango", "A", 6, 1, 99, "A", "n/a", None],
    ["C005", "Peach", "A", 8, None, 99, "A", 2, None],
]


def golden_inputs(spark) -> Inputs:
    """Two leaders, one product sheet, both rounds, extras, sales and roster."""
    received = dt.datetime(2027, 1, 2, 9, 0)
    files = [(11, BRANCH, WEEK, "sat", 1, "sat.xlsx", received),
             (12, BRANCH, WEEK, "wed", 1, "wed.xlsx", received + dt.timedelta(days=4))]
    cover = [["Cover"]]
    cells = (form_cells(11, [("Cover", 0, cover), ("Bars", 4, SAT_FORM)])
             + form_cells(12, [("Cover", 0, cover), ("Bars", 4, WED_FORM)]))
    additional = [(BRANCH, WEEK, 2, "B001", "Ann", "1", None),
                  (BRANCH, WEEK, 3, "B001", "ANN", "2", "4"),
                  (BRANCH, WEEK, 4, "C002", "Bob", "9", "9"),
                  (BRANCH, WEEK, 5, "B999", "Ann", "5", "5")]
    roster = [(BRANCH, 1, "Lee", "Bob"), (BRANCH, 2, "Kim", "Bob"),
              (BRANCH, 3, "Kim Park", "Ann"), (BRANCH, 4, "Lee", "Ann")]
    sales = [
        sale(1, "B001", "Mint 10 Bars", "Lee (CA)", "CA Main", "carton", 3),
        sale(2, "B001", "Mint 10 Bars", "Lee", "CA Main", "box", 10),
        sale(3, "B001", "Mint 10 Bars", "Lee", "CA Main", "box", 30),
        sale(4, "B001", "Mint 10 Bars", "Lee", "tx-2", "box", 50),
        sale(5, "C002", "Mango 5 bar", "Kim Park", "CA Main", "carton", 6),
        sale(6, "C002", "Mango", "Lee", "CA Main", "box", 40),
        sale(7, "C002", "Mango 5 bar", "Lee", "Texas", "carton", 1),
        sale(8, "B003", "Grape 10 bars", "Lee", "CA Main", "pcs", 100),
        sale(9, "B003", "Grape 10 bars", "lee", "CA Main", "carton", 2),
        sale(10, "B003", "Grape 10 bars", "Kim Lee", "CA Main", "carton", 1),
        sale(11, "C005", "Peach 10 bars", "Lee", "TX-2", "carton", 5),
    ]
    leaders = [(BRANCH, "ann", 1), (BRANCH, "bob", 2)]
    return make_inputs(spark, files, cells, additional, sales, roster, leaders)


# (leader, sku, flavor, (sat, wed, extra, sold, total) for ca, then for tx)
GOLDEN_BALANCE = [
    ("ann", "B001", "Mint", (12, 4, 3, 5, 14), (5, 1, 4, 2, 8)),
    ("ann", "B003", "Grape", (7, 0, 0, 1, 6), (0, 0, 0, 0, 0)),
    ("ann", "C002", "Mango", (0, 6, 0, 0, 6), (3, 0, 0, 0, 3)),
    ("ann", "C005", "Peach", (0, 8, 0, 0, 8), (0, 2, 0, 5, -3)),
    ("bob", "B001", "Mint", (1, 0, 0, 0, 1), (0, 0, 0, 0, 0)),
    ("bob", "B003", "Grape", (0, 0, 0, 0, 0), (0, 0, 0, 0, 0)),
    ("bob", "C002", "Mango", (4, 1, 9, 6, 8), (2, 0, 9, 0, 11)),
    ("bob", "C005", "Peach", (0, 0, 0, 0, 0), (0, 0, 0, 0, 0)),
]
