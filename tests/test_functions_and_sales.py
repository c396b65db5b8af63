"""Text rules, team attribution and cartons sold on small made-up rows."""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import functions as F

from cartonledger import schemas
from cartonledger.functions.text import box_to_carton, lenient_number, location_of, pack_size
from cartonledger.operators import sales as S
from tests.builders import golden_inputs, sale


def _one_col(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r.out for r in df.select(fn(F.col("v")).alias("out")).collect()]


def test_lenient_number(spark):
    values = ["12", " 8 ", "3.5", "n/a", "1,000", "", None, "27.0", "-2.00005", "1e3",
              " 7　", "123456789012345.1", "+.5"]
    got = _one_col(spark, values, lenient_number)
    assert got == [Decimal("12"), Decimal("8"), Decimal("3.5"), None, None, None, None,
                   Decimal("27"), Decimal("-2.0001"), Decimal("1000"), Decimal("7"), None,
                   Decimal("0.5")]


def test_plain_and_padded_numbers_read_alike(spark):
    plain = ["0", "-5", "00012", "99999999999999", "999999999999999", "-", "１２"]
    padded = [f"\x85 {text}\n" for text in plain]
    expected = [Decimal(0), Decimal(-5), Decimal(12), Decimal("99999999999999"), None, None, None]
    assert _one_col(spark, plain, lenient_number) == _one_col(spark, padded, lenient_number) == expected


def test_pack_size_rules(spark):
    values = ["Mint 12 Bars", "10bars", "3 barrels", "2.5 bars", "1,000 bars",
              "10 bars", "１２ bars", "Mango", None, "x 7  BAR y 9 bar"]
    assert _one_col(spark, values, pack_size) == [12, None, 3, 5, 0, 10, 12, None, None, 7]


def test_box_to_carton_rounds_half_to_even(spark):
    df = spark.createDataFrame([(10, 10.0), (10, 30.0), (10, 50.0), (10, None), (None, 4.0),
                                (10, 70.0)], "pack int, q double")
    got = [r.c for r in df.select(box_to_carton("pack", "q").alias("c")).collect()]
    assert got == [0, 2, 2, None, None, 4]


def test_location_prefix(spark):
    values = ["CA Main", "California", "TX-2", "Texas", "NJ Edison", " ca", None, "tx"]
    assert _one_col(spark, values, location_of) == ["ca", "ca", "tx", None, None, None,
                                                    None, "tx"]


def test_roster_dedupe_first_position_last_team(spark):
    roster = spark.createDataFrame(
        [(1, 2, "Dev", "Lena"), (1, 5, "Dev", None), (1, 3, "Ana", "Kesh"), (1, 4, None, "x"),
         (1, 6, "Ana", "Mira")], "branch_id long, row_no long, sales string, team string")
    got = {r.sales: (r.pos, r.team) for r in S.roster_dedupe(roster).collect()}
    assert got == {"Dev": (2, None), "Ana": (3, "Mira")}


def test_team_lookup_against_brute_force(spark):
    roster_rows = [(1, 2, "Dev", "Lena"), (1, 3, "Dev Varga", "Kesh"), (1, 4, "Lee", "Mira"),
                   (1, 5, "ee", "Juno"), (2, 2, "Lee", "Bram"), (1, 6, "Zoe", None)]
    people = ["Dev Varga (CA)", "dev varga", "Kim Lee", "Leeds", "Walk-in", None, "Zoe M", ""]
    roster = spark.createDataFrame(roster_rows, "branch_id long, row_no long, sales string, team string")
    sales = spark.createDataFrame([(1, p) for p in people] + [(2, "Lee (TX)")],
                                  "branch_id long, sales_person string")
    got = {(r.branch_id, r.sales_person): (r.matched, r.team)
           for r in S.team_lookup(sales, roster).collect()}

    def brute(branch, text):
        if text is None:
            return None, "Unknown"
        names = sorted((row, name, team) for b, row, name, team in roster_rows if b == branch)
        for _, name, team in names:
            if name in text:
                return name, team
        return None, "Unknown"

    expected = {(1, p): brute(1, p) for p in people}
    expected[(2, "Lee (TX)")] = brute(2, "Lee (TX)")
    assert got == expected


def test_golden_cartons_sold(spark):
    inputs = golden_inputs(spark)
    got = {(r.sku, r.leader, r.location): int(r.sold)
           for r in S.cartons_sold(inputs.sales, inputs.roster, inputs.leaders).collect()}
    assert got == {("B001", "ann", "ca"): 5, ("B001", "ann", "tx"): 2,
                   ("C002", "bob", "ca"): 6, ("B003", "ann", "ca"): 1,
                   ("C005", "ann", "tx"): 5,
                   # a box line without pack size is kept but adds nothing
                   ("C002", "ann", "ca"): 0}


def test_unit_normalize_is_idempotent(spark):
    inputs = golden_inputs(spark)
    once = S.with_counted_units(inputs.sales)
    again = S.with_counted_units(once.withColumn("usage_unit", F.col("unit"))
                                 .withColumn("quantity", F.col("amount").cast("double")))
    a = sorted((r.order_no, r.unit, r.amount) for r in once.collect())
    b = sorted((r.order_no, r.unit, r.amount) for r in again.collect())
    assert a == b


def test_shuffle_sizing_never_lowers_the_configured_count(spark, data_dir):
    from cartonledger.session import INITIAL_PARTITIONS_KEY, input_bytes, size_shuffles
    folder = os.path.join(data_dir, "sf0.001")
    assert input_bytes(spark, [f"{folder}/sales_orders.parquet"]) > 0
    assert input_bytes(spark, [f"{folder}/no_such_table.parquet"]) == 0
    count = size_shuffles(spark, [f"{folder}/sales_orders.parquet"])
    assert count == max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                        spark.sparkContext.defaultParallelism)
    assert spark.conf.get(INITIAL_PARTITIONS_KEY) == str(count)


def test_a_box_line_beyond_all_measure_stops_nothing(spark):
    sales = spark.createDataFrame([sale(1, "B1", "12 bars", "Lee", "CA", "box", 1e17),
                                   sale(2, "B1", "12 bars", "Lee", "CA", "box", 50)], schemas.SALES_ORDERS)
    assert [r.amount for r in S.unit_normalize(sales).orderBy("order_no").collect()] == [None, 3]
