"""Estimates within their stated error of exact DuckDB answers; the forecast by brute force."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import duckdb
import pytest

from cartonledger import run
from cartonledger.plans import forecast
from cartonledger.plans import expected_sql as X
from tests.builders import BRANCH, WEEK


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    return folder, con


# Counted lines of cartons sold: every row with a location, unit carton, a
# listed leader and a non-null count.
_COUNTED = X._with(X.SALES) + """,
counted AS (
  SELECT l.branch_id, l.week, l.sales_person, lower(t.team) AS leader, l.location,
         CAST(l.counted AS DOUBLE) AS v
  FROM lines l JOIN tl t ON t.branch_id = l.branch_id
       AND t.sales_person IS NOT DISTINCT FROM l.sales_person
  JOIN (SELECT DISTINCT branch_id, leader FROM leaders) d
       ON d.branch_id = l.branch_id AND d.leader = lower(t.team)
  WHERE l.location IS NOT NULL AND l.unit = 'carton' AND l.counted IS NOT NULL)
"""


def test_distinct_skus_within_five_percent(spark, tables):
    folder, con = tables
    exact = dict(((b, w), n) for b, w, n in con.execute(
        "SELECT branch_id, week, count(DISTINCT sku) FROM sales_orders GROUP BY ALL").fetchall())
    got = {(r.branch_id, r.week): r.n_skus_est
           for r in run.approx_distinct_skus(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, k


def test_quantiles_within_one_percent_of_rank(spark, tables):
    folder, con = tables
    values = defaultdict(list)
    for b, w, leader, loc, v in con.execute(
            _COUNTED + "SELECT branch_id, week, leader, location, v FROM counted").fetchall():
        values[(b, w, leader, loc)].append(v)
    got = {(r.branch_id, r.week, r.leader, r.location): r
           for r in run.approx_cartons_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for key, vs in values.items():
        vs.sort()
        n = len(vs)
        r = got[key]
        assert r.n == n
        tol = max(1, math.ceil(0.01 * n))
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            rank = math.ceil(q * n)
            lo, hi = max(1, rank - tol), min(n, rank + tol)
            assert vs[lo - 1] <= est <= vs[hi - 1], (key, q)


def test_top_salespeople_shares(spark, tables):
    folder, con = tables
    rows = con.execute(_COUNTED + """
        SELECT branch_id, week, sales_person, sum(v) FROM counted GROUP BY ALL""").fetchall()
    totals = defaultdict(float)
    for b, w, _, c in rows:
        totals[(b, w)] += c
    exact = {(b, w, p): (c, c / totals[(b, w)]) for b, w, p, c in rows if totals[(b, w)]}
    got = {(r.branch_id, r.week, r.sales_person): (r.cartons_est, r.share_est)
           for r in run.top_salespeople_approx(spark, folder).collect()}
    for key, (cartons, share) in exact.items():
        if share >= 0.05:
            assert key in got, key
        if share < 0.04:
            assert key not in got, key
    for key, (cartons, share) in got.items():
        c, s = exact[key]
        assert abs(cartons - c) <= 0.01 * totals[key[:2]], key
        assert abs(share - s) <= 0.01, key


def test_forecast_is_the_weighted_average_of_all_weeks(spark, tables):
    folder, con = tables
    sold = con.execute(X.CARTONS_SOLD).fetchall()
    got = {(r.branch_id, r.sku, r.leader, r.location): r
           for r in run.demand_forecast(spark, folder).collect()}
    alphas = {r.branch_id: r.alpha for r in got.values()}
    last, first = {}, {}
    for b, w, *_ in sold:
        last[b], first[b] = max(last.get(b, w), w), min(first.get(b, w), w)
    norm = {b: sum((1 - alphas[b]) ** k for k in range((last[b] - first[b]).days // 7 + 1)) for b in last}
    expected = defaultdict(float)
    weeks = defaultdict(int)
    for b, w, sku, leader, loc, qty in sold:
        age = (last[b] - w).days // 7
        expected[(b, sku, leader, loc)] += (1 - alphas[b]) ** age * float(qty)
        weeks[(b, sku, leader, loc)] += 1
    assert set(got) == set(expected)
    for key, total in expected.items():
        r = got[key]
        assert float(r.forecast) == pytest.approx(total / norm[key[0]], abs=1e-4), key
        assert r.weeks_with_sales == weeks[key]
        assert (r.forecast_week - last[key[0]]).days == 7


def test_forecast_of_one_week_and_of_an_old_sale(spark):
    rows = [(1, "2024-01-06", "A", 100), (2, "2024-01-06", "A", 8), (2, "2024-03-16", "B", 4)]
    sold = spark.createDataFrame(rows, "branch_id long, week string, sku string, sold int").selectExpr(
        "branch_id", "date(week) week", "sku", "'lena' leader", "'ca' location", "decimal(sold) sold")
    got = {(r.branch_id, r.sku): float(r.forecast) for r in forecast.demand_forecast(sold).collect()}
    assert got[1, "A"] == 100 and got.keys() == {(1, "A"), (2, "A"), (2, "B")} and got[2, "A"] > 0


def test_backtest_forecasts_each_week_from_earlier_ones(spark):
    """Made-up sales of two series over six weeks, one of them without any sales."""
    amounts = {"A": {0: 10, 1: 40, 2: 10, 4: 10, 5: 40}, None: {1: 3, 4: 9}}
    rows = [(BRANCH, WEEK + dt.timedelta(weeks=w), sku, "ann", "ca", n)
            for sku, weeks in amounts.items() for w, n in weeks.items()]
    sold = spark.createDataFrame(rows, "branch_id long, week date, sku string, leader string, location string, sold int")

    def average(weeks, until, alpha):
        parts = [((1 - alpha) ** (until - 1 - w), weeks.get(w, 0)) for w in range(until)]
        return sum(a * b for a, b in parts) / sum(a for a, _ in parts)

    expected, past = [], dict.fromkeys(forecast.ALPHAS, 0.0)
    for week in (1, 2, 4, 5):
        seen = [weeks for weeks in amounts.values() if min(weeks) <= week]
        naive = sum(abs(s.get(week - 1, 0) - s.get(week, 0)) for s in seen)
        missed = {a: sum(abs(average(s, week, a) - s.get(week, 0)) for s in seen) for a in past}
        best = min(past, key=past.get)
        expected.append((len(seen), naive / len(seen), missed[best] / len(seen)))
        past = {a: past[a] + missed[a] for a in past}
    got = forecast.forecast_backtest(sold).orderBy("week").collect()
    assert [r.week for r in got] == [WEEK + dt.timedelta(weeks=w) for w in (1, 2, 4, 5)]
    for row, right in zip(got, expected, strict=True):
        assert tuple(row)[2:] == pytest.approx(right)
