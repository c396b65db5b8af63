"""The learnt team attribution against a brute-force naive Bayes and held-out lines.

All names, customers and orders here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import pytest
import regex

from cartonledger import schemas
from cartonledger.plans import attribution as AT
from cartonledger.sources.tables import read_inputs

WEEK = dt.date(2027, 1, 2)
TS = dt.datetime(2027, 1, 3, 9, 0)

ROSTER = [
    (1, 2, "Ann Lee", "Mira"),
    (1, 3, "Bo Kim", " juno"),
    (1, 4, "Cy Ortiz", "MIRA"),
    (1, 5, "Zoë Ünal", "Kesh"),
    (1, 6, "Dee Fox", None),        # listed without a team
    (1, 7, None, "juno"),
    (2, 2, "Eve Ray", "sunny"),
    (3, 2, "Nobody Here", "lena"),  # branch 3 sells nothing this roster places
]

# (branch, person, customer, copies of the line)
LINES = [
    (1, "Ann Lee", "Corner Mart", 1), (1, "Ann Lee", "Corner Mart", 2),
    (1, "Ann Lee (CA)", "City Snacks", 1), (1, "Bo Kim", "City Snacks", 1),
    (1, "Bo Kim - TX", "Union Fuel", 1), (1, "Bo Kim", "Union Fuel", 1),
    (1, "Cy Ortiz", "Corner Mart", 1), (1, "Zoë Ünal", "Red Lantern", 1),
    (1, "Zoë Ünal", " red lantern ", 1),
    # the roster places none of these
    (1, "ann lee", "Corner Mart", 1), (1, "bo kim", None, 1), (1, "BO KIM", "Union Fuel", 2),
    (1, "Walk-in", "Corner Mart", 1), (1, None, "City Snacks", 1), (1, None, None, 1),
    (1, "zoë ünal", "Golden Bowl", 1), (1, "--", "Nowhere", 1), (1, "Dee Fox", "Union Fuel", 1),
    (2, "Eve Ray", "Maple Stop", 1), (2, "eve ray", "Maple Stop", 1),
    (3, "walk-in", "Maple Stop", 1),
]


def _sales(spark):
    rows = []
    for n, (branch, person, customer, copies) in enumerate(LINES, start=1):
        row = (f"SO{n}", 1, branch, WEEK, TS, customer, "B001", "12 Bars", person, "CA Main",
               "carton", 1.0, 1.0, 1.0, "")
        rows.extend([row] * copies)
    return spark.createDataFrame(rows, schemas.SALES_ORDERS)


def _roster(spark):
    return spark.createDataFrame(ROSTER, schemas.SALES_ROSTER)


def _features(person, customer):
    out = []
    if person is not None:
        for token in regex.split(r"[^\p{L}\p{N}]+", person.lower()):
            if token and f"w:{token}" not in out:
                out.append(f"w:{token}")
    if customer is not None and customer.strip(" "):
        out.append(f"c:{customer.strip(' ').lower()}")
    return out


def _brute_force(labelled, alpha=AT.SMOOTHING):
    """Score every team of the branch for every unplaced profile."""
    train = defaultdict(list)
    for r in labelled:
        if r["team"] is not None:
            train[r["branch_id"]].append(r)
    out = {}
    for r in labelled:
        if r["team"] is not None or r["branch_id"] not in train:
            continue
        rows = train[r["branch_id"]]
        docs, counts = defaultdict(int), defaultdict(lambda: defaultdict(int))
        for t in rows:
            docs[t["team"]] += t["lines"]
            for f in _features(t["sales_person"], t["customer"]):
                counts[t["team"]][f] += t["lines"]
        vocab = {f for c in counts.values() for f in c}
        total = sum(docs.values())
        feats = [f for f in _features(r["sales_person"], r["customer"]) if f in vocab]
        scores = {}
        for team in docs:
            norm = sum(counts[team].values()) + alpha * len(vocab)
            scores[team] = math.log(docs[team] / total) + sum(
                math.log((counts[team][f] + alpha) / norm) for f in feats)
        best = max(scores, key=lambda t: (scores[t], t))
        z = sum(math.exp(s - scores[best]) for s in scores.values())
        out[(r["branch_id"], r["sales_person"], r["customer"])] = (best, 1.0 / z)
    return out


def test_labelled_profiles_follow_the_roster(spark):
    rows = {(r.branch_id, r.sales_person, r.customer): (r.team, r.lines)
            for r in AT.labelled_profiles(_sales(spark), _roster(spark)).collect()}
    assert rows[(1, "Ann Lee", "Corner Mart")] == ("mira", 2)     # copies counted once
    assert rows[(1, "Bo Kim - TX", "Union Fuel")] == ("juno", 1)  # team trimmed
    assert rows[(1, "ann lee", "Corner Mart")] == (None, 1)
    assert rows[(1, "Dee Fox", "Union Fuel")] == (None, 1)        # name without team
    assert rows[(1, None, None)] == (None, 1)


def test_predictions_match_brute_force(spark):
    sales, roster = _sales(spark), _roster(spark)
    labelled = [r.asDict() for r in AT.labelled_profiles(sales, roster).collect()]
    expected = _brute_force(labelled)
    got = AT.predict_unknown(sales, roster).collect()
    unplaced = sum(1 for b, p, c, _ in LINES
                   if (b, p, c) in {(r["branch_id"], r["sales_person"], r["customer"])
                                    for r in labelled if r["team"] is None})
    assert len(got) == unplaced
    assert len({(r.order_no, r.line_no) for r in got}) == len(got)
    for r in got:
        key = (r.branch_id, r.sales_person, r.customer)
        if key in expected:
            team, prob = expected[key]
            assert r.team == team, key
            assert r.probability == pytest.approx(prob, rel=1e-9), key
        else:
            assert r.branch_id == 3 and r.team is None and r.probability is None
    by_key = {(r.branch_id, r.sales_person, r.customer): r.team for r in got}
    assert by_key[(1, "ann lee", "Corner Mart")] == "mira"
    assert by_key[(1, "BO KIM", "Union Fuel")] == "juno"
    assert by_key[(1, "zoë ünal", "Golden Bowl")] == "kesh"
    assert by_key[(2, "eve ray", "Maple Stop")] == "sunny"


def test_scores_are_a_distribution(spark):
    got = AT.predict_unknown(_sales(spark), _roster(spark)).where("team is not null").collect()
    assert got and all(0.0 < r.probability <= 1.0 for r in got)


def test_holdout_accuracy_beats_majority(spark):
    inputs = read_inputs(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    rows = AT.holdout_accuracy(inputs.sales, inputs.roster).collect()
    assert rows
    for r in rows:
        assert r.held_out_lines > 0
        assert r.accuracy >= 0.7
        assert r.accuracy > r.baseline
