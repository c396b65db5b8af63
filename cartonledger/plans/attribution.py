"""A learnt salesperson-to-team attribution for lines the roster cannot place.

The roster attributes a sales line by name containment; lines whose
salesperson text contains no roster name (``lucia ruiz`` against
``Lucia Ruiz``, ``Walk-in``, null) or whose matched name has no team reach no
team.  This module learns, per branch, a multinomial naive Bayes model from
the lines the roster does place and predicts a team for the others.

Features of a line are the lower-cased word tokens of its salesperson text
(``w:lucia``, ``w:ruiz``) and its customer (``c:corner mart #396``), each
counted once per line.  The model is three grouped tables, never a matrix:

* ``counts``: lines per (branch, team, feature),
* ``teams``: lines and feature total per (branch, team),
* ``vocab``: distinct features per branch.

Scoring works on distinct (branch, salesperson, customer) profiles, so hot
customers and dominant salespeople are scored once.  Only teams that share a
feature with a profile are joined to it; the best team sharing none is taken
from a per-branch table of "feature-less" scores.  Because a shared feature
only ever raises a team's score, that candidate set always holds the true
argmax, and the posterior's normaliser is completed the same way, without
pairing profiles with every team of the branch.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartonledger.operators.sales import team_lookup_for

# Additive (Laplace) smoothing of feature counts.
SMOOTHING = 1.0

PROFILE = ["branch_id", "sales_person", "customer"]


def line_features(sales_person: str = "sales_person", customer: str = "customer") -> Column:
    """Distinct features of a line: salesperson word tokens and the customer."""
    words = F.filter(F.split(F.lower(F.col(sales_person)), r"[^\p{L}\p{N}]+"),
                     lambda t: t != "")
    words = F.transform(F.coalesce(words, F.array().cast("array<string>")),
                        lambda t: F.concat(F.lit("w:"), t))
    cust = F.lower(F.trim(F.col(customer)))
    cust = F.when(cust.isNull() | (cust == ""), F.array().cast("array<string>")).otherwise(
        F.array(F.concat(F.lit("c:"), cust)))
    return F.array_distinct(F.concat(words, cust))


def labelled_profiles(sales: DataFrame, roster: DataFrame) -> DataFrame:
    """Distinct lines per (branch_id, sales_person, customer) with the roster's team.

    Returns the profile columns, ``lines`` and ``team``: lower-cased and
    trimmed, or null where the text matches no roster name or matches a name
    listed without a team.  Lines are counted once however often exported.
    """
    profiles = (sales.dropDuplicates(["order_no", "line_no"])
                .groupBy(*PROFILE).agg(F.count(F.lit(1)).alias("lines")))
    teams = team_lookup_for(profiles, roster).select(
        F.col("branch_id").alias("_b"), F.col("sales_person").alias("_sp"),
        F.when(F.col("matched").isNotNull(), F.lower(F.trim("team"))).alias("team"))
    cond = ((profiles["branch_id"] == teams["_b"])
            & profiles["sales_person"].eqNullSafe(teams["_sp"]))
    return profiles.join(teams, cond).drop("_b", "_sp").checkpoint()


@dataclass
class AttributionModel:
    counts: DataFrame   # branch_id, team, feature, n
    teams: DataFrame    # branch_id, team, log_prior, log_norm
    vocab: DataFrame    # branch_id, feature


def fit(labelled: DataFrame, smoothing: float = SMOOTHING) -> AttributionModel:
    """Train on profiles with a non-null ``team`` (columns of ``labelled_profiles``).

    The model tables are computed and checkpointed here, as a fitted model
    is, so scoring reads them instead of re-deriving them.
    """
    profiles = (labelled.where(F.col("team").isNotNull())
                .groupBy(*PROFILE, "team").agg(F.sum("lines").alias("lines")))
    counts = (profiles.select("branch_id", "team", "lines",
                              F.explode(line_features()).alias("feature"))
              .groupBy("branch_id", "team", "feature").agg(F.sum("lines").alias("n"))
              .checkpoint())
    vocab = counts.select("branch_id", "feature").distinct().checkpoint()
    vocab_size = vocab.groupBy("branch_id").agg(F.count(F.lit(1)).alias("vocab"))
    feature_total = counts.groupBy("branch_id", "team").agg(F.sum("n").alias("feature_total"))
    team_lines = profiles.groupBy("branch_id", "team").agg(F.sum("lines").alias("lines"))
    teams = (team_lines.join(feature_total, ["branch_id", "team"], "left")
             .join(vocab_size, "branch_id", "left")
             .select("branch_id", "team",
                     (F.log(F.col("lines"))
                      - F.log(F.sum("lines").over(Window.partitionBy("branch_id")))
                      ).alias("log_prior"),
                     F.log(F.coalesce("feature_total", F.lit(0))
                           + F.lit(smoothing) * F.coalesce("vocab", F.lit(0))
                           ).alias("log_norm"))
             .checkpoint())
    return AttributionModel(counts=counts, teams=teams, vocab=vocab)


def score_profiles(model: AttributionModel, profiles: DataFrame,
                   smoothing: float = SMOOTHING) -> DataFrame:
    """Most probable team of each distinct (branch_id, sales_person, customer).

    Returns the profile columns, ``team`` and ``probability`` (the model's
    posterior of that team).  Profiles of a branch without training lines get
    no row.  Features outside the branch's vocabulary are ignored.
    """
    log_a = math.log(smoothing)
    profiles = profiles.select(*PROFILE).distinct()
    feats = (profiles.select(*PROFILE, F.explode(line_features()).alias("feature"))
             .join(model.vocab, ["branch_id", "feature"], "left_semi")
             .checkpoint())
    n_feats = (_join_profiles(profiles, feats.groupBy(*PROFILE).agg(F.count(F.lit(1)).alias("k")),
                              "left")
               .withColumn("k", F.coalesce(F.col("k"), F.lit(0)))
               .join(model.vocab.select("branch_id").distinct(), "branch_id", "left_semi")
               .checkpoint())

    def base(k: Column) -> Column:
        return F.col("log_prior") - k * F.col("log_norm") + k * F.lit(log_a)

    # Log-score of a team sharing no feature with a profile of k features:
    # the best such team, the shift (its score) and the sum of exp(score -
    # shift) over all teams of the branch.
    by_size = Window.partitionBy("branch_id", "k")
    floor = (n_feats.select("branch_id", "k").distinct()
             .join(model.teams, "branch_id")
             .withColumn("s", base(F.col("k")))
             .withColumn("shift", F.max("s").over(by_size))
             .groupBy("branch_id", "k")
             .agg(F.max_by("team", F.struct("s", F.col("team"))).alias("floor_team"),
                  F.first("shift").alias("shift"),
                  F.sum(F.exp(F.col("s") - F.col("shift"))).alias("floor_mass")))

    hits = (feats.join(model.counts, ["branch_id", "feature"])
            .groupBy(*PROFILE, "team")
            .agg(F.sum(F.log(F.col("n") + F.lit(smoothing)) - F.lit(log_a)).alias("gain")))
    scored = (_join_profiles(hits, n_feats, "inner")
              .join(model.teams, ["branch_id", "team"])
              .withColumn("base", base(F.col("k")))
              .withColumn("s", F.col("base") + F.col("gain"))
              .join(floor.select("branch_id", "k", "shift"), ["branch_id", "k"])
              .groupBy(*PROFILE)
              .agg(F.max_by(F.struct("team", "s"), F.struct("s", F.col("team"))).alias("best"),
                   F.sum(F.exp(F.col("s") - F.col("shift"))
                         - F.exp(F.col("base") - F.col("shift"))).alias("hit_mass")))

    out = (_join_profiles(n_feats, scored, "left")
           .withColumn("hit_mass", F.coalesce("hit_mass", F.lit(0.0)))
           .join(floor, ["branch_id", "k"]))
    top_hit = F.col("best.s") - F.col("shift")
    use_hit = F.col("best").isNotNull() & (
        (top_hit > F.lit(0.0)) | ((top_hit == F.lit(0.0)) & (F.col("best.team") > F.col("floor_team"))))
    return out.select(
        *PROFILE,
        F.when(use_hit, F.col("best.team")).otherwise(F.col("floor_team")).alias("team"),
        (F.exp(F.when(use_hit, top_hit).otherwise(F.lit(0.0)))
         / (F.col("hit_mass") + F.col("floor_mass"))).alias("probability"))


def _join_profiles(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on the profile columns, treating nulls as equal; keeps left's copies."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in PROFILE else F.col(c)
                             for c in right.columns])
    cond = None
    for c in PROFILE:
        term = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in PROFILE])


def predict_unknown(sales: DataFrame, roster: DataFrame, leaders: DataFrame | None = None,
                    smoothing: float = SMOOTHING) -> DataFrame:
    """A predicted team for every distinct sales line the roster leaves without one.

    Trains on all lines the roster places; returns ``branch_id, week,
    order_no, line_no, sales_person, customer, team, probability`` and, when
    ``leaders`` is given, ``listed``: whether the predicted team is a listed
    leader of the branch, so the line's cartons would reach a report.  Lines
    of a branch where the roster places nothing get a null team.
    """
    labelled = labelled_profiles(sales, roster)
    model = fit(labelled, smoothing)
    unknown = labelled.where(F.col("team").isNull()).select(*PROFILE)
    predicted = _join_profiles(unknown, score_profiles(model, unknown, smoothing), "left")
    lines = sales.dropDuplicates(["order_no", "line_no"])
    out = (_join_profiles(lines, predicted, "inner")
           .select("branch_id", "week", "order_no", "line_no", "sales_person", "customer",
                   "team", "probability"))
    if leaders is None:
        return out
    listed = (leaders.select("branch_id", F.col("leader").alias("team")).distinct()
              .withColumn("listed", F.lit(True)))
    return (out.join(listed, ["branch_id", "team"], "left")
            .withColumn("listed", F.coalesce("listed", F.lit(False)))
            .select(*out.columns, "listed"))


def holdout_accuracy(sales: DataFrame, roster: DataFrame, share: float = 0.2,
                     smoothing: float = SMOOTHING) -> DataFrame:
    """Accuracy per branch on salesperson texts held out of training.

    All lines of a held-out text go to the test side, so the model has to
    place spellings it has not seen, as it must for the roster's unknown
    lines.  About ``share`` of the distinct texts of each branch are held
    out, chosen by a hash of the text; every placed line is either trained
    on or scored.  ``baseline`` is the accuracy of always answering the
    branch's most common training team.
    """
    labelled = labelled_profiles(sales, roster).where(F.col("team").isNotNull())
    bucket = (F.xxhash64("branch_id", "sales_person").bitwiseAND(F.lit(0xFFFFFFFF))
              / F.lit(float(1 << 32)))
    split = labelled.withColumn("_test", bucket < F.lit(share))
    train = split.where(~F.col("_test"))
    test = split.where(F.col("_test"))
    model = fit(train, smoothing)
    predicted = score_profiles(model, test, smoothing).withColumnRenamed("team", "predicted")
    majority = (model.teams.groupBy("branch_id")
                .agg(F.max_by("team", F.struct("log_prior", F.col("team"))).alias("majority")))
    scored = (_join_profiles(test, predicted, "left")
              .select("branch_id", "lines", "team", "predicted")
              .join(majority, "branch_id", "left"))
    hit = F.when(F.col("predicted") == F.col("team"), F.col("lines")).otherwise(F.lit(0))
    base_hit = F.when(F.col("majority") == F.col("team"), F.col("lines")).otherwise(F.lit(0))
    return (scored.groupBy("branch_id")
            .agg(F.sum("lines").alias("held_out_lines"), F.sum(hit).alias("correct"),
                 F.sum(base_hit).alias("majority_correct"))
            .select("branch_id", "held_out_lines", "correct",
                    (F.col("correct") / F.col("held_out_lines")).alias("accuracy"),
                    (F.col("majority_correct") / F.col("held_out_lines")).alias("baseline")))
