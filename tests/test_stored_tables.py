"""Stored balances and cells stay true after late, moved and removed inputs and stopped runs.

All inputs are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cartonledger import schemas
from cartonledger.plans import balance as B
from cartonledger.streaming import jobs as ST
from tests.builders import BRANCH, WEEK, golden_inputs


def two_weeks(spark):
    """The hand-made week, and its Saturday form again a week later."""
    inputs = golden_inputs(spark)
    later = WEEK + dt.timedelta(days=7)
    file = spark.createDataFrame(
        [(21, BRANCH, later, "sat", 1, "next.xlsx", dt.datetime(2027, 1, 9, 9, 0))], schemas.FORM_FILES)
    cells = inputs.form_cells.where("file_id = 11").withColumn("file_id", F.lit(21).cast("long"))
    return replace(inputs, form_files=inputs.form_files.union(file),
                   form_cells=inputs.form_cells.union(cells))


def test_newer_form_without_cells_empties_the_streamed_week(spark, scratch):
    inputs = golden_inputs(spark)
    newer = spark.createDataFrame(
        [(31, BRANCH, WEEK, "sat", 2, "sat2.xlsx", dt.datetime(2027, 1, 8, 9, 0))], schemas.FORM_FILES)
    source, out = f"{scratch}/files", f"{scratch}/out"
    inputs.form_files.coalesce(1).write.parquet(source)
    first = ST.form_arrival_stream(spark, f"{source}/*.parquet", inputs, out, f"{scratch}/checkpoint")
    assert first.count() == 16
    newer.coalesce(1).write.mode("append").parquet(source)
    last = ST.form_arrival_stream(spark, f"{source}/*.parquet", inputs, out, f"{scratch}/checkpoint")
    expected = B.allocation_balance(inputs.with_form_files(inputs.form_files.union(newer)))
    assert sorted(last.collect()) == sorted(expected.collect())
