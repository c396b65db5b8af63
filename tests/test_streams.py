"""Streams against their batch twins, split into files, reordered and restarted."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from cartonledger import schemas
from cartonledger.operators import sales as S
from cartonledger.plans import balance as B
from cartonledger.sources.tables import read_inputs
from cartonledger.streaming import jobs as ST
from tests.builders import sale


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _write_parts(spark, rows, schema, folder, parts, start=0):
    """Write ``rows`` as ``parts`` parquet files named part-<n> in ``folder``."""
    for i in range(parts):
        chunk = rows[i::parts]
        (spark.createDataFrame(chunk, schema).coalesce(1).write.mode("overwrite")
         .parquet(f"{folder}/tmp-{start + i}"))
        for name in os.listdir(f"{folder}/tmp-{start + i}"):
            if name.endswith(".parquet"):
                os.rename(f"{folder}/tmp-{start + i}/{name}", f"{folder}/part-{start + i}.parquet")


def test_sold_stream_equals_batch_across_restarts(spark, data_dir, scratch):
    inputs = read_inputs(spark, os.path.join(data_dir, "sf0.001"))
    rows = inputs.sales.collect()
    random.Random(7).shuffle(rows)
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    os.makedirs(src)
    half = len(rows) // 2
    _write_parts(spark, rows[:half], schemas.SALES_ORDERS, src, 2)
    ST.sold_stream(spark, f"{src}/*.parquet", inputs.roster, inputs.leaders, out, ckpt,
                   max_files=1)
    _write_parts(spark, rows[half:], schemas.SALES_ORDERS, src, 2, start=2)
    got = ST.sold_stream(spark, f"{src}/*.parquet", inputs.roster, inputs.leaders, out, ckpt,
                         max_files=1)
    assert _rows(got) == _rows(S.cartons_sold(inputs.sales, inputs.roster, inputs.leaders))


def test_late_line_alerts_once_across_restarts(spark, data_dir, scratch):
    sales = read_inputs(spark, os.path.join(data_dir, "odd")).sales
    rows = sales.collect()
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    os.makedirs(src)
    _write_parts(spark, rows, schemas.SALES_ORDERS, src, 2)
    ST.late_line_alerts(spark, f"{src}/*.parquet", out, ckpt, max_files=1)
    # the same lines arrive again after a restart
    _write_parts(spark, rows[::3], schemas.SALES_ORDERS, src, 1, start=2)
    got = ST.late_line_alerts(spark, f"{src}/*.parquet", out, ckpt, max_files=1)
    week_start = F.col("week").cast("timestamp_ntz")
    expected = (sales.where(F.col("order_ts") < week_start)
                .dropDuplicates(["order_no", "line_no"])
                .select("order_no", "line_no", "branch_id", "week", "order_ts",
                        F.floor(F.timestamp_diff("SECOND", "order_ts", week_start) / 86400)
                        .cast("int").alias("days_early")))
    assert got.count() == got.select("order_no", "line_no").distinct().count()
    assert _rows(got) == _rows(expected)


def test_form_arrivals_in_reverse_order_give_the_balance(spark, data_dir, scratch):
    inputs = read_inputs(spark, os.path.join(data_dir, "sf0.001"))
    rows = sorted(inputs.form_files.collect(), key=lambda r: r.received_at, reverse=True)
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    os.makedirs(src)
    first = len(rows) // 2
    _write_parts(spark, rows[:first], schemas.FORM_FILES, src, 1)
    ST.form_arrival_stream(spark, f"{src}/*.parquet", inputs, out, ckpt)
    _write_parts(spark, rows[first:] + rows[:1], schemas.FORM_FILES, src, 2, start=1)
    got = ST.form_arrival_stream(spark, f"{src}/*.parquet", inputs, out, ckpt, max_files=1)
    assert _rows(got) == _rows(B.allocation_balance(inputs))


def _order_week_sums(sales, roster, leaders):
    """Batch twin of the watermarked stream when nothing arrives late."""
    lines = S.counted_lines(sales)
    day = F.to_date("order_ts")
    week = F.date_sub(day, F.dayofweek(day) % 7)     # the Saturday starting the order's week
    per_person = (lines.withColumn("order_week", week)
                  .groupBy("order_week", "branch_id", "sku", "sales_person", "location")
                  .agg(F.sum("amount").alias("amount"), F.count("*").alias("lines")))
    return (S.with_team_leader(per_person, roster)
            .join(S.listed_leaders(leaders), ["branch_id", "leader"], "left_semi")
            .groupBy("branch_id", "order_week", "sku", "leader", "location")
            .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(18,4)").alias("sold"),
                 F.sum("lines").alias("lines")))


def test_watermark_stream_in_one_batch_equals_order_week_sums(spark, data_dir, scratch):
    inputs = read_inputs(spark, os.path.join(data_dir, "sf0.001"))
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    os.makedirs(src)
    _write_parts(spark, inputs.sales.collect(), schemas.SALES_ORDERS, src, 3)
    got = ST.sales_stream_watermark(spark, f"{src}/*.parquet", inputs.roster, inputs.leaders,
                                    out, ckpt)
    expected = _order_week_sums(inputs.sales, inputs.roster, inputs.leaders)
    assert _rows(got.select(*expected.columns)) == _rows(expected)


def test_watermark_drops_only_lines_behind_it(spark, scratch):
    roster = spark.createDataFrame([(1, 2, "Lee", "Bob")], schemas.SALES_ROSTER)
    leaders = spark.createDataFrame([(1, "bob", 1)], schemas.LEADERS)
    early, late = dt.datetime(2027, 1, 3, 10), dt.datetime(2027, 3, 1, 10)
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    os.makedirs(src)
    _write_parts(spark, [sale(1, "B001", "x", "Lee", "CA Main", "carton", 5, ts=late)],
                 schemas.SALES_ORDERS, src, 1)
    ST.sales_stream_watermark(spark, f"{src}/*.parquet", roster, leaders, out, ckpt)
    # next batch: one line far behind the watermark, one within the allowance
    _write_parts(spark, [sale(2, "B001", "x", "Lee", "CA Main", "carton", 7, ts=early),
                         sale(3, "B001", "x", "Lee", "CA Main", "carton", 2,
                              ts=late - dt.timedelta(days=3))],
                 schemas.SALES_ORDERS, src, 1, start=1)
    got = {(r.order_week, float(r.sold), r.lines) for r in ST.sales_stream_watermark(
        spark, f"{src}/*.parquet", roster, leaders, out, ckpt).collect()}
    assert got == {(dt.date(2027, 2, 27), 5.0, 1), (dt.date(2027, 2, 20), 2.0, 1)}
