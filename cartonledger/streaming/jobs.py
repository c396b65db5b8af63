"""Structured Streaming jobs over arriving sales lines and allocation forms.

All of them keep their progress in a checkpoint folder and write with
``foreachBatch``.  Spark replays a batch with the same id and the same input
after a failure.  Tables therefore record the id: a replay replaces its own
output or is passed over, so nothing is lost or counted twice.  Each micro-batch runs the same batch DataFrame code as the
non-streaming jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartonledger import schemas
from cartonledger.functions.text import QTY_TYPE
from cartonledger.operators import sales as S
from cartonledger.plans import balance as B
from cartonledger.plans.report import BALANCE_SCHEMA
from cartonledger.sinks import tables as sink
from cartonledger.sources.tables import Inputs, inputs_of_weeks

SOLD_KEY = ["branch_id", "week", "sku", "leader", "location"]

SOLD_SCHEMA = T.StructType([
    T.StructField("branch_id", T.LongType()), T.StructField("week", T.DateType()),
    *(T.StructField(name, T.StringType()) for name in SOLD_KEY[2:]), T.StructField("sold", schemas.QTY)])


def read_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- cartons sold

def start_sold_stream(lines: DataFrame, roster: DataFrame, leaders: DataFrame,
                      out_path: str, checkpoint: str, available_now: bool = True):
    """Start maintaining cartons sold from a stream of sales lines.

    The table at ``out_path`` has one row per key.  A batch adds its cartons to the branch-weeks
    it has lines of and replaces those as a whole, together with the record of its id.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = sink.read_week_index(spark, out_path)
        if before is not None and before.where(F.col("batch_id") >= batch_id).limit(1).count():
            return  # written already, before a restart
        arrived = sink.stage(S.cartons_sold(batch, roster, leaders), "arrived-cartons")
        touched = arrived.select(*sink.WEEK_KEY).distinct()
        kept = sink.read_weeks(spark, out_path, SOLD_SCHEMA).join(touched, sink.WEEK_KEY, "left_semi")
        index = touched.withColumn("part", F.lit(None).cast("string"))
        if before is not None:
            index = index.unionByName(before.drop("batch_id").join(touched, sink.WEEK_KEY, "left_anti"))
        sums = kept.unionByName(arrived).groupBy(*SOLD_KEY).agg(F.sum("sold").cast(QTY_TYPE).alias("sold"))
        sink.write_weeks(sums, out_path, index.withColumn("batch_id", F.lit(batch_id).cast("long")))

    writer = lines.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_sold(spark: SparkSession, out_path: str) -> DataFrame:
    """Current cartons sold, one row per key."""
    return sink.read_weeks(spark, out_path, SOLD_SCHEMA)


def sold_stream(spark: SparkSession, sales_path: str, roster: DataFrame, leaders: DataFrame,
                out_path: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Consume all available sales lines and return cartons sold so far."""
    lines = read_stream(spark, sales_path, schemas.SALES_ORDERS, max_files)
    _run(start_sold_stream(lines, roster, leaders, out_path, checkpoint))
    return read_sold(spark, out_path)


# ---------------------------------------------------------------- late lines

def late_line_alerts(spark: SparkSession, sales_path: str, out_path: str, checkpoint: str,
                     max_files: int | None = None) -> DataFrame:
    """Alert once per late line (ordered before its report week began).

    De-duplication by (order_no, line_no) is stateful and the file sink
    commits each batch exactly once, so an alert is written once across
    restarts.
    """
    week_start = F.col("week").cast("timestamp_ntz")
    seconds = F.timestamp_diff("SECOND", F.col("order_ts"), week_start)
    alerts = (read_stream(spark, sales_path, schemas.SALES_ORDERS, max_files)
              .where(F.col("order_ts") < week_start)
              .dropDuplicates(["order_no", "line_no"])
              .select("order_no", "line_no", "branch_id", "week", "order_ts",
                      F.floor(seconds / F.lit(86400)).cast("int").alias("days_early")))
    query = (alerts.writeStream.format("parquet").option("path", out_path)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(query)
    return spark.read.schema(alerts.schema).parquet(out_path)


# ---------------------------------------------------------------- order-time weeks

def sales_stream_watermark(spark: SparkSession, sales_path: str, roster: DataFrame,
                           leaders: DataFrame, out_path: str, checkpoint: str,
                           lateness: str = "14 days", max_files: int | None = None) -> DataFrame:
    """Cartons sold per order-time week (Saturday to Friday) with a lateness allowance.

    Lines are summed per week window, branch, SKU, salesperson and location in
    a watermarked streaming aggregation; a line arriving after its week's
    window closed (watermark past window end) is dropped.  Update mode emits
    the changed sums of every batch; the table keeps the latest sum per key
    and attributes salespeople to teams when read.
    """
    lines = S.counted_lines(read_stream(spark, sales_path, schemas.SALES_ORDERS, max_files))
    week = F.window(F.col("event_ts"), "7 days", startTime="2 days")
    sums = (lines.withColumn("event_ts", F.col("order_ts").cast("timestamp"))
            .withWatermark("event_ts", lateness)
            .groupBy(week.alias("w"), "branch_id", "sku", "sales_person", "location")
            .agg(F.sum("amount").alias("amount"), F.count("*").alias("lines"))
            .select(F.to_date(F.col("w.start")).alias("order_week"), "branch_id", "sku",
                    "sales_person", "location", "amount", "lines"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        sink.write_replace(batch.withColumn("batch_id", F.lit(batch_id)),
                           f"{out_path}/updates/batch_id={batch_id}")

    query = (sums.writeStream.outputMode("update").foreachBatch(per_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(query)
    return read_watermarked(spark, out_path, roster, leaders)


def read_watermarked(spark: SparkSession, out_path: str, roster: DataFrame,
                     leaders: DataFrame) -> DataFrame:
    key = ["order_week", "branch_id", "sku", "sales_person", "location"]
    updates = spark.read.parquet(f"{out_path}/updates")
    latest = (updates.withColumn("n", F.row_number().over(
        Window.partitionBy(*key).orderBy(F.col("batch_id").desc())))
              .where(F.col("n") == 1).drop("n"))
    attributed = S.with_team_leader(latest, roster).join(
        S.listed_leaders(leaders), ["branch_id", "leader"], "left_semi")
    return (attributed.groupBy("branch_id", "order_week", "sku", "leader", "location")
            .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(QTY_TYPE).alias("sold"),
                 F.sum("lines").alias("lines")))


# ---------------------------------------------------------------- arriving forms

def form_arrival_stream(spark: SparkSession, files_path: str, inputs: Inputs, out_path: str,
                        checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Recompute a branch-week's balance whenever one of its forms arrives.

    Each batch first records the arrived form_files rows (its own folder,
    so a replay replaces it), then recomputes the balance of the touched
    branch-weeks from all files seen so far and replaces them as a whole.
    Version selection over everything seen makes the result independent of
    arrival order: a late lower version never wins, a repeat changes nothing.
    """
    seen_path, table_path = f"{out_path}/seen", f"{out_path}/balance"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        sink.write_replace(batch, f"{seen_path}/batch_id={batch_id}")
        seen = spark.read.schema(schemas.FORM_FILES).parquet(seen_path).select(
            *[f.name for f in schemas.FORM_FILES.fields])
        touched = batch.select("branch_id", "week").distinct()
        scoped = inputs_of_weeks(inputs.with_form_files(seen), touched)
        index = touched.withColumn("part", F.lit(None).cast("string"))
        if (before := sink.read_week_index(spark, table_path)) is not None:
            index = index.unionByName(before.join(touched, sink.WEEK_KEY, "left_anti"))
        sink.write_weeks(B.allocation_balance(scoped), table_path, index)

    files = read_stream(spark, files_path, schemas.FORM_FILES, max_files)
    query = (files.writeStream.foreachBatch(per_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(query)
    return sink.read_weeks(spark, table_path, BALANCE_SCHEMA)
