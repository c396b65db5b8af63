"""Spark session settings and the shared scratch folder."""

from __future__ import annotations

import math
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI casts (bad text fails loudly unless
# try_cast is used), UTC wall clock for timestamp_ntz arithmetic, adaptive
# execution for runtime broadcast decisions, partition coalescing and skew
# splitting, and streaming state kept in RocksDB (on executor disk, with
# changelog checkpoints) rather than in executor memory, since the
# de-duplication state of late lines grows with the stream.
JOB_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "cartonledger",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in JOB_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


# Input bytes per initial shuffle partition.  Adaptive execution merges
# small shuffle partitions afterwards but never splits them, so the initial
# count has to be large enough for the biggest stage of the input.  Forms and
# sales lines repeat the same texts, so a stored or shuffled byte stands for
# up to fifty in a task's memory: both sizes here are a quarter or less of
# what suits other data, and bound what one task sorts or aggregates.
INPUT_BYTES_PER_SHUFFLE_PARTITION = 16 * 1024 * 1024
MERGED_PARTITION_BYTES = 16 * 1024 * 1024

INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
MERGED_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def input_bytes(spark: SparkSession, paths: list[str]) -> int | None:
    """Total stored size of the given files or folders, from file-system metadata.

    None when the size cannot be listed (for example without JVM access).
    """
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        total = 0
        for p in paths:
            path = jvm.org.apache.hadoop.fs.Path(p)
            fs = path.getFileSystem(conf)
            if fs.exists(path):
                total += fs.getContentSummary(path).getLength()
        return total
    except Exception:
        return None


def size_shuffles(spark: SparkSession, paths: list[str]) -> int | None:
    """Set the initial shuffle partition count from the size of the inputs.

    One partition per 16 MB of input, never fewer than
    ``spark.sql.shuffle.partitions`` or the cluster's default parallelism;
    small ones are merged to at most 16 MB.  Values set explicitly by the
    user are left alone.  Returns the count in force, or None when it was
    left unchanged.
    """
    if not spark.conf.get(MERGED_SIZE_KEY, None):
        spark.conf.set(MERGED_SIZE_KEY, str(MERGED_PARTITION_BYTES))
    if spark.conf.get(INITIAL_PARTITIONS_KEY, None) and not getattr(
            spark, "_cartonledger_sized", False):
        return None
    size = input_bytes(spark, paths)
    if size is None:
        return None
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    wanted = math.ceil(size / INPUT_BYTES_PER_SHUFFLE_PARTITION)
    count = max(configured, spark.sparkContext.defaultParallelism, wanted)
    spark.conf.set(INITIAL_PARTITIONS_KEY, str(count))
    spark._cartonledger_sized = True
    return count


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder named by ``spark.checkpoint.dir``.

    Intermediate tables and reliable checkpoints go here, never to a
    machine-local temporary folder.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) that every executor can reach")
    return found.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session.

    Executors run the Arrow-batched Python steps (workbook decoding and
    writing); the package is zipped once per SparkContext on the driver and
    distributed with ``addPyFile``, as ``--py-files`` would do.
    """
    sc = spark.sparkContext
    if getattr(sc, "_cartonledger_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    bundle = os.path.join(tempfile.mkdtemp(prefix="cartonledger-pkg-"), "cartonledger.zip")
    with zipfile.ZipFile(bundle, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(bundle)
    sc._cartonledger_shipped = True
