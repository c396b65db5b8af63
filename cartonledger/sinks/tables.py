"""Parquet table writes: replace, partition overwrite, staged copies, and tables kept in parts.

A table kept in parts never changes stored files.  A write adds a part, which counts once it
is complete, so a stopped write leaves the table as it was and is simply done again.

Paths are plain Hadoop paths (HDFS, S3, local), so the same code writes to
whatever shared storage the cluster uses.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartonledger.session import fresh_path


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """True when something is stored at ``path``."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def _list(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def matching(spark: SparkSession, patterns: list[str]) -> list[str]:
    """Those of the patterns (``*`` for any name) that something stored matches."""
    found = []
    for pattern in patterns:
        fs, hpath = _fs_path(spark, pattern)
        if len(fs.globStatus(hpath) or []):
            found.append(pattern)
    return found


def write_replace(df: DataFrame, path: str, partitions: list[str] | None = None) -> None:
    """Write ``df`` as the whole content of ``path``, partitioned if asked."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partitions:
        writer = writer.partitionBy(*partitions)
    writer.parquet(path)


def write_partitions(df: DataFrame, path: str, partitions: list[str]) -> None:
    """Replace exactly the partitions present in ``df``; keep all others."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(path))


def add_partitions(df: DataFrame, path: str, partitions: list[str]) -> None:
    """Add the partitions of ``df``, none of which ``path`` has yet."""
    df.write.mode("append").partitionBy(*partitions).parquet(path)


def stage(df: DataFrame, name: str, partitions: list[str] | None = None) -> DataFrame:
    """Materialise ``df`` as a table in the shared checkpoint folder.

    Cuts the lineage (a lost executor recomputes from the staged files, not
    from the raw inputs) and lets later steps reuse the result.  Steps that
    take one value of ``partitions`` at a time read its files only.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    if partitions:
        df.hint("rebalance", *partitions).write.partitionBy(*partitions).parquet(path)
    else:
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def next_version(spark: SparkSession, path: str) -> str:
    """The folder for the next numbered version under ``path``."""
    versions = [int(n.split("=", 1)[1]) for n in _list(spark, path) if n.startswith("v=")]
    return f"{path}/v={max(versions, default=0) + 1}"


def write_version(df: DataFrame, path: str) -> None:
    """Write ``df`` as the next numbered version under ``path``."""
    df.write.parquet(next_version(df.sparkSession, path))


def _complete(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders under ``path`` whose write was finished."""
    return [n for n in _list(spark, path) if exists(spark, f"{path}/{n}/_SUCCESS")]


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest completed version under ``path``; None without one."""
    done = [int(n.split("=", 1)[1]) for n in _complete(spark, path) if n.startswith("v=")]
    return f"{path}/v={max(done)}" if done else None


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest completed version written by ``write_version``; None without one."""
    folder = latest_version(spark, path)
    return spark.read.parquet(folder) if folder else None


def add_part(df: DataFrame, path: str) -> None:
    """Add the rows of ``df`` to the table at ``path``, all of them or none."""
    df.write.parquet(f"{path}/part-{uuid.uuid4().hex}")


def read_parts(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The rows of all complete parts; None while there is none."""
    parts = [f"{path}/{n}" for n in _complete(spark, path)]
    return spark.read.schema(schema).parquet(*parts) if parts else None


WEEK_KEY = ["branch_id", "week"]


def read_week_index(spark: SparkSession, path: str) -> DataFrame | None:
    """The branch-weeks of a table kept by ``write_weeks``, with the ``part`` that holds each."""
    return read_latest(spark, f"{path}/index")


def write_weeks(rows: DataFrame, path: str, index: DataFrame) -> None:
    """Replace whole branch-weeks of the table at ``path``.

    ``index`` lists every branch-week that the table has from now on.  Those with a null
    ``part`` are taken from ``rows`` (a week without rows there becomes empty), the others
    stay in the part named.  Weeks that ``index`` lacks are gone.  Readers see the change when
    the index is complete.  Parts that the index no longer names can be deleted at leisure.
    """
    part = f"part-{uuid.uuid4().hex}"
    (rows.hint("rebalance", *WEEK_KEY).write.partitionBy(*WEEK_KEY)
     .parquet(f"{path}/rows/part={part}"))
    write_version(index.withColumn("part", F.coalesce("part", F.lit(part))), f"{path}/index")


def read_weeks(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current rows of a table kept by ``write_weeks``; none before its first write."""
    index = read_week_index(spark, path)
    if index is None:
        return spark.createDataFrame([], schema)
    stored = T.StructType([*schema.fields, T.StructField("part", T.StringType())])
    return (spark.read.schema(stored).parquet(f"{path}/rows")
            .join(index, [*WEEK_KEY, "part"], "left_semi").select(*schema.names))
