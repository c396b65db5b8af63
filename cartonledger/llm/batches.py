"""Shared helpers: Arrow batch mapping, exact word splitting and rolling hashes.

Words are cut on UTF-8 bytes: ``bytes.split()`` splits on exactly U+0020 and
U+0009 to U+000D, and ``bytes.lower()`` folds exactly A to Z.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartonledger.session import fresh_path, ship_package

ARROW_TYPES = {
    "int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "float": pa.float32(),
    "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary(),
    "array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()), "array<string>": pa.list_(pa.string()),
}

# Bytes of one batch handed to the row functions; long texts arrive in smaller groups.
SLICE_BYTES = 8 * 1024 * 1024


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each piece holds about ``SLICE_BYTES`` at most."""
    for batch in batches:
        parts = max(1, min(batch.num_rows, -(-batch.nbytes // SLICE_BYTES)))
        step = -(-batch.num_rows // parts) if batch.num_rows else 1
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def map_batches(df: DataFrame, start: Callable, ddl: str) -> DataFrame:
    """Apply Python code to the rows of ``df`` in Arrow batches.

    ``start()`` runs once per task and returns a function from the batch's
    columns (lists, in the order of ``df.columns``) to the output columns.
    ``ddl`` names the output columns as ``name type, ...``.
    """
    ship_package(df.sparkSession)
    fields = [part.strip().split(" ", 1) for part in ddl.split(", ")]
    schema = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in fields])

    def run(batches):
        work = start()
        for batch in slices(batches):
            out = work(*(column.to_pylist() for column in batch.columns))
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, field.type) for values, field in zip(out, schema, strict=True)],
                schema=schema)

    return df.mapInArrow(run, ddl)


@lru_cache(maxsize=1)
def worker_model(load: Callable, path: str):
    """The model a Python worker keeps between tasks; loading another one frees it."""
    return load(path)


# Spark setting that deletes the shuffle files of a query when the query ends.
DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder of ``spark.checkpoint.dir`` and read it back.

    Later steps then restart from these files when an executor is lost, so the shuffle
    files that led to them are deleted at once.
    """
    spark, path = df.sparkSession, fresh_path(df.sparkSession, name)
    before = spark.conf.get(DELETE_SHUFFLES, "false")
    spark.conf.set(DELETE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DELETE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def utf8(column: str) -> F.Column:
    """The text as UTF-8 bytes; null becomes empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hash of each word, the same on every machine."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that their order and low bits are random."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def window_hashes(hashes: np.ndarray, size: int, base: int = BASE) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, from the words' hashes."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    if size <= 16:
        total = np.zeros(count, np.uint64)
        for i in range(size):
            total = total * np.uint64(base) + hashes[i:i + count]
        return mix(total)
    half = size // 2
    left = window_hashes(hashes, half, base)[:count]
    right = window_hashes(hashes, size - half, base)[half:half + count]
    return mix(left * np.uint64(base) + right)


def keyed(documents: DataFrame) -> DataFrame:
    """Add ``row_doc`` and ``row_text``, which tell rows apart even where ids repeat or are null."""
    return documents.withColumns({"row_doc": F.coalesce("doc_id", F.lit(-1)),
                                  "row_text": F.xxhash64("text")})


ROW_KEY = ["row_doc", "row_text"]


def without(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose key is not among ``rejected`` (``ROW_KEY`` columns)."""
    marks = rejected.select(*(F.col(c).alias(f"rejected_{c}") for c in ROW_KEY)).distinct()
    rows = documents.withColumns({"rejected_key_doc": F.coalesce("doc_id", F.lit(-1)),
                                  "rejected_key_text": F.xxhash64("text")})
    kept = rows.join(marks, (F.col("rejected_key_doc") == F.col("rejected_row_doc"))
                     & (F.col("rejected_key_text") == F.col("rejected_row_text")), "left_anti")
    return kept.select(*(F.col(f"`{c}`") for c in documents.columns))
