"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, documents, input_folder)`` and returns a DataFrame that is
written before the next stage reads it; all but the last keep the documents' columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartonledger.llm.batches import ROW_KEY, keyed, stage, without
from cartonledger.llm.identifiers import redact_documents
from cartonledger.llm.leaks import find_leaks
from cartonledger.llm.near_copies import group_near_copies
from cartonledger.llm.packing import pack_documents
from cartonledger.llm.quality import judge_quality
from cartonledger.llm.queries import PIECE_VOCABULARY, WORD_VOCABULARY, table, vocabulary


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return without(docs, judge_quality(docs, vocabulary(PIECE_VOCABULARY)).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies: the one with the smallest id.

    Of repeated rows one stays; rows with a null id stay when their text has no copy.
    """
    groups = group_near_copies(docs).where("component_id is null or component_id = doc_id")
    keys = groups.select(F.coalesce("doc_id", F.lit(-1)).alias("row_doc"), "row_text").distinct()
    return (keyed(docs).join(keys, ROW_KEY, "left_semi").dropDuplicates(ROW_KEY)
            .select(*(F.col(f"`{c}`") for c in docs.columns)))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark item."""
    leaks = find_leaks(docs, table(spark, sf_dir, "benchmark"))
    return without(docs, leaks.withColumn("row_doc", F.coalesce("doc_id", F.lit(-1))))


def redact_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal identifiers replaced by their kind."""
    return redact_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 4096."""
    return pack_documents(docs, vocabulary(WORD_VOCABULARY), with_ids=True)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal identifiers", redact_identifiers),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of the input folder."""
    docs = table(spark, sf_dir, "documents")
    for name, function in STAGES[:-1]:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
