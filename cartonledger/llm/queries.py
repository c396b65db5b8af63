"""The corpus operators applied to the tables of an input folder.

Each function takes ``(spark, input_folder)``, reads ``documents``, ``pages`` or
``benchmark`` there and returns one result table.  Tokenizer files are taken from the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartonledger.llm.fill_in_middle import fill_in_middle, restored_text
from cartonledger.llm.html_extraction import extract_main_text
from cartonledger.llm.identifiers import KINDS, find_identifiers
from cartonledger.llm.language import identify_languages, prototypes
from cartonledger.llm.leaks import find_leaks
from cartonledger.llm.licences import scan_licences
from cartonledger.llm.manifest import prove_documents
from cartonledger.llm.near_copies import group_near_copies
from cartonledger.llm.packing import pack_documents
from cartonledger.llm.quality import judge_quality
from cartonledger.llm.repeats import remove_repeats
from cartonledger.llm.token_counts import count_tokens
from cartonledger.llm.urls import judge_urls

WORD_VOCABULARY, PIECE_VOCABULARY = "word_bpe_49k.json", "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.json"

# Site sections to keep or leave out, whatever the model says of the host.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
             "net/es/": "block", "net/fr/": "block"}


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document piece in training sequences of 4096 tokens."""
    return pack_documents(table(spark, folder, "documents"), vocabulary(WORD_VOCABULARY))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(table(spark, folder, "pages"), URL_RULES, vocabulary(WORD_VOCABULARY))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and the quality verdict of every document."""
    return judge_quality(table(spark, folder, "documents"), vocabulary(PIECE_VOCABULARY)).drop("row_doc", "row_text")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark")).drop("row_text")


def _starting(kind: str):
    return lambda span: span.startswith(f"{kind}:")


def personal_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Identifiers typed plainly, as counts and a digest, and all found ones as spans."""
    found = find_identifiers(table(spark, folder, "documents"))
    counts = [F.size(F.filter("plain", _starting(kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(F.concat_ws(",", "plain"), 256).alias("base_sha256"),
                        F.concat_ws(",", "spans").alias("spans"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words left of every document once passages of earlier ones are gone, as a digest."""
    kept = remove_repeats(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document by three-word shingles with 90 percent in common."""
    return group_near_copies(table(spark, folder, "documents"), size=3, percent=90).drop("row_text")


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return scan_licences(table(spark, folder, "documents"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(table(spark, folder, "pages"))


def held_out() -> F.Column:
    """A fifth of the documents, by a checksum of their id, that profiles don't learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from four fifths of them."""
    documents = table(spark, folder, "documents")
    found = identify_languages(documents, prototypes(documents.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle example of every document by lines, as digests, with the text rebuilt from it."""
    made = fill_in_middle(table(spark, folder, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored_text(), 256).alias("restored_sha256"))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they are more than 1024."""
    return count_tokens(table(spark, folder, "documents"), vocabulary(BYTE_VOCABULARY))


def tamper_check(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest proof of every document; a seventh of them are presented with a wrong length, to be caught."""
    picked = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    length = F.col("n_chars").cast("long")
    return prove_documents(table(spark, folder, "documents"),
                           {"n_chars": F.when(picked, length + 1).otherwise(length)})
