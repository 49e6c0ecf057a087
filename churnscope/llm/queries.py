"""The corpus operators as jobs over a folder of tables: (spark, data_dir) to DataFrame.

Tokenizer files are taken from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm import bpe, language, lexical, lines, neardup, packing, pii, quality, search, tokenfiles, warc


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of at most 1024 tokens, cut from all documents."""
    return packing.sequence_digests(read(spark, data_dir, "documents"), tokenizer_path())


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return search.nearest_vectors(read(spark, data_dir, "embeddings"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies of every document."""
    return neardup.near_duplicates(read(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, encoded and decoded, as digests."""
    return bpe.token_digests(read(spark, data_dir, "documents"), tokenizer_path())


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document."""
    return pii.span_report(read(spark, data_dir, "documents"))


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier place holds."""
    return lines.remove_repeats(read(spark, data_dir, "documents").select("doc_id", "text"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document, with cutoffs proven on the labelled ones."""
    judged = quality.judged_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; one in five is held out from learning."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    prototypes = language.learn(docs.filter(~held_out))
    return language.predict(docs.select("doc_id", held_out.alias("held_out"), "text"), prototypes).drop("text")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page as read back from the archives that it was written to."""
    return warc.archived_pages(read(spark, data_dir, "pages"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that share most with each benchmark item, to find test questions in a corpus."""
    return lexical.rank_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in bit-packed token files, as read back from them."""
    return tokenfiles.token_file_digests(read(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
