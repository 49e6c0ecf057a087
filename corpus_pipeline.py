"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again for the next one. All but the last return the
columns of the documents table. The packing stage takes its tokenizer from the
folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm import language, lines, neardup, packing, pii
from churnscope.llm.queries import tokenizer_path
from churnscope.sources.storage import run_dir


def with_text(docs: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """`docs` with the column `text` as its text, the length brought up to date, and only the given columns."""
    changed = docs.withColumn("text", F.col(text))
    if "n_chars" in columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*columns)


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language (no text or no letter) and fill in missing languages.

    Profiles are learned from the documents that say their language. If none
    does, every document is in no language known here; then those with a
    letter stay as they are.
    """
    prototypes = language.learn(docs)
    if not prototypes.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language.predict(docs.select("*", F.col("text").alias("_language_of")), prototypes, "_language_of")
    return found.filter(F.col("lang_pred") != language.UNKNOWN).withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete passages that an earlier document holds; documents stay, even if nothing is left of them."""
    return with_text(lines.remove_repeats(docs), "text", docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies, and one of repeated rows."""
    first = neardup.near_duplicates(docs).filter(F.col("doc_id").eqNullSafe(F.col("class_id"))).select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col("_kept"))).drop("_kept").dropDuplicates(["doc_id", "text"])


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return with_text(pii.scan(docs), "masked", docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut documents into training sequences of power-of-two length."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("language", identify_language),
    ("repeated lines", remove_repeated_lines),
    ("near duplicates", keep_one_of_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed sequences."""
    folder = f"{run_dir(spark)}/pipeline-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for k, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{k}-{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
