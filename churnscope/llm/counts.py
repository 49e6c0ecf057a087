"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

Counting the tokens of a whole corpus again after every change would read all
of it. Instead each batch of changes writes signed rows: a new document adds its
count, a deleted one subtracts what was counted for it, a revised one does both.
Totals are sums of such rows, so a batch costs as much as its own documents.

A batch has a name and is committed once: its rows are written to a folder of
their own, then its name is entered in the log. A batch that broke off is
written anew when it comes again; one that is in the log changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.bpe import LibraryEncoder, encoder_of, read_tokenizer
from churnscope.sources.storage import is_complete

GROUP = ["source", "lang", "tokenizer"]
LEDGER = "doc_id long, source string, lang string, tokenizer string, n_docs long, n_tokens long"
TOTALS = "source string, lang string, tokenizer string, n_docs long, n_tokens long"


def committed(spark: SparkSession, state: str) -> list[str]:
    """Names of the batches in the log."""
    log = f"{state}/log"
    return sorted({r["batch"] for r in spark.read.schema("batch string").parquet(log).collect()}) if is_complete(spark, log) else []


def written(spark: SparkSession, state: str, part: str, schema: str) -> DataFrame:
    """Rows of all committed batches in one part of the state ("ledger" or "totals")."""
    paths = [f"{state}/{part}/{quote(batch, safe='')}" for batch in committed(spark, state)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """`docs` (doc_id, source, lang, deleted, text) with `n_tokens` in place of the text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(LibraryEncoder, shared.value)
        for batch in batches:
            counts = [len(encoder.encode(t.as_py())) // 4 for t in batch.column("text")]
            yield batch.drop_columns(["text"]).append_column("n_tokens", pa.array(counts, pa.int64()))

    return docs.mapInArrow(run, "doc_id long, source string, lang string, deleted boolean, n_tokens long")


def commit(state: str, batch: str, changes: DataFrame, tokenizer_path: str, tokenizer: str) -> bool:
    """Enter a batch of changed documents into the totals of one tokenizer version; False if it was in already.

    `changes` has doc_id, source, lang, text and `deleted`. A document that is
    not deleted replaces whatever was counted for it before; deleting an
    unknown document changes nothing. If a document comes several times in one
    batch, a living row beats a deleted one, then the one with most tokens
    counts. Rows without doc_id are ignored. Null source and lang are groups of
    their own. Batches of one state must be committed one after another.
    """
    spark = changes.sparkSession
    if batch in committed(spark, state):
        return False
    deleted = F.coalesce(F.col("deleted"), F.lit(False))
    rows = changes.filter("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), "source", "lang", deleted.alias("deleted"), F.when(~deleted, F.col("text")).alias("text")
    )
    best = F.max(F.struct(~F.col("deleted"), "n_tokens", "source", "lang", "deleted")).alias("r")
    new = count_tokens(rows, tokenizer_path).groupBy("doc_id").agg(best).select("doc_id", "r.*")

    known = written(spark, state, "ledger", LEDGER).filter(F.col("tokenizer") == tokenizer)
    old = known.groupBy("doc_id", *GROUP).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")).filter("n_docs != 0")
    minus = old.join(rows.select("doc_id").distinct(), "doc_id", "left_semi").select(
        "doc_id", *GROUP, (-F.col("n_docs")).alias("n_docs"), (-F.col("n_tokens")).alias("n_tokens")
    )
    plus = new.filter(~F.col("deleted")).select(
        "doc_id", "source", "lang", F.lit(tokenizer).alias("tokenizer"), F.lit(1).cast("long").alias("n_docs"), "n_tokens"
    )
    folder = quote(batch, safe="")
    plus.unionByName(minus).write.mode("overwrite").parquet(f"{state}/ledger/{folder}")
    signed = spark.read.schema(LEDGER).parquet(f"{state}/ledger/{folder}")
    change = signed.groupBy(*GROUP).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
    change.write.mode("overwrite").parquet(f"{state}/totals/{folder}")
    spark.createDataFrame([(batch,)], "batch string").coalesce(1).write.mode("append").parquet(f"{state}/log")
    return True


def totals(spark: SparkSession, state: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version after all committed batches."""
    summed = written(spark, state, "totals", TOTALS).groupBy(*GROUP)
    return summed.agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")).filter("n_docs != 0")
