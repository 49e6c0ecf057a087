"""Packing of documents into training sequences by power-of-two decomposition.

Concatenating documents and cutting every N tokens trains on sequences that mix
unrelated documents. Here each document is cut into pieces whose lengths are
powers of two (the binary digits of its length, after as many full sequences as
fit), and every piece is a sequence of its own. Pieces of one length form a
bucket, from which batches of equal shape are drawn: nothing is padded and no
sequence crosses a document's border.

A document never needs another one, so packing takes one pass without a
shuffle, however uneven the documents are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.bpe import LibraryEncoder, encoder_of, read_tokenizer

MAX_TOKENS = 1024
END_OF_DOCUMENT = 0


def piece_lengths(n: int, longest: int = MAX_TOKENS) -> list[int]:
    """Powers of two, largest first, that add up to `n`; none is above `longest` (itself a power of two)."""
    full, rest = divmod(n, longest)
    return [longest] * full + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    key: str = "doc_id",
    text: str = "text",
    longest: int = MAX_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """One row per sequence: the key, start, length, doc_tokens, ids, bucket, sequence_id and offset.

    `ids` holds little-endian unsigned 32-bit token ids, `start` the document's
    ids before them, `bucket` the binary logarithm of `length`. Every document
    ends with `end_id`, so a null or empty text gives one sequence of one
    token. Repeated rows are packed once each, under different sequence ids.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(LibraryEncoder, shared.value)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                row, start, length, total, ids = [], [], [], [], []
                for k, value in enumerate(part.column("_text").to_pylist()):
                    coded = encoder.encode(value) + end
                    at, n = 0, len(coded) // 4
                    for size in piece_lengths(n, longest):
                        row.append(k)
                        start.append(at)
                        length.append(size)
                        total.append(n)
                        ids.append(coded[4 * at : 4 * (at + size)])
                        at += size
                longs = [pa.array(x, pa.int64()) for x in (start, length, total)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(key).take(pa.array(row, pa.int64())), *longs, pa.array(ids, pa.binary())],
                    names=[key, "start", "length", "doc_tokens", "ids"],
                )

    kind = docs.schema[key].dataType.simpleString()
    pieces = docs.select(key, F.col(text).alias("_text")).mapInArrow(
        run, f"`{key}` {kind}, start long, length long, doc_tokens long, ids binary"
    )
    return pieces.select(
        "*",
        F.log2("length").cast("int").alias("bucket"),
        F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write packed sequences with one folder per bucket, so that a trainer reads batches of equal shape."""
    sequences.write.partitionBy("bucket").parquet(path)


def sequence_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Where each piece of each document went, with a CRC-32 of its ids in place of the ids."""
    packed = pack(docs, tokenizer_path)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "bucket"
    )
