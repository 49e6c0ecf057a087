"""Exact search for the k vectors with the highest inner product, by histogram selection.

Sorting all scores of a query, or keeping a list of the best in every task, is
not needed to find the k-th highest score: a histogram of all scores tells in
which bin it lies, a finer histogram of that bin narrows it down, and after a
few rounds the bin is one integer wide. A last pass keeps the scores at or above
it, and ties go to the smaller id. Every round scores all vectors again, which
costs a matrix product, and moves only counts.

Queries are taken in blocks of bounded size, each against all vectors.
Components are turned into integers first, so scores are exact and equal on
every machine.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.sources.storage import run_dir

SCALE = 256
BINS = 1024
QUERY_BLOCK = 2048  # queries scored together: their histograms take 8 MB in a task
_EXACT = 2.0**53  # integers that doubles hold exactly


def usable(vector: Column) -> Column:
    """True for vectors without null, infinite or undefined components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(math.inf))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Integer components as doubles, one row per vector, cut or filled with zeros to `width`."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False) * float(SCALE))
    if (sizes == width).all():
        return flat.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width))
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    inside = place < width
    out[row[inside], place[inside]] = flat[inside]
    return out


class QueryBlock:
    """Queries that are scored together, and for each the part of the score range where its k-th score lies."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray, bound: int):
        self.ids, self.matrix, self.bound = ids, matrix, bound
        self.low = np.full(len(ids), -bound, dtype=object if bound >= _EXACT else np.int64)
        self.above = np.zeros(len(ids), dtype=np.int64)  # scores beyond the range

    def scores(self, ids: np.ndarray, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Integer scores (query x vector), and which of them count: all but a query with itself."""
        other = as_matrix(vectors, self.matrix.shape[1])
        if self.bound < _EXACT:
            scores = np.rint(self.matrix @ other.T).astype(np.int64)
        else:
            whole = np.vectorize(int, otypes=[object])
            scores = whole(self.matrix) @ whole(other).T if other.size else np.zeros((len(self.ids), len(ids)), dtype=object)
        return scores, self.ids[:, None] != ids[None, :]


def histogram(rows: DataFrame, block: QueryBlock, step: int, k: int) -> DataFrame:
    """Counts `n` by (query, above, bin) of the scores in each query's range; bins are `step` wide.

    A task leaves out the bins below its own k-th highest score, because the
    k-th highest of all scores cannot lie there.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(block.ids), BINS), dtype=np.int64)
        base = np.arange(len(block.ids))[:, None] * BINS
        for ids, vectors in parts(batches):
            scores, valid = block.scores(ids, vectors)
            bins = (scores - block.low[:, None]) // step
            valid &= (bins >= 0) & (bins < BINS)
            counts += np.bincount((base + bins)[valid].astype(np.int64), minlength=counts.size).reshape(counts.shape)
        higher = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
        query, place = np.nonzero((counts > 0) & (higher < k))
        columns = {"query": query, "above": block.above[query], "bin": place, "n": counts[query, place]}
        yield pa.RecordBatch.from_pydict({name: pa.array(c, pa.int64()) for name, c in columns.items()})

    return rows.mapInArrow(run, "query long, above long, bin long, n long").groupBy("query", "above", "bin").agg(F.sum("n").alias("n"))


def narrow(rows: DataFrame, block: QueryBlock, step: int, k: int) -> None:
    """Move each query's range to the bin of its k-th highest score, or of its lowest if it has fewer than k."""
    higher = F.sum("n").over(Window.partitionBy("query").orderBy(F.desc("bin"))) - F.col("n")
    reached = histogram(rows, block, step, k).withColumn("higher", higher).filter(F.col("above") + F.col("higher") < k)
    for row in reached.groupBy("query").agg(F.min("bin").alias("bin"), F.max("higher").alias("higher")).collect():
        block.low[row["query"]] += row["bin"] * step
        block.above[row["query"]] += row["higher"]


def best_of(query: np.ndarray, score: np.ndarray, vec: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best entries of each query: high scores first, then small ids."""
    order = np.lexsort((vec, -score, query))
    first = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - first < k]


def select(rows: DataFrame, block: QueryBlock, k: int) -> DataFrame:
    """The k best of each query, once its range is down to its k-th highest score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, np.int64), np.zeros(0, block.low.dtype), np.zeros(0, np.int64)]
        for ids, vectors in parts(batches):
            scores, valid = block.scores(ids, vectors)
            query, place = np.nonzero(valid & (scores >= block.low[:, None]))
            kept = [np.concatenate(pair) for pair in zip(kept, (query, scores[query, place], ids[place]))]
            best = best_of(*kept, k)
            kept = [column[best] for column in kept]
        limits = np.iinfo(np.int64)
        columns = {"query_id": block.ids[kept[0]], "vec_id": kept[2], "score": np.clip(kept[1], limits.min, limits.max).astype(np.int64)}
        yield pa.RecordBatch.from_pydict({name: pa.array(c, pa.int64()) for name, c in columns.items()})

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = rows.mapInArrow(run, "query_id long, vec_id long, score long").withColumn("rank", F.row_number().over(order))
    return found.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Ids and vectors in runs short enough that their scores with a query block stay small."""
    for batch in batches:
        for first in range(0, batch.num_rows, 1024):
            part = batch.slice(first, 1024)
            yield part.column("_id").to_numpy(zero_copy_only=False), part.column("_vector")


def top_k(vectors: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each query the k other vectors of highest integer inner product: query_id, rank, vec_id, score.

    Every component x counts as floor(256 * x). Ties go to the smaller id; a
    query with fewer than k others gets them all. Rows with a null id, a null
    vector, or a null, infinite or undefined component take no part. Of vectors
    of unequal length the shorter counts as filled up with zeros. If an id
    comes twice, each row is a candidate, the smaller vector is the query, and
    neither is compared with the id itself. Scores beyond 64 bits are cut to
    the largest number.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).cast("long").alias("_id"), F.col(vector).cast("array<double>").alias("_vector"), is_query.alias("_query"))
    rows = rows.filter(F.col("_id").isNotNull() & usable(F.col("_vector")))
    queries = rows.filter("_query").groupBy("_id").agg(F.min("_vector").alias("_vector"))
    rows = rows.select("_id", "_vector")
    # No inner product is larger than the largest squared length; a component's floor is off by less than one.
    length2 = F.aggregate("_vector", F.lit(0.0), lambda total, x: total + F.pow(F.abs(x) * SCALE + 1, F.lit(2.0)))
    bound = int(rows.agg(F.max(length2)).first()[0] or 0) + 1
    rounds = max(1, math.ceil(math.log(2 * bound + 1, BINS) - 1e-9))

    schema = "query_id long, rank int, vec_id long, score long"
    path = f"{run_dir(spark)}/search-{uuid.uuid4().hex}"
    spark.createDataFrame([], schema).write.parquet(path)
    blocks = math.ceil(queries.count() / QUERY_BLOCK)
    for number in range(blocks):
        own = queries.filter(F.pmod(F.xxhash64("_id"), F.lit(blocks)) == number).toArrow().combine_chunks()
        if not own.num_rows:
            continue
        listed = own.column("_vector").combine_chunks()
        width = max(listed.value_lengths().to_pylist())
        block = QueryBlock(own.column("_id").to_numpy(), as_matrix(listed, width), bound)
        for r in range(rounds - 1, -1, -1):
            narrow(rows, block, BINS**r, k)
        select(rows, block, k).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def nearest_vectors(embeddings: DataFrame) -> DataFrame:
    """The five nearest vectors of every fiftieth one (vec_id divisible by 50)."""
    return top_k(embeddings, F.col("vec_id") % 50 == 0, 5)
