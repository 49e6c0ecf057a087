"""Ranked lexical search for many queries at once, exact, with a dual-tree search.

Documents are scored against every item (a query text) by weighted term
frequencies: rare terms weigh more, further occurrences and long documents less.
All arithmetic is in integers, so scores do not depend on the order of sums.

Comparing every item with every document is wasteful. Both are put into
hierarchies whose nodes hold the largest value of each coordinate: for documents
the contribution of each term, for items its weight. The product of two nodes'
maxima is at least the score of any pair below them. If it stays under the
weakest k-th score found so far for the node's items, the whole batch of pairs is
skipped; otherwise both nodes are opened.

Steps: one pass counts the terms of all documents that occur in an item and
writes them; document frequencies come from that table; then every task searches
its documents, and the tasks' best are ranked. Items are taken in groups of
bounded size, each against all documents.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.sources.storage import run_dir, write_and_read

#: Terms, in lower-cased UTF-8: digits, letters, and all characters beyond ASCII.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
NO_TERM = re.compile(rb"[^0-9a-z\x80-\xff]")
#: Longer texts are read in pieces of about this many bytes.
PIECE = 1 << 20
#: Bytes of item text in a group (all of it goes to every task) and in a tree (one matrix).
GROUP_BYTES, TREE_BYTES = 32 << 20, 64 << 10
FAN = 8
#: Numbers in a task's matrix of documents.
CELLS = 1 << 22
_LAST = np.iinfo(np.int64).max


def term_counts(text: bytes | None) -> Counter[bytes]:
    """How often each term occurs in a UTF-8 text."""
    data, counts, at = (text or b"").lower(), Counter(), 0
    while at < len(data):
        gap = NO_TERM.search(data, at + PIECE)
        stop = gap.start() if gap else len(data)
        counts.update(TERM.findall(data, at, stop))
        at = stop
    return counts


def maxima(rows: np.ndarray) -> np.ndarray:
    """The largest values of every FAN neighbouring rows."""
    return np.maximum.reduceat(rows, np.arange(0, len(rows), FAN))


def hierarchy(rows: np.ndarray) -> list[np.ndarray]:
    """The rows, then level by level the maxima of FAN nodes, up to a single node."""
    levels = [rows]
    while len(levels[-1]) > 1:
        levels.append(maxima(levels[-1]))
    return levels


def by_likeness(rows: np.ndarray) -> np.ndarray:
    """An order that puts similar rows side by side: halve along the main direction until a node is left."""
    if len(rows) <= FAN:
        return np.arange(len(rows))
    centred = rows - rows.mean(axis=0)
    order = np.argsort(np.linalg.eigh(centred @ centred.T)[1][:, -1], kind="stable")
    half = max(FAN, len(rows) // 2 // FAN * FAN)
    return np.concatenate([part[by_likeness(rows[part])] for part in (order[:half], order[half:])])


@dataclass
class ItemTree:
    """Items of one tree: their numbers, their terms, and the term weights of items and of nodes above them."""

    items: np.ndarray
    terms: np.ndarray
    levels: list[np.ndarray]


def build_tree(items: list[tuple[int, dict[int, int]]], weight: np.ndarray) -> ItemTree:
    """A tree of items given as (number, occurrences by term)."""
    terms = np.unique(np.concatenate([np.fromiter(counts, np.int64, len(counts)) for _, counts in items]))
    rows = np.zeros((len(items), len(terms)), dtype=np.int64)
    for k, (_, counts) in enumerate(items):
        column = np.searchsorted(terms, np.fromiter(counts, np.int64, len(counts)))
        rows[k, column] = np.fromiter(counts.values(), np.int64, len(counts)) * weight[terms[column]]
    # A contribution is at most a million. Doubles are exact, and fast, below 2**53.
    if float(rows.sum(axis=1, dtype=np.float64).max()) * 1e6 < 2.0**53:
        rows = rows.astype(np.float64)
    length = np.linalg.norm(rows.astype(np.float64), axis=1, keepdims=True)
    order = by_likeness(rows / np.maximum(length, 1))
    return ItemTree(np.array([number for number, _ in items])[order], terms, hierarchy(rows[order]))


class Best:
    """The k best documents of each item so far: highest scores, then smallest ids."""

    def __init__(self, n_items: int, k: int):
        self.score = np.zeros((n_items, k), dtype=np.int64)
        self.doc = np.full((n_items, k), _LAST)

    def weakest(self, items: np.ndarray) -> np.ndarray:
        """The score that a document needs to enter each item's list."""
        return np.maximum(self.score[items, -1], 1)

    def add(self, items: np.ndarray, scores: np.ndarray, docs: np.ndarray) -> None:
        better = (scores >= self.weakest(items)[:, None]).any(axis=1)
        items, scores = items[better], scores[better]
        if len(items):
            score = np.concatenate([self.score[items], scores], axis=1)
            doc = np.concatenate([self.doc[items], np.broadcast_to(docs, scores.shape)], axis=1)
            order = np.lexsort((doc, -score), axis=1)[:, : self.score.shape[1]]
            self.score[items], self.doc[items] = np.take_along_axis(score, order, 1), np.take_along_axis(doc, order, 1)


def search(tree: ItemTree, rows: np.ndarray, docs: np.ndarray, best: Best) -> int:
    """Enter documents (ids and rows of contributions to the tree's terms) into the lists; returns the number of scores computed."""
    # Documents that suit the same items stand together, so that their maxima stay low.
    groups = next(level for level in tree.levels if len(level) <= 32)
    suits = rows @ groups.T
    order = np.lexsort((suits.max(axis=1), suits.argmax(axis=1)))
    rows, docs = rows[order], docs[order]
    levels = hierarchy(rows)
    weakest = [best.weakest(tree.items)]
    for _ in tree.levels[1:]:
        weakest.append(np.minimum.reduceat(weakest[-1], np.arange(0, len(weakest[-1]), FAN)))

    top_item, top_doc = len(tree.levels) - 1, len(levels) - 1
    open_pairs, bound = np.ones((1, 1), dtype=bool), np.zeros((1, 1))
    for level in range(max(top_item, top_doc - 1), -1, -1):
        # Leaves of the search are single items and the lowest nodes of documents.
        at_item, at_doc = min(level, top_item), min(level + 1, top_doc)
        item_nodes, doc_nodes = tree.levels[at_item], levels[at_doc]
        if open_pairs.shape[0] != len(item_nodes):
            open_pairs = np.repeat(open_pairs, FAN, axis=0)[: len(item_nodes)]
        if open_pairs.shape[1] != len(doc_nodes):
            open_pairs = np.repeat(open_pairs, FAN, axis=1)[:, : len(doc_nodes)]
        grid = np.ix_(open_pairs.any(axis=1), open_pairs.any(axis=0))
        bound = np.zeros(open_pairs.shape, dtype=rows.dtype)
        bound[grid] = item_nodes[grid[0].ravel()] @ doc_nodes[grid[1].ravel()].T
        open_pairs &= bound >= weakest[at_item][:, None]

    scored = 0
    size = FAN if top_doc else 1
    promising = np.where(open_pairs, bound, 0).max(axis=0)
    for node in np.argsort(-promising, kind="stable"):
        items = np.flatnonzero(open_pairs[:, node])
        items = items[bound[items, node] >= best.weakest(tree.items[items])]
        if len(items):
            part = slice(node * size, (node + 1) * size)
            scores = (tree.levels[0][items] @ rows[part].T).astype(np.int64)
            best.add(tree.items[items], scores, docs[part])
            scored += scores.size
    return scored


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document (_id, _text): its number of terms `n`, and those in the vocabulary with their occurrences."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            total, terms, times = [], [], []
            for text in batch.column("_text"):
                counts = term_counts(text.as_py())
                found = [(known[t], counts[t]) for t in counts.keys() & known.keys()]
                total.append(counts.total())
                terms.append([t for t, _ in found])
                times.append([c for _, c in found])
            columns = [batch.column("_id"), pa.array(total, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["_id", "n", "terms", "times"])

    return docs.mapInArrow(run, "_id long, n long, terms array<int>, times array<long>")


def search_group(docs: DataFrame, items: list[tuple[object, Counter[bytes]]], k: int) -> DataFrame:
    """The k best documents of each task for every item (key, term counts): item, _id, score."""
    spark = docs.sparkSession
    vocabulary = {term: n for n, term in enumerate(sorted({t for _, counts in items for t in counts}))}
    counted = write_and_read(count_terms(docs, vocabulary), f"search-terms-{uuid.uuid4().hex}")
    size = counted.agg(F.count(F.when(F.col("n") > 0, 1)).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    held = np.zeros(len(vocabulary), dtype=np.int64)
    held[holding.column("term").to_numpy()] = holding.column("count").to_numpy()
    weight = np.array([math.floor(1000 * math.log((2 * size["docs"] + 2) / (2 * int(df) + 1))) for df in held], dtype=np.int64)

    trees, waiting, held_bytes = [], [], 0
    for number, (_, counts) in enumerate(items):
        if counts:
            waiting.append((number, {vocabulary[t]: c for t, c in counts.items()}))
            held_bytes += sum(map(len, counts))
        if waiting and (held_bytes >= TREE_BYTES or number == len(items) - 1):
            trees.append(build_tree(waiting, weight))
            waiting, held_bytes = [], 0
    if waiting:
        trees.append(build_tree(waiting, weight))
    shared = spark.sparkContext.broadcast(trees)
    n_docs, n_terms, n_items = size["docs"], max(size["terms"], 1), len(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(n_items, k)
        for batch in batches:
            ids = batch.column("_id").fill_null(_LAST).to_numpy()
            bounds = batch.column("terms").offsets.to_numpy()
            term, times = batch.column("terms").values.to_numpy(), batch.column("times").values.to_numpy()
            length = 75 + 25 * batch.column("n").to_numpy() * n_docs // n_terms
            doc = np.repeat(np.arange(len(ids)), np.diff(bounds))
            term, times = term[bounds[0] : bounds[-1]], times[bounds[0] : bounds[-1]]
            value = 1_000_000_000 * times // (1000 * times + 12 * length[doc])
            for tree in shared.value:
                column = np.minimum(np.searchsorted(tree.terms, term), len(tree.terms) - 1)
                own = np.flatnonzero(tree.terms[column] == term)
                step = max(FAN, CELLS // len(tree.terms))
                for first in range(0, len(ids), step):
                    part = own[np.searchsorted(doc[own], first) : np.searchsorted(doc[own], first + step)]
                    rows = np.zeros((min(step, len(ids) - first), len(tree.terms)), dtype=tree.levels[0].dtype)
                    rows[doc[part] - first, column[part]] = value[part]
                    search(tree, rows, ids[first : first + step], best)
        item, place = np.nonzero(best.score)
        yield pa.RecordBatch.from_pydict(
            {"item": pa.array(item, pa.int64()), "_id": pa.array(best.doc[item, place]), "score": pa.array(best.score[item, place])}
        )

    return counted.mapInArrow(run, "item long, _id long, score long")


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 20, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """For each item its k highest-scoring documents: the item's key, rank (from 1), the document's key, score.

    Terms are runs of letters, digits and characters beyond ASCII; only A-Z are
    lower-cased. Scores are above 0; equal ones go by ascending document key, a
    null key last. An item without terms (null or empty text) or without hits
    has no rows. Repeated rows of either table count separately.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("_id"), F.col(text).cast("binary").alias("_text"))
    wanted = items.select(F.col(item_key).alias("_item"), F.coalesce(F.col(item_text), F.lit("")).cast("binary").alias("_text"))
    size = wanted.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    groups = math.ceil(size / GROUP_BYTES)
    kind = items.schema[item_key].dataType.simpleString()
    path = f"{run_dir(spark)}/ranked-{uuid.uuid4().hex}"
    schema = f"`{item_key}` {kind}, rank int, `{key}` long, score long"
    spark.createDataFrame([], schema).write.parquet(path)
    for number in range(groups):
        part = wanted.filter(F.pmod(F.xxhash64("_item", "_text"), F.lit(groups)) == number).collect()
        if not part:
            continue
        found = search_group(rows, [(r["_item"], term_counts(r["_text"])) for r in part], k)
        keys = spark.createDataFrame([(n, r["_item"]) for n, r in enumerate(part)], f"item long, `{item_key}` {kind}")
        rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "_id"))
        best = found.withColumn("rank", rank).filter(F.col("rank") <= k).join(keys, "item")
        best.select(item_key, "rank", F.nullif("_id", F.lit(int(_LAST))).alias(key), "score").write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
