"""Stretches of text that repeat themselves, found with an enhanced suffix array.

Generated and scraped texts get stuck: "thank you very much thank you very much
thank you ...". Such a run is a longest stretch of words with a smallest period
q, at least EXPONENT times as long as q. Every run holds exactly one square w w
with |w| = q whose next word breaks the repetition (a branching tandem repeat),
so finding these squares finds all runs.

A suffix array with its table of longest common prefixes (LCP) lists them: an
LCP interval of depth q holds all places that start with the same q words. A
branching square consists of two places of one interval, q words apart, which
go on differently and so lie in different children of it. At least one is
outside the largest child, hence it is enough to look up, for every suffix of
the smaller children, whether the places q words before and after it lie in the
interval (one look at the inverse suffix array each). That makes n log n
look-ups in all, without building a tree. Squares are then rotated to the left
as far as the period holds and those that meet are merged into one run.

Most texts never repeat themselves. In a run each word comes back within q words,
for at least (EXPONENT - 1) * q words in a row; only stretches that satisfy
this get a suffix array.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.texts import text_blocks

MIN_WORDS, EXPONENT = 6, 4

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class _Numbers(dict):
    """Numbers words in the order of their first appearance."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def recurring(symbols: np.ndarray, exponent: int) -> np.ndarray:
    """True for every word that can belong to a run; `symbols` differ between texts.

    A stretch of T words that all come back can hold periods up to
    T / (exponent - 1) only, so words that come back later end it. Ending a
    stretch shortens it, which may end it elsewhere, so this is repeated.
    """
    n = len(symbols)
    placed = np.sort(symbols * n + np.arange(n))
    place = placed % n
    gap = np.full(n, n + 1)
    same = placed[1:] // n == placed[:-1] // n
    gap[place[:-1][same]] = np.diff(place)[same]
    inside = gap <= n
    for _ in range(32):  # stopping early only keeps more words
        edge = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        start, stop = edge[::2], edge[1::2]
        length = np.repeat(stop - start, stop - start)
        here = np.flatnonzero(inside)
        late = gap[here] * (exponent - 1) > length
        if not late.any():
            break
        inside[here[late]] = False
    covered = np.zeros(n + 1, dtype=np.int64)
    np.add.at(covered, start, 1)
    np.add.at(covered, np.minimum(stop + (stop - start) // (exponent - 1), n), -1)
    return np.cumsum(covered[:-1]) > 0


def suffix_ranks(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array, and for each power of two the rank of every place by that many symbols. The last symbol must be unique."""
    n = len(symbols)
    _, rank = np.unique(symbols, return_inverse=True)
    ranks = [rank.astype(np.int32)]
    while True:
        step = 1 << (len(ranks) - 1)
        key = ranks[-1] * np.int64(n + 1)
        key[: max(0, n - step)] += ranks[-1][step:] + 1
        order = np.argsort(key)
        new = np.empty(n, dtype=np.int32)
        new[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
        ranks.append(new)
        if new[order[-1]] == n - 1:
            return order, ranks


def common_prefixes(order: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """Length of the common prefix of each suffix and the one before it in the suffix array (0 for the first)."""
    a, b = order[:-1].copy(), order[1:].copy()
    for k in range(len(ranks) - 1, -1, -1):
        equal = (ranks[k][a] == ranks[k][b]).astype(np.int64) << k
        a += equal
        b += equal
    return np.concatenate([[0], b - order[1:]])


def intervals(lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """LCP intervals: depth, first and last suffix of each, and for every suffix the interval that it splits from the one before (-1: none)."""
    depth, first, last, owner = [0], [0], [len(lcp) - 1], [-1]
    open_intervals = [0]
    for k, common in enumerate(lcp[1:].tolist() + [0], start=1):
        low = k - 1
        while depth[open_intervals[-1]] > common:
            closed = open_intervals.pop()
            last[closed], low = k - 1, first[closed]
        if depth[open_intervals[-1]] < common:
            open_intervals.append(len(depth))
            depth.append(common)
            first.append(low)
            last.append(low)
        owner.append(open_intervals[-1] or -1)
    return np.array(depth), np.array(first), np.array(last), np.array(owner[: len(lcp)])


def small_children(depth: np.ndarray, first: np.ndarray, last: np.ndarray, owner: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Interval and position in the suffix array of every suffix outside the largest child of its interval."""
    split = np.flatnonzero(owner > 0)
    split = split[depth[owner[split]] <= longest]
    wanted = np.unique(owner[split])
    parent = np.concatenate([wanted, owner[split]])
    begin = np.concatenate([first[wanted], split])
    order = np.lexsort((begin, parent))
    parent, begin = parent[order], begin[order]
    end = np.append(begin[1:], 0)
    ends_interval = np.append(parent[1:] != parent[:-1], True) if len(parent) else np.zeros(0, dtype=bool)
    end[ends_interval] = last[parent[ends_interval]] + 1
    size = end - begin
    largest = np.lexsort((-size, parent))
    largest = largest[np.diff(parent[largest], prepend=-1) != 0]
    size[largest] = 0
    place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(begin, size)
    return np.repeat(parent, size), place


def find_runs(symbols: np.ndarray, min_words: int = MIN_WORDS, exponent: int = EXPONENT) -> np.ndarray:
    """Runs in a sequence of numbers, as rows (start, length, period) by start, then period.

    Texts may stand one after another if they share no number.
    """
    none = np.zeros((0, 3), dtype=np.int64)
    kept = np.flatnonzero(recurring(symbols, exponent)) if len(symbols) else []
    if not len(kept):
        return none
    # Separators, each different from all else, end the stretches, so nothing matches across them.
    gaps = np.flatnonzero(np.diff(kept) > 1) + 1
    ends = np.append(gaps, len(kept))
    text = np.insert(symbols[kept], ends, -1 - np.arange(len(ends)))
    origin = np.insert(kept, ends, -1)
    order, ranks = suffix_ranks(text)
    depth, first, last, owner = intervals(common_prefixes(order, ranks))
    longest = int(np.diff(ends, prepend=0).max()) // exponent
    parent, place = small_children(depth, first, last, owner, longest)

    own, period, inverse = order[place], depth[parent], ranks[-1]
    squares = []
    for other in (own + period, own - period):
        there = np.flatnonzero((other >= 0) & (other < len(text)))
        there = there[(inverse[other[there]] >= first[parent[there]]) & (inverse[other[there]] <= last[parent[there]])]
        start = np.minimum(own[there], other[there])
        branching = text[start + period[there]] != text[start + 2 * period[there]]
        squares.append(np.stack([start, period[there]])[:, branching])
    start, period = np.concatenate(squares, axis=1)
    end = start + 2 * period
    for k in range(len(ranks) - 1, -1, -1):  # rotate left by falling powers of two
        back = start - (1 << k)
        can = back >= 0
        can[can] = ranks[k][back[can]] == ranks[k][back[can] + period[can]]
        start = np.where(can, back, start)
    whole = end - start >= np.maximum(min_words, exponent * period)
    start, end, period = start[whole], end[whole], period[whole]
    # A run is also found at multiples of its period; the smallest counts.
    rows = np.lexsort((period, end, start))
    start, end, period = start[rows], end[rows], period[rows]
    new = (np.diff(start, prepend=-1) != 0) | (np.diff(end, prepend=-1) != 0)
    runs = np.stack([origin[start], end - start, period], axis=1)[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def with_runs(docs: DataFrame, text: str = "text", min_words: int = MIN_WORDS, exponent: int = EXPONENT) -> DataFrame:
    """`docs` with `runs`, its periodic stretches, and `collapsed`, the words that remain when each run keeps one period.

    `runs` holds structs (start, length, period), counted in words from 0, by
    start, then period. A run has at least `min_words` words and `exponent`
    periods. Words are what stands between ASCII white space; `collapsed` joins
    them by one space. A null, empty or blank text has no runs and collapses to
    an empty text. Existing columns of these names are replaced. A text is never
    cut; one that repeats itself throughout takes about 4 bytes a word for each
    doubling of its longest repeat.
    """
    kept = docs.drop("runs", "collapsed")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_blocks(batch, text):
                words = [(value.as_py() or b"").split() for value in part.column(text).cast(pa.binary())]
                bounds = np.cumsum([0, *map(len, words)])
                symbols = np.zeros(bounds[-1], dtype=np.int64)
                used = 0
                for own, low, high in zip(words, bounds[:-1], bounds[1:]):
                    numbers = _Numbers()
                    symbols[low:high] = np.fromiter(map(numbers.__getitem__, own), np.int64, len(own))
                    symbols[low:high] += used
                    used += len(numbers)
                found = find_runs(symbols, min_words, exponent)
                change = np.zeros(len(symbols) + 1, dtype=np.int64)
                np.add.at(change, found[:, 0] + found[:, 2], 1)
                np.add.at(change, found[:, 0] + found[:, 1], -1)
                stays = np.cumsum(change[:-1]) == 0
                split = np.searchsorted(found[:, 0], bounds)
                found[:, 0] -= np.repeat(bounds[:-1], np.diff(split))
                collapsed = [
                    b" ".join(own if first == last else compress(own, stays[low:high].tolist()))
                    for own, low, high, first, last in zip(words, bounds[:-1], bounds[1:], split[:-1], split[1:])
                ]
                structs = pa.StructArray.from_arrays([pa.array(found[:, k]) for k in range(3)], fields=list(_RUN))
                runs = pa.ListArray.from_arrays(pa.array(split, pa.int32()), structs)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, runs, pa.array(collapsed, pa.binary()).cast(pa.string())], names=[*part.schema.names, "runs", "collapsed"]
                )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return kept.mapInArrow(run, f"{fields}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): the number of runs, the one with most periods, and SHA-256 of all runs and of the collapsed text."""
    found = with_runs(docs.select("doc_id", "text"))
    # Runs come by start, then period, so of equally strong ones the first stays.
    stronger = lambda best, run: F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)
    best = F.aggregate("runs", F.lit(None).cast("struct<start: long, length: long, period: long>"), stronger)
    listed = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(F.expr("1000 * best.length div best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(listed, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
