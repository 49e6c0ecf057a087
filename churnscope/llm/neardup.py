"""Near-duplicate documents by weighted MinHash (BagMinHash) and exact overlap.

A text is a multiset of runs of five words. Its signature has one number per
component; two texts agree in a component with a probability equal to their
weighted Jaccard similarity (shared copies over all copies). Following
BagMinHash, each run of words and each step of its discretised weight owns a
Poisson process whose points fall on random components, and a component keeps
the earliest point. Steps double in width (0-1, 1-2, 2-4, ...), so a run that
occurs a thousand times needs eleven processes, not a thousand, and each process
stops as soon as its next point is too late to matter.

Bands of the signature bring similar texts into common buckets. A bucket is led
by the text that shares most buckets with others, as an original does with its
copies, and all other texts are compared with it by the exact overlap of the
multisets. Links are joined to classes, and a bucket of one class is done. The
texts of all other buckets are compared with every text of another class that
can be similar: similar texts have one of their rarest runs in common, whatever
else they hold. So a large group costs a few comparisons per text, not one per
pair, and no link between texts that share a bucket is lost.

At similarity 0.8 two texts share about ten of 40 buckets, and fewer than one
pair in 100,000 shares none.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.texts import TextBlock, mix, text_blocks
from churnscope.sources.storage import materialize, write_and_read

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 40, 6
#: Groups of runs whose number is counted to tell rare runs from common ones.
SLOTS = 1 << 20

_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)


def shingles(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every run of five words; a shorter text is one run (an empty one too)."""
    first, value = block.windows(SHINGLE_WORDS)
    doc = block.word_doc[first]
    short = np.flatnonzero(np.diff(block.first_word) < SHINGLE_WORDS)
    words = block.word_hashes()
    whole = np.zeros(len(short), dtype=_U)
    for k in range(SHINGLE_WORDS - 1):
        at = block.first_word[short] + k
        there = at < block.first_word[short + 1]
        whole[there] = mix(whole[there] * _STEP + words[at[there]])
    doc, value = np.concatenate([doc, short]), np.concatenate([value, whole])
    order = np.lexsort((value, doc))
    return doc[order], value[order]


def signatures(doc: np.ndarray, value: np.ndarray, n_docs: int, size: int) -> np.ndarray:
    """BagMinHash signatures (text x component) of multisets given as sorted (text, value) rows; every text has a row."""
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (value[1:] != value[:-1])
    at = np.flatnonzero(new)
    weight = np.diff(np.append(at, len(doc)))
    steps = np.ceil(np.log2(weight)).astype(np.int64) + 1
    element = np.repeat(np.arange(len(at)), steps)
    step = np.arange(len(element)) - np.repeat(np.cumsum(steps) - steps, steps)
    rate = np.where(step == 0, 1.0, 2.0 ** (step - 1))  # a step is as wide as all before it
    below = np.where(step == 0, 0.0, rate)
    owner, limit_weight = doc[at][element], weight[element]
    seed = mix(value[at][element] + step.astype(_U) * _STEP)

    total = np.bincount(doc, minlength=n_docs)
    horizon = size * (math.log(size) + 3) / np.maximum(total, 1)
    signature = np.full((n_docs, size), np.inf)

    def draw(process: np.ndarray, first: int | np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Random bits and waiting times of points first .. first + n - 1 of each process."""
        number = (np.asarray(first).reshape(-1, 1) + np.arange(n)).astype(_U)
        bits = mix(seed[process][:, None] + number * _STEP)
        wait = -np.log(((bits >> _U(11)).astype(np.float64) + 1) * 2.0**-53) / rate[process][:, None]
        return bits, wait

    def place(process: np.ndarray, bits: np.ndarray, time: np.ndarray) -> None:
        """Enter points that lie within the text's weight and horizon."""
        more = mix(bits)
        height = below[process][:, None] + (more >> _U(40)).astype(np.float64) * 2.0**-24 * rate[process][:, None]
        row, column = np.nonzero((np.floor(height) < limit_weight[process][:, None]) & (time <= horizon[owner[process]][:, None]))
        component = (more[row, column] & _U(0xFFFFFFFF)) % _U(size)
        np.minimum.at(signature, (owner[process][row], component.astype(np.int64)), time[row, column])

    everyone = np.arange(len(element))
    bits, wait = draw(everyone, 0, 1)
    todo = everyone
    while len(todo):
        # All points up to the horizon; a text with an empty component gets a later horizon and starts again.
        live = todo[wait[todo, 0] <= horizon[owner[todo]]]
        place(live, bits[live], wait[live])
        time, number = wait[live, 0], 1
        while len(live):
            more_bits, more_wait = draw(live, number, 16)
            times = np.cumsum(np.concatenate([time[:, None], more_wait], axis=1), axis=1)[:, 1:]
            place(live, more_bits, times)
            still = times[:, -1] <= horizon[owner[live]]
            live, time, number = live[still], times[still, -1], number + 16
        unfilled = np.isinf(signature).any(axis=1)
        horizon[unfilled] *= 2
        todo = todo[unfilled[owner[todo]]]
    return signature


def band_keys(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per text and band."""
    bits = signature.view(_U).reshape(len(signature), bands, rows)
    key = np.broadcast_to(np.arange(bands, dtype=_U), bits.shape[:2]).copy()
    for k in range(rows):
        key = mix(key * _STEP + bits[:, :, k])
    return key.view(np.int64)


def sign(docs: DataFrame) -> DataFrame:
    """Band keys of every text (_id, _digest, _text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_blocks(batch, "_text"):
                doc, value = shingles(TextBlock(part.column("_text")))
                keys = band_keys(signatures(doc, value, part.num_rows, BANDS * ROWS), BANDS, ROWS)
                bands = pa.FixedSizeListArray.from_arrays(pa.array(keys.reshape(-1)), BANDS).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part.column("_id"), part.column("_digest"), bands], names=["_id", "_digest", "bands"])

    return docs.mapInArrow(run, "_id long, _digest binary, bands array<long>")


def multisets(docs: DataFrame) -> DataFrame:
    """The multiset of every text (_id, _text) as sorted 32-bit numbers; the n-th copy of a run counts as a run of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_blocks(batch, "_text"):
                doc, value = shingles(TextBlock(part.column("_text")))
                new = np.ones(len(doc), dtype=bool)
                new[1:] = (doc[1:] != doc[:-1]) | (value[1:] != value[:-1])
                at = np.flatnonzero(new)
                copy = np.arange(len(doc)) - np.repeat(at, np.diff(np.append(at, len(doc))))
                short = (mix(value + copy.astype(_U) * _STEP) >> _U(32)).astype("<u4")
                bounds = np.searchsorted(doc, np.arange(part.num_rows + 1))
                sets = [np.unique(short[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([part.column("_id"), pa.array(sets, pa.binary())], names=["_id", "runs"])

    return docs.mapInArrow(run, "_id long, runs binary")


def overlap(a: bytes, b: bytes) -> float:
    """Weighted Jaccard similarity of two multisets as written by `multisets`."""
    left, right = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
    both = np.concatenate([left, right])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return shared / max(1, len(both) - shared)


def verify(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Those pairs (a, b) whose texts are at least `similarity` alike."""
    named = lambda end: sets.select(F.col("_id").alias(end), F.col("runs").alias(f"runs_{end}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = [overlap(x.as_py(), y.as_py()) >= similarity for x, y in zip(batch.column("runs_a"), batch.column("runs_b"))]
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return pairs.join(named("a"), "a").join(named("b"), "b").select("a", "b", "runs_a", "runs_b").mapInArrow(run, "a long, b long")


def written(table: DataFrame) -> DataFrame:
    """`table` written and read again, for loops: Spark then plans with its true size, not with a guess that grows in every pass."""
    return write_and_read(table, f"near-duplicates/{uuid.uuid4().hex}")


def classes(links: DataFrame) -> DataFrame:
    """Connected classes of links (a, b): each linked id and the smallest id of its class (id, smallest).

    Alternates two steps until nothing changes: every id hands the smallest id
    it knows to its larger neighbours, then to its smaller ones. Each step is a
    grouped minimum and a join, so an id with very many links is split.
    """
    ordered = lambda x, y: (F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
    edges = written(links.select(*ordered("a", "b")).filter("a != b").distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        smallest = written(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("smallest")))
        larger = both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("smallest").alias("b"))
        large = written(larger.filter("a != b").distinct())
        smallest = written(large.groupBy("a").agg(F.min("b").alias("smallest")))
        lower = large.join(smallest, "a")
        edges = written(
            lower.select(F.col("b").alias("a"), F.col("smallest").alias("b"))
            .union(smallest.select("a", F.col("smallest").alias("b")))
            .filter("a != b")
            .distinct()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("smallest"))
        state = now


def commonness(sets: DataFrame) -> np.ndarray:
    """How common runs are, as one byte for each of `SLOTS` groups of runs that grows with the logarithm of their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            count += np.bincount(np.frombuffer(b"".join(batch.column("runs").to_pylist()), "<u4") % SLOTS, minlength=SLOTS)
        slot = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(count[slot])], names=["slot", "n"])

    # At most one row per slot, however many texts there are.
    found = sets.select("runs").mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    common = np.zeros(SLOTS, dtype=np.uint8)
    common[found.column("slot").to_numpy()] = np.minimum(255, 6 * np.log2(found.column("n").to_numpy() + 1.0))
    return common


def rare_runs(sets: DataFrame, common: np.ndarray, similarity: float) -> DataFrame:
    """The rarest runs of every text (_id, class, runs), from the rarest on: enough of them that similar texts share one.

    A similar text holds s * n of n runs at least. In any common order of the
    runs, the first one that both hold is thus among the first n - s * n + 1.
    `left` counts the runs of the text from this one on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, left = [np.zeros(0, "<u4")], [np.zeros(0, np.int64)]
            size, length = np.zeros((2, batch.num_rows), dtype=np.int64)
            for k, text in enumerate(batch.column("runs")):
                runs = np.frombuffer(text.as_py(), "<u4")
                n = size[k] = len(runs)
                order = np.lexsort((runs, common[runs % SLOTS]))[: n - math.ceil(similarity * n - 1e-6) + 1]
                kept.append(runs[order])
                left.append(n - np.arange(len(order)))
                length[k] = len(order)
            row = np.repeat(np.arange(batch.num_rows), length)
            columns = [pa.array(np.concatenate(kept).astype(np.int64)), batch.column("_id").take(pa.array(row)), batch.column("class").take(pa.array(row))]
            columns += [pa.array(size[row]), pa.array(np.concatenate(left))]
            yield pa.RecordBatch.from_arrays(columns, names=["run", "id", "class", "n", "left"])

    return sets.select("_id", "class", "runs").mapInArrow(run, "run long, id long, class long, n long, left long")


def possible_pairs(sets: DataFrame, similarity: float) -> DataFrame:
    """All pairs (a, b) of texts (_id, class, runs) in different classes that can be similar, by their rarest runs and lengths."""
    rare = written(rare_runs(sets, commonness(sets), similarity))
    # Texts of one class that hold a run at the same place are one kind; kinds meet first, so copies are not paired with each other.
    kind = ["run", "class", "n", "left"]
    second = [F.col(c).alias(f"{c}_b") for c in kind[1:]]
    kinds = written(rare.select(*kind).distinct())
    # From their first common run on, both texts must have as many runs left as similar texts of these lengths share.
    enough = F.least("left", "left_b") >= similarity / (1 + similarity) * (F.col("n") + F.col("n_b")) - 1e-6
    meeting = kinds.join(kinds.select("run", *second), "run").filter(F.col("class") < F.col("class_b")).filter(enough)
    pairs = meeting.join(rare.select(*kind, F.col("id").alias("a")), kind)
    pairs = pairs.join(rare.select("run", *second, F.col("id").alias("b")), ["run", "class_b", "n_b", "left_b"])
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def all_classes(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Classes (id, smallest) of texts that share buckets.

    `members` has a row per bucket and text: bucket, id and `weight` (how many
    texts it meets in all buckets). Comparing each bucket with its leader finds
    most links. Texts of buckets that still hold several classes are then
    compared with every text of another class that can be similar.
    """
    leaders = members.groupBy("bucket").agg(F.max(F.struct("weight", (-F.col("id")).alias("minus"))).alias("lead"))
    pairs = members.join(leaders.select("bucket", (-F.col("lead.minus")).alias("lead")), "bucket").filter("id != lead")
    found = written(verify(pairs.select(F.greatest("id", "lead").alias("a"), F.least("id", "lead").alias("b")).distinct(), sets, similarity))
    classed = members.join(classes(found), "id", "left").select("bucket", "id", F.coalesce("smallest", "id").alias("class"))
    mixed = classed.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).filter("low != high")
    open_texts = classed.join(mixed, "bucket").select(F.col("id").alias("_id"), "class").distinct()
    rest = written(sets.join(open_texts, "_id"))
    return classes(found.union(verify(possible_pairs(rest, similarity), sets, similarity)))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: the key and `class_id`, the smallest key among its near copies (its own, if it has none).

    Texts are alike if the multisets of their runs of five words overlap by
    `similarity` or more; links chain. Texts of fewer than five words are alike
    only if their words are equal. Null, empty and blank texts have no words
    and form one class. A null key gets a null class unless copies have one.
    Repeated rows appear as often as they came, and rows that share a key but
    not a text are classed by their texts. `docs` is read twice.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).cast("long").alias("_id"), F.unhex(F.md5(content.cast("binary"))).alias("_digest"), content.alias("_text"))
    signed = materialize(sign(rows))
    # Exact copies are one text from here on, so a group of them costs no more than a single document.
    texts = signed.groupBy("_digest").agg(F.min("_id").alias("first"), F.first("bands").alias("bands"))
    texts = materialize(texts.withColumn("id", F.monotonically_increasing_id()))
    keys = texts.select("id", F.explode("bands").alias("bucket"))
    shared = written(keys.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1"))
    members = written(keys.join(shared, "bucket"))
    weights = written(members.groupBy("id").agg(F.sum("size").alias("weight")))
    wanted = texts.select("id", "_digest").join(weights.select("id"), "id").select(F.col("id").alias("_id"), "_digest")
    sets = written(multisets(rows.select("_digest", "_text").join(wanted, "_digest").dropDuplicates(["_digest"]).select("_id", "_text")))
    linked = all_classes(members.join(weights, "id").select("bucket", "id", "weight"), sets, similarity)
    placed = texts.select("_digest", "first", "id").join(linked, "id", "left").withColumn("class", F.coalesce("smallest", "id"))
    placed = materialize(placed.select("_digest", "first", "class"))
    smallest = placed.groupBy("class").agg(F.min("first").alias("class_id"))
    of_text = materialize(placed.join(smallest, "class").select("_digest", "class_id"))
    return signed.select("_id", "_digest").join(of_text, "_digest").select(F.col("_id").alias(key), "class_id")
