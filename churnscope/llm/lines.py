"""Removal of passages that documents repeat, found by winnowing over line hashes.

A repeated passage may start and end anywhere, so the line breaks of a text
don't matter here: a line of LINE_WORDS words is taken from every word on. Of
the lines inside a run of PASSAGE_WORDS words, the one with the smallest hash is
the run's fingerprint. Equal runs have equal fingerprints wherever they stand,
and neighbouring runs mostly share theirs, so there is about one for every 13 words.

A run can be a repeat only if its fingerprint occurs at two places. All such
runs are placed: the earliest place (by document id, then by word) keeps the
run, all others delete it. Runs that overlap add up, so every match reaches as
far as the two texts agree, both ways.

No step gathers the places of one passage: unique fingerprints and earliest
places, one row each, are what goes back to the texts, so a passage that a large
share of the documents hold costs no more than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.texts import TextBlock, mix, repeated, text_blocks
from churnscope.sources.storage import materialize

LINE_WORDS = 25
PASSAGE_WORDS = 50


def fingerprints(block: TextBlock, passage: int, line: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of every run of `passage` words inside one text, its fingerprint, and the place of that.

    Of equal hashes the last counts, so equal runs at two places never take
    their fingerprint from the same place.
    """
    hashes = block.runs(line)
    starts = np.flatnonzero(block.word_doc[: max(0, len(block.word_doc) - passage + 1)] == block.word_doc[passage - 1 :])
    lowest, place, width = hashes, np.arange(len(hashes)), 1
    while width < passage - line + 1:  # minima of ever wider windows
        step = min(width, passage - line + 1 - width)
        later = lowest[step:] <= lowest[:-step]
        place = np.where(later, place[step:], place[:-step])
        lowest = np.minimum(lowest[step:], lowest[:-step])
        width += step
    return starts, lowest[starts].view(np.int64), place[starts]


def sketch(docs: DataFrame, passage: int, line: int) -> DataFrame:
    """Fingerprints of every text (_hash, _text): _hash, print, and whether it occurs `again` in the same text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_blocks(batch, "_text"):
                block = TextBlock(part.column("_text"))
                starts, prints, place = fingerprints(block, passage, line)
                new = np.flatnonzero(np.diff(place, prepend=-1))
                doc, prints = block.word_doc[starts[new]], prints[new]
                again, later = repeated(doc, prints.view(np.uint64))
                columns = [part.column("_hash").take(pa.array(doc[~later])), pa.array(prints[~later]), pa.array(again[~later])]
                yield pa.RecordBatch.from_arrays(columns, names=["_hash", "print", "again"])

    return docs.mapInArrow(run, "_hash long, print long, again boolean")


def suspects(block: TextBlock, alone: pa.Array, passage: int, line: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all runs, and which of them may be repeats: `alone` lists the fingerprints that occur once in all texts."""
    starts, prints, _ = fingerprints(block, passage, line)
    return starts, ~np.isin(prints, alone.flatten().to_numpy())


def runs_of(texts: DataFrame, passage: int, line: int) -> DataFrame:
    """Runs that may be repeats, of every text's first document: run (a hash), _id, _hash, and `at`, its first word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_blocks(batch.filter(pc.equal(batch.column("_id"), batch.column("_first"))), "_text"):
                block = TextBlock(part.column("_text"))
                starts, possible = suspects(block, part.column("_alone"), passage, line)
                starts = starts[possible]
                doc = block.word_doc[starts]
                rows = pa.array(doc)
                columns = [pa.array(block.runs(passage)[starts].view(np.int64)), part.column("_id").take(rows), part.column("_hash").take(rows)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(starts - block.first_word[doc])], names=["run", "_id", "_hash", "at"])

    return texts.mapInArrow(run, f"run long, _id {texts.schema['_id'].dataType.simpleString()}, _hash long, at long")


def cut(data: bytes, start: np.ndarray, end: np.ndarray, gone: np.ndarray) -> str:
    """A text without the words marked as gone, given all words' places.

    Of the white space around a deleted stretch one side stays, that with a line break if only one has any.
    """
    edge = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
    kept, at = [], 0
    for first, after in zip(edge[::2], edge[1::2]):
        resume = start[after] if after < len(start) else len(data)
        if first:
            space, space_after = data[end[first - 1] : start[first]], data[end[after - 1] : resume]
            kept += [data[at : end[first - 1]], space if b"\n" in space and b"\n" not in space_after else space_after]
        at = resume
    return b"".join([*kept, data[at:]]).decode()


def without_runs(texts: DataFrame, passage: int, line: int) -> DataFrame:
    """The rows of `texts` with repeated runs cut out of _text, and the number of words cut, `removed_words`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_blocks(batch, "_text"):
                block = TextBlock(part.column("_text"))
                starts, possible = suspects(block, part.column("_alone"), passage, line)
                named = part.column("_id").is_valid().to_numpy(zero_copy_only=False)
                copy = pc.not_equal(part.column("_id"), part.column("_first")).fill_null(False).to_numpy(zero_copy_only=False)
                keeps = part.column("_keeps")
                doc = np.repeat(np.arange(part.num_rows), keeps.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                first = keeps.flatten().to_numpy() + block.first_word[doc]
                owner = block.word_doc[starts]
                delete = starts[named[owner] & (copy[owner] | possible & ~np.isin(starts, first))]
                depth = np.zeros(len(block.word_start) + 1, dtype=np.int64)
                np.add.at(depth, delete, 1)
                np.add.at(depth, delete + passage, -1)
                gone = np.cumsum(depth)[:-1] > 0
                removed = np.add.reduceat(np.append(gone, False), block.first_word[:-1], dtype=np.int64) if part.num_rows else np.zeros(0, np.int64)
                removed[np.diff(block.first_word) == 0] = 0
                texts_left = part.column("_text").to_pylist()
                for k in np.flatnonzero(removed):
                    words = slice(block.first_word[k], block.first_word[k + 1])
                    low, high = block.offsets[k], block.offsets[k + 1]
                    texts_left[k] = cut(block.data[low:high].tobytes(), block.word_start[words] - low, block.word_end[words] - low, gone[words])
                at = part.schema.get_field_index("_text")
                changed = part.set_column(at, "_text", pa.array(texts_left, pa.string()))
                yield changed.append_column("removed_words", pa.array(removed))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema.fields)
    return texts.mapInArrow(run, f"{fields}, removed_words long")


def remove_repeats(
    docs: DataFrame, key: str = "doc_id", text: str = "text", passage: int = PASSAGE_WORDS, line: int = LINE_WORDS
) -> DataFrame:
    """`docs` with later copies of repeated passages deleted from the text, and the number of deleted words.

    A word goes if it lies in a run of `passage` words that occurs at an earlier
    place, be it in a document with a smaller key or further up in the same text.
    Shorter repeats stay. Words are compared, not the white space between them.
    Every row stays; a text that is all repeated becomes empty, a null text
    stays null. Rows with equal key and text count as one place, so neither
    loses anything to the other. A row with a null key has no place in the order: it
    keeps its text and takes nothing from others. The added column is
    `removed_words` (an existing one is replaced). `docs` is read several times.
    """
    kept = docs.drop("removed_words")
    others = F.struct(*[F.col(f"`{c}`") for c in kept.columns if c != text])
    rows = kept.select(others.alias("_row"), F.col(key).alias("_id"), F.xxhash64(text).alias("_hash"), F.col(text).alias("_text"))
    named = rows.filter("_id is not null")
    prints = sketch(named.select("_hash", "_text"), passage, line)
    single = prints.groupBy("print").agg(F.min("_hash").alias("_hash"), F.max("_hash").alias("other"), F.max("again").alias("again"))
    alone = single.filter("_hash = other and not again").groupBy("_hash").agg(F.collect_list("print").alias("_alone"))
    first = named.groupBy("_hash").agg(F.min("_id").alias("_first"))
    texts = materialize(first.join(alone, "_hash", "left"))
    # The same join as in the last step but one column, so that Spark shuffles the texts once for both.
    runs = runs_of(rows.join(texts, "_hash", "left"), passage, line)
    earliest = runs.groupBy("run").agg(F.min(F.struct("_id", "_hash", "at")).alias("place"))
    keeps = earliest.groupBy(F.col("place._hash").alias("_hash")).agg(F.collect_list("place.at").alias("_keeps"))
    done = without_runs(rows.join(texts.join(keeps, "_hash", "left"), "_hash", "left"), passage, line)
    return done.select(*[(F.col("_text") if c == text else F.col(f"_row.`{c}`")).alias(c) for c in kept.columns], "removed_words")
