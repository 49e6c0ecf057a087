"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. A run of three letters is
the product of its letters' vectors, each rotated by its place in the run
(binding), and a text is the sum of its runs (bundling). Texts of one language
share runs, so their vectors point the same way; the summed vectors of labelled
texts are that language's prototype, and a new text gets the language whose
prototype has the highest cosine.

Letter vectors come from the letter's code point, so any script works and every
task derives the same vectors without sharing a table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.texts import mix, text_blocks

DIMENSIONS = 1024
UNKNOWN = "und"
_GAP = 0  # stands for any run of characters that are no letters
_TEXTS, _SLICE = 256, 4096  # texts, and distinct runs, whose vectors are held at a time
_FIXED_POINT = 1 << 24  # prototypes are summed as integers, so the sum does not depend on the order of tasks


def _is_letter_table() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


class Encoder:
    """Turns texts into vectors; keeps the vectors of letters it has met."""

    def __init__(self, dimensions: int = DIMENSIONS):
        self.dimensions = dimensions
        self.is_letter = _is_letter_table()
        self.vectors: dict[int, np.ndarray] = {}

    def letter(self, code: int) -> np.ndarray:
        if code not in self.vectors:
            bits = mix(np.arange(self.dimensions, dtype=np.uint64) + np.uint64((code + 1) << 32))
            self.vectors[code] = np.where(bits >> np.uint64(63), 1, -1).astype(np.int8)
        return self.vectors[code]

    def bundle(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The sum of the runs' vectors of every text, its number of runs, and whether it has a letter."""
        lowered = [f" {t.lower()} " if t else " " for t in texts]
        codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        doc = np.repeat(np.arange(len(texts)), [len(t) for t in lowered])
        letter = self.is_letter[codes]
        keep = letter.copy()
        keep[0] = True
        keep[1:] |= letter[:-1] | (doc[1:] != doc[:-1])  # one gap after each word and one before each text
        symbols, place = np.unique(np.where(letter, codes, _GAP)[keep], return_inverse=True)
        has_letter = np.bincount(doc, weights=letter, minlength=len(texts)) > 0
        doc, n = doc[keep], len(symbols)
        inside = doc[2:] == doc[:-2]
        triple = ((place[:-2] * n + place[1:-1]) * n + place[2:])[inside]
        order = np.argsort(triple, kind="stable")
        doc, triple = doc[2:][inside][order], triple[order]
        first = np.flatnonzero(np.concatenate([np.ones(min(len(triple), 1), dtype=bool), triple[1:] != triple[:-1]]))
        which = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(triple))))
        letters = np.stack([self.letter(int(c)) for c in symbols])
        before, between = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
        vectors = np.zeros((len(texts), self.dimensions), dtype=np.float32)
        for low in range(0, len(first), _SLICE):
            runs = triple[first[low : low + _SLICE]]
            part = slice(first[low], first[low + _SLICE] if low + _SLICE < len(first) else len(triple))
            counts = np.bincount(doc[part] * len(runs) + which[part] - low, minlength=len(texts) * len(runs))
            bound = before[runs // (n * n)] * between[runs // n % n] * letters[runs % n]
            vectors += counts.reshape(len(texts), len(runs)).astype(np.float32) @ bound.astype(np.float32)
        return vectors, np.bincount(doc, minlength=len(texts)), has_letter


def few_texts(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Blocks of bounded text with at most _TEXTS rows each."""
    for block in text_blocks(batch, column):
        for start in range(0, block.num_rows, _TEXTS):
            yield block.slice(start, _TEXTS)


@dataclass(frozen=True)
class Prototypes:
    """Learned languages and their unit vectors (languages x dimensions)."""

    languages: list[str]
    vectors: np.ndarray


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang", dimensions: int = DIMENSIONS) -> Prototypes:
    """Sum the vectors of all labelled texts by language.

    Every text weighs the same, however long. Rows with a null text or
    language, or without a letter, teach nothing; no rows give no languages.
    The driver receives `dimensions` numbers per language, so `lang` must have
    few values.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sums = Encoder(dimensions), {}
        for batch in batches:
            for part in few_texts(batch, "_text"):
                vectors, n_runs, _ = encoder.bundle(part.column("_text").to_pylist())
                vectors /= np.maximum(n_runs, 1)[:, None]
                names = np.array(part.column("_lang").to_pylist(), dtype=object)
                for name in set(names):
                    vector = vectors[names == name].sum(axis=0, dtype=np.float64)
                    sums[name] = sums.get(name, 0) + np.rint(vector * _FIXED_POINT).astype(np.int64)
        for name, vector in sums.items():
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array([name] * dimensions), "place": pa.array(range(dimensions), pa.int32()), "value": pa.array(vector)}
            )

    rows = (
        labelled.select(F.col(text).alias("_text"), F.col(lang).alias("_lang"))
        .filter("_text is not null and _lang is not null")
        .mapInArrow(run, "lang string, place int, value long")
        .groupBy("lang", "place")
        .agg(F.sum(F.col("value").cast("double")).alias("value"))
        .groupBy("lang")
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "value"))), lambda x: x["value"]).alias("vector"))
        .orderBy("lang")
        .collect()
    )
    rows = [r for r in rows if any(r["vector"])]
    vectors = np.array([r["vector"] for r in rows], dtype=np.float64).reshape(len(rows), dimensions)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return Prototypes([r["lang"] for r in rows], vectors.astype(np.float32))


def predict(docs: DataFrame, prototypes: Prototypes, text: str = "text") -> DataFrame:
    """`docs` with `lang_pred` and `score`, the cosine with the nearest prototype cut to 0..1.

    A null text, one without a letter, and any text when no language was
    learned get "und" and score 0. Ties go to the language that sorts first.
    Existing columns named `lang_pred` or `score` are replaced.
    """
    kept = docs.drop("lang_pred", "score")
    names = [*prototypes.languages, UNKNOWN]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(prototypes.vectors.shape[1])
        for batch in batches:
            for part in few_texts(batch, text):
                vectors, _, known = encoder.bundle(part.column(text).to_pylist())
                length = np.linalg.norm(vectors, axis=1)
                cosine = vectors @ prototypes.vectors.T / np.maximum(length, 1e-9)[:, None]
                known = known & bool(prototypes.languages)
                best = np.argmax(cosine, axis=1) if prototypes.languages else np.zeros(len(known), dtype=int)
                score = cosine[np.arange(len(best)), best] if prototypes.languages else np.zeros(len(known))
                yield pa.RecordBatch.from_arrays(
                    [
                        *part.columns,
                        pa.array([names[k] for k in np.where(known, best, len(names) - 1)], pa.string()),
                        pa.array(np.where(known, np.clip(score, 0, 1), 0).astype(np.float64)),
                    ],
                    names=[*part.schema.names, "lang_pred", "score"],
                )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return kept.mapInArrow(run, f"{fields}, lang_pred string, score double")
