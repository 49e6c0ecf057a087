"""Document quality rules whose cutoffs carry a guarantee on wrongly rejected good documents.

Fixed rules drop documents that are too short or mostly repeat themselves.
Further rules ("too many symbols", "too many repeated lines", ...) have no
natural cutoff, so cutoffs are learned from labelled documents under risk
control: in each stratum (for example each language) cutoffs are accepted only
if an exact binomial test shows that all rules together reject at most the
allowed share of good documents. The documents labelled bad set one path along
which the rules are tightened in turn. It is tried from loose to strict and the
first failure ends the search (fixed-sequence testing), so only the strata share
the error level (Bonferroni), and with probability `1 - error` the accepted
cutoffs of all of them keep their promise at once. Where labels are too few to
prove anything, all rules stay off and reject nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.texts import TextBlock, repeated, text_blocks
from churnscope.sources.storage import materialize

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

#: Each rule divides one measure by another; the ratio, scaled, is cut into STEPS steps of badness.
STEPS = 64
RULES: dict[str, tuple[str, str, float]] = {
    "symbols": ("n_symbols", "n_words", 1.0),
    "duplicate_lines": ("n_dup_lines", "n_lines", 1.0),
    "repeated_words": ("n_repeat_words", "n_words", 5.0),
    "long_words": ("word_chars", "n_words", 1 / 32),
}

_is_symbol = np.zeros(256, dtype=bool)
_is_symbol[list(SYMBOLS)] = True

MEASURES = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"


def block_measures(texts: pa.Array) -> dict[str, np.ndarray]:
    """The measures of each text in one block."""
    block = TextBlock(texts)
    doc, start, end = block.lines()
    words_before = np.searchsorted(block.word_start, np.stack([start, end]))
    with_word = words_before[1] > words_before[0]
    _, dup = repeated(doc[with_word], block.hashes(start[with_word], end[with_word]))

    first, window = block.windows(WINDOW_WORDS)
    twice, _ = repeated(block.word_doc[first], window)
    cover = np.zeros(len(block.word_start) + 1, dtype=np.int64)
    np.add.at(cover, first[twice], 1)
    np.add.at(cover, first[twice] + WINDOW_WORDS, -1)
    covered = np.cumsum(cover)[:-1] > 0

    n = block.n_docs
    return {
        "n_words": np.diff(block.first_word),
        "word_chars": block.per_doc(block.is_word & ((block.data & 0xC0) != 0x80)),
        "n_symbols": block.per_doc(_is_symbol[block.data]),
        "n_lines": np.bincount(doc[with_word], minlength=n),
        "n_dup_lines": np.bincount(doc[with_word][dup], minlength=n),
        "n_repeat_words": np.bincount(block.word_doc[covered], minlength=n),
    }


def measure(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """Quality measures of every whole text beside the `keys` columns.

    n_words, word_chars (code points in words), n_symbols, n_lines (lines with
    a word), n_dup_lines (lines with a word that equal an earlier line) and
    n_repeat_words (words inside a run of five words that the text holds twice
    or more). A null or empty text has zeros; repeated rows are measured each.
    """
    renamed = docs.select(*[F.col(k) for k in keys], F.col(text).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_blocks(batch, "_text"):
                found = {k: pa.array(v, pa.int64()) for k, v in block_measures(part.column("_text")).items()}
                yield pa.RecordBatch.from_pydict({k: part.column(k) for k in keys} | found)

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in renamed.schema.fields[:-1])
    return renamed.mapInArrow(run, f"{kinds}, {MEASURES}")


def base_failed() -> Column:
    """The fixed rules: fewer than ten words, or over a fifth of the words in repeated runs."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def rule_step(rule: str) -> Column:
    """Badness of a document under `rule` as a step 0..STEPS (0 where there is nothing to divide by)."""
    part, whole, scale = RULES[rule]
    share = F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double")), F.lit(0.0))
    return F.least(F.floor(share * scale * STEPS), F.lit(STEPS)).cast("int")


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), for k below the mean; 1 from the mean on, where no test can succeed."""
    if k >= n * p:
        return 1.0
    log_term = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p)
    term = total = math.exp(log_term)
    while k > 0 and term > total * 1e-17:
        term *= k / (n - k + 1) * (1 - p) / p
        total += term
        k -= 1
    return min(total, 1.0)


def strictest_cutoff(good_at_step: dict[int, int], allowed: float, error: float, steps: int = STEPS) -> int:
    """Lowest step from which documents may be rejected, going from loose to strict; `steps` + 1 if none is proven."""
    n, rejected, cutoff = sum(good_at_step.values()), 0, steps + 1
    for step in range(steps, 0, -1):
        rejected += good_at_step.get(step, 0)
        if n == 0 or binomial_tail(rejected, n, allowed) > error:
            break
        cutoff = step
    return cutoff


def joint_scale(bad_at: dict[tuple[str, int], int]) -> dict[str, list[int]]:
    """One scale of badness for all rules: per rule, the place on it of each step 0..STEPS (0 for step 0).

    `bad_at` counts bad documents by their worst rule and its step. From the top
    of the scale down, the rule that finds most of them per step is tightened
    next; when none is left to find, the loosest rule is.
    """
    cut, path = dict.fromkeys(RULES, STEPS + 1), []
    while max(cut.values()) > 1:
        best = (-1.0, 0, "")
        for rule, now in cut.items():
            found = 0
            for step in range(now - 1, 0, -1):
                found += bad_at.get((rule, step), 0)
                best = max(best, (found / (now - step), step, rule))
        _, step, rule = best
        path += [(rule, k) for k in range(cut[rule] - 1, step - 1, -1)]
        cut[rule] = step
    place = {at: len(path) - k for k, at in enumerate(path)}
    return {rule: [0, *[place[rule, step] for step in range(1, STEPS + 1)]] for rule in RULES}


def learn_cutoffs(good: DataFrame, bad: DataFrame, stratum: str, max_false_rejection: float, error: float) -> DataFrame:
    """Cutoffs from measured good and bad documents: one row per stratum with a column per rule.

    Together the rules reject at most `max_false_rejection` of the good
    documents of every stratum, with probability `1 - error`. Only counts by
    step reach the driver, so `stratum` must have few values.
    """
    worst = F.greatest(*[F.struct(rule_step(r).alias("step"), F.lit(r).alias("rule")) for r in RULES])
    scale = joint_scale({(r["rule"], r["step"]): r["count"] for r in bad.select(worst.alias("_w")).groupBy("_w.rule", "_w.step").count().collect()})
    place = F.greatest(*[F.get(F.array(*map(F.lit, scale[r])), rule_step(r)) for r in RULES])
    counts: dict[str | None, dict[int, int]] = {}
    for row in good.select(F.col(stratum).alias("_s"), place.alias("_p")).groupBy("_s", "_p").count().collect():
        counts.setdefault(row["_s"], {})[row["_p"]] = row["count"]
    rows = []
    for s, at_place in counts.items():
        lowest = strictest_cutoff(at_place, max_false_rejection, error / len(counts), STEPS * len(RULES))
        rows.append([s, *[next((k for k, p in enumerate(scale[r]) if p >= lowest), STEPS + 1) for r in RULES]])
    kind = good.schema[stratum].dataType.simpleString()
    return good.sparkSession.createDataFrame(rows, f"_stratum {kind}, " + ", ".join(f"_cut_{r} int" for r in RULES))


def judge(
    measured: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    stratum: str = "lang",
    max_false_rejection: float = 0.01,
    error: float = 0.05,
) -> DataFrame:
    """Add `base_failed`, `failed_rules` and `kept` to measured documents.

    `labels` has the key and `quality` (1 is good, 0 is bad; null and other
    values are not used). A stratum without labels, the null stratum included, has no
    learned cutoffs and so keeps all that the fixed rules keep. A document
    labelled twice counts twice. `measured` is read more than once, so pass a
    written table.
    """
    known = labels.select(F.col(key).alias("_key"), F.col("quality").alias("_quality"))
    known = measured.filter(~base_failed()).join(known, F.col(key) == F.col("_key"))
    good, bad = (known.filter(F.col("_quality") == q) for q in (1, 0))
    cutoffs = learn_cutoffs(good, bad, stratum, max_false_rejection, error)
    judged = measured.join(F.broadcast(cutoffs), F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
    failed = F.array_compact(
        F.array(*[F.when(rule_step(r) >= F.coalesce(F.col(f"_cut_{r}"), F.lit(STEPS + 1)), F.lit(r)) for r in RULES])
    )
    judged = judged.withColumn("base_failed", base_failed()).withColumn("failed_rules", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)).select(
        *measured.columns, "base_failed", "failed_rules", "kept"
    )


def judged_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measures and verdict of every document (columns doc_id, lang, text), cutoffs learned per language."""
    return judge(materialize(measure(docs, ["doc_id", "lang"])), labels)
