"""Effects that differ from person to person: cross-fitted residuals and an honest forest.

Both steps work for any outcome and treatment. First, models predict outcome and
treatment from what else is known, each row by models that never saw it; what
is left over are residuals. Then the effect is how strongly the outcome's
residual moves with the treatment's.

The forest finds groups in which this differs. Its trees are honest: one half of
a tree's rows chooses the splits and the other half fills the leaves, so a split
chosen by chance does not bias its own estimate. Spark adds up histograms of all
trees in one pass per level; only these, whose size depends on the settings and
not on the rows, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.base import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: So many rows put together are little work for one task.
TOGETHER_PER_TASK = 100_000
#: A 95 % interval reaches this many standard errors to each side.
NORMAL_95 = 1.959964


def with_fold(rows: DataFrame, key: str, folds: int, seed: int) -> DataFrame:
    """Add `_fold`, 0 .. folds - 1, which depends on the key and the seed only."""
    return rows.withColumn("_fold", F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(folds)).cast("int"))


def in_bins(rows: DataFrame, features: Sequence[str], bins: int) -> DataFrame:
    """Replace each feature by the number of its quantile bin, all that trees with so many bins tell apart."""
    cuts = rows.approxQuantile(list(features), [k / bins for k in range(1, bins)], 0.001)
    numbers = {f: reduce(lambda n, edge: n + (F.col(f) > edge).cast("double"), sorted(set(c)), F.lit(0.0)) for f, c in zip(features, cuts)}
    return rows.withColumns(numbers)


def alike_together(rows: DataFrame, features: Sequence[str], outcomes: Sequence[str]) -> DataFrame:
    """One row per fold and set of equal features: its mean outcomes, and in `_n` how many rows it stands for.

    Trees that minimise squared errors over all rows, weighted by `_n`, come
    out the same, as rows alike can never be split.
    """
    return rows.groupBy("_fold", *features).agg(*[F.avg(c).alias(c) for c in outcomes], F.count(F.lit(1)).cast("double").alias("_n"))


def out_of_fold(rows: DataFrame, estimators: dict[str, Estimator], folds: int, known: DataFrame | None = None) -> DataFrame:
    """Add to `rows` (with `_fold`) one column per estimator: the prediction of its model fitted on the other folds.

    Any Spark ML estimator will do; its own prediction column is renamed.
    Models are fitted on `known` where given, for example on rows put together.
    They are fitted side by side, as each keeps only part of a cluster busy.
    """
    known = rows if known is None else known

    def fit(task: tuple[int, str]) -> object:
        fold, name = task
        return estimators[name].fit(known.filter(F.col("_fold") != fold))

    tasks = [(fold, name) for fold in range(folds) for name in estimators]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        models = dict(zip(tasks, pool.map(fit, tasks), strict=True))
    parts = []
    for fold in range(folds):
        part = rows.filter(F.col("_fold") == fold)
        for name, estimator in estimators.items():
            before = set(part.columns)
            made = models[fold, name].transform(part)
            prediction = estimator.getOrDefault("predictionCol")
            part = made.withColumn(name, F.col(prediction)).drop(*(set(made.columns) - before - {name}))
        parts.append(part)
    return reduce(DataFrame.unionByName, parts)


@dataclass(frozen=True)
class ForestSettings:
    """Trees come in bags. A bag draws half of all rows for its trees; bags differ as repeated surveys would."""

    bags: int = 24
    trees_per_bag: int = 4
    depth: int = 4
    bins: int = 32
    min_leaf: int = 30
    features_per_split: float = 0.7
    seed: int = 11


@dataclass
class EffectForest:
    """Trees in heap order: children of node k are 2k + 1 and 2k + 2; feature -1 marks a leaf."""

    settings: ForestSettings
    features: list[str]
    edges: list[np.ndarray]
    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray = field(default=None)
    moments: np.ndarray = field(default=None)

    def nodes(self, tree: int, bins: np.ndarray, depth: int) -> np.ndarray:
        """The node that each row reaches after at most `depth` splits."""
        node = np.zeros(len(bins), dtype=np.int64)
        every = np.arange(len(bins))
        for _ in range(depth):
            split = self.feature[tree, node]
            right = bins[every, np.maximum(split, 0)] > self.threshold[tree, node]
            node = np.where(split < 0, node, 2 * node + 1 + right)
        return node

    def importance(self) -> dict[str, float]:
        """Share of each feature in what all splits gained."""
        total = np.bincount(self.feature[self.feature >= 0], weights=self.gain[self.feature >= 0], minlength=len(self.features))
        return dict(zip(self.features, (total / max(total.sum(), 1e-300)).tolist(), strict=True))


def _scramble(hashes: np.ndarray, number: int) -> np.ndarray:
    """Fresh random bits for each row and number."""
    x = hashes.astype(np.uint64) ^ np.uint64((number + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _columns(batch: pa.RecordBatch, forest: EffectForest) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    value = lambda name: batch.column(name).to_numpy(zero_copy_only=False)
    bins = np.stack([np.searchsorted(e, value(f), side="left") for f, e in zip(forest.features, forest.edges)], axis=1)
    return bins, value("_hash").view(np.uint64), value("y_res"), value("t_res")


def _sums(rows: DataFrame, forest: EffectForest, depth: int, leaves: bool) -> np.ndarray:
    """Rows, treatment times outcome, and squared treatment: by tree, node of the level and feature's bin, or by any node for leaves."""
    s = forest.settings
    first, width = (0, 2 ** (s.depth + 1) - 1) if leaves else (2**depth - 1, 2**depth)
    cells = width if leaves else width * len(forest.features) * s.bins
    trees = s.bags * s.trees_per_bag

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((trees, 3, cells))
        for batch in batches:
            bins, hashes, y, t = _columns(batch, forest)
            for tree in range(trees):
                in_bag = _scramble(hashes, s.seed + tree // s.trees_per_bag) >> np.uint64(63) == 0
                fills = _scramble(hashes, s.seed + s.bags + tree) >> np.uint64(63) == 1
                own = np.flatnonzero(in_bag & (fills == leaves))
                node = forest.nodes(tree, bins[own], s.depth if leaves else depth) - first
                own, node = own[node >= 0], node[node >= 0]
                weights = (np.ones(len(own)), t[own] * y[own], t[own] ** 2)
                places = [node] if leaves else [(node * len(forest.features) + f) * s.bins + bins[own, f] for f in range(len(forest.features))]
                for k, weight in enumerate(weights):
                    for place in places:
                        sums[tree, k] += np.bincount(place, weights=weight, minlength=cells)
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_pydict({"at": pa.array(at), "value": pa.array(sums.reshape(-1)[at])})

    found = rows.mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(trees * 3 * cells)
    out[found.column("at").to_numpy()] = found.column("value").to_numpy()
    return out.reshape(trees, 3, width) if leaves else out.reshape(trees, 3, width, len(forest.features), s.bins)


def fit_effect_forest(rows: DataFrame, key: str, features: Sequence[str], settings: ForestSettings = ForestSettings()) -> EffectForest:
    """Grow a forest on `rows` with the residuals `y_res` and `t_res`; rows with nulls must be left out before.

    `rows` is read once per level, so write it first if it is costly.
    """
    s, names = settings, list(features)
    cuts = rows.approxQuantile(names, [k / s.bins for k in range(1, s.bins)], 0.001) if names else []
    trees, nodes = s.bags * s.trees_per_bag, 2 ** (s.depth + 1) - 1
    forest = EffectForest(
        s, names, [np.unique(c) for c in cuts], np.full((trees, nodes), -1), np.zeros((trees, nodes), dtype=np.int64), np.zeros((trees, nodes))
    )
    data = rows.select(F.xxhash64(key).alias("_hash"), "y_res", "t_res", *[F.col(f).cast("double").alias(f) for f in names])
    rng = np.random.default_rng(s.seed)
    for depth in range(s.depth):
        sums = _sums(data, forest, depth, leaves=False)
        left = np.cumsum(sums, axis=-1)
        total = left[..., -1:]
        right = total - left
        worth = lambda m: m[:, 1] ** 2 / np.maximum(m[:, 2], 1e-12)
        gain = worth(left) + worth(right) - worth(total)
        allowed = (left[:, 0] >= s.min_leaf) & (right[:, 0] >= s.min_leaf)
        allowed &= (rng.random(gain.shape[:3]) < s.features_per_split)[..., None]
        gain = np.where(allowed, gain, 0).reshape(*gain.shape[:2], -1)
        best = gain.argmax(axis=-1)
        top = np.take_along_axis(gain, best[..., None], -1)[..., 0]
        level = slice(2**depth - 1, 2 ** (depth + 1) - 1)
        forest.feature[:, level] = np.where(top > 0, best // s.bins, -1)
        forest.threshold[:, level] = best % s.bins
        forest.gain[:, level] = top
    moments = _sums(data, forest, s.depth, leaves=True)
    # A leaf that too few of the other half reach takes its parent's figures.
    whole = moments.copy()
    for node in range(nodes - 1, 0, -1):
        whole[:, :, (node - 1) // 2] += whole[:, :, node]
    for node in range(1, nodes):
        thin = whole[:, 0, node] < s.min_leaf / 2
        whole[thin, :, node] = whole[thin, :, (node - 1) // 2]
    forest.moments = whole
    return forest


def predict_effects(rows: DataFrame, forest: EffectForest, key: str) -> DataFrame:
    """Per row: key, `effect`, and its 95 % interval `low` to `high`.

    Only bags that did not draw the row speak for it. How far their answers lie
    apart gives the standard error, less what is due to the choice of trees.
    """
    s = forest.settings
    kind = rows.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins, hashes, _, _ = _columns(batch, forest)
            top, bottom = np.zeros((2, s.bags, s.trees_per_bag, len(bins)))
            for tree in range(s.bags * s.trees_per_bag):
                count, product, square = forest.moments[tree][:, forest.nodes(tree, bins, s.depth)]
                bag, member = divmod(tree, s.trees_per_bag)
                top[bag, member], bottom[bag, member] = product / np.maximum(count, 1), square / np.maximum(count, 1)
            speaks = np.stack([_scramble(hashes, s.seed + bag) >> np.uint64(63) == 1 for bag in range(s.bags)])
            speaks |= ~speaks.any(axis=0)
            n = speaks.sum(axis=0)
            mean_top, mean_bottom = (np.where(speaks, x.mean(axis=1), 0).sum(axis=0) / n for x in (top, bottom))
            scale = np.maximum(mean_bottom, 1e-12)
            effect = mean_top / scale
            error = (top - effect * bottom) / scale  # how far each tree pulls the answer away
            of_bag = error.mean(axis=1)
            between = np.where(speaks, of_bag**2, 0).sum(axis=0) / n
            within = np.where(speaks, error.var(axis=1, ddof=1), 0).sum(axis=0) / n / s.trees_per_bag
            reach = NORMAL_95 * np.sqrt(np.maximum(between - within, between / 4))
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), *(pa.array(x) for x in (effect, effect - reach, effect + reach))], names=[key, "effect", "low", "high"]
            )

    data = rows.select(key, F.xxhash64(key).alias("_hash"), "y_res", "t_res", *[F.col(f).cast("double").alias(f) for f in forest.features])
    return data.mapInArrow(run, f"`{key}` {kind}, effect double, low double, high double")
