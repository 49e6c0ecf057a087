"""Effect models recover a known effect. All rows are made up."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from churnscope.operators import effects


@pytest.fixture(scope="module")
def trial(spark):
    """Treatment depends on x in a curved way, as does the outcome; the effect is 1 where z > 0 and 0 elsewhere."""
    rng = np.random.default_rng(5)
    n = 12_000
    x, z, noise = rng.normal(size=(3, n))
    treated = (rng.random(n) < 0.2 + 0.6 * (np.abs(x) > 1)).astype(float)
    outcome = 2 * x**2 + treated * (z > 0) + rng.normal(size=n) / 2
    rows = pd.DataFrame({"id": np.arange(n), "x": x, "z": z, "noise": noise, "T": treated, "Y": outcome})
    made = VectorAssembler(inputCols=["x", "z"], outputCol="_x").transform(spark.createDataFrame(rows).repartition(4))
    boosted = {name: GBTRegressor(featuresCol="_x", labelCol=of, maxIter=15, maxDepth=3, seed=1) for name, of in (("m", "Y"), ("e", "T"))}
    done = effects.out_of_fold(effects.with_fold(made, "id", 2, 3), boosted, 2)
    return done.withColumn("y_res", F.col("Y") - F.col("m")).withColumn("t_res", F.col("T") - F.col("e")).drop("_x").cache()


def test_residuals_remove_what_both_depend_on(trial):
    got = trial.toPandas()
    assert len(got) == 12_000 and got["id"].is_unique
    raw = got["Y"][got["T"] == 1].mean() - got["Y"][got["T"] == 0].mean()
    effect = (got["y_res"] * got["t_res"]).sum() / (got["t_res"] ** 2).sum()
    assert raw > 1.5 and abs(effect - 0.5) < 0.08


def test_forest_recovers_the_effect_with_intervals(trial):
    forest = effects.fit_effect_forest(trial, "id", ["x", "z", "noise"])
    got = effects.predict_effects(trial, forest, "id").toPandas().merge(trial.select("id", "z").toPandas(), on="id")
    clear = got[got["z"].abs() > 0.3]
    truth = (clear["z"] > 0).astype(float)
    assert (clear["effect"] - truth).abs().mean() < 0.15
    assert ((clear["low"] <= truth) & (truth <= clear["high"])).mean() > 0.85
    assert (clear["high"] - clear["low"]).median() < 0.8
    # Three in ten splits could not choose z.
    assert forest.importance()["z"] > 0.6


def test_models_are_the_same_on_rows_put_together(spark):
    """Ten times the rows leave as many to fit on, and the same predictions. All rows are made up."""
    rng = np.random.default_rng(8)
    x, z = rng.normal(size=3_000), rng.integers(0, 3, 3_000).astype(float)
    rows = pd.DataFrame({"id": np.arange(3_000), "x": x, "z": z, "T": (x > 0) * 1.0, "Y": x + z + rng.normal(size=3_000)})
    once = effects.in_bins(effects.with_fold(spark.createDataFrame(rows), "id", 2, 3), ["x", "z"], 32)
    tenfold = once.crossJoin(spark.range(10).select(F.col("id").alias("copy")))
    together = effects.alike_together(tenfold, ["x", "z"], ["T", "Y"])
    assert together.count() == effects.alike_together(once, ["x", "z"], ["T", "Y"]).count() <= 2 * 32 * 3
    assert together.agg(F.sum("_n")).first()[0] == 30_000
    vectors = VectorAssembler(inputCols=["x", "z"], outputCol="_x")
    boosted = GBTRegressor(featuresCol="_x", labelCol="Y", maxIter=5, maxDepth=3, seed=1)
    plain = effects.out_of_fold(vectors.transform(once), {"m": boosted}, 2)
    short = effects.out_of_fold(vectors.transform(once), {"m": boosted.copy().setWeightCol("_n")}, 2, vectors.transform(together))
    both = plain.select("id", "m").toPandas().merge(short.select("id", "m").toPandas(), on="id")
    assert len(both) == 3_000 and np.allclose(both["m_x"], both["m_y"])
