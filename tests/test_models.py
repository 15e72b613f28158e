"""Boosted trees on seeded counts with a planted structure."""

from __future__ import annotations

import pickle

import numpy as np
import pytest
from pyspark.sql import functions as F

from beatgrid.models import boosting
from beatgrid.models.boosting import BoostedTrees, fit_series


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up counts: a category effect, a smooth trend and Poisson noise.
    rng = np.random.default_rng(7)
    n = 4000
    cat = rng.integers(0, 5, n)
    x = rng.uniform(0, 1, n)
    mu = np.exp(0.3 + 0.4 * cat - 1.0 * x)
    y = rng.poisson(mu)
    rows = [(int(c), float(v), int(t)) for c, v, t in zip(cat, x, y)]
    return spark.createDataFrame(rows, "c int, x double, n long")


def _poisson_deviance(df, pred):
    y = F.col("n").cast("double")
    p = F.col(pred)
    return df.agg(F.avg(2 * (F.when(y > 0, y * F.log(y / p)).otherwise(0.0) - (y - p)))).first()[0]


def test_poisson_trees_beat_the_mean(planted):
    model = BoostedTrees(features=["c", "x"], rounds=8, rate=0.5, max_leaves=8, min_rows_per_leaf=20,
                         categories={"c": 5}).fit(planted)
    scored = model.transform(planted)
    mean = planted.agg(F.avg("n")).first()[0]
    baseline = _poisson_deviance(planted.withColumn("m", F.lit(mean)), "m")
    assert _poisson_deviance(scored, "prediction") < 0.8 * baseline
    assert scored.agg(F.min("prediction")).first()[0] > 0


def test_quantile_trees_cover_their_level(planted):
    model = BoostedTrees(features=["c", "x"], loss="quantile", quantile=0.9, rounds=8, rate=0.5, max_leaves=8,
                         min_rows_per_leaf=20, categories={"c": 5}).fit(planted)
    share = model.transform(planted).agg(F.avg((F.col("n") <= F.col("prediction")).cast("double"))).first()[0]
    assert 0.82 <= share <= 0.97


def test_quantile_leaves_hold_the_quantile_of_their_rows(planted):
    model = BoostedTrees(features=["c", "x"], loss="quantile", quantile=0.9, rounds=1, rate=1.0, max_leaves=8,
                         min_rows_per_leaf=20, categories={"c": 5}).fit(planted)
    rows = model.transform(planted).toPandas()
    assert rows.prediction.nunique() > 2 and len(model.trees[0].leaves()) == 8
    for value, n in rows.groupby("prediction")["n"]:
        assert (n <= value + 1e-3).mean() >= 0.9 and (n < value - 1e-3).mean() < 0.9


def test_blocks_give_the_trees_of_the_whole_table(planted, monkeypatch):
    """If all blocks take part in every round, many tasks, one task and a series of its own find the same splits."""
    monkeypatch.setattr(boosting, "TURNS", 1)
    settings = dict(features=["c", "x"], rounds=3, rate=0.3, max_leaves=8, categories={"c": 5})
    for loss in ("poisson", "quantile"):
        many = BoostedTrees(loss=loss, quantile=0.8, block_rows=500, **settings).fit(planted)
        one = BoostedTrees(loss=loss, quantile=0.8, **settings).fit(planted)
        assert [t.feature for t in many.trees] == [t.feature for t in one.trees]
        rows = planted.toPandas()
        columns, y = [rows["c"].to_numpy(float), rows["x"].to_numpy(float)], rows["n"].to_numpy(float)
        assert np.allclose(many.scores(columns), one.scores(columns))
        own = BoostedTrees(loss=loss, quantile=0.8, **settings).fit_rows(columns, y)
        assert np.abs(own.scores(columns) - one.scores(columns)).mean() < 0.05 * y.mean()


def test_blocks_take_turns(planted):
    """Several blocks a turn predict as well as one."""
    errors = []
    for block_rows in (100, 65_536):
        model = BoostedTrees(features=["c", "x"], rounds=8, rate=0.5, max_leaves=8, categories={"c": 5}, block_rows=block_rows).fit(planted)
        errors.append(_poisson_deviance(model.transform(planted), "prediction"))
    assert abs(errors[0] - errors[1]) < 0.05 * errors[1] and max(errors) < 1.2


def test_every_series_has_its_own_model(spark):
    rows = [("counts", key, float(x % 10), x % 10 * scale) for key, scale in (("a", 1), ("b", 5)) for x in range(200)]
    table = spark.createDataFrame(rows, "kind string, key string, x double, n int")
    found = fit_series(table, {"counts": BoostedTrees(features=["x"], rounds=60, rate=0.3)}, ["key"]).collect()
    predicted = {r.key: pickle.loads(r.model).scores([np.array([2.0, 9.0])]) for r in found}
    assert np.allclose(predicted["a"], [2, 9], rtol=0.05) and np.allclose(predicted["b"], [10, 45], rtol=0.05)


def test_no_rows(planted):
    assert BoostedTrees(features=["c", "x"], rounds=2).fit(planted.limit(0)).trees[0].value.tolist() == [0.0]
