"""Forest jobs by their laws: test rows fixed, predictions inside each ticker's training range."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from barlake.operators import models
from barlake.plans import quotes
from barlake.session import work_dir


def test_lagged_features_come_from_the_previous_day(spark, small):
    grid = quotes.quote_business_grid(spark, small)
    lagged = quotes.lagged_features(grid)
    w = Window.partitionBy("ticker").orderBy("date")
    want = grid.select("ticker", "date", F.lag("open").over(w).alias("open"))
    got = lagged.select("ticker", "date", "open")
    assert sorted(want.collect()) == sorted(got.collect())


def grown(x, y):
    """A regression tree by plain search, as nested tuples."""
    best = None
    for j in range(x.shape[1]) if len(set(y)) > 1 else ():
        for at in sorted(set(x[:, j]))[:-1]:
            part = x[:, j] <= at
            error = sum(((side - side.mean()) ** 2).sum() for side in (y[part], y[~part]))
            if best is None or error < best[0] - 1e-9:
                best = error, j, at, part
    return (best[1], best[2], grown(x[best[3]], y[best[3]]), grown(x[~best[3]], y[~best[3]])) if best else y.mean()


def test_a_tree_equals_plain_search():
    for seed in range(20):
        rng = np.random.default_rng(seed)
        x, y = rng.integers(0, 12, (30, 3)).astype(float), rng.normal(size=30)
        tree, plain = models.fit_forest(x, y, trees=1, bootstrap=False), grown(x, y)
        for row, guess in zip(x, models.predict_forest(tree, x)):
            node = plain
            while isinstance(node, tuple):
                node = node[2] if row[node[0]] <= node[1] else node[3]
            assert math.isclose(node, guess)


def test_forests_learn_and_repeat():
    rng = np.random.default_rng(1)
    x = rng.uniform(size=(300, 3))
    y = np.where(x[:, 0] > 0.5, 3.0, 1.0) + x[:, 1]
    guess = models.predict_forest(models.fit_forest(x[:200], y[:200]), x[200:])
    assert np.mean((guess - y[200:]) ** 2) < 0.05 * np.var(y[200:])
    assert (guess == models.predict_forest(models.fit_forest(x[:200], y[:200]), x[200:])).all()
    assert models.predict_forest(models.fit_forest(x[:1], y[:1]), x[:2]).tolist() == [y[0]] * 2


def test_folds_are_contiguous_and_scored_by_forests_of_the_others(spark):
    rng = np.random.default_rng(2)
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(12)]
    values = rng.uniform(1, 9, (12, 6))
    rows = [("AAAA", d, *map(float, v)) for d, v in zip(days, values)] + [("FEWX", days[0], *map(float, values[0]))]
    grid = spark.createDataFrame(rows, "ticker string, date date, " + ", ".join(f"{c} double" for c in quotes.VALUES))
    base = work_dir(spark, "folds")
    found = {(r.ticker, r.fold): r for r in quotes.cross_validate(grid, base).collect()}
    assert [found["AAAA", f].n_test for f in range(5)] == [3, 3, 2, 2, 2]
    assert [(found["FEWX", f].n_train, found["FEWX", f].n_test) for f in range(5)] == [(0, 1)] + [(1, 0)] * 4
    at = 0
    for fold in range(5):
        test = np.arange(at, at := at + found["AAAA", fold].n_test)
        rest = np.setdiff1d(np.arange(12), test)
        forest = models.fit_forest(values[rest, 1:], values[rest, 0])
        misses = models.predict_forest(forest, values[test, 1:]) - values[test, 0]
        assert found["AAAA", fold].n_train == len(rest)
        assert math.isclose(found["AAAA", fold].rmse, math.sqrt(np.mean(misses ** 2)))
    assert spark.read.parquet(f"{base}/models").count() == 2
