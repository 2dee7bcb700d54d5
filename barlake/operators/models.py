"""Random forests of regression trees, one for each series, trained in Spark tasks.

All trees of a forest grow together, level by level, so that each step is a
few numpy operations over all their rows.  A series is a daily one: the calendar
bounds its length, and Spark trains the series side by side.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Forest settings: 100 trees, fixed seed, every feature considered at each split, grown until leaves are pure.
TREES, SEED = 100, 42


class Forest(NamedTuple):
    """Nodes of all trees; the first nodes are the roots.  A leaf has feature -1, ``left`` is followed by its sibling."""

    trees: int
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray


FOREST_SCHEMA = "trees int, feature array<int>, threshold array<double>, left array<int>, value array<double>"


def best_splits(x: np.ndarray, y: np.ndarray, node: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each node, the squared sums that its best split of one feature explains, and the threshold.

    Rows are sorted by node and ``x``; ``starts`` holds each node's first row.
    A node whose ``x`` are all equal explains minus infinity.
    """
    sums, place = np.concatenate([[0.0], np.cumsum(y)]), np.arange(len(y))
    ends = np.append(starts[1:], len(y))
    below, count = sums[1:] - sums[starts][node], place + 1 - starts[node]
    above, rest = sums[ends][node] - sums[1:], ends[node] - place - 1
    score = np.full(len(y), -np.inf)
    cut = np.flatnonzero((node[1:] == node[:-1]) & (x[1:] > x[:-1]))
    score[cut] = below[cut] ** 2 / count[cut] + above[cut] ** 2 / rest[cut]
    best = np.maximum.reduceat(score, starts)
    hits = np.flatnonzero(score == best[node])[::-1]
    at = np.zeros(len(starts), int)
    at[node[hits]] = hits
    after = x[np.minimum(at + 1, len(x) - 1)]
    middle = x[at] + (after - x[at]) / 2
    return best, np.where(middle < after, middle, x[at])


def fit_forest(x: np.ndarray, y: np.ndarray, trees: int = TREES, seed: int = SEED, bootstrap: bool = True) -> Forest:
    """Grow trees on ``x`` (rows by features) and ``y``, each on rows drawn with replacement."""
    n, centre = len(y), y.mean()
    drawn = np.random.default_rng(seed).integers(0, n, (trees, n)) if bootstrap else np.tile(np.arange(n), (trees, 1))
    rows, node = drawn.ravel(), np.repeat(np.arange(trees), n)
    ranks = np.stack([np.unique(column, return_inverse=True)[1] for column in x.T])
    levels, size = [], trees
    while len(rows):
        sort = lambda key: np.argsort(node * n + key, kind="stable")
        order = sort(0)
        rows, node = rows[order], node[order]
        starts = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]]))
        held = y[rows]
        low, high = np.minimum.reduceat(held, starts), np.maximum.reduceat(held, starts)
        mean = np.add.reduceat(held, starts) / np.diff(np.append(starts, len(rows)))
        top, feature, threshold = np.full((3, len(starts)), -np.inf)
        for j in range(x.shape[1]):
            order = sort(ranks[j][rows])
            best, at = best_splits(x[rows[order], j], y[rows[order]] - centre, node, starts)
            better = (best > top) & (low < high)
            top[better], feature[better], threshold[better] = best[better], j, at[better]
        split = np.isfinite(top)
        feature = np.where(split, feature, -1).astype(int)
        left = np.where(split, size + 2 * (np.cumsum(split) - 1), -1)
        levels.append((feature, np.where(split, threshold, 0.0), left, np.clip(mean, low, high)))
        going = split[node]
        rows, node = rows[going], node[going]
        node = left[node] - size + (x[rows, feature[node]] > threshold[node])
        size += 2 * int(split.sum())
    return Forest(trees, *map(np.concatenate, zip(*levels)))


def predict_forest(forest: Forest, x: np.ndarray) -> np.ndarray:
    """The mean over all trees of the leaf that each row falls into."""
    at, row = np.tile(np.arange(forest.trees), (len(x), 1)), np.arange(len(x))[:, None]
    while (inner := forest.feature[at] >= 0).any():
        right = x[row, forest.feature[at]] > forest.threshold[at]
        at = np.where(inner, forest.left[at] + right, at)
    leaves = forest.value[at]
    return np.clip(leaves.mean(1), leaves.min(1), leaves.max(1))


def _features(rows: pd.DataFrame, features: list[str]) -> np.ndarray:
    """Features as numbers; a column that never had a value counts as 0."""
    return rows[features].astype(float).fillna(0.0).to_numpy()


def fit_forests(rows: DataFrame, keys: list[str], order: str, features: list[str], label: str) -> DataFrame:
    """One forest for each group of ``keys``, a row each.  Rows without a label are left out."""
    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(order)
        forest = fit_forest(_features(group, features), group[label].to_numpy(float))
        return group[keys].head(1).assign(**{name: [part] for name, part in forest._asdict().items()})

    kinds = ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}" for k in keys)
    return rows.where(F.col(label).isNotNull()).select(*keys, order, label, *features).groupBy(*keys).applyInPandas(
        fit, f"{kinds}, {FOREST_SCHEMA}")


def predict_forests(forests: DataFrame, rows: DataFrame, keys: list[str], features: list[str]) -> DataFrame:
    """The rows without their features, with ``y_pred`` from the forest of their group; null where there is none."""
    kept = [c for c in rows.columns if c not in features]

    def predict(group: pd.DataFrame, saved: pd.DataFrame) -> pd.DataFrame:
        guess = np.full(len(group), np.nan)
        if len(saved) and len(group):
            guess = predict_forest(Forest(*saved[list(Forest._fields)].iloc[0]), _features(group, features))
        return group[kept].assign(y_pred=guess)

    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in kept)
    scored = rows.groupBy(*keys).cogroup(forests.groupBy(*keys)).applyInPandas(predict, f"{kinds}, y_pred double")
    return scored.withColumn("y_pred", F.nanvl("y_pred", F.lit(None).cast("double")))
