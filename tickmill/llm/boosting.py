"""Gradient-boosted trees over a few whole-number features, learned from counts and applied as an SQL expression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass
class Node:
    """A leaf with a ``value``, or a question: is ``feature`` at most ``limit``?"""

    value: float = 0.0
    feature: int = -1
    limit: int = 0
    low: Node | None = None
    high: Node | None = None

    def of(self, rows: np.ndarray) -> np.ndarray:
        if self.low is None:
            return np.full(len(rows), self.value)
        return np.where(rows[:, self.feature] <= self.limit, self.low.of(rows), self.high.of(rows))

    def column(self, features: list[Column]) -> Column:
        if self.low is None:
            return F.lit(self.value)
        asked = features[self.feature] <= self.limit
        return F.when(asked, self.low.column(features)).otherwise(self.high.column(features))


def grow(rows: np.ndarray, slope: np.ndarray, bend: np.ndarray, depth: int, steady: float) -> Node:
    """A tree that lowers the loss most, given its first and second derivatives for each row."""
    value = float(-slope.sum() / (bend.sum() + steady))
    best, choice = 1e-6, None
    for feature in range(rows.shape[1]) if depth else ():
        order = np.argsort(rows[:, feature], kind="stable")
        g, h, own = np.cumsum(slope[order]), np.cumsum(bend[order]), rows[order, feature]
        cuts = np.flatnonzero(np.diff(own))
        if len(cuts):
            gain = (
                g[cuts] ** 2 / (h[cuts] + steady)
                + (g[-1] - g[cuts]) ** 2 / (h[-1] - h[cuts] + steady)
                - g[-1] ** 2 / (h[-1] + steady)
            )
            if gain.max() > best:
                best, choice = float(gain.max()), (feature, int(own[cuts[gain.argmax()]]))
    if choice is None:
        return Node(value)
    low = rows[:, choice[0]] <= choice[1]
    parts = [grow(rows[side], slope[side], bend[side], depth - 1, steady) for side in (low, ~low)]
    return Node(value, *choice, *parts)


@dataclass
class Boosted:
    """Trees whose values add up to the logarithm of the odds."""

    trees: list[Node]
    rate: float

    def odds(self, rows: np.ndarray) -> np.ndarray:
        return self.rate * sum((tree.of(rows) for tree in self.trees), np.zeros(len(rows)))

    def column(self, features: list[Column]) -> Column:
        """The same for the features of one row as columns."""
        return self.rate * sum((tree.column(features) for tree in self.trees), F.lit(0.0))


def fit(rows: np.ndarray, yes: np.ndarray, no: np.ndarray, trees: int = 30, depth: int = 3, rate: float = 0.3) -> Boosted:
    """Learn from different ``rows`` of features, each seen ``yes`` times with label 1 and ``no`` times with label 0."""
    model = Boosted([], rate)
    odds = np.zeros(len(rows))
    for _ in range(trees if len(rows) else 0):
        chance = 1 / (1 + np.exp(-odds))
        total = yes + no
        model.trees.append(grow(rows, total * chance - yes, total * chance * (1 - chance), depth, steady=1.0))
        odds += rate * model.trees[-1].of(rows)
    return model
