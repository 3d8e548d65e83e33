"""Gradient-boosted trees, fitted on a bounded sample and applied as a built-in expression.

Each tree takes a Newton step on the logistic loss (Friedman, 2001; Chen and Guestrin, 2016). Trees
are complete and stored as heaps, so the model is plain data and its expression has a fixed size.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from pubweave.llm.expressions import let

_TREES_SCHEMA = (
    "array<struct<feature: array<int>, cut: array<double>, leaf: array<double>>>"
)
_CALIBRATION_STEPS = 30


@dataclass(frozen=True)
class BoostingSettings:
    """So many ``trees`` of one ``depth``, shrunk by ``rate``, with up to ``cuts`` per feature."""

    trees: int = 80
    depth: int = 4
    rate: float = 0.3
    ridge: float = 1.0
    cuts: int = 48


@dataclass(frozen=True)
class Tree:
    """Node ``n`` leads to ``2n + 2`` if its ``feature`` exceeds its ``cut``, else to ``2n + 1``."""

    feature: list[int]
    cut: list[float]
    leaf: list[float]

    def predict(self, features: np.ndarray) -> np.ndarray:
        """The leaf of each row of a matrix."""
        rows = np.arange(len(features))
        node = np.zeros(len(features), int)
        for _ in range(len(self.cut).bit_length()):
            above = features[rows, np.take(self.feature, node)] > np.take(
                self.cut, node
            )
            node = 2 * node + 1 + above
        return np.take(self.leaf, node - len(self.cut))


@dataclass(frozen=True)
class TreeEnsemble:
    """The log odds of a row are ``offset`` plus ``slope`` times the sum of its leaves."""

    trees: tuple[Tree, ...]
    depth: int
    slope: float = 1.0
    offset: float = 0.0

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, boosting: BoostingSettings
    ) -> TreeEnsemble:
        """Fit trees to a matrix of one row per example and to their boolean labels."""
        cuts = (_candidate_thresholds(column, boosting.cuts) for column in features.T)
        questions = [(at, cut) for at, own in enumerate(cuts) for cut in own]
        answers = np.array([features[:, at] > cut for at, cut in questions], float)
        trees, margins = [], np.zeros(len(labels))
        for _ in range(boosting.trees):
            chance = _sigmoid(margins)
            asked, leaves = _fit_tree(
                answers, labels - chance, chance * (1 - chance), boosting
            )
            feature, cut = zip(*(questions[each] for each in asked))
            trees.append(Tree(list(feature), list(cut), leaves.tolist()))
            margins += trees[-1].predict(features)
        return cls(tuple(trees), boosting.depth)

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> TreeEnsemble:
        """Refit slope and offset to held-out rows, against softened labels (Platt, 1999)."""
        targets = np.where(
            labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
        )
        terms = np.stack([self._sums(features), np.ones(len(labels))])
        weights = np.zeros(2)
        for _ in range(_CALIBRATION_STEPS):
            chance = _sigmoid(weights @ terms)
            curvature = (terms * chance * (1 - chance)) @ terms.T + 1e-6 * np.eye(2)
            weights += np.linalg.solve(curvature, terms @ (targets - chance))
        return replace(self, slope=float(weights[0]), offset=float(weights[1]))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """The chance that each row of a matrix has the label."""
        return _sigmoid(self.offset + self.slope * self._sums(features))

    def probability(self, features: Column) -> Column:
        """The same chance for an array column, computed within the JVM."""
        trees = F.from_json(
            F.lit(json.dumps([asdict(tree) for tree in self.trees])), _TREES_SCHEMA
        )
        levels = F.sequence(F.lit(1), F.lit(self.depth))

        def leaf(row: Column, tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (row[tree["feature"][node]] > tree["cut"][node]).cast("int")
                )

            return tree["leaf"][
                F.aggregate(levels, F.lit(0), descend) - (2**self.depth - 1)
            ]

        def leaves(row: Column) -> Column:
            return F.aggregate(
                trees, F.lit(0.0), lambda total, tree: total + leaf(row, tree)
            )

        return 1 / (1 + F.exp(-self.offset - self.slope * let(features, leaves)))

    def _sums(self, features: np.ndarray) -> np.ndarray:
        return sum(
            (tree.predict(features) for tree in self.trees), np.zeros(len(features))
        )


def _candidate_thresholds(column: np.ndarray, most: int) -> list[float]:
    values = np.unique(column)
    if len(values) > most:
        values = np.unique(np.quantile(column, np.linspace(0, 1, most), method="lower"))
    return ((values[1:] + values[:-1]) / 2).tolist() or [0.0]


def _fit_tree(
    answers: np.ndarray,
    errors: np.ndarray,
    weights: np.ndarray,
    boosting: BoostingSettings,
) -> tuple[list[int], np.ndarray]:
    """Level by level, the question that gains most at each node; then the values of the leaves."""

    def gain(error: np.ndarray, weight: np.ndarray) -> np.ndarray:
        return error**2 / (weight + boosting.ridge)

    rows, node, asked = np.arange(len(errors)), np.zeros(len(errors), int), []
    for level in range(boosting.depth):
        inside = node[:, None] == np.arange(2**level)
        sums = np.stack([inside * errors[:, None], inside * weights[:, None]])
        yes = answers @ sums
        both = sums.sum(axis=1, keepdims=True)
        # Rounded, so that the noise of summing can't decide between equally good questions.
        best = (gain(*yes) + gain(*(both - yes))).round(8).argmax(axis=0)
        node = 2 * node + answers[best[node], rows].astype(int)
        asked += best.tolist()
    error, weight = (
        np.bincount(node, each, 2**boosting.depth) for each in (errors, weights)
    )
    return asked, boosting.rate * error / (weight + boosting.ridge)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
