"""Small gradient-boosted trees for a two-class target.

All nodes of one depth share a split, so a tree is a few comparisons and a table of
leaf values, and scoring many rows takes a few array operations.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

from ledgerlens.llm.ftrl import sigmoid


@dataclass
class BoostedTrees:
    """Trees as (features, cuts, leaf values); a row's bits pick its leaf."""

    prior: float = 0.0
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of features."""
        total = np.full(len(rows), self.prior)
        for features, cuts, leaves in self.trees:
            total += leaves[(rows[:, features] > cuts) @ (1 << np.arange(len(features)))]
        return sigmoid(total)


def fit_trees(rows: np.ndarray, target: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3,
              bins: int = 16, l2: float = 1.0) -> BoostedTrees:
    """Boost trees on the logistic loss; with one class only, the model is its prior."""
    share = (target.sum() + 0.5) / (len(target) + 1)
    model = BoostedTrees(float(np.log(share / (1 - share))))
    if len(np.unique(target)) < 2:
        return model
    cuts = [np.unique(np.quantile(column, np.arange(1, bins) / bins)) for column in rows.T]
    total = np.full(len(rows), model.prior)
    for _ in range(trees):
        chance = sigmoid(total)
        slope, curve = target - chance, chance * (1 - chance)
        leaf, chosen = np.zeros(len(rows), np.int64), []
        for level in range(depth):
            best = (-1.0, 0, 0.0)
            for feature, places in enumerate(cuts):
                for cut in places:
                    side = leaf * 2 + (rows[:, feature] > cut)
                    slopes = np.bincount(side, slope, 2 << level)
                    gain = (slopes ** 2 / (np.bincount(side, curve, 2 << level) + l2)).sum()
                    if gain > best[0]:
                        best = (gain, feature, cut)
            chosen.append(best[1:])
            leaf = leaf * 2 + (rows[:, best[1]] > best[2])
        features, splits = (np.array(x) for x in zip(*reversed(chosen), strict=True))
        size = 1 << depth
        leaves = rate * np.bincount(leaf, slope, size) / (np.bincount(leaf, curve, size) + l2)
        total += leaves[leaf]
        model.trees.append((features, splits, leaves))
    return model
