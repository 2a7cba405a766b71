"""Gradient-boosted trees of fixed depth for yes-or-no questions, fitted and applied in numpy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BINS, CALM = 32, 2.0


class Trees(NamedTuple):
    edges: np.ndarray  # of the bins, one row for each measure
    measures: np.ndarray  # the measure that each inner node asks for, one row for each tree
    cuts: np.ndarray  # rows whose bin is above the cut go right
    leaves: np.ndarray
    base: float


def _bins(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.column_stack([np.searchsorted(e, v, "left") for e, v in zip(edges, values.T, strict=True)])


def _leaf(bins: np.ndarray, measures: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The leaf of one tree that each row comes to; the children of node k are 2k + 1 and 2k + 2."""
    node, rows = np.zeros(len(bins), np.int64), np.arange(len(bins))
    for _ in range(int(np.log2(len(measures) + 1))):
        node = 2 * node + 1 + (bins[rows, measures[node]] > cuts[node])
    return node - len(measures)


def boost_trees(values: np.ndarray, label: np.ndarray, rounds: int = 80, depth: int = 4, rate: float = 0.2) -> Trees:
    """Fit `rounds` trees to rows of measures and their labels, 0 or 1."""
    n, m = values.shape
    edges = np.sort(np.quantile(values, np.linspace(0, 1, BINS + 1)[1:-1], axis=0, method="lower").T, axis=1)
    bins = _bins(values, edges)
    share = float(np.clip(label.mean(), 1e-6, 1 - 1e-6))
    base = float(np.log(share / (1 - share)))
    sums, inner = np.full(n, base), 2**depth - 1
    measures, cuts, leaves = np.zeros((rounds, inner), np.int64), np.full((rounds, inner), BINS), np.zeros((rounds, inner + 1))
    for k in range(rounds):
        chance = 1 / (1 + np.exp(-sums))
        slope, bend = chance - label, chance * (1 - chance)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            cells = [(node - first) * BINS + bins[:, j] for j in range(m)]
            s, b = (np.stack([np.bincount(c, x, width * BINS).reshape(width, BINS).cumsum(axis=1) for c in cells], axis=1) for x in (slope, bend))
            s_all, b_all = s[:, :, -1:], b[:, :, -1:]
            gain = (s**2 / (b + CALM) + (s_all - s) ** 2 / (b_all - b + CALM)).reshape(width, -1)
            best = gain.argmax(axis=1)
            measures[k, first : first + width], cuts[k, first : first + width] = np.divmod(best, BINS)
            node = 2 * node + 1 + (bins[np.arange(n), measures[k, node]] > cuts[k, node])
        leaf = node - inner
        leaves[k] = -rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + CALM)
        sums += leaves[k, leaf]
    return Trees(edges, measures, cuts, leaves, base)


def chances(trees: Trees, values: np.ndarray) -> np.ndarray:
    """The probability of label 1 for every row."""
    bins, sums = _bins(values, trees.edges), np.full(len(values), trees.base)
    for measures, cuts, leaves in zip(trees.measures, trees.cuts, trees.leaves, strict=True):
        sums += leaves[_leaf(bins, measures, cuts)]
    return 1 / (1 + np.exp(-sums))
