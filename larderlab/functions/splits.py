"""Gini split computation on weighted cells. A cell bit-packs all feature bins into one integer.

Every random choice is a hash of the tree and a cell or node, so it is deterministic across tasks.
The root is node 1, and the children of node n are 2n and 2n + 1.
"""

import math
from collections.abc import Callable

import numpy as np

BIN_BITS = 5
BINS = 1 << BIN_BITS


def _hash_uniform(seed: int, values: np.ndarray) -> np.ndarray:
    """Hash each value to a number in [0, 1) using SplitMix64."""
    bits = values.astype(np.uint64) * 0x9E3779B97F4A7C15 + seed % 2**64
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
    return ((bits ^ bits >> 31) >> 24) / 2**40


def make_bootstrap_sampler(
    group_ids: np.ndarray, sizes: np.ndarray
) -> Callable[[int], np.ndarray]:
    """Build a function that maps a tree's seed to the bootstrap sample count of each group.

    Each row is independently sampled Poisson(1) times, so a group of size n has a Poisson(n) count.
    """
    means = np.union1d(sizes, [0])
    mean_idx, outcomes, cdfs = means.searchsorted(sizes), [], []
    for index, mean in enumerate(means.tolist()):
        radius = 8 * math.isqrt(mean) + 12 if mean else 0
        outcomes.append(np.arange(max(0, mean - radius), mean + radius + 1.0))
        cum_weights = np.cumprod(np.r_[1, mean / outcomes[-1][1:]]).cumsum()
        cdfs.append(2 * index + cum_weights / cum_weights[-1])
    outcomes, cdfs = np.concatenate(outcomes), np.concatenate(cdfs)
    return lambda seed: outcomes[
        cdfs.searchsorted(2 * mean_idx + _hash_uniform(seed, group_ids))
    ]


def sample_feature_shifts(
    seed: int, nodes: np.ndarray, num_features: int, k: int
) -> np.ndarray:
    """Sample ``k`` candidate features per node and return their bit offsets within a cell."""
    order = _hash_uniform(
        ~seed, nodes[:, None] * num_features + np.arange(num_features)
    ).argsort(axis=1, stable=True)
    return BIN_BITS * order[:, :k]


def bin_counts(
    cells: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    node_idx: np.ndarray,
    shifts: np.ndarray,
) -> np.ndarray:
    """Sum weights by label, node, candidate feature and bin. ``node_idx`` maps cells to nodes."""
    num_nodes = len(shifts)
    offsets = (labels * num_nodes + node_idx) * BINS
    indices = (offsets + (cells >> shift[node_idx] & BINS - 1) for shift in shifts.T)
    histograms = [
        np.bincount(idx, weights, 2 * num_nodes * BINS).reshape(2, num_nodes, BINS)
        for idx in indices
    ]
    return np.stack(histograms, axis=2)


def find_best_splits(
    counts: np.ndarray, can_split: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's positive rate, split flag, best candidate index and last left-side bin."""
    negatives, positives = counts[:, :, 0].sum(axis=2)
    totals = negatives + positives
    impure = np.flatnonzero(can_split & (negatives > 0) & (positives > 0))
    left_negatives, left_positives = counts[:, impure].cumsum(axis=3)
    left = left_negatives + left_positives
    total = totals[impure, None, None]
    excess = left_positives * total - left * positives[impure, None, None]
    gains = (excess**2 / np.maximum(left * (total - left), 1)).reshape(
        -1, counts[0, 0].size
    )
    best = np.zeros(len(totals), int)
    has_split = np.zeros(len(totals), bool)
    best[impure], has_split[impure] = gains.argmax(axis=1), gains.any(axis=1)
    return positives / np.maximum(totals, 1), has_split, *np.divmod(best, BINS)


def predict_leaf_probabilities(
    cells: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    num_queries: int,
    root: dict,
    max_depth: int,
) -> np.ndarray:
    """Grow a tree from ``root``; return leaf probabilities for the first ``num_queries`` cells."""
    probabilities = np.zeros(num_queries)
    pending = np.arange(num_queries)
    active = np.r_[pending, np.flatnonzero(weights)]
    cells = cells[active]
    labels = labels[active]
    weights = weights[active]
    nodes = np.array([root["node"]])
    node_idx = np.zeros(len(active), int)
    while len(pending):
        shifts = sample_feature_shifts(root["key"], nodes, root["width"], root["tried"])
        counts = bin_counts(cells, labels, weights, node_idx, shifts)
        positive_rate, has_split, candidate, threshold = find_best_splits(
            counts, nodes < 1 << max_depth
        )
        probabilities[pending] = positive_rate[node_idx[: len(pending)]]
        is_active = has_split[node_idx]
        pending = pending[is_active[: len(pending)]]
        active = np.flatnonzero(is_active)
        cells = cells[active]
        labels = labels[active]
        weights = weights[active]
        node_idx = node_idx[active]
        shift = shifts[np.arange(len(nodes)), candidate]
        node_idx = (2 * has_split.cumsum() - 2)[node_idx] + (
            cells >> shift[node_idx] & BINS - 1 > threshold[node_idx]
        )
        nodes = (2 * nodes[has_split, None] + [0, 1]).ravel()
    return probabilities
