"""Exact top-k search by branch and bound over vectors in vertical layout.

Based on de Vries et al. (2002). Each shard is stored with one row per dimension, and scores are
accumulated one block of dimensions at a time. After each block, the norms of the remaining
dimensions bound each candidate's final score, and candidates that cannot reach the top k are
pruned from the arrays.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, desc
from pyspark.sql.types import IntegralType

from larderlab.functions.matrices import to_matrix
from larderlab.llm.vectors import (
    shard_vectors,
    top_k_indices,
    search_shards,
    squared_norm,
    filter_valid_vectors,
)

# Larger shards have a higher k-th best score, so candidates are pruned sooner.
SHARD_ROWS = 16_384

DIMENSION_BLOCKS = 8

# Queries per scan. A candidate is pruned only once every query in the batch has ruled it out.
_QUERY_BATCH_SIZE = 8

# Bounds are widened by this fraction of the vectors' squared magnitude, well above rounding error.
_TOLERANCE = 1e-9

# Scores of integer vectors cannot overflow if both squared norms are below this limit.
_MAX_INTEGER_MAGNITUDE = 2.0**61


def _suffix_norms(vertical: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return each vector's norm from each dimension block onward, followed by a row of zeros."""
    squared_norms = np.add.reduceat(np.square(vertical, dtype=float), starts)
    return np.sqrt(
        np.cumulative_sum(squared_norms[::-1], axis=0, include_initial=True)[::-1]
    )


@dataclass
class VerticalShard:
    """Vectors stored with one row per dimension, highest weight first, for top-k search by gain.

    Gain is the inner product or, if ``euclidean``, the negative squared distance.
    """

    ids: np.ndarray
    vectors: np.ndarray
    euclidean: bool

    def __post_init__(self):
        weights = (
            self.vectors.var(axis=0)
            if self.euclidean
            else np.abs(self.vectors).mean(axis=0)
        )
        self._order = np.argsort(-weights, kind="stable")
        self._vertical = np.ascontiguousarray(self.vectors.T[self._order])
        self._step = -(-len(weights) // DIMENSION_BLOCKS)
        self._starts = np.arange(0, len(weights), self._step)
        self._mass = _suffix_norms(self._vertical, self._starts)

    def gains(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Compute the full gain of each query with its paired candidate or row of candidates."""
        vectors = self.vectors[candidates]
        return (
            -np.square(vectors - queries) if self.euclidean else vectors * queries
        ).sum(axis=-1)

    def survivors(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return unpruned (query, candidate) pairs, including each query's top ``k`` and ties."""
        reordered = queries[:, self._order]
        query_norms = _suffix_norms(reordered.T, self._starts)[:, :, None]
        margin = _TOLERANCE * np.square(query_norms[0] + self._mass[0].max())
        active = np.arange(len(self.ids))
        partial = np.zeros((len(reordered), len(active)))
        threshold = np.full((len(reordered), 1), -np.inf)
        for i, start in enumerate(self._starts, start=1):
            left = reordered[:, start : start + self._step].astype(float)
            right = (
                self._vertical[start : start + self._step]
                .take(active, axis=1)
                .astype(float)
            )
            if self.euclidean:
                squares = np.square(left).sum(axis=1, keepdims=True) + np.square(
                    right
                ).sum(axis=0)
                partial += 2 * (left @ right) - squares
                upper_bound = partial - np.square(
                    query_norms[i] - self._mass[i, active]
                )
            else:
                partial += left @ right
                upper_bound = partial + query_norms[i] * self._mass[i, active]
            if len(active) > k:
                # Fully scoring the current top k gives a lower bound on the k-th best gain.
                top_k = active[partial.argpartition(-k)[:, -k:]]
                lower_bound = self.gains(queries[:, None], top_k).min(
                    axis=1, keepdims=True
                )
                threshold = np.maximum(threshold, lower_bound - margin)
            is_viable = upper_bound >= threshold
            keep_mask = is_viable.any(axis=0)
            active = active[keep_mask]
            partial = partial.compress(keep_mask, axis=1)
        query, candidate = np.nonzero(is_viable[:, keep_mask])
        return query, active[candidate]

    def top(
        self, ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return query id, vector id and score of each query's top ``k``, skipping self-matches."""
        results = []
        for start in range(0, len(ids), _QUERY_BATCH_SIZE):
            query, candidate = self.survivors(
                queries[start : start + _QUERY_BATCH_SIZE], k + 1
            )
            not_self = ids[start + query] != self.ids[candidate]
            query = start + query[not_self]
            candidate = candidate[not_self]
            gains = self.gains(queries[query], candidate)
            scores = np.sqrt(np.abs(gains)) if self.euclidean else gains
            best = top_k_indices(
                query, scores if self.euclidean else -scores, self.ids[candidate], k
            )
            results.append((ids[query[best]], self.ids[candidate[best]], scores[best]))
        return tuple(map(np.concatenate, zip(*results)))


def exact_top_k(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    euclidean: bool = False,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Find each query's ``k`` highest inner products or, if ``euclidean``, smallest distances.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Inner products of integer
    vectors are exact integers; other scores are doubles. Ties are broken by the smaller id, and a
    query never matches its own id.

    Rows are dropped if the id is null, or if the vector is null, empty, has a null or non-finite
    component, or is large enough for a score to overflow. Rows are deduplicated by id, keeping the
    vector that sorts first. A query is compared only with vectors of the same dimension, and
    returns fewer than ``k`` rows if there are too few. Empty input returns no rows.
    """
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (embeddings, queries)
    )
    all_integral = all(isinstance(dtype, IntegralType) for dtype in element_types)

    def prepare_vectors(df: DataFrame) -> DataFrame:
        embedding = col("embedding").cast(
            "array<long>" if all_integral else "array<double>"
        )
        in_range = squared_norm() < _MAX_INTEGER_MAGNITUDE if all_integral else None
        return filter_valid_vectors(df.select("vec_id", embedding), in_range)

    def search(rows: pa.Table, query_block: pa.Table) -> tuple[np.ndarray, ...]:
        shard = VerticalShard(
            rows["vec_id"].to_numpy(), to_matrix(rows["embedding"]), euclidean
        )
        return shard.top(
            query_block["vec_id"].to_numpy(), to_matrix(query_block["embedding"]), k
        )

    shards, count = shard_vectors(prepare_vectors(embeddings), shard_rows, "shard")
    score_type = pa.int64() if all_integral and not euclidean else pa.float64()
    sort_order = asc("score") if euclidean else desc("score")
    return search_shards(
        shards, count, prepare_vectors(queries), search, score_type, sort_order, k
    )
