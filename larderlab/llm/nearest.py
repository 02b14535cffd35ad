"""Approximate nearest neighbours: search a small-world graph per shard and merge the results."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, exists

from larderlab.functions.matrices import to_lists, to_matrix
from larderlab.llm.batches import to_list_array, counts_to_offsets, expand_runs
from larderlab.llm.corpus import write_scratch
from larderlab.llm.small_world import NO_NODE, Graph
from larderlab.llm.vectors import (
    SHARD_ROWS,
    shard_vectors,
    top_k_indices,
    group_per_partition,
    search_shards,
    filter_valid_vectors,
)

_INDEX_SCHEMA = (
    "shard int, width int, degree int, node int, "
    "vec_ids array<long>, embedding array<double>, neighbours array<int>"
)


def _filter_nonzero_vectors(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select("vec_id", col("embedding").cast("array<double>"))
    return filter_valid_vectors(
        vectors, exists("embedding", lambda component: component != 0)
    )


def build_index(
    embeddings: DataFrame,
    degree: int = 16,
    beam_width: int = 64,
    shard_rows: int = SHARD_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Index every valid, non-zero vector, in shards of about ``shard_rows`` rows.

    Returns a materialized table with one row per node, which can be saved and searched later.
    Identical vectors in a shard share one node that lists their ``vec_ids``, so duplicates cannot
    dominate the graph. ``neighbours`` holds a node's neighbours on all layers in one flat array.
    """
    if not 2 <= degree <= beam_width:
        raise ValueError("The degree must be at least 2, and the beam at least as wide")

    def build_shard_index(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        vectors, inverse = np.unique(
            to_matrix(shard["embedding"]), axis=0, return_inverse=True
        )
        rng = np.random.default_rng([seed, shard["shard"][0].as_py()])
        order = rng.permutation(len(vectors))
        graph = Graph.build(vectors[order], degree, beam_width, rng)
        node = np.argsort(order)[inverse]
        ids = shard["vec_id"].to_numpy()[np.argsort(node, kind="stable")]
        return pa.table(
            {
                "shard": shard["shard"][: len(vectors)],
                "width": shard["width"][: len(vectors)],
                "degree": np.full(len(vectors), degree, np.int32),
                "node": np.arange(len(vectors), dtype=np.int32),
                "vec_ids": to_list_array(ids, counts_to_offsets(np.bincount(node))),
                "embedding": to_lists(graph.vectors),
                "neighbours": to_list_array(graph.neighbours, graph.offsets),
            }
        )

    vectors, n_shards = shard_vectors(
        _filter_nonzero_vectors(embeddings), shard_rows, "shard"
    )
    return write_scratch(
        group_per_partition(vectors, n_shards, "shard", "width").applyInArrow(
            build_shard_index, _INDEX_SCHEMA
        )
    )


def search_index(
    index: DataFrame, queries: DataFrame, k: int = 10, beam_width: int = 96
) -> DataFrame:
    """Find each query's approximate ``k`` nearest vectors by double-precision Euclidean distance.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact distance as ``score``. Ties go
    to the smaller id, and a query never matches its own id. A larger ``beam_width`` improves recall.

    Null ids are ignored, as are vectors that are null, empty, zero or contain a null or non-finite
    component. Duplicate ids keep only their smallest vector. A query is compared only with vectors
    of the same dimension, so it may return fewer than ``k`` rows. Empty inputs return no rows.
    """

    def search_shard(
        nodes: pa.Table, query_block: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        nodes = nodes.sort_by("node")
        neighbours, vec_ids = (
            nodes[name].combine_chunks() for name in ("neighbours", "vec_ids")
        )
        adjacency = neighbours.offsets.to_numpy(), neighbours.values.to_numpy()
        graph = Graph(
            to_matrix(nodes["embedding"]), *adjacency, nodes["degree"][0].as_py()
        )
        candidates, sq_distances = graph.search(
            to_matrix(query_block["embedding"]), max(beam_width, k + 1)
        )
        cutoff = np.partition(sq_distances, k)[:, [k]]
        query_idx, candidate_idx = np.nonzero(
            (candidates != NO_NODE) & (sq_distances <= cutoff)
        )
        node = candidates[query_idx, candidate_idx]
        id_offsets = vec_ids.offsets.to_numpy()
        hit_idx, position = expand_runs(np.minimum(np.diff(id_offsets)[node], k + 1))
        ids = vec_ids.values.to_numpy()[id_offsets[node[hit_idx]] + position]
        query_ids = query_block["vec_id"].to_numpy()[query_idx[hit_idx]]
        distances = np.sqrt(sq_distances[query_idx, candidate_idx])[hit_idx]
        non_self = np.flatnonzero(ids != query_ids)
        top_k = non_self[
            top_k_indices(query_ids[non_self], distances[non_self], ids[non_self], k)
        ]
        return query_ids[top_k], ids[top_k], distances[top_k]

    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    return search_shards(
        index,
        n_shards,
        _filter_nonzero_vectors(queries),
        search_shard,
        pa.float64(),
        asc("score"),
        k,
    )
