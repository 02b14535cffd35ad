"""Random forests trained on the class counts of binned rows, avoiding a row scan per tree.

The model matches MLlib's: up to 32 bins per feature, a per-row Poisson bootstrap, Gini splits and
summed leaf probabilities. Rows with identical bins are indistinguishable to a tree, so Spark
aggregates them into one cell. Each node covers a bounding box of cells. A node too large for one
task is split using counts aggregated across tasks. Once it fits, it is joined to its cells and a
single task builds its subtree. The trees are the same regardless of where that switch happens.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    when,
    xxhash64,
)

from larderlab.functions import splits
from larderlab.functions.numbers import seeded_uniform
from larderlab.functions.splits import BIN_BITS, BINS
from larderlab.operators.joins import join_skewed, union_all
from larderlab.operators.reshape import explode_variants
from larderlab.operators.sampling import train_test_split
from larderlab.operators.task import BinaryClassificationTask
from larderlab.runtime import (
    materialize_deterministic,
    materialize,
    materialize_with_count,
    run_concurrently,
)
from larderlab.sources.literals import literal_table

# Maximum number of features whose bins can be packed into one cell ID.
MOST_FEATURES = 63 // BIN_BITS

# Maximum cells in a subtree built by one task, and maximum nodes sharing one copy of those cells.
CELLS_PER_GROUP = 400_000
NODES_PER_GROUP = 50

# Cells are counted and replicated for hundreds of trees at once, so partitions are kept small.
CELLS_PER_PART = 50_000

# As in MLlib, bin edges come from a sample of about this many training rows. Counts use all rows.
EDGE_ROWS = 10_000

# Fixed-point scale for votes, so their sum does not depend on the order of addition.
_VOTE = 1 << 32

_BOX = ["forest", "low", "high"]
_GROUP = [*_BOX, "part"]
_NODE = [*_BOX, "width", "tried", "tree", "key", "node", "cells"]
_NODE_SCHEMA = ", ".join(f"{name} long" for name in _NODE)


def _compute_bin_edges(values: np.ndarray) -> list[float]:
    """Return midpoints between adjacent values that form roughly equal-frequency bins."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) > BINS:
        quantiles = counts.cumsum().searchsorted(
            np.arange(1, BINS) * len(values) / BINS
        )
        midpoints = midpoints[np.minimum(quantiles, len(midpoints) - 1)]
    return np.unique(midpoints).tolist()


def _bin_features(
    task: BinaryClassificationTask, fold: int, rows: int, seed: int
) -> tuple[DataFrame, dict[str, str]]:
    """Return all rows binned on a fold's training edges, and each varying feature's bin column."""
    feature_cols = sorted(
        {name for names in task.feature_sets.values() for name in names}
    )
    train_df = train_test_split(task.rows.where(isnotnull(task.label)), fold)[0]
    sample_df = train_df.where(
        seeded_uniform(seed, task.key) <= EDGE_ROWS / rows
    ).select(feature_cols)
    sample = sample_df.toArrow()
    edges = {
        name: _compute_bin_edges(sample[name].to_numpy().astype(float))
        for name in feature_cols
    }
    bin_cols = {name: f"_{name}_bin" for name in feature_cols if edges[name]}
    bounds = [[-math.inf, *edges[name], math.inf] for name in bin_cols]
    bucketizer = Bucketizer(
        splitsArray=bounds, inputCols=list(bin_cols), outputCols=list(bin_cols.values())
    )
    return bucketizer.transform(task.rows) if bin_cols else task.rows, bin_cols


def _join_bounding_boxes(cells: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join each cell to every bounding box in its forest that contains it."""
    joined_df = cells.join(broadcast(boxes), "forest")
    for feature in range(MOST_FEATURES):
        mask = (BINS - 1) << BIN_BITS * feature
        cell, low, high = (
            col(name).bitwiseAND(mask) for name in ("cell", "low", "high")
        )
        joined_df = joined_df.where(cell.between(low, high))
    return joined_df


def _meet(cells: DataFrame, nodes: DataFrame) -> PandasCogroupedOps:
    """Cogroup cells and nodes by bounding box and ``part``, with about one group per partition."""
    num_partitions = max(1, nodes.select(_GROUP).distinct().count())
    inputs = cells.select(*_GROUP, "cell", "label", "rows"), nodes.toDF(*nodes.columns)
    left, right = (
        df.repartition(num_partitions, *_GROUP).groupBy(*_GROUP) for df in inputs
    )
    return left.cogroup(right)


def _cells_to_arrays(cells: pa.Table) -> list[np.ndarray]:
    """Return cell IDs, labels and row counts. Test cells have a count of zero and sort first."""
    sorted_cells = cells.sort_by([("rows", "ascending"), ("cell", "ascending")])
    return [sorted_cells[name].to_numpy() for name in ("cell", "label", "rows")]


def _split_nodes(cells: DataFrame, nodes: DataFrame, depth: int) -> DataFrame:
    """Replace each node with its two children, or set its ``vote`` if it is a leaf."""

    def compute_partial_counts(shard: pa.Table, parents: pa.Table) -> pa.Table:
        cell_ids, labels, row_counts = _cells_to_arrays(shard)
        sampler = splits.make_bootstrap_sampler(2 * cell_ids + labels, row_counts)
        node_indexes = np.zeros_like(cell_ids)
        histograms = []
        all_shifts = BIN_BITS * np.arange(MOST_FEATURES)[None]
        cell_counts = splits.bin_counts(
            cell_ids, labels, np.ones(len(cell_ids)), node_indexes, all_shifts
        )
        for node in parents.to_pylist():
            key = node["key"]
            node_id = np.array([node["node"]])
            shifts = splits.sample_feature_shifts(
                key, node_id, node["width"], node["tried"]
            )
            class_counts = splits.bin_counts(
                cell_ids, labels, sampler(key), node_indexes, shifts
            )
            histograms.append(
                np.append(
                    class_counts, cell_counts[:, :, shifts[0] // BIN_BITS]
                ).astype(float)
            )
        return parents.select(_NODE).append_column("counts", pa.array(histograms))

    def split_node(partials: pa.Table) -> pa.Table:
        node = partials.select(_NODE).to_pylist()[0]
        node_id = np.array([node["node"]])
        class_counts, cell_counts = np.sum(
            partials["counts"].to_pylist(), axis=0
        ).reshape(2, 2, 1, -1, BINS)
        best_split = splits.find_best_splits(class_counts, node_id < 1 << depth)
        probability, is_split, candidate, split_bin = (
            value.item() for value in best_split
        )
        output_nodes = [node | {"vote": round(probability * _VOTE)}]
        if is_split:
            shifts = splits.sample_feature_shifts(
                node["key"], node_id, node["width"], node["tried"]
            )
            shift = int(shifts[0, candidate])
            left_count = int(cell_counts[:, 0, candidate, : split_bin + 1].sum())
            other_features_mask = ~((BINS - 1) << shift)
            left_child = 2 * node["node"]
            high = node["high"] & other_features_mask | split_bin << shift
            low = node["low"] & other_features_mask | (split_bin + 1) << shift
            output_nodes = [
                node | dict(node=left_child, high=high, cells=left_count),
                node
                | dict(node=left_child + 1, low=low, cells=node["cells"] - left_count),
            ]
        return pa.Table.from_pylist(
            output_nodes, pa.schema(dict.fromkeys([*_NODE, "vote"], pa.int64()))
        )

    num_shards = ceil(col("cells") / CELLS_PER_PART)
    joined_df = _join_bounding_boxes(cells, nodes.select(*_BOX, "cells").distinct())
    sharded_cells_df = joined_df.withColumn("part", pmod(xxhash64("cell"), num_shards))
    replicated_nodes_df = nodes.withColumn(
        "part", explode(sequence(lit(0).cast("long"), num_shards - 1))
    )
    partials_df = _meet(sharded_cells_df, replicated_nodes_df).applyInArrow(
        compute_partial_counts, f"{_NODE_SCHEMA}, counts array<double>"
    )
    by_node = partials_df.groupBy("forest", "tree", "node")
    return by_node.applyInArrow(split_node, f"{_NODE_SCHEMA}, vote long")


def _compute_subtree_votes(
    cells: DataFrame, nodes: DataFrame, sizes: Mapping[str, int], depth: int
) -> DataFrame:
    """Compute votes from subtrees that fit in one task. Nodes with the same box share its cells."""

    def score_subtrees(box_cells: pa.Table, roots: pa.Table) -> pa.Table:
        cell_ids, labels, row_counts = _cells_to_arrays(box_cells)
        sampler = splits.make_bootstrap_sampler(2 * cell_ids + labels, row_counts)
        test_count = int((row_counts == 0).sum())
        votes = {name: np.zeros(test_count, np.int64) for name in sizes}
        for root in roots.to_pylist():
            probabilities = splits.predict_leaf_probabilities(
                cell_ids, labels, sampler(root["key"]), test_count, root, depth
            )
            tree_votes = np.rint(probabilities * _VOTE).astype(np.int64)
            for name, size in sizes.items():
                votes[name] += tree_votes * (root["tree"] < size)
        return pa.table(
            {
                "forest": box_cells["forest"][:test_count],
                "cell": cell_ids[:test_count],
                **votes,
            }
        )

    node_index = row_number().over(Window.partitionBy(*_BOX).orderBy("tree")) - 1
    batched_nodes_df = materialize(
        nodes.withColumn("part", floor(node_index / NODES_PER_GROUP))
    )
    replicated_cells_df = _join_bounding_boxes(
        cells, batched_nodes_df.select(_GROUP).distinct()
    )
    schema = ", ".join(f"{name} long" for name in ["forest", "cell", *sizes])
    return _meet(replicated_cells_df, batched_nodes_df).applyInArrow(
        score_subtrees, schema
    )


def _votes(
    cells: DataFrame, roots: DataFrame, sizes: Mapping[str, int], depth: int
) -> DataFrame:
    """Sum the tree votes for each test cell, with one column per forest size."""
    is_leaf = isnotnull("vote")
    is_large = col("cells") > CELLS_PER_GROUP
    levels = [materialize(roots.withColumn("vote", lit(None).cast("long")))]
    while not (large_nodes_df := levels[-1].where(is_large & ~is_leaf)).isEmpty():
        levels.append(materialize(_split_nodes(cells, large_nodes_df, depth)))
    nodes_df = union_all(levels)
    vote_sums = [
        F.sum(when(col("tree") < size, col("vote")).otherwise(0)).alias(name)
        for name, size in sizes.items()
    ]
    leaf_votes_df = _join_bounding_boxes(
        cells.where("rows = 0"), nodes_df.where(is_leaf).groupBy(_BOX).agg(*vote_sums)
    )
    subtree_votes_df = _compute_subtree_votes(
        cells, nodes_df.where(~is_large & ~is_leaf), sizes, depth
    )
    votes_df = union_all(
        [subtree_votes_df, leaf_votes_df.select(subtree_votes_df.columns)]
    )
    return votes_df.groupBy("forest", "cell").agg(
        *(F.sum(name).alias(name) for name in sizes)
    )


def counted_forest_predictions(
    task: BinaryClassificationTask,
    train_counts: Mapping[int, int],
    sizes: Sequence[int],
    depth: int,
    seed: int,
) -> DataFrame:
    """Predict each fold in ``train_counts`` (fold to training size) from all other labelled rows.

    Returns the key, ``features``, ``fold``, ``actual``, ``trees`` and ``predicted``.
    """
    spark = task.rows.sparkSession

    def encode_cell_id(bin_cols: Sequence[str]) -> Column:
        shifted = (
            shiftleft(col(name).cast("long"), BIN_BITS * i)
            for i, name in enumerate(bin_cols)
        )
        return sum(shifted, lit(0).cast("long")).alias("cell")

    binned_folds = run_concurrently(
        spark,
        lambda fold: _bin_features(task, fold, train_counts[fold], seed),
        train_counts,
    )
    configs = product(
        zip(train_counts, binned_folds, strict=True), task.feature_sets.items()
    )
    train_dfs, test_dfs, forest_specs = [], [], []
    for forest_id, (
        (fold, (binned_df, bin_cols)),
        (feature_set_id, features),
    ) in enumerate(configs):
        varying_cols = [bin_cols[name] for name in features if name in bin_cols]
        join_keys = lit(forest_id).cast("long").alias("forest"), encode_cell_id(
            varying_cols
        )
        train_df, test_df = train_test_split(binned_df, fold)
        train_dfs.append(
            train_df.select(
                *join_keys, task.is_positive().cast("long").alias("label")
            ).dropna()
        )
        output_cols = (
            task.key,
            lit(feature_set_id).alias("features"),
            "fold",
            col(task.label).alias("actual"),
        )
        test_dfs.append(test_df.select(*join_keys, *output_cols))
        forest_specs.append(
            (
                forest_id,
                fold,
                feature_set_id,
                max(1, len(varying_cols)),
                math.isqrt(len(features)),
            )
        )

    train_cells_df = (
        union_all(train_dfs)
        .groupBy("forest", "cell", "label")
        .agg(count("*").alias("rows"))
    )
    zero_cols = dict.fromkeys(["label", "rows"], lit(0).cast("long"))
    held_out_df = materialize(union_all(test_dfs))
    test_cells_df = (
        held_out_df.select("forest", "cell").distinct().withColumns(zero_cols)
    )
    cells_df, cell_count = materialize_with_count(
        union_all([train_cells_df, test_cells_df])
    )
    cells_df = materialize_deterministic(
        cells_df, cells_df.columns, math.ceil(cell_count / CELLS_PER_PART)
    )

    schema = "forest long, fold int, features int, width long, tried long"
    forests_df = literal_table(spark, forest_specs, schema).join(
        cells_df.groupBy("forest").agg(count("*").alias("cells")), "forest"
    )
    trees_df = forests_df.withColumn(
        "tree", explode(sequence(lit(0), lit(max(sizes) - 1)))
    )
    tree_seed = xxhash64(lit(seed), "fold", "features", "tree")
    root_cols = dict(
        low=lit(0), high=lit(BINS**MOST_FEATURES - 1), node=lit(1), key=tree_seed
    )
    roots_df = trees_df.withColumns(root_cols).select(
        *(col(name).cast("long") for name in _NODE)
    )

    vote_cols = {f"votes_{size}": size for size in sizes}
    votes_df = materialize(_votes(cells_df, roots_df, vote_cols, depth))
    variants = [
        dict(trees=size, predicted=task.class_of(2 * col(name) >= size * _VOTE))
        for name, size in vote_cols.items()
    ]
    scored_df = join_skewed(held_out_df, votes_df, ["forest", "cell"], [task.key])
    return explode_variants(
        scored_df, [task.key, "features", "fold", "actual"], variants
    )
