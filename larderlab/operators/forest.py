"""Random forests of unpruned trees, fitted with MLlib in batches of trees.

An unpruned tree grows with its training set, so hundreds of them may not fit in one process.
Because the trees are independent, each batch is fitted with its own seed, adds its votes to the
test rows, and is then released.

MLlib scans every row for every tree and level. When that is too expensive, ``counted_forest``
trains the same kind of forest from aggregated counts, using its own random sampling.
"""

import math
import zlib
from collections.abc import Iterator, Sequence
from itertools import pairwise, product
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, avg, col, isnotnull, lit, when

from larderlab.functions.numbers import seeded_uniform
from larderlab.operators.counted_forest import MOST_FEATURES, counted_forest_predictions
from larderlab.operators.joins import union_all
from larderlab.operators.reshape import explode_variants
from larderlab.operators.sampling import train_test_split
from larderlab.operators.task import BinaryClassificationTask
from larderlab.runtime import materialize_deterministic, materialize, run_concurrently

# Maximum tree depth supported by MLlib.
DEPTH = 30

# Labelled training rows per forest. Larger inputs are downsampled to about this size.
TRAINING_ROWS = 200_000

# Limit on trees times training rows per batch, which bounds the nodes held in memory at once.
TREE_ROWS_PER_BATCH = 4_000_000

# Trees times training rows, across all forests of a task, above which ``counted_forest`` is used.
MLLIB_TREE_ROWS = 20_000_000

ROWS_PER_PARTITION = 25_000

# Label metadata that saves MLlib a pass to count the classes.
_TWO_CLASSES = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class _TrainingData(NamedTuple):
    """Materialized training rows, their positive rate, and the features that can split them.

    MLlib creates a leaf whenever none of the sampled features can split a node, so a constant
    feature would stop tree growth early.
    """

    rows: DataFrame
    positive_share: float
    varying: Sequence[str]


def _batches(sizes: Sequence[int], rows: int) -> Iterator[range]:
    """Yield the tree indexes of each batch. Every forest size falls on a batch boundary."""
    batch_size = max(1, TREE_ROWS_PER_BATCH // rows)
    for start, end in pairwise([0, *sorted(sizes)]):
        yield from (
            range(first, min(first + batch_size, end))
            for first in range(start, end, batch_size)
        )


def tree_batch(trees: range, features: int, seed: int) -> RandomForestClassifier:
    """Build the estimator for a batch of trees, with their summed votes in the ``batch`` column."""
    return RandomForestClassifier(
        featuresCol="vector",
        rawPredictionCol="batch",
        probabilityCol="",
        predictionCol="",
        numTrees=len(trees),
        maxDepth=DEPTH,
        featureSubsetStrategy=str(math.isqrt(features)),
        seed=zlib.crc32(f"{seed}:{trees.start}".encode()),
        cacheNodeIds=True,
        checkpointInterval=-1,
    )


def forest_predictions(
    task: BinaryClassificationTask,
    sizes: Sequence[int],
    seed: int,
    training_rows: int | None = TRAINING_ROWS,
) -> DataFrame:
    """Predict held-out rows with forests of several sizes, each a subset of the next larger one.

    Each tree uses its own bootstrap sample of the other folds and considers the square root of the
    number of features per split. Training sets larger than ``training_rows`` are downsampled to
    about that size using ``seed``; pass None to use all rows. Every held-out row is predicted.
    Returns the key, ``features``, ``fold``, ``actual``, ``trees`` and ``predicted``.
    """
    spark = task.rows.sparkSession
    labelled_df = task.rows.filter(isnotnull(task.label))
    fold_counts = dict(labelled_df.groupBy("fold").count().collect())
    available_counts = {
        fold: sum(fold_counts.values()) - fold_counts.get(fold, 0)
        for fold in task.held_out
    }
    train_counts = {
        fold: min(count, training_rows or count)
        for fold, count in available_counts.items()
        if count
    }
    if (
        max(sizes) * sum(train_counts.values()) * len(task.feature_sets)
        > MLLIB_TREE_ROWS
        and all(count == available_counts[fold] for fold, count in train_counts.items())
        and max(map(len, task.feature_sets.values())) <= MOST_FEATURES
    ):
        return counted_forest_predictions(task, train_counts, sizes, DEPTH, seed)
    feature_cols = sorted(
        {name for names in task.feature_sets.values() for name in names}
    )
    output_cols = [task.key, "fold", col(task.label).alias("actual")]

    def build_training_data(fold: int) -> _TrainingData:
        is_sampled = (
            seeded_uniform(seed, task.key)
            <= train_counts[fold] / available_counts[fold]
        )
        label = task.is_positive().cast("double").alias("label", metadata=_TWO_CLASSES)
        sample_df = (
            train_test_split(labelled_df, fold)[0]
            .filter(is_sampled)
            .select(task.key, label, *feature_cols)
        )
        train_df = materialize_deterministic(
            sample_df, [task.key], math.ceil(train_counts[fold] / ROWS_PER_PARTITION)
        )
        varying_features = array(
            *(when(F.min(name) < F.max(name), name) for name in feature_cols)
        )
        positive_rate, features = train_df.agg(
            avg("label"), array_compact(varying_features)
        ).first()
        return _TrainingData(
            train_df, positive_rate, [] if positive_rate in (0, 1) else features
        )

    def compute_votes(config: tuple[int, int]) -> DataFrame:
        fold, feature_set_id = config
        training = training_sets[fold]
        test_df = train_test_split(task.rows, fold)[1]
        features = [
            name
            for name in task.feature_sets[feature_set_id]
            if name in training.varying
        ]
        if not features:
            prior_votes = lit([size * training.positive_share for size in sizes])
            return test_df.select(
                *output_cols,
                prior_votes.alias("votes"),
                lit(feature_set_id).alias("features"),
            )
        vector = array_to_vector(array(*features).cast("array<double>")).alias("vector")
        train_df = training.rows.select("label", vector)
        votes_df = test_df.select(*output_cols, vector, zero_votes)
        for trees in _batches(sizes, train_counts[fold]):
            estimator = tree_batch(trees, len(task.feature_sets[feature_set_id]), seed)
            scored_df = estimator.fit(train_df).transform(votes_df)
            batch_votes = vector_to_array("batch")[1]
            votes = (
                col("votes")[i] + batch_votes * int(trees.stop <= size)
                for i, size in enumerate(sizes)
            )
            votes_df = materialize(
                scored_df.withColumn("votes", array(*votes)).drop("batch")
            )
        return votes_df.drop("vector").withColumn("features", lit(feature_set_id))

    zero_votes = lit([0.0] * len(sizes)).alias("votes")
    training_sets = dict(
        zip(
            train_counts,
            run_concurrently(spark, build_training_data, train_counts),
            strict=True,
        )
    )
    vote_dfs = run_concurrently(
        spark, compute_votes, product(train_counts, task.feature_sets), at_once=10
    )
    empty_df = task.rows.select(
        *output_cols, zero_votes, lit(0).alias("features")
    ).limit(0)
    variants = [
        dict(trees=size, predicted=task.class_of(2 * col("votes")[i] >= size))
        for i, size in enumerate(sizes)
    ]
    return explode_variants(
        union_all([empty_df, *vote_dfs]),
        [task.key, "features", "fold", "actual"],
        variants,
    )
