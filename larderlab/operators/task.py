"""Binary classification task definition shared by the k-NN, SVM and random forest operators."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, when

from larderlab.operators.cells import POINT
from larderlab.operators.joins import join_skewed
from larderlab.operators.reshape import explode_variants
from larderlab.runtime import materialize

# Rows of ``BinaryClassificationTask.points`` that match on these columns get the same prediction.
QUERY_COLUMNS = ("features", POINT, "fold")
QUERY_SCHEMA = f"features int, {POINT} array<double>, fold int"


@dataclass(frozen=True)
class BinaryClassificationTask:
    """A task to predict each fold in ``held_out`` from the labelled rows of all other folds.

    ``rows`` has a unique integer ``key``, ``fold``, ``label`` and finite features; it is read
    several times, so it should be stored or checkpointed. Rows with a null label are scored but
    excluded from training. The first of the two ``classes`` is the positive class and wins ties.
    Every feature set is evaluated, and its id appears in the results as ``features``.
    """

    rows: DataFrame
    key: str
    label: str
    classes: tuple[str, str]
    feature_sets: Mapping[int, Sequence[str]]
    held_out: Sequence[int]

    def is_positive(self) -> Column:
        """Return whether the label is the positive class, or null for unlabelled rows."""
        return col(self.label) == self.classes[0]

    def is_held_out(self) -> Column:
        """Return whether a row belongs to a held-out fold."""
        return col("fold").isin(list(self.held_out))

    def class_of(self, is_positive: Column) -> Column:
        """Map a boolean prediction to its class label."""
        return when(is_positive, self.classes[0]).otherwise(self.classes[1])

    def points(self) -> DataFrame:
        """Return one feature vector per input row and feature set, zero-padded to equal length."""
        width = max(map(len, self.feature_sets.values()))
        variants = [
            {
                "features": set_id,
                POINT: array(*names, *[lit(0.0)] * (width - len(names))),
            }
            for set_id, names in self.feature_sets.items()
        ]
        labelled = self.rows.withColumn("positive", self.is_positive())
        points = explode_variants(
            labelled, [self.key, "fold", self.label, "positive"], variants
        )
        return points.withColumn(POINT, col(POINT).cast("array<double>"))

    def attach(self, predictions: DataFrame) -> DataFrame:
        """Join predictions on ``QUERY_COLUMNS`` to the input rows and their ``actual`` labels."""
        queries = self.points().select(
            self.key, *QUERY_COLUMNS, col(self.label).alias("actual")
        )
        return join_skewed(
            queries, materialize(predictions), QUERY_COLUMNS, [self.key]
        ).drop(POINT)


def train_test_task(
    train_df: DataFrame,
    test_df: DataFrame,
    key: str,
    label: str,
    classes: tuple[str, str],
    features: Sequence[str],
) -> BinaryClassificationTask:
    """Build a task that trains on ``train_df`` and predicts ``test_df``, which needs no labels."""
    train_fold = train_df.select(key, *features, label, lit(0).alias("fold"))
    test_fold = test_df.select(key, *features, lit(1).alias("fold"))
    df = materialize(train_fold.unionByName(test_fold, allowMissingColumns=True))
    return BinaryClassificationTask(
        df, key, label, classes, {len(features): features}, held_out=[1]
    )
