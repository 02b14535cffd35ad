"""MLlib classifier pipelines with reproducible fitting and cross-validation on predefined folds."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import ProbabilisticClassifier
from pyspark.ml.feature import SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr

from larderlab.operators.joins import union_all
from larderlab.operators.reshape import explode_variants
from larderlab.operators.sampling import train_test_split
from larderlab.runtime import cached, materialize_deterministic, run_concurrently

ROWS_PER_PARTITION = 100_000


@dataclass(frozen=True)
class TrainingSet:
    """Materialized ``rows`` with an integer ``label`` column and a ``fold`` column."""

    rows: DataFrame
    features: Sequence[str]
    label: str
    classes_by_fold: Mapping[int, Sequence[int]]

    def classes(self, without_fold: int | None = None) -> list[int]:
        """Return the distinct classes outside ``without_fold``, in ascending order."""
        class_lists = (
            labels
            for fold, labels in self.classes_by_fold.items()
            if fold != without_fold
        )
        return sorted({label for labels in class_lists for label in labels})


def build_training_set(
    df: DataFrame, key: str, features: Sequence[str], label: str
) -> TrainingSet:
    """Materialize the labelled rows by their unique ``key``. ``df`` should be cheap to scan twice.

    Partitioning and row order are deterministic, because MLlib's random sampling depends on both.
    """
    labelled_df = df.dropna(subset=label)
    fold_stats = (
        labelled_df.groupBy("fold").agg(F.count("*"), collect_set(label)).collect()
    )
    num_partitions = max(
        1, math.ceil(sum(count for _, count, _ in fold_stats) / ROWS_PER_PARTITION)
    )
    classes_by_fold = {fold: labels for fold, _, labels in fold_stats}
    return TrainingSet(
        materialize_deterministic(labelled_df, [key], num_partitions),
        features,
        label,
        classes_by_fold,
    )


def feature_stages(features: Sequence[str]) -> list[Transformer]:
    """Build stages that drop rows with a null feature and assemble the ``features`` vector."""
    not_null_sql = " AND ".join(f"`{name}` IS NOT NULL" for name in features)
    return [
        SQLTransformer(statement=f"SELECT * FROM __THIS__ WHERE {not_null_sql}"),
        VectorAssembler(inputCols=list(features), outputCol="features"),
    ]


def label_stage(label: str, classes: Sequence[int]) -> Transformer:
    """Build a stage that indexes the classes from 0; MLlib would treat a gap as an extra class."""
    return StringIndexerModel.from_labels(list(map(str, classes)), label, "label")


def _index_to_class_sql(index_col: str, classes: Sequence[int]) -> str:
    """Return SQL that maps a label index to its class, or a constant if there is only one class."""
    classes_sql = ", ".join(map(str, classes))
    return (
        f"array({classes_sql})[int({index_col})]" if len(classes) > 1 else classes_sql
    )


def fit_pipeline(
    data: TrainingSet, classifier: ProbabilisticClassifier
) -> PipelineModel:
    """Fit on all rows. The model takes the raw features and adds the class as ``predicted``."""
    stages = feature_stages(data.features)
    classes = data.classes()
    if len(classes) > 1:
        stages += [label_stage(data.label, classes), classifier]
    decode_sql = f"SELECT *, {_index_to_class_sql('prediction', classes)} AS predicted FROM __THIS__"
    return Pipeline(stages=[*stages, SQLTransformer(statement=decode_sql)]).fit(
        data.rows
    )


def held_out_predictions(
    data: TrainingSet, classifiers: Sequence[ProbabilisticClassifier]
) -> DataFrame:
    """Compute out-of-fold predictions for every classifier, running the folds concurrently.

    Returns the input columns, ``place`` (the classifier's index in the list) and ``predicted``.
    """
    folds = [
        fold for fold in sorted(data.classes_by_fold) if data.classes(without_fold=fold)
    ]
    if not folds:
        return explode_variants(
            data.rows.limit(0), data.rows.columns, [dict(place=0, predicted=0)]
        )
    features_df = PipelineModel(feature_stages(data.features)).transform(data.rows)
    index_cols = [f"index_{i}" for i in range(len(classifiers))]

    def predict_fold(fold: int) -> DataFrame:
        classes = data.classes(without_fold=fold)
        train_df, test_df = train_test_split(features_df, fold)
        if len(classes) > 1:
            indexed_df = label_stage(data.label, classes).transform(train_df)
            for classifier, index_col in zip(classifiers, index_cols, strict=True):
                model = classifier.fit(indexed_df)
                model.setPredictionCol(index_col).setRawPredictionCol(
                    ""
                ).setProbabilityCol("")
                test_df = model.transform(test_df)
        variants = [
            dict(place=i, predicted=expr(_index_to_class_sql(index_col, classes)))
            for i, index_col in enumerate(index_cols)
        ]
        return explode_variants(test_df, data.rows.columns, variants)

    with cached(features_df):
        return union_all(
            run_concurrently(features_df.sparkSession, predict_fold, folds)
        )
