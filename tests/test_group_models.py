"""Tests for the food group classifiers and their metrics, against MLlib and on held-out data."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql.functions import col

from larderlab.nutrition import FOOD_GROUPS, MACROS
from larderlab.operators import evaluation
from larderlab.operators.estimators import (
    fit_pipeline,
    held_out_predictions,
    build_training_set,
)
from larderlab.plans import group_models
from larderlab.plans.curation_sql import PLAUSIBLE_PRODUCTS
from larderlab.plans.group_models_sql import GROUP_MODEL_FEATURES, TUNE_BAYES
from larderlab.plans.quality_sql import REJECTED_PRODUCTS
from larderlab.sources.literals import literal_table
from larderlab.sources.store import StoredTable
from tests.catalogues import identical_products
from tests.support import assert_same_rows, run_sql, write_tables


def test_accuracy_and_weighted_f1_match_hand_computed_values(spark):
    pairs = zip([1, 1, 1, 2, 2, 3], [1, 1, 2, 2, 2, 2], strict=True)
    rows = [*((1, *pair) for pair in pairs), (2, 1, 1), (2, 1, None)]
    predictions = literal_table(spark, rows, "fold int, actual int, predicted int")
    accuracy = evaluation.cross_validated_accuracy(predictions, []).first()
    assert accuracy == pytest.approx((8, (4 / 6 + 1 / 2) / 2, 1 / 2, 4 / 6))
    f1 = evaluation.cross_validated_f1(predictions, []).first().f1
    assert f1 == pytest.approx((0.622222 + 2 / 3) / 2)


@pytest.fixture(scope="module")
def vectors(spark, small_dir):
    features_df = group_models.group_model_features(spark, small_dir)
    assembler = VectorAssembler(inputCols=list(MACROS), outputCol="features")
    return assembler.transform(features_df.withColumn("fold", col("fold") - 1))


def test_bayes_parameters_match_mllib(spark, small_dir, vectors):
    model = NaiveBayes(smoothing=1.0).fit(vectors)
    result = np.array(
        sorted(group_models.bayes_group_model(spark, small_dir).collect())
    )
    assert np.allclose(
        result[:, 2:], np.column_stack([model.pi, model.theta.toArray()])
    )


def test_bayes_predictions_and_confusion_matrix_match_mllib(spark, small_dir, vectors):
    expected = []
    for fold in range(5):
        model = NaiveBayes(smoothing=1.0).fit(vectors.where(col("fold") != fold))
        for row in model.transform(vectors.where(col("fold") == fold)).collect():
            codes = row.category_groups_num, int(row.prediction) + 1
            expected.append((row.fdc_id, fold + 1, *codes, float(max(row.probability))))
    assert_same_rows(
        group_models.bayes_group_predictions(spark, small_dir).collect(), expected
    )
    matrix = (
        group_models.group_confusion(spark, small_dir).where("products > 0").collect()
    )
    expected_counts = Counter(
        (actual, predicted) for _, _, actual, predicted, _ in expected
    )
    assert {
        (row.actual, row.predicted): row.products for row in matrix
    } == expected_counts


def test_logistic_grid_search_matches_mllib_cross_validator(spark, small_dir, vectors):
    logistic = LogisticRegression(family="multinomial")
    cross_validator = CrossValidator(
        estimator=logistic,
        estimatorParamMaps=ParamGridBuilder()
        .addGrid(logistic.maxIter, [3, 5, 10])
        .build(),
        evaluator=MulticlassClassificationEvaluator(metricName="f1"),
        numFolds=5,
        foldCol="fold",
        parallelism=3,
    )
    result = sorted(group_models.tune_logistic(spark, small_dir).collect())
    assert [row.f1 for row in result] == pytest.approx(
        cross_validator.fit(vectors).avgMetrics
    )
    assert [row for row in result if row.is_best] == [
        max(result, key=lambda row: row.f1)
    ]


@pytest.fixture(scope="module")
def comparison(spark, small_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("comparison"))
    return (
        group_models.compare_group_classifiers(spark, small_dir, output_dir).collect(),
        output_dir,
    )


def test_logistic_and_forest_outperform_naive_bayes_on_held_out_rows(
    small_dir, comparison
):
    rows, _ = comparison
    scores = {
        f: {r.setting: r.f1 for r in rows if r.family == f} for f in group_models.GRIDS
    }
    bayes_f1 = {
        str(row["smoothing"]): row["f1"]
        for row in run_sql(small_dir, TUNE_BAYES).to_pylist()
    }
    assert scores["bayes"] == pytest.approx(bayes_f1)
    assert set(scores["forest"]) == {"3x3", "5x3", "3x5", "5x5"}
    assert min(scores["logistic"].values()) > bayes_f1["1"]
    assert min(scores["forest"].values()) > bayes_f1["1"] + 0.15
    best = sorted((row.family, row.f1) for row in rows if row.is_best)
    assert best == sorted(
        (family, max(f1_scores.values())) for family, f1_scores in scores.items()
    )


def test_best_models_are_saved_and_score_unlabelled_rows(spark, comparison):
    _, output_dir = comparison
    foods = [(0, 0, 10), (22, 12, 0), (None, 1, 1)]
    unlabelled_df = literal_table(
        spark, foods, "protein double, fats double, carbohydrates double"
    )
    for family in ("logistic", "forest"):
        model = PipelineModel.load(
            StoredTable(spark, f"{output_dir}/models/{family}").folder()
        )
        drink, meat = model.transform(unlabelled_df).collect()
        assert (
            FOOD_GROUPS[meat.predicted] == "Meat and Eggs"
            and drink.predicted != meat.predicted
        )
    assert StoredTable(spark, f"{output_dir}/models/bayes").read().count() == len(
        FOOD_GROUPS
    )


def test_tuning_curves_match_comparison_for_each_hyperparameter(
    spark, small_dir, comparison
):
    param_names = {
        "bayes": ["smoothing"],
        "logistic": ["max_iter"],
        "forest": ["trees", "max_depth"],
    }
    expected = [
        (row.family, row.setting, name, int(value), row.f1)
        for row in comparison[0]
        for name, value in zip(
            param_names[row.family], row.setting.split("x"), strict=True
        )
    ]
    assert_same_rows(group_models.tuning_curves(spark, small_dir).collect(), expected)


@pytest.mark.parametrize(
    ("predict", "tune", "parameters"),
    [
        (
            group_models.logistic_group_predictions,
            group_models.tune_logistic,
            ["max_iter"],
        ),
        (
            group_models.forest_group_predictions,
            group_models.tune_forest,
            ["trees", "max_depth"],
        ),
    ],
)
def test_grid_search_f1_matches_prediction_job_f1(
    spark, odd_dir, predict, tune, parameters
):
    scores = evaluation.cross_validated_f1(
        predict(spark, odd_dir), parameters
    ).collect()
    assert {row.rows for row in scores} == {
        run_sql(odd_dir, GROUP_MODEL_FEATURES).num_rows
    }
    tuning_results = tune(spark, odd_dir).drop("is_best").collect()
    assert_same_rows(tuning_results, [(*row[:-2], row.f1) for row in scores])


def test_only_classes_seen_in_training_are_predicted(spark):
    rows = [(i, 1, 7, 90.0 + i) for i in range(6)]
    rows += [(6, 2, 2, 1.0), (7, 2, 5, 50.0), (8, 2, None, 3)]
    df = literal_table(spark, rows, "id int, fold int, code int, x double")
    data = build_training_set(df, "id", ["x"], "code")
    result = held_out_predictions(
        data, [LogisticRegression(), RandomForestClassifier()]
    ).collect()
    assert len(result) == 16
    assert all(row.predicted in {1: (2, 5), 2: (7,)}[row.fold] for row in result)
    single_class_data = build_training_set(df.where("fold = 1"), "id", ["x"], "code")
    model = fit_pipeline(single_class_data, RandomForestClassifier())
    assert {row.predicted for row in model.transform(df.drop("code")).collect()} == {7}


def test_forest_pipeline_matches_mllib_with_many_duplicates(spark):
    df = spark.range(0, 30_000, 1, 1).selectExpr(
        "id",
        "1 AS fold",
        "if(id < 10000, 0D, id % 23) AS x",
        "int(id % 23 + id % 5 > 12) AS code",
    )
    forest = RandomForestClassifier(numTrees=3, maxDepth=5, seed=4)
    pipeline_model = fit_pipeline(
        build_training_set(df.repartition(5), "id", ["x"], "code"), forest
    )
    vectors = VectorAssembler(inputCols=["x"], outputCol="features").transform(df)
    mllib_model = forest.fit(vectors.withColumnRenamed("code", "label"))
    result = (
        pipeline_model.transform(df).select("id", "predicted", "probability").collect()
    )
    assert (
        result
        == mllib_model.transform(vectors)
        .select("id", "prediction", "probability")
        .collect()
    )


def test_comparison_is_empty_with_fewer_products_than_folds(spark, tmp_path):
    data_dir = write_tables(tmp_path, identical_products(4))
    assert group_models.compare_group_classifiers(spark, data_dir).isEmpty()


def test_suggested_groups_are_consistent_with_nearest_labelled_product(
    spark, medium_dir
):
    ungrouped = run_sql(
        medium_dir,
        f"""
        SELECT p.*, branded_food_category
        FROM ({PLAUSIBLE_PRODUCTS}) p JOIN ({REJECTED_PRODUCTS}) USING (fdc_id)
        WHERE reason = 'no_group' ORDER BY fdc_id
        """,
    ).to_pandas()
    result = (
        group_models.score_ungrouped_products(spark, medium_dir)
        .orderBy("fdc_id")
        .toPandas()
    )
    assert np.allclose(
        result[["fdc_id", *MACROS]], ungrouped[["fdc_id", *MACROS]], rtol=0
    )
    assert list(result["predicted_group"]) == [
        FOOD_GROUPS[code] for code in result["predicted"]
    ]

    train = run_sql(medium_dir, f"{GROUP_MODEL_FEATURES} ORDER BY fdc_id").to_pandas()
    diffs = result[list(MACROS)].to_numpy()[:, None] - train[list(MACROS)].to_numpy()
    nearest_codes = train["category_groups_num"].to_numpy()[
        (diffs**2).sum(axis=2).argmin(axis=1)
    ]
    majority_code = train["category_groups_num"].mode()[0]
    assert (result["predicted"] == nearest_codes).mean() > 2 * (
        nearest_codes == majority_code
    ).mean()

    codes_by_category = {}
    for category, code in zip(
        ungrouped["branded_food_category"], result["predicted"], strict=True
    ):
        codes_by_category.setdefault(category, []).append(code)
    expected = []
    for category, codes in codes_by_category.items():
        top_code = max(sorted(codes), key=codes.count)
        agreement = codes.count(top_code) / len(codes)
        expected.append(
            (category, len(codes), top_code, FOOD_GROUPS[top_code], agreement)
        )
    assert_same_rows(
        group_models.suggest_category_codes(spark, medium_dir).collect(), expected
    )
