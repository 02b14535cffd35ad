"""Jobs that predict a product's calories, or its calorie class, from its nutrients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from larderlab.nutrition import (
    DEFAULT_SEED,
    FOLDS,
    HIGH,
    LIMITS,
    LOW,
    MACROS,
    NUTRIENTS,
)
from larderlab.operators.cleaning import filter_within_limits
from larderlab.operators.evaluation import cross_validated_accuracy
from larderlab.operators.forest import forest_predictions
from larderlab.operators.joins import union_tagged
from larderlab.operators.neighbours import knn_predictions
from larderlab.operators.regression import fit_least_squares
from larderlab.operators.sampling import sample_exact
from larderlab.operators.svm import (
    KERNELS,
    apply_svm_models,
    fit_machines,
    load_svm_models,
    save_svm_models,
    svm_predictions,
)
from larderlab.operators.task import BinaryClassificationTask, train_test_task
from larderlab.plans import catalogue
from larderlab.plans.samples import assign_folds, assign_calorie_folds
from larderlab.runtime import (
    materialize,
    materialize_with_count,
    resolve_output_dir,
    run_concurrently,
)
from larderlab.sources.inputs import Inputs
from larderlab.sources.store import StoredTable

FEATURE_SETS = {3: MACROS, 5: NUTRIENTS}
NEIGHBOUR_COUNTS = (5, 15, 25)
FOREST_SIZES = (100, 300, 500)


def build_calorie_task(folds_df: DataFrame) -> BinaryClassificationTask:
    """Build the calorie classification task. With fewer rows than folds, no fold is held out."""
    df, row_count = materialize_with_count(folds_df)
    held_out = range(1, FOLDS + 1) if row_count >= FOLDS else ()
    return BinaryClassificationTask(
        df, "fdc_id", "calories_category", (HIGH, LOW), FEATURE_SETS, held_out
    )


def compare_classifiers(task: BinaryClassificationTask, seed: int) -> DataFrame:
    """Return five-fold accuracy for all 18 configurations, fitting model families concurrently."""
    families = {
        "knn": ("k", lambda: knn_predictions(task, NEIGHBOUR_COUNTS)),
        "svm": ("kernel", lambda: svm_predictions(task, list(KERNELS), seed)),
        "forest": (
            "trees",
            lambda: forest_predictions(task, FOREST_SIZES, seed, training_rows=None),
        ),
    }

    def predict_family(family: str) -> DataFrame:
        param_col, predict = families[family]
        setting = col(param_col).cast("string").alias("setting")
        return predict().select(setting, "features", "fold", "actual", "predicted")

    family_predictions = run_concurrently(
        task.rows.sparkSession, predict_family, families
    )
    predictions = union_tagged(
        dict(zip(families, family_predictions, strict=True)), "family"
    )
    config_cols = ["family", "setting", "features"]
    scores = cross_validated_accuracy(predictions, config_cols)
    return scores.select(*config_cols, col("rows").alias("products"), "accuracy")


def compare_calorie_classifiers(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    fraction: float | None = None,
) -> DataFrame:
    """Compare k-NN, SVM and random forest classifiers on the same five folds.

    Uses all products by default. Pass ``fraction`` for a quicker run on a reproducible sample.
    """
    curated = catalogue.classified_measures(Inputs(spark, data_dir))
    if fraction is not None:
        curated = sample_exact(curated, fraction, "fdc_id", seed)
    return compare_classifiers(
        build_calorie_task(assign_calorie_folds(curated, seed)), seed
    )


def knn_calorie_predictions(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Predict each product's calorie class by majority vote of nearest neighbours in other folds."""
    task = build_calorie_task(assign_folds(spark, data_dir, seed))
    high_votes = col("positive_votes").alias("high_votes")
    predictions = knn_predictions(task, NEIGHBOUR_COUNTS)
    return predictions.select(
        "fdc_id", "features", "k", "fold", "actual", high_votes, "predicted"
    )


def knn_calorie_accuracy(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cross-validate the six k-NN configurations on the calorie class."""
    predictions = knn_calorie_predictions(spark, data_dir, seed)
    scores = cross_validated_accuracy(predictions, ["features", "k"])
    return scores.withColumnRenamed("rows", "products")


def _svm_calorie_predictions(
    spark: SparkSession, data_dir: str, kernel: str, seed: int
) -> DataFrame:
    predictions = svm_predictions(
        build_calorie_task(assign_folds(spark, data_dir, seed)), [kernel], seed
    )
    return predictions.select("fdc_id", "features", "fold", "actual", "predicted")


def svm_radial_predictions(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Predict held-out calorie classes using an SVM with an RBF kernel."""
    return _svm_calorie_predictions(spark, data_dir, "radial", seed)


def svm_polynomial_predictions(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Predict held-out calorie classes using an SVM with a cubic polynomial kernel."""
    return _svm_calorie_predictions(spark, data_dir, "polynomial", seed)


def svm_sigmoid_predictions(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Predict held-out calorie classes using an SVM with a sigmoid kernel."""
    return _svm_calorie_predictions(spark, data_dir, "sigmoid", seed)


def score_with_saved_svm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict the calorie class of unseen products with six saved SVM models.

    The first run fits one model per kernel and feature set on the first four folds, and saves them
    under ``models/svm``. Every run then uses only the saved models to score all curated products
    outside the training set.
    """
    models_dir = f"{resolve_output_dir(spark, output_dir)}/models"
    curated = catalogue.classified_measures(Inputs(spark, data_dir))
    train_table = StoredTable(spark, f"{models_dir}/svm_training_products")
    if not StoredTable(spark, f"{models_dir}/svm").exists():
        train_df = train_table.replace(
            assign_calorie_folds(curated, seed).filter(col("fold") < FOLDS)
        )
        label, classes = "calories_category", (HIGH, LOW)
        task = BinaryClassificationTask(
            train_df, "fdc_id", label, classes, FEATURE_SETS, held_out=[FOLDS]
        )
        save_svm_models(
            spark, fit_machines(task, list(KERNELS), seed), f"{models_dir}/svm"
        )
    unseen = curated.join(train_table.read(), "fdc_id", "left_anti")
    test_df = unseen.withColumnRenamed("calories_category", "actual")
    scored = apply_svm_models(
        test_df, load_svm_models(spark, f"{models_dir}/svm"), ["fdc_id", "actual"]
    )
    return scored.select("fdc_id", "kernel", "features", "actual", "predicted")


def forest_calorie_predictions(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Predict held-out calorie classes with random forests of 100, 300 and 500 unpruned trees."""
    task = build_calorie_task(assign_folds(spark, data_dir, seed))
    predictions = forest_predictions(task, FOREST_SIZES, seed, training_rows=None)
    return predictions.select(
        "fdc_id", "features", "trees", "fold", "actual", "predicted"
    )


def classify_without_calories(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Predict the calorie class of products that report their macronutrients but no calories.

    Trains three models on the full curated catalogue: k-NN (k=15), an RBF SVM and a random forest
    of 100 trees. Each has its own output column, so that disagreements stay visible.
    """
    inputs = Inputs(spark, data_dir)
    products = materialize(catalogue.measured_products(inputs, catalogue.CATEGORY))
    classified = catalogue.with_median_calorie_class(products)
    train_df = catalogue.apply_product_rules(classified, inputs["category_map"])
    unlabelled = filter_within_limits(
        classified.filter(isnull("calories")).dropna(subset=MACROS), LIMITS
    )
    test_df = catalogue.repair_measures(unlabelled)
    task = train_test_task(
        train_df, test_df, "fdc_id", "calories_category", (HIGH, LOW), MACROS
    )
    models = {
        "knn": lambda: knn_predictions(task, [15]),
        "svm": lambda: svm_predictions(task, ["radial"], seed),
        "forest": lambda: forest_predictions(task, [100], seed),
    }
    knn, svm, forest = run_concurrently(
        spark,
        lambda name: models[name]().select("fdc_id", col("predicted").alias(name)),
        models,
    )
    return knn.join(svm, "fdc_id").join(forest, "fdc_id")


def calorie_formula_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the kilocalories per gram of each nutrient by least-squares regression."""
    curated = catalogue.curated_measures(Inputs(spark, data_dir)).select(
        "calories", *NUTRIENTS
    )
    fits = fit_least_squares(materialize(curated), "calories", FEATURE_SETS)
    return fits.withColumnRenamed("rows", "products")
