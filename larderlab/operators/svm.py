"""Kernel support vector machines (SVMs) that train on the full dataset in ten to twenty passes.

The Nystroem method (Williams and Seeger, 2001) approximates the kernel from a sample of landmark
rows, reducing the SVM to a small linear model. It is fitted in the primal by Newton's method on a
slightly smoothed hinge loss (Chapelle, 2007). Each iteration needs only sums over the rows, and one
Spark pass computes them for every kernel, feature set and fold at once.

The cubic kernel has finite rank, so its feature map is exact. The RBF feature map is approximate.
The sigmoid kernel is indefinite, so only its positive eigenvalues are kept.
"""

import warnings
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    isnotnull,
    lit,
    log,
    row_number,
    stddev_samp,
    when,
)

from larderlab.functions.matrices import to_lists, to_matrix
from larderlab.functions.numbers import seeded_uniform
from larderlab.operators.blocks import block_sums
from larderlab.operators.reshape import explode_variants
from larderlab.operators.sampling import replicate_per_fold
from larderlab.operators.statistics import count_by
from larderlab.operators.task import BinaryClassificationTask
from larderlab.runtime import (
    materialize_deterministic,
    materialize_with_count,
    choose_num_partitions,
)
from larderlab.sources.literals import literal_table
from larderlab.sources.store import StoredTable

NUM_LANDMARKS = 96

# Approximate width of the margin interval over which the hinge loss is smoothed.
HINGE_SMOOTHING = 0.2

# A fit converges when the last or predicted improvement is below this fraction of the objective.
TOLERANCE = 0.002
MAX_ITERATIONS = 50

# Indices of the three columns that follow the features in a training row.
_FOLD, _SIGN, _COPIES = -3, -2, -1


def _rbf_kernel(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    return np.exp(
        (2 * u @ v.T - (u * u).sum(axis=1)[:, None] - (v * v).sum(axis=1)) / u.shape[1]
    )


def _polynomial_kernel(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    product = u @ (v.T / u.shape[1])
    return product * product * product


def _sigmoid_kernel(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    return np.tanh(u @ (v.T / u.shape[1]))


KERNELS = {
    "radial": _rbf_kernel,
    "polynomial": _polynomial_kernel,
    "sigmoid": _sigmoid_kernel,
}


@dataclass(frozen=True)
class SvmModel:
    """A fitted SVM and its standardisation parameters, trained with ``fold`` held out.

    ``features`` is the feature set id of ``columns``. Decision values >= 0 predict the first class.
    """

    kernel: str
    features: int
    fold: int
    classes: Sequence[str]
    columns: Sequence[str]
    mean: Sequence[float]
    factor: Sequence[float]
    landmarks: Sequence[Sequence[float]]
    coefficients: Sequence[float]
    intercept: float
    settled: bool

    def decision_values(self, points: np.ndarray) -> np.ndarray:
        """Return decision values for unscaled rows, rounded to remove floating-point noise."""
        kernel_matrix = KERNELS[self.kernel](
            (points - self.mean) * self.factor, np.array(self.landmarks)
        )
        return (kernel_matrix @ self.coefficients + self.intercept).round(9)


_MODEL_SCHEMA = """
    kernel string, features int, fold int, classes array<string>, columns array<string>,
    mean array<double>, factor array<double>, landmarks array<array<double>>,
    coefficients array<double>, intercept double, settled boolean
"""


class _KernelFeatureMap:
    """The Nystroem feature map for one fit: its held-out fold, feature scaling and kernel basis."""

    def __init__(
        self,
        kernel: str,
        fold: int,
        axes: list[int],
        scaling: np.ndarray,
        landmarks: np.ndarray,
    ):
        self.kernel = KERNELS[kernel]
        self.fold = fold
        self.axes = axes
        self.mean, self.factor = scaling[axes].T
        self.landmarks = (landmarks[:, axes] - self.mean) * self.factor
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(self.landmarks, self.landmarks)
        )
        positive_mask = eigenvalues > max(1e-9 * eigenvalues.max(), 0)
        self.basis = eigenvectors[:, positive_mask] / np.sqrt(
            eigenvalues[positive_mask]
        )
        self.size = self.basis.shape[1] + 1

    def similarities(self, points: np.ndarray) -> np.ndarray:
        """Standardise the points and compute their kernel matrix against the landmarks."""
        return self.kernel(
            (points[:, self.axes] - self.mean) * self.factor, self.landmarks
        )

    def scores(self, kernel_matrix: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute decision values. The last weight is the intercept."""
        return kernel_matrix @ (self.basis @ weights[:-1]) + weights[-1]

    def loss_sums(self, block: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Sum a block's loss, gradient and Hessian into one vector, excluding the held-out fold."""
        rows = block[block[:, _FOLD] != self.fold]
        labels = rows[:, _SIGN]
        counts = rows[:, _COPIES]
        kernel_matrix = self.similarities(rows)
        margin_violation = (
            1 - labels * self.scores(kernel_matrix, weights)
        ) / HINGE_SMOOTHING
        slope = (1 + np.tanh(margin_violation / 2)) / 2
        score_gradient = -counts * labels * slope
        # The loss is nearly linear at zero; unit curvature makes the first step least squares.
        curvature = (
            slope * (1 - slope) / HINGE_SMOOTHING
            if weights.any()
            else np.ones(len(rows))
        )
        active = curvature > 1e-4
        design_matrix = np.column_stack(
            [kernel_matrix[active] @ self.basis, np.ones(active.sum())]
        )
        design_matrix *= np.sqrt(counts * curvature)[active, None]
        loss = HINGE_SMOOTHING * counts @ np.logaddexp(0, margin_violation)
        gradient = np.append(
            score_gradient @ kernel_matrix @ self.basis, score_gradient.sum()
        )
        return np.concatenate(
            [[loss], gradient, (design_matrix.T @ design_matrix).ravel()]
        )


@dataclass
class _NewtonOptimizer:
    """Damped Newton's method. ``weights`` is the best iterate and ``trial`` the next candidate."""

    weights: np.ndarray
    trial: np.ndarray
    objective: float = np.inf
    slope: float = 0.0
    settled: bool = False

    def advance(self, loss_sums: np.ndarray) -> None:
        """Accept the trial weights or backtrack, given their ``loss_sums`` over all rows."""
        size = len(self.trial)
        # The intercept is unregularised; its tiny penalty only keeps the Hessian invertible.
        penalty = np.append(np.ones(size - 1), 1e-8)
        objective = loss_sums[0] + penalty @ self.trial**2 / 2
        improvement = self.objective - objective
        if not improvement > 0:
            # The step overshot; backtrack using quadratic interpolation between its endpoints.
            step_size = np.fmax(self.slope / (self.slope - improvement) / 2, 0.05)
            self.trial = self.weights + step_size * (self.trial - self.weights)
            return
        gradient = loss_sums[1 : size + 1] + penalty * self.trial
        hessian = loss_sums[size + 1 :].reshape(size, size) + np.diag(penalty)
        step = np.linalg.solve(hessian, gradient)
        self.weights, self.trial = self.trial, self.trial - step
        self.objective, self.slope = objective, gradient @ step
        self.settled = min(improvement, self.slope / 2) < TOLERANCE * max(objective, 1)


def _compute_scaling_params(
    task: BinaryClassificationTask, columns: Sequence[str]
) -> dict[int, np.ndarray]:
    """Compute each feature's training mean and 1 / stddev (0 if constant) per held-out fold."""
    labelled = task.rows.filter(isnotnull(task.label))
    scaling_exprs = [
        array(avg(c), when(F.min(c) < F.max(c), 1 / stddev_samp(c)).otherwise(0.0))
        for c in columns
    ]
    train_df = replicate_per_fold(labelled, task.held_out, "held_out").filter(
        "fold != held_out"
    )
    fold_stats = train_df.groupBy("held_out").agg(array(*scaling_exprs)).collect()
    return {fold: np.array(scaling) for fold, scaling in sorted(fold_stats)}


def _sample_landmarks(train_df: DataFrame, landmarks: int, seed: int) -> np.ndarray:
    """Sample up to ``landmarks`` distinct rows per fold, weighted by ``copies``, in draw order."""
    sample_key = -log(seeded_uniform(seed, *train_df.columns)) / col("copies")
    keyed = train_df.withColumn("lot", sample_key)
    rank = row_number().over(Window.partitionBy("fold").orderBy("lot"))
    sampled = keyed.withColumn("place", rank).filter(col("place") <= landmarks)
    return np.array(
        [row[1:] for row in sorted(sampled.select("lot", *train_df.columns).collect())]
    )


def _descend(
    train_df: DataFrame,
    feature_maps: Sequence[_KernelFeatureMap],
    cost: float,
    most_passes: int,
) -> list[_NewtonOptimizer]:
    """Run and return one optimiser per feature map. Converged fits are skipped in later passes."""
    optimizers = {
        fmap: _NewtonOptimizer(*np.zeros((2, fmap.size))) for fmap in feature_maps
    }
    with block_sums(train_df, block_rows=1024) as sum_blocks:
        for _ in range(most_passes):
            trials = {
                fmap: opt.trial for fmap, opt in optimizers.items() if not opt.settled
            }
            if not trials:
                break
            sums = cost * sum_blocks(partial(_compute_loss_sums, trials))
            for fmap in trials:
                model_sums, sums = np.split(sums, [1 + fmap.size + fmap.size**2])
                optimizers[fmap].advance(model_sums)
    return list(optimizers.values())


def _compute_loss_sums(
    trials: dict[_KernelFeatureMap, np.ndarray], block: np.ndarray
) -> np.ndarray:
    return np.concatenate(
        [fmap.loss_sums(block, weights) for fmap, weights in trials.items()]
    )


def fit_machines(
    task: BinaryClassificationTask,
    kernels: Sequence[str],
    seed: int,
    cost: float = 1.0,
    landmarks: int = NUM_LANDMARKS,
    most_passes: int = MAX_ITERATIONS,
) -> list[SvmModel]:
    """Fit one SVM per held-out fold, kernel and feature set, on all rows of the other folds.

    Features are standardised on the training rows, and kernels use gamma = 1 / feature count. More
    ``landmarks`` improve the kernel approximation at a quadratic cost per row. Models that have not
    converged after ``most_passes`` iterations have ``settled=False`` and are listed in a warning.
    """
    columns = sorted({name for names in task.feature_sets.values() for name in names})
    signed_label = when(task.is_positive(), 1).otherwise(-1).alias("sign")
    labelled = task.rows.filter(isnotnull(task.label))
    train_df, row_count = materialize_with_count(
        count_by(labelled, [*columns, "fold", signed_label], "copies")
    )
    train_df = materialize_deterministic(
        train_df,
        train_df.columns,
        choose_num_partitions(train_df.sparkSession, row_count, 1000),
    )
    scaling_by_fold = _compute_scaling_params(task, columns)
    candidates = _sample_landmarks(train_df, landmarks, seed)
    feature_indices = {
        set_id: [columns.index(name) for name in names]
        for set_id, names in task.feature_sets.items()
    }
    feature_maps = {
        (kernel, set_id, fold): _KernelFeatureMap(
            kernel,
            fold,
            feature_indices[set_id],
            scaling,
            candidates[candidates[:, _FOLD] != fold][:landmarks],
        )
        for fold, scaling in scaling_by_fold.items()
        for kernel in kernels
        for set_id in task.feature_sets
    }
    optimizers = _descend(train_df, list(feature_maps.values()), cost, most_passes)
    models = [
        SvmModel(
            *config,
            classes=task.classes,
            columns=task.feature_sets[config[1]],
            mean=fmap.mean.tolist(),
            factor=fmap.factor.tolist(),
            landmarks=fmap.landmarks.tolist(),
            coefficients=(fmap.basis @ opt.weights[:-1]).tolist(),
            intercept=float(opt.weights[-1]),
            settled=bool(opt.settled),
        )
        for (config, fmap), opt in zip(feature_maps.items(), optimizers, strict=True)
    ]
    if unconverged := [(m.kernel, m.features, m.fold) for m in models if not m.settled]:
        message = f"Not settled after {most_passes} passes (kernel, features, fold): {unconverged}"
        warnings.warn(message, RuntimeWarning, stacklevel=2)
    return models


def save_svm_models(spark: SparkSession, models: Sequence[SvmModel], path: str) -> None:
    """Overwrite the table at ``path`` with one row per model."""
    StoredTable(spark, path).replace(
        literal_table(spark, map(astuple, models), _MODEL_SCHEMA)
    )


def load_svm_models(spark: SparkSession, path: str) -> list[SvmModel]:
    """Load the models saved at ``path``."""
    return [SvmModel(*row) for row in StoredTable(spark, path).read().collect()]


def apply_svm_models(
    df: DataFrame,
    models: Sequence[SvmModel],
    keep_cols: Sequence[str],
    by_fold: bool = False,
) -> DataFrame:
    """Return ``keep_cols`` and the ``predicted`` class for each ``kernel`` and ``features``.

    With ``by_fold``, each row is scored by the models that held out its fold, or dropped if none did.
    """
    if not models:
        return explode_variants(
            df.limit(0), keep_cols, [dict(kernel="", features=0, predicted="")]
        )
    columns = sorted({name for model in models for name in model.columns})
    configs = sorted({(model.kernel, model.features) for model in models})
    if not by_fold and len(configs) < len(models):
        raise ValueError("Machines of several folds can only be applied by fold")

    @arrow_udf("array<boolean>")
    def predict_udf(point_batch: pa.Array, fold: pa.Array) -> pa.Array:
        points = to_matrix(point_batch)
        folds = fold.to_numpy()
        is_positive = np.zeros((len(points), len(configs)), bool)
        for model in models:
            mask = (folds == model.fold) | (not by_fold)
            axes = map(columns.index, model.columns)
            index = configs.index((model.kernel, model.features))
            is_positive[mask, index] = (
                model.decision_values(points[mask][:, list(axes)]) >= 0
            )
        return to_lists(is_positive)

    if by_fold:
        df = df.filter(col("fold").isin(sorted({model.fold for model in models})))
    decisions = predict_udf(array(*columns), col("fold") if by_fold else lit(0))
    positive_class, negative_class = models[0].classes
    variants = [
        dict(
            kernel=kernel,
            features=set_id,
            predicted=when(col("decisions")[index], positive_class).otherwise(
                negative_class
            ),
        )
        for index, (kernel, set_id) in enumerate(configs)
    ]
    return explode_variants(df.withColumn("decisions", decisions), keep_cols, variants)


def svm_predictions(
    task: BinaryClassificationTask,
    kernels: Sequence[str],
    seed: int,
    cost: float = 1.0,
    landmarks: int = NUM_LANDMARKS,
) -> DataFrame:
    """Fit SVMs with ``fit_machines`` and predict the held-out rows.

    Returns the key, ``fold``, ``actual``, ``kernel``, ``features`` and ``predicted``.
    """
    models = fit_machines(task, kernels, seed, cost, landmarks)
    df = task.rows.withColumn("actual", col(task.label))
    return apply_svm_models(df, models, [task.key, "fold", "actual"], by_fold=True)
