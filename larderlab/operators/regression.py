"""Ordinary least squares for multiple feature sets, using covariances computed in a single pass."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, covar_pop, lit, sqrt

from larderlab.functions.numbers import sum_columns
from larderlab.operators.reshape import explode_variants

# Features count as collinear when their correlation matrix has an eigenvalue below this.
COLLINEAR = 1e-12


def _solve(moments: Row, indices: list[int]) -> list[float] | None:
    """Regress the last column on those at ``indices``; return intercept and slopes, or None if not unique."""
    if not all(moments.varies[i] for i in indices):
        return None
    means = np.array(moments.means)
    covariances = np.array(moments.covariances)
    stddevs = np.sqrt(covariances.diagonal()[indices])
    correlations = covariances[np.ix_(indices, indices)] / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlations)[0] < COLLINEAR:
        return None
    slopes = np.linalg.solve(correlations, covariances[indices, -1] / stddevs) / stddevs
    return [float(means[-1] - slopes @ means[indices]), *slopes.tolist()]


def fit_least_squares(
    df: DataFrame, target: str, feature_sets: Mapping[int, Sequence[str]]
) -> DataFrame:
    """Fit each feature set, returning ``features``, ``rows``, ``intercept``, ``per_<feature>`` and ``rmse``.

    Coefficients and RMSE are null if there is no unique solution. RMSE uses a second pass over the
    residuals, because deriving it from covariances causes catastrophic cancellation for near-perfect fits.
    """
    features = list(
        dict.fromkeys(name for names in feature_sets.values() for name in names)
    )
    columns = [*features, target]
    covariances = [
        array(*(covar_pop(*sorted((a, b))) for b in columns)) for a in columns
    ]
    moments = df.agg(
        array(*map(avg, columns)).alias("means"),
        array(*(F.min(name) < F.max(name) for name in features)).alias("varies"),
        array(*covariances).alias("covariances"),
    ).first()

    fits, rmse_exprs = [], []
    for feature_set_id, names in feature_sets.items():
        solution = _solve(moments, [features.index(name) for name in names])
        coefs = (
            dict(zip(["intercept", *names], solution, strict=True)) if solution else {}
        )
        coef_exprs = {
            name: lit(coefs.get(name)).cast("double")
            for name in ("intercept", *features)
        }
        residual = (
            col(target)
            - coef_exprs["intercept"]
            - sum_columns(coef_exprs[n] * col(n) for n in names)
        )
        rmse_exprs.append(
            sqrt(avg(residual * residual)).alias(f"rmse_{feature_set_id}")
        )
        fits.append(
            {
                "features": feature_set_id,
                "rows": col("rows"),
                "intercept": coef_exprs["intercept"],
                **{f"per_{name}": coef_exprs[name] for name in features},
                "rmse": col(f"rmse_{feature_set_id}"),
            }
        )
    return explode_variants(df.agg(count("*").alias("rows"), *rmse_exprs), [], fits)
