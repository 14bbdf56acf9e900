"""Least-squares regression from one distributed aggregation of moments.

All work that grows with the number of rows is a single Spark aggregation:
row count, means and population covariances of the predictors and the target,
optionally per group (training and test rows in the same scan). Every model
over any subset of the predictors is then solved from that fixed-size summary,
the way MLlib's normal-equation solver works: for a subset S,

    beta = C_SS^+ c_Sy,   intercept = mean(y) - beta . mean(x_S),
    var(residual) = var(y) - 2 beta . c_Sy + beta' C_SS beta,
    R2 = 1 - var(residual) / var(y).

The system is scaled to correlations before solving, and a singular system
(exactly collinear predictors) gets the minimum-norm solution, which has the
same fitted values as any other least-squares solution.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Decimal places used when comparing R2 values, so that ties from rounding noise
# are broken by the fixed rule instead of by floating-point accident.
COMPARE_PLACES = 12
# Singular values of the correlation matrix below this fraction of the largest
# are treated as zero: exactly collinear predictors then get the minimum-norm
# solution instead of huge, cancelling coefficients.
RCOND = 1e-10


@dataclass(frozen=True)
class Moments:
    """Count, means and population covariance matrix of ``names``."""

    names: tuple[str, ...]
    n: int
    mean: np.ndarray
    cov: np.ndarray

    def index(self, name: str) -> int:
        return self.names.index(name)


@dataclass(frozen=True)
class FittedModel:
    predictors: tuple[str, ...]
    target: str
    intercept: float
    coefficients: tuple[float, ...]
    r2: float | None
    adj_r2: float | None
    n: int


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with no NULL (or NaN) in any of ``cols``."""
    cond = None
    for c in cols:
        one = F.col(c).isNotNull() & ~F.isnan(F.col(c))
        cond = one if cond is None else cond & one
    return df.filter(cond)


def moments_by(df: DataFrame, cols: Sequence[str], by: str | None = None) -> dict:
    """Moments of ``cols`` per value of ``by`` (or for all rows under key None).

    One aggregation with partial (map-side) combining; only a (K+1)^2 summary
    per group reaches the driver.
    """
    cols = list(cols)
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.avg(c).alias(f"_m{i}") for i, c in enumerate(cols)]
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    aggs += [F.covar_pop(cols[i], cols[j]).alias(f"_c{i}_{j}") for i, j in pairs]
    grouped = df.groupBy(by).agg(*aggs) if by else df.agg(*aggs)
    out = {}
    for row in grouped.collect():
        k = len(cols)
        n = int(row["_n"])
        mean = np.array([row[f"_m{i}"] if row[f"_m{i}"] is not None else np.nan for i in range(k)])
        cov = np.zeros((k, k))
        for i, j in pairs:
            v = row[f"_c{i}_{j}"]
            cov[i, j] = cov[j, i] = np.nan if v is None else v
        out[row[by] if by else None] = Moments(tuple(cols), n, mean, cov)
    return out


def _solve(m: Moments, xs: Sequence[str], y: str) -> tuple[np.ndarray, float]:
    """Coefficients and residual variance of y on xs, from moments."""
    iy = m.index(y)
    ix = [m.index(x) for x in xs]
    c_xx = m.cov[np.ix_(ix, ix)]
    c_xy = m.cov[ix, iy]
    vy = m.cov[iy, iy]
    scale = np.sqrt(np.diag(c_xx))
    scale = np.where(scale > 0, scale, 1.0)
    corr = c_xx / np.outer(scale, scale)
    beta_scaled, *_ = np.linalg.lstsq(corr, c_xy / scale, rcond=RCOND)
    beta = beta_scaled / scale
    var_res = vy - 2 * beta @ c_xy + beta @ c_xx @ beta
    return beta, float(max(var_res, 0.0))


def adjusted(r2: float | None, n: int, k: int, compat: bool = False) -> float | None:
    """R2 penalised by the number of predictors: R2 - (1 - R2) k / (n - k - 1).

    ``compat`` uses the legacy denominator n - k + 1.
    """
    denominator = n - k + 1 if compat else n - k - 1
    if r2 is None or denominator <= 0:
        return None
    return r2 - (1 - r2) * k / denominator


def fit(m: Moments, xs: Sequence[str], y: str, compat: bool = False) -> FittedModel:
    """Least squares with intercept of ``y`` on ``xs`` (``compat``: see ``adjusted``)."""
    beta, var_res = _solve(m, xs, y)
    ix = [m.index(x) for x in xs]
    iy = m.index(y)
    intercept = float(m.mean[iy] - beta @ m.mean[ix])
    vy = m.cov[iy, iy]
    r2 = None if not vy > 0 else float(1 - var_res / vy)
    return FittedModel(tuple(xs), y, intercept, tuple(float(b) for b in beta), r2,
                       adjusted(r2, m.n, len(xs), compat), m.n)


def r2_on(m: Moments, model: FittedModel) -> float | None:
    """1 - SSE/SST of ``model`` on the rows summarised by ``m`` (its own mean for SST).

    SSE/n = (mean(y) - fitted mean)^2 + var(y - beta . x), all from moments.
    """
    iy = m.index(model.target)
    ix = [m.index(x) for x in model.predictors]
    beta = np.array(model.coefficients)
    c_xx = m.cov[np.ix_(ix, ix)]
    c_xy = m.cov[ix, iy]
    vy = m.cov[iy, iy]
    if not vy > 0:
        return None
    bias = m.mean[iy] - model.intercept - beta @ m.mean[ix]
    var_res = max(vy - 2 * beta @ c_xy + beta @ c_xx @ beta, 0.0)
    return float(1 - (bias * bias + var_res) / vy)


def _rank_key(model: FittedModel, order: Sequence[str]) -> tuple:
    r2 = -np.inf if model.r2 is None else round(model.r2, COMPARE_PLACES)
    return (-r2, tuple(order.index(x) for x in model.predictors))


def best_subset(m: Moments, xs: Sequence[str], y: str, size: int) -> FittedModel:
    """Highest training R2 among all subsets of ``size``; ties to the smallest index tuple."""
    models = [fit(m, list(s), y) for s in itertools.combinations(xs, size)]
    return min(models, key=lambda mod: _rank_key(mod, xs))


def backward_path(m: Moments, xs: Sequence[str], y: str, compat: bool = False) -> list[FittedModel]:
    """Models of size K down to 1, each dropping the predictor whose removal keeps
    the highest R2 (ties: the remaining set with the smallest index tuple).

    ``compat`` leaves the full model of size K off the path and uses the
    legacy adjusted R2, as the legacy search did.
    """
    current = list(xs)
    path = [fit(m, current, y, compat)]
    while len(current) > 1:
        candidates = [fit(m, [x for x in current if x != drop], y, compat) for drop in current]
        best = min(candidates, key=lambda mod: _rank_key(mod, xs))
        path.append(best)
        current = list(best.predictors)
    return path[1:] if compat else path


def select_by_adjusted(train: Moments, test: Moments | None, xs: Sequence[str], y: str,
                       compat: bool = False) -> tuple[FittedModel, float | None]:
    """The elimination-path model with the highest adjusted R2, and its test R2.

    Ties go to the smaller model. Test R2 applies the training coefficients to
    the test rows (1 - SSE/SST); ``compat`` refits the chosen predictors on the
    test rows instead, and searches the path without the full model.
    """
    path = backward_path(train, xs, y, compat)
    if not path:
        raise ValueError("the elimination path is empty: at least two predictors are needed")

    def key(model: FittedModel):
        adj = float("-inf") if model.adj_r2 is None else round(model.adj_r2, COMPARE_PLACES)
        return (-adj, len(model.predictors))

    best = min(path, key=key)
    if test is None:
        return best, None
    if compat:
        return best, fit(test, best.predictors, y, compat).r2
    return best, r2_on(test, best)


def fitted_value(model: FittedModel) -> Column:
    """intercept + sum(coefficient * predictor), as a built-in expression."""
    expr = F.lit(model.intercept)
    for b, x in zip(model.coefficients, model.predictors):
        expr = expr + F.lit(b) * F.col(x)
    return expr


MODEL_SCHEMA = (
    "predictors array<string>, intercept double, coefficients array<double>, "
    "r2 double, adj_r2 double"
)


def model_row(model: FittedModel) -> tuple:
    return (list(model.predictors), model.intercept, list(model.coefficients), model.r2, model.adj_r2)


def short_decimal(col: Column, places: int = 6) -> Column:
    """Text of ``round(col, places)`` in shortest form: 1.5, -0.012345, 2.0, 5e-05.

    Positional notation with trailing zeros dropped (one decimal kept), and
    exponent notation below 1e-4, as Python writes floats.
    """
    r = F.round(col, places)
    fixed = F.format_string(f"%.{places}f", r)
    trimmed = F.regexp_replace(fixed, r"(\.[0-9]*?)0+$", "$1")
    positional = F.regexp_replace(trimmed, r"\.$", ".0")
    # Below 1e-4 only multiples of 10^-places remain: k * 10^-places with |k| < 100.
    k = F.abs(F.round(r * F.lit(10 ** places))).cast("bigint")
    sign = F.when(r < 0, F.lit("-")).otherwise(F.lit(""))
    two_digit = F.when(
        k % 10 == 0, F.concat((k / 10).cast("bigint").cast("string"), F.lit(f"e-{places - 1:02d}"))
    ).otherwise(
        F.concat((k / 10).cast("bigint").cast("string"), F.lit("."), (k % 10).cast("string"),
                 F.lit(f"e-{places - 1:02d}"))
    )
    one_digit = F.concat(k.cast("string"), F.lit(f"e-{places:02d}"))
    tiny = F.concat(sign, F.when(k >= 10, two_digit).otherwise(one_digit))
    small = (F.abs(r) < F.lit(1e-4)) & (r != 0)
    return F.when(r.isNull(), F.lit(None).cast("string")).when(small, tiny).otherwise(positional)


# --- cross-validated grid search ---------------------------------------------------------

def pool(parts: Sequence[Moments]) -> Moments:
    """Exact moments of the union of disjoint row sets from their own moments.

    mean = sum n_i m_i / n and cov = sum n_i (C_i + d_i d_i') / n with
    d_i = m_i - mean: the parallel form of the population covariance.
    """
    parts = [p for p in parts if p.n > 0]
    n = sum(p.n for p in parts)
    mean = sum(p.n * p.mean for p in parts) / n
    cov = sum(p.n * (p.cov + np.outer(p.mean - mean, p.mean - mean)) for p in parts) / n
    return Moments(parts[0].names, n, mean, cov)


def fit_ridge(m: Moments, xs: Sequence[str], y: str, penalty: float) -> FittedModel:
    """Ridge regression on standardised predictors: (R + penalty I) b = r_xy.

    ``penalty`` is on the correlation scale, so it does not depend on units;
    0 gives ordinary least squares. The intercept is not penalised.
    """
    if penalty == 0:
        return fit(m, xs, y)
    iy = m.index(y)
    ix = [m.index(x) for x in xs]
    c_xx = m.cov[np.ix_(ix, ix)]
    c_xy = m.cov[ix, iy]
    scale = np.sqrt(np.diag(c_xx))
    scale = np.where(scale > 0, scale, 1.0)
    corr = c_xx / np.outer(scale, scale)
    beta = np.linalg.solve(corr + penalty * np.eye(len(ix)), c_xy / scale) / scale
    intercept = float(m.mean[iy] - beta @ m.mean[ix])
    model = FittedModel(tuple(xs), y, intercept, tuple(float(b) for b in beta), None, None, m.n)
    r2 = r2_on(m, model)
    return FittedModel(tuple(xs), y, intercept, model.coefficients, r2, adjusted(r2, m.n, len(xs)), m.n)


def mse_on(m: Moments, model: FittedModel) -> float:
    """Mean squared error of ``model`` on the rows summarised by ``m``."""
    iy = m.index(model.target)
    ix = [m.index(x) for x in model.predictors]
    beta = np.array(model.coefficients)
    c_xx = m.cov[np.ix_(ix, ix)]
    c_xy = m.cov[ix, iy]
    bias = m.mean[iy] - model.intercept - beta @ m.mean[ix]
    return float(bias * bias + max(m.cov[iy, iy] - 2 * beta @ c_xy + beta @ c_xx @ beta, 0.0))
