"""Grid search over model families and settings for the district rent model.

Training rows (the fixed 80/20 split of ``plans.regression``) are cut into k
folds by the same integer hash of ``row_id``, so fold membership is stable.
Every setting is scored by k-fold cross-validation: fit on k - 1 folds,
measure R2 and RMSE on the held-out fold, average over folds.

* Linear settings (least squares and ridge penalties) cost one aggregation:
  per-fold moments are computed in a single scan, the training moments of each
  fold are pooled exactly from the other folds, and held-out errors follow
  from the held-out fold's moments. Nothing grows with the row count on the
  driver.
* Tree ensembles use MLlib's distributed learners on the assembled feature
  vectors, fold by fold.

The setting with the best mean held-out R2 is refit on all training rows and
scored once on the test rows.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.operators.regression import fit_ridge, moments_by, mse_on, pool, r2_on
from recordsmith.plans.regression import (
    KEY,
    PREDICTORS,
    SPLIT_MODULUS,
    SPLIT_MULTIPLIER,
    SPLIT_SEED,
    TARGET,
    labelled_rows,
)
from recordsmith.sources.tables import read_table

FOLDS = 3
# Ridge penalties on the correlation scale; 0 is ordinary least squares.
RIDGE_PENALTIES = [0.0, 0.001, 0.01, 0.1, 1.0, 10.0]
# Tree settings: (family, settings).
TREE_GRID = [
    ("decision_tree", {"maxDepth": 4}),
    ("decision_tree", {"maxDepth": 8}),
    ("random_forest", {"numTrees": 20, "maxDepth": 6}),
    ("gradient_boosted_trees", {"maxIter": 20, "maxDepth": 4}),
]

RESULT_SCHEMA = (
    "model string, settings string, folds int, cv_r2 double, cv_rmse double, "
    "rank int, selected boolean, test_r2 double, test_rmse double"
)


def fold_of(key: str = KEY, folds: int = FOLDS):
    """Fold number of a training row from the same integer hash as the split."""
    bucket = ((F.col(key) * F.lit(SPLIT_MULTIPLIER) + F.lit(SPLIT_SEED)) % F.lit(SPLIT_MODULUS)) % F.lit(100)
    return (bucket % F.lit(folds)).cast("int")


def _linear_scores(rows: DataFrame, xs: Sequence[str], y: str, folds: int) -> list[dict]:
    cols = [*xs, y]
    per_fold = moments_by(rows.filter("is_train"), cols, by="_fold")
    out = []
    for penalty in RIDGE_PENALTIES:
        r2s, mses = [], []
        for f in range(folds):
            if f not in per_fold:
                continue
            others = [per_fold[g] for g in range(folds) if g != f and g in per_fold]
            if not others:
                continue
            model = fit_ridge(pool(others), xs, y, penalty)
            r2s.append(r2_on(per_fold[f], model))
            mses.append(mse_on(per_fold[f], model))
        name = "least_squares" if penalty == 0 else "ridge"
        settings = {} if penalty == 0 else {"penalty": penalty}
        out.append(_result(name, settings, r2s, mses))
    return out


def _result(name: str, settings: dict, r2s: list, mses: list) -> dict:
    ok = [r for r in r2s if r is not None]
    return {
        "model": name,
        "settings": json.dumps(settings, sort_keys=True),
        "folds": len(mses),
        "cv_r2": sum(ok) / len(ok) if ok else None,
        "cv_rmse": math.sqrt(sum(mses) / len(mses)) if mses else None,
    }


def _learner(name: str, settings: dict):
    from pyspark.ml.regression import (
        DecisionTreeRegressor,
        GBTRegressor,
        RandomForestRegressor,
    )

    cls = {
        "decision_tree": DecisionTreeRegressor,
        "random_forest": RandomForestRegressor,
        "gradient_boosted_trees": GBTRegressor,
    }[name]
    extra = {"seed": SPLIT_SEED} if name != "decision_tree" else {}
    return cls(featuresCol="features", labelCol=TARGET, **settings, **extra)


def _held_out(pred: DataFrame, y: str) -> tuple[float | None, float]:
    """(R2, MSE) of ``prediction`` against ``y`` with the held-out rows' own mean."""
    row = pred.agg(
        F.avg((F.col(y) - F.col("prediction")) ** 2).alias("mse"),
        F.var_pop(y).alias("vy"),
    ).first()
    r2 = None if not row["vy"] else 1 - row["mse"] / row["vy"]
    return r2, row["mse"]


def _tree_scores(assembled: DataFrame, folds: int) -> list[dict]:
    out = []
    for name, settings in TREE_GRID:
        r2s, mses = [], []
        for f in range(folds):
            train = assembled.filter(F.col("_fold") != f)
            held = assembled.filter(F.col("_fold") == f)
            model = _learner(name, settings).fit(train)
            r2, mse = _held_out(model.transform(held), TARGET)
            r2s.append(r2)
            mses.append(mse)
        out.append(_result(name, settings, r2s, mses))
    return out


def grid_search(rows: DataFrame, xs: Sequence[str] = PREDICTORS, y: str = TARGET,
                folds: int = FOLDS, trees: bool = True) -> DataFrame:
    """Cross-validated scores of every setting, ranked, with the winner's test scores.

    ``rows`` are labelled rows (``is_train`` and the key). One row per setting.
    """
    from pyspark.ml.feature import VectorAssembler

    spark = rows.sparkSession
    rows = rows.withColumn("_fold", fold_of())
    results = _linear_scores(rows, xs, y, folds)
    assembled = None
    if trees:
        assembled = VectorAssembler(inputCols=list(xs), outputCol="features").transform(
            rows.select(*xs, y, "is_train", "_fold")
        ).select("features", y, "is_train", "_fold").persist()
        results += _tree_scores(assembled.filter("is_train"), folds)

    ranked = sorted(
        range(len(results)),
        key=lambda i: (-(results[i]["cv_r2"] if results[i]["cv_r2"] is not None else -math.inf), i),
    )
    rank = {i: r + 1 for r, i in enumerate(ranked)}
    best = results[ranked[0]]
    test_r2, test_mse = _test_scores(rows, assembled, best, xs, y)
    if assembled is not None:
        assembled.unpersist()
    table = [
        (r["model"], r["settings"], r["folds"], r["cv_r2"], r["cv_rmse"], rank[i], rank[i] == 1,
         test_r2 if rank[i] == 1 else None,
         math.sqrt(test_mse) if rank[i] == 1 and test_mse is not None else None)
        for i, r in enumerate(results)
    ]
    return spark.createDataFrame(table, RESULT_SCHEMA)


def _test_scores(rows: DataFrame, assembled: DataFrame | None, best: dict, xs, y):
    settings = json.loads(best["settings"])
    if best["model"] in ("least_squares", "ridge"):
        by = moments_by(rows, [*xs, y], by="is_train")
        if False not in by:
            return None, None
        model = fit_ridge(by[True], xs, y, settings.get("penalty", 0.0))
        return r2_on(by[False], model), mse_on(by[False], model)
    model = _learner(best["model"], settings).fit(assembled.filter("is_train"))
    return _held_out(model.transform(assembled.filter(~F.col("is_train"))), y)


def model_grid_search(spark: SparkSession, base: str) -> DataFrame:
    """Grid over least squares, ridge penalties and tree ensembles for rent, by 3-fold CV."""
    return grid_search(labelled_rows(read_table(spark, base, "district_metrics")))
