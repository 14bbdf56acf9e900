import math

import numpy as np
import pytest

from recordsmith.plans import model_search
from recordsmith.plans.regression import PREDICTORS, TARGET, labelled_rows


def _numpy_cv(rows, penalty, folds=3):
    """Plain k-fold CV of ridge on standardised predictors, straight from the rows."""
    r2s, sq = [], []
    for f in range(folds):
        tr = [r for r in rows if r["fold"] != f]
        te = [r for r in rows if r["fold"] == f]
        x = np.array([[r[c] for c in PREDICTORS] for r in tr])
        y = np.array([r[TARGET] for r in tr])
        mx, my = x.mean(axis=0), y.mean()
        sd = x.std(axis=0)
        sd[sd == 0] = 1
        z = (x - mx) / sd
        a = z.T @ z / len(y)
        b = z.T @ (y - my) / len(y)
        coef = (np.linalg.lstsq(a, b, rcond=1e-10)[0] if penalty == 0
                else np.linalg.solve(a + penalty * np.eye(len(b)), b)) / sd
        xt = np.array([[r[c] for c in PREDICTORS] for r in te])
        yt = np.array([r[TARGET] for r in te])
        pred = my + (xt - mx) @ coef
        mse = float(np.mean((yt - pred) ** 2))
        r2s.append(1 - mse / float(np.var(yt)))
        sq.append(mse)
    return sum(r2s) / folds, math.sqrt(sum(sq) / folds)


def test_linear_cross_validation_equals_numpy(spark, small):
    rows = labelled_rows(spark.read.parquet(f"{small}/district_metrics.parquet"))
    local = [
        {**r.asDict(), "fold": r["_fold"]}
        for r in rows.withColumn("_fold", model_search.fold_of()).filter("is_train").collect()
    ]
    got = {(r.model, r.settings): r for r in model_search.grid_search(rows, trees=False).collect()}
    for penalty in model_search.RIDGE_PENALTIES:
        key = ("least_squares", "{}") if penalty == 0 else ("ridge", f'{{"penalty": {penalty}}}')
        want_r2, want_rmse = _numpy_cv(local, penalty)
        assert got[key].cv_r2 == pytest.approx(want_r2, rel=1e-7, abs=1e-9)
        assert got[key].cv_rmse == pytest.approx(want_rmse, rel=1e-7)
        assert got[key].folds == 3


def test_grid_ranks_every_setting_and_scores_the_winner_on_test_rows(spark, small):
    out = model_search.model_grid_search(spark, small).collect()
    assert len(out) == len(model_search.RIDGE_PENALTIES) + len(model_search.TREE_GRID)
    assert sorted(r.rank for r in out) == list(range(1, len(out) + 1))
    winner = [r for r in out if r.selected]
    assert len(winner) == 1 and winner[0].rank == 1
    assert winner[0].cv_r2 == max(r.cv_r2 for r in out)
    assert winner[0].test_r2 is not None and winner[0].test_r2 > 0.5
    assert all(r.test_r2 is None for r in out if not r.selected)
