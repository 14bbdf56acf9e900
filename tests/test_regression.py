import itertools
import json
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from recordsmith.operators.regression import fit, fitted_value, moments_by
from recordsmith.plans import regression, regression_sql
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    ("metrics_train_test_split", regression_sql.METRICS_TRAIN_TEST_SPLIT_SQL),
    ("population_variance", regression_sql.POPULATION_VARIANCE_SQL),
    ("univariate_models", regression_sql.UNIVARIATE_MODELS_SQL),
]

XS = regression.PREDICTORS
Y = regression.TARGET


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which, name, sql):
    base = request.getfixturevalue(which)
    df = getattr(regression, name)(spark, base)
    assert_same_rows(df, duck(base), sql)


# --- direct least squares on the same rows ----------------------------------------------

def frame(base):
    df = pd.read_parquet(os.path.join(base, "district_metrics.parquet"))
    df = df.dropna(subset=[*XS, Y])
    df["is_train"] = (df["row_id"] * 7919 + 42) % 10007 % 100 < 80
    return df


def lstsq(df, xs):
    a = np.hstack([np.ones((len(df), 1)), df[list(xs)].to_numpy()])
    beta = np.linalg.lstsq(a, df[Y].to_numpy(), rcond=None)[0]
    fitted = a @ beta
    r2 = 1 - np.var(df[Y].to_numpy() - fitted) / np.var(df[Y].to_numpy())
    return beta, r2, fitted


def _r2_key(r2, xs):
    return (-round(r2, 12), tuple(XS.index(x) for x in xs))


@pytest.fixture(scope="module")
def mid():
    return data_dir("sf0.01")


def test_docstring_example(spark):
    # Four rows with two predictors; coefficients and fitted values as published
    # for this example.
    df = spark.createDataFrame(
        [(5.0, 2.0, 5.0), (3.0, 2.0, 2.0), (6.0, 2.1, 6.0), (7.0, 3.0, 6.0)], "a double, b double, y double"
    )
    m = moments_by(df, ["a", "b", "y"])[None]
    model = fit(m, ["a", "b"], "y")
    assert np.allclose([model.intercept, *model.coefficients], [1.20104895, 1.41083916, -1.6958042])
    got = [r[0] for r in df.select(fitted_value(model)).collect()]
    assert np.allclose(got, [4.86363636, 2.04195804, 6.1048951, 5.98951049])


def test_full_model_fitted_values_match_direct_solve(spark, mid):
    df = frame(mid)
    _, r2, _ = lstsq(df[df.is_train], XS)
    full = regression.full_model(spark, mid).first()
    assert full.r2 == pytest.approx(r2, abs=1e-9)
    n = int(df.is_train.sum())
    assert full.adj_r2 == pytest.approx(r2 - (1 - r2) * 8 / (n - 9), abs=1e-9)
    preds = regression.model_predictions(spark, mid).toPandas().set_index("row_id").sort_index()
    a = np.hstack([np.ones((len(df), 1)), df[XS].to_numpy()])
    train = df[df.is_train]
    beta = np.linalg.lstsq(np.hstack([np.ones((len(train), 1)), train[XS].to_numpy()]),
                           train[Y].to_numpy(), rcond=None)[0]
    want = pd.Series(a @ beta, index=df["row_id"]).sort_index()
    assert len(preds) == len(df)
    assert np.allclose(preds["fitted"].to_numpy(), want.to_numpy(), rtol=1e-9, atol=1e-6)
    assert np.allclose(preds["residual"], preds[Y] - preds["fitted"])


def test_best_subset_pairs_is_the_best_pair(spark, mid):
    train = frame(mid).query("is_train")
    best = min(itertools.combinations(XS, 2), key=lambda s: _r2_key(lstsq(train, s)[1], s))
    got = regression.best_subset_pairs(spark, mid).first()
    assert tuple(got.predictors) == best
    assert got.r2 == pytest.approx(lstsq(train, best)[1], abs=1e-9)


def test_backward_path_and_selection(spark, mid):
    df = frame(mid)
    train, test = df[df.is_train], df[~df.is_train]
    current = list(XS)
    want = [(tuple(current), lstsq(train, current)[1])]
    while len(current) > 1:
        cands = [[x for x in current if x != d] for d in current]
        current = min(cands, key=lambda s: _r2_key(lstsq(train, s)[1], s))
        want.append((tuple(current), lstsq(train, current)[1]))
    got = regression.backward_elimination_path(spark, mid).orderBy(F.desc("size")).collect()
    assert [tuple(r.predictors) for r in got] == [w[0] for w in want]
    assert [r.size for r in got] == list(range(8, 0, -1))
    for r, (_, r2) in zip(got, want):
        assert r.r2 == pytest.approx(r2, abs=1e-9)
    n = len(train)
    adj = [(r2 - (1 - r2) * len(s) / (n - len(s) - 1), len(s), s) for s, r2 in want]
    best = max(adj, key=lambda t: (round(t[0], 12), -t[1]))
    sel = regression.select_model(spark, mid).first()
    assert tuple(sel.predictors) == best[2]
    beta, _, _ = lstsq(train, best[2])
    a = np.hstack([np.ones((len(test), 1)), test[list(best[2])].to_numpy()])
    y = test[Y].to_numpy()
    test_r2 = 1 - ((y - a @ beta) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert sel.test_r2 == pytest.approx(test_r2, abs=1e-8)


def test_report_numbers_are_written_like_python(spark):
    values = [1.5, -0.0123454, 2.0, 5e-05, -1.2e-05, 3e-06, 123456.7891234, 0.1, 1e-07, 0.00012]
    df = spark.createDataFrame(
        [(f"x{i}", v, v, v) for i, v in enumerate(values)], "predictor string, intercept double, slope double, r2 double"
    )
    got = {r.predictor: r.report for r in regression.render_models(df).collect()}
    for i, v in enumerate(values):
        t = str(round(v, 6))
        assert got[f"x{i}"] == f"rent_index~ {t} + {t}*x{i}\nR2:{t}"


def test_load_dataset_resolves_positions(spark, tmp_path):
    folder = tmp_path / "ds"
    folder.mkdir()
    (folder / "parameters.json").write_text(json.dumps(
        {"name": "toy", "predictor_vars": [1, 2], "dependent_var": 3,
         "training_fraction": 0.8, "seed": 1}))
    (folder / "data.csv").write_text("id,a,b,y\n1,1.5,2,3\n2,,1,1\n3,4,5,6\n")
    rows, params = regression.load_dataset(spark, str(folder), key="id")
    assert params["predictor_names"] == ["a", "b"] and params["target_name"] == "y"
    assert sorted(tuple(r) for r in rows.collect()) == [(1, 1.5, 2.0, 3.0), (3, 4.0, 5.0, 6.0)]


def _selected(data, xs, y, train):
    """Names, coefficients and both R2 of the best model on the elimination path, by solving each one on its rows."""
    def solved(names):
        a = np.hstack([np.ones((train.sum(), 1)), data.loc[train, names].to_numpy()])
        beta, *_ = np.linalg.lstsq(a, data.loc[train, y].to_numpy(), rcond=None)
        r2 = [1 - ((part[y] - beta[0] - part[names] @ beta[1:]) ** 2).sum() / ((part[y] - part[y].mean()) ** 2).sum() for part in (data[train], data[~train])]
        return names, beta, *r2

    path = [solved(list(xs))]
    while len(path[-1][0]) > 1:
        path.append(max((solved([x for x in path[-1][0] if x != out]) for out in path[-1][0]), key=lambda m: m[2]))
    return max(path, key=lambda m: m[2] - (1 - m[2]) * len(m[0]) / (train.sum() - len(m[0]) - 1))


@pytest.mark.parametrize("positions, target, fraction", [([1, 2, 3, 4], 5, 0.7), ([3], 5, 0.57)])
def test_a_dataset_folder_says_how_to_model_it(spark, tmp_path, positions, target, fraction):
    pick = np.random.default_rng(len(positions))
    data = pd.DataFrame(pick.normal(size=(900, 4)), columns=list("abcd"))
    data.insert(0, "row", range(900))
    data["y"] = 2 * data.a - 3 * data.c + 5 + pick.normal(size=900)
    (tmp_path / "parameters.json").write_text(json.dumps(
        {"name": "toy", "predictor_vars": positions, "dependent_var": target, "training_fraction": fraction, "seed": 11}))
    broken = "900,,1,1,1,1\n901,1,1,Infinity,1,1\n902,1,1,1,1,NaN\n"
    (tmp_path / "data.csv").write_text(data.to_csv(index=False) + broken)
    train = (data.row * 7919 + 11) % 10007 % 100 < 100 * fraction
    xs = [data.columns[i] for i in positions]
    names, beta, r2, test_r2 = _selected(data, xs, "y", train)
    got = regression.folder_models(spark, [str(tmp_path)]).first()
    extra = 1 if 1 not in positions else 0  # the row without a value for a predictor that this model does not have
    assert (got.dataset, got.n_train + got.n_test, got.size, got.predictors) == ("toy", 900 + extra, len(names), names)
    if not extra:
        assert got.n_train == train.sum()
        assert [got.intercept, *got.coefficients, got.r2, got.test_r2] == pytest.approx([*beta, r2, test_r2], abs=1e-9)
    terms = "".join(f" + {round(b, 6)}*{x}" for b, x in zip(got.coefficients, got.predictors))
    assert got.report == f"y~ {round(got.intercept, 6)}{terms}\nR2:{round(got.r2, 6)}"


def test_a_folder_whose_first_column_is_a_predictor_is_split_by_its_values(spark, tmp_path):
    (tmp_path / "parameters.json").write_text(json.dumps(
        {"name": "keyless", "predictor_vars": [0], "dependent_var": 1, "training_fraction": 0.5, "seed": 3}))
    (tmp_path / "data.csv").write_text("x,y\n" + "".join(f"{i / 7},{2 * i / 7 + 1}\n" for i in range(400)))
    got = regression.folder_models(spark, [str(tmp_path)]).first()
    assert got.n_train + got.n_test == 400 and 100 < got.n_train < 300
    assert got.report == "y~ 1.0 + 2.0*x\nR2:1.0"
