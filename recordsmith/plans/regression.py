"""District regression: fit, select and evaluate linear models of rent.

The data are the district rows with no NULL among the target and the eight
predictors. A fixed arithmetic hash of ``row_id`` splits them 80/20 into
training and test rows, so membership is stable across runs, engines and
partitionings. One aggregation yields the moments of both splits; every model
below is solved from them (see ``operators.regression``), and fitted values
are built-in column expressions.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.operators.regression import (
    MODEL_SCHEMA,
    FittedModel,
    backward_path,
    best_subset,
    complete_rows,
    fit,
    fitted_value,
    model_row,
    moments_by,
    select_by_adjusted,
    short_decimal,
)
from recordsmith.sources.tables import read_table

TARGET = "rent_index"
# Predictors in index order (positions 0-7).
PREDICTORS = [
    "median_income", "pct_college", "unemployment", "transit_score",
    "crime_index", "avg_commute", "survey_noise", "income_thousands",
]
KEY = "row_id"

# Seeded split: a row trains when (row_id * 7919 + 42) mod 10007 mod 100 < 80.
SPLIT_MULTIPLIER = 7919
SPLIT_SEED = 42
SPLIT_MODULUS = 10007
TRAIN_PERCENT = 80


def train_flag(key: Column | str, percent: float = TRAIN_PERCENT, seed: int = SPLIT_SEED) -> Column:
    """True for training rows: an integer hash of the key against a percentage."""
    k = F.col(key) if isinstance(key, str) else key
    bucket = ((k * F.lit(SPLIT_MULTIPLIER) + F.lit(seed)) % F.lit(SPLIT_MODULUS)) % F.lit(100)
    return bucket < F.lit(percent)


def labelled_rows(df: DataFrame, xs: Sequence[str] = PREDICTORS, y: str = TARGET,
                  key: str = KEY) -> DataFrame:
    """Complete rows with ``is_train``."""
    return complete_rows(df, [*xs, y]).withColumn("is_train", train_flag(key))


def _data(spark: SparkSession, base: str) -> DataFrame:
    return labelled_rows(read_table(spark, base, "district_metrics"))


def split_moments(rows: DataFrame, xs: Sequence[str] = PREDICTORS, y: str = TARGET):
    """(training moments, test moments) from one scan of labelled rows."""
    by = moments_by(rows, [*xs, y], by="is_train")
    if True not in by:
        raise ValueError("no complete training rows")
    return by[True], by.get(False)


def _models_frame(spark: SparkSession, models: Sequence[FittedModel]) -> DataFrame:
    return spark.createDataFrame([model_row(m) for m in models], MODEL_SCHEMA)


# --- jobs over a folder of tables -----------------------------------------------------

def metrics_train_test_split(spark: SparkSession, base: str) -> DataFrame:
    """Each complete district row with ``is_train`` from the fixed 80/20 split."""
    return _data(spark, base).select(KEY, "is_train")


def population_variance(spark: SparkSession, base: str) -> DataFrame:
    """Per numeric column: non-NULL count, mean and population variance, one scan."""
    df = read_table(spark, base, "district_metrics")
    cols = [c for c in df.columns if c != KEY]
    stats = df.agg(*[
        F.struct(
            F.count(c).alias("n"), F.avg(c).alias("mean"), F.var_pop(c).alias("variance")
        ).alias(c)
        for c in cols
    ])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`.n").alias("n"),
                 F.col(f"`{c}`.mean").alias("mean"), F.col(f"`{c}`.variance").alias("variance"))
        for c in cols
    ])).alias("s")
    return stats.select(stacked).select(
        "s.column_name", F.col("s.n").cast("bigint").alias("n"), "s.mean", "s.variance"
    )


def univariate_models(spark: SparkSession, base: str) -> DataFrame:
    """One simple regression of rent per predictor on training rows, in one aggregation."""
    train = _data(spark, base).filter("is_train")
    per = train.agg(*[
        F.struct(
            F.regr_intercept(TARGET, x).alias("intercept"),
            F.regr_slope(TARGET, x).alias("slope"),
            F.regr_r2(TARGET, x).alias("r2"),
        ).alias(x)
        for x in PREDICTORS
    ])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(x).alias("predictor"), F.col(f"{x}.intercept").alias("intercept"),
                 F.col(f"{x}.slope").alias("slope"), F.col(f"{x}.r2").alias("r2"))
        for x in PREDICTORS
    ])).alias("m")
    return per.select(stacked).select("m.predictor", "m.intercept", "m.slope", "m.r2")


def full_model_of(spark: SparkSession, base: str) -> FittedModel:
    train, _ = split_moments(_data(spark, base))
    return fit(train, PREDICTORS, TARGET)


def full_model(spark: SparkSession, base: str) -> DataFrame:
    """Rent on all eight predictors, fitted on training rows, with R2 and adjusted R2."""
    return _models_frame(spark, [full_model_of(spark, base)])


def best_subset_pairs(spark: SparkSession, base: str, size: int = 2) -> DataFrame:
    """The predictor subset of ``size`` with the highest training R2."""
    train, _ = split_moments(_data(spark, base))
    return _models_frame(spark, [best_subset(train, PREDICTORS, TARGET, size)])


def backward_elimination_path(spark: SparkSession, base: str) -> DataFrame:
    """Best model of each size from eight predictors down to one."""
    train, _ = split_moments(_data(spark, base))
    path = backward_path(train, PREDICTORS, TARGET)
    return _models_frame(spark, path).select(
        F.size("predictors").alias("size"), *[c.split(" ")[0] for c in MODEL_SCHEMA.split(", ")]
    )


def select_model(spark: SparkSession, base: str) -> DataFrame:
    """Highest adjusted R2 on the elimination path, with its R2 on the test rows."""
    train, test = split_moments(_data(spark, base))
    best, test_r2 = select_by_adjusted(train, test, PREDICTORS, TARGET)
    return spark.createDataFrame(
        [(len(best.predictors), *model_row(best), test_r2)],
        f"size int, {MODEL_SCHEMA}, test_r2 double",
    )


def model_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Fitted rent and residual of every complete row under the full training model."""
    model = full_model_of(spark, base)
    fitted = fitted_value(model)
    return _data(spark, base).select(
        KEY, "is_train", TARGET, fitted.alias("fitted"), (F.col(TARGET) - fitted).alias("residual")
    )


def formula(target: Column, intercept: Column, coefficients: Column, predictors: Column, r2: Column) -> Column:
    """``target~ b0 + b1*x1 + b2*x2`` then a line ``R2:r2``; numbers to 6 places, shortest form."""
    terms = F.zip_with(coefficients, predictors, lambda b, x: F.concat(F.lit(" + "), short_decimal(b), F.lit("*"), x))
    return F.concat(target, F.lit("~ "), short_decimal(intercept), F.array_join(terms, ""), F.lit("\nR2:"), short_decimal(r2))


def render_models(models: DataFrame, target: str = TARGET) -> DataFrame:
    """``predictor`` and ``report`` (see ``formula``) of models of one predictor each."""
    report = formula(F.lit(target), F.col("intercept"), F.array("slope"), F.array("predictor"), F.col("r2"))
    return models.select("predictor", report.alias("report"))


def model_report(spark: SparkSession, base: str) -> DataFrame:
    """Each univariate model rendered as a one-line formula with its training R2."""
    return render_models(univariate_models(spark, base))


# --- loading a dataset folder -----------------------------------------------------------

def read_parameters(spark: SparkSession, folder: str) -> dict:
    """The settings in ``parameters.json`` of a dataset folder."""
    row = spark.read.option("multiLine", "true").json(f"{folder.rstrip('/')}/parameters.json").first()
    return json.loads(json.dumps(row.asDict(recursive=True)))


def load_dataset(spark: SparkSession, folder: str, key: str | None = None) -> tuple[DataFrame, dict]:
    """Load ``data.csv`` (header) and ``parameters.json`` from a dataset folder.

    The parameters name predictor and target positions in the header; they are
    resolved to column names, the columns are cast to double, and rows with any
    NULL among them are dropped. ``key`` keeps an identifier column as bigint.
    Returns the rows and the parameters (with ``predictor_names`` and
    ``target_name`` added).
    """
    folder = folder.rstrip("/")
    params = read_parameters(spark, folder)
    raw = spark.read.option("header", "true").option("inferSchema", "false").csv(f"{folder}/data.csv")
    header = raw.columns
    xs = [header[i] for i in params["predictor_vars"]]
    y = header[params["dependent_var"]]
    typed = raw.select(
        *([F.col(key).cast("bigint").alias(key)] if key else []),
        *[F.col(c).cast("double").alias(c) for c in [*xs, y]],
    )
    params["predictor_names"] = xs
    params["target_name"] = y
    return complete_rows(typed, [*xs, y]), params


def _split_key(header: Sequence[str], params: dict) -> str | None:
    """The first column, unless the model uses it."""
    return None if 0 in [*params["predictor_vars"], params["dependent_var"]] else header[0]


def folder_models(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Select, test and report a model for each dataset folder.

    Everything comes from the folder: ``data.csv`` with a header, and in
    ``parameters.json`` the name, the positions of predictors and target, the
    training fraction and the seed of the split. Rows are split by the first
    column, a whole number; if the model uses that column, by a hash of the
    values. Rows with a missing, NaN or infinite value in a column of the model
    are left out. The model is the one of highest adjusted R2 on the path of
    backward elimination from all predictors.
    """
    rows = []
    for folder in folders:
        header = spark.read.option("header", "true").csv(f"{folder.rstrip('/')}/data.csv").columns
        key = _split_key(header, read_parameters(spark, folder))
        data, params = load_dataset(spark, folder, key)
        xs, y = params["predictor_names"], params["target_name"]
        finite = functools.reduce(lambda a, b: a & b, [F.abs(c) < float("inf") for c in [*xs, y]])
        split_by = F.col(key) if key else F.pmod(F.xxhash64(*xs, y), F.lit(SPLIT_MODULUS))
        is_train = train_flag(split_by, 100 * params["training_fraction"], params["seed"])
        train, test = split_moments(data.filter(finite).withColumn("is_train", is_train), xs, y)
        best, test_r2 = select_by_adjusted(train, test, xs, y)
        rows.append((params["name"], y, train.n, test.n if test else 0, len(best.predictors), *model_row(best), test_r2))
    models = spark.createDataFrame(rows, f"dataset string, target string, n_train long, n_test long, size int, {MODEL_SCHEMA}, test_r2 double")
    report = formula(F.col("target"), F.col("intercept"), F.col("coefficients"), F.col("predictors"), F.col("r2"))
    return models.withColumn("report", report).drop("target")
