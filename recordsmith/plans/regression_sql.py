"""Reference SQL (DuckDB dialect) for the set-based regression jobs, used to test them.

Model fitting and selection are tested against a direct least-squares solve
of the same rows instead.
"""

_PREDICTORS = [
    "median_income", "pct_college", "unemployment", "transit_score",
    "crime_index", "avg_commute", "survey_noise", "income_thousands",
]

_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in [*_PREDICTORS, "rent_index"])

_DATA = f"""data AS (
  SELECT *, (row_id * 7919 + 42) % 10007 % 100 < 80 AS is_train
  FROM district_metrics WHERE {_COMPLETE}
)"""

METRICS_TRAIN_TEST_SPLIT_SQL = f"WITH {_DATA} SELECT row_id, is_train FROM data"

POPULATION_VARIANCE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT({c}) AS n, AVG({c}) AS mean, VAR_POP({c}) AS variance "
    f"FROM district_metrics"
    for c in [*_PREDICTORS, "rent_index"]
)

UNIVARIATE_MODELS_SQL = f"WITH {_DATA}\n" + "\nUNION ALL\n".join(
    f"SELECT '{x}' AS predictor, REGR_INTERCEPT(rent_index, {x}) AS intercept, "
    f"REGR_SLOPE(rent_index, {x}) AS slope, REGR_R2(rent_index, {x}) AS r2 FROM data WHERE is_train"
    for x in _PREDICTORS
)
