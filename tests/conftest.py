import datetime
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "master_questions", "master_responses", "pre_answers", "switch_interviews", "wave_extras",
    "post_answers_2016", "post_answers_2017", "inspection_rows", "district_metrics",
    "fetched_pages",
]


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="recordsmith-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("recordsmith-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(folder, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(folder, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if v is None:
        return ("\0null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None).isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of_spark(df, places=9):
    return sorted((tuple(_norm(v, places) for v in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql, places=9):
    return sorted((tuple(_norm(v, places) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same_rows(df, con, sql, places=9):
    got = rows_of_spark(df, places)
    want = rows_of_duck(con, sql, places)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if got != want:
        missing = [r for r in want if r not in set(got)][:3]
        extra = [r for r in got if r not in set(want)][:3]
        raise AssertionError(f"rows differ; missing {missing}; extra {extra}")
