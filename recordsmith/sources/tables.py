"""Table scans and published (replaceable) tables.

``publish_table`` gives "drop and recreate" semantics without deleting files:
each run writes a new version folder, and the version becomes current only
after the write job has committed, by appending one row to a small commit log.
A run that stops half way leaves the previous version current, so a rerun
after a stop leaves the same table. Old versions stay until an operator
removes them.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.session import workspace_dir

_COMMIT_SCHEMA = "name string, version string, path string, committed_at string, tag string"
_STAMP = "%Y%m%dT%H%M%S%f"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan the Parquet table ``name`` stored as ``{base}/{name}.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def tables_root(spark: SparkSession) -> str:
    return f"{workspace_dir(spark)}/recordsmith/tables"


def _commit_log(spark: SparkSession) -> str:
    return f"{tables_root(spark)}/_commits"


def _commits(spark: SparkSession) -> DataFrame:
    """The commit log; empty only if it does not exist. Any other failure to read it is raised."""
    try:
        return spark.read.schema(_COMMIT_SCHEMA).json(_commit_log(spark))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _COMMIT_SCHEMA)


def _next_stamp(spark: SparkSession) -> str:
    """The present time, but always later than every commit so far, whatever the clocks say."""
    now = _dt.datetime.now(_dt.timezone.utc)
    last = _commits(spark).agg(F.max("committed_at")).first()[0]
    if last is not None:
        now = max(now, _dt.datetime.strptime(last, _STAMP).replace(tzinfo=_dt.timezone.utc) + _dt.timedelta(microseconds=1))
    return now.strftime(_STAMP)


def write_version(df: DataFrame, name: str, partition_by: list[str] | None = None) -> tuple[str, str, str]:
    """Write ``df`` into a new, not yet current version folder of ``name``.

    Returns (version, path, stamp) for ``commit_versions``.
    """
    spark = df.sparkSession
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime(_STAMP)
    version = f"{stamp}-{uuid.uuid4().hex[:8]}"
    path = f"{tables_root(spark)}/{name}/v={version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return version, path, stamp


def commit_versions(spark: SparkSession, written: dict[str, tuple[str, str, str]],
                    tag: str | None = None) -> None:
    """Make written versions current, all in one commit-log write.

    The log append is one job writing one file, so either every table of the
    group becomes current or none does.
    """
    committed = _next_stamp(spark)
    rows = [(name, version, path, committed, tag) for name, (version, path, _) in written.items()]
    commit = spark.createDataFrame(rows, _COMMIT_SCHEMA)
    commit.coalesce(1).write.mode("append").json(_commit_log(spark))


def publish_table(df: DataFrame, name: str, partition_by: list[str] | None = None,
                  tag: str | None = None) -> DataFrame:
    """Write ``df`` as the new current version of table ``name``; return it read back.

    ``tag`` is recorded with the commit (streams record the micro-batch id).
    """
    spark = df.sparkSession
    written = write_version(df, name, partition_by)
    commit_versions(spark, {name: written}, tag)
    return spark.read.schema(df.schema).parquet(written[1])


def current_version_path(spark: SparkSession, name: str) -> str | None:
    """Folder of the current version of ``name``, or None if never published."""
    log = _commits(spark)
    row = (
        log.filter(F.col("name") == name)
        .orderBy(F.col("committed_at").desc(), F.col("version").desc())
        .select("path")
        .first()
    )
    return None if row is None else row["path"]


def committed_tags(spark: SparkSession, name: str) -> set[str]:
    """Tags recorded by the commits of ``name`` (small: one per commit)."""
    log = _commits(spark)
    rows = log.filter((F.col("name") == name) & F.col("tag").isNotNull()).select("tag").collect()
    return {r["tag"] for r in rows}


def read_published(spark: SparkSession, name: str) -> DataFrame:
    """The current version of a published table."""
    path = current_version_path(spark, name)
    if path is None:
        raise LookupError(f"table {name!r} has not been published")
    return spark.read.parquet(path)


def commits_of(spark: SparkSession, name: str) -> list:
    """(version, path, committed_at, tag) of every commit of ``name``, oldest first.

    Metadata only: one small row per commit.
    """
    log = _commits(spark)
    return (
        log.filter(F.col("name") == name)
        .orderBy("committed_at", "version")
        .select("version", "path", "committed_at", "tag")
        .collect()
    )
