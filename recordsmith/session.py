"""Session helpers: the shared workspace folder and lineage checkpoints.

Jobs that write tables or run streams need a folder every executor can reach.
That folder is the one the cluster names in ``spark.checkpoint.dir``; when it
is unset and Spark runs in local mode, a fresh folder under the system's
temporary directory is used instead, and it is also set as the checkpoint dir.
On a cluster an unset ``spark.checkpoint.dir`` is an error, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

_LOCAL_WORKSPACES: dict[str, str] = {}


def _spark_context(spark: SparkSession):
    try:
        return spark.sparkContext
    except Exception:
        return None


def workspace_dir(spark: SparkSession) -> str:
    """The shared folder for tables, stream state and checkpoints."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = _spark_context(spark)
    if sc is not None:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    key = spark.conf.get("spark.app.id", "local")
    if key not in _LOCAL_WORKSPACES:
        folder = tempfile.mkdtemp(prefix="recordsmith-")
        if sc is not None:
            sc.setCheckpointDir(folder)
        _LOCAL_WORKSPACES[key] = folder
    return _LOCAL_WORKSPACES[key]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, reusing the cluster's setting."""
    sc = _spark_context(spark)
    if sc is None or sc.getCheckpointDir():
        return
    sc.setCheckpointDir(workspace_dir(spark))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder and return it.

    Used between rounds of iterative jobs so the plan does not grow with the
    number of rounds and a lost executor does not force a replay of them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
