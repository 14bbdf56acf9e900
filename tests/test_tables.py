import pytest
from pyspark.errors import AnalysisException

from recordsmith.sources import tables


def test_a_failed_read_of_the_log_is_not_an_empty_log(spark, monkeypatch):
    tables.publish_table(spark.range(3), "kept_numbers")
    assert tables.read_published(spark, "kept_numbers").count() == 3
    with monkeypatch.context() as broken:
        broken.setattr(tables, "_COMMIT_SCHEMA", "name string, name string")  # any failure but a missing path
        with pytest.raises(AnalysisException):
            tables.current_version_path(spark, "kept_numbers")
    assert tables.current_version_path(spark, "never_published") is None


def test_commits_never_go_back_in_time(spark, monkeypatch):
    tables.publish_table(spark.range(1), "ordered")
    late = tables._next_stamp(spark)

    class SlowClock(tables._dt.datetime):
        @classmethod
        def now(cls, tz=None):
            return cls(2001, 1, 1, tzinfo=tz)

    monkeypatch.setattr(tables._dt, "datetime", SlowClock)
    tables.publish_table(spark.range(2), "ordered")
    monkeypatch.undo()
    assert tables.read_published(spark, "ordered").count() == 2
    assert tables.commits_of(spark, "ordered")[-1].committed_at > "2002" and late > "2002"
