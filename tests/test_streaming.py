import os
import uuid

import pytest
from pyspark.sql import functions as F

from recordsmith.plans import listings, survey
from tests.conftest import rows_of_spark


def _arrive(df, folder, parts, which):
    tagged = df.withColumn("_b", F.pmod(F.xxhash64(*df.columns, F.lit(3)), F.lit(parts)))
    for b in which:
        tagged.filter(F.col("_b") == b).drop("_b").write.mode("append").parquet(folder)


def _replay(spark, tmp_path, df, run, parts=4):
    folder = str(tmp_path / f"in-{uuid.uuid4().hex}")
    name = f"t_{uuid.uuid4().hex}"
    _arrive(df, folder, parts, range(parts // 2))
    run(folder, name)
    _arrive(df, folder, parts, range(parts // 2, parts))
    # a second run with nothing new changes nothing
    run(folder, name)
    return run(folder, name)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_post_batches_upsert_to_the_full_panel(spark, request, which):
    base = request.getfixturevalue(which)
    latest_pre = survey.latest_pre_interviews(spark, base)
    post = survey.build_post_survey_waves(spark, base)
    tagged = post.withColumn("_b", F.pmod(F.xxhash64("personid_post", "year_post"), F.lit(3)))
    batches = [tagged.filter(F.col("_b") == b).drop("_b") for b in (1, 2, 0)]
    got = survey.upsert_post_batches(latest_pre, batches + [batches[0], batches[2]],
                                     name=f"t_{uuid.uuid4().hex}")
    assert rows_of_spark(got) == rows_of_spark(survey.build_switcher_panel(spark, base))


def test_disjoint_post_batches_leave_earlier_parts_unwritten(spark, small):
    from recordsmith.sources.tables import current_version_path

    latest_pre = survey.latest_pre_interviews(spark, small)
    post = survey.build_post_survey_waves(spark, small)
    tagged = post.withColumn("_b", F.pmod(F.xxhash64("personid_post", "year_post"), F.lit(2)))
    first, second = [tagged.filter(F.col("_b") == b).drop("_b") for b in (0, 1)]
    name = f"t_{uuid.uuid4().hex}"
    survey.upsert_post_batch(latest_pre, first, name)
    (part,) = survey._panel_parts(spark, name)
    before = current_version_path(spark, f"{name}_rows_{part}")
    survey.upsert_post_batch(latest_pre, second, name)
    assert current_version_path(spark, f"{name}_rows_{part}") == before
    assert len(survey._panel_parts(spark, name)) == 2
    survey.upsert_post_batch(latest_pre, first, name)
    assert len(survey._panel_parts(spark, name)) == 2
    assert rows_of_spark(survey.stored_panel(spark, name)) == rows_of_spark(
        survey.build_switcher_panel(spark, small))
