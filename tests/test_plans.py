"""Plan-shape checks: what the physical plans must and must not contain."""

import pytest
from recordsmith.plans import linkage, survey


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_candidate_pairs_use_an_equi_join_not_a_cartesian_product(spark, small):
    for df in (linkage.restaurant_candidate_pairs(spark, small),
               linkage.restaurant_lsh_candidates(spark, small)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan
        assert "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("build", [
    survey.build_pre_survey_waves, survey.build_post_survey_waves, survey.build_switcher_panel,
])
def test_survey_pipelines_stay_in_the_jvm(spark, small, build):
    plan = _plan(build(spark, small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("build", [survey.gov_vote_label_2016, survey.pre_wave_2016, survey.build_pre_survey_waves])
def test_survey_aggregations_hash_instead_of_sorting(spark, small, build):
    plan = _plan(build(spark, small))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def _scored_fields(plan: str) -> list[int]:
    """Number of ratios computed by each Python step, last step first."""
    return [line.split("], [")[0].count("_ratio_batch(") for line in plan.splitlines() if "ArrowEvalPython" in line]


def test_pair_scoring_calls_python_once_per_pair(spark, small):
    assert _scored_fields(_plan(linkage.restaurant_pair_scores(spark, small))) == [3]


def test_results_do_not_depend_on_partition_count(spark, small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = linkage.restaurant_representatives(spark, small).collect()
        pa = survey.build_switcher_panel(spark, small).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = linkage.restaurant_representatives(spark, small).collect()
        pb = survey.build_switcher_panel(spark, small).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(repr, a)) == sorted(map(repr, b))
    assert sorted(map(repr, pa)) == sorted(map(repr, pb))

