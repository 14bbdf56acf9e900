import pytest

from recordsmith.plans import survey, survey_sql
from tests.conftest import assert_same_rows, duck

CASES = [
    ("decode_pre_answers", survey_sql.DECODE_PRE_ANSWERS_SQL),
    ("gov_vote_label_2016", survey_sql.GOV_VOTE_LABEL_2016_SQL),
    ("pre_wave_2016", survey_sql.PRE_WAVE_2016_SQL),
    ("pre_wave_2017", survey_sql.PRE_WAVE_2017_SQL),
    ("pre_survey_waves", survey_sql.PRE_SURVEY_WAVES_SQL),
    ("post_wave_2016", survey_sql.POST_WAVE_2016_SQL),
    ("post_wave_2017", survey_sql.POST_WAVE_2017_SQL),
    ("post_survey_waves", survey_sql.POST_SURVEY_WAVES_SQL),
    ("latest_pre_interviews", survey_sql.LATEST_PRE_INTERVIEWS_SQL),
    ("latest_interview_dates", survey_sql.LATEST_INTERVIEW_DATES_SQL),
    ("switcher_panel", survey_sql.SWITCHER_PANEL_SQL),
    ("switcher_summary", survey_sql.SWITCHER_SUMMARY_SQL),
    ("codebook_coverage", survey_sql.CODEBOOK_COVERAGE_SQL),
    ("pre_answer_checks", survey_sql.PRE_ANSWER_CHECKS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which, name, sql):
    base = request.getfixturevalue(which)
    df = getattr(survey, name)(spark, base)
    assert_same_rows(df, duck(base), sql)


def test_panel_flag_law(spark, small):
    panel = survey.switcher_panel(spark, small)
    bad = panel.filter("whole_breaker <> dem_breaker + rep_breaker").count()
    assert bad == 0
    assert panel.filter("switcher_updated IS NULL OR whole_breaker IS NULL").count() == 0


def test_latest_rows_rule(spark):
    # Person 1: an undated row hides the dated ones; person 2: ties on the latest date
    # both survive; a NULL person keeps only undated rows.
    df = spark.createDataFrame(
        [(1, "2016-10-01"), (1, None), (2, "2016-10-05"), (2, "2016-10-05"),
         (2, "2016-09-01"), (None, "2016-10-09"), (None, None), (3, "9/30/2016"),
         (3, "2016-10-05")],
        "personid bigint, date string",
    )
    from recordsmith.operators.reshape import keep_latest_rows

    got = sorted(keep_latest_rows(df, "personid", "date").collect(), key=repr)
    want = sorted([(1, None), (2, "2016-10-05"), (2, "2016-10-05"), (None, None), (3, "9/30/2016")], key=repr)
    assert [tuple(r) for r in got] == want


def test_gov_vote_label_is_alphabetical_maximum(spark):
    from pyspark.sql import functions as F

    from recordsmith.operators.reshape import recode

    df = spark.createDataFrame([(3,), (99,)], "master_response int")
    row = df.agg(F.max("master_response").alias("q"),
                 F.max(recode("master_response", survey.GOV_VOTE_MASTER_RULES)).alias("l")).first()
    assert (row.q, row.l) == (99, "REP")
