"""Reference SQL (DuckDB dialect) for the survey jobs, used to test them.

Each constant states in plain SQL what the like-named job in ``survey`` returns,
over views named after the input tables.
"""

_DECODED = """
decoded AS (
  SELECT a.personid, a.voterbaseid, a.typecode, a.questionid, a.response, a.phone, a.date,
         q.masterquestion, r.master_response
  FROM pre_answers a
  LEFT JOIN master_questions q ON q.typecode = a.typecode AND q.questionid = a.questionid
  LEFT JOIN master_responses r
    ON r.typecode = a.typecode AND r.questionid = a.questionid AND r.response_id = a.response
)"""

_GOV_LABEL = """CASE WHEN master_response IN (1, 2) THEN 'DEM' WHEN master_response IN (3, 4) THEN 'REP'
  WHEN master_response BETWEEN 5 AND 10 THEN 'IND' WHEN master_response = 97 THEN 'OTHER'
  WHEN master_response = 99 THEN 'DK/UND/REF' END"""

DECODE_PRE_ANSWERS_SQL = f"WITH {_DECODED} SELECT * FROM decoded"

GOV_VOTE_LABEL_2016_SQL = f"""WITH {_DECODED}
SELECT personid, date, voterbaseid AS vb_voterbase_id,
  MAX(CASE WHEN masterquestion = 'GOV_VOTE' THEN master_response END) AS qvote,
  MAX(CASE WHEN masterquestion = 'GOV_VOTE' THEN {_GOV_LABEL} END) AS pre_gov_vote
FROM decoded GROUP BY personid, date, voterbaseid"""


def _mq(name: str, col: str, text: bool) -> str:
    expr = f"MAX(CASE WHEN masterquestion = '{name}' THEN master_response END)"
    return f"CAST({expr} AS VARCHAR) AS {col}" if text else f"{expr} AS {col}"


_PRE_2016 = f"""pre2016 AS (
  SELECT date, personid, voterbaseid AS vb_voterbase_id,
    CAST(NULL AS DOUBLE) AS weight, CAST(NULL AS VARCHAR) AS person_id_type,
    CAST(NULL AS VARCHAR) AS schema_name, CAST(NULL AS VARCHAR) AS table_name,
    CAST(NULL AS VARCHAR) AS survey_id, CAST(NULL AS VARCHAR) AS state_code,
    CAST(NULL AS VARCHAR) AS firm, CAST(NULL AS INTEGER) AS length_minutes,
    CAST(NULL AS DOUBLE) AS switcher_score, CAST(NULL AS VARCHAR) AS switcher_flag,
    CAST(NULL AS VARCHAR) AS excitement_to_vote, CAST(NULL AS VARCHAR) AS qchance_combined,
    CAST(NULL AS VARCHAR) AS qpartydirection_combined, CAST(NULL AS VARCHAR) AS work_environment,
    {_mq('VOTE_LIKELIHOOD', 'likelihood_vote', False)}, {_mq('PARTY_1', 'qparty', False)},
    {_mq('PARTY_2', 'close_to_party_id', True)}, {_mq('FAV_DEM', 'dem_favorability', True)},
    {_mq('FAV_REP', 'rep_favorability', True)}, {_mq('GOV_VOTE', 'qvote', False)},
    {_mq('GOV_VOTE_CHANCE_REP', 'qchance_rep', False)}, {_mq('GOV_VOTE_CHANCE_DEM', 'qchance_dem', False)},
    {_mq('GOV_COMMIT', 'qcommit', False)}, {_mq('DEM_DIRECTION', 'qpartydirection_dem', False)},
    {_mq('REP_DIRECTION', 'qpartydirection_rep', False)}, {_mq('FAMILY_VOTE_INTENT', 'qfriends', False)},
    {_mq('IDEO', 'self_ideology', True)}, {_mq('GOV_IDEO_DEM', 'dem_ideology', True)},
    {_mq('GOV_IDEO_REP', 'rep_ideology', True)}, {_mq('INT_EVAL_GOV', 'qinterviewer', False)},
    {_mq('GOV_VOTE_2WAY_G', 'generic_party_ballot', True)},
    MAX(CASE WHEN masterquestion = 'GOV_VOTE' THEN {_GOV_LABEL} END) AS pre_gov_vote,
    2016 AS year
  FROM decoded GROUP BY personid, date, voterbaseid
)"""

_PRE_2017 = """pre2017 AS (
  SELECT s.start_date AS date, TRY_CAST(s.personid AS BIGINT) AS personid,
    s.tsmtvoterbaseid AS vb_voterbase_id, s.weight, s.person_id_type, s.schema_name,
    s.table_name, s.survey_id, s.state_code, s.firm, s.length_minutes, s.switcher_score,
    s.switcher_flag, CAST(m.q1 AS VARCHAR) AS excitement_to_vote, s.qchance_combined,
    s.qpartydirection_combined, CAST(m.d129 AS VARCHAR) AS work_environment,
    m.s2 AS likelihood_vote, s.qparty, CAST(m.p1y AS VARCHAR) AS close_to_party_id,
    CAST(m.q5 AS VARCHAR) AS dem_favorability, CAST(m.q6 AS VARCHAR) AS rep_favorability,
    s.qvote, s.qchance_rep, s.qchance_dem, s.qcommit, s.qpartydirection_dem,
    s.qpartydirection_rep, s.qfriends, CAST(m.d105 AS VARCHAR) AS self_ideology,
    CAST(m.q17 AS VARCHAR) AS dem_ideology, CAST(m.q18 AS VARCHAR) AS rep_ideology,
    s.qinterviewer, CAST(m.q2 AS VARCHAR) AS generic_party_ballot,
    CASE WHEN s.qvote IN (1, 2) THEN 'DEM' WHEN s.qvote IN (3, 4) THEN 'REP'
         WHEN s.qvote IN (5, 6) THEN 'IND' WHEN s.qvote = 7 THEN 'DK/UND/REF' END AS pre_gov_vote,
    2017 AS year
  FROM switch_interviews s
  LEFT JOIN wave_extras m ON m.personid = s.personid AND m.survey_date = s.start_date
)"""

PRE_WAVE_2016_SQL = f"WITH {_DECODED}, {_PRE_2016} SELECT * FROM pre2016"

PRE_WAVE_2017_SQL = f"WITH {_PRE_2017} SELECT * FROM pre2017"

_PRE_WAVES = "pre_waves AS (SELECT * FROM pre2016 UNION SELECT * FROM pre2017)"

PRE_SURVEY_WAVES_SQL = f"WITH {_DECODED}, {_PRE_2016}, {_PRE_2017}, {_PRE_WAVES} SELECT * FROM pre_waves"

_POST = """post2016 AS (
  SELECT TRY_CAST(personid AS BIGINT) AS personid_post, s1 AS registered_post,
    voterba AS voterbaseid_post, COALESCE(q1, q2) AS able_to_vote_post,
    CAST(NULL AS INTEGER) AS post_qvote,
    CASE WHEN v1mo = 1 OR v1in = 1 OR v1wv = 1 OR v1mt = 1 THEN 'DEM'
         WHEN v1mo = 2 OR v1in = 2 OR v1wv = 2 OR v1mt = 2 THEN 'REP'
         WHEN v1mo IN (3, 4, 5) OR v1in = 3 OR v1wv IN (3, 4) OR v1mt = 3 THEN 'IND'
         WHEN v1mo = 7 OR v1in = 5 OR v1wv = 6 OR v1mt = 5 THEN 'OTHER'
         WHEN v1mo IN (6, 8) OR v1in IN (4, 6) OR v1wv = 5 OR v1mt IN (4, 6) THEN 'DIDNT VOTE/REFUSED'
    END AS post_gov_vote,
    CAST(p1x AS VARCHAR) AS party_id_post, CAST(p1y AS VARCHAR) AS close_to_party_id_post,
    q3 AS make_up_mind_post, q4 AS confidence_vote, CAST(NULL AS VARCHAR) AS learned_makeup_post,
    gender AS gender_post, d101 AS age_post, d102 AS school_post, 2016 AS year_post
  FROM post_answers_2016
), post2017 AS (
  SELECT TRY_CAST(personid AS BIGINT) AS personid_post, s1 AS registered_post,
    tsmtvoterbaseid AS voterbaseid_post, q1 AS able_to_vote_post, qvote AS post_qvote,
    CASE WHEN v1 = 1 THEN 'DEM' WHEN v1 = 2 THEN 'REP' WHEN v1 = 3 THEN 'OTHER'
         WHEN v1 IN (4, 6) THEN 'DIDNT VOTE/REFUSED' END AS post_gov_vote,
    CAST(NULL AS VARCHAR) AS party_id_post, CAST(NULL AS VARCHAR) AS close_to_party_id_post,
    q2 AS make_up_mind_post, CAST(NULL AS INTEGER) AS confidence_vote, q3 AS learned_makeup_post,
    d100 AS gender_post, dage_1 AS age_post, CAST(NULL AS INTEGER) AS school_post, 2017 AS year_post
  FROM post_answers_2017
), post_waves AS (SELECT * FROM post2016 UNION ALL SELECT * FROM post2017)"""

POST_WAVE_2016_SQL = f"WITH {_POST} SELECT * FROM post2016"
POST_WAVE_2017_SQL = f"WITH {_POST} SELECT * FROM post2017"
POST_SURVEY_WAVES_SQL = f"WITH {_POST} SELECT * FROM post_waves"

# The latest-interview rule in its literal form: rank dates descending with
# NULL first per person, join the top-ranked dates back, then add undated rows.
_LATEST = """ranked AS (
  SELECT personid, date, RANK() OVER (PARTITION BY personid ORDER BY date DESC NULLS FIRST) AS rk
  FROM pre_waves WHERE personid IS NOT NULL
), top AS (SELECT DISTINCT personid, date FROM ranked WHERE rk = 1 AND date IS NOT NULL),
latest AS (
  SELECT w.* FROM pre_waves w JOIN top t ON t.personid = w.personid AND t.date = w.date
  UNION ALL
  SELECT * FROM pre_waves WHERE date IS NULL
)"""

LATEST_PRE_INTERVIEWS_SQL = (
    f"WITH {_DECODED}, {_PRE_2016}, {_PRE_2017}, {_PRE_WAVES}, {_LATEST} SELECT * FROM latest"
)

LATEST_INTERVIEW_DATES_SQL = f"""WITH {_DECODED}, {_PRE_2016}, {_PRE_2017}, {_PRE_WAVES},
ordered AS (
  SELECT personid, date,
    FIRST_VALUE(date) OVER (PARTITION BY personid ORDER BY date DESC NULLS FIRST
                            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS latest_date
  FROM pre_waves WHERE personid IS NOT NULL
)
SELECT personid, ANY_VALUE(latest_date) AS latest_date, COUNT(*) AS n_rows,
  SUM(CASE WHEN date IS NOT DISTINCT FROM latest_date THEN 1 ELSE 0 END) AS n_latest
FROM ordered GROUP BY personid"""

_PANEL = """panel AS (
  SELECT l.*, p.*,
    CASE WHEN l.pre_gov_vote IN ('DEM', 'REP', 'IND') AND p.post_gov_vote IN ('DEM', 'REP', 'IND')
              AND l.pre_gov_vote <> p.post_gov_vote THEN 1 ELSE 0 END AS switcher_updated,
    CASE WHEN l.pre_gov_vote IN ('IND', 'DK/UND/REF', 'OTHER') AND p.post_gov_vote IN ('DEM', 'REP')
         THEN 1 ELSE 0 END AS whole_breaker,
    CASE WHEN l.pre_gov_vote IN ('IND', 'DK/UND/REF', 'OTHER') AND p.post_gov_vote = 'DEM'
         THEN 1 ELSE 0 END AS dem_breaker,
    CASE WHEN l.pre_gov_vote IN ('IND', 'DK/UND/REF', 'OTHER') AND p.post_gov_vote = 'REP'
         THEN 1 ELSE 0 END AS rep_breaker
  FROM latest l JOIN post_waves p ON l.personid = p.personid_post
)"""

SWITCHER_PANEL_SQL = (
    f"WITH {_DECODED}, {_PRE_2016}, {_PRE_2017}, {_PRE_WAVES}, {_LATEST}, {_POST}, {_PANEL} "
    "SELECT * FROM panel"
)

SWITCHER_SUMMARY_SQL = f"""WITH {_DECODED}, {_PRE_2016}, {_PRE_2017}, {_PRE_WAVES}, {_LATEST}, {_POST}, {_PANEL}
SELECT year, year_post, pre_gov_vote, post_gov_vote, COUNT(*) AS n_rows,
  COUNT(DISTINCT personid) AS n_persons, SUM(switcher_updated) AS switchers,
  SUM(whole_breaker) AS whole_breakers, SUM(dem_breaker) AS dem_breakers,
  SUM(rep_breaker) AS rep_breakers
FROM panel GROUP BY ALL"""

CODEBOOK_COVERAGE_SQL = f"""WITH {_DECODED}
SELECT typecode, masterquestion, COUNT(*) AS n_answers, COUNT(master_response) AS n_decoded,
  COUNT(DISTINCT (personid, date, voterbaseid)) AS n_interviews,
  COUNT(master_response) / COUNT(*) AS decoded_share
FROM decoded GROUP BY typecode, masterquestion"""

PRE_ANSWER_CHECKS_SQL = """
SELECT a.*, CASE
    WHEN a.personid IS NULL THEN 'no_person'
    WHEN a.date IS NULL THEN 'no_date'
    WHEN NOT regexp_full_match(a.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'bad_date'
    WHEN NOT EXISTS (SELECT 1 FROM master_questions q
                     WHERE q.typecode = a.typecode AND q.questionid = a.questionid) THEN 'no_question'
    WHEN (SELECT MAX(q.masterquestion) FROM master_questions q
          WHERE q.typecode = a.typecode AND q.questionid = a.questionid) IS NULL THEN 'no_master'
    WHEN a.response IS NULL THEN 'no_response'
    WHEN NOT EXISTS (SELECT 1 FROM master_responses r WHERE r.typecode = a.typecode
                     AND r.questionid = a.questionid AND r.response_id = a.response) THEN 'unknown_code'
  END AS reason
FROM pre_answers a
WHERE reason IS NOT NULL"""
