"""Survey panel: harmonise pre- and post-election waves and flag vote switchers.

Inputs are the 2016 long-form answers with their two codebooks, the 2017 wide
interviews with their extra answers, and the two post-election recontacts.
The pre waves share one 36-column layout, the post waves one 15-column layout,
and the panel joins each person's latest pre interview to every post answer.

Dates stay text, as in the source data, so "latest" is text order; NULL dates
count as later than any text date.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.operators.reshape import (
    conform_schema,
    greatest_label,
    keep_latest_rows,
    recode,
    recode_any,
    stack_all,
    stack_distinct,
)
from recordsmith.session import cut_lineage
from recordsmith.sources.tables import (
    commit_versions,
    current_version_path,
    publish_table,
    read_table,
    write_version,
)

# Shared pre-wave layout, in order.
PRE_WAVE_LAYOUT = [
    ("date", "string"), ("personid", "bigint"), ("vb_voterbase_id", "string"),
    ("weight", "double"), ("person_id_type", "string"), ("schema_name", "string"),
    ("table_name", "string"), ("survey_id", "string"), ("state_code", "string"),
    ("firm", "string"), ("length_minutes", "int"), ("switcher_score", "double"),
    ("switcher_flag", "string"), ("excitement_to_vote", "string"),
    ("qchance_combined", "string"), ("qpartydirection_combined", "string"),
    ("work_environment", "string"), ("likelihood_vote", "int"), ("qparty", "int"),
    ("close_to_party_id", "string"), ("dem_favorability", "string"),
    ("rep_favorability", "string"), ("qvote", "int"), ("qchance_rep", "int"),
    ("qchance_dem", "int"), ("qcommit", "int"), ("qpartydirection_dem", "int"),
    ("qpartydirection_rep", "int"), ("qfriends", "int"), ("self_ideology", "string"),
    ("dem_ideology", "string"), ("rep_ideology", "string"), ("qinterviewer", "int"),
    ("generic_party_ballot", "string"), ("pre_gov_vote", "string"), ("year", "int"),
]

# Shared post-wave layout, in order.
POST_WAVE_LAYOUT = [
    ("personid_post", "bigint"), ("registered_post", "int"), ("voterbaseid_post", "string"),
    ("able_to_vote_post", "int"), ("post_qvote", "int"), ("post_gov_vote", "string"),
    ("party_id_post", "string"), ("close_to_party_id_post", "string"),
    ("make_up_mind_post", "int"), ("confidence_vote", "int"),
    ("learned_makeup_post", "string"), ("gender_post", "int"), ("age_post", "int"),
    ("school_post", "int"), ("year_post", "int"),
]

PANEL_FLAGS = ["switcher_updated", "whole_breaker", "dem_breaker", "rep_breaker"]

# Master question name -> pre-wave column filled by the 2016 pivot.
MASTER_QUESTION_COLUMNS = {
    "VOTE_LIKELIHOOD": "likelihood_vote",
    "PARTY_1": "qparty",
    "PARTY_2": "close_to_party_id",
    "FAV_DEM": "dem_favorability",
    "FAV_REP": "rep_favorability",
    "GOV_VOTE": "qvote",
    "GOV_VOTE_CHANCE_REP": "qchance_rep",
    "GOV_VOTE_CHANCE_DEM": "qchance_dem",
    "GOV_COMMIT": "qcommit",
    "DEM_DIRECTION": "qpartydirection_dem",
    "REP_DIRECTION": "qpartydirection_rep",
    "FAMILY_VOTE_INTENT": "qfriends",
    "IDEO": "self_ideology",
    "GOV_IDEO_DEM": "dem_ideology",
    "GOV_IDEO_REP": "rep_ideology",
    "INT_EVAL_GOV": "qinterviewer",
    "GOV_VOTE_2WAY_G": "generic_party_ballot",
}

# Vote label rules, tried in order.
GOV_VOTE_MASTER_RULES = [  # 2016 master codes of GOV_VOTE
    ("DEM", [1, 2]), ("REP", [3, 4]), ("IND", [5, 6, 7, 8, 9, 10]),
    ("OTHER", [97]), ("DK/UND/REF", [99]),
]
QVOTE_2017_RULES = [  # 2017 pre-election qvote
    ("DEM", [1, 2]), ("REP", [3, 4]), ("IND", [5, 6]), ("DK/UND/REF", [7]),
]
POST_2016_BALLOT_RULES = [  # 2016 per-state ballots v1mo, v1in, v1wv, v1mt
    ("DEM", {"v1mo": [1], "v1in": [1], "v1wv": [1], "v1mt": [1]}),
    ("REP", {"v1mo": [2], "v1in": [2], "v1wv": [2], "v1mt": [2]}),
    ("IND", {"v1mo": [3, 4, 5], "v1in": [3], "v1wv": [3, 4], "v1mt": [3]}),
    ("OTHER", {"v1mo": [7], "v1in": [5], "v1wv": [6], "v1mt": [5]}),
    ("DIDNT VOTE/REFUSED", {"v1mo": [6, 8], "v1in": [4, 6], "v1wv": [5], "v1mt": [4, 6]}),
]
POST_2017_V1_RULES = [  # 2017 post-election v1
    ("DEM", [1]), ("REP", [2]), ("OTHER", [3]), ("DIDNT VOTE/REFUSED", [4, 6]),
]

PARTY_LABELS = ["DEM", "REP", "IND"]
UNDECIDED_LABELS = ["IND", "DK/UND/REF", "OTHER"]

INTERVIEW_KEY = ["personid", "date", "voterbaseid"]

PRE_ANSWERS_SCHEMA = (
    "personid bigint, voterbaseid string, typecode string, questionid int, response int, "
    "phone string, date string"
)


# --- 2016 pre wave -----------------------------------------------------------------

def decode_answers(answers: DataFrame, questions: DataFrame, responses: DataFrame) -> DataFrame:
    """Attach ``masterquestion`` and ``master_response`` to every answer row.

    Both codebooks are fixed-size lookup tables: once their row counts are
    checked they are broadcast, and the answers are never shuffled for the decode.
    """
    q = questions.select("typecode", "questionid", "masterquestion")
    r = responses.select(
        "typecode", "questionid", F.col("response_id").alias("response"), "master_response"
    )
    return (
        answers.join(q, ["typecode", "questionid"], "left")
        .join(r, ["typecode", "questionid", "response"], "left")
        .select(*answers.columns, "masterquestion", "master_response")
    )


def gov_vote_label(decoded: DataFrame) -> DataFrame:
    """Per interview: largest GOV_VOTE master code and the largest recoded label."""
    is_gov = F.col("masterquestion") == "GOV_VOTE"
    return decoded.groupBy(*INTERVIEW_KEY).agg(
        F.max(F.when(is_gov, F.col("master_response"))).alias("qvote"),
        greatest_label("master_response", GOV_VOTE_MASTER_RULES, is_gov).alias("pre_gov_vote"),
    ).select(
        "personid", "date", F.col("voterbaseid").alias("vb_voterbase_id"),
        F.col("qvote").cast("int"), "pre_gov_vote",
    )


def pivot_partial(decoded: DataFrame) -> DataFrame:
    """Long answers to one row per interview: 17 pivoted maxima and the vote label.

    One aggregation, combined map-side, so repeated or skewed interview keys
    stay cheap. Every column is a maximum, so partial results over parts of
    the answers combine with ``merge_partials`` into the result over all.
    """
    aggs = [
        F.max(F.when(F.col("masterquestion") == mq, F.col("master_response"))).alias(col)
        for mq, col in MASTER_QUESTION_COLUMNS.items()
    ]
    is_gov = F.col("masterquestion") == "GOV_VOTE"
    aggs.append(greatest_label("master_response", GOV_VOTE_MASTER_RULES, is_gov).alias("pre_gov_vote"))
    return decoded.groupBy(*INTERVIEW_KEY).agg(*aggs)


def merge_partials(*partials: DataFrame) -> DataFrame:
    """Combine partial pivots: per interview, the maximum of each column."""
    stacked = stack_all(*partials)
    values = [c for c in stacked.columns if c not in INTERVIEW_KEY]
    return stacked.groupBy(*INTERVIEW_KEY).agg(*[F.max(c).alias(c) for c in values])


def conform_pre_2016(wide: DataFrame) -> DataFrame:
    """A pivot in the shared 36-column pre-wave layout."""
    return conform_schema(
        wide, PRE_WAVE_LAYOUT, {"vb_voterbase_id": "voterbaseid", "year": F.lit(2016)}
    )


def pivot_pre_2016(decoded: DataFrame) -> DataFrame:
    """Long answers to one row per interview in the pre-wave layout."""
    return conform_pre_2016(pivot_partial(decoded))


# --- 2017 pre wave -----------------------------------------------------------------

def pre_wave_2017_from(interviews: DataFrame, extras: DataFrame) -> DataFrame:
    """Join interviews to their extra answers (person and date, as text) and conform."""
    m = extras.select(
        F.col("personid").alias("_m_personid"), F.col("survey_date").alias("_m_date"),
        "s2", "p1y", "q1", "q2", "q5", "q6", "d105", "q17", "q18", "d129",
    )
    joined = interviews.join(
        m,
        (interviews["personid"] == m["_m_personid"]) & (interviews["start_date"] == m["_m_date"]),
        "left",
    )
    return conform_schema(
        joined,
        PRE_WAVE_LAYOUT,
        {
            "date": "start_date",
            "personid": F.expr("try_cast(personid as bigint)"),
            "vb_voterbase_id": "tsmtvoterbaseid",
            "likelihood_vote": "s2",
            "close_to_party_id": "p1y",
            "excitement_to_vote": "q1",
            "generic_party_ballot": "q2",
            "dem_favorability": "q5",
            "rep_favorability": "q6",
            "self_ideology": "d105",
            "dem_ideology": "q17",
            "rep_ideology": "q18",
            "work_environment": "d129",
            "pre_gov_vote": recode("qvote", QVOTE_2017_RULES),
            "year": F.lit(2017),
        },
    )


# --- post waves --------------------------------------------------------------------

def post_wave_2016_from(post: DataFrame) -> DataFrame:
    return conform_schema(
        post,
        POST_WAVE_LAYOUT,
        {
            "personid_post": F.expr("try_cast(personid as bigint)"),
            "registered_post": "s1",
            "voterbaseid_post": "voterba",
            "able_to_vote_post": F.coalesce("q1", "q2"),
            "post_gov_vote": recode_any(POST_2016_BALLOT_RULES),
            "party_id_post": "p1x",
            "close_to_party_id_post": "p1y",
            "make_up_mind_post": "q3",
            "confidence_vote": "q4",
            "gender_post": "gender",
            "age_post": "d101",
            "school_post": "d102",
            "year_post": F.lit(2016),
        },
    )


def post_wave_2017_from(post: DataFrame) -> DataFrame:
    return conform_schema(
        post,
        POST_WAVE_LAYOUT,
        {
            "personid_post": F.expr("try_cast(personid as bigint)"),
            "registered_post": "s1",
            "voterbaseid_post": "tsmtvoterbaseid",
            "able_to_vote_post": "q1",
            "post_qvote": "qvote",
            "post_gov_vote": recode("v1", POST_2017_V1_RULES),
            "make_up_mind_post": "q2",
            "learned_makeup_post": "q3",
            "gender_post": "d100",
            "age_post": "dage_1",
            "year_post": F.lit(2017),
        },
    )


# --- panel -------------------------------------------------------------------------

def switcher_flags(panel: DataFrame) -> DataFrame:
    """Add the four 0/1 flags comparing pre and post vote labels."""
    pre, post = F.col("pre_gov_vote"), F.col("post_gov_vote")
    switched = pre.isin(PARTY_LABELS) & post.isin(PARTY_LABELS) & (pre != post)
    undecided = pre.isin(UNDECIDED_LABELS)
    dem = F.when(undecided & (post == "DEM"), 1).otherwise(0)
    rep = F.when(undecided & (post == "REP"), 1).otherwise(0)
    return panel.select(
        "*",
        F.when(switched, 1).otherwise(0).alias("switcher_updated"),
        (dem + rep).alias("whole_breaker"),
        dem.alias("dem_breaker"),
        rep.alias("rep_breaker"),
    )


def panel_from(latest_pre: DataFrame, post: DataFrame) -> DataFrame:
    """Inner join on person only (years are not matched), then flag."""
    joined = latest_pre.join(post, latest_pre["personid"] == post["personid_post"], "inner")
    cols = [name for name, _ in PRE_WAVE_LAYOUT] + [name for name, _ in POST_WAVE_LAYOUT]
    return switcher_flags(joined.select(*cols))


# --- jobs over a folder of tables ----------------------------------------------------

def _decoded(spark: SparkSession, base: str) -> DataFrame:
    return decode_answers(
        read_table(spark, base, "pre_answers"),
        read_table(spark, base, "master_questions"),
        read_table(spark, base, "master_responses"),
    )


def decode_pre_answers(spark: SparkSession, base: str) -> DataFrame:
    """Every 2016 pre-election answer with its master question and master code."""
    return _decoded(spark, base)


def gov_vote_label_2016(spark: SparkSession, base: str) -> DataFrame:
    """Per 2016 interview: highest governor-vote code and the alphabetically largest label."""
    return gov_vote_label(_decoded(spark, base))


def pre_wave_2016(spark: SparkSession, base: str) -> DataFrame:
    """2016 answers pivoted to one 36-column row per interview."""
    return pivot_pre_2016(_decoded(spark, base))


def pre_wave_2017(spark: SparkSession, base: str) -> DataFrame:
    """2017 interviews joined to their extra answers, in the 36-column layout."""
    return pre_wave_2017_from(
        read_table(spark, base, "switch_interviews"), read_table(spark, base, "wave_extras")
    )


def build_pre_survey_waves(spark: SparkSession, base: str) -> DataFrame:
    return stack_distinct(pre_wave_2016(spark, base), pre_wave_2017(spark, base))


def pre_survey_waves(spark: SparkSession, base: str) -> DataFrame:
    """Both pre waves stacked, exact repeats removed; published as the pre-wave table."""
    return publish_table(build_pre_survey_waves(spark, base), "pre_survey_waves")


def post_wave_2016(spark: SparkSession, base: str) -> DataFrame:
    """2016 recontact in the 15-column post layout, one label from four state ballots."""
    return post_wave_2016_from(read_table(spark, base, "post_answers_2016"))


def post_wave_2017(spark: SparkSession, base: str) -> DataFrame:
    """2017 recontact in the 15-column post layout."""
    return post_wave_2017_from(read_table(spark, base, "post_answers_2017"))


def build_post_survey_waves(spark: SparkSession, base: str) -> DataFrame:
    return stack_all(post_wave_2016(spark, base), post_wave_2017(spark, base))


def post_survey_waves(spark: SparkSession, base: str) -> DataFrame:
    """Both post waves stacked, all rows kept; published as the post-wave table."""
    return publish_table(build_post_survey_waves(spark, base), "post_survey_waves")


def latest_pre_interviews(spark: SparkSession, base: str) -> DataFrame:
    """Each person's latest pre interview rows; undated rows always kept."""
    return keep_latest_rows(build_pre_survey_waves(spark, base), "personid", "date")


def latest_interview_dates(spark: SparkSession, base: str) -> DataFrame:
    """Per known person: latest date (NULL first, text order), rows, rows on it."""
    waves = build_pre_survey_waves(spark, base).filter(F.col("personid").isNotNull())
    per_day = waves.groupBy("personid", "date").agg(F.count(F.lit(1)).alias("c"))
    per_person = per_day.groupBy("personid").agg(
        F.sum("c").alias("n_rows"),
        F.sum(F.when(F.col("date").isNull(), F.col("c"))).alias("n_null"),
        F.max(F.when(F.col("date").isNotNull(), F.struct("date", "c"))).alias("top"),
    )
    has_null = F.col("n_null").isNotNull()
    return per_person.select(
        "personid",
        F.when(has_null, F.lit(None).cast("string")).otherwise(F.col("top.date")).alias("latest_date"),
        F.col("n_rows").cast("bigint"),
        F.when(has_null, F.col("n_null")).otherwise(F.col("top.c")).cast("bigint").alias("n_latest"),
    )


def build_switcher_panel(spark: SparkSession, base: str) -> DataFrame:
    return panel_from(latest_pre_interviews(spark, base), build_post_survey_waves(spark, base))


def switcher_panel(spark: SparkSession, base: str) -> DataFrame:
    """Latest pre interviews joined to all post answers with switcher/breaker flags; published."""
    return publish_table(build_switcher_panel(spark, base), "switcher_panel")


POST_BATCH_KEY = ["personid_post", "year_post"]


def merge_post_batch(stored: DataFrame | None, latest_pre: DataFrame, post_batch: DataFrame) -> DataFrame:
    """The panel after folding in a batch of post-wave rows.

    All rows of one (personid_post, year_post) pair arrive in the same batch;
    the batch replaces every stored panel row of its pairs (NULL equal to NULL)
    with the panel rows it gives, so merging a batch twice changes nothing.
    """
    fresh = panel_from(latest_pre, post_batch)
    if stored is None:
        return fresh
    keys = post_batch.select(*[F.col(c).alias(f"_k_{c}") for c in POST_BATCH_KEY]).distinct()
    cond = None
    for c in POST_BATCH_KEY:
        one = stored[c].eqNullSafe(keys[f"_k_{c}"])
        cond = one if cond is None else cond & one
    kept = stored.join(keys, cond, "left_anti")
    return kept.unionByName(fresh)


def _key_match(left: DataFrame, right: DataFrame):
    cond = None
    for c in POST_BATCH_KEY:
        one = left[c].eqNullSafe(right[f"_k_{c}"])
        cond = one if cond is None else cond & one
    return cond


def _panel_parts(spark: SparkSession, name: str) -> list[str]:
    path = current_version_path(spark, f"{name}_parts")
    if path is None:
        return []
    return [r["part"] for r in spark.read.parquet(path).orderBy("seq").collect()]


def stored_panel(spark: SparkSession, name: str) -> DataFrame:
    """The kept panel ``name``: the union of its parts."""
    parts = [spark.read.parquet(current_version_path(spark, f"{name}_rows_{p}"))
             for p in _panel_parts(spark, name)]
    if not parts:
        raise LookupError(f"panel {name!r} has no rows yet")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def upsert_post_batch(latest_pre: DataFrame, post_batch: DataFrame, name: str) -> None:
    """Merge one batch of post-wave rows into the kept panel ``name``.

    The panel is stored in parts, one per merged batch, each with its set of
    (personid_post, year_post) keys. The batch's panel rows become a new part;
    an earlier part is rewritten only when it holds a key of the batch (its
    rows of those keys are dropped), and a part left empty leaves the panel.
    Everything written is committed at once, so a stop leaves the panel as of
    the last completed merge, and merging a batch twice gives the same panel.
    """
    spark = latest_pre.sparkSession
    keys = cut_lineage(post_batch.select(*[F.col(c).alias(f"_k_{c}") for c in POST_BATCH_KEY]).distinct())
    written = {}
    parts = []
    for p in _panel_parts(spark, name):
        part_keys = spark.read.parquet(current_version_path(spark, f"{name}_keys_{p}"))
        hit = _key_match(part_keys, keys)
        if part_keys.join(keys, hit, "left_semi").isEmpty():
            parts.append(p)
            continue
        left_keys = part_keys.join(keys, hit, "left_anti")
        if left_keys.isEmpty():
            continue
        rows = spark.read.parquet(current_version_path(spark, f"{name}_rows_{p}"))
        written[f"{name}_rows_{p}"] = write_version(
            rows.join(keys, _key_match(rows, keys), "left_anti"), f"{name}_rows_{p}"
        )
        written[f"{name}_keys_{p}"] = write_version(left_keys, f"{name}_keys_{p}")
        parts.append(p)
    new = uuid.uuid4().hex[:12]
    written[f"{name}_rows_{new}"] = write_version(panel_from(latest_pre, post_batch), f"{name}_rows_{new}")
    written[f"{name}_keys_{new}"] = write_version(
        keys.select(*[F.col(f"_k_{c}").alias(c) for c in POST_BATCH_KEY]), f"{name}_keys_{new}"
    )
    registry = spark.createDataFrame(list(enumerate([*parts, new])), "seq int, part string")
    written[f"{name}_parts"] = write_version(registry, f"{name}_parts")
    commit_versions(spark, written)


def upsert_post_batches(latest_pre: DataFrame, batches, name: str = "switcher_panel_upserted") -> DataFrame:
    """Merge each post-wave batch in turn into the kept panel ``name``; return it.

    All rows of one (personid_post, year_post) pair must arrive in the same
    batch. See ``upsert_post_batch``.
    """
    spark = latest_pre.sparkSession
    for batch in batches:
        upsert_post_batch(latest_pre, batch, name)
    return stored_panel(spark, name)


def summarize_panel(panel: DataFrame) -> DataFrame:
    return panel.groupBy("year", "year_post", "pre_gov_vote", "post_gov_vote").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("personid").alias("n_persons"),
        F.sum("switcher_updated").cast("bigint").alias("switchers"),
        F.sum("whole_breaker").cast("bigint").alias("whole_breakers"),
        F.sum("dem_breaker").cast("bigint").alias("dem_breakers"),
        F.sum("rep_breaker").cast("bigint").alias("rep_breakers"),
    )


def switcher_summary(spark: SparkSession, base: str) -> DataFrame:
    """Panel rows counted by wave years and vote labels, with flag totals."""
    return summarize_panel(build_switcher_panel(spark, base))


def codebook_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per questionnaire and master question: answers, decoded answers, interviews."""
    decoded = _decoded(spark, base)
    # Distinct interviews are counted by hashing the NULL-safe triple into one
    # struct; count(DISTINCT struct) treats NULL fields as equal values.
    return decoded.groupBy("typecode", "masterquestion").agg(
        F.count(F.lit(1)).alias("n_answers"),
        F.count("master_response").alias("n_decoded"),
        F.countDistinct(F.struct(*INTERVIEW_KEY)).alias("n_interviews"),
    ).withColumn("decoded_share", F.col("n_decoded") / F.col("n_answers"))


# --- validation ----------------------------------------------------------------------

def check_pre_answers(answers: DataFrame, questions: DataFrame, responses: DataFrame) -> DataFrame:
    """Problem rows of the 2016 answers with the first failing reason, in rule order."""
    q = questions.select("typecode", "questionid", "masterquestion", F.lit(True).alias("_q_found"))
    r = (
        responses.select("typecode", "questionid", F.col("response_id").alias("response"))
        .distinct()
        .withColumn("_r_found", F.lit(True))
    )
    flagged = answers.join(q, ["typecode", "questionid"], "left").join(
        r, ["typecode", "questionid", "response"], "left"
    )
    reason = (
        F.when(F.col("personid").isNull(), "no_person")
        .when(F.col("date").isNull(), "no_date")
        .when(~F.col("date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), "bad_date")
        .when(F.col("_q_found").isNull(), "no_question")
        .when(F.col("masterquestion").isNull(), "no_master")
        .when(F.col("response").isNull(), "no_response")
        .when(F.col("_r_found").isNull(), "unknown_code")
    )
    return (
        flagged.select(*answers.columns, reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def pre_answer_checks(spark: SparkSession, base: str) -> DataFrame:
    """2016 answers failing a codebook check, with their reason.

    They are published as ``pre_answers_quarantine``, and their counts per reason
    as ``pre_answer_checks_report``.
    """
    from recordsmith.plans.quality import report_counts

    problems = check_pre_answers(
        read_table(spark, base, "pre_answers"),
        read_table(spark, base, "master_questions"),
        read_table(spark, base, "master_responses"),
    )
    stored = publish_table(problems, "pre_answers_quarantine")
    report_counts(stored, "reason", "pre_answer_checks")
    return stored
