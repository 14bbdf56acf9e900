"""Restaurant inspections: resolve spelling variants and split clean tables.

Raw inspection rows spell one restaurant in several ways. The job lists the
distinct spellings, compares spellings inside blocks of postal code and name
length, scores each pair on name, address and phone, picks a representative
per group of matched spellings and rewrites every variant row to it. Two
clean tables follow: restaurants (location attributes) and inspection facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.operators.linkage import (
    TRIPLE,
    assign_blocks,
    block_matches,
    block_representatives,
    block_sizes,
    candidate_pairs,
    canonicalize,
    distinct_entities,
    lsh_buckets,
    lsh_candidate_pairs,
    field_scores,
    match_edges,
    match_lists,
    numbered,
    split_by_membership,
    weighted_scores,
    with_forms,
)
from recordsmith.plans.quality import report, report_counts
from recordsmith.sources.delimited import INSPECTION_SCHEMA, read_delimited, write_delimited
from recordsmith.session import cut_lineage
from recordsmith.sources.tables import publish_table, read_table, tables_root

POSTAL = "business_postal_code"
ENTITY_COLUMNS = TRIPLE + [POSTAL]
RESTAURANT_COLUMNS = [
    "business_name", "business_address", "business_city", "business_state",
    "business_postal_code", "business_latitude", "business_longitude", "business_phone_number",
]
FACT_COLUMNS = [
    "business_name", "business_address", "inspection_id", "inspection_date",
    "inspection_score", "inspection_type", "violation_id", "violation_description",
    "risk_category",
]
# Target number of candidate pairs scored per task.
PAIRS_PER_TASK = 1_000_000
# The same where pairs are compared as matrices and only matching ones are kept.
COMPARED_PER_TASK = 10_000_000
# Spellings of a block that meet as many others in one task where pairs are only listed; more parts mean more copies sent.
LISTED_CHUNK = 16_384
SKETCH_SIZE = 14  # as a power of two
# Whole rows that one task holds to count their copies.
ROWS_PER_TASK = 500_000


# --- DataFrame-level steps --------------------------------------------------------------

def entities_of(rows: DataFrame) -> DataFrame:
    return distinct_entities(rows, ENTITY_COLUMNS)


def blocks_of(rows: DataFrame) -> DataFrame:
    return assign_blocks(entities_of(rows)).select(*ENTITY_COLUMNS, "band")


def scoring_tasks(spark: SparkSession, n_pairs: int) -> int:
    return max(spark.sparkContext.defaultParallelism, int(n_pairs // PAIRS_PER_TASK) + 1)


def block_pairs(blocks: DataFrame) -> DataFrame:
    """Every pair of spellings in a block, spread over tasks for scoring.

    Pair counts grow quadratically within a block while AQE only sees
    input bytes, so all pairs are made in a number of tasks derived from their
    exact number (one figure from the small block-size table) and scored where
    they are made. Spellings are split into tokens once, before they are paired.
    """
    # The distinct spellings are far fewer than the raw rows; materialise them
    # once so the raw table is scanned a single time for all uses below.
    blocks = cut_lineage(blocks)
    return candidate_pairs(cut_lineage(with_forms(blocks)), POSTAL, tasks=scoring_tasks(blocks.sparkSession, pairs_in(blocks)))


def score_pairs(blocks: DataFrame) -> DataFrame:
    """Field scores, total and match flag for every pair in a block."""
    return weighted_scores(field_scores(block_pairs(blocks)))


def pairs_in(blocks: DataFrame) -> int:
    return int(block_sizes(blocks, POSTAL).agg(F.sum(F.col("spellings") * (F.col("spellings") - 1) / 2)).first()[0] or 0)


def comparing_tasks(blocks: DataFrame) -> int:
    return max(blocks.sparkSession.sparkContext.defaultParallelism, pairs_in(blocks) // COMPARED_PER_TASK + 1)


def with_candidates(triples: DataFrame, candidates: str) -> DataFrame:
    """Numbered spellings, prepared for comparing ``candidates`` only.

    These are ``"all"`` (every pair in a block) or ``"lsh"`` (only the pairs
    MinHash LSH finds likely similar, for blocks too large to compare fully).
    """
    if candidates not in ("all", "lsh"):
        raise ValueError(f"unknown candidate source {candidates!r}")
    return lsh_buckets(triples) if candidates == "lsh" else triples


def matches_in(triples: DataFrame, columns: list[str], candidates: str = "all") -> DataFrame:
    """``block_matches`` of numbered spellings, in as many tasks as their number of pairs takes (see ``with_candidates``)."""
    tasks = comparing_tasks(triples.select(F.inline("blocks")))
    return block_matches(with_candidates(triples, candidates), tasks, POSTAL, columns)


def match_pairs(blocks: DataFrame, candidates: str = "all") -> DataFrame:
    """The matching pairs among the candidates, with their scores."""
    return weighted_scores(matches_in(numbered(blocks), TRIPLE, candidates)).drop("match")


def resolve(rows: DataFrame, candidates: str = "all") -> tuple[DataFrame, DataFrame]:
    """The representative map of inspection rows, and each matched spelling's number of matches before it (``n_earlier``).

    See ``with_candidates`` for ``candidates``.
    """
    triples = with_candidates(numbered(blocks_of(rows)), candidates)
    return block_representatives(triples, lambda some: comparing_tasks(some.select(F.inline("blocks"))), POSTAL)


def inspection_checks(rows: DataFrame) -> DataFrame:
    """Rows failing a rule, with the first failing rule as ``reason``."""
    lat, lon = F.col("business_latitude"), F.col("business_longitude")
    vid, desc, risk = F.col("violation_id"), F.col("violation_description"), F.col("risk_category")
    score = F.col("inspection_score")
    stamp = F.concat(F.lit("_"), F.date_format("inspection_date", "yyyyMMdd"))
    reason = (
        F.when(F.col(POSTAL).isNull() | ~F.col(POSTAL).rlike(r"^[0-9]{5}\z"), "bad_postal")
        .when(lat.isNull() | lon.isNull() | (lat == 0) | (lon == 0), "no_coordinates")
        .when(score.isNotNull() & ((score < 0) | (score > 100)), "bad_score")
        .when(
            (vid.isNull() & (desc.isNotNull() | risk.isNotNull())) | (vid.isNotNull() & desc.isNull()),
            "violation_mismatch",
        )
        .when(
            F.col("inspection_id").isNull() | stamp.isNull()
            | ~F.col("inspection_id").endswith(stamp),
            "bad_inspection_id",
        )
    )
    return rows.select("*", reason.alias("reason")).filter(F.col("reason").isNotNull())


def latest_per_restaurant(canonical: DataFrame) -> DataFrame:
    """Most recent inspection date per triple with its counts and best score.

    Aggregates first to (triple, date), then keeps the latest date per triple
    with a struct maximum, so no triple's rows are gathered in one task.
    """
    per_day = canonical.groupBy(*TRIPLE, "inspection_date").agg(
        F.countDistinct("inspection_id").alias("inspections"),
        F.max("inspection_score").alias("last_score"),
        F.countDistinct("violation_id").alias("violations"),
    )
    latest = per_day.groupBy(*TRIPLE).agg(
        F.max(F.struct("inspection_date", "inspections", "last_score", "violations")).alias("t")
    )
    return latest.select(
        *TRIPLE,
        F.col("t.inspection_date").alias("last_date"),
        F.col("t.inspections").cast("bigint").alias("inspections"),
        F.col("t.last_score").alias("last_score"),
        F.col("t.violations").cast("bigint").alias("violations"),
    )


def summarize_representatives(rows: DataFrame, reps: DataFrame) -> DataFrame:
    """Per representative: variants mapped to it, their rows, and its own rows."""
    counts = rows.groupBy(*TRIPLE).agg(F.count(F.lit(1)).alias("_rows"))
    keyed = reps.select(F.struct(*TRIPLE).alias("v"), "is_representative",
                        F.struct(F.col("rep_name").alias("business_name"),
                                 F.col("rep_address").alias("business_address"),
                                 F.col("rep_phone").alias("business_phone_number")).alias("rep"))
    counted = keyed.join(counts.select(F.struct(*TRIPLE).alias("v"), "_rows"), "v", "left")
    per_rep = counted.groupBy("rep").agg(
        F.sum(F.when(~F.col("is_representative"), 1).otherwise(0)).cast("bigint").alias("variants"),
        F.sum(F.when(~F.col("is_representative"), F.coalesce(F.col("_rows"), F.lit(0))).otherwise(0))
        .cast("bigint").alias("rewritten_rows"),
        F.sum(F.when(F.col("is_representative"), F.coalesce(F.col("_rows"), F.lit(0))).otherwise(0))
        .cast("bigint").alias("own_rows"),
    )
    return per_rep.select(
        F.col("rep.business_name").alias("business_name"),
        F.col("rep.business_address").alias("business_address"),
        F.col("rep.business_phone_number").alias("business_phone_number"),
        "variants", "rewritten_rows", "own_rows",
    )


def clean_tables(canonical: DataFrame, compat: bool = False) -> tuple[DataFrame, DataFrame]:
    """(restaurants, inspection facts) from canonical rows.

    Restaurants are distinct; ``compat`` keeps one restaurant row per
    inspection row, as the legacy load did.
    """
    restaurants = canonical.select(*RESTAURANT_COLUMNS)
    if not compat:
        restaurants = restaurants.distinct()
    return restaurants, canonical.select(*FACT_COLUMNS)


def clean_inspection_export(spark: SparkSession, export_path: str, sep: str = "|",
                            candidates: str = "all") -> DataFrame:
    """The whole cleaning job over a delimited raw export.

    Loads the export with the declared schema, resolves spellings, publishes the
    representative map, the canonical rows, and the restaurant and inspection
    tables (each replacing its earlier version only once fully written, so a
    rerun after a stop leaves the same tables), publishes a one-row report of
    raw rows, matched pairs and rewritten rows, and returns the canonical rows
    (one per raw row). ``candidates="lsh"`` scores only the pairs MinHash LSH
    finds likely similar, for blocks too large to compare fully.
    """
    raw = read_delimited(spark, export_path, INSPECTION_SCHEMA, sep=sep)
    reps, matched = resolve(raw, candidates)
    reps = publish_table(reps, "restaurant_representatives")
    flagged = publish_table(canonicalize(raw, reps, flag="_rewritten"), "canonical_inspections")
    canonical = flagged.drop("_rewritten")
    restaurants, facts = clean_tables(canonical)
    publish_table(restaurants, "clean_restaurants")
    publish_table(facts, "clean_inspection_facts")
    counts = flagged.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(F.when(F.col("_rewritten"), 1)).alias("rewritten_rows"),
    ).first()
    figures = report(
        "clean_inspections",
        raw_rows=counts["raw_rows"],
        matched_pairs=matched.agg(F.coalesce(F.sum("n_earlier"), F.lit(0))).first()[0],
        rewritten_rows=counts["rewritten_rows"],
        variants=reps.filter(~F.col("is_representative")).count(),
    )
    publish_table(
        spark.createDataFrame(
            [figures], "raw_rows bigint, matched_pairs bigint, rewritten_rows bigint, variants bigint"
        ),
        "clean_inspections_report",
    )
    return canonical


# --- jobs over a folder of tables -----------------------------------------------------------

def _rows(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "inspection_rows")


def restaurant_entities(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (name, address, phone, postal code) spellings with their row counts."""
    return entities_of(_rows(spark, base))


def restaurant_blocks(spark: SparkSession, base: str) -> DataFrame:
    """Spellings assigned to a block of postal code and name-length band."""
    return blocks_of(_rows(spark, base))


def restaurant_candidate_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Each pair of different spellings sharing a block, once, smaller triple left."""
    return candidate_pairs(cut_lineage(blocks_of(_rows(spark, base))), POSTAL, salt_chunk=LISTED_CHUNK)


def restaurant_lsh_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Likely-similar pairs of spellings per block, found by MinHash LSH on names.

    For blocks too large to compare every pair: a subset of the candidate pairs
    that keeps nearly all matching pairs while its size follows the number of
    similar names rather than the square of the block size.
    """
    blocks = cut_lineage(blocks_of(_rows(spark, base)))
    return lsh_candidate_pairs(blocks, POSTAL, tasks=comparing_tasks(blocks))


def restaurant_lsh_matches(spark: SparkSession, base: str) -> DataFrame:
    """Matching pairs among the LSH candidates only, with their scores.

    The scalable path of the cleaning job: scoring work follows the number of
    likely-similar pairs, not the square of the block sizes. Every row is a row
    of ``restaurant_matches``; a matching pair the LSH step misses is absent.
    """
    return match_pairs(blocks_of(_rows(spark, base)), "lsh")


def restaurant_field_scores(spark: SparkSession, base: str) -> DataFrame:
    """Name, address and phone similarity of every candidate pair."""
    return score_pairs(blocks_of(_rows(spark, base))).drop("total", "match")


def restaurant_pair_scores(spark: SparkSession, base: str) -> DataFrame:
    """Field scores plus the weighted total and match flag of every candidate pair."""
    return score_pairs(blocks_of(_rows(spark, base)))


def restaurant_matches(spark: SparkSession, base: str) -> DataFrame:
    """Candidate pairs whose weighted score makes them one restaurant."""
    return match_pairs(blocks_of(_rows(spark, base)))


def restaurant_match_lists(spark: SparkSession, base: str) -> DataFrame:
    """Per matched spelling, the sorted list of spellings it matched."""
    return match_lists(match_edges(match_pairs(blocks_of(_rows(spark, base)))))


def restaurant_representatives(spark: SparkSession, base: str) -> DataFrame:
    """Greedy representative per group of matched spellings, with each spelling's mapping."""
    return resolve(_rows(spark, base))[0]


def variant_rows_split(spark: SparkSession, base: str) -> DataFrame:
    """All raw rows flagged by whether they are spelled as a known variant."""
    rows = _rows(spark, base)
    return split_by_membership(rows, resolve(rows)[0])


def canonical_inspections(spark: SparkSession, base: str) -> DataFrame:
    """All raw rows with variant spellings rewritten to their representative."""
    rows = _rows(spark, base)
    return canonicalize(rows, resolve(rows)[0])


def clean_restaurants(spark: SparkSession, base: str) -> DataFrame:
    """One row per resolved restaurant and location combination."""
    return clean_tables(canonical_inspections(spark, base))[0]


def clean_inspection_facts(spark: SparkSession, base: str) -> DataFrame:
    """Inspection and violation facts keyed by resolved name and address."""
    return clean_tables(canonical_inspections(spark, base))[1]


def counted_copies(rows: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Distinct rows with their number of ``copies``.

    Nearly all rows differ, so they are dealt out before they are grouped, over
    as many tasks as their number takes: no task holds a whole large file.
    """
    shuffled = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartition(max(shuffled, rows.count() // rows_per_task + 1), *rows.columns)
    return dealt.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))


def inspection_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Distinct raw rows with their number of copies.

    The rows are published as ``distinct_inspections``, and how many rows were
    removed as the one-row table ``inspection_dedup_report``.
    """
    rows = _rows(spark, base)
    stored = publish_table(counted_copies(rows), "distinct_inspections")
    removed = F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("removed_rows")
    publish_table(stored.agg(removed), "inspection_dedup_report")
    return stored


def approximate_counts(rows: DataFrame) -> DataFrame:
    """Approximate distinct spellings and inspections per postal code.

    HyperLogLog sketches that count small sets exactly; larger ones are off by
    about 1%.
    """
    # As JSON, a missing part differs from any other.
    distinct = lambda value: F.hll_sketch_estimate(F.hll_sketch_agg(value, SKETCH_SIZE))
    return rows.groupBy(POSTAL).agg(
        distinct(F.to_json(F.struct(*TRIPLE))).alias("spellings"),
        F.coalesce(distinct(F.col("inspection_id")), F.lit(0)).alias("inspections"),
    )


def approx_restaurants_per_postal(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct spellings and inspections per postal code."""
    return approximate_counts(_rows(spark, base))


def inspection_row_checks(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows failing a validation rule, with their first failing rule.

    They are published as ``inspection_quarantine``, and their counts per reason
    as ``inspection_row_checks_report``.
    """
    stored = publish_table(inspection_checks(_rows(spark, base)), "inspection_quarantine")
    report_counts(stored, "reason", "inspection_row_checks")
    return stored


def restaurant_block_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Entities and pairs per block, with each block's share of all pairs."""
    sizes = cut_lineage(block_sizes(blocks_of(_rows(spark, base)), POSTAL).withColumn(
        "pairs", (F.col("spellings") * (F.col("spellings") - 1) / 2).cast("bigint")
    ))
    total = sizes.agg(F.sum("pairs")).first()[0] or 0
    share = F.lit(None).cast("double") if total == 0 else F.col("pairs") / F.lit(float(total))
    return sizes.select(
        POSTAL, "band", F.col("spellings").cast("bigint"), "pairs", share.alias("share_of_pairs")
    )


def representative_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per representative: folded variant spellings and inspection rows."""
    rows = _rows(spark, base)
    return summarize_representatives(rows, resolve(rows)[0])


def latest_inspection_per_restaurant(spark: SparkSession, base: str) -> DataFrame:
    """Latest inspection of each resolved restaurant with score and violation count."""
    return latest_per_restaurant(canonical_inspections(spark, base))


def inspection_csv_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Write raw rows as a pipe-delimited export, then load it back with the declared schema."""
    import uuid

    path = f"{tables_root(spark)}/exports/inspection_rows-{uuid.uuid4().hex}"
    write_delimited(_rows(spark, base), path, sep="|")
    return read_delimited(spark, path, INSPECTION_SCHEMA, sep="|")
