"""Reports that jobs publish, and blocks split over many tasks."""
from recordsmith.plans import linkage, listings, survey
from recordsmith.sources.tables import read_published


def reasons(rows):
    return {r[0]: r[1] for r in rows.groupBy("reason").count().collect()}


def test_row_checks_publish_counts_per_reason(spark, odd):
    for job, name in ((linkage.inspection_row_checks, "inspection_row_checks"), (survey.pre_answer_checks, "pre_answer_checks")):
        found = reasons(job(spark, odd))
        assert found and {r.reason: r.n for r in read_published(spark, f"{name}_report").collect()} == found


def test_dedup_publishes_the_number_of_removed_rows(spark, odd):
    kept = linkage.inspection_dedup(spark, odd).count()
    raw = spark.read.parquet(f"{odd}/inspection_rows.parquet").count()
    assert 0 < kept < raw
    assert read_published(spark, "inspection_dedup_report").first().removed_rows == raw - kept


def test_listing_job_publishes_pages_to_fetch_again(spark, small):
    listings.build_listings(spark, small)
    coverage = listings.crawl_coverage(spark, small)
    expected = {r.url for r in coverage.filter("linked and not (last_status <=> 200)").collect()}
    assert expected and {r.url for r in read_published(spark, "listings_not_fetched").collect()} == expected
