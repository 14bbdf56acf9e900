"""Fixed behaviour by default, and the legacy behaviour with ``compat``."""

import pytest
from pyspark.sql import functions as F

from recordsmith.operators.linkage import canonicalize, representative_map, weighted_scores
from recordsmith.operators.regression import adjusted, backward_path, select_by_adjusted
from recordsmith.plans import linkage, listings
from recordsmith.plans.regression import PREDICTORS, TARGET, labelled_rows, split_moments

SCORES = "phone_left string, phone_right string, name_score int, address_score int, phone_score int"


def test_both_phones_missing_is_rescaled_and_a_perfect_score_matches(spark):
    rows = spark.createDataFrame(
        [(None, None, 90, 90, 0), ("1", "1", 100, 100, 100), ("1", None, 80, 80, 0)], SCORES)
    fixed = weighted_scores(rows).collect()
    literal = weighted_scores(rows, compat=True).collect()
    assert [r.total for r in fixed] == [pytest.approx(90.0), 100.0, pytest.approx(72.0)]
    assert [r.match for r in fixed] == [True, True, False]
    assert literal[0].total == pytest.approx(0.9)
    assert [r.match for r in literal] == [False, False, False]


STRUCT = "struct<business_name:string,business_address:string,business_phone_number:string>"


def _t(name):
    return (name, "1 Main St", None)


def test_a_variant_next_to_two_representatives(spark):
    # a - b - c with b the only variant: a and c are both representatives.
    edges = [(_t("a"), _t("b")), (_t("b"), _t("c"))]
    edges = spark.createDataFrame(edges + [(w, v) for v, w in edges], f"v {STRUCT}, w {STRUCT}")
    chosen = spark.createDataFrame([(_t("a"), True), (_t("b"), False), (_t("c"), True)],
                                   f"v {STRUCT}, is_representative boolean")
    cols = ("business_name string, business_address string, business_phone_number string, "
            "inspection_id string")
    rows = spark.createDataFrame([("b", "1 Main St", None, "i1")], cols)
    fixed = canonicalize(rows, representative_map(edges, chosen)).collect()
    literal = canonicalize(rows, representative_map(edges, chosen, compat=True)).collect()
    assert [r.business_name for r in fixed] == ["a"]
    assert sorted(r.business_name for r in literal) == ["a", "c"]


def test_clean_restaurants_are_distinct_unless_compat(spark, small):
    canonical = linkage.canonical_inspections(spark, small)
    fixed, _ = linkage.clean_tables(canonical)
    literal, facts = linkage.clean_tables(canonical, compat=True)
    assert literal.count() == canonical.count() == facts.count()
    assert fixed.count() == literal.distinct().count() < literal.count()


def test_adjusted_r2_denominator():
    assert adjusted(0.5, 100, 4) == pytest.approx(0.5 - 0.5 * 4 / 95)
    assert adjusted(0.5, 100, 4, compat=True) == pytest.approx(0.5 - 0.5 * 4 / 97)
    assert adjusted(0.5, 5, 4) is None


def test_selection_path_and_test_r2(spark, small):
    train, test = split_moments(labelled_rows(spark.read.parquet(f"{small}/district_metrics.parquet")))
    path = backward_path(train, PREDICTORS, TARGET)
    literal_path = backward_path(train, PREDICTORS, TARGET, compat=True)
    assert [len(m.predictors) for m in path] == list(range(len(PREDICTORS), 0, -1))
    assert [len(m.predictors) for m in literal_path] == list(range(len(PREDICTORS) - 1, 0, -1))
    best, test_r2 = select_by_adjusted(train, test, PREDICTORS, TARGET)
    lbest, ltest_r2 = select_by_adjusted(train, test, PREDICTORS, TARGET, compat=True)
    assert len(lbest.predictors) < len(PREDICTORS)
    # compat refits on the test rows, so its test R2 is at least that of any fixed coefficients
    from recordsmith.operators.regression import fit, r2_on
    assert ltest_r2 == pytest.approx(fit(test, lbest.predictors, TARGET).r2)
    assert ltest_r2 >= r2_on(test, lbest) - 1e-12
    assert test_r2 == pytest.approx(r2_on(test, best))


def test_feature_numbers_and_age(spark):
    # Made-up feature lines in the site's language.
    items = [["Superficie total 1,200 m²", "Antigüedad 15 años", "Recámaras 3"],
             ["Superficie total 80 m²", "Antigüedad A estrenar"]]
    df = spark.createDataFrame([(i,) for i in items], "items array<string>")
    fixed = df.select(*[c.alias(n) for n, c in listings.feature_columns(F.col("items")).items()]).collect()
    literal = df.select(*[c.alias(n) for n, c in
                          listings.feature_columns(F.col("items"), compat=True).items()]).collect()
    assert (fixed[0].surface_total, fixed[0].building_age, fixed[0].rooms) == (1200, 15, 3)
    assert (literal[0].surface_total, literal[0].building_age, literal[0].rooms) == (1, None, 3)
    assert fixed[1].building_age == literal[1].building_age == 0
