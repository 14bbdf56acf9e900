import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from recordsmith.operators import linkage as linkage_operators
from recordsmith.operators.linkage import TRIPLE, select_representatives
from recordsmith.plans import linkage, linkage_sql
from recordsmith.session import cut_lineage
from tests.conftest import assert_same_rows, duck

CASES = [
    ("restaurant_entities", linkage_sql.RESTAURANT_ENTITIES_SQL),
    ("restaurant_blocks", linkage_sql.RESTAURANT_BLOCKS_SQL),
    ("restaurant_candidate_pairs", linkage_sql.RESTAURANT_CANDIDATE_PAIRS_SQL),
    ("restaurant_block_sizes", linkage_sql.RESTAURANT_BLOCK_SIZES_SQL),
    ("inspection_dedup", linkage_sql.INSPECTION_DEDUP_SQL),
    ("inspection_row_checks", linkage_sql.INSPECTION_ROW_CHECKS_SQL),
    ("inspection_csv_roundtrip", linkage_sql.INSPECTION_CSV_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which, name, sql):
    base = request.getfixturevalue(which)
    df = getattr(linkage, name)(spark, base)
    assert_same_rows(df, duck(base), sql)


# --- plain Python versions of the scores ------------------------------------------------

def dp_lcs(a, b):
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def plain_ratio(a, b):
    if not a or not b:
        return 0
    return round(200 * dp_lcs(a, b) / (len(a) + len(b)))


def plain_tokens(s):
    if s is None:
        return []
    return re.sub(r"[^\w]|_", lambda m: "_" if m.group(0) == "_" else " ", s.lower()).split()


def plain_set(a, b):
    ta, tb = set(plain_tokens(a)), set(plain_tokens(b))
    i = " ".join(sorted(ta & tb))
    x = (i + " " + " ".join(sorted(ta - tb))).strip()
    y = (i + " " + " ".join(sorted(tb - ta))).strip()
    return max(plain_ratio(i, x), plain_ratio(i, y), plain_ratio(x, y))


def plain_sort(a, b):
    return plain_ratio(" ".join(sorted(plain_tokens(a))), " ".join(sorted(plain_tokens(b))))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_pair_scores_equal_plain_python(spark, request, which):
    base = request.getfixturevalue(which)
    rows = linkage.restaurant_pair_scores(spark, base).collect()
    assert rows
    for r in rows:
        assert r.name_score == plain_set(r.name_left, r.name_right)
        assert r.address_score == plain_set(r.address_left, r.address_right)
        assert r.phone_score == plain_sort(r.phone_left, r.phone_right)
        if r.phone_left is None and r.phone_right is None:
            want = (7 * r.name_score + 2 * r.address_score) / 9
        else:
            want = (7 * r.name_score + 2 * r.address_score + r.phone_score) / 10
        assert r.total == pytest.approx(want, abs=1e-9)
        assert r.match == (want > 75 + 1e-12)


# --- plain Python greedy pass ---------------------------------------------------------------

def _key(t):
    return tuple((v is not None, v or "") for v in t)


def plain_greedy(edges):
    adj = {}
    for v, w in edges:
        adj.setdefault(v, set()).add(w)
        adj.setdefault(w, set()).add(v)
    reps = set()
    for v in sorted(adj, key=_key):
        if not (adj[v] & reps):
            reps.add(v)
    mapping = {}
    for v in adj:
        if v in reps:
            mapping[v] = v
        else:
            mapping[v] = min((w for w in adj[v] if w in reps), key=_key)
    return reps, mapping


@pytest.mark.parametrize("which", ["small", "odd"])
def test_representatives_equal_sequential_greedy(spark, request, which):
    base = request.getfixturevalue(which)
    matches = linkage.restaurant_matches(spark, base).collect()
    edges = [((m.name_left, m.address_left, m.phone_left), (m.name_right, m.address_right, m.phone_right))
             for m in matches]
    reps, mapping = plain_greedy(edges)
    got = linkage.restaurant_representatives(spark, base).collect()
    assert len(got) == len(mapping)
    for r in got:
        t = (r.business_name, r.business_address, r.business_phone_number)
        assert r.is_representative == (t in reps)
        assert (r.rep_name, r.rep_address, r.rep_phone) == mapping[t]


def test_greedy_on_a_chain_is_not_transitive(spark):
    # a-b, b-c: a is kept, b folds into a, c stays its own representative.
    def s(n):
        return (n, "addr", None)

    edges = [(s("a"), s("b")), (s("b"), s("c"))]
    schema = "v struct<business_name:string,business_address:string,business_phone_number:string>, " \
             "w struct<business_name:string,business_address:string,business_phone_number:string>"
    df = spark.createDataFrame(edges + [(w, v) for v, w in edges], schema)
    got = {r.v.business_name: r.is_representative for r in select_representatives(df).collect()}
    assert got == {"a": True, "b": False, "c": True}


def _both_ways(spark, edges):
    triple = "struct<business_name:string,business_address:string,business_phone_number:string>"
    return spark.createDataFrame(edges + [(w, v) for v, w in edges], f"v {triple}, w {triple}")


def test_a_long_chain_takes_few_steps(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(linkage_operators, "cut_lineage", lambda df: steps.append(1) or cut_lineage(df))
    chain = [(f"{i:04}", "addr", None) for i in range(2000)]
    got = select_representatives(_both_ways(spark, list(zip(chain, chain[1:])))).collect()
    assert {r.v.business_name: r.is_representative for r in got} == {f"{i:04}": i % 2 == 0 for i in range(2000)}
    assert len(steps) < 20


def test_whole_groups_are_settled_as_in_sequence(spark, monkeypatch):
    monkeypatch.setattr(linkage_operators, "ROUNDS", 0)
    draw = random.Random(5)
    triples = [(name, address, phone) for name in ("A", "a", "\u00e9", "\U0001f600", "\uffee", "") for address in (None, "", "x")
               for phone in (None, "1", "2")]
    edges = list({tuple(sorted(draw.sample(triples, 2), key=repr)) for _ in range(60)})
    reps, mapping = plain_greedy(edges)
    got = select_representatives(_both_ways(spark, edges)).collect()
    assert {tuple(r.v): r.is_representative for r in got} == {v: v in reps for v in mapping}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_are_all_scored_pairs_over_the_threshold(spark, request, which):
    base = request.getfixturevalue(which)
    every = linkage.restaurant_pair_scores(spark, base).filter("match").drop("match")
    matches = linkage.restaurant_matches(spark, base)
    assert matches.columns == every.columns
    found = Counter(map(tuple, matches.collect()))
    assert found and found == Counter(map(tuple, every.collect()))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_canonical_rows_keep_count_and_rewrite_variants(spark, request, which):
    base = request.getfixturevalue(which)
    rows = spark.read.parquet(f"{base}/inspection_rows.parquet")
    canon = linkage.canonical_inspections(spark, base)
    assert canon.count() == rows.count()
    reps = linkage.restaurant_representatives(spark, base)
    variants = reps.filter("NOT is_representative")
    left = canon.join(variants.select(*[F.col(c).alias("k_" + c) for c in TRIPLE]),
                      [canon[c].eqNullSafe(F.col("k_" + c)) for c in TRIPLE], "left_semi")
    assert left.count() == 0
    # every variant row carries the spelling of its own representative
    rep_of = {tuple(r[c] for c in TRIPLE): (r.rep_name, r.rep_address, r.rep_phone) for r in reps.collect()}
    spelled = Counter(tuple(r) for r in rows.select(*TRIPLE, "inspection_id", "violation_id").collect())
    expected = Counter()
    for row, n in spelled.items():
        expected[rep_of.get(row[:3], row[:3]) + row[3:]] += n
    assert Counter(tuple(r) for r in canon.select(*TRIPLE, "inspection_id", "violation_id").collect()) == expected
    # non-text columns are untouched: compare the multiset of the other 12 columns
    others = [c for c in rows.columns if c not in TRIPLE]
    assert canon.select(*others).exceptAll(rows.select(*others)).count() == 0


def test_summary_counts_add_up(spark, small):
    summary = linkage.representative_summary(spark, small)
    split = linkage.variant_rows_split(spark, small)
    total_rewritten = summary.agg(F.sum("rewritten_rows")).first()[0]
    assert total_rewritten == split.filter("is_variant").count()


# --- approximate candidates -------------------------------------------------------------------

PAIR_KEY = ["business_postal_code", "band", "name_left", "address_left", "phone_left",
            "name_right", "address_right", "phone_right"]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_lsh_candidates_are_exact_pairs_and_keep_matches(spark, request, which):
    base = request.getfixturevalue(which)
    lsh = linkage.restaurant_lsh_candidates(spark, base).cache()
    every = linkage.restaurant_candidate_pairs(spark, base)
    matches = linkage.restaurant_matches(spark, base).select(*PAIR_KEY).cache()
    on = [lsh[c].eqNullSafe(every[c]) for c in PAIR_KEY]
    assert lsh.join(every, on, "left_anti").count() == 0
    assert lsh.count() == lsh.distinct().count()
    n_match = matches.count()
    found = matches.join(lsh, [matches[c].eqNullSafe(lsh[c]) for c in PAIR_KEY], "left_semi").count()
    assert found >= 0.95 * n_match
    assert lsh.count() <= 20 * n_match + 1000


def test_lsh_pairs_respelled_names_and_skips_unrelated_ones(spark):
    from recordsmith.operators.linkage import lsh_candidate_pairs

    rows = [
        ("94110", 3, "Golden Dragon Cafe", "1 Main St", None),
        ("94110", 3, "GOLDEN  dragon cafe", "1 Main Street", "4155550100"),
        ("94110", 3, "Cafe Golden Dragon", "1 Main St", None),
        ("94110", 3, "Zzyzx Quantum Bistro", "9 Elm St", None),
        ("94112", 3, "Golden Dragon Cafe", "1 Main St", None),
    ]
    blocks = spark.createDataFrame(
        rows, "business_postal_code string, band int, business_name string, "
              "business_address string, business_phone_number string")
    got = {(r.name_left, r.name_right) for r in lsh_candidate_pairs(blocks).collect()}
    assert got == {
        ("GOLDEN  dragon cafe", "Golden Dragon Cafe"),
        ("Cafe Golden Dragon", "GOLDEN  dragon cafe"),
        ("Cafe Golden Dragon", "Golden Dragon Cafe"),
    }


def test_lsh_matches_are_a_near_complete_subset_of_all_matches(spark, small):
    lsh = linkage.restaurant_lsh_matches(spark, small)
    full = linkage.restaurant_matches(spark, small)
    assert lsh.exceptAll(full).count() == 0
    assert lsh.count() >= 0.95 * full.count()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_match_lists_hold_every_match_of_a_spelling(spark, request, which):
    base = request.getfixturevalue(which)
    pairs = linkage.restaurant_pair_scores(spark, base).filter("match").collect()
    want = {}
    for r in pairs:
        left, right = (r.name_left, r.address_left, r.phone_left), (r.name_right, r.address_right, r.phone_right)
        want.setdefault(left, set()).add(right)
        want.setdefault(right, set()).add(left)
    got = linkage.restaurant_match_lists(spark, base).collect()
    assert {tuple(r[c] for c in TRIPLE): list(map(tuple, r.neighbours)) for r in got} == {
        k: sorted(v, key=lambda t: [(x is not None, x or "") for x in t]) for k, v in want.items()}
    assert all(r.n_neighbours == len(r.neighbours) for r in got)


def test_approximate_counts_are_close_for_groups_of_any_size(spark):
    sizes = spark.range(2000).select(F.col("id"), F.when(F.col("id") == 0, 50_000).otherwise(F.col("id") % 30 + 1).alias("n"))
    rows = sizes.select(F.col("id").cast("string").alias("business_postal_code"), F.explode(F.sequence(F.lit(1), F.col("n"))).alias("i")).select(
        "business_postal_code", F.when(F.col("i") % 3 > 0, F.concat(F.lit("n"), "i")).alias("business_name"),
        F.concat(F.lit("n"), "i").alias("business_address"), F.lit(None).cast("string").alias("business_phone_number"),
        F.concat("business_postal_code", F.lit("_"), "i").alias("inspection_id"))
    want = {str(r.id): r.n for r in sizes.collect()}
    for r in linkage.approximate_counts(rows.union(rows)).collect():
        n = want[r.business_postal_code]
        assert abs(r.spellings - n) <= 0.05 * n and abs(r.inspections - n) <= 0.05 * n


def _made_up_blocks(spark):
    """Made-up spellings, many of which match; some lack a phone."""
    draw = random.Random(3)
    words = ["Golden", "Dragon", "Noodle", "House", "Café", "Bar"]
    triples = {(" ".join(draw.sample(words, 3)), f"{draw.randint(1, 30)} Main St", draw.choice([None, "+14155550101", "415 555 0199"]))
               for _ in range(150)}
    rows = [(*t, postal, 4) for t in sorted(triples, key=repr) for postal in draw.sample(["94110", "94111"], draw.randint(1, 2))]
    return spark.createDataFrame(rows, "business_name string, business_address string, business_phone_number string, business_postal_code string, band int")


def test_parts_of_a_block_find_every_match_once(spark):
    blocks = _made_up_blocks(spark)
    every = Counter(map(tuple, linkage.score_pairs(blocks).filter("match").drop("total", "match").collect()))
    triples = linkage_operators.numbered(blocks)
    found = linkage_operators.block_matches(triples, tasks=3, chunk=7)
    assert len(every) > 100 and Counter(map(tuple, found.collect())) == every


def test_known_spellings_are_compared_with_new_ones_only(spark):
    blocks = _made_up_blocks(spark).withColumn("new", F.col("business_address") < "2")
    is_new = F.least("address_left", "address_right") < "2"
    every = Counter(map(tuple, linkage.score_pairs(blocks.drop("new")).filter("match").filter(is_new).drop("total", "match").collect()))
    for chunk in (7, 4096):
        found = linkage_operators.block_matches(linkage_operators.numbered(blocks), tasks=3, chunk=chunk)
        assert every and Counter(map(tuple, found.collect())) == every


def test_parts_of_a_block_find_every_likely_pair_once(spark):
    triples = linkage_operators.lsh_buckets(linkage_operators.numbered(_made_up_blocks(spark)))
    for scored in (False, True):
        whole, parts = (Counter(map(tuple, linkage_operators.block_matches(triples, 3, chunk=n, scored=scored).collect())) for n in (4096, 7))
        assert whole == parts and len(whole) > 100 and set(whole.values()) == {1}


def test_numbers_stand_for_triples_in_choosing_representatives(spark):
    triples = linkage_operators.numbered(_made_up_blocks(spark))
    matches = linkage_operators.block_matches(triples, 2, columns=["id", *TRIPLE])
    edges = linkage_operators.match_edges(matches)
    plain = linkage_operators.representative_map(edges, select_representatives(edges))
    ids = matches.select(F.col("id_right").alias("v"), F.col("id_left").alias("w")).distinct()
    assert sorted(linkage_operators.named_representatives(ids, triples).collect(), key=repr) == sorted(plain.collect(), key=repr)


def test_copies_are_counted_in_as_many_tasks_as_there_are_rows_for(spark):
    rows = spark.range(1000).selectExpr("id % 900 as a", "if(id % 2 = 0, null, 'x') as b")
    counted = linkage.counted_copies(rows, rows_per_task=20)
    assert counted.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 60
    assert counted.count() == 900 and counted.agg(F.sum("copies")).first()[0] == 1000


def test_representatives_need_few_of_the_matching_pairs(spark, monkeypatch):
    # Forty spellings of one name all match each other; only a chain of matches needs its pairs.
    rows = [("Jade Bowl Cafe", f"{n} Polk St", None, code) for n in range(10, 50) for code in ("94110", "94111")[:1 + n % 2]]
    rows += [(name, "7 Ellis St", None, "94110") for name in ("Aa Bb Cc Dd Ee", "Bb Cc Dd Ee Ff", "Cc Dd Ee Ff Gg", "Dd Ee Ff Gg Hh", "Ee Ff Gg Hh Ii")]
    blocks = linkage_operators.assign_blocks(spark.createDataFrame(rows, "business_name string, business_address string, business_phone_number string, business_postal_code string"))
    triples = linkage_operators.numbered(blocks)
    pairs = linkage_operators.block_matches(triples, 2, columns=["id"]).select(F.col("id_right").alias("v"), F.col("id_left").alias("w")).distinct()
    expected = sorted(linkage_operators.named_representatives(pairs, triples).collect(), key=repr)
    n_pairs, compare, stored = pairs.count(), linkage_operators.block_matches, []

    def counted(*args, **options):
        stored.append(compare(*args, **options).count())
        return compare(*args, **options)

    monkeypatch.setattr(linkage_operators, "block_matches", counted)
    for passes, chunk in ((1, 4096), (2, 7)):
        monkeypatch.setattr(linkage_operators, "PASSES", passes)
        got, matched = linkage_operators.block_representatives(triples, lambda some: 3, chunk=chunk)
        assert matched.agg(F.sum("n_earlier")).first()[0] == n_pairs > 40 * 39 / 2
        assert sorted(got.collect(), key=repr) == expected
    assert 0 < stored[0] < 10 and stored[1] <= stored[0]


def test_spellings_of_a_large_block_are_sent_once_to_list_its_pairs(spark, monkeypatch, tmp_path):
    names = spark.range(3000).selectExpr("concat('Cafe ', 1000 + id) as business_name", "'1 Polk St' as business_address",
                                         "string(null) as business_phone_number", "'94110' as business_postal_code")
    names.write.parquet(f"{tmp_path}/inspection_rows.parquet")
    sides, sent = linkage_operators._sides, []

    def counted(*args):
        sent.extend(side.count() for side in sides(*args))
        return sides(*args)

    monkeypatch.setattr(linkage_operators, "_sides", counted)
    assert linkage.restaurant_candidate_pairs(spark, str(tmp_path)).count() == 3000 * 2999 // 2
    assert sent == [3000, 3000]
