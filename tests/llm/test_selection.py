import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordsmith.llm.mixing import mix_to_weights, mixed_rows, source_targets
from recordsmith.llm.quality import fit_quality, keep_good, score_quality
from recordsmith.llm.url_trust import host_trust, judge_urls
from recordsmith.llm.vector_search import nearest_by_inner_product


@pytest.mark.parametrize("large", [1, 2**40])  # beyond doubles, scores are counted in whole numbers
def test_nearest_vectors_are_those_of_a_full_search(spark, large):
    pick = np.random.default_rng(5)
    rows = [(i, [float(x * large) for x in pick.integers(-9, 9, 8 if i % 7 else 5)]) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(20)] + [(400, None), (401, [1.0, None]), (402, [float("nan")]), (403, [float("inf")])]
    good = {i: [int(x) for x in v] for i, v in rows if i < 400}
    long = 2**63 - 1
    want = []
    for q in (i for i in good if i % 50 == 0):
        scores = sorted((-max(-long - 1, min(long, sum(a * b for a, b in zip(good[q], v)))), i) for i, v in good.items() if i != q)
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    got = nearest_by_inner_product(vectors, F.col("vec_id") % 50 == 0, k=5)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert nearest_by_inner_product(vectors.limit(0), F.col("vec_id") % 50 == 0, k=5).count() == 0


def test_a_mix_meets_its_targets(spark):
    pick = random.Random(2)
    rows = [(i, pick.choice(["a", "b", "b", "b", "c", None]), "w " * pick.randint(0, 60), 1) for i in range(600)] + [(999, "d", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int")
    got = mix_to_weights(docs, (5, 2, 1), 1.5, 2).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, mix_to_weights(docs.repartition(3), (5, 2, 1), 1.5, 2).collect()))
    source = {r[0]: r[1] for r in rows}
    taken, target = {}, {}
    for r in got:
        assert r.taken in (0, r.size, 2 * r.size)
        taken[source[r.doc_id]] = taken.get(source[r.doc_id], 0) + r.taken
        target[source[r.doc_id]] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in got))
    assert all(taken[s] == pytest.approx(target[s], rel=0.02) for s in taken)
    mixed = mixed_rows(docs, (5, 2, 1), 1.5, 2)
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(F.size(F.split(F.trim("text"), " "))).alias("n")).first().n >= sum(taken.values())
    assert mix_to_weights(docs.limit(0), (5, 2, 1), 1.5, 2).count() == 0


@pytest.mark.parametrize("share, most", [(1.5, 2), (0.5, 1), (3, 2)])
def test_sources_share_by_weight_up_to_their_limits(spark, share, most):
    sizes = {"a": 1000, "b": 10, "c": 400, "d": 0, "e": 70, "é": 300, None: 900}
    rows = spark.createDataFrame([(s, n // 2) for s, n in sizes.items()] + [(s, n - n // 2) for s, n in sizes.items()], "source string, size long")
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), [5, 2, 1] * 3))
    want, left = dict.fromkeys(sizes, 0.0), share * sum(sizes.values())
    while left > 1e-9 and (open_ones := [s for s in sizes if want[s] < most * sizes[s] - 1e-9]):
        level, left = left / sum(weights[s] for s in open_ones), 0
        for s in open_ones:  # what goes over the limit is shared out again
            want[s] += level * weights[s]
            left += max(0, want[s] - most * sizes[s])
            want[s] = min(want[s], most * sizes[s])
    got = {r.source: r.target for r in source_targets(rows, (5, 2, 1), share, most).collect()}
    assert got == pytest.approx(want)


def test_a_page_of_open_tags_is_read_in_time(spark):
    # Deliberately broken markup.
    started = time.time()
    pages = spark.createDataFrame([(1, "http://a.example/", "<a " * 300_000), (2, "http://b.example/", "<a x " + "y " * 500_000)], "page_id long, url string, html string")
    assert judge_urls(pages, [("allow", "a.example", "/")]).count() == 2
    assert time.time() - started < 60


def test_rules_and_links_judge_addresses(spark):
    # Invented hosts.
    rules = [("allow", "good.example", "/"), ("block", "bad.example", "/"), ("allow", "bad.example", "/fine/")]
    pages = [
        (1, "https://www.GOOD.example/a?x#y", '<a href="http://friend.example/">f</a>'), (2, "http://bad.example/b", ""),
        (3, "http://fan.example/", '<a class=x href="//bad.example/z">b</a>'), (4, "http://friend.example/q", None),
        (5, "http://sub.bad.example/fine/x", None), (6, None, None), (7, "nothing", "<a href=/x>"), (8, "x://h?p", None),
    ]
    judged = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()}
    assert got == {
        1: ("www.good.example", "/a", "good.example/", "allow"), 2: ("bad.example", "/b", "bad.example/", "block"),
        3: ("fan.example", "/", None, "block"), 4: ("friend.example", "/q", None, "allow"),
        5: ("sub.bad.example", "/fine/x", "bad.example/fine/", "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("h", "", None, "allow"),
    }


def test_trust_is_a_personalised_pagerank(spark):
    links = [("a", "b", 3), ("a", "c", 1), ("b", "c", 2), ("c", "a", 1), ("c", "d", 1)]
    seeds = spark.createDataFrame([("a", 1, 0), ("d", 0, 1)], "host string, trusted int, blocked int")
    got = {r.host: (r.trust, r.distrust) for r in host_trust(seeds, spark.createDataFrame(links, "source string, target string, n_links long")).collect()}
    names = "abcd"
    weights = np.zeros((4, 4))
    for a, b, n in links:
        weights[names.index(a), names.index(b)] = n
    out, into = (weights / np.maximum(weights.sum(axis=axis, keepdims=True), 1) for axis in (1, 0))
    trust = 0.15 * np.linalg.solve(np.eye(4) - 0.85 * out.T, [1, 0, 0, 0])
    distrust = 0.15 * np.linalg.solve(np.eye(4) - 0.85 * into, [0, 0, 0, 1])
    for i, name in enumerate(names):
        assert got[name] == pytest.approx((trust[i], distrust[i]), abs=0.02)


def test_distrust_reaches_far_hosts_among_many_unrelated_seeds(spark):
    # Invented hosts: each links to the next, the last one is blocked.
    chain = [f"h{i:02}" for i in range(34)]
    links = spark.createDataFrame([(a, b, 1) for a, b in zip(chain, chain[1:])], "source string, target string, n_links long")
    seeds = spark.createDataFrame([(chain[-1], 0, 1)] + [(f"alone{i}", 1, 0) for i in range(5000)], "host string, trusted int, blocked int")
    got = {r.host: r.distrust for r in host_trust(seeds, links).filter("host like 'h%'").collect()}
    assert got == pytest.approx({host: 0.15 * 0.85**i for i, host in enumerate(reversed(chain))}, rel=0.01)


def test_quality_is_learnt_and_missing_labels_keep_all(spark):
    # Invented texts; the bad ones consist of symbols and one repeated word.
    pick = random.Random(4)
    words = ["river", "stone", "light", "house", "green", "walk", "morning", "paper"]
    rows = []
    for i in range(600):
        good = i % 3 > 0
        text = " ".join(pick.choice(words) if good else "buy$$$" for _ in range(30))
        rows.append((i, text if i != 500 else None, pick.choice(["en", None]), "s", 7))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, key int")
    labels = docs.filter("doc_id < 300").select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality"))
    model = fit_quality(docs, labels)
    got = {r.doc_id: r.kept for r in score_quality(docs, model).collect()}
    held_out = [i for i in range(300, 600) if i != 500]
    assert len(got) == 600 and np.mean([got[i] == (i % 3 > 0) for i in held_out]) > 0.98
    kept = keep_good(docs, model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i in got if got[i]}
    assert fit_quality(docs, labels.limit(0)) is None
    assert score_quality(docs, None).filter("kept").count() == keep_good(docs, None).count() == 600
