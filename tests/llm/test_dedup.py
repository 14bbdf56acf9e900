import random

import pytest

from recordsmith.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from recordsmith.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from recordsmith.operators.components import connected_components

SCHEMA = "doc_id long, text string, key string, node string, kept string"


def table(spark, rows):
    return spark.createDataFrame([(i, t, "k", "n", "s") for i, t in rows], SCHEMA)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, texts with a few changed words, short, blank and missing ones."""
    pick = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows = [(None, "No key here"), (900, None), (901, ""), (902, "  \n"), (903, "One two"), (904, "one TWO"), (905, "É"), (906, "é")]
    for group in range(25):
        base = [pick.choice(words) for _ in range(pick.randint(6, 120))]
        for copy in range(pick.randint(1, 6)):
            changed = [pick.choice(words) if pick.random() < 0.02 else w for w in base]
            rows.append((group * 10 + copy, " ".join(changed if copy % 2 else base).upper() if copy == 4 else " ".join(changed if copy % 2 else base)))
    return rows


@pytest.mark.parametrize("digest_bytes", [32, 1])  # one byte: most groups clash and need the byte check
def test_exact_groups(spark, rows, digest_bytes):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    groups = {}
    for i, t in rows:
        groups.setdefault((t or "").translate(lower), []).append(i)
    want = {}
    for members in groups.values():
        for i in members:
            keep = max((m for m in members if m is not None), default=None)
            want[i] = (keep, len(members), i == keep)
    got = find_exact_duplicates(table(spark, rows), digest_bytes=digest_bytes).collect()
    assert {r.doc_id: (r.keep_key, r.group_size, r.kept) for r in got} == want and len(got) == len(rows)


def test_rows_that_repeat_whole_stay_once(spark, rows):
    docs = table(spark, rows)
    once = drop_exact_duplicates(docs)
    assert once.columns == docs.columns
    assert sorted(drop_exact_duplicates(docs.union(docs)).collect(), key=str) == sorted(once.collect(), key=str)
    assert drop_exact_duplicates(docs.limit(0)).count() == 0


def test_near_groups_are_those_of_all_pairs(spark, rows):
    sets = {i: shingles(t) for i, t in rows}
    lowest = {i: i for i in sets}

    def top(i):
        while lowest[i] != i:
            i = lowest[i]
        return i

    for a in sets:
        for b in sets:
            if a is not None and b is not None and a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                lowest[y] = x
    docs = table(spark, rows)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in find_near_duplicates(docs).collect()}
    assert got == {i: (len(s), top(i), top(i) == i) for i, s in sets.items()}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i in sets if top(i) == i}
    assert find_near_duplicates(docs.limit(0)).count() == 0


def test_an_original_gathers_all_its_variants(spark):
    """Made-up texts: every variant is 78% like the original, and about 60% like each other one."""
    words = [f"w{i}" for i in range(204)]
    rows = [(0, " ".join(words))]
    for variant in range(1, 1201):
        places = random.Random(variant).sample(range(4, 200, 6), 5)
        rows.append((variant, " ".join(f"v{variant}-{i}" if i in places else w for i, w in enumerate(words))))
    got = {r.doc_id: r.component_id for r in find_near_duplicates(table(spark, rows)).collect()}
    assert got == dict.fromkeys(range(1201), 0)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 160)]
    edges = spark.createDataFrame(random.Random(1).sample(chain + star, 99) + [(7, 7)], "a long, b long")
    got = {r.node: r.root for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}
