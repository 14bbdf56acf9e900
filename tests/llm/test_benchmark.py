import hashlib
import math
import random
import re
import zlib

import pytest

from recordsmith.llm import decontaminate
from recordsmith.llm.decontaminate import Benchmark, drop_contaminated, find_benchmark_passages
from recordsmith.llm.resample import WordScanner, draw_like

LOWER = {i: i + 32 for i in range(65, 91)}


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def overlap(text, items, window):
    """Words of ``text`` that repeat a window of an item, and those items, by comparing every place."""
    words, names = words_of(text), set()
    hit = [False] * len(words)
    for name, item in items:
        own = words_of(item)
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            for j in range(len(words) - size + 1):
                if words[j : j + size] == own[i : i + size]:
                    names.add("" if name is None else str(name))
                    hit[j : j + size] = [True] * size
    return hit, sorted(names)


def marked(n_words, matches):
    return [any(a <= i < b for a, b in matches) for i in range(n_words)]


@pytest.mark.parametrize("window", [2, 3, 10])
@pytest.mark.parametrize("shard", [5, 50, 1_000_000])
def test_suffix_search_finds_every_place(monkeypatch, window, shard):
    monkeypatch.setattr(decontaminate, "SHARD_WORDS", shard)
    pick = random.Random(window * shard)
    letters = ["a", "B", "c", "d", "é", "x1"]
    for _ in range(40):
        items = [(pick.randint(0, 9), " ".join(pick.choices(letters, k=pick.randint(0, 14)))) for _ in range(pick.randint(0, 6))]
        texts = [pick.choice([". ", "  ", " "]).join(pick.choices([*letters, "other"], k=pick.randint(0, 40))) for _ in range(5)]
        for text, found in zip(texts, Benchmark.of([(str(n), t) for n, t in items], window).search(texts)):
            hit, names = overlap(text, items, window)
            assert (marked(found.n_words, found.matches), found.items) == (hit, names)


@pytest.fixture(scope="module")
def texts():
    """Made-up documents and benchmark items; some documents hold passages of items."""
    pick = random.Random(9)
    words = [f"w{i}" for i in range(300)] + ["Ünder", "x-ray"]
    items = [(i % 25, " ".join(pick.choices(words, k=pick.randint(1, 40)))) for i in range(30)] + [(None, "one lonely passage"), (31, None), (32, " ")]
    rows = []
    for i in range(300):
        own = pick.choices(words, k=pick.randint(0, 80))
        if i % 5 == 0:
            stolen = words_of(pick.choice(items[:30])[1])
            own[3:3] = stolen[: pick.randint(1, 40)]
        rows.append((i, ", ".join(own), "x", 1))
    return rows + [(300, None, "x", 1), (300, "Again: ONE lonely passage!", "x", 1), (None, "", "x", 1)], items


@pytest.mark.parametrize("block_bytes", [16_000_000, 900])
def test_passages_and_clean_documents(spark, texts, block_bytes):
    rows, items = texts
    docs = spark.createDataFrame(rows, "doc_id long, text string, items string, matches int")
    bench = spark.createDataFrame(items, "item_id int, text string")
    got = find_benchmark_passages(docs, bench, block_bytes=block_bytes).collect()
    found = sorted((str(r.doc_id), r.n_words, marked(r.n_words, r.matches), r.items) for r in got)
    want = [(r, *overlap(r[1], items, 10)) for r in rows]
    assert found == sorted((str(r[0]), len(hit), hit, names) for r, hit, names in want)
    clean = drop_contaminated(docs, bench, block_bytes=block_bytes)
    assert clean.columns == docs.columns
    assert sorted(map(str, map(tuple, clean.collect()))) == sorted(str(r) for r, hit, _ in want if not any(hit))
    assert find_benchmark_passages(docs.limit(0), bench).count() == 0
    assert not any(r.items for r in find_benchmark_passages(docs, bench.limit(0)).collect()) and drop_contaminated(docs, bench.limit(0)).count() == len(rows)


@pytest.mark.parametrize("longest", [1, 2, 4])
def test_runs_have_the_crc_of_their_text(longest):
    pick, scanner = random.Random(longest), WordScanner(known=1500)
    for _ in range(60):
        texts = [pick.choice([". ", "  ", " "]).join(pick.choices([*map(str, range(2000)), "é", "q" * 300], k=pick.randint(0, 200))) for _ in range(pick.randint(0, 6))]
        for text, n_words, found in zip(texts, *scanner.features(texts, longest, 997)):
            words = words_of(text)
            runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
            assert n_words == len(words) and sorted(found.tolist()) == sorted(zlib.crc32(r.encode()) % 997 for r in runs)


def test_the_draw_is_that_of_counted_words(spark, texts):
    rows, items = texts
    docs = spark.createDataFrame(rows, "doc_id long, text string, rank string, score int")
    target = spark.createDataFrame(items, "item_id int, text string")
    buckets = lambda text: [zlib.crc32(w.encode()) % 100 for w in words_of(text)]
    corpus, wanted = ([b for r in table for b in buckets(r[1])] for table in (rows, items))
    gain = [math.floor(1000 * math.log((wanted.count(b) + 1) * (len(corpus) + 100) / ((corpus.count(b) + 1) * (len(wanted) + 100)))) for b in range(100)]

    def noise(key):
        place = int(hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        return math.floor(-1000 * math.log(-math.log((place + 0.5) / 2**32)))

    scored = [(r[0], len(buckets(r[1])), sum(gain[b] for b in buckets(r[1])), sum(gain[b] for b in buckets(r[1])) + noise(r[0])) for r in rows]
    best = sorted((s for s in scored if s[1] >= 20), key=lambda s: (-s[3], s[0]))
    place = {s: i + 1 for i, s in enumerate(best[: len(best) * 30 // 100])}
    got = draw_like(docs, target, percent=30, seed=7, buckets=100).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str((*s, place.get(s))) for s in scored)
    assert draw_like(docs.limit(0), target, 30, 7).count() == 0 and draw_like(docs, target.limit(0), 30, 7).count() == len(rows)
