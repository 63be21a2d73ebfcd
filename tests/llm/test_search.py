"""Ranked search against scoring every document, on texts made up for the test."""

import math
import re
from collections import Counter

import numpy as np

from lendscope.llm import search
from tests.helpers import assert_same

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked_plainly(docs, queries, best=10):
    counts = [(i, Counter(plain_terms(t))) for i, t in docs]
    counts = [(i, c, c.total()) for i, c in counts if c]
    held, words = Counter(t for _, c, _ in counts for t in c), sum(n for _, _, n in counts)
    out = []
    for item, text in queries:
        scored = []
        for i, c, n in counts:
            length = 25 + 75 * n * len(counts) // words
            score = sum(
                math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length))
                for t in plain_terms(text)
            )
            if score > 0:
                scored.append((-score, i is None, i or 0, i))
        out += [(item, r, s[3], -s[0]) for r, s in enumerate(sorted(scored)[:best], 1)]
    return sorted(out, key=str)


def test_terms_are_those_of_the_pattern():
    rng = np.random.default_rng(3)
    letters = list("aZ09 .,-_@[`{~éßİ日 \n\t\x00")
    for _ in range(300):
        text = "".join(rng.choice(letters, 30))
        assert [t.decode() for t in search.terms_of(text.encode())] == plain_terms(text)


def test_ranking_equals_scoring_every_document(spark, monkeypatch):
    rng = np.random.default_rng(4)
    words = [f"w{i}" for i in range(300)]
    chance = 1 / np.arange(1, 301)
    texts = [" ".join(rng.choice(words, int(rng.integers(1, 400)), p=chance / chance.sum())) for _ in range(700)]
    texts += [None, "", "...", "W7 w7 É", texts[0], texts[0], "w9 " * 50_000]
    docs = [(i, t) for i, t in enumerate(texts)] + [(None, texts[0]), (5, texts[5])]
    queries = [(i, " ".join(rng.choice(words, 12))) for i in range(15)] + [(90, "w7 w7 É."), (91, "unseen"), (92, None), (93, ""), (90, "w7 w7 É.")]
    monkeypatch.setattr(search, "QUERY_TERMS", 60)  # several passes
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, score int, item string").repartition(3)
    got = search.search(df, spark.createDataFrame(queries, "item_id long, text string"))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == ranked_plainly(docs, list(dict.fromkeys(queries)))


def test_bounds_are_never_below_scores():
    rng = np.random.default_rng(5)
    words = [b"t%d" % i for i in range(80)]
    counts = [Counter(rng.choice(words, 90).tolist()) for _ in range(40)]
    queries = search.Queries([0, 1], np.array([0, 30, 50]), words[:50], rng.integers(1, 9000, 50), 40 * 90, 40)
    n = np.full(40, 90)
    bounds = search.upper_bounds(search.Signatures(counts), queries, search._hashed(queries.terms), queries.length_correction(n))
    scores = np.array([[queries.score(q, c, 90) for c in counts] for q in (0, 1)])
    assert (bounds >= scores).all() and (bounds < 2 * scores.mean()).mean() > 0.9


def test_empty_tables_find_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert search.search(docs, items).count() == 0
    assert search.search(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0


def test_benchmark_items_match_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_same(search.benchmark_searched(spark, folder), folder, search.BENCHMARK_SEARCHED_SQL)
