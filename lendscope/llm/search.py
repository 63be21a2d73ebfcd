"""Ranked lexical search over bit-sliced Bloom signatures.

A block of documents has one bitmap for each place of its Bloom signatures,
with a bit a document. And-ing the bitmaps of a term's places shows which
documents may hold it; errors only ever add documents. Places for "at least 2,
4, 8... occurrences" bound how often. Summing the terms' largest possible
contributions gives every document of the block an upper bound for every query
at once, and only documents whose bound reaches the query's tenth-best score so
far are scored from their text. The result is exact.

Texts are read twice, once for counts and once for the search, and never move:
a task hands on its best few documents for each query.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.llm.batches import small_batches
from lendscope.session import materialise

BEST = 10
LENGTH_SHARE = 75  # percent of the length correction that follows a document's length
QUERY_TERMS = 20_000  # terms of the queries answered in one pass over the documents
SLAB = 2_048  # of these, how many are looked up at a time
PLACES = 3  # places of a term in a signature
LEAST_ROOM = 8  # places of a signature for each of its document's entries
LEVELS = 6  # 1, 2, 4, 8, 16 and 32 occurrences
MOST_PLACES = 1 << 20  # beyond, a signature only excludes less
BLOCK_CELLS = 1 << 26  # places times documents of a block
DOCUMENTS, WORDS = b"", b" "  # neither is a term

# a-z, digits and all bytes of non-ASCII characters stay, A-Z become a-z, anything else parts terms
_KEPT = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b > 127 else b + 32 if 65 <= b < 91 else 32 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order."""
    return (text or b"").translate(_KEPT).split()


def gain(tf, length):
    """What ``tf`` occurrences in a document with this length correction are worth, before the term's weight."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * length)


@dataclass
class Queries:
    """Queries with their terms' weights: entries of ``term`` and ``weight`` from ``start[q]`` on belong to query q.

    A term that a query repeats has its weight as often; terms of weight 0 are left out.
    """

    items: list[int]
    start: np.ndarray
    terms: list[bytes]
    weight: np.ndarray
    total_terms: int
    documents: int

    def length_correction(self, n):
        return 100 - LENGTH_SHARE + (LENGTH_SHARE * n * self.documents) // self.total_terms

    def score(self, q: int, counts: Counter, n: int) -> int:
        length, total = int(self.length_correction(n)), 0
        for k in range(self.start[q], self.start[q + 1]):
            if tf := counts.get(self.terms[k]):
                total += int(self.weight[k]) * gain(tf, length)
        return total


def _places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    """The places of each hashed term, seen ``2 ** level`` times, in signatures of ``size`` places (a power of two)."""
    with np.errstate(over="ignore"):
        h = (hashes + np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(29)
    step = (h >> np.uint64(32)) | np.uint64(1)
    return ((h[:, None] + step[:, None] * np.arange(PLACES, dtype=np.uint64)) & np.uint64(size - 1)).astype(np.int64)


def _hashed(terms) -> np.ndarray:
    return np.fromiter(map(hash, terms), dtype=np.int64, count=len(terms)).astype(np.uint64)


class Signatures:
    """Bit-sliced signatures of documents of similar size: ``slices[place]`` is a bitmap over the documents."""

    def __init__(self, counts: list[Counter]):
        hashes = [_hashed(c) for c in counts]
        times = [np.fromiter(c.values(), dtype=np.int64, count=len(c)) for c in counts]
        self.peak, self.documents = np.array([tf.max() for tf in times]), len(counts)
        entries = max(sum(int((tf >= 1 << level).sum()) for level in range(LEVELS)) for tf in times)
        self.size = min(MOST_PLACES, 1 << (LEAST_ROOM * entries).bit_length())
        held = np.zeros((self.size, self.documents), dtype=bool)
        for d, (h, tf) in enumerate(zip(hashes, times)):
            for level in range(LEVELS):
                held[_places(h[tf >= 1 << level], level, self.size).ravel(), d] = True
        self.slices = np.packbits(held, axis=1)

    def _may_hold(self, hashes: np.ndarray, level: int) -> np.ndarray:
        at = _places(hashes, level, self.size)
        both = self.slices[at[:, 0]]
        for p in range(1, PLACES):
            both = both & self.slices[at[:, p]]
        return np.unpackbits(both, axis=1, count=self.documents).view(bool)

    def most_occurrences(self, hashes: np.ndarray) -> np.ndarray:
        """For each term and document, a number of occurrences that the document can't exceed."""
        held = self._may_hold(hashes, 0)
        most = held.astype(np.int64)
        for level in range(1, LEVELS):
            rows = np.flatnonzero(held.any(axis=1))
            held[rows] &= self._may_hold(hashes[rows], level)
            if not held.any():
                break
            most[held] = (2 << level) - 1
        if held.any():
            most = np.where(held, self.peak, most)
        return np.minimum(most, self.peak)


def upper_bounds(signatures: Signatures, queries: Queries, hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each query and document, a score that the document can't exceed."""
    bounds = np.zeros((len(queries.items), signatures.documents), dtype=np.int64)
    owner = np.repeat(np.arange(len(queries.items)), np.diff(queries.start))
    for s in range(0, len(hashes), SLAB):
        most = signatures.most_occurrences(hashes[s : s + SLAB])
        worth = queries.weight[s : s + SLAB, None] * gain(most, lengths)
        here = owner[s : s + SLAB]
        first = np.flatnonzero(np.r_[True, here[1:] != here[:-1]])
        bounds[here[first]] += np.add.reduceat(worth, first, axis=0)
    return bounds


def _alike(counts: list[Counter]) -> Iterator[np.ndarray]:
    """Positions of documents with terms, in groups whose numbers of distinct terms are within a factor of two."""
    size = np.array([len(c).bit_length() for c in counts])
    for s in np.unique(size[size > 0]):
        group = np.flatnonzero(size == s)
        most = max(1, BLOCK_CELLS // min(MOST_PLACES, LEAST_ROOM << (int(s) + 1)))
        for start in range(0, len(group), most):
            yield group[start : start + most]


def _order(entry: tuple) -> tuple:
    score, doc_id = entry
    return -score, doc_id is None, doc_id or 0


def search_texts(batches: Iterator[pd.DataFrame], queries: Queries, best: int) -> Iterator[pd.DataFrame]:
    """The ``best`` documents of all ``batches`` (``doc_id, text``) for each query: ``item_id, doc_id, score``."""
    top: list[list[tuple]] = [[] for _ in queries.items]
    hashes = _hashed(queries.terms)
    for batch in batches:
        ids = [None if pd.isna(i) else int(i) for i in batch["doc_id"]]
        counts = [Counter(terms_of(text)) for text in batch["text"]]
        for group in _alike(counts):
            held = [counts[d] for d in group]
            n = np.array([c.total() for c in held], dtype=np.int64)
            bounds = upper_bounds(Signatures(held), queries, hashes, queries.length_correction(n))
            for q in range(len(queries.items)):
                found, bound = top[q], bounds[q]
                floor = found[-1][0] if len(found) == best else 1
                open_ = np.flatnonzero(bound >= floor)
                for d in open_[np.argsort(-bound[open_], kind="stable")]:
                    if len(found) == best and bound[d] < found[-1][0]:
                        break  # so are all that follow
                    if score := queries.score(q, held[d], int(n[d])):
                        found.append((score, ids[group[d]]))
                        found.sort(key=_order)
                        del found[best:]
    rows = [(item, doc_id, score) for item, found in zip(queries.items, top) for score, doc_id in found]
    yield pd.DataFrame(
        {"item": [r[0] for r in rows], "doc_id": pd.array([r[1] for r in rows], dtype="Int64"), "score": np.array([r[2] for r in rows], dtype=np.int64)}
    )


def _counted(texts: DataFrame, terms: set[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """Documents with terms, all their terms, and how many documents hold each of ``terms``."""

    def count(batches):
        documents, total, held = 0, 0, Counter()
        for batch in batches:
            for text in batch["text"]:
                if found := terms_of(text):
                    documents, total = documents + 1, total + len(found)
                    held.update(terms.intersection(found))
        yield pd.DataFrame({"term": [DOCUMENTS, WORDS, *held], "n": np.array([documents, total, *held.values()], dtype=np.int64)})

    # at most one row for each term of the queries, besides the two totals
    sums = texts.select("text").mapInPandas(count, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    held = {bytes(r["term"]): r["n"] for r in sums}
    return held.pop(DOCUMENTS, 0), held.pop(WORDS, 0), held


def _weighed(items: list[tuple[int, list[bytes]]], documents: int, total: int, held: dict[bytes, int]) -> Queries:
    start, terms, weight = [0], [], []
    for _, own in items:
        for term, times in Counter(own).items():
            w = math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(term, 0) + 1))) * times
            if w and term in held:
                terms.append(term)
                weight.append(w)
        start.append(len(terms))
    return Queries([i for i, _ in items], np.array(start), terms, np.array(weight, dtype=np.int64), total, documents)


def _passes(queries: DataFrame) -> Iterator[list[tuple[int, list[bytes]]]]:
    """Queries with terms, ``QUERY_TERMS`` terms at a time; a longer one comes alone."""
    taken, size = [], 0
    for row in queries.toLocalIterator():
        own = terms_of(row["text"])
        if taken and size + len(own) > QUERY_TERMS:
            yield taken
            taken, size = [], 0
        if own:
            taken.append((row["item"], own))
            size += len(own)
    if taken:
        yield taken


def search(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``best`` documents above score 0 for each row of ``queries``.

    ``docs`` has ``doc_id, text``; ``queries`` has ``item_id, text``. Null and empty texts,
    and those without a letter or digit, are never found and find nothing. Equal scores rank by
    ascending id, null last. Rows that repeat a document are ranked each; rows that
    repeat a query are one query, and a repeated ``item_id`` with another text is ranked apart.
    Queries are answered a bounded number of terms at a time, each time against all documents.
    """
    spark = docs.sparkSession
    small_batches(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    items = queries.select("item_id", F.col("text").cast("binary").alias("text")).distinct()
    items = materialise(items.withColumn("item", F.monotonically_increasing_id()), purpose="search-items")
    found = None
    for group in _passes(items.select("item", "text")):
        weighed = _weighed(group, *_counted(texts, {t for _, own in group for t in own}))
        if not weighed.terms:
            continue
        shared = spark.sparkContext.broadcast(weighed)  # QUERY_TERMS terms or one query

        def run(batches, shared=shared):
            return search_texts(batches, shared.value, best)

        part = texts.mapInPandas(run, "item long, doc_id long, score long")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(items.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")


def benchmark_searched(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each benchmark item, the documents that match its words best."""
    return search(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


BENCHMARK_SEARCHED_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), asked AS (
    SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), lengths AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
totals AS (SELECT count(*) AS documents, sum(n)::BIGINT AS words FROM lengths),
counts AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY doc_id, term),
weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(documents) + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts, totals GROUP BY term
), scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * documents) // totals.words))))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN counts USING (term) JOIN lengths USING (doc_id), totals
    GROUP BY item_id, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
