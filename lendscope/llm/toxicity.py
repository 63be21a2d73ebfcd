"""Toxicity scores from a factorization machine over hashed terms.

A text is the set of its words and of their beginnings, hashed. Each term has
a weight and a short vector; a pair of terms adds the product of their
vectors, so an insult next to the mention of a group can count for more than
either does alone. Every term of a few texts takes part; a penalty on the
weights keeps those that tell nothing at zero. The machine is fitted on a bounded sample of the labelled
documents and scores every text as a whole.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType

from lendscope.llm.batches import small_batches

MAX_TRAINING_ROWS = 12_000  # labelled documents to fit on, whatever the input's size
FACTORS = 4
EPOCHS = 8
LEAST_TEXTS = 4  # a term found in fewer training texts is not learned
LEAST_PULL = 20.0  # summed gradient below which a term's own weight stays zero
BEGINNINGS = (3, 4, 5, 6)
REMEMBERED_WORDS = 100_000  # per Python worker; forgetting costs time, never results
_WORD = re.compile(r"[^\W\d_]+")


def _terms(word: str) -> list[int]:
    return [xxhash.xxh32_intdigest(word), *(xxhash.xxh32_intdigest(f"{word[:n]}*") for n in BEGINNINGS if len(word) >= n)]


def text_terms(text: str | None) -> np.ndarray:
    """The hashed terms of a text, each once."""
    words = set(_WORD.findall((text or "").lower()))
    return np.unique(np.fromiter((t for w in words for t in _terms(w)), np.uint32))


class FactorizationMachine:
    """``bias + sum(weights) + sum over pairs of factor products``, through a logistic function."""

    def __init__(self, terms: np.ndarray, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.terms = terms  # sorted
        self.bias = 0.0
        self.weights = np.zeros(len(terms), dtype=np.float32)
        self.factors = rng.normal(0, 0.01, (len(terms), FACTORS)).astype(np.float32)
        self.known: dict[str, tuple[int, ...]] = {}

    @classmethod
    def fit(cls, terms: np.ndarray, places: np.ndarray, ends: np.ndarray, labels: np.ndarray, seed: int = 3) -> FactorizationMachine:
        """Fit on the logistic loss, weights by FTRL-proximal and factors by AdaGrad.

        ``terms`` are sorted; text i, labelled 0 or 1, has those at ``places[ends[i - 1]:ends[i]]``.
        """
        model = cls(terms, seed)
        rows = np.split(places, ends[:-1]) if len(ends) else []
        share = labels.mean() if len(labels) else 0.0
        model.bias = float(np.log((share + 0.01) / (1.01 - share)))
        if not len(model.terms) or share in (0.0, 1.0):
            return model
        rng = np.random.default_rng(seed)
        past_w, pull = np.zeros(len(model.terms)), np.zeros(len(model.terms))
        # factors start slowly: a text has hundreds of terms, and small steps of all add up in its pairs
        past_f, past_b = np.full(model.factors.shape, 1e4), 1e-2
        number = np.zeros(len(model.terms), dtype=np.int64)
        for epoch in range(EPOCHS):
            for batch in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // 64)):
                own = [rows[i] for i in batch]
                at, text = np.concatenate(own), np.repeat(np.arange(len(own)), [len(x) for x in own])
                v = model.factors[at]
                total = np.stack([np.bincount(text, v[:, k], len(own)) for k in range(FACTORS)], 1)
                pairs = (total**2).sum(1) - np.bincount(text, (v**2).sum(1), len(own))
                z = model.bias + np.bincount(text, model.weights[at], len(own)) + pairs / 2
                error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[batch]
                used = np.flatnonzero(np.bincount(at, minlength=len(model.terms)))
                number[used] = np.arange(len(used))
                place = number[at]
                grad_w = np.bincount(place, error[text])
                before = np.sqrt(past_w[used])
                past_w[used] += grad_w**2
                after = np.sqrt(past_w[used])
                pull[used] += grad_w - (after - before) / 0.3 * model.weights[used]
                over = np.maximum(np.abs(pull[used]) - LEAST_PULL, 0)
                model.weights[used] = -np.sign(pull[used]) * over * 0.3 / (1 + after)
                past_b += error.sum() ** 2
                model.bias -= 0.1 * error.sum() / past_b**0.5
                if not epoch:  # pairs explain what single terms leave open
                    continue
                grad_f = np.stack([np.bincount(place, error[text] * (total[text, k] - v[:, k])) for k in range(FACTORS)], 1)
                grad_f += 1e-2 * model.factors[used]
                past_f[used] += grad_f**2
                model.factors[used] -= (0.1 * grad_f / np.sqrt(past_f[used])).astype(np.float32)
        return model

    def _learn_places(self, words: list[str]) -> None:
        """Look up the terms of new words, all at once."""
        hashed = [_terms(w) for w in words]
        terms = np.fromiter((t for own in hashed for t in own), np.uint32)
        at = np.searchsorted(self.terms, terms)
        at[at == len(self.terms)] = 0
        at = np.where(self.terms[at] == terms, at, -1).tolist() if len(self.terms) else [-1] * len(terms)
        start = 0
        for word, own in zip(words, hashed):
            stop = start + len(own)
            self.known[word] = tuple(i for i in at[start:stop] if i >= 0)
            start = stop

    def score(self, text: str | None) -> float:
        """How likely the text has label 1."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        known = self.known
        words = set(_WORD.findall((text or "").lower()))
        if new := [w for w in words if w not in known]:
            self._learn_places(new)
        found = set().union(*map(known.__getitem__, words))
        at = np.fromiter(found, np.int64, len(found))
        at.sort()
        v = self.factors[at].astype(np.float64)
        z = self.bias + self.weights[at].sum(dtype=np.float64) + ((v.sum(0) ** 2).sum() - (v**2).sum()) / 2
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def held_out() -> Column:
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def _learnable(hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted terms of several texts, their places in each text, and where texts end among these.

    ``hashes`` holds the terms of all texts, one text after the other, and is overwritten.
    """
    ordered = np.sort(hashes)
    first = np.flatnonzero(np.concatenate([ordered[:1] == ordered[:1], ordered[1:] != ordered[:-1]]))
    terms = ordered[first[np.diff(first, append=len(ordered)) >= LEAST_TEXTS]]
    del ordered, first
    ends, kept = np.zeros(len(sizes), dtype=np.int64), 0
    places = hashes.view(np.int32)
    for i, stop in enumerate(np.cumsum(sizes)):
        own = hashes[stop - sizes[i] : stop]
        at = np.searchsorted(terms, own)
        known = at < len(terms)
        known[known] = terms[at[known]] == own[known]
        at = at[known]
        places[kept : kept + len(at)] = at  # never beyond what has been read
        kept += len(at)
        ends[i] = kept
    return terms, places[:kept], ends


def fit_on_labels(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> FactorizationMachine:
    """Fit on at most ``max_rows`` labelled documents that aren't held out, drawn by a hash of their id.

    A document with several labels counts once, as toxic if any says so;
    labels without a value or a document are left out.
    """
    small_batches(docs.sparkSession)
    one_each = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    drawn = one_each.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)

    @arrow_udf("array<int>")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([text_terms(t.as_py()).view(np.int32) for t in texts], pa.list_(pa.int32()))

    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", "toxic", hashed("text").alias("terms"))
    one_each = texts.groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic"), F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))
    rows = one_each.orderBy("doc_id").toArrow()  # at most max_rows texts
    labelled = rows["toxic"].to_numpy()
    sizes = np.concatenate([np.zeros(0, np.int64), *[c.value_lengths().to_numpy() for c in rows["terms"].chunks]]).astype(np.int64)
    hashes = np.concatenate([np.zeros(0, np.uint32), *[c.flatten().to_numpy().view(np.uint32) for c in rows["terms"].chunks]])
    del rows
    pa.default_memory_pool().release_unused()
    return FactorizationMachine.fit(*_learnable(hashes, sizes), labelled)


def scorer(spark: SparkSession, model: FactorizationMachine):
    """A column function with the model's score of a text; its size is bounded by the training sample."""
    sent = spark.sparkContext.broadcast(model)

    @arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([sent.value.score(t.as_py()) for t in texts], pa.float64())

    return score


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` whose text scores below ``threshold``; null and empty texts are scored like any other."""
    score = scorer(docs.sparkSession, fit_on_labels(docs, labels))
    return docs.where(score(F.col("text")) < threshold)


def documents_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, and whether it was kept from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    score = scorer(spark, fit_on_labels(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    scored = docs.select("doc_id", held_out().alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
