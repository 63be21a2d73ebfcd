"""Document fingerprints by consistent weighted sampling.

A text is a set of terms weighted by how often they occur. For each place of
the fingerprint, gamma and uniform variates drawn from a term's hash turn its
weight into a rank value, and the term with the lowest one is the sample.
Two texts agree at a place with a probability equal to their generalised
Jaccard similarity: the sum of the smaller weights over that of the larger.

The variates are expressions on hashes, and samples are minima, so Spark
compiles all of it; no text is compared with another until fingerprints are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 64
SHARED = 8  # samples that use the same variates for the weight; each has its own for the term
TERM_BITS = 24
SCALE = float(1 << 33)


def _uniforms(*key) -> tuple[Column, Column]:
    """Two numbers between 0 and 1 from one hash."""
    h = F.xxhash64(*key)
    low, high = h.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(h, 32)
    return (low + 0.5) / float(1 << 32), (high + 0.5) / float(1 << 32)


def _gamma(*key) -> Column:
    """A Gamma(2, 1) variate."""
    a, b = _uniforms(*key)
    return -F.ln(a * b)


def sample_terms(terms: DataFrame, key: list[str]) -> DataFrame:
    """One row per ``key`` with ``samples``, an array of longs, from ``terms(*key, term, weight)``.

    ``term`` is a hash; weights are positive. If ``terms`` is already dealt out
    by ``key``, no row moves.
    """
    groups = range(SAMPLES // SHARED)
    steps = terms.select("*", *[_gamma(F.lit(-1 - g), "term").alias(f"r{g}") for g in groups], *[_uniforms(F.lit(-101 - g), "term")[0].alias(f"b{g}") for g in groups])
    steps = steps.select(*key, "term", *[F.col(f"r{g}") for g in groups], *[F.col(f"b{g}") for g in groups],
                         *[F.floor(F.ln("weight") / F.col(f"r{g}") + F.col(f"b{g}")).alias(f"t{g}") for g in groups])
    scaled = steps.select(
        *key, "term",
        *[F.exp(-F.col(f"r{g}") * (F.col(f"t{g}") - F.col(f"b{g}") + 1)).alias(f"s{g}") for g in groups],
        *[F.xxhash64("term", f"t{g}").bitwiseAND(F.lit((1 << TERM_BITS) - 1)).alias(f"n{g}") for g in groups],
    )
    # rank value in the upper bits, the sampled (term, step) in the lower: the minimum brings both
    ranked = [
        F.min(F.shiftleft((_gamma(F.lit(i), "term") * F.col(f"s{i // SHARED}") * SCALE).cast("long"), TERM_BITS).bitwiseOR(F.col(f"n{i // SHARED}"))).alias(f"m{i}")
        for i in range(SAMPLES)
    ]
    lowest = scaled.groupBy(*key).agg(*ranked)
    return lowest.select(*key, F.array(*[F.col(f"m{i}").bitwiseAND(F.lit((1 << TERM_BITS) - 1)) for i in range(SAMPLES)]).alias("samples"))


def word_terms(df: DataFrame, key: list[str], text: str = "text") -> DataFrame:
    """``(*key, term, weight)``: each word of ``text``, hashed, with its count; a text without words has one term."""
    words = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"\s+")
    return df.select(*key, F.explode(words).alias("word")).groupBy(*key, F.xxhash64("word").alias("term")).agg(F.count(F.lit(1)).cast("double").alias("weight"))


def fingerprints(df: DataFrame, key: list[str], text: str = "text") -> DataFrame:
    """``(*key, samples)`` for each distinct ``key`` of ``df``, which should name a text.

    Equal texts have equal fingerprints. Null counts as empty; all texts
    without words are alike. Rows with the same key are taken as one text.
    """
    return sample_terms(word_terms(df, key, text), key)


def likeness(a: Column, b: Column) -> Column:
    """The share of places at which two fingerprints agree, 0 to 1: an estimate of their similarity."""
    same = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    return same / float(SAMPLES)


def as_text(samples: Column) -> Column:
    """A fingerprint as hexadecimal digits, six a place."""
    return F.lower(F.array_join(F.transform(samples, lambda x: F.lpad(F.hex(x), TERM_BITS // 4, "0")), ""))
