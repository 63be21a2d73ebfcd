"""SimHash near-duplicates: fingerprints of word shingles, linked by a Gray-order index.

Two fingerprints link when at most two of their 64 bits differ. Cut into four
blocks, such a pair agrees in at least two of them, so every fingerprint is
filed under each of its six pairs of blocks. Each file is one index: sorted by
Gray rank, neighbours share most bits, and upper nodes hold the bits that all
below them share. A search adds up the differences on its way down and drops
a whole group as soon as they exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

from lendscope.llm.batches import small_batches
from lendscope.llm.components import connected_components
from lendscope.session import materialise

SHINGLE_WORDS = 3
MAX_BITS = 2  # the blocks below find every pair up to this distance
HASH_SEED = 42
HASHES_AT_ONCE = 200_000
FILE_ROWS = 30_000  # fingerprints aimed at for one index
HOT_ROWS = 60_000  # a block pair with more distinct fingerprints is cut again
FAN_OUT = 8
QUERIES_AT_ONCE = 1_024


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 for a text without words.

    Only A-Z are lower-cased and only ASCII white space parts words, which is
    what ``bytes.lower`` and ``bytes.split`` do.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, HASHES_AT_ONCE):
        part = words[at : at + HASHES_AT_ONCE + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


@arrow_udf(LongType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array(np.fromiter((fingerprint(t.as_py()) for t in texts), np.uint64, len(texts)).view(np.int64))


def _gray_rank(x: np.ndarray) -> np.ndarray:
    """The place of a bit pattern in Gray-code order."""
    x = x.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        x ^= x >> np.uint64(shift)
    return x


def _levels(sorted_bits: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(pattern, own mask) of each node, root level first; a node's mask leaves out the bits of its parent's.

    A node stands for ``FAN_OUT`` nodes of the level below it; the last level
    is the fingerprints themselves.
    """
    pattern, shared = sorted_bits, np.full(len(sorted_bits), ~np.uint64(0))
    levels = [(pattern, shared)]
    while len(pattern) > FAN_OUT:
        starts = np.arange(0, len(pattern), FAN_OUT)
        all_ones = np.bitwise_and.reduceat(pattern, starts)
        any_ones = np.bitwise_or.reduceat(pattern, starts)
        same = np.bitwise_and.reduceat(shared, starts) & ~(all_ones ^ any_ones)
        pattern, shared = all_ones & same, same
        levels.append((pattern, shared))
    levels.reverse()
    own = [levels[0]]
    for (_, above), (pattern, shared) in zip(levels, levels[1:]):
        own.append((pattern, shared & ~np.repeat(above, FAN_OUT)[: len(shared)]))
    return own


def near_pairs(bits: np.ndarray, max_bits: int = MAX_BITS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (i, j) in ``bits`` with i after j in Gray order and at most ``max_bits`` different bits."""
    order = np.argsort(_gray_rank(bits), kind="stable")
    ranked = bits[order]
    levels = _levels(ranked)
    for at in range(0, len(ranked), QUERIES_AT_ONCE):
        asked = np.arange(at, min(at + QUERIES_AT_ONCE, len(ranked)))
        roots = len(levels[0][0])
        query, node = np.repeat(asked, roots), np.tile(np.arange(roots), len(asked))
        apart = np.zeros(len(query), dtype=np.uint8)
        size = FAN_OUT ** (len(levels) - 1)
        for depth, (pattern, mask) in enumerate(levels):
            if depth:
                query, apart = np.repeat(query, FAN_OUT), np.repeat(apart, FAN_OUT)
                node = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                there = node < len(pattern)
                query, apart, node = query[there], apart[there], node[there]
                size //= FAN_OUT
            apart = apart + np.bitwise_count((ranked[query] ^ pattern[node]) & mask[node])
            near = (apart <= max_bits) & (node * size < query)  # each pair once, from its later member
            query, apart, node = query[near], apart[near], node[near]
        yield order[query], order[node]


def _hang_on_smallest(values: np.ndarray) -> pd.DataFrame:
    """Links that join what is near in one index: at most one per fingerprint, to the smallest it reaches here."""
    values = np.sort(values)
    root = np.arange(len(values))

    def top(x: np.ndarray) -> np.ndarray:
        while True:
            up = root[x]
            if (up == x).all():
                return x
            x = up

    for i, j in near_pairs(values.view(np.uint64)):
        while len(i):
            i, j = top(i), top(j)
            open_ = i != j
            i, j = i[open_], j[open_]
            np.minimum.at(root, np.maximum(i, j), np.minimum(i, j))
    root = top(root)
    hung = root != np.arange(len(values))
    return pd.DataFrame({"a": values[hung], "b": values[root[hung]]})


def _block_masks(free: int) -> list[int]:
    """The free bits cut into four blocks; a mask for each two of them."""
    places = [b for b in range(64) if free >> b & 1]
    blocks = [sum(1 << b for b in places[len(places) * k // 4 : len(places) * (k + 1) // 4]) for k in range(4)]
    return [a | b for a, b in combinations(blocks, 2)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _filed(df: DataFrame, masks: dict[int, list[int]]) -> DataFrame:
    """A row for each fingerprint and each mask that follows its present one, with the bits under it."""
    options = F.create_map(*[x for m, more in masks.items() for x in (F.lit(_signed(m)), F.array(*[F.lit(_signed(m | k)) for k in more]))])
    one_each = df.select("bits", F.explode(options[F.col("mask")]).alias("mask"))
    return one_each.withColumn("shared", F.col("bits").bitwiseAND(F.col("mask")))


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect distinct fingerprints (column ``bits``) at most two bits apart.

    Pairs are found exactly, but a dense group gives one link per member and
    index rather than all its pairs. Where very many distinct fingerprints
    share a block pair, their 32 other bits are cut into blocks again; 16 bits
    are then free, so no index can hold more than 65,536 of one group.
    """
    top = _block_masks((1 << 64) - 1)
    filed = materialise(_filed(fingerprints.withColumn("mask", F.lit(0).cast("long")), {0: top}), purpose="filed")
    sizes = filed.groupBy("mask", "shared").agg(F.count(F.lit(1)).alias("n"))
    files = max(1, -(-filed.count() // FILE_ROWS))
    # at most one hot group for each HOT_ROWS rows; usually there are none
    hot = sizes.where(F.col("n") > HOT_ROWS).select("mask", "shared")
    usual = filed.join(hot, ["mask", "shared"], "left_anti")
    again = _filed(filed.join(hot, ["mask", "shared"], "left_semi"), {m: _block_masks(~m & (1 << 64) - 1) for m in top})
    by_file = (
        usual.unionByName(again).withColumn("file", F.pmod(F.xxhash64("mask", "shared"), F.lit(files))).groupBy("file")
    )
    return by_file.applyInPandas(lambda rows: _hang_on_smallest(rows["bits"].unique()), "a long, b long")


def _grouped(df: DataFrame, doc_id: str, text: str) -> tuple[DataFrame, DataFrame]:
    """Rows ``(doc_id, bits)`` and classes ``(bits, component_id, kept_bits)`` of their fingerprints."""
    small_batches(df.sparkSession)
    rows = materialise(df.select(F.col(doc_id).alias("doc_id"), _fingerprints(F.col(text)).alias("bits")), purpose="simhash")
    distinct = materialise(rows.groupBy("bits").agg(F.min("doc_id").alias("first_id")), purpose="simhash-distinct")
    groups = connected_components(fingerprint_links(distinct.select("bits")))
    named = distinct.join(groups.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component")
    )
    # null ids come last, so that they name a group only if it has no other
    first = F.min(F.struct(F.col("first_id").isNull(), F.col("first_id"), F.col("bits"))).alias("first")
    smallest = named.groupBy("component").agg(first)
    classes = named.join(smallest, "component").select(
        "bits", F.col("first.first_id").alias("component_id"), F.col("first.bits").alias("kept_bits")
    )
    return rows, classes


def with_groups(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, bits, component_id)`` for every row of ``df``: near-duplicates share the smallest id they reach.

    Null texts count as empty; texts without words have fingerprint 0 and are
    linked like any other. Rows with a repeated id or text stay, each with its
    group; a group is named null only if all its ids are null.
    """
    rows, classes = _grouped(df, doc_id, text)
    return rows.join(classes, "bits").select("doc_id", "bits", "component_id")


def first_of_each_group(df: DataFrame) -> DataFrame:
    """``df`` (columns ``doc_id`` and ``text`` at least) with one row of each near-duplicate group.

    The row with the smallest id stays; if that row is repeated, one of its
    copies does. A group with only null ids keeps one row too.
    """
    rows, classes = _grouped(df, "doc_id", "text")
    kept = classes.where("bits = kept_bits").select(F.col("component_id").alias("__id"), F.col("bits").alias("__bits"))
    marked = df.withColumn("__own", _fingerprints(F.col("text")))
    left = marked.join(kept, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__own") == F.col("__bits")), "left_semi")
    repeated = rows.groupBy("doc_id", "bits").count().where("count > 1").limit(1).count()
    return (left.dropDuplicates(["doc_id", "__own"]) if repeated else left).drop("__own")


def documents_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among its near-duplicates."""
    groups = with_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
