"""Near-duplicate embeddings by cosine similarity, compared in tiles of principal components.

Vectors are turned so that the leading dimensions carry most of the variance,
put in order of those dimensions and cut into blocks. Two blocks are compared
only if the ranges of their leading dimensions allow a near pair. Within
them, tiles add up the leading products first; what the remaining dimensions
can still add is at most the product of the two remaining norms, and a pair
is dropped as soon as that can't reach the threshold.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.ranking import asc, rank_within
from lendscope.llm.components import connected_components
from lendscope.session import materialise

LEAST_COSINE = 0.9
BLOCK_ROWS = 8_192
TILE_ROWS = 1_024
STEPS = (8, 24)  # leading dimensions after which pairs are dropped
SLACK = 1e-9  # rounding of the turned vectors; exact products of the given ones decide


def principal_axes(vectors: DataFrame, dims: int) -> np.ndarray:
    """Orthonormal axes by falling variance, from one sum of outer products over all vectors."""

    def outer(batches):
        total = np.zeros((dims, dims))
        for batch in batches:
            if len(batch):
                x = np.stack(batch["unit"].to_numpy())
                total += x.T @ x
        yield pd.DataFrame({"at": np.arange(dims), "row": list(total)})

    rows = vectors.select("unit").mapInPandas(outer, "at int, row array<double>").select("at", F.posexplode("row").alias("j", "v"))
    cells = rows.groupBy("at", "j").agg(F.sum("v").alias("v")).collect()  # dims x dims numbers
    moments = np.zeros((dims, dims))
    for r in cells:
        moments[r["at"], r["j"]] = r["v"]
    return np.linalg.eigh(moments)[1][:, ::-1].copy()


def _near(a: np.ndarray, b: np.ndarray, turned_a: np.ndarray, turned_b: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) of two tiles whose unit vectors have at least this cosine."""
    rest = [(np.linalg.norm(turned_a[:, k:], axis=1), np.linalg.norm(turned_b[:, k:], axis=1)) for k in STEPS]
    k = STEPS[0]
    so_far = turned_a[:, :k] @ turned_b[:, :k].T
    i, j = np.nonzero(so_far + np.outer(*rest[0]) >= least - SLACK)
    if len(i) > a.shape[0] * b.shape[0] // 16:  # most pairs go on: whole products are cheaper than picking
        return np.nonzero(a @ b.T >= least)
    partial = so_far[i, j]
    for at, until, (rest_a, rest_b) in zip(STEPS, STEPS[1:], rest[1:]):
        partial = partial + np.einsum("ij,ij->i", turned_a[i, at:until], turned_b[j, at:until])
        open_ = partial + rest_a[i] * rest_b[j] >= least - SLACK
        i, j, partial = i[open_], j[open_], partial[open_]
    exact = np.einsum("ij,ij->i", a[i], b[j]) >= least
    return i[exact], j[exact]


def compare_blocks(a: pd.DataFrame, b: pd.DataFrame, same: bool, axes: np.ndarray, least: float) -> pd.DataFrame:
    """For each row of two blocks: ``node, linked`` (weight of its near partners here) and ``root``.

    ``root`` is the smallest node it is joined to within the two blocks, so a
    dense block gives a row a vector and not its pairs. With ``same`` the
    blocks are one, and a row is no partner of its own.
    """
    nodes = a["node"].to_numpy() if same else np.concatenate([a["node"], b["node"]])
    weights = a["copies"].to_numpy() if same else np.concatenate([a["copies"], b["copies"]])
    unit = np.stack(a["unit"].to_numpy() if same else [*a["unit"], *b["unit"]])
    turned = unit @ axes
    shift = 0 if same else len(a)
    linked, root = np.zeros(len(nodes), dtype=np.int64), np.argsort(np.argsort(nodes))
    by_rank = np.sort(nodes)
    parent = np.arange(len(nodes))

    def top(x):
        while (parent[x] != x).any():
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s in range(0, len(a), TILE_ROWS):
        for t in range(s if same else shift, len(nodes), TILE_ROWS):
            left, right = slice(s, min(s + TILE_ROWS, len(a))), slice(t, t + TILE_ROWS)
            i, j = _near(unit[left], unit[right], turned[left], turned[right], least)
            i, j = i + s, j + t
            if same:
                i, j = i[i < j], j[i < j]
            linked += np.bincount(i, weights[j], len(nodes)).astype(np.int64) + np.bincount(j, weights[i], len(nodes)).astype(np.int64)
            p, q = root[i], root[j]
            while len(p):
                p, q = top(p), top(q)
                apart = p != q
                p, q = p[apart], q[apart]
                np.minimum.at(parent, np.maximum(p, q), np.minimum(p, q))
    found = linked > 0
    return pd.DataFrame({"node": nodes[found], "linked": linked[found], "root": by_rank[top(root[found])]})


def _block_pairs(placed: DataFrame, least: float, leading: int = 4) -> DataFrame:
    """Pairs of blocks ``(a, b)``, a <= b, whose leading dimensions can hold a near pair.

    Unit vectors with this cosine are at most ``reach`` apart, so also in each
    dimension. Blocks meet by the cells of the first one that they touch.
    """
    reach = (2 - 2 * least) ** 0.5 + SLACK
    ends = [f(F.col("lead")[k]).alias(f"{n}{k}") for k in range(leading) for f, n in ((F.min, "low"), (F.max, "high"))]
    blocks = materialise(placed.groupBy("block").agg(*ends), purpose="blocks")

    def cell(c):
        return F.floor(c / reach)

    here = blocks.select("*", F.explode(F.sequence(cell(F.col("low0")), cell(F.col("high0")))).alias("cell"))
    there = blocks.select(
        *[F.col(c).alias(f"b_{c}") for c in blocks.columns], F.explode(F.sequence(cell(F.col("low0")) - 1, cell(F.col("high0")) + 1)).alias("cell")
    )
    close = F.col("block") <= F.col("b_block")
    for k in range(leading):
        close &= (F.col(f"low{k}") - F.col(f"b_high{k}") <= reach) & (F.col(f"b_low{k}") - F.col(f"high{k}") <= reach)
    return here.join(there, "cell").where(close).select(F.col("block").alias("a"), F.col("b_block").alias("b")).distinct()


def _near_of_length(rows: DataFrame, dims: int, least: float) -> DataFrame:
    """``vec_id, n_links, component_id`` for usable vectors of one length."""
    norm = F.sqrt(F.aggregate("x", F.lit(0.0), lambda s, v: s + v * v))
    distinct = rows.groupBy("k1", "k2").agg(
        F.any_value("x").alias("x"), F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies")
    )
    distinct = distinct.withColumn("norm", norm)
    units = materialise(distinct.select("k1", "k2", "first_id", "copies", F.transform("x", lambda v: v / F.col("norm")).alias("unit")), purpose="units")
    axes = principal_axes(units, dims)

    def lead(c: int):
        return F.aggregate(F.zip_with("unit", F.array(*map(F.lit, axes[:, c].tolist())), lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)

    leading = min(4, dims)
    placed = units.withColumn("lead", F.array(*[lead(c) for c in range(leading)]))
    order = [asc(F.floor(F.col("lead")[c] * 4)) for c in range(leading - 1)] + [asc(F.col("lead")[leading - 1]), asc("k1"), asc("k2")]
    placed = materialise(rank_within(placed, [], order, "node").withColumn("block", F.floor((F.col("node") - 1) / BLOCK_ROWS)), purpose="placed")

    pairs = _block_pairs(placed, least, leading)
    first = placed.join(pairs, F.col("block") == F.col("a")).withColumn("second", F.lit(False))
    other = placed.join(pairs.where("a < b"), F.col("block") == F.col("b")).withColumn("second", F.lit(True))
    both = first.unionByName(other).select("a", "b", "second", "node", "copies", "unit")

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return compare_blocks(rows[~rows["second"]], rows[rows["second"]], key[0] == key[1], axes, least)

    # a group is two blocks, so its size is fixed
    near = both.groupBy("a", "b").applyInPandas(compare, "node long, linked long, root long")
    found = materialise(near, purpose="near-vectors")
    linked = found.groupBy("node").agg(F.sum("linked").alias("linked"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = placed.select("k1", "k2", "node", "first_id", "copies").join(linked, "node", "left").join(groups, "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    own = named.join(smallest, "component").select("k1", "k2", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return rows.select("vec_id", "k1", "k2").join(own, ["k1", "k2"]).select("vec_id", "n_links", "component_id")


def near_vectors(df: DataFrame, least: float = LEAST_COSINE, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``df``.

    Exact copies are compared once and counted as links of each other. Null,
    empty and zero vectors and those with null or non-finite components have no
    links. Vectors of different lengths, as of two models, are compared apart. A group is named by its
    smallest id; rows with the same id are rows of their own.
    """
    x = F.col("x")
    rows = df.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("x"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    largest = F.array_max(F.transform(x, lambda v: F.abs(v)))
    usable = F.coalesce(finite & (largest > 0), F.lit(False))
    # dividing by the largest component first keeps very large and very small vectors within range
    rows = rows.withColumn("x", F.when(usable, F.transform(x, lambda v: v / largest)))
    key = [F.xxhash64("x").alias("k1"), F.xxhash64(F.lit(1), "x").alias("k2")]
    rows = materialise(rows.select("vec_id", "x", *key), purpose="vectors")
    lengths = sorted(r["d"] for r in rows.where("x is not null").select(F.size("x").alias("d")).distinct().collect())
    found = rows.where("x is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    for dims in lengths:
        found = found.unionByName(_near_of_length(rows.where(F.size("x") == dims), dims, least))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def vectors_linked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's number of near-duplicates and the group it belongs to."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
