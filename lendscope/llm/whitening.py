"""Whitening of embeddings: uncorrelated leading components of equal variance.

Spark sums the covariance of all distinct vectors; its size depends on the
vectors' length only. The leading eigenvalues are found by slicing the spectrum:
the signs of the pivots of a shifted covariance, factored into L D L^T, tell how
many eigenvalues lie above the shift. Halving an interval by such counts isolates
an eigenvalue, Rayleigh quotient iteration then converges on it cubically, and
two more counts on either side certify its number.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.session import materialise

COMPONENTS = 16
STEPS_PER_UNIT = 64  # vectors are rounded down to steps of 1/64
OFFSET = 1_000_000
LARGEST = float(1 << 40)  # components in steps stay well within a long
NARROW = 1e-13  # of the matrix's norm: eigenvalues nearer than this are not told apart

Sums = tuple[int, list[int]]


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive pivots of L D L^T.

    Pivots are the largest entry left: one on the diagonal, or a two by two
    block around one off it, which has one eigenvalue of each sign.
    """
    a = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(a):
        size = np.abs(a)
        on = int(np.argmax(np.diagonal(size)))
        i, j = divmod(int(np.argmax(size)), len(a))
        if size[i, j] == 0:
            break
        if size[on, on] >= 0.64 * size[i, j]:  # the bound that keeps growth of the entries least
            pivot = [on]
            above += a[on, on] > 0
        else:
            pivot = [i, j]
            above += 1
        rest = np.delete(np.arange(len(a)), pivot)
        link = a[np.ix_(rest, pivot)]
        a = a[np.ix_(rest, rest)] - link @ np.linalg.solve(a[np.ix_(pivot, pivot)], link.T)
        a = (a + a.T) / 2
    return int(above)


def _vector_near(matrix: np.ndarray, value: float, found: np.ndarray, keep: Callable[[float], bool]) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``value``, at right angles to the vectors ``found``.

    Quotients that leave the isolated interval are not taken as shifts, so the
    iteration can't run off to another eigenvalue.
    """
    dims, norm = len(matrix), np.abs(matrix).sum(axis=1).max()
    x = np.random.default_rng(len(found)).normal(size=dims)
    shift = value
    for _ in range(50):
        x -= found.T @ (found @ x)
        x /= np.linalg.norm(x)
        try:
            y = np.linalg.solve(matrix - shift * np.eye(dims), x)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            y = np.linalg.solve(matrix - (shift + 1e-15 * norm) * np.eye(dims), x)
        y /= np.abs(y).max()
        for _ in range(2):
            y -= found.T @ (found @ y)
        x = y / np.linalg.norm(y)
        quotient = float(x @ matrix @ x)
        if np.linalg.norm(matrix @ x - quotient * x) <= 1e-14 * norm:
            break
        shift = quotient if keep(quotient) else value
    return quotient, x


def leading_components(matrix: np.ndarray, most: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as rows; those not above zero are left out."""
    dims = len(matrix)
    norm = float(np.abs(matrix).sum(axis=1).max()) if dims else 0.0
    values, vectors = [], np.zeros((0, dims))
    if not norm > 0:
        return np.zeros(0), vectors
    counts: dict[float, int] = {norm * (1 + 1e-12): 0, -norm * (1 + 1e-12): dims}

    def above(shift: float) -> int:
        if shift not in counts:
            counts[shift] = count_above(matrix, shift)
        return counts[shift]

    positive = above(dims * NARROW * norm)
    for k in range(1, min(most, positive) + 1):
        # eigenvalue k lies between the highest shift with k or more above it and the lowest with fewer
        low, high = max(s for s, c in counts.items() if c >= k), min(s for s, c in counts.items() if c < k)
        margin, halvings = 10 * dims * NARROW * norm, 0
        while True:
            while high - low > NARROW * norm and (halvings or above(low) - above(high) > 1):
                middle = (low + high) / 2
                low, high = (middle, high) if above(middle) >= k else (low, middle)
                halvings = max(0, halvings - 1)
            value, vector = _vector_near(matrix, (low + high) / 2, vectors, lambda q: low <= q <= high)
            if above(value - margin) >= k > above(value + margin):
                break
            if high - low <= NARROW * norm:
                raise ArithmeticError(f"eigenvalue {k} could not be certified")
            halvings = 8  # a neighbour outside the interval was nearer to its middle
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def _stacked(batch: pd.DataFrame, column: str = "x") -> np.ndarray:
    return np.stack(batch[column].to_numpy())


def _summed(vectors: DataFrame, dims: int, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> DataFrame:
    """``at, value``: ``measure`` of each batch is an array of fixed size; they are added up place by place."""

    def parts(batches):
        for batch in batches:
            if len(batch):
                cells = measure(_stacked(batch)).ravel()
                yield pd.DataFrame({"at": np.arange(len(cells)), "value": cells})

    exact = "decimal(38,0)" if kind == "long" else "double"
    return vectors.select("x").mapInPandas(parts, f"at int, value {kind}").groupBy("at").agg(F.sum(F.col("value").cast(exact)).alias("value"))


def _column_sums(vectors: DataFrame, dims: int) -> Sums:
    """The number of vectors and the exact sum of each dimension."""
    sums = {r["at"]: int(r["value"]) for r in _summed(vectors, dims, lambda x: np.append(x.sum(axis=0), len(x)), "long").collect()}
    return sums[dims], [sums[i] for i in range(dims)]


def _centred(x: np.ndarray, sums: Sums) -> np.ndarray:
    """``x`` minus the mean. Whole parts are taken off as integers first, so a large offset costs no digits."""
    n, totals = sums
    whole, rest = np.array([t // n for t in totals], dtype=np.int64), np.array([t % n / n for t in totals])
    return (x - whole) - rest


def _covariance(vectors: DataFrame, dims: int, values: Callable[[np.ndarray], np.ndarray], n: int) -> np.ndarray:
    """The covariance of centred ``values``: dims x dims numbers, whatever the number of vectors."""

    def products(x: np.ndarray) -> np.ndarray:
        v = values(x)
        return v.T @ v

    cells = {r["at"]: r["value"] for r in _summed(vectors, dims, products, "double").collect()}
    size = round(len(cells) ** 0.5)
    return np.array([cells[i] for i in range(size * size)]).reshape(size, size) / n


def _whitened(rows: DataFrame, dims: int, most: int) -> DataFrame:
    """Whiten vectors of one length."""
    distinct = materialise(rows.select("x").distinct(), purpose="distinct-vectors")
    n, totals = sums = _column_sums(distinct, dims)
    covariance = _covariance(distinct, dims, lambda x: _centred(x, sums), n)
    values, vectors = leading_components(covariance, most)
    turn = (vectors / np.sqrt(values)[:, None]).T
    error = float(np.abs(_covariance(distinct, dims, lambda x: _centred(x, sums) @ turn, n) - np.eye(len(values))).max()) if len(values) else None
    wanted = min(most, dims)
    shares = [float(v / np.trace(covariance)) for v in values] + [0.0 if len(values) else None] * (wanted - len(values))

    def project(batches):
        for batch in batches:
            if len(batch):
                y = _centred(_stacked(batch), sums) @ turn
                yield pd.DataFrame({"vec_id": batch["vec_id"], "deviation": batch["deviation"], "whitened": list(y)})

    off = F.zip_with("x", F.array(*[F.lit(t).cast("decimal(38,0)") for t in totals]), lambda v, t: (v.cast("decimal(38,0)") * n).cast("decimal(38,0)") - t)
    far = F.aggregate(off, F.lit(0).cast("long"), lambda s, v: F.try_add(s, F.try_multiply(v.try_cast("long"), v.try_cast("long"))))
    turned = rows.select("vec_id", "x", far.alias("deviation")).mapInPandas(project, "vec_id long, deviation long, whitened array<double>")
    each = F.explode(F.array(*[F.struct(F.lit(i + 1).alias("component"), F.lit(s).cast("double").alias("explained")) for i, s in enumerate(shares)]))
    return turned.select("*", each.alias("c")).select(
        "vec_id",
        "c.component",
        F.lit(n).cast("long").alias("n"),
        "deviation",
        F.get("whitened", F.col("c.component") - 1).alias("whitened"),
        "c.explained",
        F.lit(error).cast("double").alias("identity_error"),
    )


def whiten(df: DataFrame, most: int = COMPONENTS, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row for each vector and leading component, from vectors rounded down to steps.

    ``whitened`` is the vector's place on the component in standard deviations,
    ``explained`` the component's share of all variance, ``deviation`` the
    squared distance from the mean times the squared number ``n`` of distinct
    vectors (null where a long can't hold it), and ``identity_error`` how far
    the whitened covariance is from the identity.

    Vectors that are null or empty, or hold components that are null, not finite
    or beyond ``LARGEST`` steps, are left out. Repeated vectors count once in the fit and
    each get their rows. Components without variance have a null ``whitened``.
    Vectors of different lengths are whitened apart.
    """
    steps = F.transform(F.col(vector), lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT))
    finite = F.forall(F.col(vector), lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) * STEPS_PER_UNIT < LARGEST))
    usable = df.where(F.coalesce(finite, F.lit(False)) & (F.size(vector) > 0))
    rows = materialise(usable.select(F.col(vec_id).cast("long").alias("vec_id"), F.transform(steps, lambda s: s + OFFSET).alias("x")), purpose="stepped-vectors")
    lengths = sorted(r["d"] for r in rows.select(F.size("x").alias("d")).distinct().collect())
    parts = [_whitened(rows.where(F.size("x") == d), d, most) for d in lengths]
    if not parts:
        kinds = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return df.sparkSession.createDataFrame([], kinds)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def vectors_whitened(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading whitened components of every embedding."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
