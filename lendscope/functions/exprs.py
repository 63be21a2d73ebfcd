"""Null-aware column expressions used across the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def clip(c, lo=None, hi=None) -> Column:
    """Clip to [lo, hi], keeping nulls (``least``/``greatest`` would turn a null into a bound)."""
    out = col(c)
    if lo is not None:
        out = F.when(out < lit(lo), lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(out > lit(hi), lit(hi)).otherwise(out)
    return out


def finite_or(c, fallback) -> Column:
    """``c`` if it is a finite number, else ``fallback`` (nulls, NaN and infinities alike)."""
    c = col(c)
    bad = c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
    return F.when(bad, lit(fallback)).otherwise(c)


def safe_div(num, den) -> Column:
    """Division that is null, not an error, for a zero or null divisor."""
    return F.try_divide(col(num), col(den))


def round_half_up(c) -> Column:
    """Round halves up, as browser arithmetic does (``floor(x + 0.5)``)."""
    return F.floor(col(c) + F.lit(0.5))


# Abramowitz and Stegun 26.2.17 coefficients for the standard normal CDF (error below 7.5e-8).
_AS_P = 0.2316419
_AS_B = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def normal_cdf(x) -> Column:
    """Standard normal CDF as a column expression."""
    x = col(x)
    z = F.abs(x)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(_AS_P) * z)
    poly = F.lit(0.0)
    for b in reversed(_AS_B):
        poly = (poly + F.lit(b)) * t
    density = F.exp(-z * z / F.lit(2.0)) / F.lit(math.sqrt(2.0 * math.pi))
    upper = F.lit(1.0) - density * poly
    return F.when(x.isNull(), F.lit(None).cast("double")).when(x >= 0, upper).otherwise(F.lit(1.0) - upper)


def sigmoid(x) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col(x)))


_MASK53 = (1 << 53) - 1


def uniform(seed: int, purpose: str, *keys) -> Column:
    """A uniform draw in [0, 1) that depends only on (seed, purpose, key values).

    Unlike ``rand(seed)`` it does not change with partitioning or re-execution,
    so a lost task recomputes exactly the same draws.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *[col(k) for k in keys])
    return (h.bitwiseAND(F.lit(_MASK53))).cast("double") / F.lit(float(1 << 53))


def normal(seed: int, purpose: str, *keys) -> Column:
    """A standard normal draw by Box-Muller on two keyed uniforms."""
    u1 = uniform(seed, purpose + ":u1", *keys)
    u2 = uniform(seed, purpose + ":u2", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def rank_bin(rank, n, k) -> Column:
    """Bin of a 1-based rank among n rows into k bins: max(1, ceil(k (r - 1) / (n - 1))), 1 when n = 1.

    Integer arithmetic, so bin edges do not drift with floating point. Unlike
    ``ntile`` it spreads the remainder the way quantile cuts of ranks do.
    """
    r, n, k = col(rank).cast("long"), col(n).cast("long"), lit(k).cast("long")
    num = k * (r - 1)
    den = n - 1
    ceil_div = F.floor((num + den - 1) / den).cast("long")
    return F.when(n <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1).cast("long"), ceil_div)).cast("int")
