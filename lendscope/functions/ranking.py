"""Exact ranks, running sums and quantiles within groups of any size.

A window partitioned only by scenario would put every loan of a scenario into
one task. Instead the rows are written once, then dealt into ranges of
(group, sort key) and written in that order, each with its place in its range.
A range's size and sums are a small table; their running totals turn places
into ranks. No step needs a whole group in one task: rows that tie are told
apart by a hash of the whole row, and quantiles rank only the values near them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.session import materialise

# A range holds between these two numbers of rows: small inputs still use the
# configured parallelism, large ones get as many ranges as their row count asks for.
MIN_ROWS_PER_RANGE = 10_000
MAX_ROWS_PER_RANGE = 10_000_000

# Quantiles from a sketch of this size are off by about 0.06% of the ranks; more than three times that is allowed for.
SKETCH_SIZE = 10_000
RANK_MARGIN = 0.002


@dataclass(frozen=True)
class OrderKey:
    expr: Column
    ascending: bool = True
    nulls_last: bool = False

    def sort_column(self) -> Column:
        if self.ascending:
            return self.expr.asc_nulls_last() if self.nulls_last else self.expr.asc_nulls_first()
        return self.expr.desc_nulls_last() if self.nulls_last else self.expr.desc_nulls_first()


def asc(c, nulls_last: bool = False) -> OrderKey:
    return OrderKey(F.col(c) if isinstance(c, str) else c, True, nulls_last)


def desc(c, nulls_last: bool = True) -> OrderKey:
    return OrderKey(F.col(c) if isinstance(c, str) else c, False, nulls_last)


def range_count(rows: int, parallelism: int) -> int:
    """How many ranges to deal ``rows`` into; it grows with the rows and has no upper limit."""
    fewest = -(-rows // MAX_ROWS_PER_RANGE)
    return max(1, fewest, min(parallelism, -(-rows // MIN_ROWS_PER_RANGE)))


def _stored_in_order(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` written in ``order``, with ``__range`` (ascending ranges) and ``__place`` (from 0 in each)."""
    stored = materialise(df, purpose="unranked")
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = range_count(stored.count(), partitions)
    at = F.monotonically_increasing_id()  # partition number in the upper 31 bits, place in the lower 33
    ordered = stored.repartitionByRange(n, *order).sortWithinPartitions(*order)
    placed = materialise(ordered.withColumn("__at", at), purpose="ranges")
    return placed.select(
        *df.columns,
        F.shiftright("__at", 33).alias("__range"),
        F.col("__at").bitwiseAND(F.lit((1 << 33) - 1)).alias("__place"),
    )


def _same(left: DataFrame, right: DataFrame, names: Sequence[str]) -> Column:
    """Equality on ``names`` in which null equals null."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[f"__g_{c}"]) for c in names])


def rank_within(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[OrderKey],
    rank_col: str = "rank",
    sums: dict[str, Column] | None = None,
    size_col: str | None = None,
) -> DataFrame:
    """Add ``rank_col`` = row_number over ``order`` within ``by``, and inclusive running sums.

    ``order`` should be a total order within a group (end it with a key
    column); rows that tie are ordered by a hash of the row, so only identical
    rows are interchangeable. A null in ``by`` is a group like any other.
    ``sums`` maps output names to value columns summed in that order.
    ``size_col``, if given, receives the group's row count.

    Writes the rows to the shared work folder at call time.
    """
    by, sums = list(by), dict(sums or {})
    valued = df.withColumns({f"__v_{name}": value for name, value in sums.items()}) if sums else df
    simple = [c for c, kind in df.dtypes if not kind.startswith(("map", "variant"))]
    keys = [*[F.col(c).asc_nulls_first() for c in by], *[k.sort_column() for k in order], F.xxhash64(*simple)]
    placed = _stored_in_order(valued, keys)

    per_range = placed.groupBy(*by, "__range").agg(
        F.count(F.lit(1)).alias("__n"),
        F.min("__place").alias("__first"),
        *[F.sum(f"__v_{k}").alias(f"__s_{k}") for k in sums],
    )
    whole = Window.partitionBy(*by)
    before = whole.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        *[F.col(c).alias(f"__g_{c}") for c in [*by, "__range"]],
        (F.coalesce(F.sum("__n").over(before), F.lit(0)) - F.col("__first") + 1).alias("__off"),
        F.sum("__n").over(whole).alias("__size"),
        *[F.coalesce(F.sum(f"__s_{k}").over(before), F.lit(0)).alias(f"__o_{k}") for k in sums],
    )
    joined = placed.join(offsets, _same(placed, offsets, [*by, "__range"]))
    running = Window.partitionBy("__range", *by).orderBy("__place").rowsBetween(Window.unboundedPreceding, 0)
    added = {rank_col: (F.col("__place") + F.col("__off")).cast("long")}
    added |= {k: F.coalesce(F.sum(f"__v_{k}").over(running), F.lit(0)) + F.col(f"__o_{k}") for k in sums}
    if size_col:
        added[size_col] = F.col("__size").cast("long")
    return joined.select(*[F.col(c) for c in df.columns if c not in added], *[v.alias(k) for k, v in added.items()])


def _holds(position: Column) -> Column:
    """Whether a run of equal values covers this position (from 0) of its group."""
    return (F.col("__upto") - F.col("__c") <= position) & (position < F.col("__upto"))


def _accumulated(values: DataFrame, by: list[str]) -> DataFrame:
    """Each distinct value with its count, the count up to it and the size of its group."""
    counts = values.groupBy(*by, "__x", "__skipped").agg(F.count(F.lit(1)).alias("__c"))
    upto = rank_within(counts, by, [asc("__x"), asc("__skipped")], rank_col="__r", sums={"__upto": F.col("__c")})
    totals = upto.groupBy(*[F.col(c).alias(f"__g_{c}") for c in by]).agg(F.max("__upto").alias("__n"))
    return upto.join(totals, _same(upto, totals, by)) if by else upto.crossJoin(totals)  # one row of totals


def _near_quantiles(values: DataFrame, by: list[str], probs: Sequence[float]) -> DataFrame:
    """``values`` with ``__skipped`` where ``__x`` is far from all quantiles; ``__x`` is then the last value near one below it.

    A sketch's quantiles a little below and above each of ``probs`` bound the values near it.
    """
    around = [min(max(p + d, 0.0), 1.0) for p in probs for d in (-RANK_MARGIN, RANK_MARGIN)]
    bounds = values.groupBy(*[F.col(c).alias(f"__g_{c}") for c in by]).agg(F.kll_sketch_agg_double("__x", F.lit(SKETCH_SIZE)).alias("__s"))
    at = F.array(*[F.lit(float(p)) for p in around])
    bounds = bounds.withColumn("__b", F.kll_sketch_get_quantile_double("__s", at)).drop("__s")
    joined = values.join(F.broadcast(bounds), _same(values, bounds, by) if by else F.lit(True))  # one row per group
    x, ends = F.col("__x"), [(F.col("__b")[2 * i], F.col("__b")[2 * i + 1]) for i in range(len(probs))]
    near = reduce(lambda a, b: a | b, [(x >= lo) & (x <= hi) for lo, hi in ends])
    below = F.greatest(*[F.when(hi < x, hi) for _, hi in ends], F.lit(None).cast("double"))
    return joined.select(*by, F.when(near, x).otherwise(below).alias("__x"), (~near).alias("__skipped"))


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
) -> DataFrame:
    """Quantiles interpolated linearly between order statistics, per group, exactly.

    Only values near a quantile are told apart; of all others it is enough to know
    how many lie between. Equal values are counted first, so few rows are left, whose
    counts are accumulated in value order and the two order statistics around each
    position ``p * (n - 1)`` picked. Null values are left out. Returns one row per
    group (null included) with one column per name.

    Reads ``df`` twice at call time, and once more in the case that an order statistic
    lies outside the bounds expected for it: then all values are told apart.
    """
    by = list(by)
    values = df.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("__x"))
    sized = _accumulated(_near_quantiles(values, by, probs), by)
    wanted = [F.floor(F.lit(float(p)) * (F.col("__n") - 1)).cast("long") for p in probs]
    missed = reduce(lambda a, b: a | b, [_holds(at) | _holds(at + 1) for at in wanted])
    if not sized.where(F.col("__skipped") & missed).isEmpty():
        sized = _accumulated(values.withColumn("__skipped", F.lit(False)), by)
    aggs = []
    for p, lo, name in zip(probs, wanted, names):
        aggs += [
            F.max(F.when(_holds(lo), F.col("__x"))).alias(f"__lo_{name}"),
            F.max(F.when(_holds(lo + 1), F.col("__x"))).alias(f"__hi_{name}"),
            F.max(F.lit(float(p)) * (F.col("__n") - 1) - lo).alias(f"__f_{name}"),
        ]
    return (
        sized.groupBy(*by)
        .agg(*aggs)
        .select(
            *by,
            *[
                F.when(F.col(f"__hi_{n}").isNull(), F.col(f"__lo_{n}"))
                .otherwise(F.col(f"__lo_{n}") + (F.col(f"__hi_{n}") - F.col(f"__lo_{n}")) * F.col(f"__f_{n}"))
                .alias(n)
                for n in names
            ],
        )
    )
