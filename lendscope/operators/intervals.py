"""Bootstrap intervals for ranking metrics, drawn in one pass over the ranked rows.

A sample with replacement takes each row a random number of times. Rows with equal
scores are counted first, and a count n is then taken Poisson(n) times, for all
samples at once. Ranked rows are cut into blocks of fixed size, each of which
hands on three numbers a sample: the area under its own part of the curve, and its two
totals. Running totals over the blocks join the parts, so no task holds more than
a block and no sample is ever written out. Draws follow from the seed and the
block's place, so reruns agree.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.ranking import OrderKey, asc, desc, rank_within

SAMPLES = 2_000
BLOCK_ROWS = 5_000
SEED = 20
CONFIDENCE = 0.95

Parts = tuple[np.ndarray, np.ndarray, np.ndarray]


def _auc_parts(rows: pd.DataFrame, draw: Callable[[np.ndarray], np.ndarray]) -> Parts:
    """Pairs in which the event has the higher score, events, and others; by ascending score."""
    events, others = draw(rows["events"].to_numpy()), draw((rows["n"] - rows["events"]).to_numpy())
    below = np.cumsum(others, axis=0) - others / 2
    return (events * below).sum(axis=0), events.sum(axis=0), others.sum(axis=0)


def _uplift_parts(rows: pd.DataFrame, draw: Callable[[np.ndarray], np.ndarray]) -> Parts:
    """Sum of the cumulative effect over all places, places, and total effect; by descending effect."""
    times, effect = draw(rows["n"].to_numpy()), rows["value"].to_numpy()[:, None]
    total = times * effect
    before = np.cumsum(total, axis=0) - total
    return (times * before + effect * times * (times + 1) / 2).sum(axis=0), times.sum(axis=0), total.sum(axis=0)


def _sampled(counted: DataFrame, order: OrderKey, parts: Callable[..., Parts], samples: int, seed: int) -> DataFrame:
    """``area, first, second`` of each scenario and sample; sample 0 is the rows as they are."""
    ranked = rank_within(counted, ["scenario_name"], [order], "rank")

    def block_parts(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        scenario, block = key
        random = np.random.default_rng([seed, zlib.crc32(str(scenario).encode()), int(block)])

        def draw(n: np.ndarray) -> np.ndarray:
            return np.column_stack([n, random.poisson(n[:, None], (len(n), samples))]).astype(float)

        area, first, second = parts(rows.sort_values("rank"), draw)
        return pd.DataFrame({"scenario_name": scenario, "block": block, "sample": np.arange(samples + 1), "area": area, "first": first, "second": second})

    blocks = ranked.withColumn("block", F.floor((F.col("rank") - 1) / BLOCK_ROWS)).groupBy("scenario_name", "block")
    found = blocks.applyInPandas(block_parts, "scenario_name string, block long, sample int, area double, first double, second double")
    before = Window.partitionBy("scenario_name", "sample").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    joined = found.withColumn("area", F.col("area") + F.col("first") * F.coalesce(F.sum("second").over(before), F.lit(0.0)))
    return joined.groupBy("scenario_name", "sample").agg(*[F.sum(c).alias(c) for c in ("area", "first", "second")])


def _interval(sampled: DataFrame, metric: str, value: Column) -> DataFrame:
    tail = (1 - CONFIDENCE) / 2
    drawn = F.when(F.col("sample") > 0, F.col("value"))
    return sampled.withColumn("value", value).groupBy("scenario_name").agg(
        F.lit(metric).alias("metric"),
        F.max(F.when(F.col("sample") == 0, F.col("value"))).alias("estimate"),
        F.percentile(drawn, F.lit(tail)).alias("lower"),
        F.percentile(drawn, F.lit(1 - tail)).alias("upper"),
    )


def metric_intervals(df: DataFrame, risk: str, event: str, ite: str, samples: int = SAMPLES, seed: int = SEED) -> DataFrame:
    """Estimate and 95% interval per scenario of AUC_12m, AUUC_like and mean_ite.

    AUC_12m is the chance that a loan with the event has the higher ``risk``, ties
    counting half; null if all loans have it or none. AUUC_like is the mean gap between the
    cumulative ``ite`` in descending order and that of a random order, for samples as large as the data.
    Rows without a score are left out of its metrics.
    """
    count = F.count(F.lit(1)).alias("n")
    risks = df.where(F.col(risk).isNotNull()).groupBy("scenario_name", F.col(risk).alias("value")).agg(count, F.count_if(F.col(event) == 1).alias("events"))
    effects = df.where(F.col(ite).isNotNull()).groupBy("scenario_name", F.col(ite).alias("value")).agg(count)
    area, first, second = F.col("area"), F.col("first"), F.col("second")
    auc = _interval(_sampled(risks, asc("value"), _auc_parts, samples, seed), "AUC_12m", F.try_divide(area, first * second))

    uplift = _sampled(effects, desc("value"), _uplift_parts, samples, seed + 1)
    size = F.max(F.when(F.col("sample") == 0, first)).over(Window.partitionBy("scenario_name"))
    gap = F.try_divide(area - second * (first + 1) / 2, first)
    return auc.unionByName(_interval(uplift, "mean_ite", F.try_divide(second, first))).unionByName(
        _interval(uplift.withColumn("size", size), "AUUC_like", F.try_divide(gap * F.col("size"), first))
    )
