"""Incentive what-if jobs over the plans table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscope.operators import incentives
from lendscope.session import new_work_dir
from lendscope.sources.tables import read_table


def plan_review(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every plan and write the scored table; returns it as written."""
    out_dir = out_dir or new_work_dir(spark, "incentive-review")
    scored = incentives.score_plans(read_table(spark, data_dir, "incentive_plans"))
    scored.write.mode("overwrite").parquet(f"{out_dir}/scored_plans")
    return spark.read.parquet(f"{out_dir}/scored_plans")


def plan_profit_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return incentives.profit_distribution(read_table(spark, data_dir, "incentive_plans"))


def plan_tradeoff_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return incentives.tradeoff_curve(read_table(spark, data_dir, "incentive_plans"))


def _phi_sql(x: str) -> str:
    """Standard normal CDF as SQL text (Abramowitz and Stegun 26.2.17, as in the column expression)."""
    t = f"(1e0 / (1e0 + 0.2316419e0 * abs({x})))"
    poly = f"({t} * (0.319381530e0 + {t} * (-0.356563782e0 + {t} * (1.781477937e0 + {t} * (-1.821255978e0 + {t} * 1.330274429e0)))))"
    upper = f"(1e0 - exp(-({x}) * ({x}) / 2e0) / sqrt(2e0 * pi()) * {poly})"
    return f"(CASE WHEN ({x}) >= 0 THEN {upper} ELSE 1e0 - {upper} END)"


_PLANS_SQL = """
WITH p AS (
  SELECT plan_id, coalesce(uplift_pct, 10) AS u, coalesce(incentive_bps, 50) AS i,
         coalesce(loss_delta_bps, 25) AS d, coalesce(avg_loan, 10000e0) AS a
  FROM incentive_plans),
q AS (
  SELECT *, CAST(floor(1200e0 * (1e0 + u / 100e0) + 0.5e0) AS BIGINT) AS orig,
         greatest(60000e0, 90000e0 + 250000e0 * (u / 100e0) + 1200e0 * d) AS sigma
  FROM p),
r AS (
  SELECT *, orig * a * (650 - 180 - d - i) / 10000e0 - 220000e0 AS profit FROM q)
"""

PLAN_REVIEW_SQL = _PLANS_SQL + """
, s AS (
  SELECT *, profit - 1.2816e0 * sigma AS p10,
         """ + _phi_sql("-profit / sigma") + """ AS prob_loss
  FROM r),
b AS (
  SELECT *, (prob_loss > 0.15e0)::INT + (p10 < 0)::INT + (i > 120)::INT + (d > 80)::INT AS n FROM s)
SELECT plan_id, orig AS originations, profit, sigma, p10, prob_loss,
       CASE WHEN n = 0 THEN 'Proceed'
            WHEN n = 1 AND (i > 120 OR d > 80) THEN 'Adjust'
            ELSE 'Hold' END AS decision
FROM b
"""

PLAN_TRADEOFF_CURVE_SQL = """
WITH p AS (
  SELECT plan_id, coalesce(uplift_pct, 10) AS u, coalesce(incentive_bps, 50) AS i,
         coalesce(avg_loan, 10000e0) AS a
  FROM incentive_plans),
g AS (SELECT plan_id, u, i, a, unnest(generate_series(0, 150, 5)) AS d FROM p)
SELECT plan_id, CAST(d AS INTEGER) AS loss_delta_bps,
       CAST(floor(1200e0 * (1e0 + u / 100e0) + 0.5e0) AS BIGINT) * a * (650 - 180 - d - i) / 10000e0 - 220000e0 AS profit
FROM g
"""

PLAN_PROFIT_DISTRIBUTION_SQL = _PLANS_SQL + """
, g AS (SELECT plan_id, profit, sigma, unnest(generate_series(0, 39)) AS bin FROM r)
SELECT plan_id, CAST(bin AS INTEGER) AS bin,
       profit + (-4e0 + 0.2e0 * bin) * sigma AS bin_lo,
       profit + (-4e0 + 0.2e0 * (bin + 1)) * sigma AS bin_hi,
       1200e0 * (""" + _phi_sql("-4e0 + 0.2e0 * (bin + 1)") + " - " + _phi_sql("-4e0 + 0.2e0 * bin") + """) AS expected_draws
FROM g
"""
