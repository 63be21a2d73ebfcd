"""Incentive what-if plans: profit, downside, guardrail decision, distribution and trade-off.

The input is a table of plans (one row per set of lever values), so any number
of what-if plans, up to the full slider grid, is scored in one pass of column
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.exprs import normal_cdf, round_half_up

# Lever defaults used when a plan leaves a lever null.
DEFAULT_UPLIFT_PCT = 10
DEFAULT_INCENTIVE_BPS = 50
DEFAULT_LOSS_DELTA_BPS = 25
DEFAULT_AVG_LOAN = 10_000.0

# Programme constants: base originations, gross yield and funding cost in bps,
# fixed programme cost, and the downside model.
BASE_ORIGINATIONS = 1200
GROSS_YIELD_BPS = 650
FUNDING_COST_BPS = 180
FIXED_COST = 220_000.0
SIGMA_FLOOR = 60_000.0
SIGMA_BASE = 90_000.0
SIGMA_PER_UPLIFT = 250_000.0
SIGMA_PER_LOSS_BPS = 1_200.0
P10_Z = 1.2816

# Guardrails.
MAX_PROB_LOSS = 0.15
MAX_INCENTIVE_BPS = 120
MAX_LOSS_DELTA_BPS = 80


def with_defaults(plans: DataFrame) -> DataFrame:
    return plans.withColumns(
        {
            "uplift_pct": F.coalesce(F.col("uplift_pct"), F.lit(DEFAULT_UPLIFT_PCT)),
            "incentive_bps": F.coalesce(F.col("incentive_bps"), F.lit(DEFAULT_INCENTIVE_BPS)),
            "loss_delta_bps": F.coalesce(F.col("loss_delta_bps"), F.lit(DEFAULT_LOSS_DELTA_BPS)),
            "avg_loan": F.coalesce(F.col("avg_loan"), F.lit(DEFAULT_AVG_LOAN)),
        }
    )


def originations(uplift_pct: Column) -> Column:
    return round_half_up(F.lit(float(BASE_ORIGINATIONS)) * (F.lit(1.0) + uplift_pct / F.lit(100.0))).cast("long")


def profit(uplift_pct: Column, incentive_bps: Column, loss_delta_bps: Column, avg_loan: Column) -> Column:
    margin_bps = F.lit(GROSS_YIELD_BPS - FUNDING_COST_BPS) - loss_delta_bps - incentive_bps
    return originations(uplift_pct) * avg_loan * margin_bps / F.lit(10_000.0) - F.lit(FIXED_COST)


def sigma(uplift_pct: Column, loss_delta_bps: Column) -> Column:
    raw = F.lit(SIGMA_BASE) + F.lit(SIGMA_PER_UPLIFT) * (uplift_pct / F.lit(100.0)) + F.lit(SIGMA_PER_LOSS_BPS) * loss_delta_bps
    return F.greatest(F.lit(SIGMA_FLOOR), raw)


def score_plans(plans: DataFrame) -> DataFrame:
    """Originations, profit, sigma, p10, probability of loss and the guardrail decision per plan."""
    p = with_defaults(plans)
    u, i, d, a = F.col("uplift_pct"), F.col("incentive_bps"), F.col("loss_delta_bps"), F.col("avg_loan")
    scored = p.select(
        "plan_id",
        "incentive_bps",
        "loss_delta_bps",
        originations(u).alias("originations"),
        profit(u, i, d, a).alias("profit"),
        sigma(u, d).alias("sigma"),
    ).withColumns(
        {
            "p10": F.col("profit") - F.lit(P10_Z) * F.col("sigma"),
            "prob_loss": normal_cdf(-F.col("profit") / F.col("sigma")),
        }
    )
    b_prob = F.col("prob_loss") > MAX_PROB_LOSS
    b_p10 = F.col("p10") < 0
    b_inc = F.col("incentive_bps") > MAX_INCENTIVE_BPS
    b_loss = F.col("loss_delta_bps") > MAX_LOSS_DELTA_BPS
    n = sum(c.cast("int") for c in (b_prob, b_p10, b_inc, b_loss))
    decision = (
        F.when(n == 0, "Proceed")
        .when((n == 1) & (b_inc | b_loss), "Adjust")
        .otherwise("Hold")
    )
    return scored.select("plan_id", "originations", "profit", "sigma", "p10", "prob_loss", decision.alias("decision"))


def profit_distribution(plans: DataFrame, n_bins: int = 40, half_width_sigmas: float = 4.0, draws: int = 1200) -> DataFrame:
    """Expected count of ``draws`` normal profit draws in equal bins around expected profit."""
    p = with_defaults(plans)
    u, i, d, a = F.col("uplift_pct"), F.col("incentive_bps"), F.col("loss_delta_bps"), F.col("avg_loan")
    base = p.select("plan_id", profit(u, i, d, a).alias("mu"), sigma(u, d).alias("sd"))
    width = 2.0 * half_width_sigmas / n_bins
    binned = base.select("plan_id", "mu", "sd", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("bin"))
    lo_z = F.lit(-half_width_sigmas) + F.lit(width) * F.col("bin")
    hi_z = F.lit(-half_width_sigmas) + F.lit(width) * (F.col("bin") + 1)
    return binned.select(
        "plan_id",
        "bin",
        (F.col("mu") + lo_z * F.col("sd")).alias("bin_lo"),
        (F.col("mu") + hi_z * F.col("sd")).alias("bin_hi"),
        (F.lit(float(draws)) * (normal_cdf(hi_z) - normal_cdf(lo_z))).alias("expected_draws"),
    )


def tradeoff_curve(plans: DataFrame, start: int = 0, stop: int = 150, step: int = 5) -> DataFrame:
    """Each plan's profit as the loss delta sweeps ``start..stop`` by ``step``."""
    p = with_defaults(plans)
    swept = p.select("plan_id", "uplift_pct", "incentive_bps", "avg_loan", F.explode(F.sequence(F.lit(start), F.lit(stop), F.lit(step))).alias("loss_delta_bps"))
    return swept.select(
        "plan_id",
        F.col("loss_delta_bps").cast("int"),
        profit(F.col("uplift_pct"), F.col("incentive_bps"), F.col("loss_delta_bps"), F.col("avg_loan")).alias("profit"),
    )
