"""Causal uplift of a retention offer: doubly robust effects, segments, curves and summaries.

Inputs are decision loans carrying the treatment flag ``treated``, the
outcome ``retained_within_h``, a propensity ``propensity`` and outcome
predictions ``mu0_retention`` / ``mu1_retention``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.exprs import clip
from lendscope.functions.ranking import asc, desc, rank_within

ITE_RANGE = (-0.25, 0.40)
PROPENSITY_RANGE = (0.02, 0.98)
OUTCOME_RANGE = (0.001, 0.999)

# Segment thresholds on the effect (ITE) and on baseline retention (mu0).
DO_NOT_DISTURB_BELOW = -0.01
PERSUADABLE_FROM = 0.05
LOW_EFFECT_BELOW = 0.03
SURE_THING_FROM = 0.90
LOST_CAUSE_BELOW = 0.75


def doubly_robust_ite(df: DataFrame, treated: str = "treated", outcome: str = "retained_within_h") -> DataFrame:
    """ite_raw = mu1 - mu0 + (T - e)(Y - mu_T) / (e (1 - e)); ite = clip(ite_raw, -0.25, 0.40).

    Also keeps the model-only difference ``mu1 - mu0`` as ``ite_model``.
    """
    T, Y, e = F.col(treated), F.col(outcome), F.col("propensity")
    mu0, mu1 = F.col("mu0_retention"), F.col("mu1_retention")
    mu_t = F.when(T == 1, mu1).otherwise(mu0)
    raw = mu1 - mu0 + (T - e) * (Y - mu_t) / (e * (F.lit(1.0) - e))
    return df.withColumns({"ite_raw": raw, "ite_retention_12m": clip(raw, *ITE_RANGE), "ite_model": mu1 - mu0})


def segment(ite: str = "ite_retention_12m", mu0: str = "mu0_retention") -> F.Column:
    """First match wins: do_not_disturb, persuadable, sure_thing, lost_cause, else mixed."""
    i, m = F.col(ite), F.col(mu0)
    return (
        F.when(i < DO_NOT_DISTURB_BELOW, "do_not_disturb")
        .when(i >= PERSUADABLE_FROM, "persuadable")
        .when((i < LOW_EFFECT_BELOW) & (m >= SURE_THING_FROM), "sure_thing")
        .when((i < LOW_EFFECT_BELOW) & (m < LOST_CAUSE_BELOW), "lost_cause")
        .otherwise("mixed")
    )


def effect_comparison(df: DataFrame, treated: str = "treated", outcome: str = "retained_within_h", ite: str = "ite_retention_12m") -> DataFrame:
    """naive (treated minus control retention), adjusted_dr (mean ITE) and their gap, per scenario."""
    agg = df.groupBy("scenario_name").agg(
        F.avg(F.when(F.col(treated) == 1, F.col(outcome))).alias("__t"),
        F.avg(F.when(F.col(treated) == 0, F.col(outcome))).alias("__c"),
        F.avg(ite).alias("__dr"),
    )
    naive = F.col("__t") - F.col("__c")
    rows = F.array(
        F.struct(F.lit("naive").alias("metric"), naive.alias("value")),
        F.struct(F.lit("adjusted_dr").alias("metric"), F.col("__dr").alias("value")),
        F.struct(F.lit("bias_gap").alias("metric"), (naive - F.col("__dr")).alias("value")),
    )
    return agg.select("scenario_name", F.inline(rows))


def uplift_curve(df: DataFrame, ite: str = "ite_retention_12m") -> DataFrame:
    """Rank by effect descending (ties by loan_id), cumulative effect, random line and their gap."""
    mean = df.groupBy("scenario_name").agg(F.avg(ite).alias("__mean"))
    ranked = rank_within(df, ["scenario_name"], [desc(ite), asc("loan_id")], "n", sums={"cum_uplift": F.col(ite)})
    # one row per scenario
    return ranked.join(F.broadcast(mean), "scenario_name").select(
        "scenario_name",
        "loan_id",
        "n",
        "cum_uplift",
        (F.col("n") * F.col("__mean")).alias("random_line"),
        (F.col("cum_uplift") - F.col("n") * F.col("__mean")).alias("diff"),
    )


def auuc(curve: DataFrame, df: DataFrame, ite: str = "ite_retention_12m") -> DataFrame:
    """AUUC_like = mean of the curve's gap; it measures spread of the ranking column, never negative."""
    base = df.groupBy("scenario_name").agg(F.count(F.lit(1)).alias("n_rows"), F.avg(ite).alias("baseline_mean_ite"))
    area = curve.groupBy("scenario_name").agg(F.avg("diff").alias("AUUC_like"))
    return area.join(base, "scenario_name").select("scenario_name", "AUUC_like", "n_rows", "baseline_mean_ite")


SCORE_UNITS = 10**9  # scores are compared to nine decimals
CALIPER = 0.001


def matched_effect(
    df: DataFrame, score: str = "propensity", treated: str = "treated", outcome: str = "retained_within_h", caliper: float = CALIPER
) -> DataFrame:
    """Mean outcome of treated loans minus that of the untreated loans nearest in ``score``, per scenario.

    All untreated loans at the smallest distance count equally and as often as
    needed. Treated loans with none within ``caliper`` are counted as unmatched.

    Loans are first counted by score, then the nearest scores are looked up in
    cells as wide as the caliper, each with the untreated scores of its two
    neighbours. A cell holds a bounded number of distinct scores however many
    loans there are, and no treated loan is paired with more than two scores.
    """
    width = round(caliper * SCORE_UNITS)
    y, one = F.col(outcome).cast("double"), F.lit(1)
    is_treated = F.col(treated) == 1
    by_score = df.groupBy("scenario_name", F.round(F.col(score) * SCORE_UNITS).cast("long").alias("at")).agg(
        F.count(F.when(is_treated, one)).alias("n"),
        F.sum(F.when(is_treated, y)).alias("y"),
        F.count(F.when(~is_treated, one)).alias("n0"),
        F.sum(F.when(~is_treated, y)).alias("y0"),
    )
    shifted = by_score.withColumn("shift", F.explode(F.array(*map(F.lit, (-1, 0, 1))))).where("shift = 0 or n0 > 0")
    own = F.col("shift") == 0
    cells = shifted.withColumns({"cell": F.floor(F.col("at") / width) + F.col("shift"), "n": F.when(own, F.col("n")).otherwise(0)})
    order = Window.partitionBy("scenario_name", "cell").orderBy("at")
    untreated = F.when(F.col("n0") > 0, F.struct("at", "n0", "y0"))
    near = cells.select(
        "scenario_name", "at", "n", "y",
        F.last(untreated, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("below"),
        F.first(untreated, ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing)).alias("above"),
    ).where("n > 0")
    down, up = F.col("at") - F.col("below.at"), F.col("above.at") - F.col("at")
    nearest = F.least(down, up)  # nulls are passed over
    lower, upper = F.coalesce(down == nearest, F.lit(False)), F.coalesce((up == nearest) & (up > 0), F.lit(False))
    n0 = F.when(lower, F.col("below.n0")).otherwise(0) + F.when(upper, F.col("above.n0")).otherwise(0)
    y0 = F.when(lower, F.col("below.y0")).otherwise(0.0) + F.when(upper, F.col("above.y0")).otherwise(0.0)
    matched = F.coalesce(nearest <= width, F.lit(False))
    sums = near.groupBy("scenario_name").agg(
        F.sum(F.when(matched, F.col("n")).otherwise(0)).alias("n_matched"),
        F.sum(F.when(matched, 0).otherwise(F.col("n"))).alias("n_unmatched"),
        F.sum(F.when(matched, F.col("y") - F.col("n") * F.try_divide(y0, n0))).alias("gain"),
    )
    scenarios = df.select(F.col("scenario_name").alias("s")).distinct()
    return scenarios.join(sums, F.col("s").eqNullSafe(F.col("scenario_name")), "left").select(
        F.col("s").alias("scenario_name"),
        F.coalesce("n_matched", F.lit(0)).cast("long").alias("n_matched"),
        F.coalesce("n_unmatched", F.lit(0)).cast("long").alias("n_unmatched"),
        F.try_divide("gain", "n_matched").alias("matched_effect"),
    )
