"""Per-loan window features, the hazard table, time splits and decision snapshots.

All per-loan windows share one specification (scenario_name, loan_id ordered
by month_asof), so after the panel is clustered by loan they run in a single
sort with no further shuffle. Snapshots and forward labels are windows over
the loan rather than self-joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.exprs import clip, safe_div, uniform
from lendscope.functions.ranking import asc, exact_quantiles, rank_within
from lendscope.operators.clean import CANONICAL_INTRODUCERS, standardise_introducer
from lendscope.operators.panel import LOAN_KEY, loan_window
from lendscope.session import materialise

NUMERIC_FEATURES = (
    "loan_age_month", "term_months", "balance", "credit_score", "prime_eligible",
    "dpd30_roll3", "dpd30_roll6", "late_count_roll", "score_trend3", "paydown_rate1",
    "util_proxy", "rate_diff_bps", "income", "income_stability", "tenure_months",
)
READINESS_COLUMNS = (
    "balance", "credit_score", "credit_score_reported", "income", "income_stability", "tenure_months",
    "apr", "market_rate", "dpd30", "late_count_roll", "prime_eligible", "loan_age_month", "term_months",
)
DECISION_MONTH = 18
HORIZON_MONTHS = 12
DECISION_MIN_BALANCE = 1000.0


def rolling_delinquency(panel: DataFrame) -> DataFrame:
    """Mean of dpd30 over this row and up to 2 (resp. 5) earlier rows of the loan."""
    w = loan_window()
    return panel.withColumns(
        {
            "dpd30_roll3": F.avg("dpd30").over(w.rowsBetween(-2, 0)),
            "dpd30_roll6": F.avg("dpd30").over(w.rowsBetween(-5, 0)),
        }
    )


def score_trend(panel: DataFrame, score: str = "credit_score") -> DataFrame:
    """Score minus the score three rows earlier; 0 when there is no such row."""
    w = loan_window()
    earlier = F.lag(F.col(score), 3).over(w)
    exists = F.lag(F.lit(1), 3).over(w).isNotNull()
    return panel.withColumn("score_trend3", F.when(exists, F.col(score) - earlier).otherwise(F.lit(0.0)))


def paydown_rate(panel: DataFrame, before: str | None = None) -> DataFrame:
    """Balance change from the previous row and the paydown rate, clipped to [-0.5, 1].

    ``before`` names the column with the previous row's balance, if there is one.
    """
    w = loan_window()
    prev = F.col(before) if before else F.lag("balance", 1).over(w)
    first = F.lag(F.lit(1), 1).over(w).isNull()
    change = F.when(first, F.lit(0.0)).otherwise(F.col("balance") - prev)
    rate = (
        F.when(prev.isNull() | (prev == 0), F.lit(0.0))
        .when(F.col("balance").isNull(), F.lit(None).cast("double"))
        .otherwise(clip(-(F.col("balance") - prev) / prev, -0.5, 1.0))
    )
    return panel.withColumns({"bal_change1": change, "paydown_rate1": rate})


def utilisation_and_spread(panel: DataFrame) -> DataFrame:
    """util_proxy = clip(balance / (income / 12), 0, 10), gaps filled with the scenario's median
    of the unclipped ratio; rate_diff_bps = (apr - market_rate) * 10000."""
    ratio = safe_div(F.col("balance"), F.col("income") / F.lit(12.0))
    with_ratio = panel.withColumn("__ratio", ratio)
    ratios = materialise(with_ratio.select("scenario_name", "__ratio"), purpose="ratios")  # quantiles read them several times
    medians = materialise(exact_quantiles(ratios, ["scenario_name"], "__ratio", [0.5], ["__ratio_median"]), purpose="ratio-medians")
    # one row per scenario
    return (
        with_ratio.join(F.broadcast(medians), "scenario_name", "left")
        .withColumns(
            {
                "util_proxy": F.coalesce(clip(F.col("__ratio"), 0.0, 10.0), F.col("__ratio_median")),
                "rate_diff_bps": (F.col("apr") - F.col("market_rate")) * F.lit(10_000.0),
            }
        )
        .drop("__ratio", "__ratio_median")
    )


# Balance is 0 in the month a loan graduates, so a model of that month may only see earlier ones.
KNOWN_BEFORE = {"balance": "prior_balance", "paydown_rate1": "prior_paydown_rate1", "util_proxy": "prior_util_proxy"}


def prior_balance_features(panel: DataFrame, loans: DataFrame, balance: str = "balance_raw") -> DataFrame:
    """Add the features in ``KNOWN_BEFORE``: balance, paydown and utilisation as the loan's earlier rows tell them.

    The prior balance is the last one reported before this row, else the original
    balance; paydown is its change since the row before, 0 on the first row.
    """
    before = loan_window().rowsBetween(Window.unboundedPreceding, -1)
    earlier = loan_window().rowsBetween(Window.unboundedPreceding, -2)
    # hashing the loans, and not sorting the panel by loan_id alone, keeps its month order for the windows
    lent = loans.select("loan_id", F.col("orig_balance").alias("__lent")).hint("shuffle_hash")
    # columns of their own: within an expression that uses them often, windows would run as often
    seen = panel.join(lent, "loan_id", "left").withColumns(
        {
            "__before": F.last(balance, ignorenulls=True).over(before),
            "__earlier": F.last(balance, ignorenulls=True).over(earlier),
            "__follows": F.lag(F.lit(1)).over(loan_window()),
        }
    )
    known = seen.withColumns(
        {
            "prior_balance": F.coalesce("__before", "__lent"),
            "__earlier": F.when(F.col("__follows").isNotNull(), F.coalesce("__earlier", "__lent")),
        }
    )
    paydown = clip(safe_div(F.col("__earlier") - F.col("prior_balance"), F.col("__earlier")), -0.5, 1.0)
    use = clip(safe_div(F.col("prior_balance"), F.col("income") / F.lit(12.0)), 0.0, 10.0)
    priors = {"prior_paydown_rate1": F.coalesce(paydown, F.lit(0.0)), "prior_util_proxy": use}
    return known.withColumns(priors).drop("__lent", "__before", "__earlier", "__follows")


def as_known_before(df: DataFrame) -> DataFrame:
    """Rows whose balance features are those known before their month."""
    return df.withColumns({name: F.col(prior) for name, prior in KNOWN_BEFORE.items()})


def history_features(panel: DataFrame, loans: DataFrame) -> DataFrame:
    """The features that need a loan's other rows, and the previous row's balance as ``balance_before``."""
    followed = score_trend(rolling_delinquency(panel)).withColumn("balance_before", F.lag("balance").over(loan_window()))
    return prior_balance_features(followed, loans)


def time_varying_features(followed: DataFrame) -> DataFrame:
    """Paydown, utilisation and spread of rows that have their ``history_features``."""
    return utilisation_and_spread(paydown_rate(followed, "balance_before").drop("bal_change1", "balance_before"))


HAZARD_COLUMNS = (
    "scenario_name", "loan_id", "month_asof", "loan_age_month", "event", "dpd30_roll3", "dpd30_roll6",
    "score_trend3", "rate_diff_bps", "balance", "apr", "prime_eligible",
)


def hazard_dataset(panel: DataFrame) -> DataFrame:
    """Loan-month hazard table: window features and ``event = graduated_this_month``."""
    feats = score_trend(rolling_delinquency(panel))
    return feats.select(
        "scenario_name", "loan_id", "month_asof", "loan_age_month",
        F.col("graduated_this_month").alias("event"),
        "dpd30_roll3", "dpd30_roll6", "score_trend3",
        ((F.col("apr") - F.col("market_rate")) * F.lit(10_000.0)).alias("rate_diff_bps"),
        "balance", "apr", "prime_eligible",
    )


def time_split(panel: DataFrame, split_month: int = DECISION_MONTH) -> DataFrame:
    """Label rows train/validation by a month cut clamped to [min, max - 1] of each scenario."""
    rng = panel.groupBy("scenario_name").agg(F.min("month_asof").alias("__lo"), F.max("month_asof").alias("__hi"))
    cut = F.when(F.col("__lo") == F.col("__hi"), F.col("__lo")).otherwise(
        F.least(F.greatest(F.lit(split_month), F.col("__lo")), F.col("__hi") - 1)
    )
    # one row per scenario
    return (
        panel.join(F.broadcast(rng), "scenario_name")
        .withColumn("split_type", F.when(F.col("month_asof") <= cut, "train").otherwise("validation"))
        .drop("__lo", "__hi")
    )


def split_summary(split_panel: DataFrame) -> DataFrame:
    """Month range, rows, events and event rate per (scenario, split), both splits always present."""
    splits = split_panel.sparkSession.createDataFrame([("train",), ("validation",)], "split_type string")
    scen = split_panel.select("scenario_name").distinct()
    frame = scen.join(F.broadcast(splits), how="inner", on=F.lit(True))
    agg = split_panel.groupBy("scenario_name", "split_type").agg(
        F.min("month_asof").alias("min_month_asof"),
        F.max("month_asof").alias("max_month_asof"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("graduated_this_month").cast("long").alias("n_events"),
    )
    return frame.join(agg, ["scenario_name", "split_type"], "left").select(
        "scenario_name", "split_type", "min_month_asof", "max_month_asof",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.col("n_events"), F.lit(0)).cast("long").alias("n_events"),
        safe_div(F.col("n_events"), F.col("n_rows")).alias("event_rate"),
    )


def training_readiness(panel: DataFrame, split_month: int = DECISION_MONTH, columns: Sequence[str] = READINESS_COLUMNS) -> DataFrame:
    """Split sizes, and the checked columns with nulls among training rows (worst first)."""
    train = F.col("month_asof") <= split_month
    agg = panel.agg(
        F.count_if(train).alias("__train"),
        F.count_if(~train).alias("__valid"),
        *[F.count_if(train & F.col(c).isNull()).alias(f"__n_{c}") for c in columns],
    )
    items = [
        F.struct(F.lit(c).alias("item"), safe_div(F.col(f"__n_{c}"), F.col("__train")).alias("null_fraction"), F.col(f"__n_{c}").cast("long").alias("n_rows"))
        for c in columns
    ] + [
        F.struct(F.lit("train_rows").alias("item"), F.lit(None).cast("double").alias("null_fraction"), F.col("__train").cast("long").alias("n_rows")),
        F.struct(F.lit("valid_rows").alias("item"), F.lit(None).cast("double").alias("null_fraction"), F.col("__valid").cast("long").alias("n_rows")),
    ]
    out = agg.select(F.inline(F.array(*items)))
    return out.where(F.col("item").isin("train_rows", "valid_rows") | (F.col("null_fraction") > 0)).orderBy(
        F.col("null_fraction").desc_nulls_last(), "item"
    )


def assert_ready(readiness: DataFrame) -> None:
    """Raise if a split is empty or a checked column has nulls in training (at most one row a column)."""
    rows = {r["item"]: r["n_rows"] for r in readiness.collect()}
    if not rows.get("train_rows"):
        raise ValueError("hazard training split is empty; move the split month later or supply more months")
    if not rows.get("valid_rows"):
        raise ValueError("hazard validation split is empty; move the split month earlier or supply more months")
    with_nulls = sorted(rows.keys() - {"train_rows", "valid_rows"})
    if with_nulls:
        raise ValueError(f"features with nulls in the training split: {', '.join(with_nulls)}")


def asof_snapshot(
    panel: DataFrame, month: int = DECISION_MONTH, min_balance: float = DECISION_MIN_BALANCE, balance: str = "balance"
) -> DataFrame:
    """One row per loan at ``month`` with ``balance`` above the floor (the oldest row if several).

    Filters and a window over the loan, not an aggregate over whole rows, so
    that a job reads only the columns it uses.
    """
    oldest = Window.partitionBy(*LOAN_KEY).orderBy(F.col("loan_age_month").desc())
    at = panel.where((F.col("month_asof") == month) & (F.col(balance) > min_balance))
    return at.withColumn("__row", F.row_number().over(oldest)).where(F.col("__row") == 1).drop("__row")


def _snapshot_with_forward(panel: DataFrame, month: int, min_balance: float, balance: str, forward: dict) -> DataFrame:
    """Decision rows at ``month`` with aggregates over all rows of the loan from then on.

    Joined, not a window: the later rows are then read for the aggregated columns only.
    """
    ahead = panel.where(F.col("month_asof") >= month).groupBy(*[F.col(c).alias(f"__of_{c}") for c in LOAN_KEY]).agg(*[v.alias(k) for k, v in forward.items()])
    same = [F.col(c).eqNullSafe(F.col(f"__of_{c}")) for c in LOAN_KEY]
    return asof_snapshot(panel, month, min_balance, balance).join(ahead, same, "left").drop(*[f"__of_{c}" for c in LOAN_KEY])


def decision_dataset(
    panel: DataFrame, month: int = DECISION_MONTH, horizon_months: int = HORIZON_MONTHS, min_balance: float = DECISION_MIN_BALANCE,
    balance: str = "balance",
) -> DataFrame:
    """Decision rows labelled with graduation in (month, month + h]; retained is the complement.

    Loans with no later rows (censored or closed) count as retained.
    """
    later = (F.col("month_asof") > month) & (F.col("month_asof") <= month + horizon_months)
    snap = _snapshot_with_forward(panel, month, min_balance, balance, {"__g": F.max(F.when(later, F.col("graduated_this_month")))})
    graduated = F.coalesce(F.col("__g"), F.lit(0)).cast("int")
    return snap.withColumns({"graduated_within_h": graduated, "retained_within_h": (F.lit(1) - graduated).cast("int")}).drop("__g")


def horizon_outcomes(
    panel: DataFrame, month: int = DECISION_MONTH, horizons: Sequence[int] = (3, 6, 12), min_balance: float = DECISION_MIN_BALANCE,
    balance: str = "balance",
) -> DataFrame:
    """First graduation after the snapshot month, and whether it came within each horizon."""
    grad = F.min(F.when((F.col("month_asof") > month) & (F.col("graduated_this_month") == 1), F.col("month_asof")))
    snap = _snapshot_with_forward(panel, month, min_balance, balance, {"__grad": grad})
    tte = (F.col("__grad") - F.lit(month)).cast("double")
    return snap.withColumns(
        {
            "event_observed": F.col("__grad").isNotNull().cast("int"),
            "time_to_event": tte,
            **{f"y_{h}m": F.coalesce((tte <= h).cast("int"), F.lit(0)) for h in horizons},
        }
    ).drop("__grad")


def stratified_split(decision: DataFrame, test_fraction: float = 0.35, seed: int = 7, stratum: str = "treated") -> DataFrame:
    """Exactly round(test_fraction * n) loans of each (scenario, stratum) go to test (halves up).

    Loans are ordered by a keyed hash draw, so the split is repeatable and does
    not depend on partitioning; the rank is exact and distributed.
    """
    drawn = decision.withColumn("__u", uniform(seed, "split", F.col("loan_id")))
    ranked = rank_within(drawn, ["scenario_name", stratum], [asc("__u"), asc("loan_id")], "__r", size_col="__n")
    # whole thousandths: 0.35 * 90 is a little under 31.5 in floating point
    n_test = F.expr(f"({round(test_fraction * 1000)} * __n + 500) div 1000")
    return ranked.withColumn("split", F.when(F.col("__r") <= n_test, "test").otherwise("train")).drop("__u", "__r", "__n")


def introducer_vocabulary(panel: DataFrame, split_month: int = DECISION_MONTH) -> list[str]:
    """Canonical introducers seen in training rows, alphabetical, first dropped (at most 4 names)."""
    seen = (
        panel.where(F.col("month_asof") <= split_month)
        .select(standardise_introducer("introducer").alias("v"))
        .where(F.col("v").isNotNull())
        .distinct()
        .collect()  # bounded by the canonical list
    )
    names = sorted(r["v"] for r in seen)
    assert set(names) <= set(CANONICAL_INTRODUCERS)
    return names[1:]


def encode_introducer(panel: DataFrame, vocabulary: Sequence[str], source: str = "introducer", already_clean: bool = False) -> DataFrame:
    """One 0/1 column per vocabulary name; null or unseen values encode as all zeros."""
    value = F.col(source) if already_clean else standardise_introducer(source)
    return panel.withColumns({f"intro_{v}": F.coalesce((value == F.lit(v)).cast("int"), F.lit(0)) for v in vocabulary})
