"""Cleaning of the borrower table and the monthly panel.

Rules, in order: canonical introducer; missing-value flags taken before any
filling; borrower income imputed from the introducer group's median and then
the overall median, then winsorised; panel income filled from the borrower;
as-of credit score carried forward within the loan; balance gaps filled within
the loan and winsorised per scenario. Each rule that fires is logged.

Medians and clip bounds are exact interpolated quantiles computed with the
distributed rank helper, so no group's values are collected in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.exprs import clip
from lendscope.functions.ranking import exact_quantiles
from lendscope.operators.panel import LOAN_KEY
from lendscope.session import materialise

# Canonical introducer names, and the extra spellings accepted for them
# (after trimming, lower-casing and joining separators with "_").
CANONICAL_INTRODUCERS = ("Dealer_A", "Dealer_B", "Broker_X", "Broker_Y", "Online")
INTRODUCER_ALIASES = {"dealer_a_": "Dealer_A", "on_line": "Online"}

INCOME_CLIP = (0.01, 0.99)
BALANCE_CLIP = (0.01, 0.99)
SCORE_RANGE = (300.0, 900.0)


def normalise_category(c) -> Column:
    """Trim space, tab and newline at the ends, lower-case, and join runs of space, hyphen
    and underscore into one underscore. No other Unicode folding."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.lower(F.btrim(c, F.lit(" \t\n\r"))), r"[ _\-]+", "_")


def _introducer_map() -> Column:
    pairs = {name.lower(): name for name in CANONICAL_INTRODUCERS}
    pairs.update(INTRODUCER_ALIASES)
    flat = []
    for k, v in pairs.items():
        flat += [F.lit(k), F.lit(v)]
    return F.create_map(*flat)


def standardise_introducer(c) -> Column:
    """Canonical introducer name, or null for blank, missing or unrecognised values."""
    c = F.col(c) if isinstance(c, str) else c
    # most values are canonical already and need no regular expression
    return F.when(c.isin(*CANONICAL_INTRODUCERS), c).otherwise(F.try_element_at(_introducer_map(), normalise_category(c)))


def introducer_unmapped(c) -> Column:
    """1 for a non-blank value that maps to no canonical name; null and blank are missing, not unmapped."""
    norm = normalise_category(c)
    return F.when(norm.isNull() | (norm == ""), 0).when(standardise_introducer(c).isNull(), 1).otherwise(0)


def impute_group_median(df: DataFrame, value: str, group: str, out: str) -> DataFrame:
    """Fill nulls of ``value`` with the median of its ``group`` (none for a null group),
    then with the median of that filled column over all rows."""
    medians = exact_quantiles(df.where(F.col(group).isNotNull()), [group], value, [0.5], ["__grp_median"])
    # one row per group value: the planner broadcasts it by size
    step1 = df.join(medians, group, "left").withColumn(out, F.coalesce(F.col(value), F.col("__grp_median"))).drop("__grp_median")
    overall = exact_quantiles(step1, [], out, [0.5], ["__all_median"])
    return step1.join(F.broadcast(overall), how="left", on=F.lit(True)).withColumn(
        out, F.coalesce(F.col(out), F.col("__all_median"))
    ).drop("__all_median")


def winsorise(df: DataFrame, value: str, out: str, by: tuple = (), q_lo: float = 0.01, q_hi: float = 0.99) -> DataFrame:
    """Clip ``value`` to its interpolated ``q_lo``/``q_hi`` quantiles (per ``by``); adds
    ``clip_lo``, ``clip_hi`` and a ``clipped`` flag."""
    # quantiles read their input several times: only the values are written for them, and ``df`` is not
    values = materialise(df.select(*by, value), purpose="to-clip")
    # one row per group of ``by``, written so that readers of the result don't rank the values again
    bounds = materialise(exact_quantiles(values, list(by), value, [q_lo, q_hi], ["clip_lo", "clip_hi"]), purpose="clip-bounds")
    joined = df.join(F.broadcast(bounds), list(by), "left") if by else df.join(F.broadcast(bounds), how="left", on=F.lit(True))
    clipped = clip(F.col(value), F.col("clip_lo"), F.col("clip_hi"))
    return joined.withColumn(out, clipped).withColumn(
        "clipped", F.when(F.col(out) != F.col(value), 1).otherwise(0)
    )


def clean_borrowers(borrowers: DataFrame) -> DataFrame:
    """Borrowers with canonical introducer, flags, imputed and winsorised income."""
    b = borrowers.select(
        "*",
        F.col("introducer").alias("introducer_raw"),
        standardise_introducer("introducer").alias("introducer_clean"),
        introducer_unmapped("introducer").alias("unmapped"),
        F.col("income").isNull().cast("int").alias("income_missing_raw"),
    ).withColumn("introducer_missing_raw", F.col("introducer_clean").isNull().cast("int"))
    # each exact quantile fixes its bucket edges with an eager job over its input; writing the
    # imputed table once stops the later quantiles re-running the earlier ones
    imputed = materialise(impute_group_median(b, "income", "introducer_clean", "income_imputed"), purpose="borrowers-imputed")
    return winsorise(imputed, "income_imputed", "income_clean", (), *INCOME_CLIP)


def with_borrower(panel: DataFrame, borrower_values: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """Attach columns of ``borrower_values`` (keyed by ``customer_id``) to each panel row.

    The panel is never shuffled by customer, whose rows can be heavily skewed
    (one fleet customer may own a large share of all loans): borrower values
    are attached to the distinct (loan, customer) pairs, a table the size of the
    loan book, and those are joined back on the loan, by which the panel is
    already partitioned. A loan listed under two customers carries both, each
    for its own rows. ``versions``, the rows from which the panel was chosen, have
    all its pairs too and are read without choosing again.
    """
    added = [c for c in borrower_values.columns if c != "customer_id"]
    pairs = (panel if versions is None else versions).where(F.col("customer_id").isNotNull()).select("loan_id", "customer_id").distinct()
    per_loan = pairs.join(borrower_values, "customer_id", "left")
    by_customer = F.map_from_entries(F.collect_list(F.struct("customer_id", F.struct(*added))))
    of_loan = per_loan.groupBy("loan_id").agg(by_customer.alias("__borrowers"))
    matched = panel.join(of_loan, "loan_id", "left").withColumn("__borrower", F.try_element_at("__borrowers", "customer_id"))
    return matched.select("*", "__borrower.*").drop("__borrowers", "__borrower")


def fill_income(panel: DataFrame, borrowers_clean: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """Panel income where present (left as it is), else the borrower's cleaned income."""
    dim = borrowers_clean.select(
        "customer_id",
        F.col("income_clean").alias("__b_income"),
        F.col("base_credit_score").alias("__b_score"),
        F.col("income_missing_raw").alias("__b_income_missing"),
        F.col("introducer_missing_raw").alias("__b_intro_missing"),
    )
    return with_borrower(panel, dim, versions).withColumns(
        {
            "income_filled": F.coalesce(F.col("income"), F.col("__b_income")),
            "income_from_borrower": F.when(F.col("income").isNull() & F.col("__b_income").isNotNull(), 1).otherwise(0),
        }
    )


def carried_score(c: str = "credit_score_reported", fallback: str = "__b_score") -> Column:
    """Last non-null reported score at or before this row of the loan, else the fallback."""
    w = Window.partitionBy(*LOAN_KEY).orderBy("month_asof").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.coalesce(F.last(F.col(c), ignorenulls=True).over(w), F.col(fallback))


def asof_score(c: str = "credit_score_reported", fallback: str = "__b_score") -> Column:
    """``carried_score`` clipped to the bureau's range."""
    return clip(carried_score(c, fallback), *SCORE_RANGE)


def filled_balance(c: str = "balance") -> Column:
    """Balance filled forward, then backward within the loan, then 0.

    Where no balance was reported so far, the next one is the loan's first.
    """
    by_loan = Window.partitionBy(*LOAN_KEY).orderBy("month_asof")
    before = by_loan.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = by_loan.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return F.coalesce(F.last(F.col(c), ignorenulls=True).over(before), F.first(F.col(c), ignorenulls=True).over(whole), F.lit(0.0))


def fill_panel(panel: DataFrame, borrowers_clean: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """The cleaned panel but for the clipping of balances, which depends on all loans of a scenario."""
    staged = fill_income(panel, borrowers_clean, versions).select(
        "*",
        F.col("introducer").alias("introducer_raw"),
        F.col("income").alias("income_raw"),
        F.col("credit_score").alias("credit_score_raw"),
        F.col("balance").alias("balance_raw"),
        F.col("balance").isNull().cast("int").alias("balance_missing_raw"),
        F.col("credit_score_reported").isNull().cast("int").alias("score_missing_raw"),
        F.coalesce(F.col("__b_income_missing"), F.lit(0)).alias("income_missing_raw"),
        F.coalesce(F.col("__b_intro_missing"), F.lit(0)).alias("introducer_missing_raw"),
        carried_score().alias("__score"),  # clipped below, so that its window runs once
        filled_balance().alias("balance_filled"),
    )
    return staged.withColumns(
        {
            "introducer": standardise_introducer("introducer_raw"),
            "income": F.col("income_filled"),
            "credit_score": clip(F.col("__score"), *SCORE_RANGE),
            "balance": F.col("balance_filled"),
        }
    ).drop("__b_income", "__b_score", "__b_income_missing", "__b_intro_missing", "income_filled", "__score")


def clip_balances(filled: DataFrame, *others: str) -> DataFrame:
    """Winsorise the balances of a filled panel per scenario; ``others`` are balances to clip to the same bounds."""
    wins = winsorise(filled, "balance_filled", "__balance", ("scenario_name",), *BALANCE_CLIP)
    clipped = {c: clip(F.col(c), F.col("clip_lo"), F.col("clip_hi")) for c in others}
    return wins.withColumns({"balance": F.col("__balance"), **clipped}).drop("__balance", "clip_lo", "clip_hi", "clipped")


def clean_panel(panel: DataFrame, borrowers_clean: DataFrame) -> DataFrame:
    """The cleaned panel: every raw column kept, modelled columns replaced by cleaned ones.

    Adds ``introducer_raw``, ``income_raw``, ``credit_score_raw``, ``balance_raw``,
    ``balance_filled``, the ``*_missing_raw`` flags and ``income_from_borrower``.
    """
    return clip_balances(fill_panel(panel, borrowers_clean))


def issues_log(borrowers_clean: DataFrame, panel: DataFrame, by: tuple = ()) -> DataFrame:
    """One row per cleaning rule that fired (income_winsorised always), per group of ``by``; one aggregate per table."""
    c = borrowers_clean.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("unmapped").alias("unmapped"),
        F.count_if(F.col("income_missing_raw") == 1).alias("income_missing"),
        F.count("income_clean").alias("income_clean"),
        F.min("clip_lo").alias("lo"),
        F.min("clip_hi").alias("hi"),
    )
    p = panel.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("income").isNull()).alias("income_missing"),
        F.count_if(F.col("credit_score_reported").isNull()).alias("score_missing"),
        F.count_if(F.col("balance").isNull()).alias("balance_missing"),
    )

    def row(table, column, issue, severity, count, n, notes, pct=None):
        return F.struct(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(issue).alias("issue_name"),
            F.lit(severity).alias("severity"),
            count.cast("long").alias("count"),
            (pct if pct is not None else F.when(n > 0, count / n).otherwise(F.lit(0.0))).cast("double").alias("pct"),
            notes.alias("notes"),
        )

    cust = c.select(
        *by,
        F.inline(
            F.array(
                row("customers", "introducer", "introducer_unmapped_to_canonical", "warn", F.coalesce(F.col("unmapped"), F.lit(0)), F.col("n"),
                    F.lit("Unrecognised introducer values were set to null.")),
                row("customers", "income", "income_missing_imputed", "info", F.col("income_missing"), F.col("n"),
                    F.lit("Income imputed with the introducer median, then the overall median.")),
                row("customers", "income_clean", "income_winsorised", "info", F.col("income_clean"), F.col("n"),
                    F.format_string("Winsorised income to [%.2f, %.2f]", F.col("lo"), F.col("hi")), pct=F.lit(1.0)),
            )
        )
    )
    perf = p.select(
        *by,
        F.inline(
            F.array(
                row("monthly_perf", "income", "perf_income_filled_from_customers_income_clean", "info", F.col("income_missing"), F.col("n"),
                    F.lit("Filled panel income from the borrower's cleaned income.")),
                row("monthly_perf", "credit_score_clean", "credit_score_missing_ffill_fallback", "info", F.col("score_missing"), F.col("n"),
                    F.lit("As-of score carried forward within the loan, else the borrower's base score.")),
                row("monthly_perf", "balance_clean", "balance_missing_filled_then_winsorised", "info", F.col("balance_missing"), F.col("n"),
                    F.lit("Balance filled forward, then backward within the loan, then 0; winsorised per scenario.")),
            )
        )
    )
    both = cust.unionByName(perf)
    return both.where((F.col("count") > 0) | (F.col("issue_name") == "income_winsorised"))
