"""The loan book over time: roll-forward, life table, roll rates, past views, totals and integrity checks.

All of them take the current panel, which is partitioned by loan, so their
per-loan windows and the join with the loan table need no further shuffle of it.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.operators.clean import filled_balance
from lendscope.operators.panel import loan_window


def balance_rollforward(panel: DataFrame, loans: DataFrame) -> DataFrame:
    """What changed the balance of each (scenario, product) from month to month.

    opening + originated - repaid - graduated = closing. A loan closes at its
    balance, or at 0 in the month it graduates or ends; it opens at its previous
    close. Its original balance is new lending in its first month. A null balance
    is filled within the loan. ``repaid`` is negative where balances rose.
    """
    w = loan_window()
    ends = (F.col("graduated_this_month") == 1) | (F.col("closed_this_month") == 1)
    rows = panel.withColumn("__balance", filled_balance()).withColumn("__closing", F.when(ends, 0.0).otherwise(F.col("__balance")))
    rows = rows.withColumns({"__first": F.lag(F.lit(1)).over(w).isNull(), "__opening": F.coalesce(F.lag("__closing").over(w), F.lit(0.0))})
    lent = rows.join(loans.select("loan_id", F.col("orig_balance").alias("__lent")), "loan_id", "left")
    originated = F.when(F.col("__first"), F.coalesce("__lent", "__balance")).otherwise(0.0)
    graduated = F.when(F.col("graduated_this_month") == 1, F.col("__opening") + F.col("__originated") - F.col("__closing")).otherwise(0.0)
    moves = lent.withColumn("__originated", originated).withColumn("__graduated", graduated)
    repaid = F.col("__opening") + F.col("__originated") - F.col("__graduated") - F.col("__closing")
    return moves.groupBy("scenario_name", "product", "month_asof").agg(
        F.sum("__opening").alias("opening_balance"),
        F.sum("__originated").alias("originated"),
        F.sum(repaid).alias("repaid"),
        F.sum("__graduated").alias("graduated"),
        F.sum("__closing").alias("closing_balance"),
    )


def graduation_life_table(panel: DataFrame) -> DataFrame:
    """Observed graduation rate by loan age, and the share of loans still held after it.

    A loan counts at an age only while it has a row there, so loans that reach
    their term or are still running leave the later ages without counting as
    graduated.
    """
    group = ["scenario_name", "product"]
    by_age = panel.groupBy(*group, "loan_age_month").agg(
        F.count(F.lit(1)).alias("n_at_risk"), F.sum("graduated_this_month").cast("long").alias("n_graduated")
    )
    rate = F.col("n_graduated") / F.col("n_at_risk")
    # one row per month of age in each group
    so_far = Window.partitionBy(*group).orderBy("loan_age_month")
    return by_age.withColumn("hazard", rate).withColumn("survival", F.product(1.0 - F.col("hazard")).over(so_far))


STATES = ("current", "late", "graduated", "closed")
LEAVING = ("current", "late")  # the other two are final


def roll_rates(panel: DataFrame, by: Sequence[str] = ("scenario_name", "product"), months: int = 12) -> DataFrame:
    """How often loans move between states from one month to the next, and where that leads in ``months``.

    Eight rows per group, from current or late to each state. ``rate_<months>m`` applies
    the monthly rates again and again, graduated and closed loans staying where they
    are. A state that no loan was seen to leave keeps its loans.
    """
    w = loan_window()
    state = (
        F.when(F.col("graduated_this_month") == 1, "graduated").when(F.col("closed_this_month") == 1, "closed").when(F.col("dpd30") == 1, "late").otherwise("current")
    )
    rows = panel.withColumn("__state", state)
    rows = rows.withColumn("__next", F.when(F.lead("month_asof").over(w) == F.col("month_asof") + 1, F.lead("__state").over(w)))
    moves = [(a, b) for a in LEAVING for b in STATES]
    counts = rows.groupBy(*by).agg(*[F.count_if((F.col("__state") == a) & (F.col("__next") == b)).alias(f"__{a}_{b}") for a, b in moves])

    def monthly(a: str, b: str) -> Column:
        left = sum((F.col(f"__{a}_{s}") for s in STATES), F.lit(0))
        return F.when(left > 0, F.col(f"__{a}_{b}") / left).otherwise(float(a == b))

    def onward(share: Column, _) -> Column:
        arriving = {b: sum((share[a] * F.col(f"__rate_{a}_{b}") for a in LEAVING), F.lit(0.0)) for b in STATES}
        return F.struct(*[(arriving[b] if b in LEAVING else share[b] + arriving[b]).alias(b) for b in STATES])

    rated = counts.withColumns({f"__rate_{a}_{b}": monthly(a, b) for a, b in moves})
    later = {a: F.aggregate(F.sequence(F.lit(1), F.lit(months)), F.struct(*[F.lit(float(a == s)).alias(s) for s in STATES]), onward) for a in LEAVING}
    later = rated.withColumns({f"__later_{a}": shares for a, shares in later.items()})
    lines = [
        F.struct(
            F.lit(a).alias("from_state"),
            F.lit(b).alias("to_state"),
            F.col(f"__{a}_{b}").alias("n_transitions"),
            F.col(f"__rate_{a}_{b}").alias("monthly_rate"),
            F.col(f"__later_{a}")[b].alias(f"rate_{months}m"),
        )
        for a, b in moves
    ]
    return later.select(*by, F.inline(F.array(*lines)))


def book_as_known(versions: DataFrame) -> DataFrame:
    """Loans, balance and graduations of every month as known at the start of each calendar quarter.

    ``versions`` holds every row as it arrived. A version is in force from the
    first quarter that starts after its arrival until the first that starts after
    the next version's, so each is read once, whatever the number of quarters: it
    adds to the first date's change and takes off the second's. Copies of a
    version are never in force. Months without rows known at a date have none there.
    """

    def quarter_after(c) -> Column:
        return F.add_months(F.date_trunc("quarter", c), 3)

    newer = F.lead("loaded_at").over(Window.partitionBy("loan_id", "month_asof").orderBy("loaded_at"))
    money = F.coalesce(F.col("balance"), F.lit(0.0)).cast("decimal(28,9)")  # taken off again exactly
    dated = versions.select(
        "scenario_name", "month_asof", money.alias("balance"), "graduated_this_month", quarter_after("loaded_at").alias("since"), quarter_after(newer).alias("until")
    ).where("until is null or since < until")
    both = F.array(F.struct(F.col("since").alias("known_at"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("known_at"), F.lit(-1).alias("sign")))
    changes = dated.select("*", F.inline(both)).where("known_at is not null").groupBy("known_at", "scenario_name", "month_asof").agg(
        F.sum("sign").alias("n_loans"),
        F.sum(F.when(F.col("sign") > 0, F.col("balance")).otherwise(-F.col("balance"))).alias("balance"),
        F.sum(F.col("sign") * F.col("graduated_this_month")).alias("n_graduated"),
    )
    # from here on a few rows for each month and quarter
    group = Window.partitionBy("scenario_name", "month_asof").orderBy("known_at")
    known = changes.select(
        "scenario_name",
        "month_asof",
        *[F.sum(c).over(group).alias(c) for c in ("n_loans", "balance", "n_graduated")],
        "known_at",
        F.coalesce(F.add_months(F.lead("known_at").over(group), -3), F.max("known_at").over(Window.partitionBy())).alias("until"),
    )
    quarters = F.sequence("known_at", "until", F.expr("interval 3 months"))
    return known.where("n_loans > 0").select(
        F.explode(quarters).alias("known_at"), "scenario_name", "month_asof", "n_loans", F.col("balance").cast("double").alias("balance"), "n_graduated"
    )


BOOK_LEVELS = ("scenario_name", "product", "introducer", "origination_month")


def book_totals(book: DataFrame, levels: Sequence[str] = BOOK_LEVELS) -> DataFrame:
    """Monthly loans, balance and late loans for every combination of ``levels``, grand total included.

    ``level`` names the columns that a row is broken down by; the others are null
    there, while a null in a column that ``level`` names is a group of its own.
    Rows are added up once at the finest level, and all others from those sums.
    """
    levels = list(levels)
    finest = book.groupBy("month_asof", *levels).agg(F.count(F.lit(1)).alias("n_loans"), F.sum("balance").alias("balance"), F.sum("dpd30").alias("n_late"))
    sets = [["month_asof", *chosen] for k in range(len(levels) + 1) for chosen in combinations(levels, k)]
    named = F.concat_ws("+", *[F.when(F.grouping(c) == 0, c) for c in levels])
    totals = finest.groupingSets(sets, "month_asof", *levels).agg(
        named.alias("level"), F.sum("n_loans").alias("n_loans"), F.coalesce(F.sum("balance"), F.lit(0.0)).alias("balance"), F.sum("n_late").alias("n_late")
    )
    return totals.select("month_asof", F.when(F.col("level") == "", "all").otherwise(F.col("level")).alias("level"), *levels, "n_loans", "balance", "n_late")


PANEL_RULES = ("loan_unknown", "borrower_unknown", "terms_differ", "month_mismatch", "month_gap", "row_after_exit")
LOAN_RULES = ("loan_without_panel", "scenario_changes")
_TERMS = ("customer_id", "product", "term_months", "apr", "origination_month")


def integrity_violations(panel: DataFrame, loans: DataFrame, borrowers: DataFrame) -> DataFrame:
    """The keys that break a rule between panel, loans and borrowers: rule, loan_id, month_asof.

    A panel row may break several rules. The two rules about whole loans leave
    ``month_asof`` null.
    """
    w = Window.partitionBy("loan_id").orderBy("month_asof")
    terms = loans.select("loan_id", F.struct(*_TERMS).alias("__loan"))
    pairs = panel.select("loan_id", "customer_id").distinct()
    # loans whose rows name an unknown customer, each with those customers
    strangers = pairs.join(borrowers.select("customer_id"), "customer_id", "left_anti").groupBy("loan_id").agg(
        F.collect_set("customer_id").alias("__strangers")
    )
    rows = panel.withColumns(
        {
            "__before": F.lag("month_asof").over(w),
            "__left": F.max(F.greatest("graduated_this_month", "closed_this_month")).over(w.rowsBetween(Window.unboundedPreceding, -1)),
        }
    ).join(terms, "loan_id", "left").join(strangers, "loan_id", "left")
    same_terms = F.struct(*_TERMS).eqNullSafe(F.col("__loan"))
    broken = {
        "loan_unknown": F.col("__loan").isNull(),
        "borrower_unknown": F.array_contains("__strangers", F.col("customer_id")),
        "terms_differ": F.col("__loan").isNotNull() & ~same_terms,
        "month_mismatch": F.col("month_asof") != F.col("origination_month") + F.col("loan_age_month"),
        "month_gap": F.col("__before") != F.col("month_asof") - 1,
        "row_after_exit": F.col("__left") == 1,
    }
    rules = F.array_compact(F.array(*[F.when(broken[r], F.lit(r)) for r in PANEL_RULES]))
    of_rows = rows.select(F.explode(rules).alias("rule"), "loan_id", "month_asof")
    scenarios = panel.groupBy("loan_id").agg((F.min("scenario_name") != F.max("scenario_name")).alias("__changes"))
    no_month = F.lit(None).cast("int").alias("month_asof")
    absent = loans.join(scenarios, "loan_id", "left_anti").select(F.lit("loan_without_panel").alias("rule"), "loan_id", no_month)
    changed = scenarios.where("__changes").select(F.lit("scenario_changes").alias("rule"), "loan_id", no_month)
    return of_rows.unionByName(absent).unionByName(changed)


def count_violations(violations: DataFrame) -> DataFrame:
    """Violations per rule, 0 for a rule that nothing breaks."""
    rules = violations.sparkSession.createDataFrame([(r,) for r in PANEL_RULES + LOAN_RULES], "rule string")
    counts = violations.groupBy("rule").agg(F.count(F.lit(1)).alias("__n"))
    return rules.join(counts, "rule", "left").select("rule", F.coalesce("__n", F.lit(0)).cast("long").alias("violations"))
