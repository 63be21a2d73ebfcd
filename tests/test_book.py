"""The loan book over time: roll-forward, life table, integrity and vintage losses."""

import datetime

import pytest

from lendscope.operators import book
from lendscope.plans import book as jobs
from lendscope.plans import loss
from lendscope.sources.tables import SCHEMAS
from tests.helpers import assert_same

CASES = [
    (jobs.balances_rolled_forward, jobs.BALANCES_ROLLED_FORWARD_SQL),
    (jobs.graduations_by_age, jobs.GRADUATIONS_BY_AGE_SQL),
    (jobs.panel_checked, jobs.PANEL_CHECKED_SQL),
    (jobs.loans_rolled, jobs.LOANS_ROLLED_SQL),
    (jobs.book_at_quarters, jobs.BOOK_AT_QUARTERS_SQL),
    (jobs.totals_by_level, jobs.TOTALS_BY_LEVEL_SQL),
    (loss.monthly_losses_by_vintage, loss.MONTHLY_LOSSES_BY_VINTAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_job_matches_sql(spark, sf_dir, odd_dir, job, sql, which):
    folder = sf_dir if which == "sf" else odd_dir
    assert_same(job(spark, folder), folder, sql, rel=1e-8, abs_tol=1e-6)


def _row(table, **values):
    return tuple(values.get(f.name) for f in SCHEMAS[table].fields)


def _month(loan, month, **values):
    known = dict(
        scenario_name="base", loan_id=loan, customer_id=1, product="auto", month_asof=month, loan_age_month=month, origination_month=0,
        term_months=24, apr=0.1, balance=100.0, graduated_this_month=0, closed_this_month=0, loaded_at=datetime.datetime(2024, 1, 1),
    )
    return _row("loan_months", **(known | values))


def test_each_rule_finds_its_made_up_violation(spark):
    loans = spark.createDataFrame(
        [_row("loans", loan_id=i, customer_id=1, product="auto", term_months=24, orig_balance=100.0, apr=0.1, origination_month=0) for i in (1, 2, 3, 5)],
        SCHEMAS["loans"],
    )
    borrowers = spark.createDataFrame([_row("borrowers", customer_id=1)], SCHEMAS["borrowers"])
    panel = spark.createDataFrame(
        [
            _month(1, 1), _month(1, 2, graduated_this_month=1), _month(1, 4),  # a gap, and a row after graduation
            _month(2, 1, apr=0.2), _month(2, 2, scenario_name="stress"),
            _month(3, 1, customer_id=9), _month(3, 2, loan_age_month=3),
            _month(4, 1),  # not in the loan table
        ],
        SCHEMAS["loan_months"],
    )
    counts = {r["rule"]: r["violations"] for r in book.count_violations(book.integrity_violations(panel, loans, borrowers)).collect()}
    assert counts == {
        "loan_unknown": 1, "borrower_unknown": 1, "terms_differ": 2, "month_mismatch": 1, "month_gap": 1, "row_after_exit": 1,
        "loan_without_panel": 1, "scenario_changes": 1,
    }


def test_life_table_of_a_known_book(spark):
    """Made-up loans: 10, 8 and 4 at risk at ages 1 to 3, of which 1, 2 and 0 graduate."""
    rows = [_month(i, age, graduated_this_month=int(i < gone)) for age, n, gone in ((1, 10, 1), (2, 8, 2), (3, 4, 0)) for i in range(n)]
    table = book.graduation_life_table(spark.createDataFrame(rows, SCHEMAS["loan_months"])).orderBy("loan_age_month").collect()
    assert [(r["n_at_risk"], r["n_graduated"]) for r in table] == [(10, 1), (8, 2), (4, 0)]
    assert [r["survival"] for r in table] == pytest.approx([0.9, 0.675, 0.675])


def test_roll_rates_follow_the_monthly_rates(spark):
    # nine loans stay current, one graduates; a gap in the months is no move
    rows = [_row("loan_months", scenario_name="s", product=" p ", loan_id=i, month_asof=m, graduated_this_month=int(i == 0 and m == 2), closed_this_month=0, dpd30=0)
            for i in range(10) for m in (1, 2, 4)]
    rates = {(r["from_state"], r["to_state"]): r for r in book.roll_rates(spark.createDataFrame(rows, SCHEMAS["loan_months"])).collect()}
    assert len(rates) == 8 and rates["current", "current"]["product"] == " p "
    assert [rates["current", s]["n_transitions"] for s in book.STATES] == [9, 0, 1, 0]
    assert [rates["current", s]["rate_12m"] for s in book.STATES] == pytest.approx([0.9**12, 0, 1 - 0.9**12, 0])
    assert [rates["late", s]["monthly_rate"] for s in book.STATES] == [0, 1, 0, 0] == [rates["late", s]["rate_12m"] for s in book.STATES]


def test_later_arrivals_leave_past_views_unchanged(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/loan_months.parquet")
    whole = {tuple(r) for r in book.book_as_known(raw).where("known_at <= '2023-07-01'").collect()}
    early = {tuple(r) for r in book.book_as_known(raw.where("loaded_at < '2023-07-01'").union(raw.where("loaded_at < '2022-09-01'"))).collect()}
    assert whole == early and whole


def test_totals_of_a_missing_introducer_differ_from_subtotals(spark):
    rows = [_row("loan_months", month_asof=1, scenario_name="s", product="p", introducer=i, origination_month=0, balance=b, dpd30=1) for i, b in ((None, 5.0), ("x", None))]
    totals = book.book_totals(spark.createDataFrame(rows, SCHEMAS["loan_months"]))
    assert sorted((r["introducer"] or "", r["balance"]) for r in totals.where("level = 'introducer'").collect()) == [("", 5.0), ("x", 0.0)]
    assert [(r["introducer"], r["n_loans"]) for r in totals.where("level = 'all'").collect()] == [(None, 2)]
    assert totals.count() == 8 + 8 * 2
