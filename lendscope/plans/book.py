"""Jobs on the loan book over time: roll-forward, life table, roll rates, past views, totals, integrity before a retention run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators import book
from lendscope.operators.clean import standardise_introducer
from lendscope.operators.panel import current_panel
from lendscope.plans.cleaning import PANEL_SQL, standardise_sql
from lendscope.session import new_work_dir
from lendscope.sources.tables import read_table


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_panel(read_table(spark, data_dir, "loan_months"))


def balances_rolled_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    return book.balance_rollforward(_panel(spark, data_dir), read_table(spark, data_dir, "loans"))


def graduations_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return book.graduation_life_table(_panel(spark, data_dir))


def loans_rolled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly moves between current, late, graduated and closed, and where loans stand a year on."""
    return book.roll_rates(_panel(spark, data_dir))


def book_at_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's book as it was known when each quarter began, to see what late and restated rows changed."""
    return book.book_as_known(read_table(spark, data_dir, "loan_months"))


def totals_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals of running loans at every level of scenario, product, introducer and vintage."""
    running = _panel(spark, data_dir).where("graduated_this_month = 0 and closed_this_month = 0")
    return book.book_totals(running.withColumn("introducer", standardise_introducer("introducer")))


def panel_checked(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the keys that break a rule between panel, loans and borrowers, and count them per rule."""
    out_dir = out_dir or new_work_dir(spark, "panel-integrity")
    loans, borrowers = read_table(spark, data_dir, "loans"), read_table(spark, data_dir, "borrowers")
    book.integrity_violations(_panel(spark, data_dir), loans, borrowers).write.mode("overwrite").parquet(f"{out_dir}/violations")
    return book.count_violations(spark.read.parquet(f"{out_dir}/violations"))


# Reference SQL (DuckDB).

BALANCES_ROLLED_FORWARD_SQL = f"""WITH {PANEL_SQL}
, f AS (
  SELECT p.*, coalesce(
      last_value(balance IGNORE NULLS) OVER (PARTITION BY loan_id ORDER BY month_asof ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
      first_value(balance IGNORE NULLS) OVER (PARTITION BY loan_id ORDER BY month_asof ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
      0e0) AS b
  FROM panel p),
c AS (SELECT *, CASE WHEN graduated_this_month = 1 OR closed_this_month = 1 THEN 0e0 ELSE b END AS closing FROM f),
o AS (
  SELECT c.*, coalesce(lag(closing) OVER (PARTITION BY c.loan_id ORDER BY month_asof), 0e0) AS opening,
         CASE WHEN row_number() OVER (PARTITION BY c.loan_id ORDER BY month_asof) = 1 THEN coalesce(l.orig_balance, b) ELSE 0e0 END AS lent
  FROM c LEFT JOIN loans l ON c.loan_id = l.loan_id),
g AS (SELECT *, CASE WHEN graduated_this_month = 1 THEN opening + lent - closing ELSE 0e0 END AS gone FROM o)
SELECT scenario_name, product, month_asof, sum(opening) AS opening_balance, sum(lent) AS originated,
       sum(opening + lent - gone - closing) AS repaid, sum(gone) AS graduated, sum(closing) AS closing_balance
FROM g GROUP BY scenario_name, product, month_asof
"""

GRADUATIONS_BY_AGE_SQL = f"""WITH {PANEL_SQL}
, a AS (
  SELECT scenario_name, product, loan_age_month, count(*) AS n_at_risk, CAST(sum(graduated_this_month) AS BIGINT) AS n_graduated
  FROM panel GROUP BY ALL)
SELECT *, n_graduated / n_at_risk AS hazard,
       product(1 - n_graduated / n_at_risk) OVER (PARTITION BY scenario_name, a.product ORDER BY loan_age_month) AS survival
FROM a
"""

PANEL_CHECKED_SQL = f"""WITH {PANEL_SQL}
, p AS (
  SELECT *, lag(month_asof) OVER w AS before,
         max(greatest(graduated_this_month, closed_this_month)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gone
  FROM panel WINDOW w AS (PARTITION BY loan_id ORDER BY month_asof))
SELECT 'loan_unknown' AS rule, count(*) AS violations FROM p WHERE loan_id NOT IN (SELECT loan_id FROM loans)
UNION ALL SELECT 'borrower_unknown', count(*) FROM p WHERE customer_id NOT IN (SELECT customer_id FROM borrowers)
UNION ALL SELECT 'terms_differ', count(*) FROM p JOIN loans l USING (loan_id)
  WHERE p.customer_id <> l.customer_id OR p.product <> l.product OR p.term_months <> l.term_months
     OR p.apr <> l.apr OR p.origination_month <> l.origination_month
UNION ALL SELECT 'month_mismatch', count(*) FROM p WHERE month_asof <> origination_month + loan_age_month
UNION ALL SELECT 'month_gap', count(*) FROM p WHERE before <> month_asof - 1
UNION ALL SELECT 'row_after_exit', count(*) FROM p WHERE gone = 1
UNION ALL SELECT 'loan_without_panel', count(*) FROM loans WHERE loan_id NOT IN (SELECT loan_id FROM panel)
UNION ALL SELECT 'scenario_changes', count(*)
  FROM (SELECT loan_id FROM panel GROUP BY loan_id HAVING count(DISTINCT scenario_name) > 1)
"""

LOANS_ROLLED_SQL = f"""WITH RECURSIVE {PANEL_SQL}
, st AS (
  SELECT scenario_name, product, loan_id, month_asof,
         CASE WHEN graduated_this_month = 1 THEN 'graduated' WHEN closed_this_month = 1 THEN 'closed'
              WHEN dpd30 = 1 THEN 'late' ELSE 'current' END AS s
  FROM panel),
mv AS (
  SELECT a.scenario_name, a.product, a.s AS f, b.s AS t, count(*) AS n
  FROM st a JOIN st b ON a.loan_id = b.loan_id AND b.month_asof = a.month_asof + 1 WHERE a.s IN ('current', 'late') GROUP BY ALL),
grid AS (
  SELECT * FROM (SELECT DISTINCT scenario_name, product FROM panel), (VALUES ('current'), ('late')) x(f),
                (VALUES ('current'), ('late'), ('graduated'), ('closed')) y(t)),
rt AS (
  SELECT g.*, coalesce(n, 0) AS n, sum(coalesce(n, 0)) OVER (PARTITION BY g.scenario_name, g.product, g.f) AS tot
  FROM grid g LEFT JOIN mv USING (scenario_name, product, f, t)),
m AS (SELECT scenario_name, product, f, t, n, CASE WHEN tot > 0 THEN n / tot ELSE (f = t)::INT::DOUBLE END AS r FROM rt),
ends AS (
  SELECT scenario_name, product, f, t, r FROM m
  UNION ALL SELECT DISTINCT scenario_name, product, x, x, 1e0 FROM m, (VALUES ('graduated'), ('closed')) v(x)),
walk AS (
  SELECT scenario_name, product, f, t, r, 1 AS k FROM ends
  UNION ALL
  SELECT scenario_name, product, f, t, sum(r), any_value(k) FROM (
    SELECT w.scenario_name, w.product, w.f, e.t, w.r * e.r AS r, w.k + 1 AS k
    FROM walk w JOIN ends e ON w.scenario_name = e.scenario_name AND w.product = e.product AND w.t = e.f WHERE w.k < 12)
  GROUP BY scenario_name, product, f, t)
SELECT m.scenario_name, m.product, m.f AS from_state, m.t AS to_state, m.n::BIGINT AS n_transitions, m.r AS monthly_rate,
       coalesce(w.r, 0) AS rate_12m
FROM m LEFT JOIN walk w ON w.k = 12 AND m.scenario_name = w.scenario_name AND m.product = w.product AND m.f = w.f AND m.t = w.t
"""

BOOK_AT_QUARTERS_SQL = """WITH span AS (
  SELECT date_trunc('quarter', min(loaded_at)) + INTERVAL 3 MONTH AS lo, date_trunc('quarter', max(loaded_at)) + INTERVAL 3 MONTH AS hi
  FROM loan_months),
dates AS (SELECT unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 3 MONTH)) AS d FROM span),
known AS (
  SELECT d, l.* FROM dates JOIN loan_months l ON l.loaded_at < d
  QUALIFY row_number() OVER (PARTITION BY d, loan_id, month_asof ORDER BY loaded_at DESC) = 1)
SELECT d::DATE AS known_at, scenario_name, month_asof, count(*) AS n_loans, coalesce(sum(balance), 0e0) AS balance,
       sum(graduated_this_month)::BIGINT AS n_graduated
FROM known GROUP BY ALL
"""

TOTALS_BY_LEVEL_SQL = f"""WITH {PANEL_SQL}
, r AS (
  SELECT month_asof, scenario_name, product, {standardise_sql('introducer')} AS introducer, origination_month, balance, dpd30
  FROM panel WHERE graduated_this_month = 0 AND closed_this_month = 0)
SELECT month_asof,
       coalesce(nullif(concat_ws('+', CASE WHEN grouping(scenario_name) = 0 THEN 'scenario_name' END,
         CASE WHEN grouping(product) = 0 THEN 'product' END, CASE WHEN grouping(introducer) = 0 THEN 'introducer' END,
         CASE WHEN grouping(origination_month) = 0 THEN 'origination_month' END), ''), 'all') AS level,
       scenario_name, product, introducer, origination_month, count(*) AS n_loans, coalesce(sum(balance), 0e0) AS balance,
       sum(dpd30)::BIGINT AS n_late
FROM r GROUP BY month_asof, CUBE (scenario_name, product, introducer, origination_month)
"""
