"""Credit-loss stress jobs over exposures, rate lookups, timing curve and scenarios.

Each job reads the input tables from ``data_dir`` and returns a DataFrame.
``loss_stress_report`` is the full job: it checks the inputs, quarantines
exposures the engine cannot value, and publishes the product report, the
monthly report and one headline record per scenario.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendscope.operators import contracts, loss
from lendscope.session import new_work_dir
from lendscope.sources.stage import read_kpi_json, read_report_csv, write_kpi_json, write_report_csv
from lendscope.sources.tables import read_table

HORIZON_MONTHS = 36
HORIZON_YEARS = 1.0


def _read(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def _segments(spark: SparkSession, data_dir: str) -> DataFrame:
    exposures, pd_rates, lgd_rates, scenarios = _read(spark, data_dir, "exposures", "pd_rates", "lgd_rates", "stress_scenarios")
    return loss.stressed_segments(loss.attach_rates(exposures, pd_rates, lgd_rates), scenarios, HORIZON_YEARS)


def _scenario_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    timing, scenarios = _read(spark, data_dir, "default_timing", "stress_scenarios")
    return loss.accelerate_timing(loss.expand_timing(timing, HORIZON_MONTHS), scenarios, HORIZON_MONTHS)


def rates_attached(spark: SparkSession, data_dir: str) -> DataFrame:
    exposures, pd_rates, lgd_rates = _read(spark, data_dir, "exposures", "pd_rates", "lgd_rates")
    return loss.attach_rates(exposures, pd_rates, lgd_rates).select(
        "exposure_id", "product", "risk_tier", loss.PD, loss.LGD, "missing_pd", "missing_lgd"
    )


def scenarios_selected(spark: SparkSession, data_dir: str, names: Sequence[str] = ("base", "severe_downturn", "mild_recession")) -> DataFrame:
    (scenarios,) = _read(spark, data_dir, "stress_scenarios")
    return loss.select_scenarios(scenarios, names)


def exposure_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    exposures, pd_rates, lgd_rates, scenarios = _read(spark, data_dir, "exposures", "pd_rates", "lgd_rates", "stress_scenarios")
    return loss.expected_loss_by_exposure(loss.attach_rates(exposures, pd_rates, lgd_rates), scenarios, HORIZON_YEARS)


def product_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance, expected loss, default balance and count per product under every stress scenario.

    The valid exposures are summed to (product, risk tier) segments before the
    scenarios are attached, so the scenario fan-out multiplies segments, not
    exposures.
    """
    return loss.loss_by_product(_segments(spark, data_dir))


def stress_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far default rates may rise under each scenario before the loss rate reaches its guardrail."""
    exposures, pd_rates, lgd_rates, scenarios = _read(spark, data_dir, "exposures", "pd_rates", "lgd_rates", "stress_scenarios")
    return loss.pd_stress_limit(loss.attach_rates(exposures, pd_rates, lgd_rates), scenarios)


def timing_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    (timing,) = _read(spark, data_dir, "default_timing")
    return loss.expand_timing(timing, HORIZON_MONTHS)


def timing_by_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scenario_curve(spark, data_dir)


def monthly_losses_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return loss.allocate_losses(_segments(spark, data_dir), _scenario_curve(spark, data_dir))


def monthly_losses_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each origination vintage's loss and default count per month since origination, under every scenario."""
    exposures, pd_rates, lgd_rates, scenarios = _read(spark, data_dir, "exposures", "pd_rates", "lgd_rates", "stress_scenarios")
    attached = loss.attach_rates(exposures, pd_rates, lgd_rates)
    segments = loss.stressed_segments(attached, scenarios, HORIZON_YEARS, also_by=["vintage_month"])
    return loss.allocate_losses(segments, _scenario_curve(spark, data_dir), by="vintage_month")


def portfolio_loss_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return loss.loss_total(_segments(spark, data_dir))


def portfolio_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return loss.loss_curve(_segments(spark, data_dir), _scenario_curve(spark, data_dir))


KPI_SCHEMA = T.StructType(
    [
        T.StructField("scenario_name", T.StringType()),
        T.StructField("total_balance", T.DoubleType()),
        T.StructField("total_expected_loss", T.DoubleType()),
        T.StructField("loss_rate", T.DoubleType()),
        T.StructField("expected_default_balance", T.DoubleType()),
        T.StructField("expected_default_count", T.DoubleType()),
    ]
)

PRODUCT_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("scenario_name", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("balance", T.DoubleType()),
        T.StructField("expected_loss", T.DoubleType()),
        T.StructField("expected_default_balance", T.DoubleType()),
        T.StructField("expected_defaults_count", T.DoubleType()),
        T.StructField("loss_rate", T.DoubleType()),
    ]
)


def loss_kpis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Headline record per scenario, written as JSON and read back."""
    out_dir = out_dir or new_work_dir(spark, "loss-kpi")
    path = write_kpi_json(loss.kpi_record(_segments(spark, data_dir)), f"{out_dir}/kpi")
    return read_kpi_json(spark, path, KPI_SCHEMA)


def portfolio_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return contracts.validate_portfolio(*_read(spark, data_dir, "exposures"))


def rate_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return contracts.validate_rates(*_read(spark, data_dir, "pd_rates", "lgd_rates"))


def timing_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return contracts.validate_timing(*_read(spark, data_dir, "default_timing"))


def scenario_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return contracts.validate_scenarios(*_read(spark, data_dir, "stress_scenarios"))


def loss_stress_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scenario_names: Sequence[str] | None = None,
    horizon_months: int = HORIZON_MONTHS,
    horizon_years: float = HORIZON_YEARS,
    strict: bool = True,
) -> DataFrame:
    """The credit-loss stress job.

    1. Check the lookup tables and the curve; every failed rule is written to
       ``checks/`` and, in strict mode, raised together.
    2. Quarantine exposures that break a portfolio rule or have no rate,
       with the rule they broke.
    3. Publish the product report, the monthly report over the horizon and
       one headline JSON record per scenario.

    Returns the product report as published.
    """
    out_dir = out_dir or new_work_dir(spark, "loss-report")
    exposures, pd_rates, lgd_rates, timing, scenarios = _read(
        spark, data_dir, "exposures", "pd_rates", "lgd_rates", "default_timing", "stress_scenarios"
    )
    checks = (
        contracts.validate_rates(pd_rates, lgd_rates)
        .unionByName(contracts.validate_timing(timing))
        .unionByName(contracts.validate_scenarios(scenarios))
        .unionByName(contracts.validate_portfolio(exposures))
    )
    checks.write.mode("overwrite").parquet(f"{out_dir}/checks")
    lookup_checks = spark.read.parquet(f"{out_dir}/checks").where(F.col("table_name") != "exposures")
    if strict:
        contracts.raise_on_violations(lookup_checks)
    if scenario_names:
        missing = loss.select_scenarios(scenarios, scenario_names).where(~F.col("found")).collect()
        if missing:
            raise ValueError(f"unknown stress scenarios: {[r['scenario_name'] for r in missing]}")
        scenarios = scenarios.where(F.col("scenario_name").isin(list(scenario_names)))

    attached = loss.attach_rates(exposures, pd_rates, lgd_rates)
    loss.quarantined_exposures(attached).write.mode("overwrite").parquet(f"{out_dir}/quarantine")

    segments = loss.stressed_segments(attached, scenarios, horizon_years)
    # segments are (scenario x product x tier) rows: tiny, reused by three reports
    segments.write.mode("overwrite").parquet(f"{out_dir}/segments")
    segments = spark.read.parquet(f"{out_dir}/segments")

    curve = loss.accelerate_timing(loss.expand_timing(timing, horizon_months), scenarios, horizon_months)
    monthly = loss.allocate_losses(segments, curve).orderBy("scenario_name", "months_since_origination", "product")
    write_report_csv(monthly, f"{out_dir}/loss_by_month_product")
    write_kpi_json(loss.kpi_record(segments), f"{out_dir}/kpi")
    product = loss.loss_by_product(segments).orderBy("scenario_name", F.col("expected_loss").desc(), "product")
    write_report_csv(product, f"{out_dir}/loss_by_product")
    return read_report_csv(spark, f"{out_dir}/loss_by_product", PRODUCT_REPORT_SCHEMA)


# Reference SQL (DuckDB, tables as views under their names) stating what the jobs return.

_VALID_STRESSED_SQL = """
WITH pd AS (
  SELECT product, risk_tier, max(annual_probability_of_default) AS pd
  FROM pd_rates WHERE annual_probability_of_default IS NOT NULL GROUP BY product, risk_tier),
lgd AS (
  SELECT product, max(base_loss_given_default) AS lgd
  FROM lgd_rates WHERE base_loss_given_default IS NOT NULL GROUP BY product),
sc AS (
  SELECT scenario_name, min(probability_of_default_multiplier) AS pdm,
         min(loss_given_default_multiplier) AS lgdm, min(timing_acceleration) AS acc
  FROM stress_scenarios GROUP BY scenario_name),
v AS (
  SELECT e.exposure_id, e.product, e.vintage_month, e.balance, e.average_loan_size, pd.pd, lgd.lgd
  FROM exposures e
  JOIN pd ON e.product = pd.product AND e.risk_tier = pd.risk_tier
  JOIN lgd ON e.product = lgd.product
  WHERE e.balance >= 0 AND e.average_loan_size > 0),
x AS (
  SELECT sc.scenario_name, v.*,
         least(greatest(v.pd * sc.pdm, 0), 1) AS pd_s,
         least(greatest(v.lgd * sc.lgdm, 0), 1) AS lgd_s
  FROM v CROSS JOIN sc),
y AS (
  SELECT *, least(greatest(pd_s * 1e0, 0), 1) AS pd_h FROM x),
z AS (
  SELECT scenario_name, exposure_id, product, vintage_month, balance, pd_s, lgd_s, pd_h,
         balance * pd_h AS dbal, balance * pd_h * lgd_s AS el,
         balance * pd_h / average_loan_size AS dcnt
  FROM y)
"""

_CURVE_SQL = """
, raw_months AS (
  SELECT unnest(generate_series(month_start, least(month_end, 36))) AS m,
         share_of_defaults / (least(month_end, 36) - month_start + 1) AS s
  FROM default_timing
  WHERE month_start >= 1 AND month_start <= 36 AND least(month_end, 36) >= month_start
    AND share_of_defaults IS NOT NULL),
curve AS (
  SELECT m, sum(s) AS s FROM raw_months GROUP BY m),
curve_n AS (
  SELECT m, s / (SELECT sum(s) FROM curve) AS s FROM curve)
"""

_MOVE_SQL = """
, moved AS (
  SELECT sc.scenario_name,
         CAST(least(greatest(round_even(m / sc.acc, 0), 1), 36) AS INTEGER) AS m, s
  FROM curve_n CROSS JOIN sc),
moved_sum AS (
  SELECT scenario_name, m, sum(s) AS s FROM moved GROUP BY scenario_name, m),
scurve AS (
  SELECT scenario_name, m, s / sum(s) OVER (PARTITION BY scenario_name) AS s FROM moved_sum)
"""

LOSS_BY_PRODUCT_SQL = _VALID_STRESSED_SQL + """
SELECT scenario_name, product, sum(balance) AS balance, sum(el) AS expected_loss,
       sum(dbal) AS expected_default_balance, sum(dcnt) AS expected_defaults_count,
       CASE WHEN sum(balance) = 0 THEN NULL ELSE sum(el) / sum(balance) END AS loss_rate
FROM z GROUP BY scenario_name, product
"""

LOSS_TOTAL_SQL = _VALID_STRESSED_SQL + """
SELECT scenario_name, sum(balance) AS balance, sum(el) AS expected_loss,
       sum(dbal) AS expected_default_balance, sum(dcnt) AS expected_defaults_count,
       CASE WHEN sum(balance) = 0 THEN NULL ELSE sum(el) / sum(balance) END AS loss_rate
FROM z GROUP BY scenario_name
"""

KPI_RECORD_SQL = _VALID_STRESSED_SQL + """
SELECT scenario_name, sum(balance) AS total_balance, sum(el) AS total_expected_loss,
       CASE WHEN sum(balance) = 0 THEN NULL ELSE sum(el) / sum(balance) END AS loss_rate,
       sum(dbal) AS expected_default_balance, sum(dcnt) AS expected_default_count
FROM z GROUP BY scenario_name
"""

EXPOSURE_LOSSES_SQL = _VALID_STRESSED_SQL + """
SELECT scenario_name, exposure_id, pd_s AS pd_annual_scn, lgd_s AS lgd_scn, pd_h AS pd_horizon,
       dbal AS expected_default_balance, el AS expected_loss,
       CASE WHEN isfinite(dcnt) THEN dcnt ELSE 0 END AS expected_defaults_count
FROM z
"""

TIMING_BY_MONTH_SQL = "WITH dummy AS (SELECT 1)" + _CURVE_SQL + """
SELECT CAST(m AS INTEGER) AS months_since_origination, s AS share FROM curve_n
"""

TIMING_BY_SCENARIO_SQL = _VALID_STRESSED_SQL + _CURVE_SQL + _MOVE_SQL + """
SELECT scenario_name, m AS months_since_origination, s AS share FROM scurve
"""

MONTHLY_LOSSES_BY_PRODUCT_SQL = _VALID_STRESSED_SQL + _CURVE_SQL + _MOVE_SQL + """
, per_product AS (
  SELECT scenario_name, product, sum(el) AS el, sum(dcnt) AS dcnt FROM z GROUP BY scenario_name, product)
SELECT p.scenario_name, c.m AS months_since_origination, p.product,
       p.el * c.s AS expected_loss_month, p.dcnt * c.s AS expected_defaults_count_month
FROM per_product p JOIN scurve c ON p.scenario_name = c.scenario_name
"""

MONTHLY_LOSSES_BY_VINTAGE_SQL = _VALID_STRESSED_SQL + _CURVE_SQL + _MOVE_SQL + """
, per_vintage AS (
  SELECT scenario_name, vintage_month, sum(el) AS el, sum(dcnt) AS dcnt FROM z GROUP BY scenario_name, vintage_month)
SELECT v.scenario_name, v.vintage_month, c.m AS months_since_origination,
       v.el * c.s AS expected_loss_month, v.dcnt * c.s AS expected_defaults_count_month
FROM per_vintage v JOIN scurve c ON v.scenario_name = c.scenario_name
"""

PORTFOLIO_LOSS_CURVE_SQL = _VALID_STRESSED_SQL + _CURVE_SQL + _MOVE_SQL + """
, tot AS (SELECT scenario_name, sum(el) AS el, sum(dcnt) AS dcnt FROM z GROUP BY scenario_name)
SELECT t.scenario_name, c.m AS months_since_origination,
       t.el * c.s AS expected_loss_month, t.dcnt * c.s AS expected_defaults_count_month
FROM tot t JOIN scurve c ON t.scenario_name = c.scenario_name
"""

RATES_ATTACHED_SQL = """
WITH pd AS (
  SELECT product, risk_tier, max(annual_probability_of_default) AS pd
  FROM pd_rates WHERE annual_probability_of_default IS NOT NULL GROUP BY product, risk_tier),
lgd AS (
  SELECT product, max(base_loss_given_default) AS lgd
  FROM lgd_rates WHERE base_loss_given_default IS NOT NULL GROUP BY product)
SELECT e.exposure_id, e.product, e.risk_tier,
       pd.pd AS annual_probability_of_default, lgd.lgd AS base_loss_given_default,
       CASE WHEN pd.pd IS NULL THEN 1 ELSE 0 END AS missing_pd,
       CASE WHEN lgd.lgd IS NULL THEN 1 ELSE 0 END AS missing_lgd
FROM exposures e
LEFT JOIN pd ON e.product = pd.product AND e.risk_tier = pd.risk_tier
LEFT JOIN lgd ON e.product = lgd.product
"""

SCENARIOS_SELECTED_SQL = """
WITH req(scenario_name) AS (VALUES ('base'), ('severe_downturn'), ('mild_recession')),
sc AS (
  SELECT scenario_name, min(probability_of_default_multiplier) AS pdm,
         min(loss_given_default_multiplier) AS lgdm, min(timing_acceleration) AS acc
  FROM stress_scenarios GROUP BY scenario_name)
SELECT r.scenario_name, sc.scenario_name IS NOT NULL AS found,
       sc.pdm AS probability_of_default_multiplier, sc.lgdm AS loss_given_default_multiplier,
       sc.acc AS timing_acceleration
FROM req r LEFT JOIN sc ON r.scenario_name = sc.scenario_name
"""

PORTFOLIO_CHECKS_SQL = """
SELECT 'balance_negative' AS rule, 'exposures' AS table_name, CAST(count(*) FILTER (WHERE balance < 0) AS BIGINT) AS violations FROM exposures
UNION ALL SELECT 'balance_null', 'exposures', CAST(count(*) FILTER (WHERE balance IS NULL) AS BIGINT) FROM exposures
UNION ALL SELECT 'average_loan_size_not_positive', 'exposures', CAST(count(*) FILTER (WHERE average_loan_size <= 0) AS BIGINT) FROM exposures
UNION ALL SELECT 'average_loan_size_null', 'exposures', CAST(count(*) FILTER (WHERE average_loan_size IS NULL) AS BIGINT) FROM exposures
UNION ALL SELECT 'exposure_id_repeated', 'exposures', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT)
  FROM (SELECT exposure_id, count(*) AS n FROM exposures GROUP BY exposure_id)
"""

RATE_CHECKS_SQL = """
SELECT 'pd_out_of_range' AS rule, 'pd_rates' AS table_name,
       CAST(count(*) FILTER (WHERE annual_probability_of_default < 0 OR annual_probability_of_default > 1) AS BIGINT) AS violations FROM pd_rates
UNION ALL SELECT 'pd_null', 'pd_rates', CAST(count(*) FILTER (WHERE annual_probability_of_default IS NULL) AS BIGINT) FROM pd_rates
UNION ALL SELECT 'key_repeated', 'pd_rates', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT)
  FROM (SELECT product, risk_tier, count(*) AS n FROM pd_rates GROUP BY product, risk_tier)
UNION ALL SELECT 'lgd_out_of_range', 'lgd_rates',
       CAST(count(*) FILTER (WHERE base_loss_given_default < 0 OR base_loss_given_default > 1) AS BIGINT) FROM lgd_rates
UNION ALL SELECT 'lgd_null', 'lgd_rates', CAST(count(*) FILTER (WHERE base_loss_given_default IS NULL) AS BIGINT) FROM lgd_rates
UNION ALL SELECT 'key_repeated', 'lgd_rates', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT)
  FROM (SELECT product, count(*) AS n FROM lgd_rates GROUP BY product)
"""

TIMING_CHECKS_SQL = """
SELECT 'month_start_not_positive' AS rule, 'default_timing' AS table_name,
       CAST(count(*) FILTER (WHERE month_start IS NULL OR month_start <= 0) AS BIGINT) AS violations FROM default_timing
UNION ALL SELECT 'month_end_before_start', 'default_timing', CAST(count(*) FILTER (WHERE month_end < month_start) AS BIGINT) FROM default_timing
UNION ALL SELECT 'share_null', 'default_timing', CAST(count(*) FILTER (WHERE share_of_defaults IS NULL) AS BIGINT) FROM default_timing
UNION ALL SELECT 'shares_do_not_sum_to_one', 'default_timing',
       CAST(CASE WHEN abs(coalesce(sum(share_of_defaults), 0) - 1) > 1.1e-5 THEN 1 ELSE 0 END AS BIGINT) FROM default_timing
"""

SCENARIO_CHECKS_SQL = """
SELECT 'pd_multiplier_not_positive' AS rule, 'stress_scenarios' AS table_name,
       CAST(count(*) FILTER (WHERE probability_of_default_multiplier IS NULL OR probability_of_default_multiplier <= 0) AS BIGINT) AS violations FROM stress_scenarios
UNION ALL SELECT 'lgd_multiplier_not_positive', 'stress_scenarios',
       CAST(count(*) FILTER (WHERE loss_given_default_multiplier IS NULL OR loss_given_default_multiplier <= 0) AS BIGINT) FROM stress_scenarios
UNION ALL SELECT 'acceleration_not_positive', 'stress_scenarios',
       CAST(count(*) FILTER (WHERE timing_acceleration IS NULL OR timing_acceleration <= 0) AS BIGINT) FROM stress_scenarios
UNION ALL SELECT 'scenario_repeated', 'stress_scenarios', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT)
  FROM (SELECT scenario_name, count(*) AS n FROM stress_scenarios GROUP BY scenario_name)
"""
