import pytest
from lendscope.plans import loss as jobs
from tests.helpers import assert_same

CASES = [
    (jobs.rates_attached, jobs.RATES_ATTACHED_SQL),
    (jobs.scenarios_selected, jobs.SCENARIOS_SELECTED_SQL),
    (jobs.exposure_losses, jobs.EXPOSURE_LOSSES_SQL),
    (jobs.timing_by_month, jobs.TIMING_BY_MONTH_SQL),
    (jobs.timing_by_scenario, jobs.TIMING_BY_SCENARIO_SQL),
    (jobs.monthly_losses_by_product, jobs.MONTHLY_LOSSES_BY_PRODUCT_SQL),
    (jobs.portfolio_loss_totals, jobs.LOSS_TOTAL_SQL),
    (jobs.portfolio_loss_curve, jobs.PORTFOLIO_LOSS_CURVE_SQL),
    (jobs.loss_kpis, jobs.KPI_RECORD_SQL),
    (jobs.loss_stress_report, jobs.LOSS_BY_PRODUCT_SQL),
    (jobs.product_losses, jobs.LOSS_BY_PRODUCT_SQL),
    (jobs.portfolio_checks, jobs.PORTFOLIO_CHECKS_SQL),
    (jobs.rate_checks, jobs.RATE_CHECKS_SQL),
    (jobs.timing_checks, jobs.TIMING_CHECKS_SQL),
    (jobs.scenario_checks, jobs.SCENARIO_CHECKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_loss_jobs_match_sql(spark, sf_dir, odd_dir, job, sql, which):
    folder = sf_dir if which == "sf" else odd_dir
    assert_same(job(spark, folder), folder, sql)


def _sample_tables(spark):
    # the five-segment sample portfolio with its published rates and curve
    exposures = spark.createDataFrame(
        [
            (1, "vehicle", "A", 120e6, 18000.0),
            (2, "vehicle", "B", 90e6, 15000.0),
            (3, "vehicle", "C", 60e6, 12000.0),
            (4, "mortgage", "A", 80e6, 250000.0),
            (5, "small_business", "B", 30e6, 40000.0),
        ],
        "exposure_id long, product string, risk_tier string, balance double, average_loan_size double",
    )
    pd_rates = spark.createDataFrame(
        [("vehicle", "A", 0.02), ("vehicle", "B", 0.05), ("vehicle", "C", 0.10), ("mortgage", "A", 0.01), ("small_business", "B", 0.07)],
        "product string, risk_tier string, annual_probability_of_default double",
    )
    lgd_rates = spark.createDataFrame(
        [("vehicle", 0.35), ("mortgage", 0.15), ("small_business", 0.45)], "product string, base_loss_given_default double"
    )
    scenarios = spark.createDataFrame(
        [("base", 1.0, 1.0, 1.0), ("mild_stress", 1.3, 1.1, 1.2), ("severe_stress", 1.8, 1.25, 1.5)],
        "scenario_name string, probability_of_default_multiplier double, loss_given_default_multiplier double, timing_acceleration double",
    )
    timing = spark.createDataFrame(
        [("a", 1, 3, 0.1), ("b", 4, 6, 0.2), ("c", 7, 12, 0.3), ("d", 13, 24, 0.3), ("e", 25, 36, 0.1)],
        "bucket string, month_start int, month_end int, share_of_defaults double",
    )
    return exposures, pd_rates, lgd_rates, scenarios, timing


RATED = "balance double, average_loan_size double, annual_probability_of_default double, base_loss_given_default double, missing_pd int, missing_lgd int"
SCENARIOS = "scenario_name string, probability_of_default_multiplier double, loss_given_default_multiplier double, timing_acceleration double"
