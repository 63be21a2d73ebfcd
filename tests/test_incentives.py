import math

import pytest

from lendscope.operators import incentives
from lendscope.plans import incentives as jobs
from tests.helpers import assert_same

CASES = [
    (jobs.plan_review, jobs.PLAN_REVIEW_SQL),
    (jobs.plan_profit_distribution, jobs.PLAN_PROFIT_DISTRIBUTION_SQL),
    (jobs.plan_tradeoff_curve, jobs.PLAN_TRADEOFF_CURVE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_incentive_jobs_match_sql(spark, sf_dir, odd_dir, job, sql, which):
    folder = sf_dir if which == "sf" else odd_dir
    assert_same(job(spark, folder), folder, sql, rel=1e-7, abs_tol=1e-6)


def test_default_plan_example(spark):
    plans = spark.createDataFrame([(1, None, None, None, None)], "plan_id long, uplift_pct int, incentive_bps int, loss_delta_bps int, avg_loan double")
    r = incentives.score_plans(plans).collect()[0]
    assert (r["originations"], r["profit"], r["sigma"]) == (1320, 301400.0, 145000.0)
    assert r["p10"] == pytest.approx(115568.0)
    assert r["prob_loss"] == pytest.approx(0.018826, abs=1e-6)
    assert r["decision"] == "Proceed"


def test_guardrails(spark):
    plans = spark.createDataFrame(
        [(1, 10, 150, 25, 20000.0), (2, 10, 150, 100, 20000.0), (3, 0, 0, 0, 5000.0)],
        "plan_id long, uplift_pct int, incentive_bps int, loss_delta_bps int, avg_loan double",
    )
    got = {r["plan_id"]: r["decision"] for r in incentives.score_plans(plans).collect()}
    assert got[1] == "Adjust"  # only the incentive limit is broken
    assert got[2] == "Hold"  # two limits broken
    assert got[3] == "Hold"  # a loss-making plan breaks the downside limits


def test_distribution_is_symmetric_and_sums(spark):
    plans = spark.createDataFrame([(7, 5, 40, 30, 20000.0)], "plan_id long, uplift_pct int, incentive_bps int, loss_delta_bps int, avg_loan double")
    rows = sorted(incentives.profit_distribution(plans).collect(), key=lambda r: r["bin"])
    draws = [r["expected_draws"] for r in rows]
    assert sum(draws) == pytest.approx(1200 * (1 - 2 * (1 - 0.9999683)), abs=1e-3)
    for k in range(20):
        assert draws[k] == pytest.approx(draws[39 - k], abs=1200 * 7.5e-8 * 2)
    # exact normal CDF as a cross-check of the approximation
    mid = 0.5 * (1 + math.erf(0.2 / math.sqrt(2))) - 0.5
    assert draws[20] == pytest.approx(1200 * mid, abs=1e-4)
