import math
import os

import pytest
from pyspark.sql import functions as F
from lendscope.plans import retention


@pytest.fixture(scope="module")
def out_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("retention"))


@pytest.fixture(scope="module")
def book(spark, sf_dir, out_dir):
    return retention.score_book(spark, sf_dir, out_dir)


def test_mean_risk_is_near_the_observed_graduation_rate(book):
    r = retention._evaluated(book).agg(F.avg("prob_graduate_12m").alias("p"), F.avg("y_12m").alias("y")).collect()[0]
    assert abs(r["p"] - r["y"]) <= 0.5 * r["y"]


def test_outcome_models_match_retention_and_offers_help_on_average(book):
    r = book.uplift.agg(
        F.avg(F.when(F.col("treated") == 0, F.col("mu0_retention"))).alias("mu0"),
        F.avg(F.when(F.col("treated") == 0, F.col("retained_within_h").cast("double"))).alias("kept"),
        F.avg(F.col("mu1_retention") - F.col("mu0_retention")).alias("effect"),
        F.min(F.least("mu0_retention", "mu1_retention")).alias("lo"),
        F.max(F.greatest("mu0_retention", "mu1_retention")).alias("hi"),
    ).collect()[0]
    assert abs(r["mu0"] - r["kept"]) <= 0.03
    assert r["effect"] > 0
    assert 0.001 <= r["lo"] and r["hi"] <= 0.999


def test_backtest_ignores_rows_loaded_later(spark, small_dir, tmp_path_factory):
    """Rows loaded after the decision month are made up; they must not move the month's risks."""
    folder = str(tmp_path_factory.mktemp("later"))
    for name in ("borrowers", "loans", "loan_months"):
        df = spark.read.parquet(f"{small_dir}/{name}.parquet")
        if name == "loan_months":
            late = df.where(F.col("month_asof") == 10).withColumns({"loaded_at": F.lit("2031-01-01").cast("timestamp"), "balance": F.lit(9e6)})
            df = df.unionByName(late)
        df.write.parquet(f"{folder}/{name}.parquet")
    before, after = (
        {(r["scenario_name"], r["n"]): r["p"] for r in retention._backtest_at(spark, d, 24).groupBy("scenario_name").agg(F.count("*").alias("n"), F.avg("risk").alias("p")).collect()}
        for d in (small_dir, folder)
    )
    assert before.keys() == after.keys()
    assert all(before[k] == pytest.approx(after[k], rel=1e-6) for k in before)
