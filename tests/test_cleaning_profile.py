import os
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from lendscope.operators import clean
from lendscope.operators.panel import current_panel
from lendscope.plans import profiling
from lendscope.session import checkpoint_root
from lendscope.sources.tables import read_table
from tests.helpers import run_sql


def test_introducer_examples(spark):
    # hand-typed variants, made up for the test
    vals = [" dealer_a", "BROKER-X", "On-line", "dealer", "Broker - X", "\tDealer B", "Dealer‑A", "Ｏnline", "", None, "dealer_a_"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [(r[0], r[1]) for r in df.select(clean.standardise_introducer("v"), clean.introducer_unmapped("v")).collect()]
    assert got == [
        ("Dealer_A", 0), ("Broker_X", 0), ("Online", 0), (None, 1), ("Broker_X", 0), ("Dealer_B", 0),
        (None, 1), (None, 1), (None, 0), (None, 0), ("Dealer_A", 0),
    ]


def test_asof_and_balance_examples(spark):
    rows = [("s", 1, 1, m, rep, bal) for m, rep, bal in [(1, None, None), (2, 650.0, 100.0), (3, None, None), (4, 950.0, 80.0)]]
    df = spark.createDataFrame(rows, "scenario_name string, loan_id long, customer_id long, month_asof int, credit_score_reported double, balance double")
    df = df.withColumn("__b_score", F.lit(600.0))
    got = df.select("month_asof", clean.asof_score().alias("s"), clean.filled_balance().alias("b")).orderBy("month_asof").collect()
    assert [r["s"] for r in got] == [600.0, 650.0, 650.0, 900.0]
    assert [r["b"] for r in got] == [100.0, 100.0, 100.0, 80.0]


def test_approx_profile_within_bounds(spark, sf_dir):
    approx = {r["column_name"]: r for r in profiling.panel_profile_approx(spark, sf_dir).collect()}
    exact = run_sql(sf_dir, "SELECT count(DISTINCT balance) AS u, count(balance) AS n FROM loan_months").iloc[0]
    assert abs(approx["balance"]["unique_count"] - exact["u"]) <= 0.05 * exact["u"]
    ranks = run_sql(sf_dir, f"SELECT count(*) FILTER (WHERE balance <= {approx['balance']['p50']}) AS r FROM loan_months").iloc[0]
    assert abs(ranks["r"] - 0.5 * exact["n"]) <= 0.01 * 37716 + 1


def test_income_fill_keeps_one_row_per_panel_row_for_a_hot_customer(spark):
    from lendscope.operators.clean import fill_income

    # made-up rows: customer 1 owns nine of ten loans; loan 10 is also listed under customer 3
    panel = spark.createDataFrame(
        [("base", loan, 1 if loan < 10 else 2, m, None if m == 2 else 50000.0) for loan in range(1, 11) for m in (1, 2)]
        + [("base", 10, 3, 3, None)],
        "scenario_name string, loan_id long, customer_id long, month_asof int, income double",
    ).repartition("scenario_name", "loan_id")
    borrowers = spark.createDataFrame(
        [(1, 40000.0, 700.0, 0, 0), (2, 60000.0, 650.0, 1, 0), (3, 70000.0, 600.0, 0, 1)],
        "customer_id long, income_clean double, base_credit_score double, income_missing_raw int, introducer_missing_raw int",
    )
    got = {(r["loan_id"], r["month_asof"]): r["income_filled"] for r in fill_income(panel, borrowers).collect()}
    assert len(got) == 21
    assert got[(1, 1)] == 50000.0 and got[(1, 2)] == 40000.0 and got[(10, 2)] == 60000.0 and got[(10, 3)] == 70000.0


def test_cleaning_the_panel_writes_only_the_values_to_clip(spark, small_dir):
    borrowers = clean.clean_borrowers(read_table(spark, small_dir, "borrowers"))
    folder = f"{urlparse(checkpoint_root(spark)).path}/lendscope"
    before = set(os.listdir(folder))
    cleaned = clean.clean_panel(current_panel(read_table(spark, small_dir, "loan_months")), borrowers)
    written = [spark.read.parquet(f"{folder}/{name}").columns for name in set(os.listdir(folder)) - before]
    assert written and not any("income" in columns for columns in written)
    assert "income" in cleaned.columns
