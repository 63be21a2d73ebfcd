import re

import pytest
from pyspark.sql import functions as F

from lendscope.functions.exprs import rank_bin
from lendscope.functions.ranking import asc, desc, rank_within
from lendscope.operators import features
from lendscope.operators import panel as panel_rows
from lendscope.plans import features as jobs
from tests.helpers import assert_same

CASES = [
    (jobs.delinquency_rolls, jobs.DELINQUENCY_ROLLS_SQL),
    (jobs.score_trends, jobs.SCORE_TRENDS_SQL),
    (jobs.paydown_rates, jobs.PAYDOWN_RATES_SQL),
    (jobs.utilisation_spread, jobs.UTILISATION_SPREAD_SQL),
    (jobs.hazard_table, jobs.HAZARD_TABLE_SQL),
    (jobs.time_split_labels, jobs.TIME_SPLIT_LABELS_SQL),
    (jobs.split_summaries, jobs.SPLIT_SUMMARIES_SQL),
    (jobs.readiness, jobs.READINESS_SQL),
    (jobs.decision_snapshot, jobs.DECISION_SNAPSHOT_SQL),
    (jobs.decision_labels, jobs.DECISION_LABELS_SQL),
    (jobs.observed_outcomes, jobs.OBSERVED_OUTCOMES_SQL),
    (jobs.introducer_dummies, jobs.INTRODUCER_DUMMIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_feature_jobs_match_sql(spark, sf_dir, odd_dir, job, sql, which):
    folder = sf_dir if which == "sf" else odd_dir
    assert_same(job(spark, folder), folder, sql)


def _loan(spark, values, col):
    rows = [("s", 1, m + 1, float(v)) for m, v in enumerate(values)]
    return spark.createDataFrame(rows, f"scenario_name string, loan_id long, month_asof int, {col} double")


def test_window_examples(spark):
    d = _loan(spark, [1, 0, 0, 1], "dpd30")
    got = [r["dpd30_roll3"] for r in features.rolling_delinquency(d).orderBy("month_asof").collect()]
    assert got == pytest.approx([1, 0.5, 1 / 3, 1 / 3])
    b = _loan(spark, [100, 80, 0, 50, 100], "balance")
    got = [r["paydown_rate1"] for r in features.paydown_rate(b).orderBy("month_asof").collect()]
    assert got == pytest.approx([0, 0.2, 1, 0, -0.5])


def test_split_sizes_are_exact_and_stable(spark, sf_dir):
    a = jobs.decision_split(spark, sf_dir)
    counts = {(r["treated"], r["split"]): r["n"] for r in a.groupBy("treated", "split").agg(F.count("*").alias("n")).collect()}
    for t in (0, 1):
        n = counts.get((t, "test"), 0) + counts.get((t, "train"), 0)
        assert counts.get((t, "test"), 0) == int(0.35 * n + 0.5)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = jobs.decision_split(spark, sf_dir)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_rank_within_matches_plain_window(spark):
    from pyspark.sql import Window

    # many ties on the score so buckets must split by the key
    df = spark.range(0, 5000).select(
        (F.col("id") % 3).cast("string").alias("g"), F.col("id").alias("loan_id"), (F.col("id") % 7).cast("double").alias("x")
    )
    ranked = rank_within(df, ["g"], [desc("x"), asc("loan_id")], "r", sums={"cx": F.col("x")}, size_col="n")
    w = Window.partitionBy("g").orderBy(F.col("x").desc(), F.col("loan_id").asc())
    plain = df.select("g", "loan_id", F.row_number().over(w).alias("r"), F.sum("x").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cx"))
    got = ranked.select("g", "loan_id", "r", "cx")
    assert got.exceptAll(plain).count() == 0 and plain.exceptAll(got).count() == 0


def test_rank_bin_differs_from_ntile(spark):
    df = spark.range(1, 14).select(rank_bin(F.col("id"), F.lit(13), 10).alias("b"))
    sizes = [r["n"] for r in df.groupBy("b").count().withColumnRenamed("count", "n").orderBy("b").collect()]
    assert sizes == [2, 1, 1, 1, 2, 1, 1, 1, 1, 2]


def test_each_window_over_a_loan_runs_once(spark, capsys):
    columns = "scenario_name string, loan_id long, month_asof int, balance double, balance_raw double, credit_score double, dpd30 int, income double"
    panel = spark.createDataFrame([("s", 1, m, 100.0 - m, None if m == 2 else 100.0 - m, 600.0, 0, 1200.0) for m in range(4)], columns)
    followed = features.history_features(panel, spark.createDataFrame([(1, 125.0)], "loan_id long, orig_balance double"))
    followed.explain()
    windows = re.findall(r"((?:lag|last|avg)\([^)]*\) windowspecdefinition.*?) AS ", capsys.readouterr().out)
    assert windows and len(windows) == len(set(windows))
    rows = followed.orderBy("month_asof").collect()
    assert [r["prior_balance"] for r in rows] == [125, 100, 99, 99]
    assert [r["prior_paydown_rate1"] for r in rows] == pytest.approx([0, 0.2, 0.01, 0])
    assert [r["balance_before"] for r in rows] == [None, 100, 99, 98]


def test_tasks_follow_the_rows_of_the_panel(spark, monkeypatch):
    monkeypatch.setattr(panel_rows, "ROWS_PER_TASK", 100)
    versions = spark.range(5000).selectExpr("id % 1000 as loan_id", "cast(id % 5 as int) as month_asof", "timestamp_seconds(id) as loaded_at")
    sizes = panel_rows.current_panel(versions).groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) > 40 and sum(r["count"] for r in sizes) == 1000
