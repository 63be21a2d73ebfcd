import random
import statistics

import numpy as np
from pyspark.sql import functions as F

from lendscope.functions import ranking
from lendscope.functions.ranking import asc, desc, exact_quantiles, range_count, rank_within


def _rows(n=3000, seed=5):
    rnd = random.Random(seed)
    # 95% of the values are equal, some groups are null
    return [(i, rnd.choice(["a", "b", None]), 7.0 if rnd.random() < 0.95 else rnd.uniform(0, 20), rnd.randint(0, 9)) for i in range(n)]


def test_ranks_and_running_sums_match_a_plain_sort(spark, monkeypatch):
    monkeypatch.setattr(ranking, "MIN_ROWS_PER_RANGE", 100)
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, g string, v double, w int")
    got = {
        r["id"]: (r["r"], r["run"], r["n"])
        for r in rank_within(df, ["g"], [desc("v"), asc("id")], "r", sums={"run": F.col("w")}, size_col="n").collect()
    }
    assert len(got) == len(rows)
    for g in ("a", "b", None):
        own = sorted((r for r in rows if r[1] == g), key=lambda r: (-r[2], r[0]))
        run = 0
        for i, r in enumerate(own):
            run += r[3]
            assert got[r[0]] == (i + 1, run, len(own))


def test_equal_values_do_not_meet_in_one_range(spark, monkeypatch):
    monkeypatch.setattr(ranking, "MIN_ROWS_PER_RANGE", 100)
    df = spark.createDataFrame(_rows(), "id long, g string, v double, w int")
    placed = ranking._stored_in_order(df, [F.col("v").asc(), F.xxhash64("id")])
    sizes = [r["count"] for r in placed.groupBy("__range").count().collect()]
    assert len(sizes) >= 6 and max(sizes) < 0.35 * sum(sizes)


def test_quantiles_match_numpy_with_ties_nulls_and_null_groups(spark):
    rows = _rows() + [(9999, "a", None, 0)]
    df = spark.createDataFrame(rows, "id long, g string, v double, w int")
    got = {r["g"]: (r["lo"], r["mid"], r["hi"]) for r in exact_quantiles(df, ["g"], "v", [0.01, 0.5, 0.987], ["lo", "mid", "hi"]).collect()}
    for g in ("a", "b", None):
        own = [r[2] for r in rows if r[1] == g and r[2] is not None]
        assert np.allclose(got[g], np.quantile(own, [0.01, 0.5, 0.987]))
    whole = exact_quantiles(df, [], "v", [0.5], ["mid"]).collect()
    assert whole[0]["mid"] == statistics.median(r[2] for r in rows if r[2] is not None)


def test_ranges_follow_the_rows_without_a_limit():
    assert range_count(0, 200) == 1
    assert range_count(50_000, 200) == 5
    assert range_count(10**9, 200) == 200
    assert range_count(5 * 10**12, 200) == 500_000


def test_empty_input_keeps_the_columns(spark):
    df = spark.createDataFrame([], "id long, g string, v double")
    out = rank_within(df, ["g"], [asc("v")], "r", size_col="n")
    assert out.columns == ["id", "g", "v", "r", "n"] and out.count() == 0
    assert exact_quantiles(df, ["g"], "v", [0.5], ["mid"]).count() == 0


def test_quantiles_rank_only_the_values_near_them(spark, monkeypatch):
    ranked = []
    plain = ranking.rank_within
    monkeypatch.setattr(ranking, "rank_within", lambda df, *args, **kw: ranked.append(df.count()) or plain(df, *args, **kw))
    values = spark.range(100_000).select(F.pmod(F.col("id") * 7919, F.lit(100_003)).cast("double").alias("v"))
    own = np.sort(np.arange(100_000) * 7919 % 100_003)
    assert np.allclose(exact_quantiles(values, [], "v", [0.01, 0.5], ["lo", "mid"]).collect()[0], np.quantile(own, [0.01, 0.5]))
    assert len(ranked) == 1 and ranked[0] < 2000


def test_quantiles_stay_exact_where_a_sketch_is_far_off(spark, monkeypatch):
    monkeypatch.setattr(ranking, "SKETCH_SIZE", 8)
    monkeypatch.setattr(ranking, "RANK_MARGIN", 0.0)
    values = spark.range(200_000).select(F.pmod(F.col("id") * 7919, F.lit(200_003)).cast("double").alias("v"))
    own = np.sort(np.arange(200_000) * 7919 % 200_003)
    assert np.allclose(exact_quantiles(values, [], "v", [0.3, 0.5], ["lo", "mid"]).collect()[0], np.quantile(own, [0.3, 0.5]))
