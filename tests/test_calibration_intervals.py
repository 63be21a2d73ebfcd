"""Calibrated risks against plain pooling, and intervals against drawn samples, on scores made up for the test."""

import numpy as np
import pytest

from lendscope.operators import intervals
from lendscope.operators.calibrate import calibrate_risk


def pooled(x, y):
    """Neighbouring means pooled until none falls."""
    values, pools = np.unique(x), []
    for v in values:
        pools.append([y[x == v].mean(), (x == v).sum(), 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            (a, n, k), (b, m, j) = pools[-2:]
            pools[-2:] = [[(a * n + b * m) / (n + m), n + m, k + j]]
    return values, np.repeat([p[0] for p in pools], [p[2] for p in pools])


def test_calibration_equals_plain_pooling(spark):
    rng = np.random.default_rng(0)
    x = np.round(rng.uniform(0, 0.5, 1000), 3)
    y = (rng.uniform(size=1000) < x).astype(int)
    seen = [("a", float(p), int(o)) for p, o in zip(x, y)] + [("b", 0.1, 1), ("b", 0.2, 0), ("b", 0.3, 1), ("a", None, 1), (None, 0.5, 1), ("", 0.5, 0)]
    asked = [*np.linspace(-0.1, 0.7, 60), *x]
    rows = [("a", float(p)) for p in asked] + [("b", 0.1), ("b", 0.3), ("b", 0.25), ("b", None), ("c", 0.1), (None, 0.1), ("", 0.1)]
    df = spark.createDataFrame(seen, "scenario_name string, p double, y int").repartition(4)
    out = calibrate_risk(df, spark.createDataFrame(rows, "scenario_name string, p double"), "p", "y").toPandas()
    assert len(out) == len(rows)
    a = out[out["scenario_name"] == "a"]
    assert np.allclose(a["calibrated"], np.interp(a["p"], *pooled(x, y)), atol=1e-12)
    assert a["calibrated"].tail(1000).mean() == pytest.approx(y.mean())
    rest = {(r.scenario_name, r.p): r.calibrated for r in out[out["scenario_name"] != "a"].replace({np.nan: None}).itertuples()}
    assert rest == {("b", 0.1): 0.5, ("b", 0.3): 1.0, ("b", 0.25): 0.75, ("b", None): None, ("c", 0.1): None, (None, 0.1): 1.0, ("", 0.1): 0.0}


def auc(h, y):
    up, down = h[y == 1][:, None], h[y == 0]
    return ((up > down) + (up == down) / 2).mean() if len(up) and len(down) else None


def auuc(ite):
    ordered = np.sort(ite)[::-1]
    return (np.cumsum(ordered) - np.arange(1, len(ite) + 1) * ite.mean()).mean()


@pytest.fixture(scope="module")
def loans():
    rng = np.random.default_rng(3)
    h = np.round(rng.uniform(0, 0.1, 400), 3)
    return h, (rng.uniform(size=400) < 0.05 + 2 * h).astype(int), np.round(rng.normal(0.05, 0.04, 400), 4)


def test_intervals_agree_with_samples_drawn_one_by_one(spark, loans, monkeypatch):
    monkeypatch.setattr(intervals, "BLOCK_ROWS", 30)
    h, y, ite = loans
    rows = [("s", float(a), int(b), float(c)) for a, b, c in zip(h, y, ite)] + [("one class", 0.1, 0, 0.2), ("one class", 0.2, 0, 0.2), ("s", None, 1, None)]
    df = spark.createDataFrame(rows, "scenario_name string, h double, y int, ite double").repartition(3)
    got = {(r["scenario_name"], r["metric"]): (r["estimate"], r["lower"], r["upper"]) for r in intervals.metric_intervals(df, "h", "y", "ite").collect()}
    assert len(got) == 6 and got["one class", "AUC_12m"] == (None, None, None) and got["one class", "mean_ite"] == pytest.approx((0.2, 0.2, 0.2))

    rng = np.random.default_rng(9)
    drawn = [rng.integers(0, 400, 400) for _ in range(4000)]
    for metric, measure in {"AUC_12m": lambda i: auc(h[i], y[i]), "mean_ite": lambda i: ite[i].mean(), "AUUC_like": lambda i: auuc(ite[i])}.items():
        low, high = np.quantile([measure(i) for i in drawn], [0.025, 0.975])
        estimate, lower, upper = got["s", metric]
        assert estimate == pytest.approx(measure(np.arange(400)))
        assert abs(lower - low) < 0.07 * (high - low) and abs(upper - high) < 0.07 * (high - low)


def test_reruns_agree(spark, loans):
    h, y, ite = loans
    df = spark.createDataFrame([("s", float(a), int(b), float(c)) for a, b, c in zip(h, y, ite)], "scenario_name string, h double, y int, ite double")
    first, second = (sorted(map(tuple, intervals.metric_intervals(d, "h", "y", "ite", samples=50).collect())) for d in (df, df.repartition(5)))
    assert [r[:2] for r in first] == [r[:2] for r in second]
    assert np.allclose([r[2:] for r in first], [r[2:] for r in second], rtol=1e-12)
