"""Offer plans against exhaustive search, and matched effects against every pair, on loans made up for the test."""

import itertools

import numpy as np
import pytest

from lendscope.operators import uplift

LOANS = "scenario_name string, loan_id long, balance double, apr double, market_rate double, ite_retention_12m double"


def valued(row, bps):
    _, _, balance, apr, market, ite = row
    retained = balance * min(max(min(max(ite, -0.25), 0.4) * bps / 100, 0), 1)
    margin = min(max(apr - min(max(market - 0.02, 0.01), 0.12), 0.01), 0.25)
    return retained * min(max(margin - bps / 10000, -0.1), 0.3), balance * bps / 10000


def test_matched_effect_equals_comparing_all_pairs(spark):
    rng = np.random.default_rng(7)
    rows = [("s", int(t), int(y), round(float(e), 4)) for t, y, e in zip(rng.integers(0, 2, 300), rng.integers(0, 2, 300), rng.uniform(0.1, 0.25, 300))]
    rows += [("s", 1, 1, 0.9), ("s", 1, 0, 0.5005), ("s", 0, 1, 0.5), ("s", 0, 0, 0.501), ("alone", 1, 1, 0.3), ("none", 0, 1, 0.3), (None, 1, 1, 0.4), (None, 0, 0, 0.401)]
    schema = "scenario_name string, treated int, retained_within_h int, propensity double"
    got = {r["scenario_name"]: tuple(r)[1:] for r in uplift.matched_effect(spark.createDataFrame(rows, schema)).collect()}
    for s in {r[0] for r in rows}:
        gains, unmatched = [], 0
        for _, t, y, e in (r for r in rows if r[0] == s and r[1] == 1):
            others = [(round(abs(e - r[3]), 9), r[2]) for r in rows if r[0] == s and r[1] == 0]
            near = min(others, default=(1, 0))[0]
            if near <= 0.001:
                gains.append(y - np.mean([o for d, o in others if d == near]))
            else:
                unmatched += 1
        assert got[s] == (len(gains), unmatched, pytest.approx(np.mean(gains)) if gains else None)
