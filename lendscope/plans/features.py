"""Feature, split and snapshot jobs over the de-duplicated panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators import features
from lendscope.operators.panel import current_panel
from lendscope.plans.cleaning import PANEL_SQL, standardise_sql
from lendscope.sources.tables import read_table


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_panel(read_table(spark, data_dir, "loan_months"))


def delinquency_rolls(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.rolling_delinquency(_panel(spark, data_dir)).select("loan_id", "month_asof", "dpd30_roll3", "dpd30_roll6")


def score_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.score_trend(_panel(spark, data_dir)).select("loan_id", "month_asof", "score_trend3")


def paydown_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.paydown_rate(_panel(spark, data_dir)).select("loan_id", "month_asof", "bal_change1", "paydown_rate1")


def utilisation_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.utilisation_and_spread(_panel(spark, data_dir)).select("loan_id", "month_asof", "util_proxy", "rate_diff_bps")


def hazard_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.hazard_dataset(_panel(spark, data_dir))


def time_split_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.time_split(_panel(spark, data_dir)).select("loan_id", "month_asof", "split_type")


def split_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.split_summary(features.time_split(_panel(spark, data_dir)))


def readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.training_readiness(_panel(spark, data_dir))


def decision_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.asof_snapshot(_panel(spark, data_dir)).select(
        "scenario_name", "loan_id", "month_asof", "loan_age_month", "balance", "apr", "treated", "treatment_bps"
    )


def decision_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.decision_dataset(_panel(spark, data_dir)).select(
        "scenario_name", "loan_id", "month_asof", "balance", "treated", "treatment_bps", "graduated_within_h", "retained_within_h"
    )


def observed_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.horizon_outcomes(_panel(spark, data_dir)).select(
        "loan_id", "event_observed", "time_to_event", "y_3m", "y_6m", "y_12m"
    )


def decision_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.stratified_split(features.decision_dataset(_panel(spark, data_dir))).select("loan_id", "treated", "split")


def introducer_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = _panel(spark, data_dir)
    vocab = features.introducer_vocabulary(panel)
    return features.encode_introducer(panel, vocab).select("loan_id", "month_asof", *[f"intro_{v}" for v in vocab])


# Reference SQL (DuckDB).

_W = "PARTITION BY scenario_name, loan_id ORDER BY month_asof"

DELINQUENCY_ROLLS_SQL = f"""WITH {PANEL_SQL}
SELECT loan_id, month_asof,
       avg(dpd30) OVER ({_W} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS dpd30_roll3,
       avg(dpd30) OVER ({_W} ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS dpd30_roll6
FROM panel
"""

SCORE_TRENDS_SQL = f"""WITH {PANEL_SQL}
SELECT loan_id, month_asof,
       CASE WHEN row_number() OVER ({_W}) <= 3 THEN 0e0
            ELSE credit_score - lag(credit_score, 3) OVER ({_W}) END AS score_trend3
FROM panel
"""

PAYDOWN_RATES_SQL = f"""WITH {PANEL_SQL}
, l AS (SELECT loan_id, month_asof, balance, lag(balance) OVER ({_W}) AS prev,
               row_number() OVER ({_W}) AS rn FROM panel)
SELECT loan_id, month_asof,
       CASE WHEN rn = 1 THEN 0e0 ELSE balance - prev END AS bal_change1,
       CASE WHEN prev IS NULL OR prev = 0 THEN 0e0
            WHEN balance IS NULL THEN NULL
            WHEN -(balance - prev) / prev < -0.5 THEN -0.5e0
            WHEN -(balance - prev) / prev > 1 THEN 1e0
            ELSE -(balance - prev) / prev END AS paydown_rate1
FROM l
"""

UTILISATION_SPREAD_SQL = f"""WITH {PANEL_SQL}
, r AS (SELECT *, CASE WHEN income IS NULL OR income = 0 OR balance IS NULL THEN NULL
                       ELSE balance / (income / 12e0) END AS ratio FROM panel),
m AS (SELECT scenario_name, quantile_cont(ratio, 0.5) AS med FROM r GROUP BY scenario_name)
SELECT loan_id, month_asof,
       coalesce(CASE WHEN ratio < 0 THEN 0e0 WHEN ratio > 10 THEN 10e0 ELSE ratio END, m.med) AS util_proxy,
       (apr - market_rate) * 10000e0 AS rate_diff_bps
FROM r JOIN m USING (scenario_name)
"""

HAZARD_TABLE_SQL = f"""WITH {PANEL_SQL}
SELECT scenario_name, loan_id, month_asof, loan_age_month, graduated_this_month AS event,
       avg(dpd30) OVER ({_W} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS dpd30_roll3,
       avg(dpd30) OVER ({_W} ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS dpd30_roll6,
       CASE WHEN row_number() OVER ({_W}) <= 3 THEN 0e0
            ELSE credit_score - lag(credit_score, 3) OVER ({_W}) END AS score_trend3,
       (apr - market_rate) * 10000e0 AS rate_diff_bps, balance, apr, prime_eligible
FROM panel
"""

_CUT_SQL = f"""WITH {PANEL_SQL}
, rng AS (SELECT scenario_name, min(month_asof) AS lo, max(month_asof) AS hi FROM panel GROUP BY scenario_name),
cut AS (SELECT scenario_name, CASE WHEN lo = hi THEN lo ELSE least(greatest(18, lo), hi - 1) END AS cut FROM rng),
s AS (SELECT p.*, CASE WHEN p.month_asof <= c.cut THEN 'train' ELSE 'validation' END AS split_type
      FROM panel p JOIN cut c USING (scenario_name))
"""

TIME_SPLIT_LABELS_SQL = _CUT_SQL + "SELECT loan_id, month_asof, split_type FROM s"

SPLIT_SUMMARIES_SQL = _CUT_SQL + """
, frame AS (SELECT DISTINCT scenario_name, t.split_type FROM panel, (VALUES ('train'), ('validation')) t(split_type)),
a AS (SELECT scenario_name, split_type, min(month_asof) AS mn, max(month_asof) AS mx, count(*) AS n,
             sum(graduated_this_month) AS e FROM s GROUP BY scenario_name, split_type)
SELECT f.scenario_name, f.split_type, a.mn AS min_month_asof, a.mx AS max_month_asof,
       CAST(coalesce(a.n, 0) AS BIGINT) AS n_rows, CAST(coalesce(a.e, 0) AS BIGINT) AS n_events,
       CASE WHEN coalesce(a.n, 0) = 0 THEN NULL ELSE a.e / a.n END AS event_rate
FROM frame f LEFT JOIN a USING (scenario_name, split_type)
"""

READINESS_SQL = f"""WITH {PANEL_SQL}
, t AS (SELECT * FROM panel WHERE month_asof <= 18),
items AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT '{c}' AS item, count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_fraction, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_rows FROM t"
    for c in features.READINESS_COLUMNS
) + """)
SELECT * FROM items WHERE null_fraction > 0
UNION ALL SELECT 'train_rows', NULL, CAST(count(*) AS BIGINT) FROM panel WHERE month_asof <= 18
UNION ALL SELECT 'valid_rows', NULL, CAST(count(*) AS BIGINT) FROM panel WHERE month_asof > 18
"""

DECISION_SNAPSHOT_SQL = f"""WITH {PANEL_SQL}
SELECT scenario_name, loan_id, month_asof, loan_age_month, balance, apr, treated, treatment_bps
FROM panel WHERE month_asof = 18 AND balance > 1000
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY loan_age_month DESC) = 1
"""

DECISION_LABELS_SQL = f"""WITH {PANEL_SQL}
, d AS (SELECT * FROM panel WHERE month_asof = 18 AND balance > 1000),
g AS (SELECT loan_id, max(graduated_this_month) AS g FROM panel WHERE month_asof > 18 AND month_asof <= 30 GROUP BY loan_id)
SELECT d.scenario_name, d.loan_id, d.month_asof, d.balance, d.treated, d.treatment_bps,
       CAST(coalesce(g.g, 0) AS INTEGER) AS graduated_within_h, CAST(1 - coalesce(g.g, 0) AS INTEGER) AS retained_within_h
FROM d LEFT JOIN g USING (loan_id)
"""

OBSERVED_OUTCOMES_SQL = f"""WITH {PANEL_SQL}
, d AS (SELECT * FROM panel WHERE month_asof = 18 AND balance > 1000),
g AS (SELECT loan_id, min(month_asof) AS m FROM panel WHERE month_asof > 18 AND graduated_this_month = 1 GROUP BY loan_id)
SELECT d.loan_id, CAST(g.m IS NOT NULL AS INTEGER) AS event_observed, CAST(g.m - 18 AS DOUBLE) AS time_to_event,
       CAST(coalesce(g.m - 18 <= 3, false) AS INTEGER) AS y_3m,
       CAST(coalesce(g.m - 18 <= 6, false) AS INTEGER) AS y_6m,
       CAST(coalesce(g.m - 18 <= 12, false) AS INTEGER) AS y_12m
FROM d LEFT JOIN g USING (loan_id)
"""

INTRODUCER_DUMMIES_SQL = f"""WITH {PANEL_SQL}
, e AS (SELECT loan_id, month_asof, {standardise_sql('introducer')} AS ic FROM panel)
SELECT loan_id, month_asof,
       CAST(coalesce(ic = 'Broker_Y', false) AS INTEGER) AS intro_Broker_Y,
       CAST(coalesce(ic = 'Dealer_A', false) AS INTEGER) AS intro_Dealer_A,
       CAST(coalesce(ic = 'Dealer_B', false) AS INTEGER) AS intro_Dealer_B,
       CAST(coalesce(ic = 'Online', false) AS INTEGER) AS intro_Online
FROM e
"""
