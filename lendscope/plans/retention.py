"""Retention jobs with fitted models: hazard, propensity, outcome models, surrogates, and the
end-to-end decision run.

The cleaned, featured panel is written once to the shared folder and every
model reads it from there, so a lost executor recomputes from that table,
not from the raw inputs. Each model is fitted once over all scenarios'
rows (a scenario is a condition of the book, seen by the models through the
market-rate features); the fits that do not depend on each other run
concurrently. Surrogates, metrics and reports are per scenario.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators import clean, evaluate, explain, features, models, policy, reports, survival, uplift
from lendscope.operators.panel import current_panel
from lendscope.plans.cleaning import cleaned_tables, keep_evidence
from lendscope.session import materialise, new_work_dir, temporary_tables
from lendscope.sources.stage import write_report_csv, write_stage_table
from lendscope.sources.tables import read_table

DECISION_MONTH = features.DECISION_MONTH
REASON_TOP = 8
# What cleaning found or replaced is kept as its evidence; models and reports don't read it.
CLEANING_ONLY = (
    "introducer_raw", "income_raw", "credit_score_raw", "credit_score_reported", "balance_filled", "income_from_borrower", "income_missing_raw",
    "introducer_missing_raw", "score_missing_raw", "balance_missing_raw", "loaded_at",
)

# Values that no window reads travel through them as one column: the code for wide rows is too long to be compiled.
CARRIED = (
    "product", "loan_age_month", "origination_month", "term_months", "apr", "market_rate", "prime_eligible", "late_count_roll",
    "income_stability", "tenure_months", "treated", "treatment_bps", "graduated_this_month", "closed_this_month",
)


def _packed(panel: DataFrame) -> DataFrame:
    return panel.select(*[c for c in panel.columns if c not in CARRIED], F.struct(*CARRIED).alias("__carried"))


def _followed(panel: DataFrame, loans: DataFrame, unused: tuple[str, ...] = CLEANING_ONLY) -> DataFrame:
    """A packed panel with all that depends on a loan's other rows, written to the shared folder."""
    followed = features.history_features(panel, loans).drop(*unused)
    return materialise(followed.select("*", "__carried.*").drop("__carried"), purpose="panel-followed")


@dataclass
class Prepared:
    panel: DataFrame  # cleaned panel with features and introducer dummies
    columns: list[str]
    scenarios: list[str]


def prepare(spark: SparkSession, data_dir: str, loan_months: DataFrame | None = None, cleaned: DataFrame | None = None) -> Prepared:
    """Clean the panel and add features and dummies; its loans are followed once and written to the shared folder.

    ``loan_months`` stands in for the stored table, for instance with the rows known at some date;
    ``cleaned`` is the cleaned panel, if there is one already.
    """
    loans = read_table(spark, data_dir, "loans")
    if cleaned is None:
        versions = read_table(spark, data_dir, "loan_months") if loan_months is None else loan_months
        borrowers = materialise(clean.clean_borrowers(read_table(spark, data_dir, "borrowers")), spark, "borrowers-clean")
        filled = clean.fill_panel(current_panel(_packed(versions)), borrowers, versions)
        # bounds and medians are found from what is written, not by following the loans again
        followed = clean.clip_balances(_followed(filled, loans, tuple(c for c in CLEANING_ONLY if c != "balance_filled")), "balance_before")
    else:
        followed = _followed(_packed(cleaned), loans)
    vocab = sorted(clean.CANONICAL_INTRODUCERS)[1:]
    panel = features.encode_introducer(features.time_varying_features(followed), vocab, source="introducer", already_clean=True).drop(*CLEANING_ONLY)
    scenarios = sorted(r[0] for r in followed.select("scenario_name").distinct().collect())  # a handful of names
    return Prepared(panel, models.feature_columns(vocab), scenarios)


def _hazard_rows(prepared: Prepared) -> DataFrame:
    """Loan-months with the features known before each month, as every hazard model sees them."""
    return models.assemble(features.as_known_before(prepared.panel), prepared.columns)


def _hazard_model(prepared: Prepared) -> models.CalibratedTrees:
    """The calibrated boosted-tree hazard, fitted on the training months."""
    return models.fit_calibrated_trees(_hazard_rows(prepared).where(F.col("month_asof") <= DECISION_MONTH), "graduated_this_month")


def _with_hazard(prepared: Prepared, model) -> DataFrame:
    """Loan-months with the model's graduation hazard."""
    return model.transform(_hazard_rows(prepared), "hazard").withColumn("hazard", survival.clip_hazard(F.col("hazard")))


def _score(model, df: DataFrame, columns: list[str], out: str) -> DataFrame:
    return model.transform(models.assemble(df, columns), out).drop("features")


def hazard_gbt(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the boosted-tree hazard, save it, and score every loan-month."""
    out_dir = out_dir or new_work_dir(spark, "hazard-gbt")
    prepared = prepare(spark, data_dir)
    model = _hazard_model(prepared)
    model.save(f"{out_dir}/models/hazard")
    return _with_hazard(prepared, model).select("loan_id", "month_asof", "hazard")


def hazard_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted hazard and observed graduation rate of every month after the decision month,
    from a model that is fitted once and then left alone."""
    prepared = prepare(spark, data_dir)
    later = _with_hazard(prepared, _hazard_model(prepared)).where(F.col("month_asof") > DECISION_MONTH)
    return later.groupBy("scenario_name", "month_asof").agg(
        F.count(F.lit(1)).alias("n_loans"),
        F.sum("graduated_this_month").cast("long").alias("n_graduated"),
        F.avg("graduated_this_month").alias("observed_rate"),
        F.avg("hazard").alias("mean_hazard"),
    )


def hazard_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the L2 logistic hazard on training months and score the validation months."""
    prepared = prepare(spark, data_dir)
    data = _hazard_rows(prepared)
    model = models.fit_logit(data.where(F.col("month_asof") <= DECISION_MONTH), "graduated_this_month")
    return model.transform(data.where(F.col("month_asof") > DECISION_MONTH), "hazard").select("loan_id", "month_asof", "hazard")


def _decision_rows(prepared: Prepared) -> DataFrame:
    """The decision loans with their split and assembled features, written once."""
    spark = prepared.panel.sparkSession
    decision = materialise(features.stratified_split(features.decision_dataset(prepared.panel, balance="balance_raw")), spark, "decision")
    return models.assemble(decision, prepared.columns)


def _fit_propensity(decision: DataFrame) -> models.ScaledLogit:
    """The chance of an offer, by logistic regression on the training split.

    Offers rise smoothly with the rate spread. Boosted trees, fitted to a few hundred offers,
    rank held-out loans worse.
    """
    return models.fit_logit(decision.where(F.col("split") == "train"), "treated")


def _uplift_scores(prepared: Prepared) -> DataFrame:
    """Propensity and both outcome predictions for every decision loan.

    The propensity model and the two outcome models (offered, not offered)
    are fitted concurrently on the training split.
    """
    d = _decision_rows(prepared)
    train = d.where(F.col("split") == "train")
    fitted = models.fit_all(
        {
            "propensity": partial(_fit_propensity, d),
            "mu1_retention": partial(models.fit_calibrated_trees, train.where(F.col("treated") == 1), "retained_within_h"),
            "mu0_retention": partial(models.fit_calibrated_trees, train.where(F.col("treated") == 0), "retained_within_h"),
        }
    )
    out = d
    for name in ("propensity", "mu1_retention", "mu0_retention"):
        out = fitted[name].transform(out, name)
    out = models.clip_col(out, "propensity", *uplift.PROPENSITY_RANGE)
    out = models.clip_col(out, "mu1_retention", *uplift.OUTCOME_RANGE)
    return models.clip_col(out, "mu0_retention", *uplift.OUTCOME_RANGE).drop("features")


def propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decision loan's estimated chance of having been offered a rate cut."""
    d = _decision_rows(prepare(spark, data_dir))
    scored = _fit_propensity(d).transform(d, "propensity")
    return models.clip_col(scored, "propensity", *uplift.PROPENSITY_RANGE).select("loan_id", "propensity")


def t_learner(spark: SparkSession, data_dir: str) -> DataFrame:
    return _uplift_scores(prepare(spark, data_dir)).select("loan_id", "mu0_retention", "mu1_retention")


def _filled(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in columns})


_DRIVERS = "scenario_name string, model_kind string, feature string, importance double"


def _risk_drivers(prepared: Prepared, rows: DataFrame, target: str) -> DataFrame:
    """Permutation importance of a ridge surrogate (penalty 1) of ``target``, per scenario.

    Each surrogate is one aggregate over the scenario's open loans; only one
    number per feature reaches the driver.
    """
    out = []
    for s in prepared.scenarios:
        part = _filled(rows.where(F.col("scenario_name") == s), prepared.columns)
        out += [(s, "hazard", f, float(i)) for f, i in explain.permutation_importance(part, prepared.columns, target, alpha=1.0)]
    return rows.sparkSession.createDataFrame(out, _DRIVERS)


def _uplift_drivers(prepared: Prepared, rows: DataFrame) -> DataFrame:
    """|coefficient| of a ridge (penalty 2) of the doubly robust ITE on standardised features, per scenario."""
    out = []
    for s in prepared.scenarios:
        part = _filled(rows.where(F.col("scenario_name") == s), prepared.columns)
        fitted = explain.standardised_coefficients(part, prepared.columns, "ite_retention_12m", alpha=2.0)
        out += [(s, "uplift", f, float(i)) for f, i in fitted]
    return rows.sparkSession.createDataFrame(out, _DRIVERS)


def risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which features the fitted hazard of the open loans relies on most."""
    prepared = prepare(spark, data_dir)
    snap = features.asof_snapshot(prepared.panel, DECISION_MONTH, 0.0, balance="balance_raw")
    rows = materialise(_score(_hazard_model(prepared), snap, prepared.columns, "hazard"), spark, "risk-rows")
    return _risk_drivers(prepared, rows, "hazard")


def uplift_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which features the estimated offer effect of the decision loans relies on most."""
    prepared = prepare(spark, data_dir)
    return _uplift_drivers(prepared, materialise(uplift.doubly_robust_ite(_uplift_scores(prepared)), spark, "uplift-rows"))


@dataclass
class ScoredBook:
    prepared: Prepared
    risk: DataFrame  # open loans with their graduation probabilities
    uplift: DataFrame  # decision loans with the effect of an offer


def score_book(spark: SparkSession, data_dir: str, out_dir: str, cleaned: DataFrame | None = None) -> ScoredBook:
    """Check the training rows, fit and save the models, and score the book at the decision month."""
    prepared = prepare(spark, data_dir, cleaned=cleaned)
    features.assert_ready(features.training_readiness(prepared.panel, DECISION_MONTH, features.NUMERIC_FEATURES))
    # the hazard fit and the uplift fits do not depend on each other: run them together
    both = models.fit_all({"hazard": partial(_hazard_model, prepared), "uplift": partial(_uplift_scores, prepared)})
    hazard = both["hazard"]
    hazard.save(f"{out_dir}/models/hazard")
    # what the snapshot knows lies before every month it is projected to
    snap = features.asof_snapshot(prepared.panel, DECISION_MONTH, 0.0, balance="balance_raw")
    risk = survival.survival_summary(snap, lambda df: _score(hazard, df, prepared.columns, "hazard"))
    effects = uplift.doubly_robust_ite(both["uplift"]).withColumn("segment", uplift.segment())
    # ranking reads the risks more than once: the trees score each projected month only here
    risk = materialise(survival.risk_decile(materialise(risk, spark, "risk-scored")), spark, "risk-by-loan")
    return ScoredBook(prepared, risk, materialise(effects, spark, "uplift-by-loan"))


def _evaluated(book: ScoredBook) -> DataFrame:
    """Risks of the decision loans beside what became of them."""
    outcomes = features.horizon_outcomes(book.prepared.panel, balance="balance_raw")
    observed = ["event_observed", "time_to_event", "y_3m", "y_6m", "y_12m"]
    return book.risk.join(outcomes.select("scenario_name", "loan_id", *observed), ["scenario_name", "loan_id"])


def retention_reports(book: ScoredBook) -> dict[str, DataFrame]:
    """The six reports that the decision page reads, each with its ``scenario_name``."""
    prepared, risk, upl = book.prepared, book.risk, book.uplift

    def metrics() -> DataFrame:
        found = reports.model_metrics(
            evaluate.survival_metrics(materialise(_evaluated(book), purpose="evaluated")), uplift.auuc(uplift.uplift_curve(upl), upl), uplift.effect_comparison(upl)
        )
        return found.where(F.col("metric_name") != "effect_bias_gap")

    def local() -> DataFrame:
        decision = risk.join(upl.select("scenario_name", "loan_id"), ["scenario_name", "loan_id"], "left_semi")
        of_risk = _surrogate_reasons(prepared, decision, "prob_graduate_12m", "hazard")
        return of_risk.unionByName(_surrogate_reasons(prepared, upl, "ite_retention_12m", "uplift"))

    # building a report already runs short jobs
    return models.fit_all({
        "graduation_risk_by_loan": lambda: risk.select(
            "scenario_name", "loan_id", "month_asof", "product", "balance", "prob_graduate_3m", "prob_graduate_6m", "prob_graduate_12m",
            "expected_time_to_graduate_months", "risk_decile",
        ),
        "uplift_by_loan": lambda: policy.offer_grid(upl).select(
            "scenario_name", "loan_id", "treatment_bps", "ite_retention_12m", "segment", "incremental_retained_balance", "incremental_nii", "cost",
        ),
        "model_metrics": metrics,
        "frontier": lambda: policy.frontier_by_count(upl).unionByName(policy.frontier_by_cost(upl)),
        "explainability_global": lambda: _risk_drivers(prepared, risk, "prob_graduate_12m").unionByName(_uplift_drivers(prepared, upl)),
        "explainability_local": local,
    })


def publish_reports(spark: SparkSession, published: dict[str, DataFrame], scenarios: list[str], out_dir: str) -> DataFrame:
    """Write each scenario's reports as headed CSV; a rerun into the same folder replaces them.

    Returns where each lies and how many rows it has, one row per scenario and report.
    """

    def publish(report: str, rows: DataFrame) -> list[tuple]:
        rows = materialise(rows, spark, report)
        counts = {r["scenario_name"]: r["count"] for r in rows.groupBy("scenario_name").count().collect()}
        written = {s: write_report_csv(rows.where(F.col("scenario_name") == s), f"{out_dir}/{report}_{s}.csv") for s in scenarios}
        return [(s, report, path, counts.get(s, 0)) for s, path in written.items()]

    by_report = models.fit_all({report: partial(publish, report, rows) for report, rows in published.items()})
    listed = [row for rows in by_report.values() for row in rows]
    return spark.createDataFrame(listed, "scenario_name string, report string, path string, n_rows bigint")


def reports_exported(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit, score and publish the six retention reports of every scenario; returns where each one lies."""
    out_dir = out_dir or new_work_dir(spark, "retention-reports")
    with temporary_tables(spark):
        book = score_book(spark, data_dir, out_dir)
        return publish_reports(spark, retention_reports(book), book.prepared.scenarios, f"{out_dir}/reports")


def retention_decision_run(spark: SparkSession, data_dir: str, out_dir: str | None = None, budget: float = 50000.0, offer_bps: int = 100) -> DataFrame:
    """The retention job end to end.

    Writes the evidence of the cleaning, fits and saves the models, scores the
    book at the decision month, and publishes per scenario the six reports of the
    decision page, calibration, lift, policies, segments and the scorecard.
    Returns the list of loans to make an offer to, as written; tables it only
    passed on from step to step are removed.
    """
    out_dir = out_dir or new_work_dir(spark, "retention")
    with temporary_tables(spark):
        tables = cleaned_tables(spark, data_dir)
        # the evidence and the models only share the cleaned panel
        done = models.fit_all({
            "evidence": partial(keep_evidence, spark, tables, f"{out_dir}/evidence"),
            "book": partial(score_book, spark, data_dir, out_dir, tables.panel_clean),
        })
        book = done["book"]
        risk, upl, evaluated = book.risk, book.uplift, materialise(_evaluated(book), spark, "evaluated")
        write_stage_table(risk, out_dir, "eval", "risk_by_loan")
        write_stage_table(upl, out_dir, "eval", "uplift_by_loan")

        def policies() -> DataFrame:
            return policy.policy_top_uplift(upl).unionByName(policy.policy_risk_filtered(upl, risk))

        def scorecard() -> DataFrame:
            return reports.validation_scorecard(
                evaluate.concordance_index(evaluated), evaluate.auc_by_horizon(evaluated), uplift.auuc(uplift.uplift_curve(upl), upl),
                policy.policy_top_uplift(upl), uplift.effect_comparison(upl),
            )

        more = models.fit_all({
            "calibration": lambda: evaluate.calibration_bins(evaluated),
            "lift": lambda: evaluate.decile_lift(evaluated),
            "policy_outcomes": policies,
            "segment_mix": lambda: reports.segment_mix(upl),
            "scorecard": scorecard,
        })
        publish_reports(spark, retention_reports(book) | more, book.prepared.scenarios, f"{out_dir}/reports")

        chosen = policy.choose_targets(upl, bps=offer_bps, budget=budget)
        reports.target_list(chosen, risk, limit=None).write.mode("overwrite").parquet(f"{out_dir}/targets")
    return spark.read.parquet(f"{out_dir}/targets")


BACKTEST_MONTHS = range(18, 37, 3)
FIRST_MONTH = datetime.date(2022, 1, 1)  # month 0 of the panel


def _backtest_at(spark: SparkSession, data_dir: str, month: int) -> DataFrame:
    """12-month risks of the book at ``month`` from what was loaded by then, beside what happened later."""
    arrivals = read_table(spark, data_dir, "loan_months")
    loaded_by = F.add_months(F.lit(FIRST_MONTH), month + 2).cast("timestamp")
    known = arrivals.where((F.col("month_asof") <= month) & (F.col("loaded_at") < loaded_by))
    prepared = prepare(spark, data_dir, known)
    book = features.asof_snapshot(prepared.panel, month, balance="balance_raw")
    if prepared.panel.where(F.col("graduated_this_month") == 1).isEmpty():
        scored = book.withColumn("risk", F.lit(None).cast("double"))
    else:
        model = models.fit_logit(_hazard_rows(prepared), "graduated_this_month")
        ahead = survival.survival_summary(book, lambda df: _score(model, df, prepared.columns, "hazard"), (12,), 12)
        scored = ahead.withColumnRenamed("prob_graduate_12m", "risk")
    later = current_panel(arrivals).where((F.col("month_asof") > month) & (F.col("month_asof") <= month + 12))
    gone = later.where(F.col("graduated_this_month") == 1).select("loan_id", F.lit(1).alias("__gone")).distinct()
    outcome = F.coalesce("__gone", F.lit(0)).alias("graduated")
    rows = scored.select("scenario_name", "loan_id", "risk").join(gone, "loan_id", "left")
    return materialise(rows.select("scenario_name", F.lit(month).alias("decision_month"), "risk", outcome), spark, f"backtest-{month}")


def quarterly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the hazard every quarter on the rows loaded by then, and compare its 12-month risks with the outcome."""
    by_month = models.fit_all({m: partial(_backtest_at, spark, data_dir, m) for m in BACKTEST_MONTHS})
    rows = None
    for part in by_month.values():
        rows = part if rows is None else rows.unionByName(part)
    key = ["scenario_name", "decision_month"]
    rates = rows.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_loans"), F.sum("graduated").cast("long").alias("n_graduated"),
        F.avg("graduated").alias("observed_rate"), F.avg("risk").alias("predicted_rate"),
    )
    auc = evaluate.split_auc(rows.where(F.col("risk").isNotNull()), "graduated", "risk", key).select(*key, "auc")
    return rates.join(auc, key, "left")


def _surrogate_reasons(prepared: Prepared, scored: DataFrame, target: str, model_kind: str) -> DataFrame:
    """Per-loan reasons from a ridge surrogate of ``target`` fitted per scenario.

    A feature's weight is its surrogate coefficient times its deviation, so the
    centred contribution (x - mean) / sd * weight is the surrogate's own term
    for that loan. The fits are one aggregate each; only the coefficients
    (one per feature) reach the driver.
    """
    out = None
    for s in prepared.scenarios:
        part = scored.where(F.col("scenario_name") == s).withColumns(
            {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in prepared.columns}
        )
        coef = explain.ridge(part, prepared.columns, target, alpha=1.0).coefficients
        sds = part.agg(*[F.stddev_pop(c).alias(c) for c in prepared.columns]).collect()[0]
        weights = {c: float(b) * float(sds[c] or 0.0) for c, b in zip(prepared.columns, coef)}
        reasons = explain.reason_codes(part, weights, model_kind)
        out = reasons if out is None else out.unionByName(reasons)
    return out
