"""Data contracts: rule checks that return (rule, table_name, violations) rows.

Every rule of a table is evaluated in one aggregate and every rule always has
a row, so a clean table reports zeros instead of nothing. Strict callers raise
from the result with :func:`raise_on_violations`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULE_COLUMNS = ("rule", "table_name", "violations")


def _rules_from_counts(df: DataFrame, table_name: str, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Evaluate boolean rule columns in one pass; one output row per rule."""
    counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"r{i}") for i, (_, cond) in enumerate(rules)])
    structs = [
        F.struct(F.lit(name).alias("rule"), F.lit(table_name).alias("table_name"), F.col(f"r{i}").cast("long").alias("violations"))
        for i, (name, _) in enumerate(rules)
    ]
    return counts.select(F.inline(F.array(*structs)))


def repeated_key_rows(df: DataFrame, keys: Sequence[str], rule: str, table_name: str) -> DataFrame:
    """Count rows whose key occurs more than once (every such row counts)."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("violations")).select(
        F.lit(rule).alias("rule"), F.lit(table_name).alias("table_name"), "violations"
    )


def validate_portfolio(exposures: DataFrame) -> DataFrame:
    """Balance must be >= 0 and average loan size > 0; nulls and repeated ids are reported too."""
    rules = _rules_from_counts(
        exposures,
        "exposures",
        [
            ("balance_negative", F.col("balance") < 0),
            ("balance_null", F.col("balance").isNull()),
            ("average_loan_size_not_positive", F.col("average_loan_size") <= 0),
            ("average_loan_size_null", F.col("average_loan_size").isNull()),
        ],
    )
    return rules.unionByName(repeated_key_rows(exposures, ["exposure_id"], "exposure_id_repeated", "exposures"))


def validate_rates(pd_rates: DataFrame, lgd_rates: DataFrame) -> DataFrame:
    """PD and LGD must lie in [0, 1], be present, and have one row per key."""
    pd_col, lgd_col = F.col("annual_probability_of_default"), F.col("base_loss_given_default")
    pd_rules = _rules_from_counts(
        pd_rates, "pd_rates", [("pd_out_of_range", (pd_col < 0) | (pd_col > 1)), ("pd_null", pd_col.isNull())]
    )
    lgd_rules = _rules_from_counts(
        lgd_rates, "lgd_rates", [("lgd_out_of_range", (lgd_col < 0) | (lgd_col > 1)), ("lgd_null", lgd_col.isNull())]
    )
    return (
        pd_rules.unionByName(repeated_key_rows(pd_rates, ["product", "risk_tier"], "key_repeated", "pd_rates"))
        .unionByName(lgd_rules)
        .unionByName(repeated_key_rows(lgd_rates, ["product"], "key_repeated", "lgd_rates"))
    )


SHARE_TOLERANCE = 1.1e-5  # absolute 1e-8 plus relative 1e-5 of a total of 1


def validate_timing(timing: DataFrame) -> DataFrame:
    """Months positive, end not before start, shares present and summing to one."""
    rules = _rules_from_counts(
        timing,
        "default_timing",
        [
            ("month_start_not_positive", F.col("month_start").isNull() | (F.col("month_start") <= 0)),
            ("month_end_before_start", F.col("month_end") < F.col("month_start")),
            ("share_null", F.col("share_of_defaults").isNull()),
        ],
    )
    total = timing.agg(
        F.when(F.abs(F.coalesce(F.sum("share_of_defaults"), F.lit(0.0)) - 1.0) > SHARE_TOLERANCE, 1)
        .otherwise(0)
        .cast("long")
        .alias("violations")
    ).select(F.lit("shares_do_not_sum_to_one").alias("rule"), F.lit("default_timing").alias("table_name"), "violations")
    return rules.unionByName(total)


def validate_scenarios(scenarios: DataFrame) -> DataFrame:
    """Both multipliers and the timing acceleration must be positive; names must be unique."""

    def not_positive(c):
        return F.col(c).isNull() | (F.col(c) <= 0)

    rules = _rules_from_counts(
        scenarios,
        "stress_scenarios",
        [
            ("pd_multiplier_not_positive", not_positive("probability_of_default_multiplier")),
            ("lgd_multiplier_not_positive", not_positive("loss_given_default_multiplier")),
            ("acceleration_not_positive", not_positive("timing_acceleration")),
        ],
    )
    return rules.unionByName(repeated_key_rows(scenarios, ["scenario_name"], "scenario_repeated", "stress_scenarios"))


def raise_on_violations(results: DataFrame) -> None:
    """Strict mode: raise listing every failed rule (the result has one small row per rule)."""
    failed = results.where(F.col("violations") > 0).collect()
    if failed:
        detail = ", ".join(f"{r['table_name']}.{r['rule']}={r['violations']}" for r in failed)
        raise ValueError(f"data contract violated: {detail}")


def conform(df: DataFrame, required: Sequence[str], numeric: Mapping[str, str] | None = None) -> DataFrame:
    """Require columns and coerce the numeric ones to the type given for each; unparsable values become null."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return df.withColumns({c: F.col(c).cast("string").try_cast(kind) for c, kind in (numeric or {}).items() if c in df.columns})
