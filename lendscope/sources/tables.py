"""Declared schemas of the input tables and a reader that applies them.

Types are declared, never inferred, so a job fails early on a wrong file
instead of producing silently different arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "borrowers": _schema(
        ("customer_id", _L), ("income", _D), ("income_stability", _D), ("tenure_months", _D),
        ("introducer", _S), ("base_credit_score", _D),
    ),
    "loans": _schema(
        ("loan_id", _L), ("customer_id", _L), ("product", _S), ("term_months", _I),
        ("orig_balance", _D), ("apr", _D), ("origination_month", _I),
    ),
    "loan_months": _schema(
        ("scenario_name", _S), ("loan_id", _L), ("customer_id", _L), ("product", _S),
        ("loan_age_month", _I), ("month_asof", _I), ("origination_month", _I), ("term_months", _I),
        ("balance", _D), ("apr", _D), ("market_rate", _D), ("credit_score", _D),
        ("credit_score_reported", _D), ("prime_eligible", _I), ("dpd30", _I), ("late_count_roll", _I),
        ("income", _D), ("income_stability", _D), ("tenure_months", _D), ("introducer", _S),
        ("treated", _I), ("treatment_bps", _I), ("graduated_this_month", _I), ("closed_this_month", _I),
        ("loaded_at", T.TimestampType()),
    ),
    "exposures": _schema(
        ("exposure_id", _L), ("as_of_date", T.DateType()), ("product", _S), ("risk_tier", _S),
        ("balance", _D), ("average_loan_size", _D), ("vintage_month", _S),
    ),
    "pd_rates": _schema(("product", _S), ("risk_tier", _S), ("annual_probability_of_default", _D)),
    "lgd_rates": _schema(("product", _S), ("base_loss_given_default", _D)),
    "default_timing": _schema(("bucket", _S), ("month_start", _I), ("month_end", _I), ("share_of_defaults", _D)),
    "stress_scenarios": _schema(
        ("scenario_name", _S), ("probability_of_default_multiplier", _D),
        ("loss_given_default_multiplier", _D), ("timing_acceleration", _D),
    ),
    "incentive_plans": _schema(
        ("plan_id", _L), ("uplift_pct", _I), ("incentive_bps", _I), ("loss_delta_bps", _I), ("avg_loan", _D),
    ),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a headed CSV file with the declared schema of ``name``; a missing file is an error."""
    return spark.read.schema(SCHEMAS[name]).option("header", True).option("mode", "PERMISSIVE").csv(path)
