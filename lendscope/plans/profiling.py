"""Data-quality profile jobs over the raw retention inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators import batch_profile, profile
from lendscope.session import new_work_dir
from lendscope.sources.tables import SCHEMAS, read_table

RETENTION_INPUTS = ("borrowers", "loans", "loan_months")


def panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_table(read_table(spark, data_dir, "loan_months"), "loan_months")


def panel_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_table(read_table(spark, data_dir, "loan_months"), "loan_months", exact=False).drop("table_name")


def inputs_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_many({n: read_table(spark, data_dir, n) for n in RETENTION_INPUTS})


def inputs_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_rollup(inputs_profile(spark, data_dir))


def profiles_by_quarter(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The raw panel's profile after each quarter's arrivals, added up from one stored profile a quarter.

    With ``store_dir`` the stored profiles are kept there, and a later run only needs the
    panel rows of new quarters; quarters that it holds again are replaced.
    """
    store_dir = store_dir or new_work_dir(spark, "batch-profiles")
    quarter = F.concat(F.year("loaded_at"), F.lit("-Q"), F.quarter("loaded_at"))
    batch_profile.store_profiles(read_table(spark, data_dir, "loan_months").withColumn("batch", quarter), "batch", store_dir)
    return batch_profile.running_profiles(batch_profile.read_profiles(spark, store_dir))


_NUMERIC_SQL_TYPES = {"int", "bigint", "double"}


def _profile_sql(table: str) -> str:
    parts = []
    for f in SCHEMAS[table].fields:
        c, d = f.name, f.dataType.simpleString()
        num = d in _NUMERIC_SQL_TYPES
        q = (lambda p: f"quantile_cont({c}, {p})") if num else (lambda p: "CAST(NULL AS DOUBLE)")
        agg = (lambda fn: f"CAST({fn}({c}) AS DOUBLE)") if num else (lambda fn: "CAST(NULL AS DOUBLE)")
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, '{d}' AS dtype, count(*) AS row_count, "
            f"count(*) - count({c}) AS missing_count, "
            f"CASE WHEN count(*) > 0 THEN (count(*) - count({c})) / count(*) ELSE 0e0 END AS missing_pct, "
            f"least(count(DISTINCT {c}), 5000) AS unique_count, {q('0.01')} AS p01, {q('0.5')} AS p50, {q('0.99')} AS p99, "
            f"{agg('min')} AS min, {agg('max')} AS max, {agg('avg')} AS mean FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


PANEL_PROFILE_SQL = _profile_sql("loan_months")
INPUTS_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(t) for t in RETENTION_INPUTS)
INPUTS_ROLLUP_SQL = f"""
WITH p AS ({INPUTS_PROFILE_SQL})
SELECT table_name, max(row_count) AS row_count, CAST(count(*) AS INTEGER) AS column_count,
       CAST(count(*) FILTER (WHERE missing_count > 0) AS INTEGER) AS columns_with_missing,
       CAST(sum(missing_count) AS BIGINT) AS total_missing_cells,
       max(missing_pct) AS max_missing_pct, avg(missing_pct) AS avg_missing_pct,
       CAST(count(*) FILTER (WHERE dtype IN ('int', 'bigint', 'double')) AS INTEGER) AS numeric_columns,
       CAST(count(*) FILTER (WHERE dtype = 'string') AS INTEGER) AS categorical_columns,
       CAST(max(row_count) * count(*) AS BIGINT) AS total_cells,
       CASE WHEN max(row_count) * count(*) > 0 THEN sum(missing_count) / (max(row_count) * count(*)) ELSE 0e0 END AS overall_missing_pct
FROM p GROUP BY table_name
"""
