"""Panel maintenance jobs: upsert backfill of arrivals, its change log, and staged-table round trip.

``panel_upserted`` merges the loan-month arrivals, one batch per calendar
quarter of ``loaded_at``, through the same upsert the stream uses, and returns the current panel; ``panel_changes`` returns what each batch
changed. ``stage_roundtrip`` writes the raw panel by stage and scenario,
rewrites one scenario, and reads the stage back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.session import new_work_dir
from lendscope.sources.current import change_log, merge_batches, read_current
from lendscope.sources.stage import read_stage_table, write_stage_table
from lendscope.sources.tables import SCHEMAS, read_table

UPSERT_COLUMNS = (
    "scenario_name", "loan_id", "month_asof", "customer_id", "loan_age_month", "balance", "credit_score",
    "credit_score_reported", "income", "introducer", "treated", "treatment_bps", "graduated_this_month", "loaded_at",
)
ROUNDTRIP_COLUMNS = ("scenario_name", "loan_id", "month_asof", "balance", "introducer", "loaded_at")


def upsert_arrivals(arrivals: DataFrame, panel_path: str) -> None:
    """Merge ``arrivals`` into the current panel, each calendar quarter as a batch with a name such as 2024-Q3."""
    quarter = F.concat(F.year("loaded_at"), F.lit("-Q"), F.quarter("loaded_at"))
    merge_batches(arrivals.withColumn("batch", quarter), panel_path)


def panel_upserted(spark: SparkSession, data_dir: str, panel_path: str | None = None) -> DataFrame:
    """The current panel built by upserting every arrival batch of ``loan_months``."""
    panel_path = panel_path or new_work_dir(spark, "current-panel")
    upsert_arrivals(read_table(spark, data_dir, "loan_months"), panel_path)
    return read_current(spark, panel_path, SCHEMAS["loan_months"]).select(*UPSERT_COLUMNS)


def panel_changes(spark: SparkSession, data_dir: str, panel_path: str | None = None) -> DataFrame:
    """Merge every arrival batch, then write what each one changed beside the panel and return it."""
    panel_path = panel_path or new_work_dir(spark, "current-panel")
    upsert_arrivals(read_table(spark, data_dir, "loan_months"), panel_path)
    log = f"{panel_path.rstrip('/')}-changes"
    change_log(spark, panel_path, SCHEMAS["loan_months"]).write.mode("overwrite").parquet(log)
    return spark.read.parquet(log)


def stage_roundtrip(spark: SparkSession, data_dir: str, root: str | None = None, rewrite: str = "base") -> DataFrame:
    """Write the raw panel as stage ``raw`` by scenario, overwrite scenario ``rewrite`` with
    its own rows again, and read every scenario back through the partition filter."""
    root = root or new_work_dir(spark, "stages")
    raw = read_table(spark, data_dir, "loan_months")
    write_stage_table(raw, root, "raw", "loan_months")
    write_stage_table(raw.where(F.col("scenario_name") == rewrite), root, "raw", "loan_months")
    scenarios = [r[0] for r in raw.select("scenario_name").distinct().collect()]  # a handful of names
    back = read_stage_table(spark, root, "raw", "loan_months", scenarios=scenarios, schema=SCHEMAS["loan_months"])
    return back.select(*ROUNDTRIP_COLUMNS)


# Reference SQL (DuckDB).

CURRENT_PANEL_SQL = f"""
SELECT {", ".join(UPSERT_COLUMNS)} FROM loan_months
QUALIFY row_number() OVER (PARTITION BY loan_id, month_asof ORDER BY loaded_at DESC) = 1
"""

STAGE_ROUNDTRIP_SQL = f"SELECT {', '.join(ROUNDTRIP_COLUMNS)} FROM loan_months"

PANEL_CHANGES_SQL = """
WITH v AS (
  SELECT loan_id, month_asof, loaded_at, count(*) AS n,
         row_number() OVER (PARTITION BY loan_id, month_asof ORDER BY loaded_at) AS version
  FROM loan_months GROUP BY loan_id, month_asof, loaded_at)
SELECT year(loaded_at) || '-Q' || quarter(loaded_at) AS batch, CAST(sum(n) AS BIGINT) AS n_rows,
       count(*) FILTER (WHERE version = 1) AS n_inserted, count(*) FILTER (WHERE version > 1) AS n_restated,
       CAST(sum(n - 1) AS BIGINT) AS n_resent
FROM v GROUP BY batch
"""
