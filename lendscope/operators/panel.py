"""The monthly loan panel: de-duplication to the current version of each loan-month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PANEL_KEY = ("loan_id", "month_asof")
LOAN_KEY = ("scenario_name", "loan_id")
ROWS_PER_TASK = 500_000  # a task sorts its loans in memory, so the number of tasks follows the rows


def _by_loan(rows: DataFrame) -> DataFrame:
    """``rows`` partitioned by loan, with at most about ``ROWS_PER_TASK`` rows in a partition."""
    spark = rows.sparkSession
    tasks = -(-rows.count() // ROWS_PER_TASK)
    # fewer tasks than that are left to adaptive execution, which uses every core
    usual = min(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return rows.repartition(tasks, "loan_id") if tasks > usual else rows.repartition("loan_id")


def current_panel(loan_months: DataFrame) -> DataFrame:
    """One row per (loan_id, month_asof): the version with the greatest ``loaded_at``.

    Re-sent copies share ``loaded_at`` and are identical, so any of them may be
    kept. The rows are hash-partitioned by loan *before* de-duplicating; the
    later per-loan windows and joins on the loan then need no second shuffle.
    Written as a window filter rather than an aggregate over whole rows so that
    columns a job does not use are pruned from the scan. Counts the rows at call time.
    """
    newest = Window.partitionBy(*PANEL_KEY).orderBy(F.col("loaded_at").desc())
    versions = _by_loan(loan_months).withColumn("__version", F.row_number().over(newest))
    return versions.where(F.col("__version") == 1).drop("__version")


def loan_window() -> Window:
    """Rows of one loan in month order (age and month order a loan identically)."""
    return Window.partitionBy(*LOAN_KEY).orderBy("month_asof")
