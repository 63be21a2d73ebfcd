"""How texts are handed to Python."""

from __future__ import annotations

from pyspark.sql import SparkSession

TEXTS_PER_BATCH = 500
SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def small_batches(spark: SparkSession) -> None:
    """Let the session hand rows to Python a few hundred at a time, unless it has fewer set.

    The default of 10,000 suits numbers. Whole documents would take hundreds
    of megabytes a batch, on both sides of the hand-over.
    """
    now = int(spark.conf.get(SETTING))
    if now <= 0 or now > TEXTS_PER_BATCH:
        spark.conf.set(SETTING, str(TEXTS_PER_BATCH))
