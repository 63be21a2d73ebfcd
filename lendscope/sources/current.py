"""The current panel, kept by upsert: one row per loan-month, the latest version wins.

Arrivals are kept as they came, as Parquet partitioned by batch. Writing a batch
replaces what is stored under its name and nothing else, so repeating one, after a
stop half-way too, changes nothing. Readers keep the version with the greatest
``loaded_at`` of each loan-month, so batches may come in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendscope.operators.panel import PANEL_KEY, current_panel


def merge_batches(arrivals: DataFrame, path: str) -> None:
    """Upsert ``arrivals`` into the table at ``path``; their column ``batch`` names each row's batch.

    All batches are written in one pass. Large ones are split over several files and
    small ones kept whole; rows lie in month order, so that readers of a few months skip most of a file.
    """
    dealt = arrivals.hint("rebalance", "batch").sortWithinPartitions("batch", "month_asof")
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)


def merge_batch(batch: DataFrame, path: str, name: str) -> None:
    """Upsert ``batch``, known as ``name``."""
    merge_batches(batch.withColumn("batch", F.lit(name)), path)


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows that were ever merged, with the name of each one's batch."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("batch", T.StringType())])).parquet(path)


def read_current(spark: SparkSession, path: str, schema: T.StructType, months: list[int] | None = None) -> DataFrame:
    """The newest version of every loan-month, or of those in ``months``."""
    rows = read_batches(spark, path, schema).drop("batch")
    if months is not None:
        rows = rows.where(F.col("month_asof").isin(months))
    return current_panel(rows).select(*schema.fieldNames())


def change_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Per batch: rows received, loan-months inserted, versions restated and rows received again.

    A loan-month's earliest version is its insertion, each other version a
    restatement, and every further copy of a version a row received again.
    """
    versions = read_batches(spark, path, schema).groupBy(*PANEL_KEY, "loaded_at", "batch").agg(F.count(F.lit(1)).alias("__n"))
    earlier = F.lag("loaded_at").over(Window.partitionBy(*PANEL_KEY).orderBy("loaded_at", "batch"))
    kinds = versions.withColumn("__earlier", earlier).select(
        "batch", "__n",
        F.col("__earlier").isNull().cast("long").alias("__inserted"),
        F.coalesce(F.col("__earlier") != F.col("loaded_at"), F.lit(False)).cast("long").alias("__restated"),
    )
    return kinds.groupBy("batch").agg(
        F.sum("__n").alias("n_rows"),
        F.sum("__inserted").alias("n_inserted"),
        F.sum("__restated").alias("n_restated"),
        F.sum(F.col("__n") - F.col("__inserted") - F.col("__restated")).alias("n_resent"),
    )
