"""Staged tables addressed by (stage, table name, scenario), and published reports.

Tables are Parquet partitioned by ``scenario_name``; writing one scenario
overwrites only that scenario's partition (dynamic partition overwrite), and
reads filter on the partition column so other scenarios are never listed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def stage_path(root: str, stage: str, table_name: str) -> str:
    return f"{root.rstrip('/')}/{stage}/{table_name}"


OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def write_stage_table(df: DataFrame, root: str, stage: str, table_name: str, partition_col: str = "scenario_name") -> str:
    """Overwrite the scenarios present in ``df``; other scenarios already written stay as they are.

    A task keeps a file open for each of its scenarios, so it need not sort its rows,
    which would hold them all in memory. Only with more scenarios than ``OPEN_FILES``
    allows does it sort the rest. A session that sets no number gets 20.
    """
    path = stage_path(root, stage, table_name)
    if int(df.sparkSession.conf.get(OPEN_FILES, "0")) == 0:
        df.sparkSession.conf.set(OPEN_FILES, "20")
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
    return path


def read_stage_table(
    spark: SparkSession,
    root: str,
    stage: str,
    table_name: str,
    scenarios: Sequence[str] | None = None,
    schema: T.StructType | None = None,
    partition_col: str = "scenario_name",
) -> DataFrame:
    """Read a staged table back, pruned to ``scenarios`` when given; column order follows ``schema``."""
    reader = spark.read.option("basePath", stage_path(root, stage, table_name))
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(stage_path(root, stage, table_name))
    if scenarios:
        df = df.where(F.col(partition_col).isin(list(scenarios)))
    if schema is not None:
        df = df.select(*[f.name for f in schema.fields])
    return df


REPORT_CSV = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "quote": '"', "escape": '"', "lineSep": "\n"}
NO_TEXT = "\0"  # what an empty field without quotes is read as, and then taken for null; empty text has quotes


def write_report_csv(df: DataFrame, path: str) -> str:
    """Publish a report of two or more columns as headed CSV (one folder per report)."""
    df.write.mode("overwrite").options(**REPORT_CSV).csv(path)
    return path


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report back. Text is unchanged: blanks at its ends, quotes and line breaks stay, and empty text isn't null."""
    return spark.read.schema(schema).options(**REPORT_CSV, nullValue=NO_TEXT, multiLine=True).csv(path)


def write_kpi_json(df: DataFrame, path: str, partition_col: str = "scenario_name") -> str:
    """One JSON record per scenario, in a folder per scenario."""
    df.write.mode("overwrite").partitionBy(partition_col).json(path)
    return path


def read_kpi_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path).select(*[f.name for f in schema.fields])
