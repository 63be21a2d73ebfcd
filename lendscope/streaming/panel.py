"""Streaming ingest of loan-month arrivals into the current panel and the monthly book.

Arrivals land as Parquet files in a folder; a file stream with the declared
schema reads them in arrival (file modification) order. Each micro-batch is
upserted into the current panel (``sources.current.merge_batch``) under a name
made of the stream's id and the batch's number; when a book summary path is
given, the months the batch touched are re-summarised from the current panel
and overwritten in the summary table.

Why not a watermark and a streaming aggregate: late rows may arrive any number
of months late and restate a loan-month already counted, so a month is never
final and a count must be revised, not incremented. Re-summarising the touched
months from the current panel gives exact figures however late a row is, and
every step of a micro-batch is idempotent, so a batch that is replayed after a
stop or a failure (same batch id, same files) leaves the same tables. Progress
lives in the checkpoint folder; a restart continues with the next files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lendscope.sources.current import merge_batch, read_current
from lendscope.sources.tables import SCHEMAS

PANEL_SCHEMA: T.StructType = SCHEMAS["loan_months"]

BOOK_SCHEMA = T.StructType(
    [
        T.StructField("scenario_name", T.StringType(), True),
        T.StructField("month_asof", T.IntegerType(), True),
        T.StructField("n_loans", T.LongType(), True),
        T.StructField("total_balance", T.DoubleType(), True),
        T.StructField("n_graduated", T.LongType(), True),
        T.StructField("dpd30_rate", T.DoubleType(), True),
    ]
)


def monthly_book(panel: DataFrame) -> DataFrame:
    """Per (scenario, month): loans on the book, balance, graduations and delinquency rate."""
    return panel.groupBy("scenario_name", "month_asof").agg(
        F.count(F.lit(1)).alias("n_loans"),
        F.coalesce(F.sum("balance"), F.lit(0.0)).alias("total_balance"),
        F.sum("graduated_this_month").cast("long").alias("n_graduated"),
        F.avg(F.col("dpd30").cast("double")).alias("dpd30_rate"),
    )


def refresh_book(spark: SparkSession, panel_path: str, book_path: str, months: list[int]) -> None:
    """Recompute the summary rows of ``months`` from the current panel and overwrite only those months."""
    if not months:
        return
    panel = read_current(spark, panel_path, PANEL_SCHEMA, months)
    (
        monthly_book(panel)
        .repartition("month_asof")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month_asof")
        .parquet(book_path)
    )


def read_book(spark: SparkSession, book_path: str) -> DataFrame:
    return spark.read.schema(BOOK_SCHEMA).parquet(book_path).select(*BOOK_SCHEMA.fieldNames())


def start_panel_ingest(
    spark: SparkSession,
    landing_dir: str,
    panel_path: str,
    checkpoint_dir: str,
    book_path: str | None = None,
    max_files_per_trigger: int = 8,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the ingest stream. ``available_now`` processes what has landed and stops;
    otherwise the stream runs on ``processing_time`` until stopped."""
    stream = (
        spark.readStream.schema(PANEL_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        # batch numbers start anew with a new checkpoint, the stream's id does not repeat
        stream_id = batch.sparkSession.read.schema("id string").json(f"{checkpoint_dir}/metadata").collect()[0]["id"]
        merge_batch(batch, panel_path, f"{stream_id}-{batch_id:09d}")
        if book_path is not None:
            months = batch.select("month_asof").distinct().collect()  # as many as the book has months, however large the batch
            refresh_book(batch.sparkSession, panel_path, book_path, sorted(r[0] for r in months))

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_panel_ingest(spark: SparkSession, landing_dir: str, panel_path: str, checkpoint_dir: str, book_path: str | None = None, **kw) -> None:
    """Process everything that has landed since the last run, then return."""
    query = start_panel_ingest(spark, landing_dir, panel_path, checkpoint_dir, book_path, available_now=True, **kw)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Reference SQL (DuckDB): the book summary over the current panel.

MONTHLY_BOOK_SQL = """
WITH panel AS (
  SELECT * FROM loan_months
  QUALIFY row_number() OVER (PARTITION BY loan_id, month_asof ORDER BY loaded_at DESC) = 1)
SELECT scenario_name, month_asof, count(*) AS n_loans, coalesce(sum(balance), 0.0) AS total_balance,
       sum(graduated_this_month) AS n_graduated, avg(dpd30) AS dpd30_rate
FROM panel GROUP BY scenario_name, month_asof
"""
