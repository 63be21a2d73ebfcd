"""Column profiles that add up: one stored sketch for each batch and column.

Distinct counts are kept as HyperLogLog sketches of value hashes and quantiles
as KLL sketches. Both can be merged, so the profile of everything that has
arrived follows from the stored sketches, and no old batch is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DISTINCT_BITS = 14  # standard error of distinct counts: 0.8%
QUANTILE_K = 2_000  # rank error of quantiles: about 0.1%
QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
STORED = "column_name string, row_count long, missing_count long, distinct_sketch binary, quantile_sketch binary, batch string"


def batch_profiles(df: DataFrame, batch: str) -> DataFrame:
    """One row for each value of ``batch`` and other column of ``df``, with counts and sketches; one pass over ``df``."""
    columns = [f for f in df.schema.fields if f.name != batch]
    numeric = {f.name for f in columns if isinstance(f.dataType, T.NumericType)}
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(columns):
        present = F.col(f.name).isNotNull()
        aggs += [F.count(f.name).alias(f"n{i}"), F.hll_sketch_agg(F.when(present, F.xxhash64(f.name)), DISTINCT_BITS).alias(f"d{i}")]
        if f.name in numeric:
            aggs.append(F.kll_sketch_agg_double(F.col(f.name).cast("double"), QUANTILE_K).alias(f"q{i}"))
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col("rows").alias("row_count"),
            (F.col("rows") - F.col(f"n{i}")).alias("missing_count"),
            F.col(f"d{i}").alias("distinct_sketch"),
            (F.when(F.col(f"n{i}") > 0, F.col(f"q{i}")) if f.name in numeric else F.lit(None).cast("binary")).alias("quantile_sketch"),
        )
        for i, f in enumerate(columns)
    ]
    return df.groupBy(F.col(batch).alias("batch")).agg(*aggs).select(F.inline(F.array(*rows)), "batch")


def store_profiles(df: DataFrame, batch: str, path: str) -> None:
    """Profile the batches in ``df`` and keep them under ``path``; a batch that is there already is replaced."""
    profiles = batch_profiles(df, batch).repartition("batch")
    profiles.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED).parquet(path)


def running_profiles(stored: DataFrame) -> DataFrame:
    """For each batch and column the profile of this and all earlier batches, from their stored ones."""
    so_far = Window.partitionBy("column_name").orderBy("batch")  # one row a batch
    merged = stored.select(
        "batch",
        "column_name",
        F.sum("row_count").over(so_far).alias("row_count"),
        F.sum("missing_count").over(so_far).alias("missing_count"),
        F.hll_union_agg("distinct_sketch").over(so_far).alias("distinct_sketch"),
        F.kll_merge_agg_double("quantile_sketch").over(so_far).alias("quantile_sketch"),
    )
    known = F.when(F.kll_sketch_get_n_double("quantile_sketch") > 0, F.col("quantile_sketch"))
    return merged.withColumn("known", known).select(
        "batch",
        "column_name",
        "row_count",
        "missing_count",
        F.hll_sketch_estimate("distinct_sketch").alias("unique_count"),
        *[F.kll_sketch_get_quantile_double("known", F.lit(p)).alias(name) for name, p in QUANTILES.items()],
    )
