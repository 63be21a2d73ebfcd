"""Correcting predicted risks by observed outcomes, without changing their order."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def calibrate_risk(seen: DataFrame, rows: DataFrame, risk: str, outcome: str, out: str = "calibrated", by: str = "scenario_name") -> DataFrame:
    """Add ``out`` to ``rows``: the non-decreasing function of ``risk`` that fits ``outcome`` in ``seen`` best.

    It is fitted for each value of ``by`` by pooling neighbours that are out of
    order, which Spark does within ranges of the risk before joining the pools.
    Equal risks are counted together first. Between the risks seen the function is
    linear, beyond them constant. Rows of a group without outcomes get null, as do null risks.
    """
    counted = seen.where(F.col(risk).isNotNull() & F.col(outcome).isNotNull()).groupBy(by, risk).agg(
        F.avg(F.col(outcome).cast("double")).alias("__mean"), F.count(F.lit(1)).cast("double").alias("__n")
    )
    features = VectorAssembler(inputCols=[risk], outputCol="__risk", handleInvalid="keep")
    fit = IsotonicRegression(featuresCol="__risk", labelCol="__mean", weightCol="__n", predictionCol=out)
    known = F.col(risk).isNotNull()
    groups = [r[by] for r in counted.select(by).distinct().collect()]  # one model each
    unseen = reduce(lambda a, g: a & ~F.col(by).eqNullSafe(F.lit(g)), groups, F.lit(True))
    done = [rows.where(unseen | ~known).withColumn(out, F.lit(None).cast("double"))]
    for group in groups:
        own = F.col(by).eqNullSafe(F.lit(group))
        model = fit.fit(features.transform(counted.where(own)))
        done.append(model.transform(features.transform(rows.where(own & known))).drop("__risk"))
    return reduce(DataFrame.unionByName, done)
