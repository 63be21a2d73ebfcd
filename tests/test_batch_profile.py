"""Profiles added up from stored batches against profiles of all rows so far."""

import numpy as np

from lendscope.operators import batch_profile
from lendscope.plans import profiling


def test_added_up_profiles_match_all_rows_so_far(spark, sf_dir):
    got = profiling.profiles_by_quarter(spark, sf_dir).toPandas().set_index(["batch", "column_name"])
    raw = spark.read.parquet(f"{sf_dir}/loan_months.parquet").toPandas()
    quarter = raw["loaded_at"].dt.year.astype(str) + "-Q" + raw["loaded_at"].dt.quarter.astype(str)
    assert len(got) == quarter.nunique() * len(raw.columns)
    for batch in sorted(quarter.unique())[::5] + [quarter.max()]:
        rows = raw[quarter <= batch]
        for column in raw.columns:
            one, values = got.loc[batch, column], rows[column].dropna()
            assert (one["row_count"], one["missing_count"]) == (len(rows), rows[column].isna().sum())
            assert abs(one["unique_count"] - values.nunique()) <= 0.05 * values.nunique()
            if values.dtype.kind not in "if" or values.empty:
                assert np.isnan(one["p50"])
                continue
            for name, p in batch_profile.QUANTILES.items():
                low, high = (values < one[name]).mean(), (values <= one[name]).mean()
                assert low - 0.01 <= p <= high + 0.01


def test_batches_are_added_and_replaced_alone(spark, tmp_path):
    path = str(tmp_path / "profiles")

    def rows(batch, values):
        return spark.createDataFrame([(batch, v, "t") for v in values], "batch string, x double, text string")

    def stored():
        found = batch_profile.running_profiles(batch_profile.read_profiles(spark, path)).where("column_name = 'x'")
        return sorted((r["batch"], r["row_count"], r["missing_count"], r["unique_count"], r["p50"]) for r in found.collect())

    batch_profile.store_profiles(rows("1", [None, None]), "batch", path)
    batch_profile.store_profiles(rows("2", [1.0, 2.0, 3.0]), "batch", path)
    once = stored()
    assert once == [("1", 2, 2, 0, None), ("2", 5, 2, 3, 2.0)]
    batch_profile.store_profiles(rows("2", [3.0, 2.0, 1.0]), "batch", path)
    assert stored() == once
