"""Published reports read back unchanged."""

import pytest

from lendscope.plans import loss
from lendscope.sources.stage import read_report_csv, write_report_csv

TEXTS = [" Auto ", "Auto", "", None, "  ", "\t", 'a "quoted" one', '"', '""', "back\\slash", "\\", "\\N.", "one\ntwo", "one\r\ntwo", "\r", "a,b", "'", "é 日本", "#", "null", "ends with \\"]


@pytest.mark.parametrize("columns", ["text string, n int", "n int, text string"])
def test_text_comes_back_as_it_was(spark, tmp_path, columns):
    rows = [(t, i) if columns.startswith("text") else (i, t) for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, columns)
    path = write_report_csv(df.repartition(2), str(tmp_path / "report.csv"))
    back = read_report_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_loss_report_keeps_products_apart_that_differ_in_blanks(spark, small_dir, tmp_path):
    for table in ("pd_rates", "lgd_rates", "default_timing", "stress_scenarios", "exposures"):
        df = spark.read.parquet(f"{small_dir}/{table}.parquet")
        if "product" in df.columns:
            df = df.unionByName(df.where("product = 'vehicle'").replace({"vehicle": " vehicle "}, subset="product"))
        df.write.parquet(f"{tmp_path}/{table}.parquet")
    products = {r["product"] for r in loss.loss_stress_report(spark, str(tmp_path)).collect()}
    assert {"vehicle", " vehicle "} <= products
