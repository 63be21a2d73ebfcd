import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lendscope.plans import streams as jobs
from lendscope.sources.current import merge_batch, read_current
from lendscope.sources.stage import OPEN_FILES, read_stage_table, write_stage_table
from lendscope.sources.tables import SCHEMAS, read_table
from lendscope.streaming.panel import MONTHLY_BOOK_SQL, PANEL_SCHEMA, read_book, run_panel_ingest
from tests.helpers import assert_same


def _scratch(prefix):
    return tempfile.mkdtemp(prefix=f"run-{prefix}-", dir="/tmp")


@pytest.mark.parametrize("which", ["small", "odd"])
def test_upsert_backfill_matches_latest_versions(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    assert_same(jobs.panel_upserted(spark, folder, _scratch("panel") + "/t"), folder, jobs.CURRENT_PANEL_SQL)


def _same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upsert_is_idempotent_and_ignores_batch_boundaries(spark, small_dir):
    raw = read_table(spark, small_dir, "loan_months")
    one, many = _scratch("one") + "/t", _scratch("many") + "/t"
    merge_batch(raw, one, "all")
    cut = F.col("loaded_at") < F.lit("2024-06-01").cast("timestamp")
    for name, b in [("late", raw.where(~cut)), ("early", raw.where(cut)), ("again", raw.where(F.col("month_asof") % 2 == 0))]:
        merge_batch(b, many, name)
    a = read_current(spark, one, PANEL_SCHEMA)
    assert _same_rows(a, read_current(spark, many, PANEL_SCHEMA))
    merge_batch(raw.where(cut), many, "early")
    assert _same_rows(a, read_current(spark, many, PANEL_SCHEMA))
    month = F.col("month_asof") == 20
    assert _same_rows(a.where(month), read_current(spark, many, PANEL_SCHEMA, [20]))


def _files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(folder) for f in fs}


def test_a_batch_of_late_rows_adds_files_and_rewrites_none(spark, small_dir):
    raw = read_table(spark, small_dir, "loan_months")
    path = _scratch("late") + "/t"
    merge_batch(raw, path, "first")
    before = _files(path)
    late = raw.where(F.col("month_asof") == 5).limit(3).withColumn("loaded_at", F.lit("2031-01-01").cast("timestamp"))
    merge_batch(late, path, "late")
    after = _files(path)
    assert all(after[f] == t for f, t in before.items() if f.endswith(".parquet"))
    assert sum(os.path.getsize(f) for f in after.keys() - before.keys()) < 0.2 * sum(map(os.path.getsize, before))


def test_repeating_a_batch_completes_what_a_stopped_write_left(spark, small_dir):
    raw = read_table(spark, small_dir, "loan_months")
    path, whole = _scratch("crash") + "/t", _scratch("whole") + "/t"
    cut = F.col("loaded_at") < F.lit("2024-06-01").cast("timestamp")
    merge_batch(raw.where(cut), path, "early")
    raw.where(~cut).where("loan_id % 3 = 0").write.parquet(f"{path}/batch=late")  # as if the write had been cut off
    merge_batch(raw.where(~cut), path, "late")
    merge_batch(raw, whole, "all")
    assert _same_rows(read_current(spark, path, PANEL_SCHEMA), read_current(spark, whole, PANEL_SCHEMA))
    assert spark.read.parquet(path).count() == raw.count()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_change_log_matches_sql_and_a_rerun_changes_nothing(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    path = _scratch("log") + "/t"
    for _ in range(2):
        log = jobs.panel_changes(spark, folder, path)
        assert_same(log, folder, jobs.PANEL_CHANGES_SQL)
    inserted = log.agg(F.sum("n_inserted")).collect()[0][0]
    assert inserted == read_current(spark, path, PANEL_SCHEMA).count()


def test_stage_roundtrip_keeps_every_row_and_scenario(spark, sf_dir):
    got = jobs.stage_roundtrip(spark, sf_dir, _scratch("stage"))
    assert_same(got, sf_dir, jobs.STAGE_ROUNDTRIP_SQL)


def _land(raw, landing, ys):
    for y in ys:
        raw.where(F.year("loaded_at") == y).coalesce(1).write.mode("append").parquet(landing)


def test_stream_restarts_without_loss_or_double_counting(spark, small_dir):
    root = _scratch("stream")
    raw = read_table(spark, small_dir, "loan_months")
    years = sorted(r[0] for r in raw.select(F.year("loaded_at")).distinct().collect())
    landing, panel, ckpt, book = (os.path.join(root, p) for p in ("landing", "panel", "ckpt", "book"))
    _land(raw, landing, years[:2])
    run_panel_ingest(spark, landing, panel, ckpt, book, max_files_per_trigger=1)
    _land(raw, landing, years[2:])
    run_panel_ingest(spark, landing, panel, ckpt, book, max_files_per_trigger=1)
    run_panel_ingest(spark, landing, panel, ckpt, book, max_files_per_trigger=1)
    cols = [f.name for f in SCHEMAS["loan_months"].fields]
    sql = f"SELECT {', '.join(cols)} FROM loan_months QUALIFY row_number() OVER (PARTITION BY loan_id, month_asof ORDER BY loaded_at DESC) = 1"
    assert_same(read_current(spark, panel, PANEL_SCHEMA), small_dir, sql)
    assert_same(read_book(spark, book), small_dir, MONTHLY_BOOK_SQL)


def test_a_new_stream_into_an_old_panel_adds_its_batches(spark, small_dir):
    root = _scratch("streams")
    raw = read_table(spark, small_dir, "loan_months")
    odd = F.col("month_asof") % 2 == 1
    for part, rows in (("a", raw.where(odd)), ("b", raw.where(~odd))):
        rows.write.parquet(f"{root}/{part}")
        run_panel_ingest(spark, f"{root}/{part}", f"{root}/panel", f"{root}/checkpoint-{part}")
    loan_months = raw.select("loan_id", "month_asof").distinct().count()
    assert read_current(spark, f"{root}/panel", PANEL_SCHEMA).count() == loan_months


def test_staged_write_keeps_a_file_open_per_scenario(spark, tmp_path):
    rows = spark.createDataFrame([("base", 1), ("shock", 2), ("base", 3), (None, 4)], "scenario_name string, loan_id bigint")
    spark.conf.unset(OPEN_FILES)
    write_stage_table(rows, str(tmp_path), "raw", "t")
    assert int(spark.conf.get(OPEN_FILES)) > 0  # 0 makes every task sort its rows
    spark.conf.set(OPEN_FILES, "1")  # fewer files than scenarios: the rest is sorted
    write_stage_table(rows, str(tmp_path), "raw", "t")
    assert spark.conf.get(OPEN_FILES) == "1"
    spark.conf.unset(OPEN_FILES)
    back = read_stage_table(spark, str(tmp_path), "raw", "t").select("scenario_name", "loan_id")
    assert sorted(back.collect(), key=lambda r: r["loan_id"]) == rows.collect()
