"""Two watches over the arriving loan-months: delays of the feed, and loans that fall silent.

Both read the landing folder as a file stream, keep event time by ``loaded_at`` and
add to a Parquet folder, each result once, also after a stop and restart. Event time
moves on only with rows. Where no more may come, a heartbeat, a row that
has nothing but ``loaded_at``, closes what is due by then; it is never counted itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lendscope.sources.tables import SCHEMAS

FIRST_MONTH = "2022-01-01"  # month 0
SILENT_AFTER = 4  # a loan is silent at the start of this month after its last
WEEKS = "week date, n_rows long, mean_delay_days double, max_delay_days double"
ALERTS = "loan_id long, alert_month int, last_month int, resumed int"
ALERT_COLUMNS = ["loan_id", "alert_month", "last_month", "resumed"]
LOAN_GROUPS = 512  # loans are followed in so many groups
WATCHED, RAISED, OVER = range(3)  # a loan is over once it has ended in time, or reports again after its alert


def heartbeat(spark: SparkSession, landing_dir: str, at: str) -> None:
    """Tell the streams over ``landing_dir`` that all rows loaded before ``at`` have arrived."""
    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["loan_months"] if f.name != "loaded_at"]
    spark.range(1).select(*empty, F.lit(at).cast("timestamp").alias("loaded_at")).write.mode("append").parquet(landing_dir)


def _arrivals(spark: SparkSession, landing_dir: str, files: int) -> DataFrame:
    stream = spark.readStream.schema(SCHEMAS["loan_months"]).option("maxFilesPerTrigger", files).parquet(landing_dir)
    return stream.withWatermark("loaded_at", "0 seconds")


def _run(results: DataFrame, path: str, checkpoint_dir: str) -> None:
    writer = results.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    query = writer.trigger(availableNow=True).start(path)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_weekly_delays(spark: SparkSession, landing_dir: str, path: str, checkpoint_dir: str, max_files_per_trigger: int = 8) -> None:
    """Add every week that has ended since the last run to ``path``: its rows and how long after month end they came."""
    month_end = F.add_months(F.lit(FIRST_MONTH).cast("date"), F.col("month_asof") + 1).cast("timestamp")
    delay = (F.unix_micros("loaded_at") - F.unix_micros(month_end)) / 86_400e6
    weeks = (
        _arrivals(spark, landing_dir, max_files_per_trigger)
        .groupBy(F.window("loaded_at", "7 days", startTime="4 days"))  # from Monday on
        .agg(F.count("loan_id").alias("n_rows"), F.avg(delay).alias("mean_delay_days"), F.max(delay).alias("max_delay_days"))
        .where("n_rows > 0")
        .select(F.to_date("window.start").alias("week"), "n_rows", "mean_delay_days", "max_delay_days")
    )
    _run(weeks, path, checkpoint_dir)


def read_weekly_delays(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(WEEKS).parquet(path)


def late_rows(weeks: DataFrame, landing_dir: str) -> DataFrame:
    """``week, n_late``: rows that came after their week had been written, for weeks that have any."""
    landed = weeks.sparkSession.read.schema(SCHEMAS["loan_months"]).parquet(landing_dir).where("loan_id is not null")
    counted = landed.groupBy(F.to_date(F.date_trunc("week", "loaded_at")).alias("week")).agg(F.count(F.lit(1)).alias("n_landed"))
    return weeks.join(counted, "week").select("week", (F.col("n_landed") - F.col("n_rows")).alias("n_late")).where("n_late > 0")


def _start_of(month: int) -> pd.Timestamp:
    return pd.Timestamp(FIRST_MONTH) + pd.DateOffset(months=month)


def _follow_row(loan: int, held: tuple | None, month: int, loaded: int, ended: bool, found: list[tuple]) -> tuple:
    """The loan's state after a row for ``month`` that was loaded in month ``loaded``; alerts are added to ``found``.

    The state is the last month known, the month at whose start an alert is due
    if no newer row comes, and how far the loan has got.
    """
    last, due, phase = held or (None, None, WATCHED)
    if phase == WATCHED and last is not None and due <= loaded:
        found.append((loan, due, last, 0))
        phase = RAISED
    if phase == RAISED and month > last:
        found.append((loan, due, last, 1))
        phase = OVER
    if phase == WATCHED:
        last = month if last is None else max(last, month)
        due = max(last + SILENT_AFTER, loaded + 1, 1)
        phase = OVER if ended else WATCHED
    return last, due, phase


def _in_order(batches: Iterator[pd.DataFrame]) -> pd.DataFrame:
    rows = pd.concat(list(batches)).sort_values("loaded_at", kind="stable")
    return rows.assign(loaded=(rows["loaded_at"].dt.year - 2022) * 12 + rows["loaded_at"].dt.month - 1)


def follow_loan(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Alert once when a loan has missed two months without having ended, and once more if it reports again.

    For streams that are grouped by loan; ``follow_loans`` does the same for many loans at a time.
    """
    held, found = (state.get if state.exists else None), []
    if state.hasTimedOut:
        last, due, _ = held
        found.append((key[0], due, last, 0))
        held = last, due, RAISED
    elif not pd.isna(key[0]):  # heartbeats have no loan
        rows = _in_order(batches)
        for month, loaded, ended in zip(rows["month_asof"].tolist(), rows["loaded"].tolist(), rows["ended"].tolist()):
            held = _follow_row(key[0], held, month, loaded, ended, found)
    if held is not None:
        state.update(held)
        if held[2] == WATCHED:
            state.setTimeoutTimestamp(int(_start_of(held[1]).timestamp() * 1000))
    yield pd.DataFrame(found, columns=ALERT_COLUMNS)


def follow_loans(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Follow all loans of a group; their states are kept together, one row of numbers for each."""
    rows = np.frombuffer(state.get[0], np.int64).reshape(-1, 4).tolist() if state.exists else []
    loans, found = {loan: tuple(held) for loan, *held in rows}, []
    if not state.hasTimedOut:
        new = _in_order(batches).dropna(subset="loan_id")  # heartbeats have no loan
        for loan, month, loaded, ended in zip(*(new[c].tolist() for c in ("loan_id", "month_asof", "loaded", "ended"))):
            loan = int(loan)
            loans[loan] = _follow_row(loan, loans.get(loan), int(month), loaded, ended, found)
    complete = pd.Timestamp(state.getCurrentWatermarkMs(), unit="ms")  # all rows loaded before have come
    this_month, next_due = (complete.year - 2022) * 12 + complete.month - 1, None
    for loan, (last, due, phase) in loans.items():
        if phase == WATCHED and due <= this_month:
            found.append((loan, due, last, 0))
            loans[loan] = last, due, RAISED
        elif phase == WATCHED:
            next_due = due if next_due is None else min(due, next_due)
    state.update((np.array([(loan, *held) for loan, held in loans.items()], np.int64).tobytes(),))
    if next_due is not None:
        state.setTimeoutTimestamp(int(_start_of(next_due).timestamp() * 1000))
    yield pd.DataFrame(found, columns=ALERT_COLUMNS)


def run_silence_alerts(spark: SparkSession, landing_dir: str, path: str, checkpoint_dir: str, max_files_per_trigger: int = 8) -> None:
    """Add the alerts that have come due since the last run to ``path``."""
    ended = (F.col("graduated_this_month") == 1) | (F.col("closed_this_month") == 1)
    group = F.pmod(F.xxhash64("loan_id"), F.lit(LOAN_GROUPS)).alias("loan_group")  # a call for each loan would cost far more than following it
    rows = _arrivals(spark, landing_dir, max_files_per_trigger).select(group, "loan_id", "month_asof", "loaded_at", ended.alias("ended"))
    followed = rows.groupBy("loan_group").applyInPandasWithState(
        follow_loans, ALERTS, "loans binary", "append", GroupStateTimeout.EventTimeTimeout
    )
    _run(followed, path, checkpoint_dir)


def read_silence_alerts(spark: SparkSession, path: str) -> DataFrame:
    """One row for each loan that fell silent; ``resumed`` is 1 if it has reported a newer month since."""
    return spark.read.schema(ALERTS).parquet(path).groupBy("loan_id", "alert_month", "last_month").agg(F.max("resumed").alias("resumed"))
