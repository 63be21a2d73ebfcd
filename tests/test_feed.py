"""Streams that watch the feed: weeks written once, late rows counted, silent loans alerted once."""

import datetime
import os
import tempfile

import pandas as pd
import pytest

from lendscope.sources.tables import SCHEMAS
from lendscope.streaming import feed


def _rows(spark, rows):
    """``(loan, month, loaded_at, graduated)`` as panel rows."""
    named = [{"loan_id": i, "month_asof": m, "loaded_at": datetime.datetime.fromisoformat(t), "graduated_this_month": g, "closed_this_month": 0} for i, m, t, g in rows]
    return spark.createDataFrame([tuple(r.get(f.name) for f in SCHEMAS["loan_months"]) for r in named], SCHEMAS["loan_months"])


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="run-feed-", dir="/tmp")


def test_each_week_is_written_once_and_late_rows_are_counted(spark, root):
    landing, out, checkpoint = (os.path.join(root, p) for p in ("landing", "out", "checkpoint"))

    def arrive(*rows):
        _rows(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        feed.run_weekly_delays(spark, landing, out, checkpoint)
        return {str(r["week"]): tuple(r)[1:] for r in feed.read_weekly_delays(spark, out).collect()}

    assert arrive((1, 1, "2022-03-02 12:00:00", 0), (2, 1, "2022-03-06 12:00:00", 0)) == {}
    first = arrive((1, 2, "2022-03-21 00:00:00", 0))
    assert first == {"2022-02-28": (2, 3.5, 5.5)}
    assert arrive((3, 1, "2022-03-03 00:00:00", 0), (3, 2, "2022-03-22 00:00:00", 0)) == first
    assert [tuple(r) for r in feed.late_rows(feed.read_weekly_delays(spark, out), landing).collect()] == [(datetime.date(2022, 2, 28), 1)]
    feed.heartbeat(spark, landing, "2022-06-01")
    feed.run_weekly_delays(spark, landing, out, checkpoint)
    feed.run_weekly_delays(spark, landing, out, checkpoint)
    weeks = feed.read_weekly_delays(spark, out).collect()
    assert sorted((str(r["week"]), r["n_rows"]) for r in weeks) == [("2022-02-28", 2), ("2022-03-21", 2)]


class State:
    """Keeps a loan's state as a stream would."""

    exists, hasTimedOut, get, due = False, False, None, None

    def update(self, value):
        self.exists, self.get = True, value

    def setTimeoutTimestamp(self, at):
        self.due = at


def test_a_silent_loan_is_alerted_once_and_its_return_noted():
    def arrive(state, *rows):
        frame = pd.DataFrame([(m, pd.Timestamp(t), e) for m, t, e in rows], columns=["month_asof", "loaded_at", "ended"])
        return [tuple(r) for out in feed.follow_loan((7,), iter([frame]), state) for r in out.itertuples(index=False)]

    def time_out(state):
        state.hasTimedOut = True
        found = [tuple(r) for out in feed.follow_loan((7,), iter([]), state) for r in out.itertuples(index=False)]
        state.hasTimedOut = False
        return found

    state = State()
    assert arrive(state, *[(m, f"2022-{m + 2:02}-05", False) for m in range(1, 6)]) == []
    assert pd.Timestamp(state.due, unit="ms") == pd.Timestamp("2022-10-01")
    assert time_out(state) == [(7, 9, 5, 0)]
    assert arrive(state, (5, "2022-11-01", False)) == [] and arrive(state, (6, "2022-11-02", False)) == [(7, 9, 5, 1)]
    assert arrive(state, (7, "2024-01-01", False)) == []
    ended = State()
    assert arrive(ended, (1, "2022-03-05", False), (2, "2022-04-05", True), (3, "2023-04-05", False)) == []
    # both found within one batch; a row loaded at the very start of a month isn't known then
    assert arrive(State(), (1, "2022-03-05", False), (2, "2022-06-01", False)) == [(7, 5, 1, 0), (7, 5, 1, 1)]


def test_many_loans_are_followed_in_few_calls(spark, root, monkeypatch):
    """Made-up loans that report one month and then fall silent: one call a group and batch, not one a loan."""
    calls = os.path.join(root, "calls")
    follow = feed.follow_loans

    def counted(key, batches, state):
        with open(calls, "a") as log:
            log.write("x")
        yield from follow(key, batches, state)

    monkeypatch.setattr(feed, "follow_loans", counted)
    monkeypatch.setattr(feed, "LOAN_GROUPS", 4)
    landing, out = os.path.join(root, "landing"), os.path.join(root, "out")
    _rows(spark, [(i, 1, "2022-03-05", 0) for i in range(300)]).coalesce(1).write.parquet(landing)
    feed.heartbeat(spark, landing, "2023-01-01")
    feed.run_silence_alerts(spark, landing, out, os.path.join(root, "checkpoint"))
    assert sorted(tuple(r) for r in feed.read_silence_alerts(spark, out).collect()) == [(i, 5, 1, 0) for i in range(300)]
    assert os.path.getsize(calls) < 50


def test_alerts_survive_a_restart(spark, root):
    landing, out, checkpoint = (os.path.join(root, p) for p in ("landing", "out", "checkpoint"))
    for rows in ([(1, 1, "2022-03-05", 0), (2, 1, "2022-03-05", 0), (3, 1, "2022-03-05", 1)], [(2, m, f"2022-{m + 2:02}-05", 0) for m in range(2, 8)]):
        _rows(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        feed.run_silence_alerts(spark, landing, out, checkpoint)
    assert [tuple(r) for r in feed.read_silence_alerts(spark, out).collect()] == [(1, 5, 1, 0)]
    feed.run_silence_alerts(spark, landing, out, checkpoint)
    assert spark.read.parquet(out).count() == 1
