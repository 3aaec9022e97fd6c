"""Tests for how much incoming flight data a track record upsert checkpoints."""

from datetime import date

from tarmac.streaming import track_record
from tarmac.workspace import checkpoint
from tests.support.compare import collect_rows
from tests.support.rows import make_facts_df, flight


def test_only_recent_days_of_batch_are_checkpointed(spark, warehouse, monkeypatch):
    checkpointed_dfs = []

    def checkpoint_spy(df):
        checkpointed_dfs.append(checkpoint(df))
        return checkpointed_dfs[-1]

    monkeypatch.setattr(track_record, "checkpoint", checkpoint_spy)
    daily_flights = [flight(day=f"2016-01-{day}") for day in range(1, 31)]
    same_day_flights = [
        flight(day="2016-01-30", dep_delay=str(delay)) for delay in range(12)
    ]
    table = track_record.track_records(warehouse)
    track_record.upsert_track_records(
        table, make_facts_df(spark, daily_flights + same_day_flights), buckets=2
    )
    metrics = collect_rows(
        table.read(), "days", "first_dt", "delayed_days", "max_delay"
    )
    assert metrics == [(10, date(2016, 1, 21), 1, 11)]
    assert [df.count() for df in checkpointed_dfs] == [10]
