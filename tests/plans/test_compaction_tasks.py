"""Test how compaction distributes work across tasks."""

import re

from tarmac.plans import compaction
from tests.support.rows import data_files, make_facts_df, flight


def test_small_partitions_are_spread_across_tasks(spark, warehouse, monkeypatch):
    table = warehouse.flights
    days = [f"2016-01-0{day}" for day in range(1, 10)]
    for number in (1, 2):
        table.append(make_facts_df(spark, [flight(number, day) for day in days]))
    monkeypatch.setattr(
        compaction, "_TASK_BYTES", table.file_sizes().first().bytes, raising=False
    )
    compaction.compact_days(table, table.stored_days())
    assert len(data_files(table)) == len(days)
    assert (
        max(int(re.search(r"part-(\d+)", name)[1]) for name in data_files(table)) >= 4
    )
