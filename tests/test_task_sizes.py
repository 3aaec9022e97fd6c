"""Test that flight-level jobs scale task count rather than task size as the input grows."""

import pytest

from tarmac import session
from tarmac.model.views import read_archive_flights
from tarmac.quality import keys
from tarmac.reports import passengers
from tests.support.compare import final_plan, collect_rows

QUERIES = [
    passengers.connection_reliability,
    keys.flight_key_report,
]


@pytest.mark.parametrize("query", QUERIES)
def test_shuffle_partitions_scale_with_flight_count(
    spark, messy_archive, monkeypatch, query
):
    expected = collect_rows(query(spark, messy_archive))
    rows_per_task = read_archive_flights(spark, messy_archive).count() / 8.5
    monkeypatch.setattr(session, "_ROWS_PER_TASK", rows_per_task, raising=False)
    result_df = query(spark, messy_archive)
    assert (
        ", 9), ENSURE_REQUIREMENTS" in final_plan(result_df)
        and collect_rows(result_df) == expected
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
