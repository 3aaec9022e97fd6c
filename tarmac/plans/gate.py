"""Primary key validation that each flight batch must pass before any of its rows are published."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.periods import is_in_dates
from tarmac.operators.keys import KeyCheckError, key_counts, key_fault
from tarmac.operators.tallies import sum_metrics
from tarmac.session import limit_partition_size
from tarmac.workspace import checkpoint

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchCheck:
    """The validation result returned by `check_batches`."""

    days: DataFrame
    """One row per ``batch_date`` and ``dt`` that was checked."""

    verdicts: DataFrame
    """One row per ``batch_date``, with its ``row_count`` and rejection ``reason``, if any."""

    accepted: frozenset[date]
    refused: dict[date, str]

    def is_accepted(self) -> Column:
        """Return a predicate for rows whose ``batch_date`` passed validation."""
        return is_in_dates("batch_date", self.accepted)

    def raise_if_refused(self) -> None:
        """Raise `KeyCheckError` if any batches were rejected, listing each with its reason."""
        if self.refused:
            errors = [
                f"batch {batch}: {reason}" for batch, reason in self.refused.items()
            ]
            raise KeyCheckError("; ".join(errors))


def check_batches(flights: DataFrame) -> BatchCheck:
    """Accept batches whose ``pk`` is unique and non-null; reject and log the rest.

    Scans only the key fields, in a single pass. Since pk is prefixed with dt, keys can be counted
    per day, which also gives load jobs the date partitions in each batch. One row per batch is
    collected to the driver.
    """
    with limit_partition_size(flights.sparkSession):
        daily_counts = checkpoint(key_counts(flights, "pk", by=["batch_date", "dt"]))
    results = sum_metrics(
        daily_counts.groupBy("batch_date"), "row_count", "distinct_keys", "null_keys"
    ).select("batch_date", "row_count", key_fault("pk").alias("reason"))
    reasons = {row.batch_date: row.reason for row in results.collect()}
    if None in reasons:
        raise ValueError("every flight needs a batch_date")

    rejected = {batch: reasons[batch] for batch in sorted(reasons) if reasons[batch]}
    for batch, reason in rejected.items():
        log.warning("refused batch %s: %s", batch, reason)
    accepted = frozenset(reasons.keys() - rejected.keys())
    return BatchCheck(
        daily_counts.select("batch_date", "dt"), results, accepted, rejected
    )


def latest_batch_per_day(flights: DataFrame) -> DataFrame:
    """Return the latest ``batch_date`` for each non-null ``dt``."""
    latest = flights.groupBy("dt").agg(F.max("batch_date").alias("batch_date"))
    return latest.filter(F.col("dt").isNotNull())
