"""Nightly load: three independent tasks, each retried on failure."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.concurrency import run_concurrently
from tarmac.plans.load import load_airlines, load_airports, load_flights
from tarmac.sources.delivery import Delivery
from tarmac.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

DEFAULT_RETRIES = 2
DEFAULT_RETRY_DELAY = timedelta(minutes=5)


@dataclass(frozen=True)
class TaskResult:
    """A task's attempt count, and its last error if every attempt failed."""

    attempts: int
    error: Exception | None = None

    @property
    def status(self) -> str:
        """``success`` or ``failed``."""
        return "success" if self.error is None else "failed"


def run_nightly_load(
    delivery: Delivery,
    warehouse: Warehouse,
    run_date: date,
    retries: int = DEFAULT_RETRIES,
    pause: timedelta = DEFAULT_RETRY_DELAY,
) -> dict[str, TaskResult]:
    """Load airlines, airports and flights concurrently; a failure affects only its own task.

    All delivered flights form a single batch dated ``run_date``. If it fails key validation, the
    task fails and publishes no flights. Every task is idempotent, so retries never duplicate rows.
    """

    def load_flight_batch() -> None:
        load_flights(delivery, warehouse, run_date, one_batch=True).raise_if_refused()

    tasks = {
        "airlines": partial(load_airlines, delivery, warehouse),
        "airports": partial(load_airports, delivery, warehouse),
        "flights": load_flight_batch,
    }
    retrying_tasks = [
        partial(attempt, name, task, retries, pause) for name, task in tasks.items()
    ]
    return dict(
        zip(tasks, run_concurrently(warehouse.spark, retrying_tasks), strict=True)
    )


def attempt(
    name: str, task: Callable[[], None], retries: int, pause: timedelta
) -> TaskResult:
    """Run ``task``, retrying up to ``retries`` times and waiting ``pause`` between attempts."""
    attempts = 0
    while True:
        attempts += 1
        try:
            task()
        except Exception as error:
            log.warning(
                "task %s failed on try %d of %d: %s", name, attempts, retries + 1, error
            )
            if attempts > retries:
                return TaskResult(attempts, error)
            time.sleep(pause.total_seconds())
        else:
            return TaskResult(attempts)


def build_nightly_report(
    warehouse: Warehouse, results: Mapping[str, TaskResult]
) -> DataFrame:
    """Report each table's load task, task status, attempt count and current row count."""
    task_by_table = {
        warehouse.airlines: "airlines",
        warehouse.airports: "airports",
        warehouse.dates: "flights",
        warehouse.flights: "flights",
    }
    table_reports = [
        table.read().agg(
            F.lit(table.name).alias("table_name"),
            F.lit(task).alias("task"),
            F.lit(results[task].status).alias("status"),
            F.lit(results[task].attempts).alias("attempts"),
            F.count("*").alias("row_count"),
        )
        for table, task in task_by_table.items()
    ]
    return reduce(DataFrame.unionByName, table_reports)
