"""Preflight checks that a load can access everything it needs before it writes anything."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple
from urllib.parse import urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from tarmac.sources.delivery import Delivery
from tarmac.sources.object_store import has_credentials_for
from tarmac.storage.folders import Location, ManagedFolder, has_connector
from tarmac.storage.warehouse import Warehouse
from tarmac.workspace import SHARED_FOLDER_SETTING, get_checkpoint_dir

CHECK_RESULT_SCHEMA = (
    "subject string, location string, check string, passes boolean, problem string"
)


class SetupError(RuntimeError):
    """Raised when a load cannot run with the current setup."""


class CheckResult(NamedTuple):
    """The result of running one ``check`` on one ``subject``."""

    subject: str
    location: str
    check: str
    passes: bool
    problem: str | None


def run_setup_checks(
    delivery: Delivery, warehouse: Warehouse, needs_credentials: bool = False
) -> list[CheckResult]:
    """Check the source, warehouse and checkpoint directory, stopping each at its first failure.

    Each needs a filesystem connector, and buckets need credentials if ``needs_credentials`` is set.
    The source must contain three readable inputs. The other two must be writable, which is tested
    by creating and deleting a probe file. No flight records are read.
    """
    spark = warehouse.spark

    def build_access_checks(uri: str) -> dict[str, Callable[[], object]]:
        auth_checks = (
            {"key": partial(_require_credentials, spark, uri)}
            if needs_credentials
            else {}
        )
        return {"connector": partial(_require_connector, spark, uri), **auth_checks}

    source_checks = {
        "exists": partial(_require_folder, spark, delivery.root),
        "airlines": lambda: delivery.airlines().first(),
        "airports": lambda: delivery.airports().first(),
        "flights": delivery.flights,
    }
    checkpoint_uri = spark.conf.get(SHARED_FOLDER_SETTING, "")
    subjects = [
        ("source", delivery.root, source_checks),
        (
            "warehouse",
            warehouse.root,
            {"writable": lambda: _require_write_access(spark, warehouse.root)},
        ),
        (
            "checkpoints",
            checkpoint_uri,
            {
                "writable": lambda: _require_write_access(
                    spark, get_checkpoint_dir(spark)
                )
            },
        ),
    ]
    results = []
    for subject, uri, checks in subjects:
        for name, check in (build_access_checks(uri) | checks).items():
            error = _get_check_error(check)
            results.append(CheckResult(subject, uri, name, error is None, error))
            if error:
                break
    return results


def validate_setup(
    delivery: Delivery, warehouse: Warehouse, needs_credentials: bool = False
) -> None:
    """Raise a `SetupError` listing the failures if `run_setup_checks` reports any."""
    results = run_setup_checks(delivery, warehouse, needs_credentials)
    if errors := [
        f"{result.subject}: {result.problem}" for result in results if not result.passes
    ]:
        raise SetupError("; ".join(errors))


def _get_check_error(check: Callable[[], object]) -> str | None:
    try:
        check()
    except Py4JJavaError as error:
        return error.java_exception.toString().partition("\n")[0]
    except (OSError, ValueError, RuntimeError, PySparkException) as error:
        return str(error).partition("\n")[0]
    return None


def _require_connector(spark: SparkSession, uri: str) -> None:
    scheme = urlsplit(uri).scheme
    if scheme and not has_connector(spark, scheme):
        package = "org.apache.hadoop:hadoop-aws" if scheme == "s3a" else "its connector"
        raise SetupError(
            f"Spark cannot read {scheme}:// paths; add {package} to spark.jars.packages"
        )


def _require_credentials(spark: SparkSession, uri: str) -> None:
    if not has_credentials_for(spark, uri):
        raise SetupError(f"no key is configured for {uri}")


def _require_folder(spark: SparkSession, uri: str) -> None:
    if not Location(spark, uri).exists():
        raise SetupError(f"{uri} does not exist")


def _require_write_access(spark: SparkSession, uri: str) -> None:
    probe = ManagedFolder(spark, uri)
    probe.mark("_PROBE")
    probe.remove()
