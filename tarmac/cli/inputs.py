"""Command inputs and report argument resolution."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date
from fractions import Fraction
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.model.airlines import airline_dimension
from tarmac.model.airports import airport_dimension
from tarmac.model.flights import to_facts
from tarmac.plans.history import dimension_history_table
from tarmac.reports.estimates import service_sketch_table
from tarmac.sources.delivery import Delivery
from tarmac.storage.table import Table
from tarmac.storage.warehouse import Warehouse

# String parsers for report parameters, keyed by type annotation.
_PARAMETER_PARSERS: dict[str, Callable[[str], Any]] = {
    "str | None": str,
    "int": int,
    "float": float,
    "Fraction": Fraction,
    "date": date.fromisoformat,
    "date | None": date.fromisoformat,
    "tuple[int, ...]": lambda text: tuple(map(int, text.split(","))),
}


class UsageError(ValueError):
    """Raised when a command-line argument is missing or invalid."""


@dataclass(frozen=True)
class Inputs:
    """Provides access to a command's source files, warehouse and their tables.

    ``flights``, ``airlines`` and ``airports`` are read from the warehouse if one is configured,
    and are otherwise parsed directly from the source files.
    """

    spark: SparkSession
    run_date: date
    delivery_root: str | None = None
    warehouse_root: str | None = None
    csv_options: Mapping[str, str] = field(default_factory=dict)
    json_options: Mapping[str, str] = field(default_factory=dict)
    since: date | None = None
    before: date | None = None

    @property
    def delivery(self) -> Delivery:
        """The delivered files."""
        if not self.delivery_root:
            raise UsageError("this needs --source")
        return Delivery(
            self.spark, self.delivery_root, self.csv_options, self.json_options
        )

    @property
    def warehouse(self) -> Warehouse:
        """The warehouse specified by ``--warehouse``."""
        if not self.warehouse_root:
            raise UsageError("this needs --warehouse")
        return Warehouse(self.spark, self.warehouse_root)

    @property
    def flights(self) -> DataFrame:
        """Flight facts, filtered by ``since`` (inclusive) and ``before`` (exclusive) if set."""
        df = (
            _read_required_table(self.warehouse.flights)
            if self.warehouse_root
            else to_facts(self.delivered)
        )
        if self.since:
            df = df.filter(F.col("dt") >= self.since)
        return df.filter(F.col("dt") < self.before) if self.before else df

    @property
    def airlines(self) -> DataFrame:
        """The airline dimension."""
        if self.warehouse_root:
            return _read_required_table(self.warehouse.airlines)
        return airline_dimension(self.delivery.airlines())

    @property
    def airports(self) -> DataFrame:
        """The airport dimension."""
        if self.warehouse_root:
            return _read_required_table(self.warehouse.airports)
        return airport_dimension(self.delivery.airports())

    @property
    def delivered(self) -> DataFrame:
        """The raw source flights, with values as unparsed strings."""
        return self.delivery.flights(self.run_date)

    def call(
        self, report: Callable[..., DataFrame], raw_params: Mapping[str, str]
    ) -> DataFrame:
        """Call ``report``, injecting tables by parameter name and the rest from ``raw_params``."""
        table_loaders = self._tables()
        parameters = inspect.signature(report).parameters
        settable = [
            name
            for name in parameters
            if parameters[name].annotation in _PARAMETER_PARSERS
        ]
        if unknown := sorted(raw_params.keys() - settable):
            raise UsageError(
                f"cannot set {unknown[0]}; the report takes {settable or 'nothing'}"
            )

        kwargs = {}
        for name, parameter in parameters.items():
            if name in table_loaders:
                kwargs[name] = table_loaders[name]()
            elif name in raw_params:
                kwargs[name] = _parse_parameter(parameter, raw_params[name])
            elif parameter.default is parameter.empty:
                raise UsageError(f"this needs --set {name}=VALUE")
        return report(**kwargs)

    def _tables(self) -> dict[str, Callable[[], DataFrame | Delivery | Warehouse]]:
        return {
            "flights": lambda: self.flights,
            "airlines": lambda: self.airlines,
            "airports": lambda: self.airports,
            "warehouse": lambda: self.warehouse,
            "stored": lambda: _read_required_table(self.warehouse.flights),
            "periods": lambda: _read_required_table(
                dimension_history_table(self.warehouse)
            ),
            "sketches": lambda: _read_required_table(
                service_sketch_table(self.warehouse)
            ),
            "delivery": lambda: self.delivery,
            "delivered": lambda: self.delivered,
            "incoming": lambda: to_facts(self.delivered),
            "listed": lambda: self.delivery.airlines(),
            "register": lambda: self.delivery.airports(),
            "feed": lambda: self.delivery.details(self.run_date),
        }


def _read_required_table(table: Table) -> DataFrame:
    """Read a table or raise if it is missing, so a mistyped path is not treated as empty data."""
    if not table.exists():
        raise UsageError(f"{table.path} does not exist")
    return table.read()


def _parse_parameter(parameter: inspect.Parameter, text: str) -> Any:
    try:
        return _PARAMETER_PARSERS[parameter.annotation](text)
    except ValueError as error:
        raise UsageError(
            f"{parameter.name} must be {parameter.annotation}: {error}"
        ) from error
