"""Helpers for building small synthetic test inputs row by row."""

import csv
import json
from datetime import date
from pathlib import Path

import pyarrow as pa

from tarmac.model.flights import to_facts
from tarmac.sources.archive import RAW_SCHEMAS
from tarmac.sources.schemas import AIRLINE_COLUMNS, FLIGHT_COLUMNS

FLIGHT_HEADER = [name.upper() for name in FLIGHT_COLUMNS]
AIRLINE_HEADER = ["Airline ID", "Name", "IATA", "ICAO", "Callsign", "Country", "Active"]

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "int": pa.int32(),
    "long": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
}


def flight(number=1, day="2016-01-01", batch="2016-01-02", **changes):
    """Build a raw record for an on-time flight, with ``changes`` overriding the defaults."""
    row = {
        **dict.fromkeys(FLIGHT_COLUMNS),
        "fl_date": day,
        "op_carrier": "AA",
        "op_carrier_fl_num": str(number),
        "origin": "AAA",
        "dest": "BBB",
        "crs_dep_time": "930.0",
        "dep_time": "930.0",
        "dep_delay": "0.0",
        "wheels_off": "940.0",
        "wheels_on": "1025.0",
        "crs_arr_time": "1030.0",
        "arr_time": "1030.0",
        "cancelled": "0.0",
        "crs_elapsed_time": "60.0",
        "actual_elapsed_time": "60.0",
        "air_time": "45.0",
        "batch_date": date.fromisoformat(batch),
    }
    assert changes.keys() <= row.keys()
    return row | changes


def airline(iata="AA", **changes):
    row = {"airline_id": "1", "name": f"Air {iata}", "country": "Utopia", "active": "Y"}
    return dict.fromkeys(AIRLINE_COLUMNS) | row | {"iata": iata} | changes


def airport(code="AAA", **changes):
    row = {
        "name": f"{code} Field",
        "type": "large_airport",
        "coordinates": "10.5, 50.25",
    }
    return row | {"iata_code": code, "iso_country": "UT"} | changes


def arrow_table(rows, schema):
    """Build an Arrow table from tuples or dicts and a flat DDL schema. Missing keys become null."""
    fields = [field.split() for field in schema.split(",")]
    names = [name for name, _ in fields]
    records = [row if isinstance(row, dict) else dict(zip(names, row)) for row in rows]
    return pa.Table.from_pylist(
        records, pa.schema([(n, _ARROW_TYPES[t]) for n, t in fields])
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(arrow_table(rows, schema))


def make_raw_df(spark, rows, table="raw_flights"):
    return make_df(spark, rows, RAW_SCHEMAS[table])


def make_facts_df(spark, rows):
    return to_facts(make_raw_df(spark, rows))


def evaluate(spark, column_fn, values, data_type="string"):
    """Apply ``column_fn`` to a column of ``values`` and return the results as a list."""
    input_df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in input_df.select(column_fn(input_df["value"])).collect()]


def write_csv(path, header, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([header, *rows])


def write_flights(path, flights):
    write_csv(
        path, FLIGHT_HEADER, [[row[name] for name in FLIGHT_COLUMNS] for row in flights]
    )


def write_delivery(root, flights, airlines=None, airports=None, batch_folders=True):
    """Write the flight, airline and airport source files under ``root``."""
    airline_rows = [
        [row[name] for name in AIRLINE_COLUMNS] for row in airlines or [airline()]
    ]
    write_csv(root / "airlines" / "airlines.csv", AIRLINE_HEADER, airline_rows)
    (root / "airports").mkdir(exist_ok=True)
    airport_rows = airports or [airport("AAA"), airport("BBB")]
    (root / "airports" / "register.json").write_text(json.dumps(airport_rows))
    for batch in {row["batch_date"] for row in flights}:
        name = f"batch_date={batch}/flights.csv" if batch_folders else f"{batch}.csv"
        write_flights(
            root / "flights" / name, [r for r in flights if r["batch_date"] == batch]
        )
    return str(root)


def data_files(table):
    """Map each data file's path, relative to the table root, to its modification time."""
    root = Path(table.path)
    return {
        str(f.relative_to(root)): f.stat().st_mtime_ns
        for f in root.rglob("part-*.parquet")
    }
