"""A small, dense, synthetic test archive covering every kind of data quality issue.

A few airlines and airports share enough flights to produce ties, connections, streaks and key
conflicts. A third of the flights are duplicates of a single row.
"""

import json
import random
import re
from datetime import date, timedelta

import pyarrow.parquet as pq

from tarmac.model.airlines import JUNK_AIRLINE_CODES
from tarmac.model.airports import AIRPORT_TYPES, JUNK_AIRPORT_CODES
from tarmac.model.flights import TIME_SOURCE_COLUMNS, DELAY_REASONS
from tarmac.sources.archive import RAW_SCHEMAS
from tarmac.sources.schemas import FLIGHT_CODE_COLUMNS, FLIGHT_COLUMNS
from tests.support.rows import FLIGHT_HEADER, airline, airport, arrow_table, flight

AIRLINES = ["AA", "Q7", "Q", "ZZ", "é1"]
AIRPORT_COORDINATES = {
    "HUB": "10.0, 50.0",
    "AAA": "10.5, 50.5",
    "BBB": "11.0, 49.6",
    "TWN": "11.0, 49.6",
    "CCC": "20.0, 45.0",
    "EST": "179.8, -17.0",
    "WST": "-179.7, -17.2",
    "NPO": "0, 89.9",
    "NPT": "180, 89.8",
    "BAD": "200, 95",
    "ÅÄÖ": "12.5",
}

# The date range spans a leap day and the start of daylight saving time.
FIRST_DAY, DAYS = date(2016, 2, 10), 45

_EDGE_CASE_DATES = [
    None,
    "",
    "n/a",
    "2016-02-30",
    " 2016-3-1 ",
    "2016-03-02T10:00",
    "2015-03",
    "1200",
]
_EDGE_CASE_CODES = [None, "", "-", "aa", "AA ", "\\N", 'a,"b"', "0"]
_EDGE_CASE_REMARKS = [
    "a",
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "ends in \\",
    '""',
    " ",
    "#",
]
_EDGE_CASE_NUMBERS = [
    None,
    "",
    "n/a",
    "0.9",
    "-3.7",
    "1e3",
    " 12 ",
    "+7",
    "99999999999",
    "2147483647",
]
_EDGE_CASE_TIMES = [None, "-5", "975.0", "12345", "2400.0", "0.0", "9:30"]


def write_archive(archive_dir, tables):
    """Write ``tables`` as a Parquet archive. Omitted tables are written empty."""
    for name, schema in RAW_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), archive_dir / f"{name}.parquet"
        )
    return str(archive_dir)


def generate_messy_tables(seed=1):
    rng = random.Random(seed)
    timetable = _generate_timetable(rng)
    days = [FIRST_DAY + timedelta(offset) for offset in range(DAYS)]

    history = []
    for day in [date(2015, 3, 1), *days[:20], *days[22:]]:
        history += _generate_daily_flights(rng, timetable, day, day + timedelta(1))
    for row in rng.sample(history, 60):
        redelivery_date = row["batch_date"] + timedelta(rng.choice([0, 1, 6, 7, 8, 30]))
        history.append(
            row
            | {"batch_date": redelivery_date}
            | rng.choice([{}, {"dep_delay": "77"}])
        )
    history += [flight(12, op_carrier="Q7"), flight(712, op_carrier="Q")]
    duplicate_row = flight(
        5, "2016-03-13", "2016-03-14", origin="HUB", dep_delay="61.0"
    )
    history += [duplicate_row] * (len(history) // 2)
    rng.shuffle(history)

    incoming = []
    for night in range(1, 10):
        batch_date = days[-1] + timedelta(night + 1)
        for day in (batch_date - timedelta(1), rng.choice(days[-5:])):
            incoming += _generate_daily_flights(rng, timetable, day, batch_date)
    incoming.append(incoming[len(incoming) // 2])

    editions = [
        row | {"edition_date": day}
        for day in days[3::9]
        for row in _generate_airlines(rng, 0.8)
    ]
    return {
        "raw_flights": history,
        "incoming_flights": incoming,
        "raw_airlines": _generate_airlines(rng, 1.0),
        "airline_editions": editions,
        "raw_airports": _generate_airports(rng),
        "flight_files": _make_flight_files(history),
        "airport_files": _make_airport_files(_generate_airports(rng)),
        "flight_details": _generate_details(rng, [*history, *incoming[:20]]),
        "airport_editions": [
            row | {"edition_date": days[-1] + timedelta(offset)}
            for offset, size in ((-30, 30), (-9, 30), (4, 0), (6, 30), (8, 35))
            for row in [airport("-"), *rng.sample(_generate_airports(rng), size)]
        ],
    }


def _generate_details(rng, flights):
    """Generate zero to two detail rows per flight, usually with one tail number per flight number."""

    def make_detail_row(row):
        default_tail_number = f"N{row['op_carrier_fl_num']}"
        return row | {
            "tail_num": rng.choice([*[default_tail_number] * 12, "N1", "", None]),
            "diverted": rng.choice([*["0.0"] * 12, "1.0", "1", "2", "n/a", None]),
            "crs_dep_time": row["crs_dep_time"]
            and row["crs_dep_time"].removesuffix(".0"),
            "batch_date": row["batch_date"] + timedelta(rng.choice([0, 0, 20])),
        }

    return [
        make_detail_row(row)
        for row in flights
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2]))
    ]


def _generate_timetable(rng):
    legs = []
    for number in range(1, 25):
        carrier = rng.choice(["AA", "AA", *AIRLINES])
        dep_minute = rng.randrange(0, 1200, 15)
        first_origin, final_dest = rng.choices(
            ["AAA", "BBB", "XXX", *AIRPORT_COORDINATES], k=2
        )
        for origin, dest in ((first_origin, "HUB"), ("HUB", final_dest)):
            duration = rng.choice([45, 60, 120])
            legs.append(
                (carrier, number, origin, dest, dep_minute, duration, rng.random())
            )
            dep_minute += duration + rng.choice([30, 45, 180])
    return legs


def _generate_daily_flights(rng, timetable, day, batch_date):
    def format_hhmm(minutes):
        return f"{minutes // 60 % 24 * 100 + minutes % 60}.0"

    rows, is_disrupted_day = [], rng.random() < 0.08
    for (
        carrier,
        number,
        origin,
        dest,
        dep_minute,
        duration,
        delay_propensity,
    ) in timetable:
        if rng.random() < 0.1:
            continue
        is_late = is_disrupted_day or rng.random() < delay_propensity**2
        delay = rng.choice([1, 15, 31, 59, 60, 200] if is_late else [-9, -3, 0])
        elapsed = duration + rng.choice([-10, 0, 5])
        row = flight(
            number, day.isoformat(), batch_date.isoformat(), op_carrier=carrier
        ) | {
            "origin": origin,
            "dest": dest,
            "crs_dep_time": format_hhmm(dep_minute),
            "dep_time": format_hhmm(dep_minute + delay),
            "wheels_off": format_hhmm(dep_minute + delay + rng.randrange(5, 30)),
            "wheels_on": format_hhmm(
                dep_minute + delay + elapsed - rng.randrange(2, 9)
            ),
            "crs_arr_time": format_hhmm(dep_minute + duration),
            "arr_time": format_hhmm(dep_minute + delay + elapsed),
            "dep_delay": f"{delay}.0",
            "crs_elapsed_time": f"{duration}.0",
            "actual_elapsed_time": f"{elapsed}.0",
        }
        if delay >= 15:
            delay_values = [None, "0.0", "0.0", "-2.0", "15.0", "40.0"]
            row |= {
                f"{reason}_delay": rng.choice(delay_values) for reason in DELAY_REASONS
            }
        if rng.random() < (0.4 if is_disrupted_day else 0.04):
            row |= {"cancelled": "1.0", "cancellation_code": rng.choice("ABCD")}
            row |= rng.choice([{}, dict.fromkeys(["dep_delay", "actual_elapsed_time"])])
        while rng.random() < 0.25:
            column = rng.choice(FLIGHT_COLUMNS)
            row[column] = rng.choice(_get_edge_case_values(column))
        rows.append(row)
    return rows


def _get_edge_case_values(column):
    if column == "fl_date":
        return _EDGE_CASE_DATES
    if column == "cancellation_code":
        return _EDGE_CASE_REMARKS
    if column in FLIGHT_CODE_COLUMNS:
        return _EDGE_CASE_CODES
    return (
        _EDGE_CASE_TIMES
        if column in TIME_SOURCE_COLUMNS.values()
        else _EDGE_CASE_NUMBERS
    )


def _generate_airlines(rng, sample_fraction):
    codes = [*AIRLINES[:3], "é1", None, "", "aa", "\\N", *JUNK_AIRLINE_CODES]
    rows = [
        airline(
            code,
            airline_id=rng.choice([None, "9", "10"]),
            name=rng.choice([None, "", 'Air "Süd", Ltd', " Northern "]),
            country=rng.choice(
                [None, "", "Utopia", "A/B", "C:D", "Côte", "007", "50%"]
            ),
            active=rng.choice(["Y", "Y", "N", "y", None]),
        )
        for code in codes
        if rng.random() < sample_fraction
        for _ in range(3)
    ]
    return [*rows, *rows[:3], airline("AA", airline_id="0"), airline("OK")]


def _generate_airports(rng):
    rows = [
        airport(code, coordinates=coords, iso_region=code[0])
        for code, coords in AIRPORT_COORDINATES.items()
    ]
    rows += [
        airport(
            code,
            name=rng.choice([None, "", "Ærø", "Zed"]),
            type=rng.choice([None, "balloonport", *AIRPORT_TYPES]),
            elevation_ft=rng.choice(_EDGE_CASE_NUMBERS),
            iso_country=rng.choice([None, "", "NA", "UT"]),
            coordinates=rng.choice(
                [None, "x, y", " 1e1 , 5e1 ", "NaN, Infinity", "10, 50, 3"]
            ),
        )
        for code in ["CCC", "aa", "SHR", "", None, *JUNK_AIRPORT_CODES]
        for _ in range(4)
    ]
    return [*rows, *rows[:3]]


def _make_flight_files(flights):
    def to_csv_line(row):
        fields = [re.sub('["\r\n]', "", row[name] or "") for name in FLIGHT_COLUMNS]
        return ",".join(f'"{field}"' if "," in field else field for field in fields)

    header = ",".join(FLIGHT_HEADER)
    lines = [to_csv_line(row) for row in flights[:80]]
    ragged_lines = [
        "",
        "   ",
        "a,b",
        '"",\\N, x ',
        lines[0] + ",extra",
        "," * 20,
        "#1",
        header,
    ]
    contents = {
        "plain.csv": "\n".join([header, *lines]) + "\n",
        "2016/copy of plain+.csv": "\n".join([header, *lines]) + "\n",
        "_ragged.csv": "\ufeff" + "\r\n".join([header.lower(), *ragged_lines]),
        "late-header.csv.gz": "\n".join(["", " ", header, lines[1]]),
        "quoted.csv": "\n".join(
            [",".join(f'"{name}"' for name in FLIGHT_HEADER), lines[2]]
        ),
        "reordered.csv": "\n".join([",".join(reversed(FLIGHT_HEADER)), *lines[:3]]),
        "shortened.csv": "\n".join([",".join(FLIGHT_HEADER[:-1]), *lines[:3]]),
        "headless.csv": "\n".join(lines[:3]),
        "header-only.csv": header,
        "blank.csv": "\ufeff \n\n",
        "empty.csv": "",
    }
    return list(contents.items())


def _make_airport_files(airports):
    lines = [json.dumps(row) for row in airports]
    malformed_lines = [
        lines[0][:-5],
        "",
        "  ",
        lines[1] + " junk",
        "17",
        "null",
        "{'iata_code': 'X'}",
    ]
    edge_case_lines = ["{}", '{"elevation_ft": -12, "other": [1], "IATA_CODE": "X"}']
    contents = {
        "lines.json": "\n".join([*lines, *malformed_lines, *edge_case_lines]),
        "windows.json": "\r\n".join(lines[:3]) + "\r\n",
        "array.json": json.dumps(airports, ensure_ascii=False),
        "nested/indented.json": "\n  " + json.dumps(airports[:5], indent=2),
        "cut-off.json": json.dumps(airports[:5], indent=2)[:-20],
        "no-objects.json": "[]",
        "empty.json": "",
    }
    return list(contents.items())
