"""Tests for the permissive file readers. The malformed files are synthetic."""

import pytest

from tarmac.sources.airport_files import read_airport_folder
from tests.support.compare import collect_rows
from tests.support.rows import FLIGHT_HEADER

HEADER = ",".join(FLIGHT_HEADER)


@pytest.fixture
def folder_of(tmp_path):
    def write_files(contents):
        for name, content in contents.items():
            path = tmp_path / "delivered files" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(content.encode())
        return str(tmp_path / "delivered files")

    return write_files


def test_malformed_json_is_quarantined_and_valid_records_are_read(
    spark, folder_of, tmp_path
):
    valid_lines = [
        '{"iata_code": "A", "elevation_ft": 12, "other": []}',
        "",
        '{"name": "\\u00c6"}',
    ]
    malformed_lines = [
        '{"iata_code": "cut',
        '{"iata_code": "X"} junk',
        '[{"iata_code": "X"}]',
        "7",
    ]
    contents = {
        "lines.json": "\n".join([*valid_lines, *malformed_lines]),
        "array.json": '[{"iata_code": "B"}, {"iata_code": "B"}]',
        "indented.json": '\n [\n  {"iata_code": "C",\n   "name": ""}\n ]\n',
        "cut.json": '[\n{"iata_code": "X"},\n{"iata_code": "Y"}\n',
    }
    quarantine_path = str(tmp_path / "quarantine")
    airports_df = read_airport_folder(spark, folder_of(contents), quarantine_path)
    assert collect_rows(
        airports_df, "file_name", "iata_code", "name", "elevation_ft"
    ) == [
        ("array.json", "B", None, None),
        ("array.json", "B", None, None),
        ("indented.json", "C", "", None),
        ("lines.json", None, "Æ", None),
        ("lines.json", "A", None, "12"),
    ]
    assert collect_rows(spark.read.parquet(quarantine_path)) == [
        ("cut.json", "file", contents["cut.json"]),
        *[("lines.json", "line", line) for line in sorted(malformed_lines)],
    ]
