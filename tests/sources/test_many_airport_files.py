"""Tests for reading an airport directory whose file list is too large to broadcast."""

import pytest

from tarmac.operators import lookup
from tarmac.sources.airport_files import read_airport_folder


@pytest.mark.usefixtures("without_broadcasts")
def test_files_are_not_rescanned_for_line_counts(spark, tmp_path, monkeypatch):
    scanned_files = []
    original_frequent_keys = lookup._frequent_keys

    def frequent_keys_spy(counts_df):
        scanned_files.extend(counts_df.inputFiles())
        return original_frequent_keys(counts_df)

    monkeypatch.setattr(lookup, "_frequent_keys", frequent_keys_spy)
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "lines.json").write_text('{"name": "A"}')
    (tmp_path / "files" / "array.json").write_text('[{"name": "B"}]')
    airports_df = read_airport_folder(
        spark, str(tmp_path / "files"), str(tmp_path / "broken")
    )
    assert (
        sorted(row.name for row in airports_df.collect()) == ["A", "B"]
        and not scanned_files
    )
