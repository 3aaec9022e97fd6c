import json
from datetime import date

import pytest

from tarmac.sources.delivery import Delivery
from tarmac.sources.object_store import Credentials, has_credentials_for
from tarmac.sources.schemas import FLIGHT_COLUMNS
from tests.support.compare import collect_rows, collect_values
from tests.support.rows import FLIGHT_HEADER, airport, flight, write_csv, write_flights

# Dummy credentials that grant no access.
CONFIG = "[AWS]\nAWS_ACCESS_KEY_ID=made-up-id\nAWS_SECRET_ACCESS_KEY=made-up%secret\n"


@pytest.fixture
def delivery(spark, tmp_path):
    return Delivery(spark, str(tmp_path))


def test_airline_columns_are_resolved_by_header_name(delivery, tmp_path):
    header = [
        "Airline ID",
        "Name",
        "Alias",
        "IATA",
        "ICAO",
        "Callsign",
        "Active",
        "Country",
    ]
    row = ["007", 'Air "Süd", Ltd', "other", " A", "", "\\N", "Y", "A/B"]
    write_csv(tmp_path / "airlines" / "airlines.csv", header, [row])
    assert collect_rows(delivery.airlines()) == [
        ("007", row[1], " A", None, "\\N", "A/B", "Y")
    ]


def test_csv_null_value_is_configurable(spark, tmp_path):
    write_flights(tmp_path / "flights" / "a.csv", [flight(op_carrier="\\N")])
    delivery = Delivery(spark, str(tmp_path), csv_options={"nullValue": "\\N"})
    assert collect_values(delivery.flights(), "op_carrier") == [None]


def test_extra_and_unnamed_flight_columns_are_ignored(delivery, tmp_path):
    values = [flight(7)[name] for name in FLIGHT_COLUMNS]
    for year in (2015, 2016):
        path = tmp_path / "flights" / f"{year}.csv"
        write_csv(path, ["TAXI_OUT", *FLIGHT_HEADER, ""], [["12.0", *values, ""]])
    assert collect_rows(delivery.flights()) == [(*values, None)] * 2


def test_header_mismatch_fails_read(delivery, tmp_path):
    write_flights(tmp_path / "flights" / "a.csv", [flight()])
    write_csv(
        tmp_path / "flights" / "b.csv",
        FLIGHT_HEADER[::-1],
        [["x"] * len(FLIGHT_HEADER)],
    )
    with pytest.raises(Exception, match="header does not conform"):
        delivery.flights().collect()


def test_errors_identify_missing_columns_and_sources(delivery, tmp_path):
    write_csv(tmp_path / "flights" / "a.csv", FLIGHT_HEADER[1:], [])
    with pytest.raises(ValueError, match="lacks the columns fl_date"):
        delivery.flights()
    with pytest.raises(FileNotFoundError, match="airlines.csv"):
        delivery.airlines()


def test_batch_date_is_read_from_partition_directory(delivery, tmp_path):
    write_flights(tmp_path / "flights" / "batch_date=2016-03-04" / "a.csv", [flight()])
    assert collect_values(delivery.flights(date(2020, 1, 1)), "batch_date") == [
        date(2016, 3, 4)
    ]

    write_flights(tmp_path / "flights" / "loose.csv", [flight()])
    with pytest.raises(ValueError, match="beside its batch folders"):
        delivery.flights()


def test_unpartitioned_files_use_default_batch_date(delivery, tmp_path):
    for name in ("a.csv", "2016/b.csv", "2016/march/c.csv"):
        write_flights(tmp_path / "flights" / name, [flight()])
    assert (
        collect_values(delivery.flights(date(2020, 1, 1)), "batch_date")
        == [date(2020, 1, 1)] * 3
    )


def test_empty_source_directory_returns_no_flights(delivery, tmp_path):
    (tmp_path / "flights").mkdir()
    assert delivery.flights().count() == 0


@pytest.mark.parametrize("layout", ["lines", "array", "indented"])
def test_airport_reader_supports_each_json_layout(spark, tmp_path, layout):
    records = [airport("AAA", elevation_ft=13), airport("BBB", continent="EU")]
    text = {
        "lines": "\n".join(map(json.dumps, records)),
        "array": json.dumps(records),
        "indented": json.dumps(records, indent=2),
    }[layout]
    (tmp_path / "airports").mkdir()
    (tmp_path / "airports" / "register.json").write_text(text)
    delivery = Delivery(
        spark, str(tmp_path), json_options={"multiLine": layout == "indented"}
    )
    elevations = collect_rows(delivery.airports(), "iata_code", "elevation_ft")
    assert elevations == [("AAA", "13"), ("BBB", None)]


def test_credentials_are_scoped_to_specified_buckets(spark):
    session = spark.newSession()
    Credentials.from_config(CONFIG).grant(session, "s3a://raw/in", "/local/warehouse")
    fs_settings = {
        name: value for name, value in session.conf.getAll.items() if name[:3] == "fs."
    }
    assert fs_settings == {
        "fs.s3a.bucket.raw.aws.credentials.provider": (
            "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider"
        ),
        "fs.s3a.bucket.raw.access.key": "made-up-id",
        "fs.s3a.bucket.raw.secret.key": "made-up%secret",
    }


def test_shared_directory_credentials_are_set_in_session_and_context(
    spark, monkeypatch
):
    session = spark.newSession()
    credentials = Credentials.from_config(CONFIG)
    # The shared directory cannot be changed on a running session, so use a substitute config key.
    monkeypatch.setattr(
        "tarmac.sources.object_store.SHARED_FOLDER_SETTING", "test.shared"
    )
    session.conf.set("test.shared", "s3a://scratch/checkpoints")
    assert not has_credentials_for(session, "s3a://scratch")
    credentials.grant(session)
    config_key = "fs.s3a.bucket.scratch.secret.key"
    context_value = spark.sparkContext._jsc.hadoopConfiguration().get(config_key)
    startup_value = credentials.startup_settings("s3a://scratch")[
        f"spark.hadoop.{config_key}"
    ]
    assert (
        session.conf.get(config_key)
        == context_value
        == startup_value
        == "made-up%secret"
    )
    assert has_credentials_for(session, "s3a://scratch")


def test_temporary_credentials_set_session_token_and_repr_omits_secrets():
    credentials = Credentials.from_config(CONFIG + "AWS_SESSION_TOKEN=made-up-token\n")
    settings = credentials.settings_for("s3a://raw")
    assert settings["fs.s3a.bucket.raw.session.token"] == "made-up-token"
    assert "Temporary" in settings["fs.s3a.bucket.raw.aws.credentials.provider"]
    assert repr(credentials) == "Credentials(access_key_id='made-up-id')"


def test_blank_credentials_are_rejected():
    with pytest.raises(ValueError, match="AWS_ACCESS_KEY_ID"):
        Credentials.from_config("[AWS]\nAWS_ACCESS_KEY_ID=\n")
