from datetime import date

import pytest

from tarmac.cli.catalog import REPORTS
from tarmac.cli.main import main
from tarmac.plans.summary import monthly_summary_table
from tarmac.plans.wide import wide_table
from tarmac.sources.schemas import DETAIL_COLUMNS
from tarmac.storage.releases import ReleaseStore
from tarmac.storage.warehouse import Warehouse
from tests.support.compare import collect_rows, collect_values
from tests.support.rows import data_files, flight, write_csv, write_delivery

# CLI arguments for reports with required parameters.
SETTINGS = {
    "quarter_daily_rates": ["--set", "year=2016", "--set", "quarter=1"],
    "forecast_airport_delays": ["--set", "start=2016-01-02"],
}


@pytest.fixture(scope="module", autouse=True)
def shared_session(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("tarmac.cli.main.build_session", lambda *_: spark)
        yield


def run(*args):
    return main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    flights = [
        flight(1, dep_delay="30"),
        flight(2, "2016-01-02", "2016-01-03", cancelled="1"),
    ]
    root = tmp_path_factory.mktemp("source")
    write_csv(
        root / "details" / "feed.csv",
        DETAIL_COLUMNS,
        [["2016-1-1", "AA", 1, 930, "N1", 0]],
    )
    return write_delivery(root, flights)


@pytest.fixture(scope="module")
def loaded(spark, source, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("loaded"))
    assert run("load", "--source", source, "--warehouse", root) == 0
    assert (
        run(
            "edition",
            "--source",
            source,
            "--warehouse",
            root,
            "--run-date",
            "2016-01-02",
        )
        == 0
    )
    assert (
        run("publish", "--warehouse", root) == run("summary", "--warehouse", root) == 0
    )
    return Warehouse(spark, root)


def test_builds_derived_tables_from_loaded_warehouse(loaded):
    assert collect_values(wide_table(loaded).read(), "origin_name") == ["AAA Field"] * 2
    assert collect_rows(monthly_summary_table(loaded).read()) == [
        (date(2016, 1, 1), "AA", 2, 1, 1, 30)
    ]


@pytest.mark.parametrize("name", REPORTS)
def test_report_runs_on_loaded_warehouse(loaded, source, name, capsys):
    path_args = ["--warehouse", loaded.root, "--source", source]
    assert run("report", name, *path_args, *SETTINGS.get(name, [])) == 0
    assert capsys.readouterr().out.startswith("+-")


def test_report_runs_directly_on_source_files(spark, source, tmp_path):
    output = str(tmp_path / "routes")
    report_args = [
        "--set",
        "min_flights=1",
        "--before",
        "2016-01-02",
        "--output",
        output,
    ]
    assert run("report", "worst_routes", "--source", source, *report_args) == 0
    assert collect_rows(spark.read.parquet(output), "origin_name", "delay_rate") == [
        ("AAA Field", 1.0)
    ]


def test_sql_command_queries_star_schema(loaded, capsys):
    query = """
        SELECT name, semester, count(*) FROM fct_flights
        JOIN dim_airlines ON airline_iata_code = iata_code JOIN dim_date USING (dt) GROUP BY ALL
    """
    assert run("sql", "--warehouse", loaded.root, query) == 0
    assert "|Air AA|1       |2       |" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command", [["flights"], ["reload"], ["nightly", "--retries", "0"]]
)
def test_rejected_batch_returns_nonzero_exit_code(warehouse, tmp_path, command):
    source = write_delivery(tmp_path / "source", [flight(), flight()])
    assert run(*command, "--source", source, "--warehouse", warehouse.root) == 1
    assert warehouse.flights.read().isEmpty()


@pytest.mark.parametrize("command", ["reload", "merge", "quarantine"])
def test_load_commands_keep_date_dimension_in_sync(warehouse, source, command):
    assert run(command, "--source", source, "--warehouse", warehouse.root) == 0
    expected_dates = [date(2016, 1, 1), date(2016, 1, 2)]
    assert collect_values(warehouse.flights.read(), "dt") == expected_dates
    assert collect_values(warehouse.dates.read(), "dt") == expected_dates


def test_compaction_preserves_merge_only_column(warehouse, source):
    for command in ("merge", "flights"):
        run(command, "--source", source, "--warehouse", warehouse.root)
    rows_before = collect_rows(warehouse.extended_flights.read())
    assert run("compact", "--warehouse", warehouse.root) == 0
    assert len(data_files(warehouse.flights)) == 2
    assert collect_rows(warehouse.extended_flights.read()) == rows_before


def test_ingest_backfill_repair_and_release_end_to_end(warehouse, source):
    warehouse_args = ["--warehouse", warehouse.root]
    source_args = ["--source", source]
    assert run("files", "--landing", f"{source}/flights", *warehouse_args) == 0
    for command in ("check", "airlines", "register", "details", "release"):
        assert (
            run(command, *source_args, *warehouse_args, "--run-date", "2016-01-03") == 0
        )
    assert (
        run("repair", *warehouse_args)
        == run("release", *warehouse_args, "--run-date", "2016-01-03")
        == 0
    )
    assert collect_values(warehouse.extended_flights.read(), "tail_number") == [
        None,
        "N1",
    ]
    assert len(ReleaseStore(warehouse).current().days) == 2


def test_stream_processes_landing_files_once(warehouse, source):
    landing_dir = f"{source}/flights"
    assert (
        run("stream", "facts", "--landing", landing_dir, "--warehouse", warehouse.root)
        == 0
    )
    assert collect_values(warehouse.flights.read(), "flight_number") == [1, 2]


def test_trained_model_scores_and_explains_source_flights(
    loaded, source, tmp_path, capsys
):
    model_args = ["--model", tmp_path / "model"]
    assert run("train", "departure_delay", "--warehouse", loaded.root, *model_args) == 0
    assert run("predict", "departure_delay", "--source", source, *model_args) == 0
    assert run("explain", "--source", source, *model_args) == 0
    assert capsys.readouterr().out.count("2016-01-0109:30AA1") == 2


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["raw_value_profile"], "needs --source"),
        (["quarter_daily_rates"], "needs --set year"),
        (["worst_routes", "--set", "colour=red"], "takes ['count', 'min_flights']"),
        (["worst_routes", "--set", "count=many"], "count must be int"),
    ],
)
def test_invalid_arguments_print_usage_error(loaded, arguments, message, capsys):
    with pytest.raises(SystemExit, match="2"):
        run("report", *arguments, "--warehouse", loaded.root)
    assert message in capsys.readouterr().err


def test_missing_warehouse_is_not_treated_as_empty(tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        run("report", "period_rollup", "--warehouse", tmp_path / "nowhere")
    assert "fct_flights.parquet does not exist" in capsys.readouterr().err
