"""Test the command-line interface."""

import pytest

from quotemill.cli import main
from quotemill.outputs import OUTPUT_DIR_SETTING
from quotemill.sinks.versioned import DatePartitionedTable, VersionedTable


@pytest.fixture
def run(spark, settings, tmp_path):
    """Return a helper that runs a CLI command and reads one of its output tables."""
    output_dir = str(tmp_path / "output")
    settings(OUTPUT_DIR_SETTING, output_dir)

    def run_command(*args, table, table_type=VersionedTable):
        main([*args, "--output", output_dir])
        return table_type(spark, f"{output_dir}/{table}").read()

    return run_command


def test_list_prints_queries_with_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert "scrape_job_by_settings" in descriptions and "read_table" not in descriptions
    assert all(description.endswith(".") for description in descriptions.values())


def test_run_writes_result_table(run, awkward_dir):
    result_df = run(
        "run", "feed_status", "--input", awkward_dir, table="feed_status/result"
    )
    assert {row.status for row in result_df.collect()} == {
        "agricultural",
        "all",
        "no_data",
    }


def test_serve_once(run, awkward_dir):
    args = ("serve", "uptime", "--once", "--input", awkward_dir)
    sessions_df = run(*args, table="uptime/sessions", table_type=DatePartitionedTable)
    assert sum(row.n_pages for row in sessions_df.collect()) == 250


def test_csv_commands(run, tmp_path):
    csv_path = tmp_path / "board.csv"
    csv_path.write_text('Name,price,change\n"Corn\n\nKRN/bale",1e-05,0.0134\n')
    (dashboard,) = run(
        "dashboards", "--input", str(csv_path), table="dashboards/result"
    ).collect()
    assert dashboard.price_series == [("Corn\n\nKRN/bale", 1e-05)]
    cleaned_df = run(
        "clean-csv", "--fractions", "--input", str(csv_path), table="clean_csv/result"
    )
    assert cleaned_df.collect() == [("Corn\n\nKRN/bale", 1e-05, 0.0134)]


def test_clean_csv_returns_no_rows_for_missing_file(run, tmp_path):
    assert run(
        "clean-csv", "--input", str(tmp_path / "absent"), table="clean_csv/result"
    ).isEmpty()
