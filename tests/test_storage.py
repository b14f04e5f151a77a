"""Tests for the sinks and the jobs that maintain persisted tables."""

from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import raise_error

from quotemill import filesystem, workspace
from quotemill.jobs.backfill import backfill
from quotemill.operators.cleaning import clean_quotes, with_rule_profile
from quotemill.outputs import DATABASE_SETTING, Outputs
from quotemill.profiles import BY_SETTINGS
from quotemill.sinks.database import CatalogTable, JdbcTable
from quotemill.sinks.versioned import DatePartitionedTable
from quotemill.sources.tables import read_table
from tests.support import assert_same_rows, create_df, collect_rows


def ids(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "source_id long")


def read_source_ids(table):
    return sorted(row.source_id for row in table.read().collect())


def make_failing_df(spark):
    return ids(spark, 1, 2).select(
        raise_error("made-up failure").cast("long").alias("source_id")
    )


def test_failed_write_leaves_table_unchanged(spark, outputs):
    table = outputs.table("ids")
    first_version_df = table.replace(ids(spark, 1))
    with pytest.raises(Exception, match="made-up failure"):
        table.publish(make_failing_df(spark), label="second")
    assert read_source_ids(table) == [1] and not table.has_version("second")

    table.publish(table.read().union(ids(spark, 2)), label="second")
    assert read_source_ids(table) == [1, 2] and table.has_version("second")
    assert first_version_df.count() == 1


def test_version_lookup_avoids_directory_listing_unless_pointer_is_truncated(
    outputs, monkeypatch
):
    table = outputs.table("ids")
    for value in range(3):
        table.publish(ids(outputs.spark, value))
    with monkeypatch.context() as patch:
        patch.setattr(filesystem, "children", None)
        for pointer in ("v00000003", "v00000001"):
            filesystem.write_text(outputs.spark, f"{table.path}/_latest", pointer)
            assert read_source_ids(table) == [2]
    filesystem.write_text(outputs.spark, f"{table.path}/_latest", "v000")
    assert read_source_ids(table) == [2]


def test_source_table_keeps_latest_rows_per_source_and_compacts_layers(spark, outputs):
    table, expected = outputs.source_table("rows"), {}
    for step, source_ids in enumerate([range(20), [1], [2], [1, 30], [2], [3], [30]]):
        rows = [(source_id, step) for source_id in source_ids for _ in range(2)]
        table.replace_sources(
            spark.createDataFrame(rows, "source_id long, step int"), len(rows)
        )
        expected |= rows
    assert sorted(table.read().collect()) == sorted(2 * list(expected.items()))
    layers = {Path(file).parent.name for file in table.read().inputFiles()}
    assert "v00000001" in layers and len(layers) <= 3


def test_reading_missing_table_requires_schema(outputs):
    assert outputs.table("ids").read("source_id long").collect() == []
    with pytest.raises(FileNotFoundError):
        outputs.table("ids").read()


def test_jdbc_load_retries_after_duplicate_writes(spark, outputs, monkeypatch):
    original_write, attempts = JdbcTable._write, []

    def write_duplicates_on_first_attempt(self, df, table):
        attempts.append(table)
        original_write(self, df.union(df) if len(attempts) == 1 else df, table)

    monkeypatch.setattr(JdbcTable, "_write", write_duplicates_on_first_attempt)
    assert outputs.database.replace(ids(spark, 1, 2)) == 2
    assert read_source_ids(outputs.database) == [1, 2] and len(attempts) == 2


def test_jdbc_settings_come_from_spark_conf_and_environment(
    spark, outputs, settings, monkeypatch
):
    # The URL and credentials are dummy values; no connection is opened.
    settings("spark.quotemill.jdbc.url", "jdbc:mysql://db.test/prices")
    settings("spark.quotemill.jdbc.table", "quotes")
    settings("spark.quotemill.jdbc.user", "loader")
    monkeypatch.setenv("QUOTEMILL_JDBC_PASSWORD", "not-a-real-password")

    assert outputs.database.options == {
        "user": "loader",
        "password": "not-a-real-password",
    }
    assert "not-a-real-password" not in repr(outputs.database)
    assert outputs.database.swap_statements("new", table_exists=True) == [
        "RENAME TABLE quotes TO new_old, new TO quotes",
        "DROP TABLE new_old",
    ]


@pytest.mark.parametrize(
    ("dialect", "creating_option"),
    [
        ("mysql", {"createDatabaseIfNotExist": "true"}),
        ("mariadb", {"createDatabaseIfNotExist": "true"}),
        ("derby", {"create": "true"}),
        ("postgresql", {}),
    ],
)
def test_create_database_option_matches_dialect(spark, dialect, creating_option):
    options = JdbcTable(
        spark, f"jdbc:{dialect}://db.test/prices", "quotes"
    ).connection_options
    assert {
        name: options[name] for name in options if "create" in name
    } == creating_option


def test_cluster_requires_database_setting(outputs, monkeypatch):
    monkeypatch.setattr(filesystem, "is_single_process", lambda spark: False)
    with pytest.raises(ValueError, match=DATABASE_SETTING):
        outputs.database.exists()


@pytest.mark.parametrize(
    ("kind", "table_type"), [("catalog", CatalogTable), ("embedded", JdbcTable)]
)
def test_database_supports_full_and_per_source_overwrite(
    outputs, settings, kind, table_type
):
    spark = outputs.spark
    settings(DATABASE_SETTING, kind)
    assert isinstance(outputs.database, table_type)
    assert outputs.database.replace(ids(spark, 1, 2)) == 2
    assert outputs.database.replace(ids(spark, 3, 4, 4, 5)) == 4
    assert outputs.database.replace_sources(ids(spark, 4, 6), ids(spark, 4, 5, 6)) == 2
    assert read_source_ids(outputs.database) == [3, 4, 6]


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(mock_spark)


def test_job_output_dir_is_stable_only_when_configured(spark, settings, tmp_path):
    first_dir, second_dir = (Outputs.for_job(spark, "job").folder for _ in range(2))
    assert first_dir != second_dir and workspace.get_shared_dir(spark) in first_dir
    settings("spark.quotemill.output.dir", str(tmp_path))
    assert Outputs.for_job(spark, "job").folder == f"file:{tmp_path}/job"


@pytest.fixture
def loaded_days(monkeypatch):
    """Record the days of the month sent to the history table, failing on the third one recorded."""
    days_seen = []
    original_replace_days = DatePartitionedTable.replace_days

    def replace_days_spy(table, df, time_col, days, label=""):
        if table.path.endswith("/history"):
            days_seen.extend(day.day for day in days)
            if len(days_seen) == 3:
                raise RuntimeError("made-up stop")
        original_replace_days(table, df, time_col, days, label)

    monkeypatch.setattr(DatePartitionedTable, "replace_days", replace_days_spy)
    return days_seen


def test_backfill_resumes_after_failure_and_loads_late_rows(
    outputs, awkward_dir, loaded_days
):
    raw_df = read_table(outputs.spark, awkward_dir, "raw_quotes")
    sources = read_table(outputs.spark, awkward_dir, "quote_sources")
    on_time_df = raw_df.filter("source_id <> 2 OR run_at >= TIMESTAMP_NTZ '2026-03-29'")
    with pytest.raises(RuntimeError, match="made-up stop"):
        backfill(on_time_df, sources, outputs)
    expected = collect_rows(
        clean_quotes(with_rule_profile(raw_df, sources), BY_SETTINGS, True)
    )
    for df in (raw_df, raw_df.repartition(5)):
        assert_same_rows(backfill(df, sources, outputs), expected)
    assert loaded_days == [28, 29, 30, 28, 30, 31, 2, 3]


def test_multi_day_backfill_uses_one_shuffle_and_one_write(
    spark, outputs, awkward_dir, monkeypatch, capsys
):
    original_write = DatePartitionedTable._write
    shuffle_counts = []

    def write_spy(table, df, partition_by):
        df.explain()
        plan = capsys.readouterr().out
        shuffle_counts.append(plan.count("Exchange") - plan.count("BroadcastExchange"))
        return original_write(table, df, partition_by)

    monkeypatch.setattr(DatePartitionedTable, "_write", write_spy)
    raw_df = read_table(spark, awkward_dir, "raw_quotes")
    backfill(raw_df, read_table(spark, awkward_dir, "quote_sources"), outputs)
    assert len(outputs.daily_table("history").day_labels()) > 1 and shuffle_counts == [
        1
    ]


def test_backfill_reprocesses_on_profile_change_or_data_correction(spark, outputs):
    def run_backfill(profile, **fields):
        row = {"source_id": 1, "run_at": datetime(2026, 1, 2), "row_idx": 0, **fields}
        sources = create_df(
            spark, "quote_sources", [{"source_id": 1, "rule_profile": profile}]
        )
        history_df = backfill(create_df(spark, "raw_quotes", [row]), sources, outputs)
        return history_df.select("rule_profile", "commodity", "price").collect()

    assert run_backfill(None, commodity="Corn", price_text="$2") == [
        ("null_keep", "Corn", 2.0)
    ]
    assert run_backfill("zero_fill", commodity="Corn", price_text="$2") == [
        ("zero_fill", "Corn", None)
    ]
    assert run_backfill("zero_fill", commodity="3") == [("zero_fill", "3", 0.0)]
    assert run_backfill("zero_fill", price_text="3") == [("zero_fill", "0", 3.0)]
    assert run_backfill(None, price_text="3") == []


def test_reloading_day_overwrites_only_that_partition(spark, outputs, awkward_dir):
    raw_df = read_table(spark, awkward_dir, "raw_quotes")
    sources = read_table(spark, awkward_dir, "quote_sources")
    history = outputs.daily_table("history")
    day = date(2026, 3, 29)
    initial_rows = collect_rows(backfill(raw_df, sources, outputs))
    backfill(
        raw_df.filter(f"source_id = 1 AND to_date(run_at) = '{day}'"), sources, outputs
    )
    expected = [
        row
        for row in initial_rows
        if row["run_at"].date() != day or row["source_id"] == 1
    ]
    assert_same_rows(history.read(), expected)
    assert {row.run_at.date() for row in history.read(days=[day]).collect()} == {day}

    existing_files = set(history.read().inputFiles())
    backfill(
        raw_df.filter(f"to_date(run_at) <> '{day}'"),
        sources,
        outputs,
        reload=[date(2026, 3, 30)],
    )
    new_files = set(history.read().inputFiles()) - existing_files
    assert {Path(file).parent.name for file in new_files} == {"run_date=2026-03-30"}
