"""Tests for skew handling in the price history operators.

Low-volume sources should need few shuffles, hot sources should be split across tasks, and both
code paths should produce the same results.
"""

import random
import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from quotemill.operators import price_history
from quotemill.operators.group_sizes import MAX_GROUP_ROWS_SETTING
from quotemill.operators.timelines import Timeline
from quotemill.plans import history, history_sql
from tests.support import assert_same_rows, run_duckdb_query, write_tables

NOON = datetime(2026, 1, 2, 12)
TICKS_SCHEMA = "source_id long, commodity string, run_at timestamp_ntz, price double"
BUSY, HALF_HOURLY, FITFUL = 1, 2, 3


def at(minutes):
    return NOON + timedelta(minutes=minutes)


def assert_values(df, expected_rows):
    assert_same_rows(df, [dict(zip(df.columns, row)) for row in expected_rows])


@pytest.fixture(scope="module")
def mixed_dir(tmp_path_factory):
    """Synthetic quotes from three sources, with unparseable values, nulls and duplicate rows."""
    rng = random.Random(0)
    schedules = {
        BUSY: range(0, 3000, 3),
        HALF_HOURLY: range(0, 15_000, 30),
        FITFUL: [
            1440 * day + step
            for day in (0, 1, 9, 40)
            for step in rng.sample(range(30), 8)
        ],
    }
    quotes = [
        {
            "source_id": source_id,
            "run_at": at(minutes),
            "row_idx": row_idx,
            "commodity": rng.choice(["Corn", "Rice", "", None]),
            "price_text": rng.choice(["1.1", "1.10", "$1.1", "2.3", "0", "n/a", None]),
            "landed_at": at(minutes),
        }
        for source_id, schedule in schedules.items()
        for minutes in schedule
        for row_idx in range(5)
    ]
    return write_tables(
        tmp_path_factory.mktemp("mixed"), raw_quotes=quotes + quotes[::7]
    )


@pytest.fixture(scope="module")
def odd_ticks(spark):
    """Edge-case ticks: null source, commodity or timestamp, plus one duplicate."""
    rows = [
        (None, "Corn", at(0), 7.0),
        (None, "Corn", at(30), 8.0),
        (1, None, at(0), 5.0),
        (1, None, at(30), 6.0),
        (1, "Rice", None, 9.0),
        (1, "Corn", at(0), 1.0),
        (1, "Corn", at(30), 4.0),
        (1, "Corn", at(30), 4.0),
    ]
    return spark.createDataFrame(rows, TICKS_SCHEMA)


@pytest.fixture
def shuffles(capsys):
    """Return a function that lists the keys and partition count of each hash shuffle in a plan."""

    def get_shuffles(df):
        df.explain()
        matches = re.findall(
            r"Exchange hashpartitioning\((.*), (\d+)\)", capsys.readouterr().out
        )
        return [(re.findall(r"(\w+)#", keys), int(count)) for keys, count in matches]

    return get_shuffles


@pytest.fixture
def calm_ticks(spark):
    rows = [(1, "Corn", at(30 * n), 1.0 + n // 3) for n in range(1000)]
    return spark.createDataFrame(rows, TICKS_SCHEMA)


@pytest.mark.parametrize(
    "name", ["price_validity_periods", "rolling_price_statistics", "run_to_run_changes"]
)
def test_mixed_volume_sources_match_reference_sql(spark, mixed_dir, name):
    expected = run_duckdb_query(mixed_dir, getattr(history_sql, name.upper()))
    assert_same_rows(getattr(history, name)(spark, mixed_dir), expected)


@pytest.mark.parametrize(
    "operator", [price_history.rolling_statistics, price_history.validity_periods]
)
def test_low_volume_ticks_use_one_shuffle_sized_by_row_count(
    calm_ticks, monkeypatch, shuffles, operator
):
    monkeypatch.setattr("quotemill.operators.group_sizes.ROWS_PER_TASK", 2)
    assert shuffles(operator(calm_ticks)) == [(["source_id", "commodity"], 500)]


def test_rolling_statistics_split_only_hot_series_across_tasks(
    spark, mixed_dir, settings
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result = history.rolling_price_statistics(spark, mixed_dir)
    corn = (
        result.withColumn("task", spark_partition_id())
        .filter("commodity = 'Corn'")
        .collect()
    )
    assert len({row.task for row in corn if row.source_id == BUSY}) > 1
    assert len({row.task for row in corn if row.source_id == HALF_HOURLY}) == 1


def test_rolling_means_are_identical_when_source_becomes_hot(spark):
    rng = random.Random(0)
    offsets = [
        30 * n + step for n in range(120) for step in rng.sample(range(10), 1 + n % 2)
    ]
    baseline = [(1, "Corn", at(minutes), rng.uniform(1, 9)) for minutes in offsets]
    burst = [(1, "Corn", at(10_000 + n / 10), 1.0) for n in range(1000)]

    def compute_baseline_statistics(ticks):
        result = price_history.rolling_statistics(
            spark.createDataFrame(ticks, TICKS_SCHEMA)
        )
        return sorted(result.collect())[: len(baseline)]

    assert compute_baseline_statistics(baseline) == compute_baseline_statistics(
        baseline + burst
    )


def test_rolling_statistics_exclude_null_keys(odd_ticks):
    expected = [
        (1, "Corn", at(0), 1.0, 1, 1.0, 1.0, 1.0),
        (1, "Corn", at(30), 4.0, 2, 2.5, 1.0, 4.0),
        (1, "Corn", at(30), 4.0, 3, 3.0, 1.0, 4.0),
    ]
    assert_values(price_history.rolling_statistics(odd_ticks), expected)
    assert_values(price_history.rolling_statistics(odd_ticks.limit(0)), [])


@pytest.mark.parametrize(("max_rows", "n_runs"), [("48", 2 * 22), ("47", 1000)])
def test_diff_joins_only_first_and_last_daily_runs_when_days_fit_in_one_task(
    calm_ticks, monkeypatch, settings, max_rows, n_runs
):
    settings(MAX_GROUP_ROWS_SETTING, max_rows)
    run_counts = []
    original_with_lags = Timeline.with_lags

    def with_lags_spy(timeline, runs, **lags):
        run_counts.append(runs.count())
        return original_with_lags(timeline, runs, **lags)

    monkeypatch.setattr(Timeline, "with_lags", with_lags_spy)
    assert price_history.diff_consecutive_runs(calm_ticks).count() == 333
    assert run_counts == [n_runs]


@pytest.mark.parametrize("max_rows", ["1", "200"])
def test_diff_matches_reference_sql_when_days_exceed_group_limit(
    spark, mixed_dir, settings, max_rows
):
    settings(MAX_GROUP_ROWS_SETTING, max_rows)
    expected = run_duckdb_query(mixed_dir, history_sql.RUN_TO_RUN_CHANGES)
    assert_same_rows(history.run_to_run_changes(spark, mixed_dir), expected)


@pytest.mark.parametrize("max_rows", ["1", "200"])
def test_diff_ignores_duplicates_and_null_run_keys(odd_ticks, settings, max_rows):
    settings(MAX_GROUP_ROWS_SETTING, max_rows)
    expected = [
        (1, at(30), None, at(0), "repriced", 5.0, 6.0),
        (1, at(30), "Corn", at(0), "repriced", 1.0, 4.0),
    ]
    assert_values(price_history.diff_consecutive_runs(odd_ticks), expected)
    assert_values(price_history.diff_consecutive_runs(odd_ticks.limit(0)), [])


def test_validity_periods_pre_aggregate_hot_source_by_block(spark, shuffles):
    rows = [(1, "Corn", at(n / 10), 1.0) for n in range(1000)]
    periods = price_history.validity_periods(spark.createDataFrame(rows, TICKS_SCHEMA))
    assert ["source_id", "commodity", "_block"] in [
        keys for keys, _ in shuffles(periods)
    ]
    assert_values(periods, [(1, "Corn", at(0), None, at(99.9), 1.0, 1000)])


def test_validity_periods_keep_null_keys_and_count_duplicates(odd_ticks):
    expected = [
        (None, "Corn", at(0), at(30), at(0), 7.0, 1),
        (None, "Corn", at(30), None, at(30), 8.0, 1),
        (1, None, at(0), at(30), at(0), 5.0, 1),
        (1, None, at(30), None, at(30), 6.0, 1),
        (1, "Rice", None, None, None, 9.0, 1),
        (1, "Corn", at(0), at(30), at(0), 1.0, 1),
        (1, "Corn", at(30), None, at(30), 4.0, 2),
    ]
    assert_values(price_history.validity_periods(odd_ticks), expected)
    assert_values(price_history.validity_periods(odd_ticks.limit(0)), [])
