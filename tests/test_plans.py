"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from quotemill.operators import grids, scraping
from quotemill.operators.cleaning import with_rule_profile
from quotemill.operators.dashboards import build_file_dashboards
from quotemill.operators.joins import materialize_lookup, skew_join
from quotemill.operators.latest import get_latest_per_source
from quotemill.plans import cleaning, feeds, history, statistics
from quotemill.profiles import NULL_KEEP
from quotemill.sources.tables import read_table


@pytest.fixture
def final_plan(capsys, settings):
    """Return a function that executes a DataFrame and returns its final physical plan."""
    settings("spark.sql.maxMetadataStringLength", "1000")

    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


def test_pages_are_parsed_once_without_shuffle(spark, awkward_dir, final_plan):
    runs = scraping.scrape_pages(read_table(spark, awkward_dir, "raw_pages"), NULL_KEEP)
    plan = final_plan(scraping.explode_run_quotes(runs.filter(scraping.is_accepted())))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_grids_and_files_are_cleaned_once_without_shuffle(
    spark, awkward_dir, final_plan
):
    quotes = grids.extract_grid_quotes(
        read_table(spark, awkward_dir, "raw_grids"), NULL_KEEP
    )
    dashboards = build_file_dashboards(
        read_table(spark, awkward_dir, "csv_files"), NULL_KEEP
    )
    for plan in map(final_plan, (quotes, dashboards)):
        assert plan.count("sort_array") == 2 and "Exchange" not in plan


@pytest.mark.parametrize(
    "query",
    [
        cleaning.preview_runs,
        cleaning.repeated_quotes,
        feeds.filter_agricultural_by_name,
        statistics.run_column_profiles,
        statistics.run_statistics,
    ],
)
def test_queries_on_small_runs_use_one_shuffle(spark, awkward_dir, final_plan, query):
    assert final_plan(query(spark, awkward_dir)).count("Exchange") == 1


def test_overall_statistics_bounds_rows_cleaned_per_task(
    spark, awkward_dir, monkeypatch, final_plan
):
    n_rows = read_table(spark, awkward_dir, "raw_quotes").count()
    n_tasks = 2 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        "quotemill.operators.group_sizes.ROWS_PER_TASK", n_rows // n_tasks
    )
    plan = final_plan(statistics.overall_statistics(spark, awkward_dir))
    first_shuffle = plan.split("Exchange")[-1]
    assert "Aggregate" not in first_shuffle
    assert int(re.search(r", (\d+)\)", first_shuffle)[1]) >= n_tasks


@pytest.mark.parametrize(
    "query", [cleaning.clean_quotes_null_keep, cleaning.clean_quotes_zero_fill]
)
def test_cleaning_is_lazy_and_uses_one_scan_and_one_shuffle(
    spark, awkward_dir, settings, final_plan, query
):
    settings("spark.sql.files.maxPartitionBytes", "1k")
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    n_jobs = scheduler.numTotalJobs()
    result = query(spark, awkward_dir)
    assert scheduler.numTotalJobs() == n_jobs
    plan = final_plan(result)
    assert plan.count("FileScan") == plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "query", [history.rolling_price_statistics, history.run_to_run_changes]
)
def test_parsed_ticks_are_materialized_before_reuse(
    spark, awkward_dir, final_plan, query
):
    assert "price_text" not in final_plan(query(spark, awkward_dir))


def test_hot_source_is_not_shuffled_when_joining_large_settings_table(
    spark, monkeypatch
):
    monkeypatch.setattr("quotemill.operators.joins.MAX_BROADCAST_BYTES", 10)
    monkeypatch.setattr("quotemill.operators.joins.MAX_HOT_KEYS", 1)
    source_id_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id > 1 THEN id END AS source_id"
    df = spark.range(300, numPartitions=6).selectExpr(source_id_expr)
    sources = spark.range(0, 300, 2).selectExpr(
        "id AS source_id", "'zero_fill' AS rule_profile"
    )
    rows = (
        with_rule_profile(df, sources)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert (
        len(rows) == 300 and len({row.task for row in rows if row.source_id == 0}) == 6
    )
    assert all(
        (row.rule_profile == "zero_fill") == (row.source_id in range(0, 300, 2))
        for row in rows
    )


def test_latest_per_source_applies_group_limit_before_shuffle(
    spark, awkward_dir, final_plan
):
    files = read_table(spark, awkward_dir, "csv_files")
    before_shuffle = final_plan(get_latest_per_source(files, "written_at")).split(
        "Exchange"
    )[1]
    assert "WindowGroupLimit" in before_shuffle


def test_price_history_prunes_unused_columns(spark, awkward_dir, final_plan):
    columns = "source_id:bigint,run_at:timestamp_ntz,row_idx:int,commodity:string,price_text:string"
    plan = final_plan(history.daily_price_bars(spark, awkward_dir))
    assert (
        f"ReadSchema: struct<{columns}>" in plan and plan.count("regexp_replace") == 1
    )


@pytest.mark.parametrize(
    ("max_bytes", "join"), [(10**6, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_when_small(
    spark, monkeypatch, final_plan, max_bytes, join
):
    monkeypatch.setattr("quotemill.operators.joins.MAX_BROADCAST_BYTES", max_bytes)
    joined = skew_join(spark.range(1000), materialize_lookup(spark.range(100)), ["id"])
    assert join in final_plan(joined) and joined.count() == 100


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, settings, final_plan
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_key = when(col("id") % 3 > 0, 0).otherwise(col("id"))
    df = spark.range(90_000, numPartitions=8).withColumn("key", skewed_key)
    joined = skew_join(df, df.groupBy("key").agg(F.max("id").alias("last")), ["key"])
    assert "skew=true" in final_plan(
        joined.groupBy("key").agg(F.sum(col("last") - col("id")))
    )
