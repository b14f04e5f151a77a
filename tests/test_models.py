"""Tests that the models beat the majority-class baseline on holdout rows without data leakage."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, reverse, translate, when

from quotemill.models.column_roles import train_role_classifier
from quotemill.models.price_direction import (
    build_direction_examples,
    train_direction_classifier,
)
from quotemill.plans import grids_sql, models, shared_sql
from quotemill.sources.tables import read_table
from tests.support import assert_same_rows, collect_rows, run_duckdb_query

COLUMNS_SQL = f"""
    SELECT grid_id, col_idx,
        fetched_at > (SELECT max(fetched_at) FROM raw_grids) - INTERVAL 72 HOUR AS held_out,
        CASE WHEN len(headers) > 0 THEN col_role END AS header_role
    FROM ({grids_sql.MAP_ROLES_NULL_KEEP}) JOIN raw_grids USING (grid_id)
    WHERE len(flatten(body_rows)) > 0"""

HOLDOUT_TICKS_SQL = f"""
    SELECT source_id, commodity, run_at, ['down', 'flat', 'up'][
        sign(price - lag(price) OVER (PARTITION BY source_id, commodity ORDER BY run_at)) + 2
    ] AS direction
    FROM {shared_sql.TICKS}
    QUALIFY direction IS NOT NULL
        AND run_at > (SELECT max(run_at) FROM raw_quotes) - INTERVAL 72 HOUR"""


def test_predicts_role_for_every_column(spark, data_dir):
    rows = collect_rows(models.learn_column_roles(spark, data_dir))
    assert {row.pop("predicted_role") for row in rows} <= {
        "commodity",
        "price",
        "change",
        "other",
    }
    assert_same_rows(rows, run_duckdb_query(data_dir, COLUMNS_SQL))


def test_predicts_direction_for_every_holdout_tick(spark, data_dir):
    rows = collect_rows(models.forecast_price_direction(spark, data_dir))
    assert {row.pop("predicted_direction") for row in rows} <= {"up", "down", "flat"}
    assert_same_rows(rows, run_duckdb_query(data_dir, HOLDOUT_TICKS_SQL))


def test_role_classifier_beats_majority_baseline(spark, sample_dir):
    result = train_role_classifier(read_table(spark, sample_dir, "raw_grids"))
    assert (
        result.errors
        == result.predictions.filter("held_out AND label <> predicted").count()
    )
    assert result.n_held_out >= 200 and result.errors <= 0.7 * result.baseline_errors


def test_direction_classifier_beats_majority_baseline(spark, sample_dir):
    result = train_direction_classifier(read_table(spark, sample_dir, "raw_quotes"))
    assert result.n_held_out >= 2000 and result.errors <= 0.9 * result.baseline_errors


def test_holdout_headers_do_not_affect_role_predictions(spark, sample_dir):
    grids_df = read_table(spark, sample_dir, "raw_grids")
    max_fetched_at = grids_df.agg(F.max("fetched_at")).scalar()
    is_holdout = col("fetched_at") > max_fetched_at - expr("INTERVAL 3 DAY")
    headers = when(is_holdout, reverse("headers")).otherwise(col("headers"))
    original_df, perturbed_df = (
        train_role_classifier(df).predictions.drop("label")
        for df in (grids_df, grids_df.withColumn("headers", headers))
    )
    assert_same_rows(perturbed_df, collect_rows(original_df))


def test_role_defaults_to_other_without_training_headers(spark, awkward_dir):
    grids_df = read_table(spark, awkward_dir, "raw_grids").filter("headers IS NULL")
    assert {
        row.predicted for row in train_role_classifier(grids_df).predictions.collect()
    } == {"other"}


def test_features_do_not_leak_target_or_future_prices(spark, awkward_dir):
    raw_df = read_table(spark, awkward_dir, "raw_quotes")
    cutoff = expr("TIMESTAMP_NTZ '2026-03-30 00:00:00'")
    perturbed_price = when(col("run_at") >= cutoff, translate("price_text", "12", "98"))
    perturbed_df = raw_df.withColumn(
        "price_text", perturbed_price.otherwise(col("price_text"))
    )
    expected_df, actual_df = (
        build_direction_examples(df).filter(col("run_at") <= cutoff).drop("label")
        for df in (raw_df, perturbed_df)
    )
    assert not expected_df.filter(col("run_at") == cutoff).isEmpty()
    assert_same_rows(actual_df, collect_rows(expected_df))
