"""Sessionize each source's page fetches into periods of continuous uptime."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from quotemill.functions.times import interval, time_bucket_index
from quotemill.operators.joins import skew_join
from quotemill.operators.page_tables import fetch_succeeded

MAX_SESSION_GAP = timedelta(minutes=45)


def pages_to_sessions(pages_df: DataFrame) -> DataFrame:
    """Convert each page to a single-page session."""
    return pages_df.select(
        "source_id",
        col("fetched_at").alias("started_at"),
        col("fetched_at").alias("ended_at"),
        lit(1).cast("long").alias("n_pages"),
        (~fetch_succeeded()).cast("long").alias("n_failed"),
    )


def merge_sessions(
    sessions_df: DataFrame, max_gap: timedelta = MAX_SESSION_GAP
) -> DataFrame:
    """Merge each source's sessions that overlap or are at most ``max_gap`` apart.

    Sessions that start in the same ``max_gap``-wide time bucket always merge. Pre-aggregating them
    limits the window to one row per bucket, regardless of how many pages a source has.
    """
    bucketed_df = _merge_sessions_by(
        sessions_df, time_bucket_index(col("started_at"), max_gap)
    )
    source_window = Window.partitionBy("source_id").orderBy("started_at")
    prev_max_end = F.max("ended_at").over(
        source_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = bucketed_df.withColumn(
        "after_gap", col("started_at") > prev_max_end + interval(max_gap)
    )
    return _merge_sessions_by(flagged_df, count_if("after_gap").over(source_window))


def merge_pages_into_sessions(sessions_df: DataFrame, pages_df: DataFrame) -> DataFrame:
    """Merge new pages into existing sessions.

    Sessions more than ``MAX_SESSION_GAP`` outside the time range of their source's new pages are
    passed through without sorting.
    """
    bounds_df = pages_df.groupBy("source_id").agg(
        (F.min("fetched_at") - interval(MAX_SESSION_GAP)).alias("reach_from"),
        (F.max("fetched_at") + interval(MAX_SESSION_GAP)).alias("reach_to"),
    )
    joined_df = skew_join(sessions_df, bounds_df, ["source_id"], "left")
    in_range = expr(
        "coalesce(ended_at >= reach_from AND started_at <= reach_to, false)"
    )
    affected_df, unaffected_df = (
        joined_df.filter(cond).select(sessions_df.columns)
        for cond in (in_range, ~in_range)
    )
    return merge_sessions(pages_to_sessions(pages_df).union(affected_df)).union(
        unaffected_df
    )


def _merge_sessions_by(sessions_df: DataFrame, group_key: Column) -> DataFrame:
    merged_df = (
        sessions_df.withColumn("group", group_key)
        .groupBy("source_id", "group")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_pages").alias("n_pages"),
            F.sum("n_failed").alias("n_failed"),
        )
    )
    return merged_df.drop("group")
