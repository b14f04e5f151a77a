"""Selection of the latest data: full snapshots per source, or individual prices per commodity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, min_by, row_number, struct, when

from quotemill.operators.cleaning import has_commodity, newest_runs
from quotemill.operators.ticks import SERIES_KEYS


def get_latest_per_source(df: DataFrame, *order_by: str) -> DataFrame:
    """Return each source's last row by ``order_by``. Spark applies the limit before the shuffle."""
    newest_first = Window.partitionBy("source_id").orderBy(*map(desc, order_by))
    ranked = df.withColumn("_rank", row_number().over(newest_first))
    return ranked.filter(col("_rank") == 1).drop("_rank")


def get_replacement_runs(stored: DataFrame, raw: DataFrame) -> DataFrame:
    """Return each source's latest run with a commodity, if it is newer than any stored run."""
    stored_at = col("stored_at")
    stored_runs = newest_runs(stored).withColumnRenamed("run_at", "stored_at")
    candidates = newest_runs(raw.filter(has_commodity())).join(
        stored_runs, "source_id", "left"
    )
    return candidates.filter(stored_at.isNull() | (col("run_at") > stored_at)).drop(
        "stored_at"
    )


def get_stored_prices(stored: DataFrame) -> DataFrame:
    """Return the positive stored price with the lowest ``row_idx`` per source and commodity."""
    grouped = stored.filter(col("price") > 0).groupBy(*SERIES_KEYS)
    return grouped.agg(
        *(min_by(name, "row_idx").alias(name) for name in ("price", "run_at"))
    )


def upsert_prices(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Insert prices for new series, and update existing ones if ``run_at`` is strictly later."""
    old, new = col("old"), col("new")
    tick = struct("price", "run_at")
    joined = existing.select(*SERIES_KEYS, tick.alias("old")).join(
        updates.select(*SERIES_KEYS, tick.alias("new")), list(SERIES_KEYS), "full"
    )
    outcome = (
        when(old.isNull(), "inserted")
        .when(new["run_at"] > old["run_at"], "updated")
        .otherwise("kept")
    )
    latest_tick = when(outcome == "kept", old).otherwise(new)
    merged = joined.withColumns({"outcome": outcome, "tick": latest_tick})
    return merged.select(*SERIES_KEYS, "tick.*", "outcome")
