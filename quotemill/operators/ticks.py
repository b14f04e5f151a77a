"""Build ticks for price histories. A tick is one valid price per source, commodity and run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bitwise_not, col, count, min_by, struct

from quotemill.functions.arrays import once
from quotemill.functions.times import RUN_PERIOD, time_bucket_start
from quotemill.operators.cleaning import ROW_KEY, has_commodity
from quotemill.profiles import NULL_KEEP

SERIES_KEYS = ("source_id", "commodity")


def priced_rows(raw_df: DataFrame) -> DataFrame:
    """Return scraped rows that have a commodity and a positive price, including duplicates."""
    price = once(NULL_KEEP.read_price(col("price_text"))).alias("price")
    return (
        raw_df.filter(has_commodity())
        .select(*ROW_KEY, "commodity", price)
        .filter(col("price") > 0)
    )


def to_ticks(raw_df: DataFrame) -> DataFrame:
    """Return the first valid price, by ``row_idx``, for each source, commodity and run."""
    grouped = priced_rows(raw_df).groupBy(*SERIES_KEYS, "run_at")
    return grouped.agg(min_by("price", "row_idx").alias("price"))


def get_latest_ticks(raw_df: DataFrame) -> DataFrame:
    """Return the latest tick for each series."""
    latest_tick = F.max(struct("run_at", bitwise_not("row_idx"), "price")).alias("tick")
    latest_df = priced_rows(raw_df).groupBy(*SERIES_KEYS).agg(latest_tick)
    return latest_df.select(*SERIES_KEYS, "tick.price", "tick.run_at")


def window_prices(prices_df: DataFrame) -> DataFrame:
    """Compute count, mean, min and max price per commodity and 30-minute window, across sources."""
    window_start = time_bucket_start(col("run_at"), RUN_PERIOD).alias("window_start")
    return prices_df.groupBy(window_start, "commodity").agg(
        count("*").alias("n_quotes"),
        avg("price").alias("average_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
