"""Cross-source market analytics: top movers, price outliers and crop correlations."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    count_if,
    covar_pop,
    inline,
    lit,
    min_by,
    row_number,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from quotemill.functions.arrays import once, named_struct
from quotemill.functions.commodities import CROPS, commodity_name
from quotemill.operators.cleaning import RUN_KEY, has_commodity, run_date, parse_quotes
from quotemill.operators.joins import materialize_lookup, skew_join
from quotemill.operators.quantiles import LOWER_MEDIAN, compute_quantiles
from quotemill.profiles import NULL_KEEP
from quotemill.workspace import materialize

TOP_MOVERS_LIMIT = 10
OUTLIER_FACTOR = 2


def _parse_commodity_changes(raw: DataFrame) -> DataFrame:
    """Parse changes strictly. Callers take a run's lowest ``row_idx``, so duplicates can stay."""
    parsed = parse_quotes(raw, NULL_KEEP).filter(has_commodity())
    name = once(commodity_name("commodity")).alias("commodity_name")
    return parsed.select(*RUN_KEY, "row_idx", "change_frac", name)


def rank_top_movers(raw: DataFrame, top_n: int = TOP_MOVERS_LIMIT) -> DataFrame:
    """Rank each day's top gainers and losers by the median closing change across sources."""
    keys = ["run_date", "commodity_name"]
    changes = (
        _parse_commodity_changes(raw)
        .filter(col("commodity_name") != "")
        .select("*", run_date())
    )
    closing_change = F.max(struct("run_at", bitwise_not("row_idx"), "change_frac"))[
        "change_frac"
    ]
    closes = changes.groupBy(*keys, "source_id").agg(closing_change.alias("value"))
    medians = compute_quantiles(
        materialize(closes, "closing-changes"), keys, LOWER_MEDIAN
    )

    change = col("median")
    movers = medians.filter(change != 0).withColumn(
        "side", when(change > 0, "gainer").otherwise("loser")
    )
    rank_window = Window.partitionBy("run_date", "side").orderBy(
        F.abs(change).desc(), "commodity_name"
    )
    ranked = movers.select(
        "run_date",
        "side",
        row_number().over(rank_window).alias("place"),
        "commodity_name",
        change.alias("change_frac"),
        col("n_values").alias("n_sources"),
    )
    return ranked.filter(col("place") <= top_n)


def find_price_outliers(ticks: DataFrame) -> DataFrame:
    """Return ticks far from their commodity's daily consensus (median of per-source medians)."""
    day_keys = ["commodity", "run_date"]

    def compute_medians(df: DataFrame, value_col: str, keys: list[str]) -> DataFrame:
        values = df.select(*keys, col(value_col).alias("value"))
        return compute_quantiles(values, keys, LOWER_MEDIAN)

    ticks = materialize(ticks.select("*", run_date()), "ticks")
    per_source = materialize(
        compute_medians(ticks, "price", [*day_keys, "source_id"]), "source-medians"
    )
    consensus = materialize_lookup(compute_medians(per_source, "median", day_keys))
    price, median = col("price"), col("median")
    return (
        skew_join(ticks, consensus, day_keys)
        .filter((price > median * OUTLIER_FACTOR) | (price < median / OUTLIER_FACTOR))
        .withColumnsRenamed({"median": "consensus_price", "n_values": "n_sources"})
        .select(*RUN_KEY, "commodity", "price", "consensus_price", "n_sources")
    )


def compute_crop_correlations(raw: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each crop pair's changes over the runs that quote both.

    Each run is pivoted to one row of seven changes, so the 21 pairs need no self-join. Clipped
    changes are excluded, since their true magnitude is unknown.
    """
    name = col("commodity_name")
    change = col("change_frac")
    crops = sorted(CROPS)

    def first_change(crop: str) -> Column:
        return min_by(change, when(name == crop, col("row_idx"))).alias(crop)

    runs = (
        _parse_commodity_changes(raw)
        .filter(name.isin(crops) & (F.abs(change) < 1))
        .groupBy(*RUN_KEY)
        .agg(*map(first_change, crops))
    )
    # An all-null row ensures that every pair appears in the output, even if the input is empty.
    placeholder_run = raw.sparkSession.range(1, numPartitions=1).select()
    pairs = [
        named_struct(term_a=lit(a), term_b=lit(b), a=col(a), b=col(b))
        for a, b in combinations(crops, 2)
    ]
    paired = runs.unionByName(placeholder_run, allowMissingColumns=True).select(
        inline(array(*pairs))
    )

    both_present = col("a").isNotNull() & col("b").isNotNull()
    a = when(both_present, col("a"))
    b = when(both_present, col("b"))

    def has_variance(values: Column) -> Column:
        return F.min(values) < F.max(values)

    pearson = try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
    return paired.groupBy("term_a", "term_b").agg(
        count_if(both_present).alias("n_runs"),
        when(has_variance(a) & has_variance(b), pearson).alias("correlation"),
    )
