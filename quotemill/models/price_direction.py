"""Forecast whether a commodity's next price will be up, down or unchanged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    floor,
    least,
    lit,
    log,
    log10,
    log2,
    nanvl,
    signum,
    weekday,
    when,
    zeroifnull,
)

from quotemill.functions.times import MINUTE, count_whole_units
from quotemill.models.holdout import Evaluation, fit_and_evaluate, is_holdout
from quotemill.operators.ticks import SERIES_KEYS, to_ticks
from quotemill.operators.timelines import Lag, Timeline

DIRECTIONS = ("flat", "up", "down")

_SATURDAY = 5


def _encode_price_change(new_price: Column, old_price: Column) -> Column:
    """Encode a log return as its signed digit count in basis points (at most 4); 0 if unknown."""
    basis_points = nanvl(10_000 * (log(new_price) - log(old_price)), lit(0.0))
    n_digits = least(ceil(log10(1 + F.abs(basis_points))), lit(4))
    return zeroifnull(signum(basis_points) * n_digits)


def build_direction_examples(raw: DataFrame) -> DataFrame:
    """Build one example per tick that has a previous tick. Its price is used only for the label.

    The features are the series' last two price changes, the time since the previous tick, and
    weekend flags for the current and previous ticks.
    """
    ticks = Timeline(SERIES_KEYS, "run_at").with_lags(
        to_ticks(raw),
        last_at=Lag("run_at"),
        last=Lag("price"),
        second_last=Lag("price", 2),
        third_last=Lag("price", 3),
    )
    price, price_lag1, price_lag2 = map(col, ("price", "last", "second_last"))
    elapsed_minutes = count_whole_units(col("run_at") - col("last_at"), MINUTE)
    features = [
        _encode_price_change(price_lag1, price_lag2),
        _encode_price_change(price_lag2, col("third_last")),
        floor(log2(1 + elapsed_minutes)),
        weekday(col("run_at").cast("date")) >= _SATURDAY,
        weekday(col("last_at").cast("date")) >= _SATURDAY,
    ]
    return ticks.filter(price_lag1.isNotNull()).select(
        *SERIES_KEYS,
        "run_at",
        is_holdout(raw, "run_at").alias("held_out"),
        when(price > price_lag1, "up")
        .when(price < price_lag1, "down")
        .otherwise("flat")
        .alias("label"),
        array(*(feature.cast("double") for feature in features)).alias("features"),
    )


def train_direction_classifier(raw: DataFrame) -> Evaluation:
    """Train a classifier and predict each tick's direction from the preceding ticks."""
    return fit_and_evaluate(
        build_direction_examples(raw), DIRECTIONS, max_depth=6, min_leaf_share=0.002
    )
