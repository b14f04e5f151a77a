"""Parse the board columns that cleaning leaves as text: period changes and trade dates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    datediff,
    lit,
    lower,
    regexp_extract,
    substring_index,
    when,
)

from quotemill.functions.numbers import percent_to_fraction, read_finite_number
from quotemill.functions.text import trim, remove_chars
from quotemill.operators.cleaning import ROW_KEY, has_commodity, run_date

PERIODS = ("weekly", "monthly", "ytd", "yoy")

_MONTHS = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]
_MONTH_DAY_PATTERN = r"\A([A-Za-z]{3})/([0-9]{1,2})\z"
_MAX_AGE_DAYS = 365


def period_changes(raw: DataFrame) -> DataFrame:
    """Unpivot period changes to one fraction per board row and period, dropping unparseable values."""
    text_cols = [col(f"{period}_text").alias(period) for period in PERIODS]
    distinct_rows = (
        raw.filter(has_commodity()).select(*ROW_KEY, "commodity", *text_cols).distinct()
    )
    changes = distinct_rows.withColumns(
        {
            period: percent_to_fraction(
                read_finite_number(remove_chars(col(period), "%,"))
            )
            for period in PERIODS
        }
    )
    unpivoted = changes.unpivot(
        [*ROW_KEY, "commodity"], list(PERIODS), "period_name", "change_frac"
    )
    valid_changes = unpivoted.filter(col("change_frac").isNotNull())
    return valid_changes.select(*ROW_KEY, "period_name", "commodity", "change_frac")


def infer_trade_dates(raw: DataFrame) -> DataFrame:
    """Infer the year of dates like ``Dec/31`` so that each falls within the year up to its run date."""
    date_text = trim("date_text")
    date_parts = raw.filter(has_commodity()).select(
        *ROW_KEY,
        run_date(),
        array_position(
            lit(_MONTHS), lower(regexp_extract(date_text, _MONTH_DAY_PATTERN, 1))
        ).alias("month"),
        substring_index(date_text, "/", -1).alias("day"),
    )

    def build_date(year: Column) -> Column:
        return when(
            col("month") > 0, concat_ws("-", year, "month", "day").try_cast("date")
        )

    def keep_if_recent(date_col: str) -> Column:
        return when(
            datediff("run_date", date_col).between(0, _MAX_AGE_DAYS), col(date_col)
        )

    year = F.year("run_date")
    candidates = date_parts.withColumns(
        {"this_year": build_date(year), "last_year": build_date(year - 1)}
    )
    trade_date = coalesce(keep_if_recent("this_year"), keep_if_recent("last_year"))
    trade_dates = candidates.select(*ROW_KEY, trade_date.alias("trade_date")).distinct()
    return trade_dates.withColumn("age_days", datediff(run_date(), "trade_date"))
