"""Clean flat tables with non-standard column names, such as imported CSV files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, lit, when
from pyspark.sql.types import NumericType, StringType

from quotemill.functions.numbers import percent_to_fraction, normalise_negative_zero
from quotemill.functions.text import WHITE_SPACE
from quotemill.functions.times import read_stamp
from quotemill.operators.cleaning import has_commodity
from quotemill.profiles import Profile


def normalize_column_names(headers: Sequence[str], profile: Profile) -> list[str]:
    """Return unique, normalised column names. Columns with a role are named after that role."""
    translation = str.maketrans(profile.name_replacements)
    names = [
        header.strip(WHITE_SPACE).translate(translation).lower() for header in headers
    ]
    matched_roles = [_match_role(name, profile) for name in names]
    if names and "commodity" not in matched_roles:
        matched_roles[0] = "commodity"
    candidates = [(role, col) for col, role in enumerate(matched_roles) if role]
    col_by_role = dict(candidates if profile.rightmost_wins else reversed(candidates))
    role_by_col = {col: role for role, col in col_by_role.items()}
    used_names = set(profile.role_words)
    for col, name in enumerate(names):
        # Normalised names contain no plain spaces, so a suffixed name cannot collide with one.
        names[col] = role_by_col.get(
            col, f"{name} {col}" if name in used_names else name
        )
        used_names.add(names[col])
    return names


def _match_role(name: str, profile: Profile) -> str | None:
    matched_roles = (
        role
        for role, keywords in profile.role_words.items()
        if name in keywords.equals
        or any(keyword in name for keyword in keywords.contains)
    )
    return next(matched_roles, None)


def clean_table(
    df: DataFrame,
    profile: Profile,
    fallback_time: Column,
    in_percent: bool = True,
    order: str | None = None,
) -> DataFrame:
    """Return deduplicated rows with typed ``commodity``, ``price`` and ``change`` columns.

    Other columns keep their position. A ``timestamp`` column is parsed, and the profile may
    substitute ``fallback_time`` for it. Numeric columns are not parsed via strings, where
    scientific notation would be misread. Pass ``in_percent=False`` if changes are already
    fractions. Among rows that differ only in the ``order`` column, the lowest value is kept.
    """
    renamed = df.toDF(*normalize_column_names(df.columns, profile))
    missing_roles = [role for role in profile.role_words if role not in renamed.columns]
    renamed = renamed.withColumns(
        dict.fromkeys(missing_roles, lit(None).cast("string"))
    )
    parsers = {
        "price": profile.read_price,
        "change": profile.read_percent,
        "timestamp": read_stamp,
    }
    parsed_columns = {}
    for field in renamed.schema:
        column = _quoted_col(field.name)
        if field.name == "commodity" or isinstance(field.dataType, StringType):
            column = profile.fill(column.cast("string"))
            column = parsers[field.name](column) if field.name in parsers else column
        elif isinstance(field.dataType, NumericType):
            fill_value = profile.fill(lit(None).cast("string")).cast(field.dataType)
            column = when(column.isNull() | isnan(column), fill_value).otherwise(column)
        parsed_columns[field.name] = column.alias(field.name)

    change = F.col("change").cast("double")
    cleaned_columns = {
        "price": profile.settle_price(
            normalise_negative_zero(F.col("price").cast("double"))
        ),
        "change": profile.settle_change(
            percent_to_fraction(change) if in_percent else change
        ),
    }
    if "timestamp" in parsed_columns:
        cleaned_columns["timestamp"] = profile.settle_time(
            F.col("timestamp").cast("timestamp_ntz"), fallback_time
        )
    cleaned = (
        renamed.select(*parsed_columns.values())
        .withColumns(cleaned_columns)
        .filter(has_commodity())
    )
    if order is None:
        return cleaned.distinct()
    grouped = cleaned.groupBy(
        *(_quoted_col(name) for name in cleaned.columns if name != order)
    )
    return grouped.agg(F.min(order).alias(order)).select(
        *map(_quoted_col, cleaned.columns)
    )


def _quoted_col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")
