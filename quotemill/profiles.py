"""The two cleaning profiles that convert scraped text into typed quotes.

``NULL_KEEP`` is strict: missing values and invalid prices stay null and changes are clamped.
``ZERO_FILL`` is lenient: missing values become zero and numbers are not range-checked.
``BY_SETTINGS`` selects the profile per row from the ``rule_profile`` column.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from quotemill.functions.numbers import parse_number_lenient, parse_number
from quotemill.functions.text import remove_chars


class RoleKeywords(NamedTuple):
    """Substrings and exact names that match a column name to a role."""

    contains: tuple[str, ...]
    equals: tuple[str, ...] = ()


class Profile(ABC):
    """A set of cleaning rules. ``read_*`` parse text; ``settle_*`` validate and apply defaults."""

    name: str
    name_replacements: dict[str, str]
    role_words: dict[str, RoleKeywords]
    rightmost_wins: bool
    repairs_headers: bool
    rise_colour: str
    fall_colour: str

    def apply(self, rule: Callable[["Profile"], Column]) -> Column:
        """Return the expression that ``rule`` builds for this profile."""
        return rule(self)

    @abstractmethod
    def fill(self, text: Column) -> Column:
        """Replace a missing cell with the profile's default, if it has one."""

    @abstractmethod
    def read_price(self, text: Column) -> Column:
        """Parse a price cell as a number, returning null on failure."""

    @abstractmethod
    def read_percent(self, text: Column) -> Column:
        """Parse a change cell as a percentage, returning null on failure."""

    def settle_price(self, price: Column) -> Column:
        return price

    def settle_change(self, change: Column) -> Column:
        return change

    def settle_time(self, quoted_at: Column, fallback_time: Column) -> Column:
        return quoted_at


class _NullKeepProfile(Profile):
    name = "null_keep"
    # Header normalisation, keywords for detecting column roles, and chart colours.
    name_replacements = {" ": "_", "%": "percent"}
    role_words = {
        "commodity": RoleKeywords(("commodity", "name", "item")),
        "price": RoleKeywords(("price",)),
        "change": RoleKeywords(("change", "chg", "percent")),
    }
    rise_colour, fall_colour = "green", "red"
    rightmost_wins = False
    repairs_headers = True

    def fill(self, text: Column) -> Column:
        return text

    def read_price(self, text: Column) -> Column:
        return parse_number_lenient(text)

    def read_percent(self, text: Column) -> Column:
        return parse_number(remove_chars(text, "%,"))

    def settle_price(self, price: Column) -> Column:
        return when(price > 0, price)

    def settle_change(self, change: Column) -> Column:
        return greatest(lit(-1.0), least(lit(1.0), coalesce(change, lit(0.0))))

    def settle_time(self, quoted_at: Column, fallback_time: Column) -> Column:
        return coalesce(quoted_at, fallback_time)


class _ZeroFillProfile(Profile):
    name = "zero_fill"
    # Header normalisation, keywords for detecting column roles, and chart colours.
    name_replacements = {" ": "_"}
    role_words = {
        "commodity": RoleKeywords(
            ("commodity", "name", "energy"), equals=("item", "product")
        ),
        "price": RoleKeywords(("price",)),
        "change": RoleKeywords(("change", "chg"), equals=("%",)),
    }
    rise_colour, fall_colour = "#48bb78", "#ef4444"
    rightmost_wins = True
    repairs_headers = False

    def fill(self, text: Column) -> Column:
        return coalesce(text, lit("0"))

    def read_price(self, text: Column) -> Column:
        return parse_number(remove_chars(text, ","))

    def read_percent(self, text: Column) -> Column:
        return parse_number(remove_chars(text, "%"))


class PerRowProfile:
    """Dispatches each row to the profile named in its ``rule_profile`` column."""

    def apply(self, rule: Callable[[Profile], Column]) -> Column:
        """Return an expression that evaluates ``rule`` with each row's profile."""
        is_lenient = col("rule_profile") == ZERO_FILL.name
        return when(is_lenient, rule(ZERO_FILL)).otherwise(rule(NULL_KEEP))


NULL_KEEP = _NullKeepProfile()
ZERO_FILL = _ZeroFillProfile()
BY_SETTINGS = PerRowProfile()
PROFILES = {profile.name: profile for profile in (NULL_KEEP, ZERO_FILL)}

CleaningRules = Profile | PerRowProfile
