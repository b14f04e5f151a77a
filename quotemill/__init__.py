"""Spark jobs that turn scraped commodity price boards into clean quotes and dashboard feeds."""

from quotemill.profiles import BY_SETTINGS, NULL_KEEP, ZERO_FILL

__all__ = ["BY_SETTINGS", "NULL_KEEP", "ZERO_FILL"]
