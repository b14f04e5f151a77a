"""Spark MLlib classifiers trained on historical scraped data."""
