"""Queries that train a model, holding out the last three days, and log its holdout accuracy."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.models.column_roles import train_role_classifier
from quotemill.models.price_direction import train_direction_classifier
from quotemill.sources.tables import read_documents, read_table


def learn_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each column's role from its cells and return it with the header-derived role."""
    predictions = train_role_classifier(
        read_documents(spark, data_dir, "raw_grids")
    ).predictions
    return predictions.withColumnsRenamed(
        {"label": "header_role", "predicted": "predicted_role"}
    )


def forecast_price_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual price direction for each tick in the holdout set."""
    predictions = train_direction_classifier(
        read_table(spark, data_dir, "raw_quotes")
    ).predictions
    held_out = predictions.filter("held_out").drop("held_out")
    return held_out.withColumnsRenamed(
        {"label": "direction", "predicted": "predicted_direction"}
    )
