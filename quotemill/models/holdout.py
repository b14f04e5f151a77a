"""Classifier training and evaluation with a time-based holdout of the most recent days."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, lit, when

from quotemill.functions.times import interval
from quotemill.workspace import checkpoint, materialize

HOLDOUT_PERIOD = timedelta(hours=72)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """Model ``predictions`` and their error metrics on the labelled holdout rows."""

    predictions: DataFrame
    n_held_out: int
    errors: int
    baseline_errors: int

    @property
    def accuracy(self) -> float | None:
        return 1 - self.errors / self.n_held_out if self.n_held_out else None


def is_holdout(df: DataFrame, time_col: str) -> Column:
    """Return whether ``time_col`` is within ``HOLDOUT_PERIOD`` of its latest value in ``df``."""
    latest = df.agg(F.max(time_col)).scalar()
    return col(time_col) > latest - interval(HOLDOUT_PERIOD)


def fit_and_evaluate(
    examples: DataFrame, classes: Sequence[str], max_depth: int, min_leaf_share: float
) -> Evaluation:
    """Fit a decision tree and add its prediction to every example as ``predicted``.

    ``examples`` has ``features`` (an array of doubles), ``label`` (one of ``classes`` or null) and
    ``held_out``. Training uses only labelled rows outside the holdout. If there are none, the first
    class is always predicted. The baseline always predicts the holdout's majority class.

    Features have low cardinality, so the tree is trained and evaluated on distinct examples
    weighted by count, which avoids a full scan per tree level.
    """
    class_names = lit(list(classes))
    label = col("label")
    examples = materialize(examples, "examples")
    labelled = examples.filter(label.isNotNull())
    weighted_examples = checkpoint(
        labelled.groupBy("features", "label", "held_out").count()
    )

    def with_feature_vector(df: DataFrame) -> DataFrame:
        return df.withColumn("features", array_to_vector(col("features")))

    class_index = (array_position(class_names, label) - 1).cast("double")
    metadata = {"ml_attr": {"type": "nominal", "num_vals": len(classes)}}
    train_df = with_feature_vector(weighted_examples.filter("NOT held_out")).select(
        "features", "count", class_index.alias("label", metadata=metadata)
    )
    tree = DecisionTreeClassifier(
        maxDepth=max_depth,
        weightCol="count",
        minWeightFractionPerNode=min_leaf_share,
        seed=0,
    )
    model = None if train_df.isEmpty() else tree.fit(train_df)

    def predict(df: DataFrame) -> DataFrame:
        if model is None:
            return df.withColumn("predicted", lit(classes[0])).drop("features")
        predicted_label = get(class_names, col("prediction").cast("int")).alias(
            "predicted"
        )
        return (
            model.transform(with_feature_vector(df))
            .select(*df.columns, predicted_label)
            .drop("features")
        )

    return _evaluate(predict(examples), predict(weighted_examples.filter("held_out")))


def _evaluate(predictions: DataFrame, holdout_predictions: DataFrame) -> Evaluation:
    errors = when(col("label") != col("predicted"), col("count")).otherwise(0)
    per_class = (
        holdout_predictions.groupBy("label")
        .agg(F.sum("count").alias("n"), F.sum(errors).alias("errors"))
        .collect()
    )
    n_held_out = sum(row.n for row in per_class)
    result = Evaluation(
        predictions,
        n_held_out,
        errors=sum(row.errors for row in per_class),
        baseline_errors=n_held_out - max((row.n for row in per_class), default=0),
    )
    _log.info(
        "held-out accuracy %s: %d errors in %d rows, against %d for the commonest label",
        result.accuracy,
        result.errors,
        result.n_held_out,
        result.baseline_errors,
    )
    return result
