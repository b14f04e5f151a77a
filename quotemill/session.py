"""Spark session defaults tuned for these jobs. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

MAX_BATCH_SIZE = "4m"

_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column operation slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("quotemill").config(
        map={**_DEFAULT_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def limit_python_batches(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless a limit is already configured.

    The JVM and the worker each hold several copies of a batch, which can reach 64 MB by default.
    Spark only reads the limit at execution time, so the setting is not restored afterwards.
    """
    if spark.conf.get(_BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(_BATCH_SIZE_SETTING, MAX_BATCH_SIZE)
