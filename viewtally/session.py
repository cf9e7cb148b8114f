"""Spark session set-up."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SQL_SETTINGS = {
    # All day and hour boundaries are in UTC.
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 encoding has no statistics, which prevents row group skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions (hot videos or users) at runtime, even at the cost of an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark 4.1 lets a union inherit its inputs' partitioning, and fails the job with "Can't zip
    # RDDs" when adaptive execution changes one of those inputs afterwards.
    "spark.sql.unionOutputPartitioning": "false",
    # Cap Arrow batch size: the JVM and Python hold several off-heap copies of a batch of long strings.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings that the library relies on to an existing session."""
    for key, value in SQL_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    app_name: str = "viewtally",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a configured session. ``master`` defaults to the value passed to spark-submit."""
    builder = (
        SparkSession.builder.appName(app_name)
        # Recording the Python call site of every column slows down building large plans.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Let Spark clean up checkpoints from iterative jobs once they are no longer referenced.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true").config(
            map=dict(settings or {})
        )
    )
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())
