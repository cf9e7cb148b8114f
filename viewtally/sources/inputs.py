"""Batch and streaming readers for the input tables, always using an explicit schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from viewtally import schemas
from viewtally.session import configure_session
from viewtally.sources.folders import Folder

INPUT_SCHEMAS = {
    "raw_events": schemas.RAW_EVENTS,
    "event_messages": schemas.EVENT_MESSAGES,
    "event_batches": schemas.EVENT_BATCHES,
    "hourly_history": schemas.HOURLY_HISTORY,
    "metrics_snapshot": schemas.METRICS_SNAPSHOT,
    "metric_changes": schemas.METRIC_CHANGES,
    "request_log": schemas.REQUEST_LOG,
}


def read_files(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a file or a folder of files."""
    return configure_session(spark).read.schema(schema).format(file_format).load(path)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the files that appear under ``path`` as a stream.

    ``options`` are passed to Spark's file source. Unless they set a per-trigger limit,
    ``maxBytesPerTrigger`` defaults to 100 GB.
    """
    if Folder(spark, path).is_file():
        # The file source accepts only folders and globs, so match a single file with a glob.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    reader = configure_session(spark).readStream.schema(schema).format(file_format)
    options = dict(options or {})
    if "maxFilesPerTrigger" not in options:
        options.setdefault("maxBytesPerTrigger", str(100 * 10**9))
    return reader.options(**options).load(path)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` from ``<data_dir>/<name>.parquet``."""
    path = f"{data_dir}/{name}.parquet"
    return _repartition_payloads(read_files(spark, path, INPUT_SCHEMAS[name]), path)


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` from ``<data_dir>/<name>.parquet`` as a stream."""
    path = f"{data_dir}/{name}.parquet"
    return _repartition_payloads(stream_files(spark, path, INPUT_SCHEMAS[name]), path)


def _repartition_payloads(df: DataFrame, path: str) -> DataFrame:
    """Repartition messages across all cores if the input has fewer file splits than cores.

    Parsing a payload costs far more than shuffling it. Large inputs are never shuffled.
    """
    if "payload" not in df.columns:
        return df
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    num_splits = read_files(spark, path, df.schema).rdd.getNumPartitions()
    return df.repartition(num_cores) if num_splits < num_cores else df
