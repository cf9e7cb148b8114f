"""Helpers that avoid recomputation within a row, a micro-batch or a job."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode_outer

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it on the SparkContext if it has none.

    On a cluster, ``spark.checkpoint.dir`` must point to shared storage that every executor can
    reach and that survives executor loss. Only local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder on shared storage"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="viewtally-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared checkpoint directory, truncating the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_stats(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but also give the planner accurate size statistics.

    A plain checkpoint inherits its plan's size estimate, in which joins multiply sizes. In a loop
    that joins a result twice, the estimate's digit count doubles each iteration until planning stalls.
    """
    with cached(materialize(rows)) as cached_df:
        cached_df.count()
        return materialize(cached_df.select("*"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep ``rows`` cached inside a ``with`` block. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def with_pushdown_barrier(column: Column) -> Column:
    """Wrap ``column`` so that downstream filters read its result instead of re-evaluating it.

    Predicate pushdown moves a filter below a projection by inlining the projected expression,
    however expensive it is. The optimizer cannot do this through a generator.
    """
    return explode_outer(array(column))
