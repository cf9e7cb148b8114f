"""Segment users by view count, reaction count and mean watch time."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count_if, lit, log1p, when

from viewtally.functions.events import REACTIONS, is_identified, is_type, is_view
from viewtally.plans.reuse import materialize

_FEATURE_COLUMNS = ("views", "reactions", "mean_watch")


def segment_viewers(
    events: DataFrame, segments: int = 8, seed: int = 1, max_passes: int = 500
) -> DataFrame:
    """Return each identified user's features and ``segment``, using k-means on log-transformed features.

    Segments are numbered in ascending order of views. Raises ``RuntimeError`` if the centroids do
    not converge within ``max_passes``.
    """
    valid_watch_time = when(is_view() & (col("watch_time") > 0), col("watch_time"))
    users = materialize(
        events.filter(is_identified())
        .groupBy("user_id")
        .agg(
            count_if(is_view()).alias("views"),
            count_if(is_type(*REACTIONS)).alias("reactions"),
            coalesce(avg(valid_watch_time), lit(0.0)).alias("mean_watch"),
        )
    )
    log_features = array(*map(log1p, _FEATURE_COLUMNS))
    # MLlib requires at least two distinct points to cluster.
    if not users.select(F.min(log_features) < F.max(log_features)).first()[0]:
        return users.withColumn("segment", lit(0))

    user_features = users.withColumn("features", array_to_vector(log_features))
    model = KMeans(k=segments, seed=seed, maxIter=max_passes + 1, tol=5e-3).fit(
        user_features
    )
    if model.summary.numIter > max_passes:
        raise RuntimeError(f"no convergence within {max_passes} passes")
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = segment_ids[col("prediction")].alias("segment")
    return model.transform(user_features).select(*users.columns, segment)
