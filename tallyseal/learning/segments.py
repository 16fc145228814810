"""User segmentation by usage frequency, weekend activity and peak storage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit

from tallyseal.sources.scratch import checkpointed
from tallyseal.warehouse.facts import usage_fact

_FEATURES = ("ln(active_days)", "weekend_share", "log1p(peak_bytes)")


def usage_profiles(events: DataFrame) -> DataFrame:
    """Compute each user's active day count, weekend share of active days, and peak storage (floored at 0)."""
    return (
        usage_fact(events.dropna(subset=["user_id", "event_ts"]))
        .groupBy("user_id")
        .agg(
            expr("count(*) AS active_days"),
            expr("count_if(weekday(date_day) >= 5) / count(*) AS weekend_share"),
            expr("greatest(max(storage_bytes_day), 0) AS peak_bytes"),
        )
    )


def assign_segments(
    profiles: DataFrame, num_segments: int = 4, seed: int = 1
) -> DataFrame:
    """Add a ``segment`` using k-means on standardized features, numbered from least to most frequently active."""
    profiles = checkpointed(profiles)
    stats = profiles.selectExpr(
        *(f"struct(avg({feature}), stddev_pop({feature}))" for feature in _FEATURES)
    ).first()
    if not any(stddev for _, stddev in stats):
        return profiles.withColumn("segment", lit(0))

    standardized = [
        (expr(feature) - mean) / stddev
        for feature, (mean, stddev) in zip(_FEATURES, stats, strict=True)
        if stddev
    ]
    features_df = profiles.withColumn("features", array_to_vector(array(*standardized)))
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.005).fit(features_df)

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(features_df).select(
        *profiles.columns, segment_ids[col("prediction")].alias("segment")
    )
