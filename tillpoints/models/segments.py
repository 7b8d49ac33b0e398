"""K-means member segmentation on visit frequency, spend and redemption behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    size,
    stddev_pop,
    when,
)

from tillpoints.analytics.history import get_member_entries
from tillpoints.functions import rules
from tillpoints.functions.money import share
from tillpoints.session import materialize, get_shuffle_partitions


def build_member_profiles(ledger: DataFrame) -> DataFrame:
    """Compute each member's visit days, net sales per visit day and share of redemption entries."""
    visit_days = size(collect_set("day")).cast("bigint")
    net = greatest(F.sum(when(rules.is_accrual(), col("net"))), lit(0))
    return (
        get_member_entries(ledger)
        .groupBy("customer_id")
        .agg(
            visit_days.alias("visit_days"),
            share(net, visit_days).alias("net_per_visit"),
            share(count_if(rules.is_redemption()), count("*")).alias(
                "redemption_share"
            ),
        )
    )


def _scale_factor(feature: Column) -> Column:
    """Return an aggregate for the feature's unit-variance scale factor, or 0 if it is constant."""
    return when(F.min(feature) < F.max(feature), 1 / stddev_pop(feature)).otherwise(0.0)


def segment_members(
    profiles: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Add ``segment`` to `build_member_profiles` output, numbered by ascending visit frequency."""
    # K-means initialisation samples by partition and row order, so fix both for reproducibility.
    repartitioned = profiles.repartition(
        get_shuffle_partitions(profiles.sparkSession), "customer_id"
    )
    members = materialize(repartitioned.sortWithinPartitions("customer_id"))
    features = [log1p("visit_days"), log1p("net_per_visit"), col("redemption_share")]
    scales = members.agg(*map(_scale_factor, features)).first()
    if not any(scales):
        return members.withColumn("segment", lit(0))

    scaled = array(*(feature * scale for feature, scale in zip(features, scales)))
    member_features = members.withColumn("features", array_to_vector(scaled))
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.005).fit(
        member_features
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_by_cluster = lit(
        [sorted(centroids).index(centroid) for centroid in centroids]
    )
    segment = segment_by_cluster[col("prediction")].alias("segment")
    return model.transform(member_features).select(*profiles.columns, segment)
