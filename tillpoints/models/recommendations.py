"""Product recommendations for each member, based on members with similar purchases.

The purchase matrix is factorised by alternating least squares (Hu, Koren and Volinsky, 2008), and
members are clustered on their normalised factors; the cluster ID is the ``taste`` column. A
product's score is its buyer count in the member's cluster plus a fractional global popularity term,
which also ranks products that no one in the cluster has bought. The top unpurchased products are
computed exactly from one ranking per cluster, without a cross join of members and products.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    log1p,
    row_number,
    sequence,
)

from tillpoints.functions import rules
from tillpoints.operators.joins import lookup, stack
from tillpoints.operators.ranking import with_row_number
from tillpoints.session import materialize

TASTE_CLUSTERS = 16

# Cluster ID of the global ranking, which every member uses alongside their own cluster's.
_GLOBAL_CLUSTER = -1
_MEMBER_KEYS = ["customer_id", "taste"]


def distinct_purchases(ledger: DataFrame) -> DataFrame:
    """Return the distinct products that each member has paid for."""
    is_purchase = rules.is_accrual() & (col("net") > 0) & col("customer_id").isNotNull()
    return ledger.filter(is_purchase).select("customer_id", "product_code").distinct()


def _numbered(
    purchases: DataFrame, key_col: str, index_col: str, count_col: str
) -> DataFrame:
    counts = purchases.groupBy(key_col).agg(count("*").alias(count_col))
    return with_row_number(counts, [key_col]).withColumnRenamed("position", index_col)


def _cluster_members(
    interactions: DataFrame, members: DataFrame, tastes: int
) -> DataFrame:
    """Assign each indexed ``member`` to a ``taste`` cluster."""
    member_count = members.count()
    if member_count <= tastes:
        return members.select("member", lit(0).alias("taste"))
    num_blocks = interactions.sparkSession.sparkContext.defaultParallelism
    # Weight by inverse frequency: niche products say more about their buyers than popular ones.
    idf_rating = log1p(member_count / col("buyers")).alias("rating")
    als_model = ALS(
        rank=tastes,
        maxIter=8,
        implicitPrefs=True,
        userCol="member",
        itemCol="product",
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        seed=0,
    ).fit(interactions.select("member", "product", idf_rating))
    factors = als_model.userFactors.select(
        col("id").cast("bigint").alias("member"),
        array_to_vector("features").alias("factors"),
    )
    normalizer = Normalizer(inputCol="factors", outputCol="features")
    unit_factors = materialize(normalizer.transform(factors))
    kmeans_model = KMeans(k=tastes, predictionCol="taste", maxIter=10, seed=0).fit(
        unit_factors
    )
    return kmeans_model.transform(unit_factors).select("member", "taste")


def _rank_products(interactions: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each product's ``score`` and 1-based ``rank``, per ``taste`` cluster and globally."""
    cluster_counts = interactions.groupBy("taste", "product_code", "buyers").agg(
        count("*").alias("alike")
    )
    global_counts = products.withColumns(
        {"taste": lit(_GLOBAL_CLUSTER), "alike": lit(0)}
    )
    score = col("alike") + col("buyers") / (col("buyers") + 1)
    scored = stack(cluster_counts, global_counts).select(
        "taste", "product_code", score.alias("score")
    )
    numbered = with_row_number(scored, ["taste", desc("score"), "product_code"])
    offsets = numbered.groupBy("taste").agg(F.min("position").alias("start"))
    rank = col("position") - col("start") + 1
    return numbered.join(broadcast(offsets), "taste").select(
        *scored.columns, rank.alias("rank")
    )


def _unbought_ranks(purchased_ranks: DataFrame, top_n: int) -> DataFrame:
    """Return unpurchased candidate ranks covering each member's cluster and global ``top_n``.

    Candidates lie at most ``top_n`` ranks after the start of a ranking or after a purchased product.
    Only products ranked within the member's purchase count plus ``top_n`` can precede them.
    """
    join_keys = [*_MEMBER_KEYS, "rank"]
    top_purchased = purchased_ranks.filter(
        col("rank") < col("products") + top_n
    ).select(join_keys)
    start_ranks = purchased_ranks.select(*_MEMBER_KEYS, lit(0).alias("rank")).distinct()
    next_ranks = explode(sequence(col("rank") + 1, col("rank") + top_n))
    candidates = (
        stack(top_purchased, start_ranks).withColumn("rank", next_ranks).distinct()
    )
    return lookup(candidates, purchased_ranks, join_keys, "left_anti")


def recommend(
    purchases: DataFrame, top_n: int = 5, tastes: int = TASTE_CLUSTERS
) -> DataFrame:
    """Recommend the ``top_n`` unpurchased products for each member in `distinct_purchases`."""
    purchases = materialize(purchases)
    members = _numbered(purchases, "customer_id", "member", "products")
    products = _numbered(purchases, "product_code", "product", "buyers")
    member_purchases = lookup(purchases, members, ["customer_id"])
    interactions = materialize(lookup(member_purchases, products, ["product_code"]))
    interactions = materialize(
        lookup(
            interactions, _cluster_members(interactions, members, tastes), ["member"]
        )
    )

    rankings = materialize(_rank_products(interactions, products))
    with_global_cluster = interactions.withColumn(
        "taste", explode(array("taste", lit(_GLOBAL_CLUSTER)))
    )
    ranked = lookup(with_global_cluster, rankings, ["taste", "product_code"])
    purchased_ranks = materialize(ranked.select(*_MEMBER_KEYS, "rank", "products"))
    score_window = Window.partitionBy("customer_id").orderBy(
        desc("score"), "product_code"
    )
    return (
        lookup(
            _unbought_ranks(purchased_ranks, top_n),
            rankings,
            ["taste", "rank"],
            "inner",
        )
        .groupBy("customer_id", "product_code")
        .agg(F.max("score").alias("score"))
        .withColumn("position", row_number().over(score_window))
        .filter(col("position") <= top_n)
        .select("customer_id", "position", "product_code", "score")
    )
