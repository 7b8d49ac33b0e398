"""Market basket analysis: frequent product pairs and bundles for points offers."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from tillpoints.functions.codes import is_non_empty
from tillpoints.functions.money import share
from tillpoints.operators.itemsets import find_frequent_pairs, find_frequent_itemsets
from tillpoints.operators.joins import lookup, materialize_lookup
from tillpoints.session import materialize


class Baskets:
    """The distinct products on each ticket, built from sales rows with a positive quantity."""

    def __init__(self, sales: DataFrame) -> None:
        is_purchase = (
            (col("quantity") > 0)
            & is_non_empty("ticket_id")
            & is_non_empty("product_code")
        )
        purchases = sales.filter(is_purchase).select(
            col("ticket_id").alias("basket"), "product_code"
        )
        self._products = materialize(purchases.distinct())
        self.count = self._products.select("basket").distinct().count()

    def pairs(self, min_baskets: int = 3) -> DataFrame:
        """Return product pairs that occur in at least ``min_baskets`` baskets, with their lift."""
        items, basket_items = self._numbered(min_baskets)
        pairs = find_frequent_pairs(basket_items, min_baskets).withColumnRenamed(
            "baskets", "pair_baskets"
        )
        for side in "ab":
            product = struct("product_code", "baskets").alias(side)
            product_lookup = items.select(col("item").alias(f"item_{side}"), product)
            pairs = lookup(pairs, product_lookup, [f"item_{side}"])
        product_a = least("a", "b")
        product_b = greatest("a", "b")
        lift_denominator = product_a["baskets"].cast("double") * product_b["baskets"]
        return pairs.select(
            product_a["product_code"].alias("product_a"),
            product_b["product_code"].alias("product_b"),
            "pair_baskets",
            product_a["baskets"].alias("baskets_a"),
            product_b["baskets"].alias("baskets_b"),
            share(col("pair_baskets") * float(self.count), lift_denominator).alias(
                "lift"
            ),
        )

    def bundles(
        self, max_size: int = 4, min_baskets: int = 10, support_divisor: int = 1000
    ) -> DataFrame:
        """Return frequent itemsets of 2 to ``max_size`` products.

        An itemset must occur in at least ``min_baskets`` baskets and have a support of at least
        ``1 / support_divisor``.
        """
        min_count = max(min_baskets, ceil(self.count / support_divisor))
        items, basket_items = self._numbered(min_count)
        itemset_items = find_frequent_itemsets(
            basket_items, min_count, max_size
        ).withColumn("item", explode("itemset"))
        return (
            lookup(itemset_items, items.drop("baskets"), ["item"])
            .groupBy("itemset", "baskets")
            .agg(sort_array(collect_list("product_code")).alias("product_codes"))
            .select(
                "product_codes",
                size("product_codes").alias("set_size"),
                col("baskets").alias("basket_count"),
                share(col("baskets"), lit(self.count)).alias("support"),
            )
        )

    def _numbered(self, min_baskets: int) -> tuple[DataFrame, DataFrame]:
        """Assign integer ids to frequent products and return the id lookup and encoded baskets.

        Integer ids are a third the size of product codes, which reduces the shuffle of pairs.
        """
        counts = self._products.groupBy("product_code").agg(count("*").alias("baskets"))
        frequent = counts.filter(col("baskets") >= min_baskets)
        items = materialize_lookup(
            frequent.withColumn("item", monotonically_increasing_id())
        )
        basket_items = lookup(self._products, items, ["product_code"], "inner")
        return items, materialize(basket_items.select("basket", "item"))
