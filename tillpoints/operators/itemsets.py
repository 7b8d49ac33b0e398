"""Exact frequent itemset mining for baskets of any size.

Both public functions take ``basket_items``: distinct ``basket`` and ``item`` rows, with infrequent
items already removed. It is scanned more than once, so it should be materialized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    element_at,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    xxhash64,
)

from tillpoints.operators.joins import lookup, materialize_lookup, stack
from tillpoints.session import materialize, get_shuffle_partitions

BLOCK_SIZE = 512

# A basket with more frequent items than this can contain over 35,000 itemsets of size four.
LARGE_BASKET_SIZE = 32

_PAIR_COLUMNS = ["item_a", "item_b"]


def find_frequent_pairs(
    basket_items: DataFrame, min_baskets: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` with a ``baskets`` count of at least ``min_baskets``.

    Pairs are counted within blocks of about ``block_size`` items and pre-aggregated before the
    shuffle. A typical basket is a single block; larger ones use `_count_pairs_with_large_baskets`.
    """
    sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    large_baskets = materialize_lookup(sizes.filter(col("size") > block_size))
    if large_baskets.isEmpty():
        pair_counts = _count_pairs(
            _pairs_within_blocks(
                _split_into_blocks(basket_items.withColumn("blocks", lit(1)))
            )
        )
    else:
        pair_counts = _count_pairs_with_large_baskets(
            basket_items, large_baskets, min_baskets, block_size
        )
    return pair_counts.filter(col("baskets") >= min_baskets)


def find_frequent_itemsets(
    basket_items: DataFrame,
    min_baskets: int,
    max_size: int,
    block_size: int = BLOCK_SIZE,
    large_basket_size: int = LARGE_BASKET_SIZE,
) -> DataFrame:
    """Find each sorted ``itemset`` of 2 to ``max_size`` items in at least ``min_baskets`` baskets.

    Itemsets grow one item at a time (as in Eclat, Zaki 2000). For each of its frequent itemsets, a
    basket retains only the suffix items that extend it to another frequent itemset, so cost scales
    with the number of frequent itemsets rather than all subsets. ``min_baskets`` should be a fixed
    fraction of all baskets, which bounds the number of frequent items and hence each array's size.

    Itemsets from baskets with over ``large_basket_size`` items are repartitioned before each step.
    """
    pairs = find_frequent_pairs(basket_items, min_baskets, block_size)
    level = pairs.select(array(*_PAIR_COLUMNS).alias("itemset"), "baskets")
    baskets = basket_items.groupBy("basket").agg(
        sort_array(collect_list("item")).alias("items")
    )
    empty_prefixes = baskets.select(F.slice("items", 1, 0).alias("itemset"), "items")
    is_large_basket = F.size("items") > large_basket_size
    regular_prefixes = _extend_itemsets(empty_prefixes.filter(~is_large_basket))
    skewed_prefixes = _repartition_itemsets(
        _extend_itemsets(empty_prefixes.filter(is_large_basket))
    )

    previous_levels = []
    for size in range(2, max_size):
        level = materialize(level)
        previous_levels.append(level)
        extensions = level.groupBy(
            F.slice("itemset", 1, size - 1).alias("itemset")
        ).agg(sort_array(collect_list(element_at("itemset", size))).alias("endings"))
        regular_prefixes = _grow_frequent_itemsets(regular_prefixes, extensions)
        skewed_prefixes = _repartition_itemsets(
            _grow_frequent_itemsets(skewed_prefixes, extensions)
        )
        level = (
            stack(regular_prefixes, skewed_prefixes)
            .select("itemset", explode("items").alias("item"))
            .groupBy(array_append("itemset", col("item")).alias("itemset"))
            .agg(count("*").alias("baskets"))
            .filter(col("baskets") >= min_baskets)
        )
    return stack(*previous_levels, level)


def _repartition_itemsets(prefixes: DataFrame) -> DataFrame:
    """Repartition explicitly so these small but expensive partitions are not coalesced by size."""
    return prefixes.repartition(get_shuffle_partitions(prefixes.sparkSession))


def _grow_frequent_itemsets(prefixes: DataFrame, extensions: DataFrame) -> DataFrame:
    """Extend each itemset by each suffix item that keeps it frequent."""
    frequent_suffix = array_intersect("endings", "items").alias("items")
    matched = lookup(prefixes, extensions, ["itemset"], "inner")
    return _extend_itemsets(matched.select("itemset", frequent_suffix))


def _count_pairs_with_large_baskets(
    basket_items: DataFrame, large_baskets: DataFrame, min_baskets: int, block_size: int
) -> DataFrame:
    """Count pairs without expanding the largest baskets. Counts are exact for frequent pairs.

    A frequent pair must also occur in a basket other than the ``min_baskets - 1`` largest of
    either item (prefix filtering, Chaudhuri et al. 2006). Those baskets generate no candidates and
    are only probed for candidates generated elsewhere. Other large baskets are split across tasks.
    """
    with_size = lookup(basket_items, large_baskets, ["basket"])
    size_window = Window.partitionBy("item").orderBy(desc("size"), "basket")
    probe_only_items = materialize(
        with_size.filter(col("size").isNotNull())
        .withColumn("place", row_number().over(size_window))
        .filter(col("place") < min_baskets)
        .select("basket", "item")
    )
    candidate_items = lookup(
        with_size, probe_only_items, ["basket", "item"], "left_anti"
    )
    block_count = coalesce(ceil(col("size") / block_size), lit(1))
    blocks = _split_into_blocks(candidate_items.withColumn("blocks", block_count))
    candidates = materialize(
        _count_pairs(stack(_pairs_within_blocks(blocks), _pairs_between_blocks(blocks)))
    )

    def probe_baskets(item_col: str, other_col: str) -> DataFrame:
        probes = lookup(
            candidates,
            probe_only_items.withColumnRenamed("item", item_col),
            [item_col],
            "inner",
        )
        other_items = basket_items.withColumnRenamed("item", other_col)
        return lookup(probes, other_items, ["basket", other_col], "left_semi").select(
            *_PAIR_COLUMNS, "basket"
        )

    matches = stack(
        probe_baskets("item_a", "item_b"), probe_baskets("item_b", "item_a")
    )
    partial_counts = stack(candidates, matches.distinct().withColumn("baskets", lit(1)))
    return partial_counts.groupBy(_PAIR_COLUMNS).agg(F.sum("baskets").alias("baskets"))


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(_PAIR_COLUMNS).agg(count("*").alias("baskets"))


def _split_into_blocks(basket_items: DataFrame) -> DataFrame:
    """Hash each basket's items into ``blocks`` buckets, each with a sorted ``items`` array."""
    block = pmod(xxhash64("item"), "blocks").alias("block")
    items = sort_array(collect_list("item")).alias("items")
    return basket_items.groupBy("basket", block).agg(items)


def _pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    return (
        _with_later_items(blocks).select("item", explode("items")).toDF(*_PAIR_COLUMNS)
    )


def _pairs_between_blocks(blocks: DataFrame) -> DataFrame:
    earlier_block = explode(sequence(lit(0), col("block") - 1))
    # A block pair is a small row but costly to expand, so partitions must not be coalesced by size.
    num_partitions = get_shuffle_partitions(blocks.sparkSession)
    return (
        blocks.filter(col("block") > 0)
        .withColumn("block", earlier_block)
        .join(blocks.withColumnRenamed("items", "others"), ["basket", "block"])
        .repartition(num_partitions, "basket", "block", col("items")[0])
        .select(explode("items").alias("item"), "others")
        .select("item", explode("others").alias("other"))
        .select(least("item", "other"), greatest("item", "other"))
        .toDF(*_PAIR_COLUMNS)
    )


def _with_later_items(df: DataFrame) -> DataFrame:
    """Explode the sorted ``items`` array into ``item`` rows, leaving each suffix in ``items``."""
    suffix = F.slice("items", col("_index") + 2, F.size("items"))
    exploded = df.select("*", posexplode("items").alias("_index", "item"))
    return exploded.withColumn("items", suffix).drop("_index")


def _extend_itemsets(prefixes: DataFrame) -> DataFrame:
    """Emit one row per element of ``items``, appending it to ``itemset`` and keeping its suffix."""
    extended = array_append("itemset", col("item")).alias("itemset")
    return _with_later_items(prefixes).select(extended, "items")
