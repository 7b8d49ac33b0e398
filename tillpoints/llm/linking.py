"""Connected components under a pairwise matcher, where only nodes sharing a group can be linked.

A group's pairs are never materialized. Members are compared in *tiles* of bounded size, and each
tile emits at most one edge per member. A small group is a single tile. Oversized (``crowded``)
groups take two passes:

1. Each member is hashed into just two blocks. The blocks overlap at random, so a large set of near
   duplicates merges into one component at linear cost.
2. The largest component of a group is its *core*. Only pairs with a non-core member still need to
   be compared, so each non-core block is paired with every other block.

Any two members of a group are therefore either compared or already connected, so no link is missed.
The cost is quadratic in group size only to the extent that members are not linked to each other.

Intermediate results are stored as tables, so Spark knows that most are small and plans few tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import Protocol

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillpoints.llm.rows import map_rows
from tillpoints.operators.components import find_component_roots
from tillpoints.operators.joins import lookup, materialize_lookup, stack
from tillpoints.session import as_table, get_shuffle_partitions


class PairMatcher(Protocol):
    """Matches pairs within one tile. Built from the members' payloads and indexed in that order."""

    def shortlist(self, index: int, others: np.ndarray) -> np.ndarray:
        """Return the indices in ``others`` that pass a cheap prefilter against ``index``."""

    def confirms(self, index: int, other: int) -> bool:
        """Return whether a shortlisted pair is a match."""


MatcherFactory = Callable[[Sequence[bytes]], PairMatcher]


def find_spanning_edges(
    matcher: PairMatcher, roots: Sequence[int]
) -> Iterator[tuple[int, int]]:
    """Yield an edge from each merged root in a tile to the smallest root connected to it."""
    initial_labels = np.array(roots)
    labels = initial_labels.copy()
    unique_labels, counts = np.unique(labels, return_counts=True)
    unvisited = np.ones(len(labels), bool)
    # Skip the largest component: its members are compared when the other members are visited.
    for index in np.flatnonzero(labels != unique_labels[counts.argmax()]).tolist():
        unvisited[index] = False
        others = np.flatnonzero(unvisited & (labels != labels[index]))
        for other in matcher.shortlist(index, others).tolist() if len(others) else ():
            if labels[index] != labels[other] and matcher.confirms(index, other):
                low, high = sorted((labels[index], labels[other]))
                labels[labels == high] = low
    changed = labels != initial_labels
    yield from dict(
        zip(initial_labels[changed].tolist(), labels[changed].tolist())
    ).items()


def with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``root`` to a DataFrame with one row per ``node``. An unlinked node is its own root."""
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _links(
    seats: DataFrame, payloads: DataFrame, judge_of: MatcherFactory
) -> DataFrame:
    """Return spanning edges for the (``tile``, ``node``, ``root``) assignments in ``seats``."""

    def link_tiles(rows: Iterator[tuple]) -> Iterator[tuple[int, int]]:
        for _, members in groupby(rows, itemgetter(0)):
            _, roots, tile_payloads = zip(*members)
            yield from find_spanning_edges(judge_of(tile_payloads), roots)

    joined_df = lookup(seats, payloads, ["node"], "inner").select(
        "tile", "root", "payload"
    )
    tiles = joined_df.repartition(get_shuffle_partitions(seats.sparkSession), "tile")
    return map_rows(
        tiles.sortWithinPartitions("tile"), link_tiles, "node long, other long"
    )


def _build_group_tiles(members: DataFrame) -> DataFrame:
    """Build one tile for each distinct list of two or more group members."""
    shuffled = members.select("group", "node").repartition("group")
    # Nearly all groups are singletons, and detecting them is much cheaper than collecting lists.
    # Both sides of the join use the node column so that they reuse the same shuffle.
    flags = shuffled.groupBy("group").agg(
        (F.min("node") < F.max("node")).alias("is_shared")
    )
    shared = shuffled.join(flags.filter("is_shared").hint("shuffle_hash"), "group")
    node_lists = shared.groupBy("group").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    unique_lists = node_lists.select("nodes").distinct()
    return unique_lists.select(
        xxhash64("nodes").alias("tile"), explode("nodes").alias("node")
    )


def _block_id(n_blocks: Column, *salts: str) -> Column:
    return pmod(xxhash64("node", *salts), n_blocks)


def _assign_first_and_last_groups(bounds: DataFrame, crowded: DataFrame) -> DataFrame:
    """Assign each node a tile in its ``first`` and ``last`` oversized group (possibly the same)."""
    exploded = bounds.select(
        "node", posexplode(array("first", "last")).alias("deal", "group")
    )
    tile = xxhash64("group", "deal", _block_id(col("blocks"), "deal"))
    return lookup(exploded, crowded, ["group"], "inner").select(
        tile.alias("tile"), "node"
    )


def _find_unresolved_groups(members: DataFrame) -> DataFrame:
    """Find oversized groups that still have multiple components.

    Returns each group's ``core`` root and its core (``inner``) and non-core (``outer``) block counts.
    """
    components = (
        members.groupBy(col("crowd").alias("group"), "blocks", "root").count().dropna()
    )
    cores = components.groupBy("group", "blocks").agg(
        F.max(struct("count", "root")).alias("largest"), F.sum("count").alias("size")
    )
    core_share = col("largest.count") / col("size")
    return cores.filter(col("largest.count") < col("size")).select(
        "group",
        col("largest.root").alias("core"),
        ceil(col("blocks") * (1 - core_share)).alias("outer"),
        ceil(col("blocks") * core_share).alias("inner"),
    )


def _assign_outer_block_pairs(members: DataFrame) -> DataFrame:
    """Assign tiles pairing each non-core block (numbered first) with all others in its group."""
    n_outer = col("outer")
    n_inner = col("inner")
    in_core = col("root") == col("core")
    own_block = when(in_core, n_outer + _block_id(n_inner)).otherwise(
        _block_id(n_outer)
    )
    partner_blocks = sequence(
        lit(0), when(in_core, n_outer).otherwise(n_outer + n_inner) - 1
    )
    block_pairs = members.withColumn("own", own_block).withColumn(
        "partner", explode(partner_blocks)
    )
    tile = xxhash64("group", least("own", "partner"), greatest("own", "partner"))
    return block_pairs.filter("own <> partner").select(
        tile.alias("tile"), "node", "root"
    )


def link_groups(
    nodes: DataFrame,
    explode_groups: Callable[[DataFrame], DataFrame],
    crowded: DataFrame,
    payloads: DataFrame,
    judge_of: MatcherFactory,
) -> DataFrame:
    """Map each linked, non-root ``node`` to its ``root``, the smallest node in its component.

    Args:
        nodes: A materialized table of each ``node`` (long) and the columns that define its groups.
        explode_groups: Expands node rows to one row per ``group``. A node may be in hundreds of
            groups, so this is recomputed where needed and only nodes are stored or joined.
        crowded: Each ``group`` too large for one tile, with its number of ``blocks``. Affects the
            plan but never the result.
        payloads: Each ``node`` with the ``payload`` bytes used for matching.
        judge_of: Factory that builds the `PairMatcher` for a tile.
    """
    crowded = materialize_lookup(crowded, as_table)

    def get_members(df: DataFrame) -> DataFrame:
        memberships = lookup(explode_groups(df), crowded, ["group"])
        return memberships.withColumn("crowd", when(isnotnull("blocks"), col("group")))

    def run_first_pass(seats: DataFrame) -> DataFrame:
        edges = _links(seats.withColumn("root", col("node")), payloads, judge_of)
        return find_component_roots(edges, as_table)

    if crowded.isEmpty():
        return run_first_pass(_build_group_tiles(explode_groups(nodes)))
    bound_exprs = F.min("crowd").alias("first"), F.max("crowd").alias("last")
    bounds = as_table(get_members(nodes).groupBy("node").agg(*bound_exprs).dropna())
    small_groups = get_members(nodes).filter("blocks IS NULL")
    roots = run_first_pass(
        stack(
            _build_group_tiles(small_groups),
            _assign_first_and_last_groups(bounds, crowded),
        )
    )

    rooted = as_table(with_roots(nodes.join(bounds, "node", "semi"), roots))
    unresolved = materialize_lookup(
        _find_unresolved_groups(get_members(rooted)), as_table
    )
    if unresolved.isEmpty():
        return roots
    assignments = _assign_outer_block_pairs(
        lookup(explode_groups(rooted), unresolved, ["group"], "inner")
    )
    # These edges connect first-pass roots, so merge only those and then remap their nodes.
    merged_roots = find_component_roots(
        _links(assignments, payloads, judge_of), as_table
    )
    remapped = lookup(roots, merged_roots.toDF("root", "above"), ["root"])
    return remapped.select("node", coalesce("above", "root").alias("root")).union(
        merged_roots
    )
