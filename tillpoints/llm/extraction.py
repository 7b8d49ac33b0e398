"""Extract the main text of web pages using wrappers inferred from all pages of each host.

Inference is a three-stage aggregation that tolerates skew, such as a host with a third of the
crawl: tasks pre-aggregate pages of the same shape, salted reducers align the shapes, and one reducer
per host aligns the partial results. Each stage streams and holds one wrapper at a time. Alignment
order is determined by the shapes, so wrappers do not depend on how the pages are partitioned.

A host that exceeds the wrapper size limit is aggregated again, into a full wrapper per layout.
Constant texts are then counted across layouts, so rare layouts still detect site-wide boilerplate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    lower,
    pmod,
    regexp_extract,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from tillpoints.llm.article import extract_main_text
from tillpoints.llm.html_tokens import tokenize_html
from tillpoints.llm.rows import map_batches, map_rows, map_texts, or_empty, to_batch
from tillpoints.llm.wrappers import (
    Node,
    align,
    expression,
    from_json,
    layout_hash,
    node_count,
    build_page_wrapper,
    collect_text_counts,
    to_json,
    prune_wrapper,
    with_text_counts,
)
from tillpoints.operators.joins import lookup, materialize_lookup, measure_table, stack
from tillpoints.session import materialize

NUM_SALTS = 64

# A host with a larger wrapper is split by layout, and each page is extracted with its layout's full
# wrapper. The pruned host wrapper is only a fallback for later pages with unseen layouts.
MAX_WRAPPER_NODES = 4000

_SHAPES_SCHEMA = (
    "host string, layout long, shape long, wrapper string, is_outgrown boolean"
)
_EVIDENCE_SCHEMA = "texts array<struct<path long, checksum long, pages long>>"
_MAX_BUFFERED_SHAPE_CHARS = 2_000_000
_ROWS_PER_BATCH = 128
_PAGES_PER_SALT = 1024


def extract_host(url: Column) -> Column:
    """Return a URL's lowercase host, or an empty string if it has none."""
    host = regexp_extract(
        url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    return coalesce(lower(host), lit(""))


def _to_record_batches(
    wrappers: Iterable[tuple[tuple, Node, bool]],
) -> Iterator[pa.RecordBatch]:
    rows = (
        (*key, to_json(wrapper), is_oversized)
        for key, wrapper, is_oversized in wrappers
    )
    key_fields = {"host": pa.string(), "layout": pa.int64(), "shape": pa.int64()}
    schema = pa.schema(
        {**key_fields, "wrapper": pa.string(), "is_outgrown": pa.bool_()}
    )
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield to_batch(batch_rows, schema)


def _extract_page_shapes(
    batches: Iterator[pa.RecordBatch], by_layout: bool
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's pages into one wrapper per host and tag sequence."""
    shapes: dict[tuple[str, int | None, int], Node] = {}
    buffered_chars = 0
    for batch in batches:
        for host, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            wrapper = build_page_wrapper(tokenize_html(page))
            tags = expression(wrapper)
            layout = layout_hash(wrapper) if by_layout else None
            key = host, layout, xxhash.xxh64_intdigest(tags.encode()) >> 1
            buffered_chars += 0 if key in shapes else len(tags) + len(host) + 1
            shapes[key] = align(shapes[key], wrapper) if key in shapes else wrapper
        if buffered_chars > _MAX_BUFFERED_SHAPE_CHARS:
            yield from _to_record_batches((*shape, False) for shape in shapes.items())
            shapes, buffered_chars = {}, 0
    yield from _to_record_batches((*shape, False) for shape in shapes.items())


def _merge_wrappers(rows: Iterable[dict], by_layout: bool) -> tuple[Node, bool]:
    """Return the merged wrapper for all rows and whether it exceeded the per-host size limit."""
    wrapper, is_oversized = None, False
    for _, shape_rows in groupby(rows, itemgetter("shape")):
        shape_wrapper = None
        for row in shape_rows:
            row_wrapper = from_json(row["wrapper"])
            shape_wrapper = (
                align(shape_wrapper, row_wrapper) if shape_wrapper else row_wrapper
            )
            is_oversized |= row["is_outgrown"]
        wrapper = align(wrapper, shape_wrapper) if wrapper else shape_wrapper
        if not by_layout and node_count(wrapper) > MAX_WRAPPER_NODES:
            wrapper = prune_wrapper(wrapper, MAX_WRAPPER_NODES)
            is_oversized = True
    return wrapper, is_oversized


def _reduce_shapes(shapes: DataFrame, num_salts: int, by_layout: bool) -> DataFrame:
    """Merge shapes into one wrapper per host, layout and salt. The salt becomes the shape key."""
    keys = ["host", "layout", "salt"]

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        groups = groupby(rows, itemgetter(*keys))
        return _to_record_batches(
            (key, *_merge_wrappers(group, by_layout)) for key, group in groups
        )

    salted = shapes.withColumn("salt", col("shape") % num_salts).repartition(*keys)
    return map_batches(
        salted.sortWithinPartitions(*keys, "shape"), reduce_partition, _SHAPES_SCHEMA
    )


def _infer_grouped_wrappers(host_pages: DataFrame, by_layout: bool) -> DataFrame:
    shapes = map_batches(
        host_pages, partial(_extract_page_shapes, by_layout=by_layout), _SHAPES_SCHEMA
    )
    return materialize(
        _reduce_shapes(_reduce_shapes(shapes, NUM_SALTS, by_layout), 1, by_layout)
    )


def _with_host_evidence(layouts: DataFrame) -> DataFrame:
    """Update each layout's wrapper with page counts for texts that are constant across its host."""

    def extract_text_counts(wrapper: str) -> tuple[list[tuple]]:
        return (collect_text_counts(from_json(wrapper)),)

    def apply_text_counts(wrapper: str, texts: list[dict] | None) -> tuple[str]:
        page_counts = {
            (text["path"], text["checksum"]): text["pages"] for text in texts or []
        }
        return (to_json(with_text_counts(from_json(wrapper), page_counts)),)

    layout_texts = map_texts(
        layouts, ["wrapper"], lambda: extract_text_counts, _EVIDENCE_SCHEMA
    )
    texts = materialize(layout_texts.select("host", "layout", inline("texts")))
    totals = texts.groupBy("host", "path", "checksum").agg(
        F.sum("pages").alias("pages")
    )
    path_totals = totals.filter("checksum IS NULL")
    constant_texts = lookup(
        totals.dropna(), path_totals, ["host", "path", "pages"], "semi"
    )
    constants_by_layout = (
        lookup(
            texts.dropna().drop("pages"),
            constant_texts,
            ["host", "path", "checksum"],
            "inner",
        )
        .groupBy("host", "layout")
        .agg(collect_list(struct("path", "checksum", "pages")).alias("texts"))
    )
    joined = lookup(layouts, constants_by_layout, ["host", "layout"])
    return map_texts(
        joined, ["wrapper", "texts"], lambda: apply_text_counts, "wrapper string"
    )


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer ``host``, ``layout`` and ``wrapper`` (JSON) rows from ``pages`` (``url``, ``html``).

    Each host has a row with a null layout. Hosts with an oversized wrapper also get one per layout.
    """
    host_pages = pages.select(
        extract_host(col("url")).alias("host"), or_empty("html").alias("html")
    )
    host_wrappers = _infer_grouped_wrappers(host_pages, by_layout=False)
    columns = ["host", "layout", "wrapper"]
    oversized_hosts = host_wrappers.filter("is_outgrown").select("host")
    if oversized_hosts.isEmpty():
        return host_wrappers.select(columns)
    layouts = _infer_grouped_wrappers(
        lookup(host_pages, materialize_lookup(oversized_hosts), ["host"], "semi"),
        by_layout=True,
    )
    return stack(
        host_wrappers.select(columns),
        materialize(_with_host_evidence(layouts.select(columns))),
    )


def _with_layouts(host_pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Add a ``layout`` column, which is null unless the page's layout has its own wrapper."""

    def add_layout_hash(page: str) -> tuple[str, int]:
        return page, layout_hash(build_page_wrapper(tokenize_html(page)))

    known_layouts = wrappers.dropna(subset="layout").select("host", "layout")
    if known_layouts.isEmpty():
        return host_pages.withColumn("layout", lit(None).cast("long"))
    oversized_hosts = materialize_lookup(known_layouts.select("host").distinct())
    layout_pages, other_pages = (
        lookup(host_pages, oversized_hosts, ["host"], how) for how in ("semi", "anti")
    )
    keyed_pages = map_texts(
        layout_pages, ["html"], lambda: add_layout_hash, "html string, own long"
    )
    layout_lookup = materialize_lookup(known_layouts.withColumn("own", col("layout")))
    return stack(other_pages, lookup(keyed_pages, layout_lookup, ["host", "own"]))


def _extract_by_broadcast(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Extract text by broadcasting a small wrapper table once to each Python worker."""
    broadcast_wrappers = pages.sparkSession.sparkContext.broadcast(
        dict(wrappers.collect())
    )

    def make_extractor() -> Callable[[str, str], tuple[str]]:
        @lru_cache(maxsize=64)
        def load_wrapper(key: str) -> Node | None:
            return (
                from_json(broadcast_wrappers.value[key])
                if key in broadcast_wrappers.value
                else None
            )

        return lambda page, key: (extract_main_text(page, load_wrapper(key)),)

    return map_texts(pages, ["html", "key"], make_extractor, "text string")


def _extract_by_shuffle(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Extract text with a shuffle when the wrapper table is too large to broadcast.

    Each wrapper is sorted ahead of its pages and replicated once per salt for hot keys.
    """

    def extract_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, key_rows in groupby(rows, itemgetter(0)):
            wrapper = None
            for _, wrapper_json, page_id, url, page in key_rows:
                if page is None:
                    wrapper = from_json(wrapper_json)
                else:
                    yield page_id, url, extract_main_text(page, wrapper)

    salt_counts = pages.groupBy("key").agg(
        ceil(count("*") / _PAGES_PER_SALT).alias("salts")
    )
    hot_keys = materialize_lookup(salt_counts.filter("salts > 1"))
    num_salts = coalesce("salts", lit(1))
    hashed_pages = pages.withColumn(
        "draw", xxhash64("page_id", "url", spark_partition_id())
    )
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted = stack(
        lookup(hashed_pages, hot_keys, ["key"]).withColumn(
            "salt", pmod("draw", num_salts)
        ),
        lookup(wrappers, hot_keys, ["key"]).withColumn("salt", all_salts),
    )
    sorted_df = salted.repartition("key", "salt").sortWithinPartitions(
        "key", isnotnull("html")
    )
    output_schema = f"{pages.select('page_id', 'url').schema.toDDL()}, text string"
    return map_rows(
        sorted_df.select("key", "wrapper", "page_id", "url", "html"),
        extract_partition,
        output_schema,
    )


def extract_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for each row of ``pages``.

    ``wrappers`` is the output of `infer_wrappers`, inferred from ``pages`` by default. Character
    references are decoded, and the article's blocks are joined in page order with single spaces.

    Null, empty or boilerplate-only HTML gives an empty string. Pages without a host are treated as
    one site. If a page is its host's only one, or its host has no wrapper, only its own markup is
    used. Elements of equal weight are treated equally. Null ids and duplicate rows pass through,
    empty input gives empty output, and other columns are ignored. Pages are processed in full
    regardless of length or depth. A page that is all tags can use about 100x its size in memory.
    """
    host_pages = pages.select(
        "page_id",
        "url",
        or_empty("html").alias("html"),
        extract_host(col("url")).alias("host"),
    )
    wrappers = infer_wrappers(pages) if wrappers is None else materialize(wrappers)
    join_key = concat_ws("/", "host", "layout").alias("key")
    keyed_pages = _with_layouts(host_pages, wrappers).select(
        "page_id", "url", "html", join_key
    )
    _, can_broadcast = measure_table(wrappers)
    extract_fn = _extract_by_broadcast if can_broadcast else _extract_by_shuffle
    return extract_fn(keyed_pages, wrappers.select(join_key, "wrapper"))
