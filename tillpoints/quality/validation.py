"""Feed validation: split rows into accepted and quarantined, recording each failure reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from tillpoints.functions import rules
from tillpoints.functions.codes import is_non_empty, is_flag_set, rtrim_strings
from tillpoints.functions.collation import apply_collation
from tillpoints.functions.days import parse_minute_of_day
from tillpoints.operators.copies import subtract_rows
from tillpoints.operators.joins import (
    add_dimension_match_flag,
    key_hash,
    lookup,
    lookup_stores,
    materialize_lookup,
    join_calendar,
    stack,
)
from tillpoints.programme import Programme
from tillpoints.session import materialize
from tillpoints.sources.schemas import INPUTS, TEXT
from tillpoints.sources.tables import Table

ACCEPTED = "ok"


class FeedTables:
    """Output tables for a validated feed. Rows keep their raw values and gain a ``status``."""

    def __init__(self, spark: SparkSession, folder: str, feed: str) -> None:
        schema = StructType([*INPUTS[feed], StructField("status", TEXT)])
        self.path = f"{folder}/validated_{feed}"
        self.accepted = Table(spark, f"{self.path}/outcome=accepted", schema)
        self.quarantine = Table(spark, f"{self.path}/outcome=quarantine", schema)

    def replace(self, df: DataFrame) -> None:
        """Overwrite both tables in a single pass, routing rows by their ``status`` column."""
        outcome = when(col("status") == ACCEPTED, "accepted").otherwise("quarantine")
        writer = df.withColumn("outcome", outcome).write.partitionBy("outcome")
        writer.option("partitionOverwriteMode", "static").parquet(
            self.path, mode="overwrite"
        )

    def summary(self, *measures: Column) -> DataFrame:
        """Return row counts and ``measures`` per day and status across both tables."""
        all_rows = self.accepted.read().unionByName(self.quarantine.read())
        return all_rows.groupBy("day", "status").agg(
            count("*").alias("line_count"), *measures
        )


def _normalize_feed(df: DataFrame, programme: Programme) -> DataFrame:
    return apply_collation(rtrim_strings(df), programme)


def _prepare_feed(
    feed: DataFrame, calendar: DataFrame, programme: Programme
) -> DataFrame:
    """Normalize the feed, keep each raw row in ``received`` and left-join ``calendar_day``."""
    normalized = _normalize_feed(feed.withColumn("received", struct("*")), programme)
    return join_calendar(normalized, calendar, how="left")


def validate_sales(
    sales_lines: DataFrame,
    products: DataFrame,
    calendar: DataFrame,
    target: FeedTables,
    programme: Programme,
) -> None:
    """Quarantine sales rows that a close would silently drop or book incorrectly."""
    df = _prepare_feed(sales_lines, calendar, programme)
    df = add_dimension_match_flag(
        df, _normalize_feed(products, programme), "product_code", "known_product"
    )
    dash = lit("-")
    ticket_prefix = concat("store_code", dash, col("day").cast("string"), dash)
    status = _first_failure_status(
        bad_day=isnotnull("calendar_day"),
        bad_chain=col("chain_code").isin(list(programme.scope().chain_codes)),
        bad_ticket=col("ticket_id").startswith(ticket_prefix),
        unknown_product=is_flag_set("known_product"),
        missing_amount=isnotnull("gross")
        & isnotnull("net")
        & isnotnull("ticket_total"),
        no_customer=when(
            rules.is_member(programme), is_non_empty("customer_id")
        ).otherwise(True),
    )
    target.replace(df.select("received.*", status))


def validate_pos(
    pos_lines: DataFrame,
    stores: DataFrame,
    calendar: DataFrame,
    target: FeedTables,
    programme: Programme,
) -> None:
    """Quarantine till rows that are duplicates or cannot produce a valid ticket id.

    Among rows that differ only in load time and padding, the earliest is accepted. Counting by
    content hash identifies the few candidate duplicates, and only those are compared in full.
    """
    df = _prepare_feed(pos_lines, calendar, programme)
    df = df.withColumn("mapped_code", rules.remap_store_code(programme))
    stores_by_code = _normalize_feed(stores, programme).groupBy(
        col("legacy_store_code").alias("mapped_code")
    )
    store_counts = stores_by_code.agg(count("*").alias("stores"))
    status = _first_failure_status(
        bad_day=isnotnull("calendar_day"),
        blank_product=is_non_empty("product_code"),
        no_ticket=is_non_empty("register") & is_non_empty("ticket_number"),
        bad_time=parse_minute_of_day("time").isNotNull(),
        unknown_store=col("stores") > 0,
    )
    content_columns = pos_lines.drop("loaded_at").columns
    validated = lookup_stores(df, store_counts, "mapped_code").select(
        "received", status, key_hash(df, content_columns).alias("content_hash")
    )

    is_valid = col("status") == ACCEPTED
    hash_counts = validated.filter(is_valid).groupBy("content_hash").count()
    with_counts = lookup(
        validated,
        materialize_lookup(hash_counts.filter(col("count") > 1)),
        ["content_hash"],
    )
    is_candidate = is_valid & col("count").isNotNull()
    candidate_duplicates = materialize(
        with_counts.filter(is_candidate).select("received.*")
    )
    remaining_rows = with_counts.filter(~is_candidate).select("received.*", "status")
    target.replace(
        stack(remaining_rows, _flag_duplicate_arrivals(candidate_duplicates, programme))
    )


def _flag_duplicate_arrivals(df: DataFrame, programme: Programme) -> DataFrame:
    """Mark the first arrival of each valid till row as accepted and its duplicates as ``repeat``.

    First arrivals are found by aggregation and duplicates by subtraction to avoid skew: a ranking
    window would shuffle every copy of a heavily duplicated row to a single task.
    """
    arrival = struct(isnull("loaded_at"), "loaded_at", struct("*").alias("received"))
    first_arrivals = (
        _normalize_feed(df.withColumn("arrival", arrival), programme)
        .groupBy(df.drop("loaded_at").columns)
        .agg(F.min("arrival").alias("arrival"))
        .select("arrival.received.*")
    )
    duplicates = subtract_rows(df, first_arrivals).withColumn("status", lit("repeat"))
    return stack(first_arrivals.withColumn("status", lit(ACCEPTED)), duplicates)


def _first_failure_status(**checks: Column) -> Column:
    """Build a ``status`` column naming the first false or null check, or `ACCEPTED` if all pass."""
    failures = (
        when(condition, None).otherwise(name) for name, condition in checks.items()
    )
    return coalesce(*failures, lit(ACCEPTED)).alias("status")
