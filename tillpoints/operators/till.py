"""Till (POS) feed transformations for a close: ticket IDs, redemption evidence and the snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillpoints.functions import rules
from tillpoints.functions.codes import (
    to_flag,
    all_not_null,
    is_non_empty,
    is_flag_set,
    till_ticket_id,
)
from tillpoints.functions.days import day_to_month
from tillpoints.operators.joins import lookup_stores
from tillpoints.operators.keys import LINE_KEY
from tillpoints.operators.partitions import (
    by_store_ticket,
    repartition_by_ticket,
    line_key_window,
    null_ticket_salt,
)
from tillpoints.programme import Programme
from tillpoints.sources import schemas


def filter_redeeming_stores(stores: DataFrame, programme: Programme) -> DataFrame:
    """Return the stores where points can be redeemed, with their chain code and legacy code."""
    store_code = col("store_code")
    return (
        stores.filter(
            store_code.isNotNull() & ~store_code.isin(list(programme.excluded_stores))
        )
        .select(
            rules.chain_code_by_name(programme).alias("chain_code"),
            store_code,
            "legacy_store_code",
        )
        .filter(col("chain_code").isNotNull())
        .distinct()
    )


def with_ticket_ids(
    pos_df: DataFrame, stores: DataFrame, programme: Programme
) -> DataFrame:
    """Add the chain, store and ticket ID that identify each till row in the sales feed.

    Tills send a legacy store code. A row is duplicated for each store from `filter_redeeming_stores`
    with that code, because only the sales feed identifies which of them made the sale.
    """
    remapped_df = pos_df.withColumn(
        "legacy_store_code", rules.remap_store_code(programme)
    )
    return lookup_stores(remapped_df, stores, "legacy_store_code", "inner").withColumns(
        {"month": day_to_month("day"), "ticket_id": till_ticket_id()}
    )


def extract_product_scans(
    pos_df: DataFrame, stores: DataFrame, programme: Programme
) -> DataFrame:
    """Return product scans (excluding tenders) with the snapshot columns and the load time.

    Duplicates are not removed, and ``has_evidence`` reflects only the individual row.
    """
    has_evidence = rules.is_redemption_scan(programme) & col("ticket_id").isNotNull()
    return (
        with_ticket_ids(pos_df.filter(is_non_empty("product_code")), stores, programme)
        .withColumn("has_evidence", to_flag(has_evidence))
        .select(*schemas.SNAPSHOT.names, "loaded_at")
    )


def get_evidence_keys(scans: DataFrame) -> DataFrame:
    """Return the distinct line keys for which at least one scan shows a redemption."""
    return scans.filter(is_flag_set("has_evidence")).select(LINE_KEY).distinct()


def deduplicate_scans(scans: DataFrame) -> DataFrame:
    """Deduplicate scans like `snapshot`, but omit ``has_evidence`` to avoid a sort."""
    return by_store_ticket(scans.drop("has_evidence", "loaded_at")).distinct()


def snapshot(scans: DataFrame) -> DataFrame:
    """Deduplicate scans, setting ``has_evidence`` if any scan with the same line key has it.

    A snapshot is itself a set of scans, so new scans can be merged by applying this to their union.
    """
    columns = scans.drop("has_evidence", "loaded_at").columns
    has_evidence = F.max(
        to_flag(is_flag_set("has_evidence") & all_not_null(LINE_KEY))
    ).alias("shown")
    deduplicated_df = (
        repartition_by_ticket(scans)
        .groupBy(*columns, null_ticket_salt())
        .agg(has_evidence)
    )
    return deduplicated_df.select(
        *columns, F.max("shown").over(line_key_window()).alias("has_evidence")
    )
