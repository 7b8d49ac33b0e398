"""Anonymize long-inactive members while preserving their ledger amounts."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillpoints.functions.days import to_epoch_day
from tillpoints.operators.joins import lookup, materialize_lookup
from tillpoints.scope import Scope
from tillpoints.sources.tables import DailyTable

RETENTION_DAYS = 90


def erase_absent_members(
    ledger: DailyTable, retention_days: int = RETENTION_DAYS
) -> Scope:
    """Null the id of each member inactive for ``retention_days`` or more at the ledger's last day.

    Only chain-days containing such a member are rewritten, and their old files are deleted. All
    rows and amounts are preserved. Rerun to complete an interrupted run. Other tables containing
    member ids, such as balances or the latest close's accrual, are not modified.

    Returns:
        The chain-days that were rewritten.
    """
    if retention_days < 1:
        raise ValueError("retention_days must be at least 1")
    ledger.finish_rewrite()
    entries = ledger.read()
    days_inactive = to_epoch_day(entries.agg(F.max("day")).scalar()) - to_epoch_day(
        "last_seen"
    )
    by_member = entries.dropna(subset="customer_id").groupBy("customer_id")
    expired_df = materialize_lookup(
        by_member.agg(F.max("day").alias("last_seen")).filter(
            days_inactive >= retention_days
        )
    )

    scope = ledger.days_of(lookup(entries, expired_df, ["customer_id"], "left_semi"))
    if scope.chain_days:
        joined_df = lookup(ledger.read_days(scope), expired_df, ["customer_id"])
        retained_id = when(col("last_seen").isNull(), col("customer_id"))
        ledger.rewrite_days(
            joined_df.withColumn("customer_id", retained_id).drop("last_seen")
        )
    return scope
