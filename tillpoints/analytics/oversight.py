"""Audit and fraud reports: return matching, card overuse, cashier outliers and audit samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    format_string,
    least,
    lit,
    min_by,
    row_number,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tillpoints.functions import rules
from tillpoints.functions.codes import is_non_empty
from tillpoints.functions.days import ticket_minute
from tillpoints.functions.money import MONEY_TYPE, share, total, integer_divide
from tillpoints.operators.joins import lookup
from tillpoints.programme import Programme
from tillpoints.session import materialize


def match_returns(sales: DataFrame, programme: Programme) -> DataFrame:
    """Match each member's return to their latest purchase of the product on an earlier day.

    Only member-product pairs with a return are aggregated. Their purchases are reduced to one per
    day, so the lookback window runs over days and avoids a many-to-many join of returns to
    purchases.
    """
    key_cols = ["customer_id", "product_code"]
    lines = sales.filter(rules.is_member(programme) & col("ticket_id").isNotNull())
    returned_keys = lines.filter(col("gross") < 0).select(key_cols).distinct()
    product_totals = materialize(
        lookup(lines, returned_keys, key_cols, "left_semi")
        .groupBy("day", "ticket_id", *key_cols)
        .agg(total("gross", MONEY_TYPE).alias("gross"))
    )
    purchase = when(col("gross") > 0, struct("day", "ticket_id", "gross"))
    lookback_window = (
        Window.partitionBy(key_cols)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_purchases = (
        product_totals.groupBy(*key_cols, "day")
        .agg(F.max(purchase).alias("purchase"))
        .withColumn("purchase", F.max("purchase").over(lookback_window))
    )
    return lookup(
        product_totals.filter(col("gross") < 0), prior_purchases, [*key_cols, "day"]
    ).select(
        "day",
        "ticket_id",
        *key_cols,
        col("gross").alias("returned_gross"),
        col("purchase.day").alias("purchase_day"),
        col("purchase.ticket_id").alias("purchase_ticket_id"),
        col("purchase.gross").alias("purchase_gross"),
    )


def overused_cards(
    sales: DataFrame, min_tickets: int = 5, window_minutes: int = 60
) -> DataFrame:
    """Return peak usage for card-days with at least ``min_tickets`` within ``window_minutes``.

    Tickets are pre-aggregated per minute, so each window partition has at most 1,440 rows.
    """
    card_day_key = ["card_number", "day"]
    sliding_window = (
        Window.partitionBy(card_day_key)
        .orderBy("minute")
        .rangeBetween(1 - window_minutes, 0)
    )
    peaks = (
        sales.filter(is_non_empty("card_number"))
        .select(*card_day_key, "ticket_id")
        .distinct()
        .groupBy(*card_day_key, ticket_minute("ticket_id").alias("minute"))
        .count()
        .filter(col("minute").isNotNull())
        .withColumn("recent", F.sum("count").over(sliding_window))
        .groupBy(card_day_key)
        .agg(
            F.max("recent").alias("peak_tickets"),
            min_by("minute", struct(-col("recent"), "minute")).alias("minute"),
            F.sum("count").alias("day_tickets"),
        )
    )
    minute = col("minute")
    peak_time = format_string("%02d%02d", integer_divide(minute, 60), minute % 60)
    return peaks.filter(col("peak_tickets") >= min_tickets).select(
        *card_day_key, "peak_tickets", peak_time.alias("peak_time"), "day_tickets"
    )


def cashier_outliers(pos_lines: DataFrame, programme: Programme) -> DataFrame:
    """Compute the z-score of each cashier's redemption rate against the store's other cashiers."""
    cashier_key = ["legacy_store_code", "cashier"]
    cashier_totals = (
        pos_lines.dropna(subset=["cashier", "register", "ticket_number"])
        .withColumn("legacy_store_code", rules.remap_store_code(programme))
        .groupBy(*cashier_key, "day", "register", "ticket_number")
        .agg(bool_or(rules.is_redemption_scan(programme)).alias("redeems"))
        .groupBy(cashier_key)
        .agg(
            count("*").alias("ticket_count"),
            count_if("redeems").alias("redemption_tickets"),
        )
    )
    tickets = col("ticket_count")
    redemptions = col("redemption_tickets")
    store_totals = cashier_totals.groupBy("legacy_store_code").agg(
        F.sum(tickets).alias("store_tickets"),
        F.sum(redemptions).alias("store_redemptions"),
    )
    peer_rate = share(
        col("store_redemptions") - redemptions, col("store_tickets") - tickets
    )
    std_error = sqrt(peer_rate * (1 - peer_rate) / tickets)
    return lookup(cashier_totals, store_totals, ["legacy_store_code"]).select(
        *cashier_totals.columns,
        peer_rate.alias("peer_rate"),
        share(redemptions / tickets - peer_rate, std_error).alias("z_score"),
    )


def audit_sample(ledger: DataFrame, per_stratum: int = 5, seed: int = 0) -> DataFrame:
    """Draw a stratified sample of redemption tickets by store and month, with sampling weights.

    Sampling is uniform within each stratum. It selects the smallest seeded hashes, so the result
    is deterministic regardless of row order or retries.
    """
    stratum_key = ["store_code", "month"]
    entries = ledger.filter(rules.is_redemption()).dropna(
        subset=["store_code", "ticket_id"]
    )
    stratum_sizes = entries.groupBy(stratum_key).agg(
        count_distinct("ticket_id").alias("stratum_tickets")
    )
    ticket_hash = xxhash64(lit(seed), *stratum_key, "ticket_id")
    by_hash = Window.partitionBy(stratum_key).orderBy(ticket_hash, "ticket_id")
    sample = (
        entries.distinct()
        .groupBy(*stratum_key, "ticket_id")
        .agg(total("points_redeemed").alias("points_redeemed"))
        .withColumn("draw", row_number().over(by_hash))
        .filter(col("draw") <= per_stratum)
        .drop("draw")
    )
    size = col("stratum_tickets")
    return sample.join(stratum_sizes, stratum_key).withColumn(
        "weight", size / least(size, lit(per_stratum))
    )
