"""Rank tickets by anomaly score to build a review queue for points fraud.

Each signal is a metric that fraud increases. A ticket's surprisal on a signal is the negative log
of the fraction of tickets at or above its value, and its score is the sum of its surprisals (based
on ECOD, Li et al. 2022). This needs no labels, weights or scaling, and identifies the top signal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    log,
    nullif,
    struct,
    when,
)

from tillpoints.functions import rules
from tillpoints.functions.codes import to_flag, is_non_empty, is_flag_set
from tillpoints.functions.money import share, total, integer_divide
from tillpoints.operators.joins import add_dimension_match_flag, lookup
from tillpoints.operators.keys import TICKET_KEY
from tillpoints.operators.ranking import with_count_below, with_row_number
from tillpoints.operators.sales import points_due
from tillpoints.programme import Programme
from tillpoints.session import materialize

SIGNALS = {
    "excess_points": "points that the till printed beyond the earning rule",
    "points_spent": "points spent on the ticket",
    "discount_percent": "discount as a percentage of the price before it",
    "unpaid_discount": "loyalty discount on a ticket that spent no points",
    "returned": "amount refunded",
    "unmastered": "amount of products that the master lacks",
    "card_day_tickets": "other tickets of the card that day",
    "card_cashier_tickets": "other tickets of the card with the same cashier",
    "cashier_redemption_percent": "percentage of the cashier's tickets that spend points",
}

_ENTITY_COLUMNS = ["store_code", "customer_id", "card_number"]


def _summarise_tickets(
    sales: DataFrame, till_rows: DataFrame, products: DataFrame, programme: Programme
) -> DataFrame:
    gross = col("gross")
    discount = col("discount")
    sales_totals = (
        add_dimension_match_flag(
            sales.filter(is_non_empty("ticket_id")),
            products,
            "product_code",
            "is_mastered",
        )
        .groupBy(TICKET_KEY)
        .agg(
            *(F.min(nullif(name, lit(""))).alias(name) for name in _ENTITY_COLUMNS),
            points_due(programme).alias("rule_points"),
            total(when(gross > 0, gross), "double").alias("paid"),
            total(discount, "double").alias("discount"),
            total(when(rules.is_loyalty_promo(programme), discount), "double").alias(
                "loyalty"
            ),
            total(when(gross < 0, -gross), "double").alias("returned"),
            total(when(~is_flag_set("is_mastered"), gross), "double").alias(
                "unmastered"
            ),
        )
    )
    till_totals = till_rows.groupBy(TICKET_KEY).agg(
        F.min("cashier").alias("cashier"),
        F.max("points_ticket").alias("till_points"),
        F.sum("points_spent").alias("points_spent"),
    )
    return lookup(sales_totals, till_totals, TICKET_KEY)


def ticket_signals(
    sales: DataFrame, till_rows: DataFrame, products: DataFrame, programme: Programme
) -> DataFrame:
    """Return each sales ticket's store, customer, card, cashier and `SIGNALS`, floored at zero."""
    tickets = materialize(_summarise_tickets(sales, till_rows, products, programme))
    redemption_flag = to_flag(col("points_spent") > 0)
    other_ticket_count = count("*") - 1
    # Smooth with ten non-redeeming tickets so that a new cashier's first redemption is not 100%.
    redemption_percent = 100 * F.sum(redemption_flag) / (count("*") + 10)
    enriched = tickets
    for name, keys, agg_expr in (
        ("card_day_tickets", ["card_number", "day"], other_ticket_count),
        ("card_cashier_tickets", ["card_number", "cashier"], other_ticket_count),
        ("cashier_redemption_percent", ["cashier"], redemption_percent),
    ):
        enriched = lookup(
            enriched, tickets.groupBy(keys).agg(agg_expr.alias(name)), keys
        )
    discount = col("discount")
    enriched = enriched.withColumns(
        {
            "excess_points": col("till_points") - col("rule_points"),
            "discount_percent": 100 * share(discount, col("paid") + F.abs(discount)),
            "unpaid_discount": col("loyalty") * (1 - redemption_flag),
        }
    )
    signals = (greatest(name, lit(0)).cast("double").alias(name) for name in SIGNALS)
    return enriched.select(*TICKET_KEY, *_ENTITY_COLUMNS, "cashier", *signals)


def rank_anomalies(signals: DataFrame) -> DataFrame:
    """Add ``anomaly_score``, ``main_reason`` and the queue ``position`` to `ticket_signals`."""
    signals = materialize(signals)
    ticket_count = signals.count()
    ranked = with_count_below(signals, {f"below_{name}": col(name) for name in SIGNALS})

    surprisals = {
        name: log(ticket_count / (ticket_count - col(f"below_{name}")))
        for name in SIGNALS
    }
    top_signal = greatest(
        *(
            struct(surprisals[name].alias("size"), lit(name).alias("name"))
            for name in SIGNALS
        )
    )
    scored = ranked.select(
        sum(surprisals.values()).alias("anomaly_score"),
        when(top_signal["size"] > 0, top_signal["name"]).alias("main_reason"),
        *signals.columns,
    )
    queue = with_row_number(scored, [desc("anomaly_score"), *TICKET_KEY])
    return queue.select("position", *scored.columns)


def review_yield(queue: DataFrame, reviews: DataFrame, bands: int = 10) -> DataFrame:
    """Return the fraud rate of reviewed tickets per equal-sized queue band, numbered from the top.

    Each ticket uses its latest decided review, ordered by time and then by id. Tickets without one
    are unlabelled, so they are excluded from ``fraud_rate``.
    """
    decided_reviews = reviews.filter(col("verdict").isin("fraud", "cleared"))
    latest_verdict = F.max(struct("reviewed_at", "review_id", "verdict"))[
        "verdict"
    ].alias("verdict")
    with_verdicts = lookup(
        queue, decided_reviews.groupBy("ticket_id").agg(latest_verdict), ["ticket_id"]
    )
    band = integer_divide((col("position") - 1) * bands, queue.count()).cast("int") + 1
    reviewed_count = count("verdict")
    fraud_count = count_if(col("verdict") == "fraud")
    return with_verdicts.groupBy(band.alias("band")).agg(
        count("*").alias("ticket_count"),
        F.min("anomaly_score").alias("lowest_score"),
        reviewed_count.alias("reviewed_tickets"),
        fraud_count.alias("fraud_tickets"),
        share(fraud_count, reviewed_count).alias("fraud_rate"),
    )
