"""Member analytics: RFM scores, cohort retention and households linked by shared cards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    sequence,
    when,
)

from tillpoints.analytics.history import get_member_entries, scalar_aggregate
from tillpoints.functions import rules
from tillpoints.functions.codes import is_non_empty
from tillpoints.functions.days import to_epoch_day, month_from_number, month_number
from tillpoints.functions.money import MONEY_TYPE, share, total, integer_divide
from tillpoints.operators.components import find_component_roots
from tillpoints.operators.joins import lookup, stack
from tillpoints.operators.ranking import with_count_below
from tillpoints.session import materialize


def rfm_scores(ledger: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score every member from 1 to ``num_buckets`` on recency, frequency and monetary value.

    Each score is based on the exact fraction of members who rank strictly lower, so ties get
    the same score.
    """
    recency = to_epoch_day(scalar_aggregate(ledger, F.max("day"))) - to_epoch_day(
        "last_day"
    )
    members = materialize(
        get_member_entries(ledger.filter(rules.is_accrual()))
        .groupBy("customer_id")
        .agg(
            F.max("day").alias("last_day"),
            count_distinct("day").alias("visit_days"),
            total("net", MONEY_TYPE).alias("net"),
        )
        .select("customer_id", recency.alias("recency_days"), "visit_days", "net")
    )
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("visit_days"),
        "m_score": col("net"),
    }
    member_count = members.count()
    scores = {
        name: integer_divide(col(name) * num_buckets, member_count) + 1
        for name in metrics
    }
    return with_count_below(members, metrics).withColumns(
        {name: score.cast("int") for name, score in scores.items()}
    )


def cohort_retention(ledger: DataFrame) -> DataFrame:
    """Count active and redeeming members per cohort (month first seen) and months since then."""
    month_index = month_number("month")
    activity = (
        ledger.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min(month_index).alias("cohort"),
            collect_set(month_index).alias("active"),
            collect_set(when(rules.is_redemption(), month_index)).alias("redeeming"),
        )
        .withColumn("last", month_number(scalar_aggregate(ledger, F.max("month"))))
        .withColumn("number", explode(sequence("cohort", "last")))
    )
    active_count = count_if(array_contains("active", col("number")))
    return activity.groupBy(
        month_from_number("cohort").alias("cohort_month"),
        (col("number") - col("cohort")).alias("months_since"),
    ).agg(
        count("*").alias("cohort_size"),
        active_count.alias("active_members"),
        count_if(array_contains("redeeming", col("number"))).alias("redeeming_members"),
        share(active_count, count("*")).alias("retention"),
    )


def card_households(sales: DataFrame) -> DataFrame:
    """Group customers into households, the connected components of the shared-card graph.

    Each user of a card gets an edge to its ``holder``, the smallest customer id seen with it, so
    the edge count is linear rather than quadratic in the number of customers sharing a card.
    """
    card = when(is_non_empty("card_number"), col("card_number")).alias("card_number")
    customer_cards = materialize(
        sales.filter(is_non_empty("customer_id")).select("customer_id", card).distinct()
    )
    holders = (
        customer_cards.dropna()
        .groupBy("card_number")
        .agg(F.min("customer_id").alias("holder"))
    )
    edges = lookup(customer_cards, holders, ["card_number"], "inner").select(
        "customer_id", "holder"
    )
    roots = find_component_roots(edges).withColumnRenamed("node", "customer_id")

    customers = (
        stack(
            customer_cards.select("customer_id"),
            holders.withColumnRenamed("holder", "customer_id"),
        )
        .groupBy("customer_id")
        .agg(count("card_number").alias("cards_held"))
    )
    household_members = lookup(customers, roots, ["customer_id"]).withColumn(
        "household_id", coalesce("root", "customer_id")
    )
    households = household_members.groupBy("household_id").agg(
        count("*").alias("member_count"), F.sum("cards_held").alias("card_count")
    )
    return lookup(household_members, households, ["household_id"]).select(
        "customer_id", "household_id", "member_count", "card_count"
    )
