"""Reconcile the sales and till feeds by line key (one product on one ticket)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode_outer,
    first,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillpoints.functions import rules
from tillpoints.functions.codes import to_flag, all_not_null, is_flag_set
from tillpoints.functions.money import MONEY_TYPE, coalesce_zero
from tillpoints.operators.joins import key_hash, stack
from tillpoints.operators.keys import LINE_KEY, PRODUCT_DAY_KEY
from tillpoints.operators.partitions import repartition_by_ticket, line_key_window
from tillpoints.operators.sales import flag_active_products
from tillpoints.programme import Programme

# When scans for a line key conflict, use the largest by these columns, compared in this order.
TILL_MEASURES = ["points_spent", "promo_units", "points_ticket"]


def _select_promotion_flags(sales: DataFrame, programme: Programme) -> DataFrame:
    is_campaign = rules.is_campaign(programme)
    return sales.select(
        *LINE_KEY,
        "customer_type",
        to_flag(rules.is_loyalty_promo(programme)).alias("is_loyalty_promo"),
        to_flag(is_campaign).alias("is_campaign"),
        when(is_campaign, col("discount")).alias("campaign_discount"),
    )


def _select_till_facts(scans: DataFrame, programme: Programme) -> DataFrame:
    in_pos = col("has_evidence") if programme.require_till_evidence else lit(1)
    measures = struct(*TILL_MEASURES).alias("figures")
    return scans.select(*LINE_KEY, in_pos.alias("in_pos"), "has_evidence", measures)


def _aggregate_flags(*flags: str) -> list[Column]:
    return [coalesce_zero(F.max(name)).alias(name) for name in flags]


def _promotion_aggregates() -> list[Column]:
    campaign_discount = (
        F.sum("campaign_discount").cast(MONEY_TYPE).alias("campaign_discount")
    )
    return [*_aggregate_flags("is_loyalty_promo", "is_campaign"), campaign_discount]


def sales_digest(sales: DataFrame, programme: Programme) -> DataFrame:
    """Compute the aggregates a close needs before posting any line, in one pass over the sales feed.

    Rows with a ticket ID feed `promoted_keys`, and the rest feed `aggregate_product_days`. A promoted
    sale counts in both. ``customer_type`` is the member type if any buyer was a member, else null.
    """
    is_promoted = (
        is_flag_set("is_loyalty_promo") | is_flag_set("is_campaign")
    ) & isnotnull("ticket_id")
    group_ticket_id = explode_outer(when(is_promoted, array("ticket_id", lit(None))))
    member_type = F.max(when(rules.is_member(programme), col("customer_type")))
    flags_df = _select_promotion_flags(sales, programme).withColumn(
        "ticket_id", group_ticket_id
    )
    return flags_df.groupBy(LINE_KEY).agg(
        *_promotion_aggregates(), member_type.alias("customer_type")
    )


def aggregate_product_days(digest: DataFrame) -> DataFrame:
    """Return all sales aggregated to one row per chain, day and product."""
    return digest.filter(col("ticket_id").isNull()).select(
        *PRODUCT_DAY_KEY, "customer_type"
    )


def promoted_keys(digest: DataFrame) -> DataFrame:
    """Return the line keys sold under the loyalty promotion or the campaign, with a flag for each."""
    return digest.filter(col("ticket_id").isNotNull()).drop("customer_type")


def reconcile_promoted_keys(
    promoted_df: DataFrame, inactive_df: DataFrame
) -> DataFrame:
    """Apply the close's rule to `promoted_keys`: the loyalty promotion requires an active product."""
    is_eligible = to_flag(is_flag_set("is_loyalty_promo") & is_flag_set("is_active"))
    flagged_df = flag_active_products(promoted_df, inactive_df).withColumn(
        "is_loyalty_promo", is_eligible
    )
    return flagged_df.filter(
        is_flag_set("is_loyalty_promo") | is_flag_set("is_campaign")
    ).drop("is_active")


def line_facts(
    promoted_df: DataFrame, scans: DataFrame, programme: Programme
) -> DataFrame:
    """Return one row per line key that is in `promoted_keys` or has till evidence.

    ``is_valid`` flags a loyalty promotion confirmed by the till. Till measures are 0 without
    evidence, as is ``campaign_discount`` without a campaign line. ``scans`` is sorted here, so it
    is best to filter out the scans of other line keys (about 90%) first.
    """
    # Taking the max of a struct forces a sort aggregate, and a leading hash sorts much faster.
    facts = (
        stack(promoted_df, _select_till_facts(scans, programme))
        .groupBy(key_hash(promoted_df, LINE_KEY), *LINE_KEY)
        .agg(
            *_promotion_aggregates(),
            *_aggregate_flags("in_pos", "has_evidence"),
            F.max("figures").alias("figures"),
        )
        .filter(
            is_flag_set("is_loyalty_promo")
            | is_flag_set("is_campaign")
            | is_flag_set("has_evidence")
        )
    )
    return facts.select(*LINE_KEY, *_line_fact_columns())


def _line_fact_columns() -> list[Column]:
    return [
        *(
            _zero_unless(is_flag_set("has_evidence"), f"figures.{name}")
            for name in TILL_MEASURES
        ),
        *(
            coalesce_zero(name).alias(name)
            for name in ("is_loyalty_promo", "is_campaign")
        ),
        _zero_unless(is_flag_set("is_campaign"), "campaign_discount"),
        to_flag(is_flag_set("is_loyalty_promo") & is_flag_set("in_pos")).alias(
            "is_valid"
        ),
    ]


def _zero_unless(condition: Column, column: str) -> Column:
    return when(condition, col(column)).otherwise(0).alias(column.rpartition(".")[2])


def enrich_lines(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Add `line_facts` to each ticket line. Unmatched lines get 0; matched nulls are preserved.

    A window after `repartition_by_ticket` keeps each ticket in one partition, unlike a join.
    """
    fact_cols = [name for name in facts.columns if name not in LINE_KEY]
    struct_df = facts.filter(all_not_null(LINE_KEY)).select(
        *LINE_KEY, struct(*fact_cols).alias("_own")
    )
    matched_fact = first("_own", ignorenulls=True).over(line_key_window())
    enriched_df = (
        repartition_by_ticket(stack(lines, struct_df))
        .withColumn("_found", matched_fact)
        .filter(isnull("_own"))
    )
    fact_exprs = [
        _zero_unless(isnotnull("_found"), f"_found.{name}") for name in fact_cols
    ]
    return enriched_df.select(*lines.columns, *fact_exprs)


def enrich_copartitioned_lines(
    lines: DataFrame, promoted_df: DataFrame, scans: DataFrame, programme: Programme
) -> DataFrame:
    """Return the same result as `enrich_lines` for inputs already partitioned and sorted by line key.

    The aggregation and sort-merge joins use only that key, so no input is shuffled or held in memory.
    """
    agg_exprs = [
        *_aggregate_flags("in_pos", "has_evidence"),
        F.max("figures").alias("figures"),
    ]
    till_facts = _select_till_facts(scans, programme).groupBy(LINE_KEY).agg(*agg_exprs)
    joined_df = lines.join(promoted_df.hint("merge"), LINE_KEY, "left")
    return joined_df.join(till_facts.hint("merge"), LINE_KEY, "left").select(
        *lines.columns, *_line_fact_columns()
    )


def key_flags(
    sales: DataFrame, scans: DataFrame, inactive_df: DataFrame, programme: Programme
) -> DataFrame:
    """Flag each line key from either feed with the feeds and promotions it appears in.

    ``in_sales`` and ``is_loyalty_promo`` require an active product; ``is_campaign`` does not.
    ``other_concept`` flags a sale under neither promotion.
    """
    sales_flags_df = _select_promotion_flags(sales, programme).withColumn(
        "is_sold", lit(1)
    )
    flags_df = (
        stack(
            sales_flags_df,
            _select_till_facts(scans, programme).withColumn("is_scanned", lit(1)),
        )
        .filter(col("ticket_id").isNotNull() & col("product_code").isNotNull())
        .groupBy(LINE_KEY)
        .agg(
            *_aggregate_flags("is_sold", "is_loyalty_promo", "is_campaign"),
            *_aggregate_flags("is_scanned", "in_pos", "has_evidence"),
        )
    )
    in_sales = is_flag_set("is_sold") & is_flag_set("is_active")
    is_promoted = is_flag_set("is_loyalty_promo") | is_flag_set("is_campaign")
    return flag_active_products(flags_df, inactive_df).select(
        *LINE_KEY,
        "is_campaign",
        to_flag(in_sales & is_flag_set("is_loyalty_promo")).alias("is_loyalty_promo"),
        to_flag(in_sales).alias("in_sales"),
        "in_pos",
        to_flag(is_flag_set("is_scanned") & ~is_flag_set("has_evidence")).alias(
            "pos_no_evidence"
        ),
        to_flag(in_sales & ~is_promoted).alias("other_concept"),
    )


def filter_redemption_candidates(flags_df: DataFrame) -> DataFrame:
    """Filter `key_flags` to the keys to reconcile: promoted, or scanned without evidence."""
    is_promoted = is_flag_set("is_campaign") | is_flag_set("is_loyalty_promo")
    return flags_df.filter(is_promoted | is_flag_set("pos_no_evidence"))
