"""Points balance reports: statements, liability, settlement, aging, overdrafts and expiry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    max_by,
    sequence,
    sort_array,
    struct,
    when,
)

from tillpoints.analytics.history import (
    aggregate_daily_member_points,
    get_member_entries,
    scalar_aggregate,
    point_sum_aggs,
    net_points_change,
)
from tillpoints.functions import rules
from tillpoints.functions.codes import to_flag
from tillpoints.functions.days import to_epoch_day, month_from_number, month_number
from tillpoints.functions.money import (
    MILLI_TYPE,
    MONEY_TYPE,
    coalesce_zero,
    rounded_ratio,
)
from tillpoints.operators.joins import join_calendar, stack
from tillpoints.operators.keys import CHAIN_DAY_KEY
from tillpoints.programme import Programme


def monthly_statements(ledger: DataFrame) -> DataFrame:
    """Build monthly statements from each member's first month onward, including inactive months."""
    by_month = Window.partitionBy("customer_id").orderBy("active_month")
    last_month = month_number(scalar_aggregate(ledger, F.max("month")))
    fill_end_month = coalesce(lead("active_month").over(by_month) - 1, last_month)
    member_months = (
        get_member_entries(ledger)
        .groupBy("customer_id", month_number("month").alias("active_month"))
        .agg(*point_sum_aggs())
        .withColumns(
            {
                "closing": F.sum(net_points_change()).over(by_month),
                "until": fill_end_month,
            }
        )
        .withColumn("number", explode(sequence("active_month", "until")))
    )

    def zero_if_inactive(points: Column) -> Column:
        return when(col("number") == col("active_month"), points).otherwise(0)

    return member_months.select(
        "customer_id",
        month_from_number("number").alias("month"),
        (col("closing") - zero_if_inactive(net_points_change()))
        .cast(MILLI_TYPE)
        .alias("opening_balance"),
        zero_if_inactive(col("points_accrued")).alias("points_accrued"),
        zero_if_inactive(col("points_redeemed")).alias("points_redeemed"),
        col("closing").cast(MILLI_TYPE).alias("closing_balance"),
    )


def points_liability(
    ledger: DataFrame, calendar: DataFrame, programme: Programme
) -> DataFrame:
    """Compute outstanding points and their monetary value per chain and calendar day.

    Days missing from the calendar get no output row, but their entries count in later balances.
    """
    in_date_range = col("day").between(
        scalar_aggregate(ledger, F.min("day")), scalar_aggregate(ledger, F.max("day"))
    )
    chain_codes = scalar_aggregate(ledger, collect_set("chain_code"))
    date_spine = (
        calendar.filter(in_date_range)
        .select(col("day").cast("int"), chain_codes.alias("chain_codes"))
        .select("day", explode("chain_codes").alias("chain_code"))
    )
    outstanding = F.sum(net_points_change()).over(
        Window.partitionBy("chain_code").orderBy("day")
    )
    daily_balances = (
        stack(ledger.distinct(), date_spine)
        .groupBy(CHAIN_DAY_KEY)
        .agg(*point_sum_aggs())
        .withColumn("outstanding_points", outstanding.cast(MILLI_TYPE))
    )
    liability = rules.money_value(col("outstanding_points"), programme).cast(MONEY_TYPE)
    return join_calendar(daily_balances, calendar).withColumn("liability", liability)


def chain_settlement(ledger: DataFrame, programme: Programme) -> DataFrame:
    """Compute redeemed points per month, issuing chain and redeeming chain.

    A member's monthly redemptions are allocated pro rata to the points accrued at each chain up
    to month end, rounded per member. ``issuing_chain`` is null if the member has no such accruals.
    """
    by_month = Window.partitionBy("customer_id").orderBy("month")
    accrued_by_chain = {
        code: F.sum(when(col("chain_code") == code, col("points_accrued"))).over(
            by_month
        )
        for code in programme.scope().chain_codes
    }
    weights = {
        code: greatest(accrued, lit(0)).cast(MILLI_TYPE)
        for code, accrued in accrued_by_chain.items()
    }
    weights[None] = to_flag(sum(weights.values()) == 0).cast(MILLI_TYPE)
    issuers = (
        struct(lit(code).alias("issuing_chain"), weight.alias("stake"))
        for code, weight in weights.items()
    )
    points = F.sum(
        rounded_ratio(col("points_redeemed") * col("stake"), col("all_stakes"))
    )
    return (
        get_member_entries(ledger)
        .groupBy("customer_id", "month", "chain_code")
        .agg(*point_sum_aggs())
        .withColumns({"issuers": array(*issuers), "all_stakes": sum(weights.values())})
        .filter(col("points_redeemed") != 0)
        .select("*", inline("issuers"))
        .filter(col("stake") > 0)
        .groupBy("month", "issuing_chain", col("chain_code").alias("redeeming_chain"))
        .agg(
            count("*").alias("member_count"),
            points.cast(MILLI_TYPE).alias("points"),
            rules.money_value(points, programme).cast(MONEY_TYPE).alias("amount"),
        )
    )


def points_aging(ledger: DataFrame) -> DataFrame:
    """Return the remaining points and age of each member's daily lots under FIFO consumption.

    Redemptions and days with net returns are debits, which consume lots regardless of debit date.
    """
    accrued = col("points_accrued")
    earned = greatest(accrued, lit(0))
    reversals = greatest(-accrued, lit(0))
    member_window = Window.partitionBy("customer_id")
    debits = greatest(
        F.sum(col("points_redeemed") + reversals).over(member_window), lit(0)
    )
    remaining = least(earned, F.sum(earned).over(member_window.orderBy("day")) - debits)
    age = to_epoch_day(scalar_aggregate(ledger, F.max("day"))) - to_epoch_day("day")
    lots = aggregate_daily_member_points(ledger).select(
        "customer_id",
        "day",
        earned.alias("points_earned"),
        remaining.cast(MILLI_TYPE).alias("points_left"),
        age.alias("age_days"),
    )
    return lots.filter(col("points_left") > 0)


def overdrawn_spells(ledger: DataFrame) -> DataFrame:
    """Find each member's consecutive entry days with a negative balance (gaps and islands)."""
    by_day = Window.partitionBy("customer_id").orderBy("day")
    return (
        aggregate_daily_member_points(ledger)
        .withColumn("balance", F.sum(net_points_change()).over(by_day))
        .withColumn("next_day", lead("day").over(by_day))
        .withColumn("spell", count_if(col("balance") >= 0).over(by_day))
        .filter(col("balance") < 0)
        .groupBy("customer_id", "spell")
        .agg(
            F.min("day").alias("start_day"),
            count("*").alias("entry_days"),
            F.min("balance").cast(MILLI_TYPE).alias("lowest_balance"),
            max_by("next_day", "day").alias("cleared_day"),
        )
        .drop("spell")
    )


def points_expiry(ledger: DataFrame, lifetime_days: int = 90) -> DataFrame:
    """Simulate each member's balance with FIFO spending and expiry after ``lifetime_days``.

    Spending and expiry both consume lots in FIFO order, so the queue reduces to a single offset,
    ``gone``, into the cumulative credits, ``opened``. On each day that offset is at least
    ``lapsed``, the total of all lots that have reached their expiry date.
    """
    points_in = greatest(net_points_change(), lit(0))
    by_date = Window.partitionBy("customer_id").orderBy("date")
    expired_window = by_date.rangeBetween(Window.unboundedPreceding, -lifetime_days)
    last_date = to_epoch_day(scalar_aggregate(ledger, F.max("day")))
    daily_points = (
        aggregate_daily_member_points(ledger)
        .withColumn("date", to_epoch_day("day"))
        .select(
            "customer_id",
            "date",
            greatest(-net_points_change(), lit(0)).alias("wanted"),
            F.sum(points_in).over(by_date).cast(MILLI_TYPE).alias("opened"),
            coalesce_zero(F.sum(points_in).over(expired_window))
            .cast(MILLI_TYPE)
            .alias("lapsed"),
            when(last_date - col("date") >= lifetime_days, points_in).alias(
                "old_at_end"
            ),
        )
    )

    def make_state(consumed: Column, used: Column) -> Column:
        return struct(
            consumed.cast(MILLI_TYPE).alias("gone"), used.cast(MILLI_TYPE).alias("used")
        )

    def update_state(state: Column, day: Column) -> Column:
        consumed = greatest(state["gone"], day["lapsed"])
        debited = least(day["wanted"], day["opened"] - consumed)
        return make_state(consumed + debited, state["used"] + debited)

    debit_day = when(col("wanted") > 0, struct("date", "wanted", "opened", "lapsed"))
    debit_days = sort_array(collect_list(debit_day))
    member_totals = daily_points.groupBy("customer_id").agg(
        F.max("opened").alias("points_in"),
        F.sum("wanted").alias("wanted"),
        F.sum("old_at_end").alias("lapsed"),
        aggregate(debit_days, make_state(lit(0), lit(0)), update_state).alias("end"),
    )
    consumed = greatest("end.gone", "lapsed")
    used = col("end.used")
    return member_totals.select(
        "customer_id",
        "points_in",
        used.alias("points_used"),
        (consumed - used).cast(MILLI_TYPE).alias("points_expired"),
        (col("wanted") - used).cast(MILLI_TYPE).alias("points_uncovered"),
        (col("points_in") - consumed).cast(MILLI_TYPE).alias("balance"),
    )
