"""Month-end close of the warehouse and the monthly points roll-forward for each chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, rtrim, sequence, when

from tillpoints.analytics.history import point_sum_aggs, net_points_change
from tillpoints.functions import rules
from tillpoints.functions.days import month_from_number, month_number
from tillpoints.functions.money import MILLI_TYPE, MONEY_TYPE, coalesce_zero, total
from tillpoints.operators.joins import stack
from tillpoints.plans.catch_up import get_calendar_chain_days, find_gaps
from tillpoints.plans.close import load_fact, post_ledger
from tillpoints.plans.close_plan import ClosePlan
from tillpoints.plans.repair import repair_double_loads
from tillpoints.programme import Programme
from tillpoints.scope import Scope
from tillpoints.sources.tables import Warehouse


def close_month_end(
    plan: ClosePlan, warehouse: Warehouse, close_gaps: bool = True
) -> DataFrame:
    """Repair duplicate ledger loads, close the plan's pending days, and load the fact table.

    Pending days are those after the latest ledger day and, with ``close_gaps``, earlier days on
    which a lagging chain has sales but no entries. Days that were loaded exactly once are not
    rewritten, so the operation is idempotent.

    Returns:
        The result of `roll_forward_chain_balances` for the updated ledger.
    """
    opening_balances = plan.inputs.raw("opening_balances")
    repair_double_loads(warehouse.ledger)
    ledger_df = warehouse.ledger.read().filter(
        col("chain_code").isin(*plan.scope.chain_codes)
    )
    (latest_day,) = ledger_df.agg(coalesce_zero(F.max("day"))).first()
    pending = {
        (chain_code, day)
        for chain_code, day in get_calendar_chain_days(plan)
        if day > latest_day
    }
    if close_gaps:
        pending |= {
            gap
            for gap, has_sales in find_gaps(plan, warehouse.ledger).items()
            if has_sales
        }
    if pending:
        post_ledger(plan.over(Scope.of(pending)), warehouse)
    load_fact(plan.inputs, warehouse, plan.scope)
    return roll_forward_chain_balances(
        warehouse.ledger.read(), opening_balances, plan.programme
    )


def roll_forward_chain_balances(
    ledger: DataFrame, opening_balances: DataFrame, programme: Programme
) -> DataFrame:
    """Roll each chain's points balance forward by month, starting from its opening balances.

    Months with no activity are included. Entries are not deduplicated, so repair the ledger first.
    """
    month_range = sequence(month_number(F.min("month")), month_number(F.max("month")))
    month_spine = (
        ledger.agg(month_range.alias("numbers"))
        .select(explode("numbers").alias("number"))
        .select(
            explode(lit(list(programme.scope().chain_codes))).alias("chain_code"),
            month_from_number("number").alias("month"),
        )
    )
    by_chain_month = stack(ledger, month_spine).groupBy("chain_code", "month")
    monthly_totals = by_chain_month.agg(
        count("entry_type").alias("entry_count"),
        total(when(rules.is_accrual(), col("net")), MONEY_TYPE).alias("net_sales"),
        total("discount_net", MILLI_TYPE).alias("discount_net"),
        *point_sum_aggs(),
    )
    by_chain = opening_balances.distinct().groupBy(
        rtrim("chain_code").alias("chain_code")
    )
    cumulative_change = F.sum(net_points_change()).over(
        Window.partitionBy("chain_code").orderBy("month")
    )
    closing_balance = (coalesce_zero("brought_in") + cumulative_change).cast(MILLI_TYPE)
    opening_totals = by_chain.agg(F.sum("points").alias("brought_in"))
    return monthly_totals.join(opening_totals, "chain_code", "left").select(
        "chain_code",
        "month",
        "entry_count",
        "net_sales",
        "discount_net",
        (closing_balance - net_points_change())
        .cast(MILLI_TYPE)
        .alias("opening_points"),
        "points_accrued",
        "points_redeemed",
        closing_balance.alias("closing_points"),
        rules.money_value(closing_balance, programme)
        .cast(MONEY_TYPE)
        .alias("liability"),
    )
