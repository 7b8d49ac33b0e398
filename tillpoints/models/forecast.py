"""Forecast the daily points issued by each store."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lead,
    least,
    lit,
    percentile,
    posexplode,
    sequence,
    weekday,
    when,
)

from tillpoints.functions.days import day_to_date, date_to_day
from tillpoints.functions.money import MILLI_TYPE, coalesce_zero, share, total
from tillpoints.session import materialize

_STORE_KEYS = ["chain_code", "store_code"]

# Gaps without entries are zero-filled for up to this many days; after that a store counts as closed.
_QUIET_DAYS = 56


def daily_store_points(ledger: DataFrame) -> DataFrame:
    """Sum the ``points`` issued per store and ``date``, after deduplicating identical entries."""
    return (
        ledger.filter(col("store_code").isNotNull())
        .distinct()
        .groupBy(*_STORE_KEYS, "day")
        .agg(total("points_accrued", MILLI_TYPE).alias("points"))
        .select(*_STORE_KEYS, day_to_date("day").alias("date"), "points")
    )


def forecast_points(
    history: DataFrame,
    start_date: date,
    horizon_days: int = 28,
    half_life_days: int = 182,
) -> DataFrame:
    """Forecast ``horizon_days`` days from ``start_date``, using all earlier `daily_store_points`.

    A store's points are modelled as its own level times its chain's daily *index*. Store-level data
    is noisy, so the forecast uses the chain's median index for the same weekday, which is robust to
    holidays and missing loads. Daily weights decay with a half-life of ``half_life_days``.
    """
    training = history.filter(col("date") < start_date)
    date_window = Window.partitionBy(_STORE_KEYS).orderBy("date")
    next_entry_date = coalesce(lead("date").over(date_window), lit(start_date))
    fill_end_date = least(date_sub(next_entry_date, 1), date_add("date", _QUIET_DAYS))
    zero_filled = (
        training.withColumn("until", fill_end_date)
        .select(
            *_STORE_KEYS,
            "points",
            posexplode(sequence("date", "until")).alias("quiet", "date"),
        )
        .withColumn("points", when(col("quiet") == 0, col("points")).otherwise(0.0))
    )
    store_window = Window.partitionBy(_STORE_KEYS)
    daily_chain_index = (
        zero_filled.withColumn("usual", F.abs(avg("points").over(store_window)))
        .groupBy("chain_code", "date")
        .agg(share(F.sum("points"), F.sum("usual")).alias("index"))
    )

    def decay_weight(window: WindowSpec) -> Column:
        return 0.5 ** (datediff(F.max("date").over(window), "date") / half_life_days)

    weekday_medians = (
        daily_chain_index.withColumn(
            "votes", ceil(1000 * decay_weight(Window.partitionBy("chain_code")))
        )
        .groupBy("chain_code", weekday("date").alias("weekday"))
        .agg(percentile("index", 0.5, col("votes")).alias("typical"))
    )
    level = share(*(F.sum(col("weight") * col(name)) for name in ("points", "index")))
    store_levels = (
        zero_filled.withColumn("weight", decay_weight(store_window))
        .join(daily_chain_index, ["chain_code", "date"])
        .groupBy(_STORE_KEYS)
        .agg(level.alias("level"))
    )
    forecast_dates = sequence(
        lit(start_date), lit(start_date + timedelta(horizon_days - 1))
    )
    expected_points = greatest(col("level") * col("typical"), lit(0.0))
    return (
        store_levels.withColumn("date", explode(forecast_dates))
        .withColumn("weekday", weekday("date"))
        .join(weekday_medians, ["chain_code", "weekday"], "left")
        .select(*_STORE_KEYS, "date", expected_points.alias("forecast_points"))
    )


def backtest(ledger: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Hold out the ledger's last ``horizon_days`` days and return forecast and actual points."""
    last_date = ledger.agg(day_to_date(F.max("day"))).first()[0] or date.today()
    history = materialize(daily_store_points(ledger))
    forecast = forecast_points(
        history, last_date - timedelta(horizon_days - 1), horizon_days
    )
    return forecast.join(history, [*_STORE_KEYS, "date"], "left").select(
        *_STORE_KEYS,
        date_to_day(col("date")).alias("day"),
        coalesce_zero("points").alias("actual_points"),
        "forecast_points",
    )
