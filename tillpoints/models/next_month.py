"""Predict whether each member will lapse or redeem points next month.

Each example is a member at the start of a month, with features from earlier months only. Models
are trained on the labelled months and then score the following month.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lead,
    lit,
    log,
    log1p,
    sequence,
    size,
    struct,
    when,
)

from tillpoints.functions import rules
from tillpoints.functions.codes import to_flag
from tillpoints.functions.days import to_epoch_day, month_from_number, month_number
from tillpoints.models.logistic import fit_logistic
from tillpoints.operators.joins import add_match_flag
from tillpoints.session import materialize


def _features() -> dict[str, Column]:
    month = col("target")
    visits = col("all_visits")
    redemptions = col("all_redemptions")
    tenure_months = month - col("first_month")
    recency_days = to_epoch_day(month_from_number(month) * 100 + 1) - to_epoch_day(
        "last_day"
    )
    return {
        "days_away": log1p(recency_days),
        "months_known": log(tenure_months),
        "active_share": col("active_months") / tenure_months,
        "visits_per_month": log(visits / tenure_months),
        "visits_last_month": log1p(col("visits") * to_flag(month == col("number") + 1)),
        "redemptions_per_month": log1p(redemptions / tenure_months),
        "redemptions_per_visit": (redemptions + 0.5) / (visits + 2),
    }


def build_examples(ledger: DataFrame, month: int) -> DataFrame:
    """Build one example per member for every month after their first, up to ``month`` (yyyyMM).

    The ``lapsed`` and ``redeemed`` labels are populated for earlier months; no data from ``month``
    or later is read. Features count distinct days, so duplicate entries do not affect them.
    """
    member_window = Window.partitionBy("customer_id").orderBy("number")
    last_target = month_number(lit(month))
    active_months = (
        ledger.filter(col("customer_id").isNotNull() & (col("month") < month))
        .groupBy("customer_id", month_number("month").alias("number"))
        .agg(
            size(collect_set("day")).alias("visits"),
            size(collect_set(when(rules.is_redemption(), col("day")))).alias(
                "redemptions"
            ),
            F.max("day").alias("last_day"),
        )
        .withColumns(
            {
                "first_month": F.min("number").over(member_window),
                "active_months": count("*").over(member_window),
                "all_visits": F.sum("visits").over(member_window),
                "all_redemptions": F.sum("redemptions").over(member_window),
                "next": lead(struct("number", "redemptions")).over(member_window),
            }
        )
    )
    target_months = sequence(col("number") + 1, coalesce("next.number", last_target))
    has_label = col("target") < last_target
    is_active = col("target") == col("next.number")
    return active_months.withColumn("target", explode(target_months)).select(
        "customer_id",
        month_from_number("target").alias("month"),
        *(feature.alias(name) for name, feature in _features().items()),
        when(has_label, 1 - to_flag(is_active)).alias("lapsed"),
        when(has_label, to_flag(is_active & (col("next.redemptions") > 0))).alias(
            "redeemed"
        ),
    )


def train(examples: DataFrame, label_col: str, model_path: str) -> None:
    """Train a ``lapsed`` or ``redeemed`` model on labelled examples and save it to a new path."""
    fit_logistic(examples.dropna(subset=label_col), list(_features()), label_col).save(
        model_path
    )


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Score examples with the saved model, returning ``customer_id`` and ``probability``."""
    return (
        PipelineModel.load(model_path)
        .transform(examples)
        .select("customer_id", "probability")
    )


def backtest(ledger: DataFrame, label_col: str, model_path: str) -> DataFrame:
    """Hold out the ledger's last month and return each existing member's label and prediction."""
    last_month = ledger.agg(F.max("month")).first()[0] or 0
    examples = materialize(build_examples(ledger, last_month))
    train(examples, label_col, model_path)
    scored = score(examples.filter(col("month") == last_month), model_path)

    holdout = ledger.filter(col("month") == last_month)
    entries, label_expr = {
        "lapsed": (holdout, 1 - col("has_entry")),
        "redeemed": (holdout.filter(rules.is_redemption()), col("has_entry")),
    }[label_col]
    return add_match_flag(scored, entries, ["customer_id"], "has_entry").select(
        "customer_id", label_expr.alias(label_col), "probability"
    )
