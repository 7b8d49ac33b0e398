"""Treatment effects of offers in a randomised holdout trial.

Assignment probability may depend on pre-trial spend, so treated members can be bigger spenders and
a naive comparison overstates the effect. The probability is roughly constant within narrow strata
of pre-trial spend, so each arm is scaled to its stratum's size by inverse propensity weighting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from tillpoints.functions.codes import to_flag, is_non_empty
from tillpoints.functions.money import MONEY_TYPE, coalesce_zero, total, integer_divide
from tillpoints.models.uplift import weighted_difference
from tillpoints.operators.joins import lookup
from tillpoints.operators.ranking import with_count_below
from tillpoints.session import materialize

_ARMS = ("offered", "held_out")


def _spend_per_member(sales: DataFrame, output_col: str) -> DataFrame:
    return sales.groupBy("customer_id").agg(total("net", MONEY_TYPE).alias(output_col))


def build_trial_cohort(
    assignments: DataFrame, pre_trial_sales: DataFrame, trial_sales: DataFrame
) -> DataFrame:
    """Return one row per offer and member, with their arm and spend before and during the trial.

    Members listed under both arms or neither are excluded, since their assignment is unknown.
    Spend defaults to 0 for members with no purchases. Trial sales are deduplicated.
    """
    is_offered = to_flag(col("arm") == _ARMS[0])
    members = (
        assignments.filter(
            is_non_empty("customer_id")
            & is_non_empty("offer_code")
            & col("arm").isin(*_ARMS)
        )
        .groupBy("offer_code", "customer_id")
        .agg(
            F.max(is_offered).alias("treated"),
            F.min(is_offered).alias("always_treated"),
        )
        .filter(col("treated") == col("always_treated"))
        .drop("always_treated")
    )
    for spend_col, sales in ("earlier_net", pre_trial_sales), (
        "trial_net",
        trial_sales.distinct(),
    ):
        members = lookup(members, _spend_per_member(sales, spend_col), ["customer_id"])
        members = members.withColumn(spend_col, coalesce_zero(spend_col))
    return members


def estimate_trial_effects(members: DataFrame, num_bands: int = 20) -> DataFrame:
    """Estimate each offer's effect on net spend per offered member, with a 95% confidence interval.

    A stratum (offer and spend band) with only one arm allows no comparison and gets zero weight.
    """
    members = materialize(members)
    ranked = with_count_below(members, {"smaller_spenders": col("earlier_net")})
    band = integer_divide(col("smaller_spenders") * num_bands, members.count())
    stratified = materialize(ranked.withColumn("band", band))
    stratum_keys = ["offer_code", "band"]

    propensities = stratified.groupBy(stratum_keys).agg(
        avg("treated").alias("offered_share")
    )
    other_arm_prob = F.abs(col("treated") - col("offered_share"))
    weight = when(other_arm_prob > 0, 1 / (1 - other_arm_prob)).otherwise(0.0)
    weighted = lookup(stratified, propensities, stratum_keys).withColumn(
        "weight", weight
    )
    effects = weighted_difference(
        weighted, col("trial_net").cast("double"), "offer_code"
    )
    return effects.withColumnsRenamed(
        {
            "takers": "offered_members",
            "others": "held_out_members",
            "taker_spend": "offered_spend",
            "comparable_spend": "held_out_spend",
        }
    )
