"""Persisted member point balances, updated incrementally one ledger month at a time."""

from __future__ import annotations

import hashlib
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when, xxhash64

from tillpoints.functions.money import MILLI_TYPE, total
from tillpoints.operators.joins import stack
from tillpoints.sources import files
from tillpoints.sources.schemas import INT, LONG, TEXT, THOUSANDTHS, schema_of
from tillpoints.sources.tables import Table

BALANCES_SCHEMA = schema_of(
    customer_id=TEXT,
    points_accrued=THOUSANDTHS,
    points_redeemed=LONG,
    balance=THOUSANDTHS,
    first_day=INT,
    last_day=INT,
)


def _filter_member_entries(ledger: DataFrame) -> DataFrame:
    return ledger.filter(col("customer_id").isNotNull())


def _compute_monthly_checksums(ledger: DataFrame) -> dict[int, str]:
    """Return the row count and an order-independent checksum of each month's member entries."""
    null_flags = (isnull(name) for name in ledger.columns)
    row_hash = xxhash64(*ledger.columns, *null_flags).cast("decimal(20,0)")
    checksum = F.sum(when(col("customer_id").isNotNull(), row_hash))
    monthly_stats = (
        ledger.groupBy("month").agg(F.count("customer_id"), checksum).collect()
    )
    return {month: f"{count} {hash_sum}" for month, count, hash_sum in monthly_stats}


def _roll_forward_balances(balances: DataFrame, entries: DataFrame) -> DataFrame:
    movements = entries.distinct().select(
        "customer_id",
        "points_accrued",
        "points_redeemed",
        col("day").alias("first_day"),
        col("day").alias("last_day"),
    )
    accrued = total("points_accrued", MILLI_TYPE)
    redeemed = total("points_redeemed")
    return (
        stack(balances, movements)
        .groupBy("customer_id")
        .agg(
            accrued.alias("points_accrued"),
            redeemed.alias("points_redeemed"),
            (accrued - redeemed).cast(MILLI_TYPE).alias("balance"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
    )


class MonthlyBalanceStore:
    """Month-end snapshots of member balances across both chains, one per applied month.

    Merging a month builds the ``month=<yyyyMM>`` partition from the previous one, then writes a
    marker with a cumulative hash of all entries through that month. A month whose marker is missing
    or stale is merged again, so no points are lost to a crash, a partial month or a corrected day.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def applied_months(self) -> list[int]:
        """Return the months merged so far, in ascending order."""
        months = sorted(
            map(int, files.list_partition_values(self.spark, self.path, "month"))
        )
        return [
            month
            for month in months
            if files.is_complete(self.spark, self._as_of(month).path)
        ]

    def read(self) -> DataFrame:
        """Return the current balances, one row per member."""
        return self._as_of(max(self.applied_months(), default=0)).read()

    def merge_month(self, ledger: DataFrame, month: int) -> bool:
        """Merge one ledger month; do nothing and return False if it is applied and unchanged.

        Identical entries are deduplicated, and new months must be merged in ascending order. A
        changed month is recomputed from the previous snapshot, as are all later applied months,
        which ``ledger`` must then also contain.
        """
        applied = self.applied_months()
        later_months = [m for m in applied if m > month]
        if later_months and month not in applied:
            raise ValueError(
                f"month {month} comes before {applied[-1]}, which is already applied"
            )
        checksums = {month: ""} | _compute_monthly_checksums(
            ledger.filter(col("month").isin(month, *later_months))
        )
        return month in self._merge_changed(ledger, checksums)

    def catch_up(self, ledger: DataFrame) -> list[int]:
        """Merge the ledger from its first new or changed month on, and return the months merged."""
        return self._merge_changed(ledger, _compute_monthly_checksums(ledger))

    def _merge_changed(self, ledger: DataFrame, checksums: dict[int, str]) -> list[int]:
        months = sorted({*checksums, *self.applied_months()})
        cumulative_hash, pending = "", {}
        for prev_month, month in pairwise([0, *months]):
            stored_hash = self._seal(month)
            if month in checksums:
                cumulative_hash = hashlib.sha256(
                    f"{cumulative_hash} {checksums[month]}".encode()
                ).hexdigest()[:32]
            elif pending:
                raise ValueError(
                    f"month {min(pending)} has changed, but the ledger lacks {month}"
                )
            else:
                cumulative_hash = stored_hash
            if cumulative_hash != stored_hash:
                pending[month] = prev_month, cumulative_hash
        for month, (prev_month, cumulative_hash) in pending.items():
            entries = _filter_member_entries(ledger).filter(col("month") == month)
            self._as_of(month).replace(
                _roll_forward_balances(self._as_of(prev_month).read(), entries)
            )
            files.mark(
                self.spark, f"{self._as_of(month).path}/_applied/seal={cumulative_hash}"
            )
        return list(pending)

    def _seal(self, month: int) -> str:
        marker_dir = f"{self._as_of(month).path}/_applied"
        return "".join(files.list_partition_values(self.spark, marker_dir, "seal"))

    def _as_of(self, month: int) -> Table:
        return Table(self.spark, f"{self.path}/month={month}", BALANCES_SCHEMA)
