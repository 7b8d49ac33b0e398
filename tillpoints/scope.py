"""The chains and days that a run reads and is allowed to overwrite."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

ChainDay = tuple[str, int]


def _validate_day(day: int) -> None:
    try:
        date(day // 10000, day // 100 % 100, day % 100)
    except ValueError:
        raise ValueError(f"{day} is not a day in the form yyyyMMdd") from None


@dataclass(frozen=True)
class Scope:
    """A set of chains and an inclusive day range, optionally restricted to specific chain-days."""

    chain_codes: tuple[str, ...]
    first_day: int | None = None
    last_day: int | None = None
    chain_days: frozenset[ChainDay] | None = None

    def __post_init__(self) -> None:
        bounds = [day for day in (self.first_day, self.last_day) if day is not None]
        for day in bounds:
            _validate_day(day)
        if bounds != sorted(bounds):
            raise ValueError(
                f"first day {self.first_day} is after last day {self.last_day}"
            )

    def __str__(self) -> str:
        day_range = (
            f"{self.first_day or 'the first day'} to {self.last_day or 'the last day'}"
        )
        count_suffix = (
            "" if self.chain_days is None else f" ({len(self.chain_days)} chain-days)"
        )
        return f"chain {', '.join(self.chain_codes)} from {day_range}{count_suffix}"

    @classmethod
    def of(cls, chain_days: Iterable[ChainDay]) -> Scope:
        """Create a scope covering exactly the given (chain code, day) pairs."""
        pairs = frozenset((chain_code, day) for chain_code, day in chain_days)
        days = [day for _, day in pairs]
        chain_codes = tuple(sorted({chain_code for chain_code, _ in pairs}))
        return cls(chain_codes, min(days, default=None), max(days, default=None), pairs)

    def covers(self, chain_code: str, day: int) -> bool:
        """Return whether the given chain-day is in scope."""
        return (
            chain_code in self.chain_codes
            and (self.first_day is None or day >= self.first_day)
            and (self.last_day is None or day <= self.last_day)
            and (self.chain_days is None or (chain_code, day) in self.chain_days)
        )

    def day_filter(self, day_column: str = "day") -> Column:
        """Build a predicate for days in scope for any chain, using literals to allow pruning."""
        day, condition = col(day_column), lit(True)
        if self.first_day is not None:
            condition &= day >= self.first_day
        if self.last_day is not None:
            condition &= day <= self.last_day
        if self.chain_days is not None:
            condition &= day.isin(
                sorted({scoped_day for _, scoped_day in self.chain_days})
            )
        return condition

    def row_filter(self, day_column: str = "day") -> Column:
        """Build a predicate for rows whose ``chain_code`` and day are in scope."""
        chain = col("chain_code")
        if self.chain_days is None:
            return chain.isin(list(self.chain_codes)) & self.day_filter(day_column)
        condition = lit(False)
        for chain_code in self.chain_codes:
            days = sorted(day for code, day in self.chain_days if code == chain_code)
            condition |= (chain == chain_code) & col(day_column).isin(days)
        return condition
