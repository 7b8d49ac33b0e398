"""Loyalty programme configuration: chains, accrual rate, tax and promotion codes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, fields
from decimal import Decimal
from typing import Any

from tillpoints.scope import Scope

ACCRUAL_ENTRY = "1"
REDEMPTION_ENTRY = "0"


@dataclass(frozen=True)
class Chain:
    """A retail chain's identifiers: its store master name, feed code and warehouse key."""

    name: str
    code: str
    key: int


@dataclass(frozen=True)
class Programme:
    """All business constants used by the jobs.

    Attributes:
        member_type: The ``customer_type`` of identified members. Only members accrue points.
        amount_per_point: The ticket amount required to earn one point.
        tax_factor: Gross divided by net on a taxed line.
        point_value: The monetary value of one point.
        loyalty_promo: The promotion number of a discount paid for with points.
        campaign_promos: Campaign promotion codes. A campaign line must have one of these.
        campaign_products: Campaign product codes. A campaign line must also have one of these,
            paired with any campaign promotion.
        excluded_stores: Stores whose members earn points but cannot redeem them.
        store_prefix_remap: Mapping from POS store code prefix to legacy store code.
        store_code_remap: Mapping from POS store code to legacy store code.
        missing_store_code: Default legacy store code for POS rows that have none.
        require_till_evidence: Accept a redemption only if the POS feed shows the loyalty promotion
            or spent points, rather than any scan of the product on that ticket.
        ignore_case: Compare codes and names case-insensitively across feeds and master data.
            Which case variant is stored is then unspecified.
    """

    chains: tuple[Chain, ...] = (Chain("ALPHA", "01", 1), Chain("BETA", "02", 2))
    member_type: int = 1
    amount_per_point: Decimal = Decimal("7.5")
    tax_factor: Decimal = Decimal("1.18")
    point_value: Decimal = Decimal("0.02625")
    loyalty_promo: int = 1
    campaign_promos: tuple[str, ...] = tuple(str(promo) for promo in range(900, 908))
    campaign_products: tuple[str, ...] = tuple(
        f"{product:018d}" for product in range(501, 509)
    )
    excluded_stores: tuple[str, ...] = ("X001", "X002", "X003", "X004", "X005")
    store_prefix_remap: Mapping[str, str] = field(default_factory=lambda: {"W": "TH2"})
    store_code_remap: Mapping[str, str] = field(default_factory=lambda: {"I01": "I02"})
    missing_store_code: str = "0"
    require_till_evidence: bool = False
    ignore_case: bool = False

    def __post_init__(self) -> None:
        if not self.chains:
            raise ValueError("a programme needs at least one chain")
        if self.amount_per_point <= 0 or self.tax_factor <= 0:
            raise ValueError("amount_per_point and tax_factor must be positive")

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> Programme:
        """Build a programme from parsed JSON, using defaults for omitted settings."""
        values = dict(settings)
        unknown_keys = sorted(values.keys() - {f.name for f in fields(cls)})
        if unknown_keys:
            raise ValueError(f"a programme has no setting {', '.join(unknown_keys)}")
        for name in values.keys() & {"amount_per_point", "tax_factor", "point_value"}:
            values[name] = Decimal(str(values[name]))
        for name in values.keys() & {
            "campaign_promos",
            "campaign_products",
            "excluded_stores",
        }:
            values[name] = tuple(values[name])
        if "chains" in values:
            values["chains"] = tuple(Chain(**chain) for chain in values["chains"])
        return cls(**values)

    def chain(self, name: str) -> Chain:
        """Look up a chain by name. Raise if it is unknown, so a typo cannot close the wrong chain."""
        normalize = str.lower if self.ignore_case else str
        for chain in self.chains:
            if normalize(chain.name) == normalize(name.rstrip(" ")):
                return chain
        known_names = ", ".join(chain.name for chain in self.chains)
        raise ValueError(f"unknown chain {name!r}; the programme has {known_names}")

    def scope(
        self,
        chain_names: str | Iterable[str] | None = None,
        first_day: int | None = None,
        last_day: int | None = None,
    ) -> Scope:
        """Build a scope from chains (default: all) and an inclusive day range (default: unbounded)."""
        if isinstance(chain_names, str):
            chain_names = [chain_names]
        chains = self.chains if chain_names is None else map(self.chain, chain_names)
        return Scope(
            tuple(sorted({chain.code for chain in chains})), first_day, last_day
        )


DEFAULT_PROGRAMME = Programme()
