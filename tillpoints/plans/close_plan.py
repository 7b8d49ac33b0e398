"""The DAG of DataFrames that a close derives from its inputs."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillpoints.functions.codes import is_flag_set
from tillpoints.functions.collation import apply_collation, pushdown_code_filter
from tillpoints.operators import ledger, reconcile, redemption, sales, till
from tillpoints.operators.audit import Audit
from tillpoints.operators.daily_keys import DailyKeySet
from tillpoints.operators.joins import join_calendar, stack
from tillpoints.operators.key_sets import KeySubset
from tillpoints.operators.keys import LINE_KEY, PRODUCT_DAY_KEY, TICKET_LINE_COLUMNS
from tillpoints.operators.partitions import limit_scan_partition_size
from tillpoints.programme import DEFAULT_PROGRAMME, Programme
from tillpoints.scope import Scope
from tillpoints.session import Materializer, materialize
from tillpoints.sources.inputs import Inputs
from tillpoints.sources.tables import Table, Warehouse

_CachedValue = DataFrame | DailyKeySet | KeySubset


def _table(build: Callable[[ClosePlan], _CachedValue]) -> property:
    """Create a thread-safe cached property that is computed once per plan."""

    @wraps(build)
    def getter(plan: ClosePlan) -> _CachedValue:
        with plan._locks.setdefault(build.__qualname__, Lock()):
            if build.__qualname__ not in plan._tables:
                plan._tables[build.__qualname__] = build(plan)
            return plan._tables[build.__qualname__]

    return property(getter)


class ClosePlan:
    """Every table of a close as a DataFrame, built lazily on first access.

    A plan publishes nothing, but building a table may materialize the small tables it joins to.

    All grouping and join keys include the chain and the day, so a plan over many chain-days
    reads the feeds once and produces the union of their individual closes.
    """

    def __init__(
        self,
        inputs: Inputs,
        scope: Scope | None = None,
        programme: Programme = DEFAULT_PROGRAMME,
    ) -> None:
        self.inputs = inputs.under(programme)
        self.scope = scope or programme.scope()
        self.programme = programme
        self._tables: dict[str, _CachedValue] = {}
        self._locks: dict[str, Lock] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> ClosePlan:
        """Create a plan for all chains and calendar days from a folder of Parquet inputs."""
        return cls(Inputs.from_folder(spark, folder))

    @classmethod
    def of(cls, spark: SparkSession, source: PlanSource) -> ClosePlan:
        """Return ``source`` if it is already a plan, otherwise create one from that folder."""
        return (
            source if isinstance(source, ClosePlan) else cls.from_folder(spark, source)
        )

    def over(self, scope: Scope) -> ClosePlan:
        """Return a plan with the same inputs and programme for a different scope."""
        return ClosePlan(self.inputs, scope, self.programme)

    def chains_and_days(self) -> tuple[list[str], int, int]:
        """Return the scope's chain names and first and last calendar day (placeholders if none)."""
        names = [
            chain.name
            for chain in self.programme.chains
            if chain.code in self.scope.chain_codes
        ]
        first_day, last_day = self.days.agg(F.min("day"), F.max("day")).first()
        fallback_day = self.scope.first_day or self.scope.last_day or 19700101
        return names, first_day or fallback_day, last_day or fallback_day

    @_table
    def days(self) -> DataFrame:
        """The calendar days in scope. Days missing from the calendar are never closed."""
        in_scope = self.inputs.raw("calendar").filter(self.scope.day_filter())
        return in_scope.select(col("day").cast("int"))

    @_table
    def sales(self) -> DataFrame:
        """The sales feed's rows in scope."""
        return self._sales_where(lit(True))

    def _sales_where(self, raw_filter: Column) -> DataFrame:
        """Filter sales before cleaning, since predicates on trimmed values are not pushed down."""
        chain_filter = pushdown_code_filter(
            "chain_code", self.scope.chain_codes, self.programme
        )
        feed = self.inputs.cleaned(
            self.inputs.raw("sales_lines").filter(chain_filter & raw_filter)
        )
        return join_calendar(feed.filter(self.scope.row_filter()), self.days)

    @_table
    def pos(self) -> DataFrame:
        """The till feed's rows on the days in scope; the feed has no chain column."""
        return join_calendar(
            self.inputs.clean("pos_lines").filter(self.scope.day_filter()), self.days
        )

    @_table
    def stores(self) -> DataFrame:
        """The redeeming stores of the chains in scope."""
        stores = till.filter_redeeming_stores(
            self.inputs.clean("stores"), self.programme
        )
        return stores.filter(col("chain_code").isin(list(self.scope.chain_codes)))

    @_table
    def scans(self) -> DataFrame:
        """The till's product scans in redeeming stores, with reconstructed ticket ids."""
        scans = till.extract_product_scans(self.pos, self.stores, self.programme)
        return (
            scans
            if self.scope.chain_days is None
            else scans.filter(self.scope.row_filter())
        )

    @_table
    def snapshot(self) -> DataFrame:
        """The deduplicated scans, flagged with the evidence for their line key."""
        return till.snapshot(self.scans)

    @_table
    def sales_digest(self) -> DataFrame:
        """The sold products and promoted line keys, computed in a single pass."""
        return materialize(reconcile.sales_digest(self.sales, self.programme))

    @_table
    def sold_products(self) -> DataFrame:
        """The products sold per chain and day, both active and inactive."""
        product_days = reconcile.aggregate_product_days(self.sales_digest)
        products = self.inputs.clean("products")
        return sales.sold_products(
            product_days, products, self.programme, is_grouped=True
        )

    @_table
    def active_products(self) -> DataFrame:
        """The products in the product master that a member bought, per chain and day."""
        return self.sold_products.filter(is_flag_set("is_active")).select(
            PRODUCT_DAY_KEY
        )

    @_table
    def inactive(self) -> KeySubset:
        """The keys of sold but inactive products, whose lines are excluded from the close."""
        return KeySubset(self.sold_products, PRODUCT_DAY_KEY, ~is_flag_set("is_active"))

    @_table
    def inactive_products(self) -> DataFrame:
        """The inactive products per chain and day."""
        return self.inactive.table

    @_table
    def active_sales(self) -> DataFrame:
        """The sales rows for active products, which are aggregated into ticket lines."""
        return sales.filter_active_products(self.sales, self.inactive)

    @_table
    def ticket_lines(self) -> DataFrame:
        """Sales and prorated points per ticket and active product."""
        return sales.ticket_lines(self.sales, self.inactive, self.programme)

    @_table
    def campaign_discounts(self) -> DataFrame:
        """The campaign discount per line key."""
        promo_filter = pushdown_code_filter(
            "promo_code", self.programme.campaign_promos, self.programme
        )
        product_filter = pushdown_code_filter(
            "product_code", self.programme.campaign_products, self.programme
        )
        return sales.campaign_discounts(
            self._sales_where(promo_filter & product_filter), self.programme
        )

    @_table
    def accrual(self) -> DataFrame:
        """The entries that award points."""
        return sales.accrual(self.ticket_lines, self.programme)

    @_table
    def key_flags(self) -> DataFrame:
        """Flags for the feeds and promotions in which each line key appears."""
        return reconcile.key_flags(
            self.sales, self.scans, self.inactive_products, self.programme
        )

    @_table
    def promoted_keys(self) -> DataFrame:
        """The line keys sold under the loyalty promotion or the campaign."""
        return reconcile.promoted_keys(self.sales_digest)

    @_table
    def line_facts(self) -> DataFrame:
        """Promotions and till measures for the line keys that have any."""
        keys = DailyKeySet(
            stack(self.promoted_keys, till.get_evidence_keys(self.scans)), LINE_KEY
        )
        return reconcile.line_facts(
            keys.table, keys.matching(self.scans), self.programme
        )

    @_table
    def enriched_lines(self) -> DataFrame:
        """All ticket lines, enriched with promotions and till measures."""
        return reconcile.enrich_lines(self.ticket_lines, self.line_facts)

    @_table
    def loyalty_keys(self) -> DailyKeySet:
        """The loyalty promotion's line keys; only these few percent of either feed can redeem."""
        return DailyKeySet(
            self.promoted_keys.filter(is_flag_set("is_loyalty_promo")), LINE_KEY
        )

    @_table
    def loyalty_scans(self) -> DataFrame:
        """The scans matching `loyalty_keys`."""
        return self.loyalty_keys.matching(self.scans)

    @_table
    def loyalty_facts(self) -> DataFrame:
        """The line facts for `loyalty_keys` only."""
        return reconcile.line_facts(
            self.loyalty_keys.table, self.loyalty_scans, self.programme
        )

    @_table
    def loyalty_lines(self) -> DataFrame:
        """The ticket lines built from only the sales matching `loyalty_keys`."""
        loyalty_sales = self.loyalty_keys.matching(self.sales)
        return sales.ticket_lines(loyalty_sales, self.inactive, self.programme)

    @_table
    def valid_lines(self) -> DataFrame:
        """The enriched lines with a confirmed loyalty promotion.

        They are materialized, because both the basis and the allocation read them.
        """
        enriched = reconcile.enrich_lines(self.loyalty_lines, self.loyalty_facts)
        with limit_scan_partition_size(self.inputs.spark):
            return materialize(enriched.filter(is_flag_set("is_valid")))

    @_table
    def control_amounts(self) -> DataFrame:
        """The warehouse's loyalty amounts in scope, with chain and store."""
        amounts = redemption.control_amounts(
            self.inputs.raw("control_sales").filter(self.scope.day_filter("day_key")),
            self.inputs.raw("dim_day"),
            self.inputs.clean("dim_store"),
            self.days,
            self.programme,
        )
        return amounts.filter(self.scope.row_filter())

    @_table
    def control_totals(self) -> DataFrame:
        """The warehouse's net loyalty discount per chain and day."""
        return redemption.control_totals(self.control_amounts)

    @_table
    def day_totals(self) -> DataFrame:
        """Valid lines, basis and control total per chain and day."""
        return redemption.day_totals(
            self.valid_lines, self.control_totals, self.programme
        )

    @_table
    def allocated_lines(self) -> DataFrame:
        """The valid lines with their allocated share of the control total."""
        return redemption.allocate_control_totals(
            self.valid_lines, self.day_totals, self.programme
        )

    @_table
    def redemption(self) -> DataFrame:
        """The entries that redeem points."""
        return redemption.redemption(self.allocated_lines, self.programme)

    @_table
    def ledger(self) -> DataFrame:
        """The union of accrual and redemption entries in the ledger schema."""
        return ledger.ledger_entries(self.accrual, self.redemption)


# Input to a predefined query: either a folder of Parquet inputs, read in full with the default
# programme, or a plan that specifies the inputs, chains, days and programme.
PlanSource = str | ClosePlan


class SharingPlan(ClosePlan):
    """A plan that computes both accrual and redemption in two passes over the sales feed.

    The second pass aggregates the lines that both depend on, and ``materializer`` caches them.
    """

    def __init__(
        self, plan: ClosePlan, materializer: Materializer = materialize
    ) -> None:
        super().__init__(plan.inputs, plan.scope, plan.programme)
        self._keep = materializer

    @_table
    def line_sums(self) -> DataFrame:
        """The sales aggregates needed for ledger entries, per ticket and product, active or not."""
        measure_cols = [
            "gross",
            "net",
            "loyalty_discount",
            "ticket_points",
            "sales_rows",
        ]
        return self._keep(
            sales.line_sums(self.sales, self.programme).select(
                *TICKET_LINE_COLUMNS, *measure_cols
            )
        )

    @_table
    def ticket_lines(self) -> DataFrame:
        return sales.filter_active_products(self.line_sums, self.inactive)

    @_table
    def loyalty_lines(self) -> DataFrame:
        """Candidate loyalty lines; `valid_lines` filters out any false positives."""
        return self.loyalty_keys.candidates(self.ticket_lines)


class PublishingPlan(SharingPlan):
    """A plan that audits its intermediate tables and writes them to a warehouse as they are built.

    Downstream steps use the stored tables instead of their sources, so each feed is read only twice.
    """

    def __init__(
        self, plan: ClosePlan, materializer: Materializer, warehouse: Warehouse
    ) -> None:
        super().__init__(plan, materializer)
        self._warehouse = warehouse
        self.audit = Audit(warehouse.spark, plan.scope.chain_codes)

    def _stored(self, name: str, table: Table, df: DataFrame) -> DataFrame:
        table.replace(self.audit.watch(name, df))
        return table.read()

    @_table
    def snapshot(self) -> DataFrame:
        return self._stored("snapshot", self._warehouse.snapshot, super().snapshot)

    @_table
    def accrual(self) -> DataFrame:
        entries = ledger.require_not_null(super().accrual, "points_accrued")
        return self._stored("accrual", self._warehouse.accrual, entries)

    @_table
    def day_totals(self) -> DataFrame:
        return self._stored(
            "day_totals", self._warehouse.day_totals, super().day_totals
        )

    @_table
    def redemption(self) -> DataFrame:
        return self._stored(
            "redemption", self._warehouse.redemption, super().redemption
        )

    @_table
    def loyalty_scans(self) -> DataFrame:
        """Candidate loyalty scans; may include false positives, which never confirm a promotion."""
        return self.loyalty_keys.candidates(
            apply_collation(self.snapshot, self.programme)
        )
