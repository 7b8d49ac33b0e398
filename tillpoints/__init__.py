"""Loyalty-points accounting for retail chains, on Spark."""

from tillpoints.plans.backfill import Backfill, MonthlyBackfill
from tillpoints.plans.close import close_days
from tillpoints.plans.close_plan import ClosePlan
from tillpoints.plans.line_store import LineStore
from tillpoints.plans.trace import trace_tickets
from tillpoints.programme import Chain, Programme
from tillpoints.scope import Scope
from tillpoints.session import build_session, local_session
from tillpoints.sources.inputs import Inputs, Source
from tillpoints.sources.intake import Intake
from tillpoints.sources.store_feed import StoreFeed
from tillpoints.sources.tables import Warehouse

__all__ = [
    "Backfill",
    "Chain",
    "ClosePlan",
    "Inputs",
    "Intake",
    "LineStore",
    "MonthlyBackfill",
    "Programme",
    "Scope",
    "Source",
    "StoreFeed",
    "Warehouse",
    "build_session",
    "close_days",
    "local_session",
    "trace_tickets",
]
