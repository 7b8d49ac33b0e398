"""Registry of built-in queries by name. Each takes a SparkSession and an input folder or plan."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillpoints.analytics import queries as analytics
from tillpoints.models import queries as models
from tillpoints.plans import queries as close
from tillpoints.plans import step_queries as steps
from tillpoints.plans.close_plan import PlanSource
from tillpoints.quality import queries as quality
from tillpoints.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, PlanSource], DataFrame]] = {
    name: function
    for module in (close, steps, quality, analytics, models, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
