"""Registry of the library's batch queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from matchlake.plans.market import queries as market
from matchlake.plans.models import queries as models
from matchlake.plans.names import queries as names
from matchlake.plans.quality import queries as quality
from matchlake.plans.results import queries as results
from matchlake.plans.warehouse import queries as warehouse

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (warehouse, quality, names, results, market, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
