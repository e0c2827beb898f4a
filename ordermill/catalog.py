"""Registry of built-in queries and SQL view registration for warehouse tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordermill.analytics import queries as analytics
from ordermill.learning import queries as learning
from ordermill.models import queries as models
from ordermill.models.staging import STAGING_MODELS, get_raw_table_name, stage
from ordermill.models.status_history import EXTRACT_HISTORY, ORDER_STATUS_SNAPSHOT
from ordermill.plans import queries as plans
from ordermill.quality import queries as quality
from ordermill.sources.warehouse import Warehouse

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (models, plans, quality, analytics, learning)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def register_views(warehouse: Warehouse) -> list[str]:
    """Register every stored table and staging model as a temporary view of the same name.

    The views reflect the warehouse's published state at call time. Returns the view names.
    """
    layers = {name: store.view() for name, store in warehouse.layers.items()}
    views = {
        table.name: layer.read(table)
        for layer in layers.values()
        for table in layer.tables()
    }
    for model in STAGING_MODELS:
        if get_raw_table_name(model) in views:
            views[model] = stage(model, views[get_raw_table_name(model)])
    for history in (ORDER_STATUS_SNAPSHOT, EXTRACT_HISTORY):
        if history.table in layers["snapshots"]:
            views[history.name] = history.read(layers["snapshots"])

    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)
