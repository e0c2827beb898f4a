"""Registry of streaming jobs, each wired to its raw input tables and target warehouse layer."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ordermill.models.staging import Staging
from ordermill.sources.raw import LandedSource
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming import orders, payments, rates, reviews, statuses

# Maps a raw table name to its streaming DataFrame.
type Arrivals = Callable[[str], DataFrame]


def live_staging(warehouse: Warehouse) -> Staging:
    """Return staging models that reread the raw layer on each use, so batches see current data."""
    return Staging(
        warehouse.spark,
        lambda table_name: LandedSource(warehouse.raw.view())(table_name),
    )


STREAM_JOBS: dict[str, Callable[[Arrivals, Warehouse], DataStreamWriter]] = {
    "land-orders": lambda read_stream, warehouse: orders.land_orders(
        read_stream("raw_orders"), warehouse.raw
    ),
    "rates": lambda read_stream, warehouse: rates.upsert_rates(
        read_stream("raw_fx_responses"), warehouse.raw
    ),
    "line-fact": lambda read_stream, warehouse: orders.extend_line_fact(
        read_stream("raw_order_items"), live_staging(warehouse), warehouse.marts
    ),
    "daily-gmv": lambda read_stream, warehouse: payments.track_daily_gmv(
        read_stream("raw_order_payments"), live_staging(warehouse), warehouse.marts
    ),
    "review-matches": lambda read_stream, warehouse: reviews.match_reviews(
        read_stream("raw_orders"), read_stream("raw_order_reviews"), warehouse.marts
    ),
    "payment-checks": lambda read_stream, warehouse: payments.monitor_payments(
        read_stream("raw_order_payments"), live_staging(warehouse), warehouse.audit
    ),
    "current-status": lambda read_stream, warehouse: statuses.track_current_status(
        read_stream("raw_order_extracts"), warehouse.snapshots
    ),
    "status-changes": lambda read_stream, warehouse: statuses.emit_status_changes(
        read_stream("raw_order_extracts"), warehouse.snapshots
    ),
    "status-counts": lambda read_stream, warehouse: statuses.count_daily_statuses(
        read_stream("raw_order_extracts"), warehouse.snapshots
    ),
}
