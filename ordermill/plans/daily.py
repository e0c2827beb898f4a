"""Daily pipeline: ingest one logical date, then build and check every model."""

from datetime import date, datetime

from ordermill.models.staging import Staging
from ordermill.plans.gate import ModelResult, build_models
from ordermill.plans.landing import load_order_days, load_reference_tables
from ordermill.plans.rates import day_responses, load_rates
from ordermill.plans.retry import DEFAULT_RETRY, RetryPolicy
from ordermill.session import map_concurrently
from ordermill.sources.raw import RawSource
from ordermill.sources.warehouse import Warehouse


def run_day(
    source: RawSource,
    warehouse: Warehouse,
    day: date,
    *,
    run_at: datetime | None = None,
    retry: RetryPolicy = DEFAULT_RETRY,
) -> list[ModelResult]:
    """Refresh the reference tables, ingest the day's orders and rate, and run the gated build.

    Models are built from all data ingested so far. Rerunning a day is safe.
    """
    raw = warehouse.raw
    tasks = {
        "loading reference tables": lambda: load_reference_tables(source, raw),
        f"loading the orders of {day}": lambda: load_order_days(source, raw, [day]),
        f"loading the rate of {day}": lambda: load_rates(
            raw, day_responses(source("raw_fx_responses"), day, day)
        ),
    }
    counts, *_ = map_concurrently(
        warehouse.spark, lambda name: retry.run(name, tasks[name]), tasks
    )
    return build_models(
        Staging.landed(raw),
        warehouse,
        day=day,
        run_at=run_at,
        retry=retry,
        raw_counts=counts,
    )
