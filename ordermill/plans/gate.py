"""Model builds with a data quality gate: a failed check blocks only downstream models."""

import logging
from collections.abc import Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from functools import cache

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ordermill.frames import create_local_dataframe
from ordermill.functions.times import timestamp_ntz_literal, utc_now
from ordermill.models.marts import LINE_FACT, MARTS
from ordermill.models.staging import STAGING_MODELS, Staging, get_raw_table_name
from ordermill.models.status_history import ORDER_STATUS_SNAPSHOT
from ordermill.plans.incremental import load_line_fact
from ordermill.plans.retry import DEFAULT_RETRY, RetryPolicy
from ordermill.quality.checks import (
    FAIL,
    PASS,
    RESULT_SCHEMA,
    WARN,
    Suite,
    evaluate,
    row_check,
)
from ordermill.quality.suites import ALL_CHECKS
from ordermill.session import CONCURRENT_JOBS, in_job_context
from ordermill.sources.store import Table
from ordermill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SKIPPED = "skipped"
CHECK_RESULTS = Table("check_results", partition_by="run_date")

# In topological order: each model follows its parents and the models that its checks read.
PARENTS = {
    **dict.fromkeys(STAGING_MODELS, ()),
    **{name: mart.parents for name, mart in MARTS.items()},
    ORDER_STATUS_SNAPSHOT.name: ("stg_orders",),
}

# Every row fails this check, which yields the row count in the same job as the other checks.
_ROW_COUNT_CHECK = row_check("rows", "*", lambda _: F.lit(True))


@dataclass(frozen=True)
class ModelResult:
    """The result of building and checking a model. Skipped models have no row count."""

    model: str
    row_count: int | None = None
    results: tuple[Row, ...] = ()

    @property
    def status(self) -> str:
        """'skipped', or the most severe status among the model's checks."""
        if self.row_count is None:
            return SKIPPED
        statuses = {result.status for result in self.results}
        return FAIL if FAIL in statuses else WARN if WARN in statuses else PASS

    @property
    def failed_checks(self) -> int | None:
        """The number of failed checks, or None if the model was skipped."""
        if self.row_count is None:
            return None
        return sum(result.status == FAIL for result in self.results)


class _MemoizedStaging(Staging):
    """Memoizes each model's DataFrame to avoid repeated partition listing. No data is cached."""

    def __init__(self, staging: Staging) -> None:
        super().__init__(staging.spark, staging.raw)
        self._open = cache(lambda model: staging[model])

    def __getitem__(self, model: str) -> DataFrame:
        return self._open(model)


@dataclass(frozen=True)
class _ModelBuilder:
    staging: Staging
    warehouse: Warehouse
    suite: Suite
    as_of: datetime
    full_refresh: bool
    raw_counts: Mapping[str, int]

    def read(self, model: str) -> DataFrame:
        if model in MARTS:
            return self.warehouse.marts.read(MARTS[model].table)
        if model == ORDER_STATUS_SNAPSHOT.name:
            return ORDER_STATUS_SNAPSHOT.read(self.warehouse.snapshots.view())
        return self.staging[model]

    def store(self, model: str) -> None:
        if model == LINE_FACT.name and not self.full_refresh:
            load_line_fact(self.staging, self.warehouse.marts)
        elif model in MARTS:
            mart = MARTS[model]
            with self.warehouse.marts.transaction() as transaction:
                transaction.replace(
                    mart.table, mart.rows(self.staging.spark, self.read)
                )
        elif model == ORDER_STATUS_SNAPSHOT.name:
            orders = self.staging.orders
            ORDER_STATUS_SNAPSHOT.take_snapshot(
                self.warehouse.snapshots, orders, self.as_of
            )

    def check(self, model: str) -> ModelResult:
        if not self.suite.get(model) and get_raw_table_name(model) in self.raw_counts:
            return ModelResult(model, self.raw_counts[get_raw_table_name(model)])
        checks = (*self.suite.get(model, ()), _ROW_COUNT_CHECK)
        results = evaluate({model: checks}, self.read).collect()
        count_row = next(
            result for result in results if result.check_name == _ROW_COUNT_CHECK.name
        )
        results.remove(count_row)
        return ModelResult(model, count_row.failures, tuple(results))


def build_models(
    staging: Staging,
    warehouse: Warehouse,
    *,
    suite: Suite = ALL_CHECKS,
    day: date | None = None,
    run_at: datetime | None = None,
    retry: RetryPolicy = DEFAULT_RETRY,
    full_refresh: bool = False,
    raw_counts: Mapping[str, int] | None = None,
) -> list[ModelResult]:
    """Build and check all models, each as soon as its parents have passed or warned.

    A model that fails a check stays stored for inspection; downstream models keep their existing
    data. All check results are appended to the audit layer under `run_at`. The status snapshot is
    taken as of the end of the logical `day`, or `run_at` if no day is given. If a model cannot
    be built even after retries, the other branches finish before the error is raised. The line
    fact is loaded incrementally unless `full_refresh` is set.

    `raw_counts` holds the row counts of newly ingested raw tables. Staging preserves row counts,
    so the corresponding staging models are scanned only if they have checks.
    """
    spark = warehouse.spark
    run_at = run_at or utc_now()
    as_of = datetime.combine(day + timedelta(1), time.min) if day else run_at
    builder = _ModelBuilder(
        _MemoizedStaging(staging),
        warehouse,
        suite,
        as_of,
        full_refresh,
        raw_counts or {},
    )
    futures: dict[str, Future[ModelResult]] = {}

    def wait_for_status(model: str) -> str:
        return futures[model].result().status

    def run_model(model: str) -> ModelResult:
        check_deps = [dep for check in suite.get(model, ()) for dep in check.needs]
        blocked = any(
            wait_for_status(parent) in (FAIL, SKIPPED) for parent in PARENTS[model]
        )
        if blocked or SKIPPED in map(wait_for_status, check_deps):
            return ModelResult(model)
        retry.run(f"building {model}", lambda: builder.store(model))
        return retry.run(f"checking {model}", lambda: builder.check(model))

    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        for model in PARENTS:
            futures[model] = pool.submit(in_job_context(spark, run_model), model)

    finished = [
        future.result() for future in futures.values() if not future.exception()
    ]
    for outcome in finished:
        log.info("%s: %s", outcome.model, outcome.status)
    _save_check_results(warehouse, run_at, finished)
    return [future.result() for future in futures.values()]


def _save_check_results(
    warehouse: Warehouse, run_at: datetime, outcomes: list[ModelResult]
) -> None:
    results = [result for outcome in outcomes for result in outcome.results]
    run_ts = timestamp_ntz_literal(run_at)
    df = create_local_dataframe(warehouse.spark, results, RESULT_SCHEMA)
    with warehouse.audit.transaction() as transaction:
        transaction.append(
            CHECK_RESULTS,
            df.withColumns({"run_at": run_ts, "run_date": run_ts.cast("date")}),
        )


def build_report(spark: SparkSession, outcomes: list[ModelResult]) -> DataFrame:
    """Return one row per model with its status, row count and number of failed checks."""
    return create_local_dataframe(
        spark,
        [(res.model, res.status, res.row_count, res.failed_checks) for res in outcomes],
        "model string, status string, row_count bigint, failed_checks bigint",
    )
