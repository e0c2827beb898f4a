"""Streaming upsert of exchange rates from responses that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ordermill.functions.parsing import DAY, RATE
from ordermill.operators.merge import latest_per_key, merge_by_key
from ordermill.plans.rates import LANDED_RATES, get_latest_rates, record_unusable
from ordermill.session import run_together
from ordermill.sources.store import StoreView, TableStore, Transaction
from ordermill.streaming.runner import build_batch_writer


def upsert_rates(response_stream: DataFrame, store: TableStore) -> DataStreamWriter:
    """Upsert into the rate table that the models read, keeping the latest fetched rate per date."""

    def process_batch(transaction: Transaction, responses: DataFrame) -> None:
        updates = get_latest_rates(responses)

        def merge_latest(existing: DataFrame) -> DataFrame:
            combined = existing.unionByName(updates, allowMissingColumns=True)
            return latest_per_key(combined, ["rate_date"], ["loaded_at", "fetch_id"])

        run_together(
            store.spark,
            lambda: merge_by_key(
                transaction, LANDED_RATES, updates, ["rate_date"], merge_latest
            ),
            lambda: record_unusable(transaction, responses),
        )

    return build_batch_writer(response_stream, store, "upsert_rates", process_batch)


def fetched_rates(view: StoreView) -> DataFrame:
    """Return the stored rates as typed columns, with the fetch ID and time of each response."""
    return view.read(LANDED_RATES).selectExpr(
        f"{DAY.sql('rate_date')} AS rate_date",
        f"{RATE.sql('rate')} AS brl_per_usd",
        "fetch_id",
        "loaded_at AS fetched_at",
    )
