"""Incremental loads of the exchange rate table from FX API responses."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.domain import BASE_CURRENCY, QUOTE_CURRENCY
from ordermill.frames import union_all
from ordermill.functions.parsing import DAY, RATE, TEXT
from ordermill.operators.merge import latest_per_key, upsert
from ordermill.session import run_together
from ordermill.sources.rate_responses import parse_rates, unusable_responses
from ordermill.sources.store import Table, TableStore, Transaction

log = logging.getLogger(__name__)

LANDED_RATES = Table("raw_fx_rates")
UNUSABLE_RESPONSES = Table("unusable_fx_responses")

# Sort orders for deduplicating rates; the last record for each date is kept.
FETCH_ORDER = ("fetched_at", "fetch_id", "entry_number")
REQUEST_ORDER = ("requested_from", *FETCH_ORDER)


def import_rates(store: TableStore, rates: DataFrame) -> None:
    """Seed the rate table from existing raw rates, keeping the latest row per valid date."""
    df = rates.withColumn("rate_date", DAY.read("rate_date").cast("string"))
    store.replace(
        LANDED_RATES,
        latest_per_key(df.dropna(subset="rate_date"), ["rate_date"], ["loaded_at"]),
    )


def day_responses(responses: DataFrame, start: date, end: date) -> DataFrame:
    """Filter responses to single-day requests for dates from `start` to `end`, inclusive."""
    requested_day = DAY.read("requested_from")
    df = responses.where(
        (F.col("request_kind") == "day") & requested_day.between(start, end)
    )
    return df.withColumn("requested_from", requested_day.cast("string"))


def record_unusable(transaction: Transaction, responses: DataFrame) -> int:
    """Quarantine responses with no usable rate for manual refetching, and return their count."""
    unusable = unusable_responses(responses)
    count = unusable.count()
    if count:
        log.warning(
            "%d rate responses are unusable; see %s", count, UNUSABLE_RESPONSES.name
        )
        upsert(transaction, UNUSABLE_RESPONSES, unusable, ["fetch_id"])
    return count


def get_latest_rates(
    responses: DataFrame, order: Sequence[str] = FETCH_ORDER
) -> DataFrame:
    """Return the latest rate for each date, in the schema of the stored rate table."""
    return latest_per_key(parse_rates(responses), ["rate_date"], order).select(
        F.col("rate_date").cast("string"),
        F.lit(BASE_CURRENCY).alias("base_currency"),
        F.lit(QUOTE_CURRENCY).alias("quote_currency"),
        "rate",
        F.col("fetched_at").alias("loaded_at"),
        "fetch_id",
    )


def load_rates(
    store: TableStore, responses: DataFrame, order: Sequence[str] = FETCH_ORDER
) -> int:
    """Upsert rates from day or range responses by date; return the number of unusable responses.

    Rates are keyed on the date in the response body, so a weekend request updates Friday's rate.
    Stored dates that appear in no response are unchanged.
    """
    latest_rates = get_latest_rates(responses, order)
    with store.transaction() as transaction:
        _, unusable_count = run_together(
            store.spark,
            lambda: upsert(transaction, LANDED_RATES, latest_rates, ["rate_date"]),
            lambda: record_unusable(transaction, responses),
        )
    return unusable_count


def revised_rates(rates: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the staged rates with the responses upserted, without writing anything."""
    latest_rates = latest_per_key(parse_rates(responses), ["rate_date"], FETCH_ORDER)
    unchanged = rates.join(latest_rates, "rate_date", "left_anti")
    return union_all(
        df.select("rate_date", "brl_per_usd") for df in (unchanged, latest_rates)
    )


def stored_rates(store: TableStore) -> DataFrame:
    """Read the stored rates as typed columns, with their load timestamps."""
    return store.read(LANDED_RATES).select(
        DAY.read("rate_date").alias("rate_date"),
        TEXT.read("base_currency").alias("base_currency"),
        TEXT.read("quote_currency").alias("quote_currency"),
        RATE.read("rate").alias("brl_per_usd"),
        "loaded_at",
    )
