"""Full refresh of the marts, without the quality gate."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.frames import create_local_dataframe, union_all
from ordermill.functions.measures import sum_amount
from ordermill.models.marts import MARTS, derive_model
from ordermill.models.staging import Staging
from ordermill.session import map_concurrently
from ordermill.sources.store import StoreView, TableStore

# For each mart, the key to count and the amount to sum when reconciling it with its source.
_CONTROL_TOTAL_COLUMNS = {
    "dim_customers": ("customer_key", None),
    "dim_products": ("product_key", None),
    "dim_sellers": ("seller_key", None),
    "dim_geography": ("zip_code_prefix", None),
    "dim_dates": ("date_day", None),
    "dim_fx_rates": ("date_day", None),
    "fct_orders": ("order_id", "total_payment_value"),
    "fct_order_items": ("order_item_id", "gross_item_value"),
    "fct_payments": ("payment_id", "payment_value"),
}


def refresh_marts(
    staging: Staging, store: TableStore, names: Iterable[str] = MARTS
) -> StoreView:
    """Overwrite the named marts concurrently in one transaction and return the committed view."""
    with store.transaction() as transaction:
        map_concurrently(
            store.spark,
            lambda name: transaction.replace(
                MARTS[name].table, derive_model(staging, name)
            ),
            names,
        )
    return transaction


def control_totals(marts: StoreView) -> DataFrame:
    """Return the row count, distinct key count and total amount of each stored mart."""

    def select_control_columns(
        model: str, key_column: str, amount_column: str | None
    ) -> DataFrame:
        return marts.read(MARTS[model].table).selectExpr(
            f"'{model}' AS model",
            f"string({key_column}) AS key",
            f"{amount_column or 'NULL'} AS amount",
        )

    totals_df = (
        union_all(
            select_control_columns(model, *columns)
            for model, columns in _CONTROL_TOTAL_COLUMNS.items()
        )
        .groupBy("model")
        .agg(
            F.count("*").alias("row_count"),
            F.countDistinct("key").alias("distinct_keys"),
            sum_amount("amount").alias("control_total"),
        )
    )
    models_df = create_local_dataframe(
        marts.spark, [(model,) for model in _CONTROL_TOTAL_COLUMNS], "model string"
    )
    return models_df.join(totals_df, "model", "left").fillna(
        0, ["row_count", "distinct_keys"]
    )
