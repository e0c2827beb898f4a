"""Registry of the star schema's tables and their upstream dependencies."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ordermill.models import dimensions, facts
from ordermill.models.staging import STAGING_MODELS, Staging
from ordermill.sources.store import Table

type ModelLookup = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Mart:
    """A materialized model. `definition` takes its parents in order, or the session if none."""

    table: Table
    definition: Callable[..., DataFrame]
    parents: tuple[str, ...] = ()

    def rows(self, spark: SparkSession, get_model: ModelLookup) -> DataFrame:
        """Build the mart's DataFrame, resolving each parent with `get_model`."""
        if not self.parents:
            return self.definition(spark)
        return self.definition(*map(get_model, self.parents))


DAILY_RATES = Table("dim_fx_rates")
ORDER_FACT = Table("fct_orders", partition_by="order_date")
LINE_FACT = Table("fct_order_items", partition_by="order_date")

# Listed in dependency order: every mart comes after the marts it reads.
MARTS = {
    mart.table.name: mart
    for mart in (
        Mart(Table("dim_customers"), dimensions.dim_customers, ("stg_customers",)),
        Mart(
            Table("dim_products"),
            dimensions.dim_products,
            ("stg_products", "stg_category_translation"),
        ),
        Mart(Table("dim_sellers"), dimensions.dim_sellers, ("stg_sellers",)),
        Mart(Table("dim_geography"), dimensions.dim_geography, ("stg_geolocation",)),
        Mart(Table("dim_dates"), dimensions.dim_dates),
        Mart(DAILY_RATES, dimensions.dim_fx_rates, ("stg_fx_rates", "dim_dates")),
        Mart(
            ORDER_FACT,
            facts.fct_orders,
            (
                "stg_orders",
                "stg_customers",
                "stg_order_items",
                "stg_order_payments",
                "stg_order_reviews",
                "dim_fx_rates",
            ),
        ),
        Mart(
            LINE_FACT,
            facts.fct_order_items,
            (
                "stg_order_items",
                "stg_products",
                "stg_category_translation",
                "stg_orders",
            ),
        ),
        Mart(Table("fct_payments"), facts.fct_payments, ("stg_order_payments",)),
    )
}


def derive_model(staging: Staging, model_name: str) -> DataFrame:
    """Return a staging model or mart as one lazy plan over the raw tables."""
    if model_name in STAGING_MODELS:
        return staging[model_name]
    return MARTS[model_name].rows(
        staging.spark, lambda parent: derive_model(staging, parent)
    )
