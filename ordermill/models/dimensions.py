"""The six dimension tables of the star schema, built from staging models."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.domain import CALENDAR_END, CALENDAR_START
from ordermill.functions.keys import surrogate_key
from ordermill.models.intermediate import with_translated_category
from ordermill.operators.asof import forward_fill

AXES = ("latitude", "longitude")


def dim_customers(customers: DataFrame) -> DataFrame:
    """Return one row per unique customer; the source creates a new account for every order.

    Duplicate accounts are counted once. State and city are each the maximum across the
    customer's accounts, computed independently.
    """
    unique_customers = customers.groupBy("customer_unique_id").agg(
        F.countDistinct("customer_id").alias("order_account_count"),
        F.max("state").alias("customer_state"),
        F.max("city").alias("customer_city"),
    )
    return unique_customers.select(
        "customer_unique_id",
        surrogate_key("customer_unique_id").alias("customer_key"),
        "order_account_count",
        "customer_state",
        "customer_city",
    )


def dim_products(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Return all products, including unsold ones, with English category names where available."""
    return with_translated_category(products, translations).select(
        "product_id",
        surrogate_key("product_id").alias("product_key"),
        "product_category",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
        "product_photos_qty",
    )


def dim_sellers(sellers: DataFrame) -> DataFrame:
    """Return all seller records. Duplicates are kept so data quality checks can report them."""
    return sellers.select(
        "seller_id",
        surrogate_key("seller_id").alias("seller_key"),
        F.col("state").alias("seller_state"),
        F.col("city").alias("seller_city"),
        "zip_code_prefix",
    )


def dim_geography(points: DataFrame) -> DataFrame:
    """Aggregate geolocation points into one row per zip code prefix, with mean coordinates.

    `max` on strings forces a sort-based aggregation. Since `points` is the largest table, it is
    first hash-aggregated by prefix, state and city, so only the partial sums are sorted.
    """
    partial_sums = points.groupBy("zip_code_prefix", "state", "city").agg(
        *_coordinate_sums()
    )
    prefix_sums = partial_sums.groupBy("zip_code_prefix").agg(
        F.max("state").alias("state"),
        F.max("city").alias("city"),
        *(
            F.sum(name).alias(name)
            for name in partial_sums.columns
            if name.startswith(AXES)
        ),
    )
    return prefix_sums.select("zip_code_prefix", "state", "city", *_coordinate_means())


def prefix_positions(points: DataFrame) -> DataFrame:
    """Return the same coordinates as `dim_geography`, without reading state and city."""
    prefix_sums = points.groupBy("zip_code_prefix").agg(*_coordinate_sums())
    return prefix_sums.select("zip_code_prefix", *_coordinate_means())


def _coordinate_sums() -> list[Column]:
    """Sum the coordinates as decimals, so the mean does not depend on row order."""
    return [
        F.expr(f"{agg}({axis}) AS {axis}_{agg}")
        for axis in AXES
        for agg in ("sum", "count")
    ]


def _coordinate_means() -> list[Column]:
    return [
        F.expr(f"try_divide(double({axis}_sum), {axis}_count) AS {axis}")
        for axis in AXES
    ]


def dim_dates(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Return one row per date from `start` to `end`, inclusive. `day_of_week` is 0 for Sunday."""
    offsets = spark.range(0, (end - start).days + 1, numPartitions=1)
    return offsets.selectExpr(
        f"date_add(DATE '{start}', int(id)) AS date_day"
    ).selectExpr(
        "date_day",
        "year(date_day) AS year",
        "quarter(date_day) AS quarter",
        "month(date_day) AS month",
        "day(date_day) AS day_of_month",
        "dayofweek(date_day) - 1 AS day_of_week",
        "date_format(date_day, 'EEEE') AS day_name",
        "weekday(date_day) >= 5 AS is_weekend",
    )


def deduplicate_rates(rates: DataFrame) -> DataFrame:
    """Return the maximum rate for each non-null date."""
    dated_rates = rates.where("rate_date IS NOT NULL")
    return dated_rates.groupBy("rate_date").agg(
        F.max("brl_per_usd").alias("brl_per_usd")
    )


def dim_fx_rates(rates: DataFrame, dates: DataFrame) -> DataFrame:
    """Forward-fill business-day rates over weekends, holidays and gaps in the feed."""
    published_rates = deduplicate_rates(rates).withColumnRenamed(
        "rate_date", "date_day"
    )
    return forward_fill(dates, published_rates, "date_day")
