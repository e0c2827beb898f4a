"""Gross merchandise value (GMV) by date, state, category, currency and payment type."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.measures import (
    TOTAL_TYPE,
    coalesce_zero,
    safe_divide,
    sum_amount,
)
from ordermill.functions.times import day_of, month_of
from ordermill.models.dimensions import deduplicate_rates
from ordermill.models.intermediate import with_daily_rate
from ordermill.operators.asof import forward_fill
from ordermill.operators.joins import lookup_join


def monthly_sales(daily_sales: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Roll up daily sales by month, in BRL and in USD converted at the daily exchange rate."""
    return (
        with_daily_rate(daily_sales, daily_rates)
        .groupBy(
            month_of("order_date").alias("month"), "customer_state", "product_category"
        )
        .agg(
            F.sum("line_count").alias("line_count"),
            sum_amount("gmv").alias("gmv_brl"),
            F.sum(safe_divide(F.col("gmv"), F.col("brl_per_usd"))).alias("gmv_usd"),
        )
    )


def gmv_calendar(orders_with_payments: DataFrame, dates: DataFrame) -> DataFrame:
    """Return order count and GMV per calendar day, with rolling 7-day and year-to-date GMV."""
    sales = orders_with_payments.groupBy(day_of("purchased_at").alias("date_day")).agg(
        F.count("*").alias("order_count"),
        sum_amount("total_payment_value").alias("gmv"),
    )
    daily_totals = dates.join(sales, "date_day", "left").withColumns(
        {
            "order_count": F.coalesce("order_count", F.lit(0)),
            "gmv": coalesce_zero("gmv"),
        }
    )
    # Both windows process only one row per calendar day.
    rolling_7d_window = Window.orderBy("date_day").rowsBetween(-6, 0)
    ytd_window = Window.partitionBy("year").orderBy("date_day")
    return daily_totals.select(
        "date_day",
        "is_weekend",
        "order_count",
        "gmv",
        F.sum("gmv").over(rolling_7d_window).cast(TOTAL_TYPE).alias("gmv_7d"),
        F.sum("gmv").over(ytd_window).cast(TOTAL_TYPE).alias("gmv_ytd"),
    )


def revenue_subtotals(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute a cube of line count, distinct orders and revenue over year, state and category.

    An order has one year and one state, so order counts are additive across both. Totals across
    categories count each order only under its first category. This lets the cube run on a small
    pre-aggregated input instead of expanding every line into eight grouping sets.
    """
    order_categories = lines.groupBy("order_id", "product_category").agg(
        F.count("*").alias("lines"), sum_amount("gross_item_value").alias("revenue")
    )
    # Each order now has at most one row per category, so the window and join have no hot keys.
    category_rank = F.row_number().over(
        Window.partitionBy("order_id").orderBy("product_category")
    )
    order_dims = orders.select(
        "order_id", F.year("purchased_at").alias("year"), "customer_state"
    )
    pre_aggregated = (
        order_categories.withColumn("place", category_rank)
        .join(order_dims, "order_id", "left")
        .groupBy("year", "customer_state", "product_category")
        .agg(
            F.sum("lines").alias("lines"),
            F.count("order_id").alias("orders"),
            F.expr("count_if(place = 1 AND order_id IS NOT NULL) AS first_orders"),
            sum_amount("revenue").alias("revenue"),
        )
    )
    cube = pre_aggregated.cube("year", "customer_state", "product_category").agg(
        F.grouping_id().cast("int").alias("total_level"),
        F.sum("lines").alias("line_count"),
        F.expr(
            "if(grouping(product_category) = 1, sum(first_orders), sum(orders)) AS order_count"
        ),
        sum_amount("revenue").alias("revenue"),
    )
    return cube.select(
        "total_level", *(name for name in cube.columns if name != "total_level")
    )


def payment_mix(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each payment type's share of value and average installments by purchase month."""
    by_order = payments.groupBy("order_id", "payment_type").agg(
        F.count("*").alias("payments"),
        sum_amount("payment_value").alias("paid"),
        F.sum("payment_installments").alias("installments"),
        F.count("payment_installments").alias("with_installments"),
    )
    order_months = orders.select(
        "order_id", month_of("purchased_at").alias("month")
    ).dropna()
    by_month = (
        lookup_join(by_order, order_months, "order_id")
        .groupBy("month", "payment_type")
        .agg(
            F.sum("payments").alias("payment_count"),
            F.count("*").alias("order_count"),
            coalesce_zero(sum_amount("paid")).alias("total_value"),
            F.expr(
                "try_divide(sum(installments), sum(with_installments)) AS avg_installments"
            ),
        )
    )
    month_total = F.sum("total_value").over(Window.partitionBy("month"))
    return by_month.select(
        "month",
        "payment_type",
        "payment_count",
        "order_count",
        "total_value",
        safe_divide(F.col("total_value"), month_total).alias("value_share"),
        "avg_installments",
    )


def rate_intervals(rates: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each exchange rate's validity interval and the number of orders placed within it.

    Orders are pre-aggregated by day, so the as-of lookup processes one row per date.
    """
    deduped = deduplicate_rates(rates)
    daily = orders.groupBy(day_of("purchased_at").alias("day")).count().dropna()
    rate_dates = forward_fill(
        daily, deduped.selectExpr("rate_date AS day", "rate_date"), "day"
    )
    counts = (
        daily.join(rate_dates, "day")
        .groupBy("rate_date")
        .agg(F.sum("count").alias("orders"))
    )

    next_date = F.lead("rate_date").over(Window.orderBy("rate_date"))
    intervals = deduped.withColumn("next_rate_date", next_date)
    return intervals.join(counts, "rate_date", "left").selectExpr(
        "rate_date",
        "next_rate_date",
        "brl_per_usd",
        "datediff(next_rate_date, rate_date) AS days_in_force",
        "coalesce(orders, 0) AS order_count",
    )


def usd_restatement(
    orders: DataFrame, booked_fx: DataFrame, revised_fx: DataFrame
) -> DataFrame:
    """Convert each month's payments to USD at both the booked and the revised daily rates."""
    daily_totals = orders.groupBy("order_date").agg(
        F.count("*").alias("orders"), sum_amount("total_payment_value").alias("gmv")
    )
    booked = with_daily_rate(daily_totals, booked_fx).withColumnRenamed(
        "brl_per_usd", "booked_rate"
    )
    return (
        with_daily_rate(booked, revised_fx)
        .groupBy(month_of("order_date").alias("month"))
        .agg(
            F.sum("orders").alias("order_count"),
            F.expr(
                "sum(if(booked_rate <=> brl_per_usd, 0, orders)) AS repriced_orders"
            ),
            F.sum(safe_divide(F.col("gmv"), F.col("booked_rate"))).alias("booked_usd"),
            F.sum(safe_divide(F.col("gmv"), F.col("brl_per_usd"))).alias(
                "restated_usd"
            ),
        )
    )
