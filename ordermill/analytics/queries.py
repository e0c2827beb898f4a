"""Dashboard card and report queries. Each reads only the raw tables and columns it needs.

`data_dir` is a directory of raw Parquet tables or a warehouse root.
"""

from pyspark.sql import DataFrame, SparkSession

from ordermill.analytics import (
    cards,
    customers,
    delivery,
    places,
    products,
    revenue,
    sellers,
    status,
)
from ordermill.models.dimensions import (
    dim_customers,
    dim_dates,
    dim_fx_rates,
    prefix_positions,
)
from ordermill.models.intermediate import (
    daily_sales,
    orders_enriched,
    product_sales,
    lines_with_value_and_category,
    with_account,
    with_delivery_timing,
    with_line_totals,
    with_order_date,
    with_payment_totals,
    with_review_score,
)
from ordermill.models.marts import derive_model
from ordermill.models.staging import Staging
from ordermill.models.status_history import read_status_versions
from ordermill.plans.rates import revised_rates
from ordermill.plans.refresh import refresh_marts
from ordermill.sources.warehouse import Warehouse


def _paid_orders(staging: Staging) -> DataFrame:
    return with_payment_totals(with_order_date(staging.orders), staging.payments)


def _buyer_orders(staging: Staging) -> DataFrame:
    return with_account(staging.orders, staging.customers)


def _valued_lines(staging: Staging) -> DataFrame:
    return lines_with_value_and_category(
        staging.lines, staging.products, staging.translations
    )


def card_total_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total order count."""
    return cards.total_orders(Staging.open(spark, data_dir).orders)


def card_total_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross merchandise value (GMV): total order payments, rounded to whole BRL."""
    return cards.total_gmv(_paid_orders(Staging.open(spark, data_dir)))


def card_monthly_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GMV by purchase month."""
    return cards.monthly_gmv(_paid_orders(Staging.open(spark, data_dir)))


def card_orders_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 12 customer states by order count."""
    staging = Staging.open(spark, data_dir)
    return cards.top_states_by_orders(
        customers.orders_by_account(staging.orders, staging.customers)
    )


def card_delivery_by_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average delivery days per review score."""
    staging = Staging.open(spark, data_dir)
    orders = with_delivery_timing(staging.orders)
    return cards.delivery_by_review(with_review_score(orders, staging.reviews))


def card_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 12 product categories by revenue."""
    staging = Staging.open(spark, data_dir)
    sales = product_sales(staging.lines, staging.products, staging.translations)
    return cards.top_categories(sales)


def card_fx_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly average of the daily USD/BRL exchange rate."""
    return cards.fx_monthly(derive_model(Staging.open(spark, data_dir), "dim_fx_rates"))


def dashboard_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh the dashboard's marts and compute all seven cards from them."""
    staging = Staging.open(spark, data_dir)
    marts = Warehouse.open(spark, warehouse_dir).marts
    return cards.dashboard(refresh_marts(staging, marts, cards.DASHBOARD_MARTS))


def gmv_by_category_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order line GMV in BRL and USD by month, customer state and category."""
    staging = Staging.open(spark, data_dir)
    sales = daily_sales(_valued_lines(staging), _buyer_orders(staging))
    return revenue.monthly_sales(sales, derive_model(staging, "dim_fx_rates"))


def daily_gmv_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and GMV per calendar day, with rolling 7-day and year-to-date GMV."""
    return revenue.gmv_calendar(
        _paid_orders(Staging.open(spark, data_dir)), dim_dates(spark)
    )


def gmv_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and distinct orders for every combination of year, state and category."""
    staging = Staging.open(spark, data_dir)
    return revenue.revenue_subtotals(_valued_lines(staging), _buyer_orders(staging))


def payment_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment type's monthly share of payment value and average installments."""
    staging = Staging.open(spark, data_dir)
    return revenue.payment_mix(staging.payments, staging.orders)


def fx_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exchange rate's validity interval and order count, exposing feed gaps."""
    staging = Staging.open(spark, data_dir)
    return revenue.rate_intervals(staging.rates, staging.orders)


def gmv_usd_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how monthly USD GMV would change if the fetched rates replaced the stored rates."""
    staging = Staging.open(spark, data_dir)
    dates = dim_dates(spark)
    revised = revised_rates(staging.rates, staging.raw("raw_fx_responses"))
    return revenue.usd_restatement(
        _paid_orders(staging),
        dim_fx_rates(staging.rates, dates),
        dim_fx_rates(revised, dates),
    )


def order_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly delivery time by stage: approval, carrier handover and transit."""
    return delivery.stage_durations(Staging.open(spark, data_dir).orders)


def delivery_vs_estimate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and estimated delivery dates by customer state."""
    staging = Staging.open(spark, data_dir)
    return delivery.versus_estimate_by_state(
        orders_enriched(staging.orders, staging.customers)
    )


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 delivery days by customer state."""
    staging = Staging.open(spark, data_dir)
    return delivery.percentiles_by_state(
        orders_enriched(staging.orders, staging.customers)
    )


def review_delay_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate review scores with delay, delivery time, freight and basket size."""
    staging = Staging.open(spark, data_dir)
    orders = with_line_totals(with_delivery_timing(staging.orders), staging.lines)
    return delivery.review_correlations(with_review_score(orders, staging.reviews))


def delivery_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average freight and delivery days by seller-to-customer distance."""
    staging = Staging.open(spark, data_dir)
    orders = with_delivery_timing(_buyer_orders(staging))
    geography = prefix_positions(staging.geolocation)
    return delivery.delivery_metrics_by_distance(
        staging.lines, orders, staging.sellers, geography
    )


def repeat_customer_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of customers with more than one order account."""
    return customers.repeat_rate(dim_customers(Staging.open(spark, data_dir).customers))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention for each first-purchase-month cohort."""
    return customers.cohort_retention(_buyer_orders(Staging.open(spark, data_dir)))


def customer_purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's orders and add days since the previous order and cumulative spend."""
    staging = Staging.open(spark, data_dir)
    return customers.purchase_history(_buyer_orders(staging), staging.payments)


def approx_customers_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers by month and state, with deduplicated totals."""
    return customers.buyers_by_state_month(_buyer_orders(Staging.open(spark, data_dir)))


def seller_on_time_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's on-time delivery rate."""
    staging = Staging.open(spark, data_dir)
    return sellers.on_time_rate(staging.lines, with_delivery_timing(staging.orders))


def seller_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's monthly revenue, rank, late shipments and average review score."""
    staging = Staging.open(spark, data_dir)
    orders = with_review_score(staging.orders, staging.reviews)
    return sellers.monthly_scorecard(staging.lines, orders)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top 12 products by revenue, with their share of its total."""
    staging = Staging.open(spark, data_dir)
    return products.top_products(staging.lines, staging.products, staging.translations)


def category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of categories purchased in the same order, with support and lift."""
    return products.category_affinities(_valued_lines(Staging.open(spark, data_dir)))


def copurchase_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of products connected directly or transitively by shared orders."""
    return products.copurchase_groups(Staging.open(spark, data_dir).lines)


def city_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster city spellings by shared zip prefix, with one canonical name per cluster."""
    return places.group_city_spellings(Staging.open(spark, data_dir).geolocation)


def order_status_at_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's status as of the time its review was answered."""
    staging = Staging.open(spark, data_dir)
    return status.status_at_review(
        staging.reviews, read_status_versions(spark, data_dir)
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and durations of order status transitions."""
    return status.transitions(read_status_versions(spark, data_dir))


def order_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open order counts by status for every calendar day."""
    return status.daily_backlog(read_status_versions(spark, data_dir))
