"""Customer purchase and retention metrics. A customer is one person across all their accounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.measures import TOTAL_TYPE, coalesce_zero
from ordermill.functions.times import elapsed_days, month_of
from ordermill.models.intermediate import with_payment_totals
from ordermill.operators.ordered import scan_in_order
from ordermill.operators.sketches import distinct_sketch


def _filter_valid_purchases(orders: DataFrame) -> DataFrame:
    return orders.where("customer_unique_id IS NOT NULL AND purchased_at IS NOT NULL")


def orders_by_account(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count orders per known account and add its state. Aggregating first avoids join skew."""
    order_counts = orders.groupBy("customer_id").agg(F.count("*").alias("orders"))
    accounts = customers.selectExpr("customer_id", "state AS customer_state")
    return order_counts.join(accounts, "customer_id")


def repeat_rate(dim_customers: DataFrame) -> DataFrame:
    """Return the share of customers with more than one order account."""
    counts = dim_customers.agg(
        F.count("*").alias("customers"),
        F.expr("count_if(order_account_count > 1) AS repeat_customers"),
    )
    return counts.withColumn(
        "repeat_rate", F.try_divide("repeat_customers", "customers")
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly active customers and retention for each first-purchase-month cohort."""
    # Collect distinct months, not orders, so the set stays small even for high-volume resellers.
    customer_months = (
        _filter_valid_purchases(orders)
        .groupBy("customer_unique_id")
        .agg(F.collect_set(month_of("purchased_at")).alias("months"))
    )
    active_counts = (
        customer_months.selectExpr("array_min(months) AS cohort_month", "months")
        .select("cohort_month", F.explode("months").alias("month"))
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("active_customers"))
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return active_counts.withColumn("cohort_size", cohort_size).selectExpr(
        "cohort_month",
        "int(months_between(month, cohort_month)) AS months_since",
        "active_customers",
        "cohort_size",
        "active_customers / cohort_size AS retention",
    )


def purchase_history(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Number each customer's orders and add days since the previous order and cumulative spend."""
    purchases = with_payment_totals(_filter_valid_purchases(orders), payments).select(
        "order_id",
        "customer_unique_id",
        "purchased_at",
        coalesce_zero("total_payment_value").alias("paid"),
        F.lit(1).alias("orders"),
    )
    history = scan_in_order(
        purchases,
        group=["customer_unique_id"],
        order=["purchased_at", "order_id"],
        totals={"purchase_number": "orders", "paid_to_date": "paid"},
        previous={"previous_purchase_at": "purchased_at"},
    )
    return history.select(
        "order_id",
        "customer_unique_id",
        "purchased_at",
        "purchase_number",
        elapsed_days("previous_purchase_at", "purchased_at").alias(
            "days_since_previous"
        ),
        "paid",
        F.col("paid_to_date").cast(TOTAL_TYPE),
    )


def buyers_by_state_month(orders: DataFrame) -> DataFrame:
    """Estimate distinct customers by month and state, with subtotals and a grand total.

    Totals are computed by merging HLL sketches, so repeat customers are not double-counted.
    """
    sketches = (
        _filter_valid_purchases(orders)
        .groupBy(month_of("purchased_at").alias("month"), "customer_state")
        .agg(
            F.count("*").alias("orders"),
            distinct_sketch("customer_unique_id").alias("buyers"),
        )
    )
    cube = sketches.cube("month", "customer_state").agg(
        F.expr(
            "array('month_state', 'month', 'state', 'all')[int(grouping_id())] AS grain"
        ),
        F.sum("orders").alias("order_count"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("estimate"),
    )
    return cube.selectExpr(
        "grain",
        "month",
        "customer_state",
        "order_count",
        "least(estimate, order_count) AS approx_customers",
    )
