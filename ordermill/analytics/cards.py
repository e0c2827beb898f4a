"""The seven dashboard cards. Each accepts a mart or any DataFrame with the required columns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.domain import RANKING_SIZE
from ordermill.frames import union_all
from ordermill.functions.measures import sum_amount
from ordermill.functions.times import month_of
from ordermill.models.marts import DAILY_RATES, LINE_FACT, ORDER_FACT
from ordermill.operators.ordered import top_n_rows
from ordermill.sources.store import StoreView

DASHBOARD_MARTS = (ORDER_FACT.name, LINE_FACT.name, DAILY_RATES.name)


def total_orders(order_fact: DataFrame) -> DataFrame:
    """Count all orders, regardless of status."""
    return order_fact.agg(F.count("*").alias("orders"))


def total_gmv(order_fact: DataFrame) -> DataFrame:
    """Sum payments across all orders, rounded to whole BRL."""
    return order_fact.agg(
        F.sum("total_payment_value").cast("decimal(22,0)").alias("gmv")
    )


def monthly_gmv(order_fact: DataFrame) -> DataFrame:
    """Sum payments by purchase month, with the null month sorted last."""
    return (
        order_fact.groupBy(month_of("order_date").alias("month"))
        .agg(sum_amount("total_payment_value").alias("gmv"))
        .orderBy(F.asc_nulls_last("month"))
    )


def orders_by_state(order_fact: DataFrame, size: int = RANKING_SIZE) -> DataFrame:
    """Return the top `size` customer states by order count."""
    return top_states_by_orders(order_fact.withColumn("orders", F.lit(1)), size)


def top_states_by_orders(
    order_counts: DataFrame, size: int = RANKING_SIZE
) -> DataFrame:
    """Return the top `size` customer states from pre-aggregated `orders` counts."""
    with_state = order_counts.where("customer_state IS NOT NULL")
    state_counts = with_state.groupBy("customer_state").agg(
        F.sum("orders").alias("orders")
    )
    return top_n_rows(state_counts, size, F.desc("orders"), F.asc("customer_state"))


def delivery_by_review(order_fact: DataFrame) -> DataFrame:
    """Compute average delivery days per review score, rounded to one decimal place."""
    # The first cast removes floating-point error, which could round an exact half the wrong way.
    avg_days = F.avg("delivery_days").cast("decimal(22,11)").cast("decimal(12,1)")
    return (
        order_fact.dropna(subset=["review_score", "delivery_days"])
        .groupBy("review_score")
        .agg(avg_days.alias("avg_delivery_days"))
        .orderBy("review_score")
    )


def top_categories(line_fact: DataFrame, size: int = RANKING_SIZE) -> DataFrame:
    """Return the top `size` categories by revenue. Null revenue sorts first to surface bad data."""
    revenue = line_fact.groupBy("product_category").agg(
        sum_amount("gross_item_value").alias("revenue")
    )
    return top_n_rows(
        revenue, size, F.desc_nulls_first("revenue"), F.asc("product_category")
    )


def fx_monthly(daily_rates: DataFrame) -> DataFrame:
    """Average the exchange rate over each month's calendar days, rounded to four decimal places."""
    return (
        daily_rates.groupBy(month_of("date_day").alias("month"))
        .agg(F.avg("brl_per_usd").cast("decimal(12,4)").alias("brl_per_usd"))
        .orderBy("month")
    )


def dashboard(marts: StoreView) -> DataFrame:
    """Compute all seven cards from a single snapshot of the marts, as label/value rows."""
    orders, lines, rates = (
        marts.read(table) for table in (ORDER_FACT, LINE_FACT, DAILY_RATES)
    )

    def format_card(
        card: str, df: DataFrame, position: Column, label: Column
    ) -> DataFrame:
        return df.select(
            F.lit(card).alias("card"),
            position.alias("position"),
            label.cast("string").alias("label"),
            F.col(df.columns[-1]).cast("decimal(24,4)").alias("value"),
        )

    def format_scalar(card: str, df: DataFrame) -> DataFrame:
        return format_card(card, df, F.lit(1), F.lit(None))

    def format_ranking(card: str, df: DataFrame, label_col: str) -> DataFrame:
        return format_card(card, df, F.col("position"), F.col(label_col))

    def format_series(card: str, df: DataFrame, label_col: str) -> DataFrame:
        # An unpartitioned window is safe here: there is only one row per month or score.
        position = F.row_number().over(Window.orderBy(F.asc_nulls_last(label_col)))
        return format_card(card, df, position, F.col(label_col))

    return union_all(
        [
            format_scalar("card_total_orders", total_orders(orders)),
            format_scalar("card_total_gmv", total_gmv(orders)),
            format_series("card_monthly_gmv", monthly_gmv(orders), "month"),
            format_ranking(
                "card_orders_by_state", orders_by_state(orders), "customer_state"
            ),
            format_series(
                "card_delivery_by_review", delivery_by_review(orders), "review_score"
            ),
            format_ranking(
                "card_top_categories", top_categories(lines), "product_category"
            ),
            format_series("card_fx_monthly", fx_monthly(rates), "month"),
        ]
    )
