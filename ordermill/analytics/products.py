"""Product rankings and market basket analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.domain import RANKING_SIZE
from ordermill.functions.measures import safe_divide
from ordermill.models.intermediate import product_sales
from ordermill.operators.components import linked_groups
from ordermill.operators.joins import lookup_join
from ordermill.sources.scratch import materialize


def top_products(
    lines: DataFrame,
    products: DataFrame,
    translations: DataFrame,
    size: int = RANKING_SIZE,
) -> DataFrame:
    """Return each category's top `size` products by revenue, with their share of its total."""
    valid_lines = lines.dropna(subset=["product_id", "price", "freight_value"])
    sales = product_sales(valid_lines, products, translations)
    sales = materialize(sales.withColumnRenamed("gross_item_value", "revenue"), "sales")
    # Spark pushes the row_number limit down to each task, so only top-N candidates are shuffled.
    # Totals are aggregated separately because a window would pull a whole category into one task.
    rank_window = Window.partitionBy("product_category").orderBy(
        F.desc("revenue"), "product_id"
    )
    top_n = sales.withColumn("position", F.row_number().over(rank_window)).where(
        F.col("position") <= size
    )
    totals = sales.groupBy("product_category").agg(
        F.sum("revenue").alias("category_revenue")
    )
    return top_n.join(totals, "product_category").select(
        "product_category",
        "position",
        "product_id",
        "units",
        "revenue",
        safe_divide(F.col("revenue"), F.col("category_revenue")).alias("revenue_share"),
    )


def category_affinities(lines: DataFrame) -> DataFrame:
    """Return the support and lift of each pair of categories that co-occur in an order.

    To avoid a self-join, each order is reduced to its category set (bounded by the catalogue) and
    identical sets are aggregated into one row with a count. Only those are exploded into pairs.
    """
    baskets = materialize(
        lines.where("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_set("product_category")).alias("categories"))
        .groupBy("categories")
        .agg(F.count("*").alias("baskets")),
        "baskets",
    )
    exploded = baskets.select(
        "*", F.posexplode("categories").alias("place", "category_a")
    )
    category_counts = exploded.groupBy("category_a").agg(
        F.sum("baskets").alias("baskets_a")
    )
    category_b = F.expr(
        "explode(slice(categories, place + 2, size(categories))) AS category_b"
    )
    pair_counts = (
        exploded.select("category_a", category_b, "baskets")
        .groupBy("category_a", "category_b")
        .agg(F.sum("baskets").alias("baskets_both"))
    )
    total_baskets = baskets.agg(F.sum("baskets")).scalar()
    lift = F.expr("baskets_both / baskets_a / baskets_b") * total_baskets
    return (
        pair_counts.join(category_counts, "category_a")
        .join(category_counts.toDF("category_b", "baskets_b"), "category_b")
        .select(
            "category_a",
            "category_b",
            "baskets_both",
            "baskets_a",
            "baskets_b",
            lift.alias("lift"),
        )
    )


def copurchase_groups(lines: DataFrame) -> DataFrame:
    """Find connected components of co-purchased products, labelled by smallest product id."""
    order_products = lines.select("order_id", "product_id").where(
        "product_id IS NOT NULL"
    )
    members = linked_groups(order_products, "product_id", ["order_id"])
    groups = members.groupBy("component").agg(
        F.min("product_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup_join(members, groups, "component").drop("component")
