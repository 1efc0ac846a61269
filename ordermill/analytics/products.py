"""Product sales rankings and co-purchase analysis. Product names are matched exactly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, lit, trunc, when

from ordermill.functions.numbers import sum_money
from ordermill.functions.orders import is_cancelled
from ordermill.functions.text import has_text
from ordermill.operators.cooccurrence import find_frequent_pairs
from ordermill.operators.ordered import RangePartitionedGroups
from ordermill.operators.ranking import top_n_per_group


def top_products(mart: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top products by revenue per category and quarter, excluding cancellations. Break ties by name."""
    sales = mart.where(
        isnotnull("order_date")
        & has_text("product_category")
        & has_text("product_name")
        & ~is_cancelled()
    )
    group_cols = ["order_quarter", "product_category"]
    totals = (
        sales.withColumn("order_quarter", trunc("order_date", "quarter"))
        .groupBy(*group_cols, "product_name")
        .agg(count("*").alias("row_count"), sum_money().alias("revenue"))
    )
    ranked = top_n_per_group(
        totals, group_cols, [desc("revenue"), "product_name"], top_n, "place"
    )
    return ranked.select(*group_cols, "place", "product_name", "row_count", "revenue")


def classify_products_abc(
    mart: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by the revenue share of higher-ranked products."""
    revenue = col("revenue")
    products = (
        mart.where(has_text("product_name"))
        .groupBy("product_name")
        .agg(sum_money().alias("revenue"))
    )
    ranked = RangePartitionedGroups.of(
        products.where(revenue > 0).withColumn("descending", -revenue),
        [],
        ["descending", "product_name"],
    )
    total = ranked.rows.agg(F.sum(revenue)).scalar()
    preceding_x100 = (col("so_far") - revenue) * 100
    abc_class = when(preceding_x100 < total * a_percent, "A").when(
        preceding_x100 < total * b_percent, "B"
    )
    return ranked.scan(totals={"place": lit(1), "so_far": revenue}).rows.select(
        "product_name",
        "revenue",
        "place",
        (col("so_far").cast("double") / total.cast("double")).alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def find_co_purchased_products(orders: DataFrame, min_buyers: int = 3) -> DataFrame:
    """Find product pairs with at least ``min_buyers`` buyers in common. High-volume customers are not excluded."""
    purchases = orders.where(has_text("customer_id") & has_text("product_name"))
    pairs = find_frequent_pairs(purchases, "customer_id", "product_name", min_buyers)
    return pairs.toDF("product_a", "product_b", "buyers", "lift")
