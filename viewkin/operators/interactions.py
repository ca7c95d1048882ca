"""Interactions, the `(customer, product)` rows that everything is learned from."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewkin.functions.text import get_csv_field, get_json_field
from viewkin.operators.grouping import aggregate_by_key
from viewkin.operators.ranking import validate_list_length
from viewkin.schemas import require_columns

INTERACTION_KEYS = ["customer", "product"]


def as_interactions(
    df: DataFrame, customer: str = "customer", product: str = "product"
) -> DataFrame:
    """Select the two named columns as the string keys `customer` and `product`."""
    require_columns(df, customer, product)
    return df.selectExpr(
        f"string(`{customer}`) AS customer", f"string(`{product}`) AS product"
    )


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null customer or product. The empty string is a valid key."""
    return df.where("customer IS NOT NULL AND product IS NOT NULL")


def distinct_interactions(interactions: DataFrame) -> DataFrame:
    """Drop null keys and deduplicate the pairs, which makes at-least-once delivery safe."""
    return drop_null_keys(as_interactions(interactions)).distinct()


def deduplicate_by_customer(stored_df: DataFrame) -> DataFrame:
    """Return the `distinct_interactions` clustered by customer, except for hot keys. The input should be cheap to scan."""
    return aggregate_by_key(
        drop_null_keys(as_interactions(stored_df)),
        ["customer"],
        lambda views: views.distinct().sortWithinPartitions("customer"),
    )


def parse_lines(messages: DataFrame) -> DataFrame:
    """Add `customer` and `product` from the `CUSTOMER,PRODUCT` text or bytes in `value`.

    Supports batch and streaming DataFrames and keeps every row. Missing fields are null, extra
    fields are ignored and quotes are treated as literal text.
    """
    require_columns(messages, "value")
    line = F.col("value").cast("string")
    return messages.withColumns(
        {"customer": get_csv_field(line, 0), "product": get_csv_field(line, 1)}
    )


def parse_valid_views(messages: DataFrame) -> DataFrame:
    """Parse messages and keep those with both a `customer` and a `product`."""
    return drop_null_keys(parse_lines(messages)).drop("value")


def unpivot_keys(interactions: DataFrame) -> DataFrame:
    """Unpivot each interaction into two `(kind, name)` rows, where `kind` is `customer` or `product`."""
    return interactions.selectExpr(
        "stack(2, 'customer', customer, 'product', product) AS (kind, name)"
    )


def from_orders(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Build customer-part interactions by joining orders to their line items."""
    # Both sides are plain scans, so adaptive query execution can handle skew from a very large order.
    purchases = lineitem.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
    return as_interactions(purchases, "o_custkey", "l_partkey")


def from_events(
    events: DataFrame,
    event_types: Sequence[str] = ("view", "click"),
    product_field: str = "k",
) -> DataFrame:
    """Build interactions from an event log, reading the product from `product_field` in the JSON `props`."""
    matching_events = events.where(F.col("event_type").isin(*event_types))
    return as_interactions(
        matching_events.withColumn(
            "product", get_json_field(F.col("props"), product_field)
        ),
        "user_id",
    )


def build_customer_baskets(interactions: DataFrame) -> DataFrame:
    """Return each customer's distinct products in ascending order, and their count.

    Duplicates are removed first, so basket size is bounded by the catalogue size. Training
    does not build whole baskets; see `viewkin.operators.matrix`.
    """
    products = F.sort_array(F.collect_list("product")).alias("products")
    return (
        distinct_interactions(interactions)
        .groupBy("customer")
        .agg(products, F.count("*").alias("n_products"))
    )


def count_customers_per_product(interactions: DataFrame) -> DataFrame:
    """Count the distinct `customers` of each product."""
    return (
        distinct_interactions(interactions)
        .groupBy("product")
        .agg(F.count("*").alias("customers"))
    )


def compute_product_norms(interactions: DataFrame) -> DataFrame:
    """Return each product's customer count and the L2 norm of its column in the binary interaction matrix."""
    return count_customers_per_product(interactions).withColumn(
        "norm", F.sqrt("customers")
    )


def get_most_popular(product_counts: DataFrame, k: int) -> DataFrame:
    """Return the top `k` products by `customers` with a 1-based `rank`, breaking ties by ascending key."""
    validate_list_length(k)
    top_products = product_counts.orderBy(F.desc("customers"), "product").limit(k)
    entry = F.struct(
        -F.col("customers"), "product", F.struct(*product_counts.columns).alias("row")
    )
    sorted_entries = top_products.agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    return sorted_entries.selectExpr("posexplode(entries.row)").selectExpr(
        "pos + 1 AS rank", "col.*"
    )
