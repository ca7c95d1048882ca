"""Data quality checks and cleanup for the model's input data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewkin.functions.text import base_spelling
from viewkin.operators.interactions import (
    INTERACTION_KEYS,
    as_interactions,
    distinct_interactions,
    unpivot_keys,
    parse_lines,
)
from viewkin.operators.joins import lookup_join
from viewkin.sources.scratch import materialize_with_stats

# Verdicts for messages that cannot be parsed into a view.
INVALID_VERDICTS = ("null_value", "no_product")


def classify_messages(messages: DataFrame) -> DataFrame:
    """Return one row per message, with its raw `value`, parsed keys, a `verdict` and its number of `deliveries`."""
    deduplicated = messages.groupBy("message_id", "value").agg(
        F.count("*").alias("deliveries")
    )
    verdict_expr = """CASE WHEN value IS NULL THEN 'null_value'
                      WHEN product IS NULL THEN 'no_product'
                      WHEN customer = '' OR product = '' THEN 'empty_key'
                      WHEN size(split(value, ',', 3)) > 2 THEN 'extra_fields'
                      ELSE 'ok' END"""
    return parse_lines(deduplicated).withColumn("verdict", F.expr(verdict_expr))


def find_key_variants(interactions: DataFrame) -> DataFrame:
    """Find customers and products whose views are split across key variants that differ in case or padding.

    `main_key` is the variant with the most views, and `stray_views` counts the views of all other variants.
    """
    keys = unpivot_keys(as_interactions(interactions))
    variant_counts = keys.where("name IS NOT NULL").groupBy("kind", "name").count()
    variant_stats = variant_counts.groupBy(
        "kind", base_spelling(F.col("name")).alias("base")
    ).agg(
        F.expr("count(*) AS spellings"),
        F.expr("sum(count) AS views"),
        F.expr("min(struct(-count, name)).name AS main_key"),
        F.expr("sum(count) - max(count) AS stray_views"),
    )
    return variant_stats.where("spellings > 1")


def merge_key_variants(interactions: DataFrame) -> DataFrame:
    """Return the non-null interactions, with each key found by `find_key_variants` replaced by its `main_key`."""
    variants = materialize_with_stats(find_key_variants(interactions))
    pairs = distinct_interactions(interactions)
    for key_col in INTERACTION_KEYS:
        canonical_keys = variants.where(f"kind = '{key_col}'").select(
            "base", "main_key"
        )
        joined = lookup_join(
            pairs.withColumn("base", base_spelling(F.col(key_col))),
            canonical_keys,
            "base",
            "left",
        )
        pairs = joined.withColumn(key_col, F.coalesce("main_key", key_col)).select(
            INTERACTION_KEYS
        )
    return pairs


def profile_basket_costs(interactions: DataFrame) -> DataFrame:
    """Return a histogram of basket sizes in power-of-two buckets, with each bucket's share of all product pairs."""
    basket_sizes = (
        distinct_interactions(interactions)
        .groupBy("customer")
        .agg(F.count("*").alias("size"))
    )
    buckets = basket_sizes.groupBy(
        F.expr("shiftleft(1L, length(bin(size)) - 1) AS size_from")
    ).agg(
        F.expr("count(*) AS customers"),
        F.expr("sum(size) AS entries"),
        F.expr("max(size) AS largest"),
        F.expr("sum(size * (size - 1) div 2) AS pairs"),
    )
    # There are at most 63 buckets, so it is safe to collect them into one row along with their total.
    buckets_with_total = buckets.selectExpr(
        "collect_list(struct(*)) AS bands", "sum(pairs) AS all_pairs"
    )
    return buckets_with_total.selectExpr("inline(bands)", "all_pairs").selectExpr(
        *buckets.columns, "try_divide(pairs, all_pairs) AS pair_share"
    )
