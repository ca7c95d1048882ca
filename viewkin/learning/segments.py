"""Customer segmentation using k-means on L2-normalized basket vectors.

Centroids have one dimension per catalogue product, so they are stored as a table with one row per
product rather than as vectors on a single machine.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewkin.learning.linalg import multiply
from viewkin.operators.interactions import distinct_interactions, get_most_popular
from viewkin.operators.joins import lookup_join
from viewkin.operators.ranking import top_k
from viewkin.sources.scratch import Measured, materialize, materialize_with_stats

log = logging.getLogger(__name__)


def segment_customers(
    interactions: DataFrame,
    num_segments: int = 20,
    num_favourites: int = 3,
    tolerance: float = 0.02,
) -> DataFrame:
    """Return `(customer, segment, favourites)`, where `favourites` lists the segment's top products by customer count.

    Lloyd's algorithm runs until the fraction of customers closer to another segment's centroid
    than to their own is at most `tolerance`.
    """
    pairs = materialize(distinct_interactions(interactions))
    customer_weights = pairs.groupBy("customer").agg(
        F.expr("1 / sqrt(count(*)) AS weight")
    )
    weighted_pairs = materialize(lookup_join(pairs, customer_weights, "customer"))

    assignments = _count_segment_members(
        _initialize_segments(weighted_pairs, num_segments), num_segments
    )
    while assignments.rows:
        next_assignments = _count_segment_members(
            _assign_nearest_segments(weighted_pairs, assignments, num_segments),
            num_segments,
        )
        log.info(
            "%d of %d customers are nearer to another segment",
            next_assignments.totals["moved"],
            assignments.rows,
        )
        if next_assignments.totals["moved"] <= tolerance * assignments.rows:
            break
        assignments = next_assignments

    assignments = assignments.select("customer", "segment")
    product_counts = (
        lookup_join(weighted_pairs, assignments, "customer")
        .groupBy("segment", "product")
        .count()
    )
    top_products = top_k(
        product_counts, "segment", [F.desc("count"), "product"], num_favourites
    )
    favourites = top_products.groupBy("segment").agg(
        F.expr("sort_array(collect_list(struct(rank, product))).product favourites")
    )
    return lookup_join(assignments.df, favourites, "segment").select(
        "customer", "segment", "favourites"
    )


def _initialize_segments(weighted_pairs: DataFrame, num_segments: int) -> DataFrame:
    """Seed one segment per top product by total squared weight. Customers with none of these go to segment 0.

    Random baskets make poor initial centroids because they overlap with almost no other baskets.
    """
    product_weights = weighted_pairs.groupBy("product").agg(
        F.expr("sum(weight * weight) AS customers")
    )
    seeded_df = lookup_join(
        weighted_pairs,
        get_most_popular(product_weights, num_segments - 1).select("product", "rank"),
        "product",
        "left",
    )
    return seeded_df.groupBy("customer").agg(
        F.expr("coalesce(max(rank), 0) AS segment"), F.expr("true AS moved")
    )


def _count_segment_members(assignments: DataFrame, num_segments: int) -> Measured:
    size_exprs = ", ".join(
        f"count_if(segment = {segment})" for segment in range(num_segments)
    )
    return materialize_with_stats(
        assignments, sizes=f"array({size_exprs})", moved="count_if(moved)"
    )


def _assign_nearest_segments(
    weighted_pairs: DataFrame, assignments: Measured, num_segments: int
) -> DataFrame:
    """Run one k-means iteration and return `(customer, segment, moved)`. Ties keep the current segment."""
    sizes = assignments.totals["sizes"]
    mean_exprs = ", ".join(
        f"sum(if(segment = {s}, weight, 0)) / {max(size, 1)}"
        for s, size in enumerate(sizes)
    )
    sq_norm_exprs = ", ".join(
        f"sum(vector[{s}] * vector[{s}])" for s in range(num_segments)
    )
    by_product = lookup_join(weighted_pairs, assignments, "customer").groupBy("product")
    centroids = materialize_with_stats(
        by_product.agg(F.expr(f"array({mean_exprs}) AS vector")),
        squares=f"array({sq_norm_exprs})",
    )

    # Squared distance to each centroid, omitting the customer's own squared norm, which is always 1.
    distance_exprs = ", ".join(
        f"{sq_norm}D - 2 * vector[{s}]" if sizes[s] else "double('infinity')"
        for s, sq_norm in enumerate(centroids.totals["squares"])
    )
    dot_products = multiply(
        weighted_pairs, centroids, "product", "customer", num_segments, "weight"
    ).join(assignments.df, "customer")
    distances_df = dot_products.selectExpr(
        "customer", "segment", f"array({distance_exprs}) AS distances"
    ).selectExpr("*", "distances[segment] > array_min(distances) + 1e-12 AS moved")
    nearest_expr = "int(array_position(distances, array_min(distances))) - 1"
    return distances_df.selectExpr(
        "customer", f"if(moved, {nearest_expr}, segment) AS segment", "moved"
    )
