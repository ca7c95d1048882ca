"""Model reports: drift, catalogue coverage, item exposure, cold-start demand and new product warm-up."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewkin.operators.interactions import (
    INTERACTION_KEYS,
    as_interactions,
    distinct_interactions,
    count_customers_per_product,
    drop_null_keys,
)
from viewkin.operators.joins import lookup_join, prefilter_by_keys
from viewkin.operators.ranking import top_k
from viewkin.operators.recommend import (
    DEFAULT_K,
    ServingLists,
    symmetrize_pairs,
    get_top_neighbours,
)
from viewkin.operators.similarity import select_canonical_pairs
from viewkin.sources.scratch import materialize, materialize_with_stats


def compute_model_drift(
    old: DataFrame, new: DataFrame, tolerance: float = 0.05
) -> DataFrame:
    """Count each product's `kept`, `lost` and `gained` neighbours, and those whose score `moved` beyond `tolerance`."""
    old_pairs = select_canonical_pairs(old, F.col("value").alias("old"))
    new_pairs = select_canonical_pairs(new, F.col("value").alias("new"))
    product_scores = old_pairs.join(new_pairs, ["p1", "p2"], "full").selectExpr(
        "stack(2, p1, p2) AS product", "old", "new"
    )
    return product_scores.groupBy("product").agg(
        F.expr("count(new - old) AS kept"),
        F.expr("count_if(new IS NULL) AS lost"),
        F.expr("count_if(old IS NULL) AS gained"),
        F.count_if(F.round(F.abs(F.col("new") - F.col("old")), 9) > tolerance).alias(
            "moved"
        ),
    )


def compute_catalog_coverage(
    catalog: DataFrame, model: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Count, per listing month, the products with a full, short or missing list, and those recommended in any list."""
    roles = get_top_neighbours(model, k).selectExpr(
        "stack(2, product, true, item, false) AS (product, is_owner)"
    )
    list_stats = roles.groupBy("product").agg(
        F.expr("count_if(is_owner) AS entries"),
        F.expr("bool_or(NOT is_owner) AS on_a_list"),
    )
    products = catalog.join(list_stats, "product", "left").fillna({"entries": 0})
    return products.groupBy(F.trunc("listed_on", "month").alias("listed_month")).agg(
        F.expr("count(*) AS products"),
        F.expr(f"count_if(entries = {k}) AS full_lists"),
        F.expr(f"count_if(entries > 0 AND entries < {k}) AS short_lists"),
        F.expr("count_if(entries = 0) AS no_list"),
        F.expr("count_if(on_a_list) AS recommended"),
    )


def compute_exposure(
    requests: DataFrame, model: DataFrame, interactions: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Count the impressions and customers reached for each recommended item, alongside its `viewers`."""
    with_entries = ServingLists.from_model(model, k).attach(_count_requests(requests))
    impressions = with_entries.select(
        "customer", "requests", "fallback", F.inline("entries")
    )
    item_stats = impressions.groupBy("item").agg(
        F.expr("sum(requests) AS shown"),
        F.expr("sum(if(rank = 1, requests, 0)) AS shown_first"),
        F.expr("sum(if(fallback, requests, 0)) AS shown_as_fallback"),
        F.expr("count(DISTINCT customer) AS customers_reached"),
    )
    viewers = count_customers_per_product(interactions).selectExpr(
        "product AS item", "customers AS viewers"
    )
    return item_stats.join(viewers, "item", "left").fillna({"viewers": 0})


def compute_cold_start_demand(
    requests: DataFrame, model: DataFrame, interactions: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the demand for requested products missing from the model, and whether retraining would cover them."""
    demand = (
        _count_requests(requests)
        .groupBy("product")
        .agg(F.sum("requests").alias("requests"), F.count("*").alias("customers"))
    )
    cold_products = materialize_with_stats(
        demand.join(
            symmetrize_pairs(model).select("product").distinct(), "product", "left_anti"
        )
    )

    all_cells = distinct_interactions(interactions)
    viewers = (
        lookup_join(all_cells, cold_products, "product", "left_semi")
        .select("customer")
        .distinct()
    )
    viewer_cells = materialize(lookup_join(all_cells, viewers, "customer", "left_semi"))
    multi_product_viewers = viewer_cells.groupBy("customer").count().where("count > 1")
    trainable_products = lookup_join(
        viewer_cells, multi_product_viewers, "customer", "left_semi"
    ).selectExpr("product", "true AS retrain_helps")

    flagged = cold_products.df.join(
        catalog.selectExpr("product", "true AS listed"), "product", "left"
    )
    return flagged.join(trainable_products.distinct(), "product", "left").fillna(False)


def compute_new_product_warmup(interactions: DataFrame, views: DataFrame) -> DataFrame:
    """Return when each product seen only in the stream was first viewed, and when it first had a neighbour."""
    historical = drop_null_keys(as_interactions(interactions))
    streamed = materialize(
        views.groupBy(INTERACTION_KEYS).agg(F.min("arrived_at").alias("known_at"))
    )
    new_product_cells = materialize_with_stats(
        lookup_join(
            streamed, historical.select("product").distinct(), "product", "left_anti"
        )
    )

    # A null `known_at` marks a historical interaction and sorts before any timestamp.
    viewer_history = prefilter_by_keys(
        streamed.unionByName(historical, allowMissingColumns=True),
        new_product_cells.distinct("customer"),
    )
    cells = viewer_history.groupBy(INTERACTION_KEYS).agg(
        F.expr("if(count(known_at) = count(*), min(known_at), NULL) AS second_at")
    )
    # Once a customer has viewed a second product, each of their products has a neighbour.
    second_product_times = (
        top_k(cells, "customer", ["second_at"], 2).where("rank = 2").drop("product")
    )
    return (
        lookup_join(new_product_cells.df, second_product_times, "customer", "left")
        .groupBy("product")
        .agg(
            F.expr("min(known_at) AS first_view_at"),
            F.expr(
                "min(greatest(known_at, second_at)) FILTER (WHERE rank = 2) AS first_neighbour_at"
            ),
            F.expr("count(*) AS customers"),
        )
    )


def _count_requests(requests: DataFrame) -> DataFrame:
    return (
        drop_null_keys(requests)
        .groupBy(INTERACTION_KEYS)
        .agg(F.count("*").alias("requests"))
    )
