"""Exact item-to-item similarity.

For two products with `n1` and `n2` distinct customers and `co` customers in common, the cosine
similarity is `co / sqrt(n1 * n2)`. Pairs with no customers in common are not neighbours and are omitted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewkin.functions.scores import cosine
from viewkin.functions.times import days_between
from viewkin.operators.interactions import (
    INTERACTION_KEYS,
    as_interactions,
    distinct_interactions,
    drop_null_keys,
)
from viewkin.operators.joins import lookup_join
from viewkin.operators.matrix import ViewMatrix
from viewkin.operators.ranking import validate_list_length, top_k
from viewkin.sources.scratch import materialize, materialize_with_stats


def select_canonical_pairs(pairs: DataFrame, *value_cols: str | Column) -> DataFrame:
    """Select each pair in canonical order (`p1 < p2`) along with `value_cols`, which must be symmetric."""
    return pairs.select(
        F.expr("least(p1, p2) AS p1"), F.expr("greatest(p1, p2) AS p2"), *value_cols
    )


def with_cosine(matrix: ViewMatrix, pair_counts: DataFrame) -> DataFrame:
    """Add product keys, customer counts and cosine similarity (`value`) to `(j1, j2, co)` rows."""
    return matrix.describe(pair_counts).withColumn("value", cosine("co", "n1", "n2"))


def score_pairs(matrix: ViewMatrix, min_shared: int = 1) -> DataFrame:
    """Compute the cosine of each pair with at least `min_shared` shared customers, less popular product first."""
    return with_cosine(matrix, matrix.shared_counts(min_shared))


def compute_cooccurrence(interactions: DataFrame) -> DataFrame:
    """Return `(p1 < p2, co)`, where `co` is the number of customers who viewed both products."""
    return select_canonical_pairs(score_pairs(ViewMatrix.of(interactions)), "co")


def compute_item_similarity(
    interactions: DataFrame | ViewMatrix, stored: bool = False
) -> DataFrame:
    """Return the cosine similarity model as `(p1 < p2, value)` rows. See `ViewMatrix.of` for `stored`."""
    return select_canonical_pairs(
        score_pairs(ViewMatrix.of(interactions, stored)), "value"
    )


def rank_pairs(matrix: ViewMatrix, pair_counts: DataFrame, k: int) -> DataFrame:
    """Return each product's top `k` of the given `(j1, j2, co)` pairs by cosine, breaking ties by smaller key.

    Each row contains the `product` with its id `j` and customer count `n`, the `item` with its id
    `other`, and the pair's `co`, `score` and `rank`.
    """
    # For equal `co`, less popular neighbours score higher, so most candidates can be pruned by id alone.
    symmetric_counts = pair_counts.selectExpr(
        "stack(2, j1, j2, j2, j1) AS (j1, j2)", "co"
    )
    directed_pairs = with_cosine(
        matrix, top_k(symmetric_counts, ["j1", "co"], ["j2"], k).drop("rank")
    ).selectExpr(
        "p1 AS product",
        "j1 AS j",
        "n1 AS n",
        "p2 AS item",
        "j2 AS other",
        "co",
        "value AS score",
    )
    return top_k(directed_pairs, "j", [F.desc("score"), "item"], k)


def compute_top_neighbours(
    matrix: ViewMatrix, k: int = 3, min_shared: int = 1
) -> DataFrame:
    """Return each product's top `k` neighbours as `(product, rank, item, co, score)`, breaking ties by smaller key.

    The result is identical to ranking the full model, but pairs that cannot reach the top `k` are
    pruned before the product key lookup and sort.
    """
    validate_list_length(k)
    candidates = matrix.contending_counts(k).where(F.col("co") >= min_shared)
    return rank_pairs(matrix, candidates, k).select(
        "product", "rank", "item", "co", "score"
    )


def similarity_without_crawlers(
    interactions: DataFrame, max_basket: int = 200
) -> tuple[DataFrame, DataFrame]:
    """Return the model trained without customers who viewed over `max_basket` products, and the excluded customers."""
    cells = materialize(distinct_interactions(interactions))
    basket_sizes = cells.groupBy("customer").agg(F.count("*").alias("products"))
    crawlers = materialize_with_stats(
        basket_sizes.where(F.col("products") > max_basket)
    )
    filtered_cells = materialize(lookup_join(cells, crawlers, "customer", "left_anti"))
    return (
        select_canonical_pairs(
            score_pairs(ViewMatrix.from_cells(filtered_cells)), "value"
        ),
        crawlers.df,
    )


def compute_weighted_similarity(cells: DataFrame) -> DataFrame:
    """`(p1 < p2, dot, value)`: the cosine over distinct `(customer, product, weight)` cells."""
    matrix = ViewMatrix.from_cells(
        materialize(cells), squares="sum(double(weight) * weight)"
    )
    dot_products = (
        matrix.pairs("weight").groupBy("j1", "j2").agg(F.expr("sum(x * y) AS dot"))
    )
    return select_canonical_pairs(
        matrix.describe(dot_products),
        "dot",
        cosine("dot", "squares1", "squares2").alias("value"),
    )


def compute_view_count_weights(interactions: DataFrame) -> DataFrame:
    """Weight each customer-product pair by its view count."""
    return (
        drop_null_keys(as_interactions(interactions))
        .groupBy(INTERACTION_KEYS)
        .agg(F.count("*").alias("weight"))
    )


def compute_recency_weights(
    views: DataFrame, now: Column, half_life_days: float = 2, max_days: float = 30
) -> DataFrame:
    """Weight each customer-product pair by exponential decay since its latest `arrived_at`."""
    latest_views = views.groupBy(INTERACTION_KEYS).agg(
        F.max("arrived_at").alias("latest")
    )
    recent_views = latest_views.withColumn(
        "age", days_between(F.col("latest"), now)
    ).where(F.col("age") <= max_days)
    return recent_views.select(
        *INTERACTION_KEYS, F.pow(0.5, F.col("age") / half_life_days).alias("weight")
    )


def compute_association_scores(
    interactions: DataFrame, min_shared: int = 2
) -> DataFrame:
    """Compute confidence, lift and Jaccard similarity for each `product -> item` association rule."""
    matrix = ViewMatrix.of(interactions)
    customer_count = matrix.cells.agg(F.count_distinct("customer")).scalar()
    rules = score_pairs(matrix, min_shared).selectExpr(
        "stack(2, p1, p2, n1, p2, p1, n2) AS (product, item, n)", "co", "n1", "n2"
    )
    return rules.withColumn("customers", customer_count).selectExpr(
        "product",
        "item",
        "co",
        "co / n AS confidence",
        "double(co) * customers / (double(n1) * n2) AS lift",
        "co / (n1 + n2 - co) AS jaccard",
    )
