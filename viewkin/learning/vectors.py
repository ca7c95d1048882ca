"""Low-dimensional product embeddings, a compact alternative to the table of all product pairs."""

from collections.abc import Callable
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewkin.functions.hashing import random_vector
from viewkin.learning.baskets import Baskets
from viewkin.learning.linalg import Subspace, multiply, transform
from viewkin.learning.search import top_dot_products
from viewkin.operators.indexing import index_keys
from viewkin.operators.interactions import distinct_interactions
from viewkin.operators.joins import lookup_join, lookup_join_pairs
from viewkin.operators.sequences import with_next_views, deduplicate_timed_views
from viewkin.session import BROADCAST_BYTES
from viewkin.sources.scratch import Measured, materialize, materialize_with_stats

# Extra dimensions beyond the requested rank, so that subspace iteration converges in a few iterations.
OVERSAMPLING_COLUMNS = 22

# Added to the diagonal, as a fraction of its largest entry, so that low-rank data still yields
# linearly independent columns. It does not change the eigenvectors.
RIDGE_PENALTY = 1e-4

# Self-loop weight in the context matrix: how much of its own vector a product retains per iteration.
SELF_WEIGHT = 0.3


def compute_svd_embeddings(
    interactions: DataFrame, rank: int = 10, tolerance: float = 0.006
) -> DataFrame:
    """`(product, customers, vector)`: the leading right singular vectors of the interaction matrix.

    The columns are orthonormal; with fewer products than `rank`, the surplus ones are zero. They
    come from randomised subspace iteration (Halko, Martinsson and Tropp, 2011), which stops when
    the captured energy is within about `tolerance` of its limit. No product pairs are formed.
    """
    matrix_df = materialize(distinct_interactions(interactions))
    product_counts = materialize_with_stats(
        matrix_df.groupBy("product").agg(F.count("*").alias("customers")),
        most="max(customers)",
    )
    dim = min(rank + OVERSAMPLING_COLUMNS, product_counts.rows)
    if not dim:
        return product_counts.df.withColumn("vector", F.lit(None).cast("array<double>"))
    ridge = RIDGE_PENALTY * product_counts.totals["most"]
    gram_operator = _make_gram_operator(matrix_df, product_counts, dim)

    def multiply_by_regularized_gram(vectors: Measured) -> DataFrame:
        joined_df = gram_operator(vectors).join(
            vectors.df.withColumnRenamed("vector", "own"), "product"
        )
        return joined_df.selectExpr(
            "product", f"zip_with(vector, own, (a, b) -> a + {ridge}D * b) AS vector"
        )

    # Popular products dominate the top singular vectors, so weight the initial vectors by popularity.
    initial_df = product_counts.df.select(
        "product", random_vector("product", dim, "customers").alias("vector")
    )
    subspace = Subspace.of(initial_df, dim)
    energy = 0.0
    gain = 1.0
    for iteration in count(1):
        subspace = subspace.after(multiply_by_regularized_gram)
        new_energy = subspace.singular_values[:rank].sum()
        previous_gain = gain
        gain = max(0.0, 1 - energy / new_energy)
        energy = new_energy
        # Even for a flat spectrum, the remaining gain is at most about `iteration` times the last gain.
        if (
            iteration > 2
            and gain <= previous_gain + 1e-9
            and gain * iteration <= tolerance
        ):
            break
    projection = np.zeros((dim, rank))
    projection[:, :dim] = subspace.to_basis[:, :rank]
    return product_counts.df.join(transform(subspace.vectors.df, projection), "product")


def _make_gram_operator(
    matrix_df: DataFrame, products: Measured, dim: int
) -> Callable[[Measured], DataFrame]:
    """Return a function that multiplies product vectors by the Gram matrix, summing per customer and then per product.

    The per-customer sums are shuffled only if the product vectors are too large to broadcast.
    """

    def multiply_with_joins(vectors: Measured) -> DataFrame:
        customer_vectors = materialize_with_stats(
            multiply(matrix_df, vectors, "product", "customer", dim)
        )
        return multiply(matrix_df, customer_vectors, "customer", "product", dim)

    if 8 * dim * products.rows > BROADCAST_BYTES.of(matrix_df.sparkSession):
        return multiply_with_joins
    product_index = index_keys(products.df, "product")
    baskets = Baskets(matrix_df, product_index)
    lookup = product_index.select("name AS product", "idx")
    return lambda vectors: lookup_join(
        baskets.times_gram(lookup_join(vectors.df, lookup, "product")), lookup, "idx"
    ).drop("idx")


def train_sequence_embeddings(
    views: DataFrame,
    dim: int = 32,
    window_size: int = 3,
    min_views: int = 5,
    num_iterations: int = 3,
) -> DataFrame:
    """Return `(product, views, vector)` embeddings that are close for products viewed in similar contexts.

    Each customer's views form a time-ordered sequence, and a view's context is the `window_size` views
    on either side. Skip-gram training implicitly factorises this context matrix (Levy and Goldberg,
    2014). Factorising it directly needs no shared parameters and is deterministic. Stopping after a
    few iterations preserves fine structure that the top eigenvectors alone would lose.
    """
    timed_views_df = materialize(deduplicate_timed_views(views))
    products = materialize_with_stats(
        timed_views_df.groupBy("product")
        .agg(F.count("*").alias("views"))
        .where(f"views >= {min_views}")
    )
    effective_dim = min(dim, products.rows)
    if not effective_dim:
        return products.df.withColumn("vector", F.lit(None).cast("array<double>"))
    self_loops_df = products.df.selectExpr("product", "product", f"{SELF_WEIGHT}D")
    matrix_df = materialize(
        _compute_context_weights(
            lookup_join(timed_views_df, products, "product", "left_semi"), window_size
        ).union(self_loops_df)
    )

    def multiply_by_context_matrix(vectors: Measured) -> DataFrame:
        return multiply(
            matrix_df, vectors, "product", "centre", effective_dim, "weight"
        ).withColumnRenamed("centre", "product")

    subspace = Subspace.of(
        products.df.select(
            "product", random_vector("product", effective_dim).alias("vector")
        ),
        effective_dim,
    )
    for _ in range(num_iterations):
        subspace = subspace.after(multiply_by_context_matrix)
    padded_vector = F.expr(f"concat(vector, array_repeat(0.0D, {dim - effective_dim}))")
    return products.df.join(
        subspace.vectors.df.withColumn("vector", padded_vector), "product"
    )


def _compute_context_weights(views: DataFrame, window_size: int) -> DataFrame:
    """Return `(centre, product, weight)`, weighting closer views higher and down-weighting popular products."""
    pairs_df = with_next_views(views, window_size).where("product != next_product")
    symmetric_pairs_df = pairs_df.selectExpr(
        "stack(2, product, next_product, next_product, product) AS (p1, p2)",
        f"{window_size + 1} - distance AS closeness",
    )
    cooccurrence_df = materialize(
        symmetric_pairs_df.groupBy("p1", "p2").agg(
            F.sum("closeness").alias("closeness")
        )
    )
    totals = materialize_with_stats(
        cooccurrence_df.groupBy(F.col("p1").alias("p")).agg(
            F.sum("closeness").alias("total")
        )
    )
    return lookup_join_pairs(cooccurrence_df, totals, "p").selectExpr(
        "p1 AS centre",
        "p2 AS product",
        "closeness / sqrt(double(total1) * total2) AS weight",
    )


def with_nearest_neighbor(vectors: DataFrame) -> DataFrame:
    """Add `nearest`, the other product with the highest cosine similarity, and that similarity as `score`."""
    vectors_df = materialize(vectors)
    norms_df = vectors_df.withColumn(
        "length", F.expr("sqrt(aggregate(vector, 0.0D, (total, x) -> total + x * x))")
    )
    unit_vectors = materialize_with_stats(
        norms_df.selectExpr("product", "transform(vector, x -> x / length) AS vector")
    )
    nearest_df = top_dot_products(
        unit_vectors.select("product AS query", "vector"),
        unit_vectors.select("product AS item", "vector"),
        excluded=vectors_df.selectExpr("product AS query", "product AS item"),
        k=1,
    )
    return vectors_df.join(
        nearest_df.selectExpr("query AS product", "item AS nearest", "score"),
        "product",
        "left",
    )
