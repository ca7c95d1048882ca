"""Approximate nearest-neighbour search for customers with similar baskets.

One popular product links a large share of all customers, so a self-join on product is infeasible.
However, among customers who share the same one, two or three products, those with the smallest
baskets score highest against any of the others. Each such product set is a blocking key, and a
customer is compared only with the few smallest-basket customers for each of their keys.

Every product in a basket is a key. A rare product is selective enough on its own, so multi-product keys come
from the basket's signature: a popularity-weighted sample of its products, drawn consistently for all customers.
"""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewkin.functions.hashing import uniform_hash
from viewkin.functions.scores import cosine
from viewkin.operators.holders import generate_candidate_pairs
from viewkin.operators.joins import lookup_join, lookup_join_pairs
from viewkin.operators.matrix import ViewMatrix
from viewkin.operators.probing import (
    NUM_PROBES,
    estimate_quality_lower_bound,
    sample_probes,
    validate_quality,
    collect_score_sums,
)
from viewkin.operators.ranking import add_row_numbers, top_k
from viewkin.session import get_num_partitions_for_rows
from viewkin.sources.scratch import (
    Measured,
    materialize,
    materialize_with_stats,
    shuffles_freed,
)

log = logging.getLogger(__name__)


def similar_customers(
    interactions: DataFrame,
    k: int = 3,
    min_products: int = 5,
    quality: float = 0.9,
    signature: int = 7,
    max_attempts: int = 4,
) -> DataFrame:
    """Return each customer's approximate top `k` matches as `(customer, rank, other, score)`, with exact cosines.

    Only customers with at least `min_products` products are included. On a sample of them, the scores must sum to
    at least `quality` times the exact top-k total, with a margin of two standard errors. Otherwise the search is
    retried with a longer `signature` and twice the candidates. After `max_attempts`, it logs a warning and returns
    the last result.
    """
    validate_quality(quality)
    customers, baskets = _index_eligible_customers(
        _reindex_for_signatures(ViewMatrix.of(interactions)), min_products
    )
    exact_sums = collect_score_sums(
        _find_exact_matches(sample_probes(customers.df, "customer"), baskets, k), "id1"
    )
    for attempt in range(max_attempts):
        with shuffles_freed(interactions.sparkSession):
            pairs = generate_candidate_pairs(
                baskets.df,
                signature + 2 * attempt,
                holders=(k + 1) << attempt,
                length=3 * k << attempt,
            )
            matches = materialize(
                _best(_count_shared_products(materialize_with_stats(pairs), baskets), k)
            )
        quality_bound = estimate_quality_lower_bound(
            collect_score_sums(
                matches.where(F.col("id1").isin(list(exact_sums))), "id1"
            ),
            exact_sums,
        )
        log.info(
            "Look-alike search %d reached at least %.3f of the best scores",
            attempt + 1,
            quality_bound,
        )
        if quality_bound >= quality:
            break
    else:
        log.warning(
            "The look-alike search ends below the quality of %s that was asked for",
            quality,
        )
    named_matches = lookup_join_pairs(matches, customers.select("id", "customer"), "id")
    return named_matches.selectExpr(
        "customer1 AS customer", "rank", "customer2 AS other", "score"
    )


def _reindex_for_signatures(matrix: ViewMatrix) -> ViewMatrix:
    """Reassign product ids so that the smallest ids in a basket form its signature."""
    product_draws = matrix.products.df.select(
        "product", "n", (-F.log1p(-uniform_hash("product")) / F.col("n")).alias("draw")
    )
    return replace(
        matrix,
        products=add_row_numbers(product_draws, ["draw", "n", "product"], "j").select(
            "product", "n", "j"
        ),
    )


def _index_eligible_customers(
    matrix: ViewMatrix, min_products: int
) -> tuple[Measured, Measured]:
    """Return `(customer, size, id)` with ids in order of size, and the basket blocks `(id, size, members)`."""
    basket_sizes = (
        matrix.cells.groupBy("customer")
        .agg(F.count("*").alias("size"))
        .where(f"size >= {min_products}")
    )
    customers = add_row_numbers(basket_sizes, ["size", "customer"], "id")
    return customers, materialize_with_stats(
        lookup_join(matrix.blocks(), customers, "customer").select(
            "id", "size", "members"
        )
    )


def _count_shared_products(pairs: Measured, baskets: Measured) -> DataFrame:
    left_baskets, right_baskets = (
        baskets.select(
            f"id AS id{side}",
            f"size AS size{side}",
            f"CAST(members AS array<int>) AS members{side}",
        )
        for side in (1, 2)
    )
    # Only id2 can be skewed. Each id1 has few candidates, so they are counted and ranked in one partition.
    by_customer = lookup_join(pairs.df, right_baskets, "id2").repartition(
        get_num_partitions_for_rows(pairs.df.sparkSession, pairs.rows), "id1"
    )
    grouped_blocks = by_customer.join(left_baskets.df.hint("merge"), "id1").groupBy(
        "id1", "id2", "size1", "size2"
    )
    return grouped_blocks.agg(
        F.expr("sum(size(array_intersect(members1, members2))) AS co")
    )


def _best(counts: DataFrame, k: int) -> DataFrame:
    scored = counts.where("co > 0").select(
        "id1", "id2", cosine("co", "size1", "size2").alias("score")
    )
    return top_k(scored, "id1", [F.desc("score"), "id2"], k)


def _find_exact_matches(probes: DataFrame, baskets: Measured, k: int) -> DataFrame:
    probe_baskets = lookup_join(baskets.df, probes, "id", "left_semi")
    probe_products = probe_baskets.selectExpr(
        "id AS id1", "size AS size1", "explode(members) AS j"
    )
    # Partition by basket so that its overlaps with the probes are counted without another shuffle.
    all_baskets = baskets.df.repartition(
        get_num_partitions_for_rows(probes.sparkSession, baskets.rows * NUM_PROBES),
        "id",
    )
    overlaps = lookup_join(
        all_baskets.selectExpr("id AS id2", "size AS size2", "explode(members) AS j"),
        probe_products,
        "j",
    ).where("id1 != id2")
    return _best(
        overlaps.groupBy("id1", "id2", "size1", "size2").agg(F.count("*").alias("co")),
        k,
    )
