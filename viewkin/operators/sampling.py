"""Approximate product similarity from sampled interactions, for when exact counting is too expensive.

Sampling is based on key hashes, so it is deterministic across reruns and task retries.
"""

import logging
import math
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewkin.functions.hashing import uniform_hash
from viewkin.functions.scores import cosine
from viewkin.operators.interactions import INTERACTION_KEYS
from viewkin.operators.joins import lookup_join
from viewkin.operators.matrix import ViewMatrix
from viewkin.operators.probing import sample_probes, validate_quality
from viewkin.operators.ranking import top_k
from viewkin.operators.similarity import (
    select_canonical_pairs,
    compute_item_similarity,
    rank_pairs,
    with_cosine,
)
from viewkin.session import get_default_num_partitions
from viewkin.sources.scratch import Measured, materialize_with_stats

log = logging.getLogger(__name__)

# Expected number of sampled customers for a pair exactly at the threshold; 100 gives a standard error of 10%.
MIN_EXPECTED_SAMPLES = 100

# A neighbour almost always becomes a candidate if the sample is expected to contain this many co-occurrences.
MIN_INFORMATIVE_COOCCURRENCES = 8


def validate_threshold(threshold: float) -> None:
    if not 0 <= threshold <= 1:
        raise ValueError(f"The threshold must lie between 0 and 1, got {threshold}")


def estimate_similarity(
    interactions: DataFrame | ViewMatrix, threshold: float = 0.0, stored: bool = False
) -> DataFrame:
    """Return `(p1 < p2, value)`: unbiased cosine similarity estimates, accurate at or above `threshold`.

    Implements DIMSUM (Zadeh and Carlsson, 2013): popular products are sampled at a lower rate, so the
    cost of counting pairs stops growing with the number of customers. The threshold is not a cut-off.
    Pairs below it may be missing, estimates may exceed 1, and a threshold of 0 gives the exact model.
    See `ViewMatrix.of` for `stored`.
    """
    validate_threshold(threshold)
    if threshold == 0:
        return compute_item_similarity(interactions, stored)
    matrix = ViewMatrix.of(interactions, stored)
    gamma = max(10 * math.log1p(matrix.products.rows), MIN_EXPECTED_SAMPLES) / threshold
    sample = (
        matrix.numbered_cells()
        .where(uniform_hash(*INTERACTION_KEYS) < F.sqrt(gamma / F.col("n")))
        .select(INTERACTION_KEYS)
    )
    counts = matrix.describe(replace(matrix, cells=sample).shared_counts())
    return select_canonical_pairs(
        counts,
        cosine("co", f"least(n1, {gamma}D)", f"least(n2, {gamma}D)").alias("value"),
    )


def approximate_neighbours(
    interactions: DataFrame,
    k: int = 3,
    sample_size: int = 32,
    quality: float | None = None,
) -> DataFrame:
    """Return `(product, rank, item, score)` for the approximate top `k` neighbours, with exact cosine scores.

    For each product, the full baskets of about `sample_size` of its customers are sampled. For a rare product
    this covers all customers, so its list is exact. For a popular one, the most frequently co-occurring products
    become candidates, and only those pairs are counted exactly. No other pair is aggregated or shuffled, so the
    cost stops growing with the number of customers.

    If `quality` is given, exact lists are first computed for a few popular products, and the sample size is
    increased until it would find the neighbours that account for that fraction of their total score.
    """
    matrix = ViewMatrix.of(interactions)
    blocks = materialize_with_stats(matrix.blocks())
    if quality is not None:
        sample_size = _choose_sample_size(matrix, blocks.df, k, sample_size, quality)
        log.info(
            "Samples of %d customers are needed for a quality of %s",
            sample_size,
            quality,
        )
    candidates = materialize_with_stats(
        _generate_candidate_pairs(matrix, blocks, sample_size, k)
    )
    exact_counts = _compute_exact_counts(
        blocks.df, candidates.where("co IS NULL").select("j1", "j2")
    )
    ranked = rank_pairs(
        matrix, candidates.df.where("co IS NOT NULL").unionByName(exact_counts), k
    )
    return ranked.select("product", "rank", "item", "score")


def _generate_candidate_pairs(
    matrix: ViewMatrix, blocks: Measured, sample_size: int, k: int
) -> DataFrame:
    """Return `(j1 < j2, co)` for the top candidates in each product's sampled baskets. `co` is null unless exact."""
    cells = lookup_join(
        blocks.df.selectExpr("*", "explode(members) AS j"), matrix.products, "j"
    )
    sampled_cells = cells.where(
        uniform_hash(*INTERACTION_KEYS) < sample_size / F.col("n")
    )
    with_split_blocks = lookup_join(
        sampled_cells,
        blocks.where("NOT whole").select("customer", "members AS part"),
        "customer",
        "left",
    )
    basket_parts = with_split_blocks.selectExpr(
        "j",
        "n",
        "nvl(part, members) AS part",
        "whole OR part[0] = members[0] AS is_own",
    )
    # The number of sampled baskets per product is bounded, so all their items fit in one sorted array.
    samples = (
        basket_parts.repartition(
            get_default_num_partitions(basket_parts.sparkSession), "j"
        )
        .groupBy("j", "n")
        .agg(
            F.count_if("is_own").alias("drawn"),
            F.expr("sort_array(flatten(collect_list(part))) AS met"),
        )
    )
    # Most neighbours co-occur only once, and of those only the rarest, which sort first, can score well.
    rarity_cutoff_expr = f"array_max(slice(array_distinct(slice(met, 1, int({k + 1} * drawn))), 1, {k + 1})) AS rare_enough"
    cooccurrences = (
        samples.selectExpr("*", rarity_cutoff_expr)
        .selectExpr("*", "posexplode(met) AS (place, other)")
        .where("other != j")
    )
    with_repeat_flag = cooccurrences.withColumn(
        "again", F.expr("other <=> get(met, place - 1)")
    )
    repeated_or_rare = with_repeat_flag.where("again OR other <= rare_enough")
    counts = repeated_or_rare.groupBy(
        "j", "other", F.expr("drawn = n AS is_exact")
    ).agg(F.expr("1 + count_if(again) * max(n / drawn) AS co"))
    with_popularity = lookup_join(
        counts, matrix.products.select("j AS other", "n"), "other"
    )
    ranked = top_k(
        with_popularity.withColumn("guess", F.expr("least(co, n) / sqrt(n)")),
        "j",
        [F.desc("guess"), "other"],
        2 * k,
    )
    candidates = ranked.where(f"rank <= {k} OR NOT is_exact")
    pairs = candidates.groupBy(
        F.expr("least(j, other) AS j1"), F.expr("greatest(j, other) AS j2")
    )
    return pairs.agg(F.expr("max(if(is_exact, bigint(co), NULL)) AS co"))


def _compute_exact_counts(blocks: DataFrame, pairs: Measured) -> DataFrame:
    """Return `(j1, j2, co)` for the given pairs by looking up `j2` in each basket that contains `j1`."""
    lookups = lookup_join(blocks.selectExpr("*", "explode(members) AS j1"), pairs, "j1")
    whole_basket_matches = lookups.where("whole AND array_contains(members, j2)")
    split_basket_cells = blocks.where("NOT whole").selectExpr(
        "customer", "explode(members) AS j2"
    )
    split_basket_matches = lookups.where("NOT whole").join(
        split_basket_cells.hint("merge"), ["customer", "j2"], "left_semi"
    )
    matches = whole_basket_matches.select("j1", "j2").union(
        split_basket_matches.select("j1", "j2")
    )
    return matches.groupBy("j1", "j2").agg(F.count("*").alias("co"))


def _choose_sample_size(
    matrix: ViewMatrix, blocks: DataFrame, k: int, min_size: int, quality: float
) -> int:
    validate_quality(quality)
    probes = sample_probes(
        matrix.products.df.where(f"n > {min_size}"), "product"
    ).selectExpr("j AS j1")
    probe_blocks = lookup_join(
        blocks,
        lookup_join(
            blocks.selectExpr("customer", "explode(members) AS j1"), probes, "j1"
        ),
        "customer",
    )
    pairs = probe_blocks.selectExpr("j1", "explode(members) AS j2").where("j1 != j2")
    scored = with_cosine(
        matrix, pairs.groupBy("j1", "j2").agg(F.count("*").alias("co"))
    )
    top_neighbours = top_k(scored, "j1", [F.desc("value"), "j2"], k)
    required_sizes = sorted(
        top_neighbours.selectExpr(
            f"least(n1, ceil({MIN_INFORMATIVE_COOCCURRENCES} * n1 / co))", "value"
        ).collect()
    )
    remaining_score = quality * sum(score for _, score in required_sizes)
    for size, score in required_sizes:
        if (remaining_score := remaining_score - score) <= 0:
            return max(size, min_size)
    return min_size
