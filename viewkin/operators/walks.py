"""PageRank, random walks and breadth-first search on the recommendation graph."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewkin.functions.scores import quantize_score
from viewkin.operators.joins import lookup_join, lookup_join_pairs
from viewkin.operators.ranking import top_k
from viewkin.operators.recommend import DEFAULT_K, get_top_neighbours
from viewkin.session import get_default_num_partitions
from viewkin.sources.scratch import Measured, materialize, materialize_with_stats

# PageRank squares the transition matrix as long as the resulting out-degree stays within this limit.
MAX_TARGETS_PER_STRIDE = 100

# Number of iterations to run in one Spark query before materializing the result to truncate lineage.
STRIDES_PER_CHECKPOINT = 6
HOPS_PER_CHECKPOINT = 4


def pagerank(
    model: DataFrame,
    k: int = DEFAULT_K,
    damping: float = 0.85,
    tolerance: float = 1e-10,
) -> DataFrame:
    """Compute PageRank on the top-`k` recommendation graph, returning `(product, listed_by, share)`.

    A random surfer follows a uniformly chosen recommendation with probability `damping` and otherwise
    teleports to a random product. Each step shrinks the total error by a factor of `damping`, which
    determines the number of steps needed for `tolerance`. Out-degrees are small, so several steps
    (a stride) are combined into one shuffle.
    """
    weight = (damping / F.count("*").over(Window.partitionBy("product"))).alias(
        "weight"
    )
    recommendations = materialize(
        get_top_neighbours(model, k)
        .select("product", "item", weight)
        .toDF("p1", "p2", "weight")
    )
    endpoints = recommendations.selectExpr("stack(2, p1, 0, p2, 1) AS (p, listed)")
    in_degrees = endpoints.groupBy("p").agg(F.sum("listed").alias("listed_by"))
    vertices = materialize_with_stats(
        in_degrees.withColumn("v", F.monotonically_increasing_id())
    )

    # Each edge contributes `weight * share + fixed` to its target, where `share` is the source's rank.
    # Ranks are scaled to a mean of 1, and teleportation is encoded as the `fixed` term of a self-loop.
    click_edges = lookup_join_pairs(recommendations, vertices, "p").selectExpr(
        "v1 AS v", "v2 AS target", "weight", "0.0D AS fixed"
    )
    edges = materialize_with_stats(
        click_edges.union(vertices.df.selectExpr("v", "v", "0.0D", f"1 - {damping}D"))
    )
    stride = 1
    while max(k, 2) ** (2 * stride) <= MAX_TARGETS_PER_STRIDE:
        edges = materialize_with_stats(_square_transition_matrix(edges))
        stride = 2 * stride

    ranks = vertices.df.selectExpr("v", "1.0D AS share")
    for iteration in range(1, math.ceil(math.log(tolerance, damping) / stride) + 1):
        contributions = edges.df.join(ranks.hint("shuffle_hash"), "v").groupBy(
            F.expr("target AS v")
        )
        ranks = contributions.agg(F.expr("sum(weight * share + fixed) AS share"))
        if iteration % STRIDES_PER_CHECKPOINT == 0:
            ranks = materialize(ranks)
    return vertices.df.join(ranks, "v").selectExpr(
        "p AS product", "listed_by", f"try_divide(share, {vertices.rows}) AS share"
    )


def _square_transition_matrix(edges: Measured) -> DataFrame:
    """Compose `edges` with itself, so that one step over the result equals two steps over the input."""
    next_edges = edges.where("weight > 0").select(
        "v AS target", "target AS next", "weight AS onward"
    )
    # Keep the `fixed` terms on self-loops so that they do not create additional edges.
    two_hop_edges = lookup_join(edges.df, next_edges, "target").selectExpr(
        "stack(2, v, next, weight * onward, 0.0D, next, next, 0.0D, fixed * onward) AS (v, target, weight, fixed)"
    )
    teleport_terms = edges.df.selectExpr("v", "target", "0.0D", "fixed")
    nonzero_terms = two_hop_edges.union(teleport_terms).where("weight > 0 OR fixed > 0")
    return nonzero_terms.groupBy("v", "target").agg(
        F.sum("weight").alias("weight"), F.sum("fixed").alias("fixed")
    )


def compute_random_walk_neighbours(
    model: DataFrame, k: int = 10, max_out_degree: int = 10, steps: int = 3
) -> DataFrame:
    """Return the `k` items most visited by a short random walk from each product as `(product, rank, item, score)`.

    Each step moves to one of the current product's top `max_out_degree` neighbours, with probability
    proportional to similarity. The score is the expected number of visits, computed exactly. A walk
    reaches a bounded number of items, so all walks from one product are kept in one partition.
    """
    probability = F.col("score") / F.sum("score").over(Window.partitionBy("product"))
    neighbours = get_top_neighbours(model, max_out_degree).withColumn(
        "chance", probability
    )
    # A zero-probability self-loop preserves the row for each walk's start vertex at every step.
    with_self_loops = neighbours.selectExpr(
        "product AS item",
        "rank",
        "stack(2, item, chance, product, 0.0D) AS (next, chance)",
    )
    transitions = materialize_with_stats(
        with_self_loops.where("next != item OR rank = 1").drop("rank")
    )

    initial_visits = transitions.df.where("next = item").selectExpr(
        "item AS product", "item", "1.0D AS score"
    )
    visits = initial_visits.repartition(
        get_default_num_partitions(model.sparkSession), "product"
    )
    for _ in range(steps):
        next_visits = (
            lookup_join(visits, transitions, "item")
            .groupBy("product", "next")
            .agg(F.expr("sum(score * chance) AS visits"))
        )
        visits = next_visits.selectExpr(
            "product", "next AS item", "visits + if(next = product, 1, 0) AS score"
        )
    candidates = visits.where("item != product AND score > 0").withColumn(
        "level", quantize_score("score")
    )
    return top_k(candidates, "product", [F.desc("level"), "item"], k).select(
        "product", "rank", "item", "score"
    )


def compute_hop_distances(
    entry_products: DataFrame, model: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Return `(product, hops)`: the shortest distance from any of `entry_products`, or null if unreachable."""
    adjacency = materialize(
        get_top_neighbours(model, k)
        .groupBy("product")
        .agg(F.collect_list("item").alias("items"))
    )
    distances = materialize_with_stats(
        entry_products.selectExpr("product", "0 AS hops"), depth="max(hops)"
    )
    current_depth = 0
    while distances.totals["depth"] == current_depth:
        visited = distances.df
        frontier = distances.df.where(f"hops = {current_depth}").select("product")
        for _ in range(HOPS_PER_CHECKPOINT):
            current_depth += 1
            frontier = (
                frontier.join(adjacency, "product")
                .selectExpr("explode(items) AS product")
                .distinct()
            )
            visited = visited.union(frontier.withColumn("hops", F.lit(current_depth)))
        distances = materialize_with_stats(
            visited.groupBy("product").agg(F.min("hops").alias("hops")),
            depth="max(hops)",
        )
    return adjacency.select("product").join(distances.df, "product", "full")
