"""Connected components and community detection on the product similarity graph.

Both algorithms contract the graph iteratively: vertices are merged, and the edges are rewritten
between the merged vertices. Each iteration is materialized to truncate lineage.
"""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewkin.operators.joins import fits_broadcast, lookup_join, lookup_join_pairs
from viewkin.operators.matrix import ViewMatrix
from viewkin.operators.similarity import score_pairs
from viewkin.sources.scratch import Measured, materialize, materialize_with_stats

log = logging.getLogger(__name__)


def build_strong_edges(
    matrix: ViewMatrix, min_shared: int, min_cosine: float
) -> DataFrame:
    """Return `(v1, v2, weight)` for pairs that meet both thresholds. The cosine check uses exact decimal arithmetic."""
    co, n1, n2 = (
        f"CAST({count_col} AS decimal(13, 0))" for count_col in ("co", "n1", "n2")
    )
    strong_pairs = score_pairs(matrix, min_shared).where(
        f"{co} * {co} >= {min_cosine}BD * {min_cosine}BD * {n1} * {n2}"
    )
    return strong_pairs.selectExpr("j1 AS v1", "j2 AS v2", "value AS weight")


def find_product_families(
    interactions: DataFrame, min_shared: int = 3, min_cosine: float = 0.1
) -> DataFrame:
    """Return `(product, family, family_size)`, where a family is a connected component of the strong edges.

    Each family is identified by its smallest product key. An isolated product forms a family of size one.
    """
    matrix = ViewMatrix.of(interactions)
    products = matrix.products.df.selectExpr("product", "j AS v")
    members = connected_components(
        products, build_strong_edges(matrix, min_shared, min_cosine)
    )
    return _with_group_stats(members).selectExpr(
        "product", "smallest AS family", "size AS family_size"
    )


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each vertex ID `v` with the ID of its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each vertex is relabelled with the
    smallest hash among itself and its neighbours, which shrinks any graph by a constant factor,
    so even a long chain takes a logarithmic number of iterations. The hash of a 64-bit ID is
    injective and cannot merge separate components. A vertex with a single neighbour takes that
    neighbour's new label, so a star graph contracts in one iteration.
    """
    remaining_edges = materialize_with_stats(edges.select("v1", "v2"))
    while remaining_edges.rows:
        vertex_mapping = _contract_edges(remaining_edges.df)
        vertices = _relabel_vertices(vertices, vertex_mapping, otherwise="xxhash64(v)")
        cross_edges = lookup_join_pairs(remaining_edges.df, vertex_mapping, "v").where(
            "next1 != next2"
        )
        remaining_edges = materialize_with_stats(
            cross_edges.selectExpr(
                "least(next1, next2) v1", "greatest(next1, next2) v2"
            ).distinct()
        )
    return vertices


def _contract_edges(edges: DataFrame) -> Measured:
    directed_edges = edges.selectExpr(
        "stack(2, v1, v2, v2, v1) AS (own, other)",
        "least(xxhash64(v1), xxhash64(v2)) AS next",
    )
    label_source = F.expr("if(min(other) = max(other), min(other), own) AS v")
    labels = materialize_with_stats(
        directed_edges.groupBy("own").agg(F.min("next").alias("next"), label_source)
    )
    vertex_mapping = lookup_join(
        labels.df.drop("next"), labels.select("own AS v", "next"), "v"
    ).selectExpr("own AS v", "next")
    return (
        replace(labels, df=vertex_mapping)
        if fits_broadcast(labels)
        else materialize_with_stats(vertex_mapping)
    )


@dataclass(frozen=True)
class Communities:
    """`(product, community, strength)` for every product with an edge, and the modularity of the clustering."""

    members: DataFrame
    modularity: float


def product_communities(
    interactions: DataFrame,
    min_shared: int = 2,
    min_cosine: float = 0.1,
    min_gain: float = 0.01,
) -> Communities:
    """Cluster connected products by greedy modularity merging, until the gain per iteration falls to `min_gain`.

    Each community is identified by its smallest product key. `strength` is the sum of a product's edge weights.
    """
    matrix = ViewMatrix.of(interactions)
    graph = _WeightedGraph.of(build_strong_edges(matrix, min_shared, min_cosine))
    members = graph.strengths.df.join(
        matrix.products.df.selectExpr("product", "j AS v"), "v"
    )
    gain = 0.0
    while (vertex_mapping := graph.best_merges()).rows:
        contracted_graph = graph.contracted(vertex_mapping)
        previous_gain = gain
        gain = contracted_graph.modularity - graph.modularity
        if gain > 0:
            graph = contracted_graph
            members = _relabel_vertices(members, vertex_mapping, otherwise="v")
        if gain <= min(previous_gain, min_gain):
            break
    log.info(
        "Found %d communities with modularity %.4f",
        graph.strengths.rows,
        graph.modularity,
    )
    assignments = _with_group_stats(members).selectExpr(
        "product", "smallest AS community", "strength"
    )
    return Communities(assignments, graph.modularity)


@dataclass(frozen=True)
class _WeightedGraph:
    """A weighted graph whose vertices are communities. A self-loop holds a community's internal edge weight."""

    edges: Measured
    strengths: Measured

    @classmethod
    def of(cls, edges: DataFrame) -> "_WeightedGraph":
        materialized_edges = materialize_with_stats(
            edges, inside="sum(if(v1 = v2, weight, 0))"
        )
        endpoints = materialized_edges.df.selectExpr("stack(2, v1, v2) AS v", "weight")
        strengths = endpoints.groupBy("v").agg(F.sum("weight").alias("strength"))
        return cls(
            materialized_edges,
            materialize_with_stats(
                strengths, total="sum(strength)", squares="sum(strength * strength)"
            ),
        )

    @property
    def modularity(self) -> float:
        total = self.strengths.totals["total"]
        if not total:
            return 0.0
        return (
            2 * self.edges.totals["inside"] / total
            - self.strengths.totals["squares"] / total**2
        )

    def best_merges(self) -> Measured:
        """Return a `(v, next)` mapping that merges mutual best matches, plus any vertex whose best match is one of them."""
        cross_edges = lookup_join_pairs(
            self.edges.df.where("v1 != v2"), self.strengths, "v"
        )
        expected_weight = (
            F.col("strength1")
            * F.col("strength2")
            / F.lit(self.strengths.totals["total"])
        )
        candidates = cross_edges.withColumn(
            "gain", F.col("weight") - expected_weight
        ).where("gain > 0")
        directed_edges = candidates.selectExpr(
            "stack(2, v1, v2, v2, v1) AS (v, other)", "gain", "xxhash64(v1, v2) AS lot"
        )
        best_matches = materialize(
            directed_edges.groupBy("v").agg(
                F.expr("max_by(other, struct(gain, lot)) AS chosen")
            )
        )
        match_counts = best_matches.groupBy(
            F.expr("least(v, chosen) AS next"), F.expr("greatest(v, chosen) AS mate")
        ).count()
        mutual_matches = match_counts.where("count = 2").selectExpr(
            "stack(2, next, mate) AS chosen", "next"
        )
        return materialize_with_stats(
            lookup_join(best_matches, mutual_matches, "chosen").select("v", "next")
        )

    def contracted(self, vertex_mapping: Measured) -> "_WeightedGraph":
        relabelled = lookup_join_pairs(
            self.edges.df, vertex_mapping, "v", "left"
        ).selectExpr("coalesce(next1, v1) AS a", "coalesce(next2, v2) AS b", "weight")
        by_edge = relabelled.groupBy(
            F.expr("least(a, b) AS v1"), F.expr("greatest(a, b) AS v2")
        )
        return _WeightedGraph.of(by_edge.agg(F.sum("weight").alias("weight")))


def _relabel_vertices(
    vertices: DataFrame, vertex_mapping: Measured, otherwise: str
) -> DataFrame:
    joined = lookup_join(vertices, vertex_mapping, "v", "left")
    relabelled = joined.withColumn("v", F.expr(f"coalesce(next, {otherwise})")).drop(
        "next"
    )
    return relabelled if fits_broadcast(vertex_mapping) else materialize(relabelled)


def _with_group_stats(members: DataFrame) -> DataFrame:
    """Add the `smallest` product key and the `size` of each row's group `v`."""
    materialized_members = materialize(members)
    group_stats = materialized_members.groupBy("v").agg(
        F.min("product").alias("smallest"), F.count("*").alias("size")
    )
    return lookup_join(materialized_members, group_stats, "v")
