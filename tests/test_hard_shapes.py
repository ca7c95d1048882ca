"""Test iterative and approximate operators on edge cases: long chains, low-rank data, and tiny or large inputs."""

from datetime import date
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_same_rows,
    timestamp_at,
    baskets_to_pairs,
    rows,
    create_session,
    make_skewed_interactions,
    create_df,
)
from viewkin.learning.reranker import build_labelled_impressions, rerank
from viewkin.learning.vectors import (
    compute_svd_embeddings,
    train_sequence_embeddings,
    with_nearest_neighbor,
)
from viewkin.operators.groups import (
    connected_components,
    product_communities,
    find_product_families,
)
from viewkin.operators.lookalikes import similar_customers
from viewkin.operators.patterns import compute_k_core
from viewkin.operators.sampling import approximate_neighbours, estimate_similarity
from viewkin.operators.similarity import compute_item_similarity
from viewkin.operators.sketches import estimate_audience_sizes, build_audience_sketches
from viewkin.operators.walks import compute_hop_distances, pagerank
from viewkin.schemas import SCORING_REQUESTS, SIMILARITY

VIEWS_SCHEMA = "message_id bigint, sent_at timestamp_ntz, arrived_at timestamp_ntz, customer string, product string"


@pytest.fixture
def crowd(spark):
    """Return views with thousands of customers per product, where every `m`-th customer views product `m`."""
    views_df = spark.range(40_000).selectExpr(
        "id AS customer", "explode(sequence(2, 13)) AS product"
    )
    return views_df.where("customer % product = 0")


def test_each_long_chain_forms_one_connected_component(spark):
    edges_df = (
        spark.range(599).where("id != 299").selectExpr("id AS v1", "id + 1 AS v2")
    )
    components_df = connected_components(
        spark.range(601).selectExpr("id", "id AS v"), edges_df
    )
    assert (
        len(set(rows(components_df.selectExpr("id div 300", "v"))))
        == len(set(rows(components_df.select("v"))))
        == 3
    )


def test_product_family_cosine_threshold_is_inclusive(spark):
    def make_views(prefix, num_exclusive_viewers):
        shared_baskets = {
            f"{prefix}{n}": [f"{prefix}A", f"{prefix}B"] for n in range(3)
        }
        return baskets_to_pairs(shared_baskets) + [
            (f"{prefix}only{n}", f"{prefix}B") for n in range(num_exclusive_viewers)
        ]

    families_df = find_product_families(
        create_df(spark, make_views("x", 297) + make_views("y", 298))
    )
    assert_same_rows(
        families_df,
        [("xA", "xA", 2), ("xB", "xA", 2), ("yA", "yA", 1), ("yB", "yB", 1)],
    )


def test_two_cliques_with_bridge_edge_form_two_communities(either):
    baskets = {
        f"{clique}{n}": list(clique) for clique in ("abcd", "wxyz") for n in range(6)
    }
    communities = product_communities(
        create_df(either, baskets_to_pairs(baskets | {"b1": "dw", "b2": "dw"}))
    )
    assert dict(rows(communities.members.drop("strength"))) == dict(
        zip("abcdwxyz", "aaaawwww")
    )
    assert 0.45 < communities.modularity < 0.5


def test_k_core_pruning_cascades_through_chain(either):
    core = [(f"C{c}", f"P{p}") for c in range(2) for p in range(2)]
    chain = [(f"T{n}", f"P{n + step}") for n in range(1, 6) for step in (0, 1)]
    assert_same_rows(
        compute_k_core(create_df(either, core + chain), min_degree=2), core
    )


def test_hop_distances_are_directed_and_have_no_depth_limit(spark):
    model_df = create_df(
        spark, [(f"P{n}", f"P{n + 1}", (n + 1) / 20) for n in range(14)], SIMILARITY
    )
    entry_products_df = create_df(spark, [("P2",), ("unlisted",)], "product string")
    expected = [("P0", None), ("P1", None), ("unlisted", 0)] + [
        (f"P{n}", n - 2) for n in range(2, 15)
    ]
    assert_same_rows(compute_hop_distances(entry_products_df, model_df, k=1), expected)


def test_pagerank_matches_exact_solution_on_graph_with_cycles(spark):
    model_df = create_df(
        spark,
        [("A", "B", 0.9), ("C", "B", 0.5), ("D", "C", 0.1), ("X", "Y", 0.3)],
        SIMILARITY,
    )
    products, targets = "ABCDXY", "BABCYX"
    transition_matrix = np.array(
        [[target == product for target in targets] for product in products]
    )
    scores = np.linalg.solve(np.eye(6) - 0.5 * transition_matrix, np.full(6, 0.5 / 6))
    expected = list(
        zip(products, transition_matrix.sum(axis=1).tolist(), scores.tolist())
    )
    assert_same_rows(pagerank(model_df, k=1, damping=0.5), expected)


@pytest.mark.parametrize("threshold", [-0.1, 1.1, float("nan")])
def test_estimate_similarity_rejects_out_of_range_threshold(spark, threshold):
    with pytest.raises(ValueError, match="threshold"):
        estimate_similarity(create_df(spark, []), threshold)


def test_sampling_popular_products_stays_accurate(crowd):
    exact = {(a, b): value for a, b, value in rows(estimate_similarity(crowd, 0))}
    estimates = {(a, b): value for a, b, value in rows(estimate_similarity(crowd, 0.2))}
    assert estimates != exact
    assert (
        np.mean(
            [
                abs(estimates[pair] - value) <= value / 4
                for pair, value in exact.items()
                if value >= 0.2
            ]
        )
        >= 0.9
    )


def test_sample_size_increases_to_meet_quality_target(crowd, caplog):
    caplog.set_level("INFO", "viewkin")
    model_rows = rows(compute_item_similarity(crowd))
    optimal_score_sum = sum(
        max(value for *pair, value in model_rows if str(product) in pair)
        for product in range(2, 14)
    )
    neighbours_df = approximate_neighbours(crowd, k=1, quality=0.95, sample_size=1)
    assert sum(row.score for row in neighbours_df.collect()) >= 0.95 * optimal_score_sum
    assert (
        "Samples of 16 customers" in caplog.text
        or "Samples of 17 customers" in caplog.text
    )


@pytest.mark.parametrize(
    "find", [partial(approximate_neighbours, sample_size=5), similar_customers]
)
def test_estimates_are_independent_of_block_size(spark, find):
    sessions = (
        create_session(spark, {"spark.viewkin.blockSize": size})
        for size in ("4", "256", "1000000")
    )
    first, *others = (
        sorted(rows(find(create_df(session, make_skewed_interactions(products=450)))))
        for session in sessions
    )
    assert first and others == [first, first]


def test_similar_customers_expands_search_when_small_baskets_dominate_candidates(
    spark, caplog
):
    caplog.set_level("INFO", "viewkin")
    # Every key of the two identical baskets is also shared by several smaller, less similar baskets.
    subset_baskets = {
        f"decoy{n}": basket for n, basket in enumerate(combinations("abcdefgh", 5))
    }
    baskets = subset_baskets | {"twin1": "abcdefgh", "twin2": "abcdefgh"}
    result_df = similar_customers(
        create_df(spark, baskets_to_pairs(baskets)), k=1, quality=0.999
    )
    assert_same_rows(
        result_df.where("customer LIKE 'twin%'"),
        [("twin1", 1, "twin2", 1.0), ("twin2", 1, "twin1", 1.0)],
    )
    assert "search 2" in caplog.text


def test_audience_sketches_are_accurate_compact_and_ignore_duplicates(spark):
    views_df = spark.range(120_000).selectExpr(
        "'P' AS product",
        "string(id % 90000) AS customer",
        "TIMESTAMP_NTZ '2025-03-03' + make_dt_interval(id div 60000) AS arrived_at",
    )
    sketches_df = build_audience_sketches(views_df)
    first_day, second_day = sorted(rows(estimate_audience_sizes(sketches_df)))
    assert [*first_day[2:], *second_day[2:]] == pytest.approx(
        [60_000, 60_000, 60_000, 90_000], rel=0.05
    )
    assert max(len(row.sketch) for row in sketches_df.collect()) < 33_000
    duplicated_sketches_df = build_audience_sketches(
        views_df.union(views_df).repartition(7)
    ).union(sketches_df)
    assert sorted(rows(estimate_audience_sizes(duplicated_sketches_df))) == [
        first_day,
        second_day,
    ]


@pytest.mark.parametrize(("customers", "products"), [(1, 1), (5, 4), (2, 50)])
def test_svd_embeddings_have_orthonormal_columns_for_low_rank_input(
    spark, customers, products
):
    views = [(f"C{c}", f"P{p}") for c in range(customers) for p in range(products)]
    basis = np.array(
        [
            row.vector
            for row in compute_svd_embeddings(create_df(spark, views)).collect()
        ]
    )
    np.testing.assert_allclose(
        basis.T @ basis, np.diag(np.arange(10) < products), atol=1e-5
    )
    assert (basis.sum(axis=0) ** 2).sum() == pytest.approx(products)


def test_single_product_has_embedding_but_no_nearest_neighbour(spark):
    views_df = create_df(
        spark,
        [(n, timestamp_at(n), timestamp_at(n), "C1", "A") for n in range(5)],
        VIEWS_SCHEMA,
    )
    ((product, count, vector, nearest, score),) = rows(
        with_nearest_neighbor(train_sequence_embeddings(views_df))
    )
    assert (product, count, len(vector), any(vector), nearest, score) == (
        "A",
        5,
        32,
        True,
        None,
        None,
    )


def test_reranker_features_exclude_views_arriving_at_or_after_request_time(spark):
    requests_df = create_df(spark, [(1, timestamp_at(10), "C1", "A")], SCORING_REQUESTS)
    model_df = create_df(spark, [("A", "B", 0.5)], SIMILARITY)
    interactions_df = create_df(spark, [("C2", "B")])
    late_views = [
        (1, timestamp_at(5), timestamp_at(10), "C1", "A"),
        (2, timestamp_at(12), timestamp_at(12), "C1", "B"),
    ]
    baseline, with_late_views = (
        build_labelled_impressions(
            requests_df,
            model_df,
            create_df(spark, views, VIEWS_SCHEMA),
            interactions_df,
        ).first()
        for views in ([], late_views)
    )
    assert (
        with_late_views.features == baseline.features
        and with_late_views.followed
        and not baseline.followed
    )


def test_reranker_does_not_leak_labels_from_scored_requests(spark):
    def predict_probabilities(test_label):
        train_rows = [
            (n, timestamp_at(-n), "B", n % 2 == 0, [float(n % 2)]) for n in range(1, 9)
        ]
        test_rows = [
            (100 + n, timestamp_at(n), "B", test_label, [float(n)]) for n in range(2)
        ]
        schema = "request_id int, requested_at timestamp_ntz, item string, followed boolean, features array<double>"
        predictions_df = rerank(
            create_df(spark, train_rows + test_rows, schema), date(2025, 3, 9)
        ).predictions
        return [
            row.probability for row in predictions_df.orderBy("request_id").collect()
        ]

    high_prob, low_prob = predict_probabilities(True)
    assert high_prob > 0.9 > 0.1 > low_prob and predict_probabilities(
        False
    ) == pytest.approx([high_prob, low_prob])
