"""Accuracy tests for approximate and machine learning jobs, evaluated against brute force or held-out views."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tests.support import assert_same_rows, build_baskets, brute_force_counts
from viewkin.plans import definitions
from viewkin.plans.tracking import STREAM_FOLLOW_THROUGH_SQL


def parametrize_job(job, *datasets):
    cases = [(dataset, job) for dataset in datasets or ("sf0.01", "awkward")]
    return pytest.mark.parametrize("run", cases, indirect=True, ids="-".join)


def cells(run):
    return run.sql(f"WITH {definitions.cells()} FROM cells")


def views(run, query):
    return run.sql(f"WITH {definitions.VIEWS_CTE} {query}")


def exact_cosine_similarities(pairs):
    pair_counts, product_counts = brute_force_counts(pairs)
    return {
        (a, b): count / math.sqrt(product_counts[a] * product_counts[b])
        for (a, b), count in pair_counts.items()
    }, product_counts


def validate_ranked_lists(result):
    """Assert that the rankings are well formed and return the `(item, score)` list for each key."""
    ranked_lists = defaultdict(list)
    for key, rank, item, score in sorted(result):
        entries = ranked_lists[key]
        assert rank == len(entries) + 1 and math.isfinite(score)
        assert all(
            item != prev_item and score <= prev_score
            for prev_item, prev_score in entries
        )
        entries.append((item, score))
    return ranked_lists


def top_k_score_ratio(result, exact_scores, keys):
    """Assert that the scores are exact and return their sum divided by the sum of the true top 3 scores per key."""
    scores_by_key = defaultdict(list)
    for pair, score in exact_scores.items():
        for key in pair:
            scores_by_key[key].append(score)
    ranked_lists = validate_ranked_lists(result)
    for key, entries in ranked_lists.items():
        assert len(entries) <= 3
        assert all(
            math.isclose(score, exact_scores[min(key, item), max(key, item)])
            for item, score in entries
        )
    retrieved_score = sum(score for key in keys for _, score in ranked_lists[key])
    return retrieved_score / sum(sum(sorted(scores_by_key[key])[-3:]) for key in keys)


def build_binary_matrix(pairs, customers, products):
    row_index, column_index = (
        {key: idx for idx, key in enumerate(keys)} for keys in (customers, products)
    )
    matrix = np.zeros((len(row_index), len(column_index)))
    for customer, product in pairs:
        matrix[row_index[customer], column_index[product]] = 1
    return matrix


@parametrize_job("product_communities", "sf0.01", "sf0.001")
def test_communities_are_connected_with_high_modularity(run):
    pair_counts, product_counts = brute_force_counts(cells(run))
    adjacency = defaultdict(dict)
    for (a, b), count in pair_counts.items():
        if count >= 2 and 100 * count * count >= product_counts[a] * product_counts[b]:
            adjacency[a][b] = adjacency[b][a] = count / math.sqrt(
                product_counts[a] * product_counts[b]
            )
    strengths = {
        product: sum(weights.values()) for product, weights in adjacency.items()
    }
    assert_same_rows(
        [(product, strength) for product, _, strength in run.rows],
        list(strengths.items()),
    )

    total_strength = sum(strengths.values())
    modularity = 0
    for community_id, members in build_baskets(
        (community, product) for product, community, _ in run.rows
    ).items():
        visited = {community_id}
        while (
            frontier := {
                neighbor for product in visited for neighbor in adjacency[product]
            }
            & members - visited
        ):
            visited |= frontier
        assert community_id == min(members) and visited == members
        internal_weight = sum(
            weight
            for product in members
            for neighbor, weight in adjacency[product].items()
            if neighbor in members
        )
        modularity += (
            internal_weight / total_strength
            - (sum(strengths[product] for product in members) / total_strength) ** 2
        )
    assert modularity >= 0.8


def count_popularity_hits(run, customer_filter=lambda customer: True):
    baskets = build_baskets(cells(run))
    held_out = build_baskets(views(run, "SELECT customer, product FROM views"))
    product_counts = Counter(
        product for basket in baskets.values() for product in basket
    )
    popular = sorted(
        product_counts, key=lambda product: (-product_counts[product], product)
    )
    return sum(
        not held_out[customer].isdisjoint(
            [p for p in popular[: len(basket) + 10] if p not in basket][:10]
        )
        for customer, basket in baskets.items()
        if customer_filter(customer)
    )


def get_view_sequences(run):
    seq_sql = """SELECT list(product ORDER BY sent_at, message_id)
                 FROM (FROM (SELECT DISTINCT message_id, sent_at, customer, product FROM views)
                       WHERE sent_at IS NOT NULL QUALIFY count(*) OVER (PARTITION BY product) >= 5)
                 GROUP BY customer"""
    return [sequence for (sequence,) in views(run, seq_sql)]
