"""Test that the packed key shuffle generates the same similar-customer candidates as a brute-force comparison."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.support import assert_same_rows, create_session, create_df
from viewkin.operators import holders


@pytest.mark.parametrize("task_rows", ["300", "1000000"])
def test_candidate_pairs_are_top_scoring_among_smallest_baskets_per_key(
    spark, monkeypatch, task_rows
):
    monkeypatch.setattr(holders, "MEETINGS_AT_ONCE", 200)
    rng = random.Random(0)
    random_baskets = [
        sorted({0, *rng.sample(range(30), rng.randint(1, 9))}) for _ in range(80)
    ]
    baskets = sorted([*random_baskets, [98, 99]], key=len)
    keys_by_customer = [
        [*combinations(b, 1), *combinations(b[:5], 2), *combinations(b[:5], 3)]
        for b in baskets
    ]
    customers_by_key, expected = defaultdict(list), []
    for customer, keys in enumerate(keys_by_customer):
        for key in keys:
            customers_by_key[key].append(customer)
    for customer, keys in enumerate(keys_by_customer):
        match_counts, estimated_scores = (
            Counter(
                (other, len(key))
                for key in keys
                for other in customers_by_key[key][:3]
                if other != customer
            ),
            {},
        )
        for other, _ in match_counts:
            overlap_bounds = (
                match_counts[other, 1],
                (1 + math.sqrt(1 + 8 * match_counts[other, 2])) / 2,
                1 + (6 * match_counts[other, 3]) ** (1 / 3),
            )
            estimated_scores[other] = math.ceil(max(overlap_bounds)) / math.sqrt(
                len(baskets[other])
            )
        expected += [
            (customer, other)
            for _, other in sorted(
                (-score, candidate) for candidate, score in estimated_scores.items()
            )[:4]
        ]

    block_rows = [
        (n, len(b), block)
        for n, b in enumerate(baskets)
        for block in (b[::2], b[1::2])
        if block
    ]
    spark = create_session(spark, {"spark.viewkin.taskRows": task_rows})
    blocks_df = create_df(
        spark, block_rows, "id bigint, size bigint, members array<bigint>"
    )
    assert_same_rows(
        holders.generate_candidate_pairs(blocks_df, signature=5, holders=3, length=4),
        expected,
    )
