"""Test that serving lists stay exact when most of a large model is pruned before sorting."""

import random
from itertools import combinations

from tests.support import rows, expected_stored_lists, create_df
from viewkin.operators.recommend import ServingLists, prune_neighbour_candidates
from viewkin.schemas import SIMILARITY


def test_prunes_low_scoring_neighbours_before_sort_and_keeps_ties(spark):
    rng = random.Random(0)
    pairs = [
        (f"P{a}", f"P{b}", rng.randint(1, 40) / 40)
        for a, b in combinations(range(400), 2)
    ]
    pairs += [("rare", "P1", 0.001), *(("tied", f"P{n}", 0.5) for n in range(400))]
    model_df = create_df(spark, pairs, SIMILARITY)
    assert prune_neighbour_candidates(model_df).count() < len(pairs)
    lists_df = ServingLists.from_model(model_df).lists.df.select(
        "product", "entries.item", "entries.score"
    )
    assert {
        product: list(zip(items, scores)) for product, items, scores in rows(lists_df)
    } == expected_stored_lists(pairs)[0]
