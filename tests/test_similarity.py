"""Test cosine similarity and top-k lists against hand-computed sample values and brute force on skewed data."""

import math

import pytest
from pyspark.mllib.linalg.distributed import RowMatrix

from tests.support import (
    FIXED_PARTITIONS_CONF,
    SAMPLE_BASKETS,
    assert_same_rows,
    build_baskets,
    brute_force_counts,
    brute_force_lists,
    brute_force_model,
    max_partition_fraction,
    baskets_to_pairs,
    rows,
    create_session,
    make_skewed_interactions,
    create_df,
)
from viewkin.operators.interactions import as_interactions
from viewkin.operators.matrix import ViewMatrix
from viewkin.operators.similarity import (
    select_canonical_pairs,
    compute_item_similarity,
    score_pairs,
    compute_top_neighbours,
)

SAMPLE_MODEL = [
    ("P101", "P121", 1 / 2),
    ("P101", "P131", 1 / math.sqrt(2)),
    ("P101", "P201", 2 / math.sqrt(6)),
    ("P121", "P131", 1 / math.sqrt(2)),
    ("P121", "P201", 2 / math.sqrt(6)),
    ("P131", "P201", 1 / math.sqrt(3)),
]


@pytest.mark.parametrize(
    "extra",
    [
        [],
        baskets_to_pairs(SAMPLE_BASKETS),
        [(None, "P101"), ("C1", None)],
        [("C9", "P900")],
    ],
    ids=["as it is", "every row twice", "null keys", "a product that shares nobody"],
)
def test_item_similarity_on_sample_baskets(spark, extra):
    model_df = compute_item_similarity(
        create_df(spark, baskets_to_pairs(SAMPLE_BASKETS) + extra)
    )
    assert model_df.dtypes == [("p1", "string"), ("p2", "string"), ("value", "double")]
    assert_same_rows(model_df, SAMPLE_MODEL)


def test_single_product_customer_lowers_only_that_products_scores(spark):
    model_df = compute_item_similarity(
        create_df(spark, baskets_to_pairs(SAMPLE_BASKETS) + [("C9", "P101")])
    )
    assert_same_rows(
        model_df,
        [
            (a, b, v * math.sqrt(2 / 3) if a == "P101" else v)
            for a, b, v in SAMPLE_MODEL
        ],
    )


def test_columns_are_resolved_by_name_and_cast_to_string(spark):
    orders_df = create_df(spark, [(9, 1.5, 10)], "part int, price double, buyer int")
    assert rows(as_interactions(orders_df, "buyer", "part")) == [("10", "9")]
    with pytest.raises(ValueError, match="customer"):
        compute_item_similarity(orders_df)


def test_model_matches_mllib_column_similarities(spark):
    baskets = build_baskets(make_skewed_interactions()).values()
    products = sorted(set().union(*baskets))
    dense_rdd = spark.sparkContext.parallelize(
        [[float(p in basket) for p in products] for basket in baskets], 1
    )
    entries = RowMatrix(dense_rdd).columnSimilarities().entries.collect()
    expected = [
        (products[entry.i], products[entry.j], entry.value) for entry in entries
    ]
    assert_same_rows(
        compute_item_similarity(create_df(spark, make_skewed_interactions())), expected
    )


def test_basket_tiling_does_not_drop_or_duplicate_pairs(tight):
    views = make_skewed_interactions(seed=2)
    assert_same_rows(
        compute_item_similarity(create_df(tight, views).repartition(5)),
        brute_force_model(views),
    )


def test_large_basket_pairs_are_spread_across_partitions(spark):
    spark = create_session(
        spark, FIXED_PARTITIONS_CONF | {"spark.viewkin.blockSize": "32"}
    )
    pairs_df = ViewMatrix.of(
        spark.range(600).selectExpr("'crawler' AS customer", "id AS product")
    ).pairs()
    assert pairs_df.count() == 600 * 599 // 2
    assert max_partition_fraction(pairs_df) < 0.2


@pytest.mark.parametrize(
    ("k", "min_shared", "products"), [(1, 1, 150), (3, 1, 60), (5, 2, 30), (0, 1, 30)]
)
def test_pruned_top_neighbours_match_brute_force(either, k, min_shared, products):
    views = make_skewed_interactions(seed=k, products=products)
    neighbours_df = compute_top_neighbours(
        ViewMatrix.of(create_df(either, views)), k, min_shared
    )
    assert_same_rows(neighbours_df.drop("co"), brute_force_lists(views, k, min_shared))


@pytest.mark.parametrize("min_shared", [2, 4])
def test_giant_baskets_count_towards_pairs_meeting_min_shared(tight, min_shared):
    views = make_skewed_interactions(seed=3)
    pair_counts, _ = brute_force_counts(views)
    pairs_df = select_canonical_pairs(
        score_pairs(ViewMatrix.of(create_df(tight, views)), min_shared), "co"
    )
    assert_same_rows(
        pairs_df,
        [(*pair, count) for pair, count in pair_counts.items() if count >= min_shared],
    )


def test_top_neighbours_avoids_pair_explosion_for_giant_basket(spark):
    crawler_views_df = spark.range(100_000, 200_000).selectExpr(
        "'crawler' AS customer", "id AS product"
    )
    neighbours_df = compute_top_neighbours(ViewMatrix.of(crawler_views_df), k=1)
    assert_same_rows(
        neighbours_df.groupBy("item", "score").count(),
        [("100000", 1.0, 99_999), ("100001", 1.0, 1)],
    )


def test_top_neighbours_skips_pair_generation_for_many_overlapping_giant_baskets(
    spark, monkeypatch
):
    crawler_baskets = {
        f"crawler{n}": [f"P{p}" for p in range(n % 2 * 20, 60 + n % 3 * 10)]
        for n in range(70)
    }
    views = baskets_to_pairs(
        crawler_baskets | {"C1": ["P1", "P70", "own"], "C2": ["P1", "P70"]}
    )
    captured_dfs = []
    original_pairs = ViewMatrix.pairs
    monkeypatch.setattr(
        ViewMatrix,
        "pairs",
        lambda matrix: captured_dfs.append(original_pairs(matrix)) or captured_dfs[-1],
    )
    conf = {"spark.viewkin.giantBasket": "20", "spark.viewkin.blockSize": "16"}
    neighbours_df = compute_top_neighbours(
        ViewMatrix.of(create_df(create_session(spark, conf), views))
    )
    assert_same_rows(neighbours_df.drop("co"), brute_force_lists(views, 3))
    assert [pairs_df.count() for pairs_df in captured_dfs] == [4]
