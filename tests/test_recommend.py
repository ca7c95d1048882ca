"""Test recommendation lists, fallbacks and responses for a given model."""

import pytest

from tests.support import (
    assert_same_rows,
    get_physical_plan,
    rows,
    create_df,
    write_parquet,
)
from viewkin.operators.recommend import (
    diff_ranked_lists,
    get_neighbours,
    recommend,
    recommend_for_requests,
)
from viewkin.schemas import RANKED_LISTS, SIMILARITY
from viewkin.sources.tables import KeyedTable

# The model for SAMPLE_BASKETS rounded to three decimals, followed by a sparser model.
FULL_MODEL = [
    ("P101", "P121", 0.5),
    ("P101", "P131", 0.707),
    ("P101", "P201", 0.816),
    ("P121", "P131", 0.707),
    ("P121", "P201", 0.816),
    ("P131", "P201", 0.577),
]
SPARSE_MODEL = [
    ("P101", "P121", 0.5),
    ("P121", "P131", 0.707),
    ("P121", "P234", 0.123),
    ("P131", "P201", 0.577),
]
REQUEST_LOG_SCHEMA = "request_id bigint, method string, query string"


@pytest.mark.parametrize(
    ("model", "product", "k", "expected"),
    [
        (FULL_MODEL, "P101", 3, [("P201", 0.816), ("P131", 0.707), ("P121", 0.5)]),
        (FULL_MODEL, "P201", 3, [("P101", 0.816), ("P121", 0.816), ("P131", 0.577)]),
        (FULL_MODEL, "P121", 2, [("P201", 0.816), ("P131", 0.707)]),
        (FULL_MODEL, "P121", 0, []),
        (SPARSE_MODEL, "P999", 3, [("P101", 0.0), ("P121", 0.0), ("P131", 0.0)]),
        ([("A", "B", 0.1)], "A", 3, [("B", 0.1)]),
        ([], "A", 3, []),
    ],
    ids=["best first", "tie", "two", "none", "fallback", "not padded", "empty model"],
)
def test_single_lookup_matches_batch_recommendations(
    spark, model, product, k, expected
):
    model = create_df(spark, model, SIMILARITY)
    ranked = [(rank, *entry) for rank, entry in enumerate(expected, 1)]
    assert rows(recommend(model, product, k)) == ranked
    requests_df = create_df(spark, [("C1", product), (None, product), ("C1", None)])
    assert_same_rows(
        recommend_for_requests(requests_df, model, k),
        [("C1", product, *entry) for entry in ranked],
    )


def test_recommend_rejects_negative_k(spark):
    with pytest.raises(ValueError, match="negative"):
        recommend(create_df(spark, FULL_MODEL, SIMILARITY), "P101", -1)


def test_lookup_uses_predicate_pushdown(spark, tmp_path):
    model_df = spark.read.parquet(
        write_parquet(tmp_path / "model.parquet", FULL_MODEL, SIMILARITY)
    )
    assert (
        "PushedFilters: [Or(EqualTo(p1,P121),EqualTo(p2,P121))]"
        in get_physical_plan(get_neighbours(model_df, "P121"))
    )
    plan = get_physical_plan(recommend(model_df, "P121"))
    assert (
        plan.count("FileScan") == plan.count("PushedFilters: [Or(") == 1
        and "hashpartitioning" not in plan
    )


def test_upserting_diff_produces_new_lists_and_is_idempotent(spark, tmp_path):
    old_rows = [
        ("A", 1, "B", 0.5),
        ("A", 2, "C", 0.4),
        ("B", 1, "A", 0.5),
        ("C", 1, "A", 0.4),
    ]
    new_rows = [
        ("A", 1, "B", 0.5),
        ("B", 1, "D", 0.7),
        ("B", 2, "A", 0.5),
        ("C", 1, "A", 0.3),
    ]
    serving_table = KeyedTable(
        spark, str(tmp_path), RANKED_LISTS, key=["product", "rank"]
    )
    serving_table.upsert(create_df(spark, old_rows, RANKED_LISTS))
    changes_df = diff_ranked_lists(
        serving_table.read(), create_df(spark, new_rows, RANKED_LISTS)
    )
    assert sorted(row.action for row in changes_df.collect()) == [
        "delete",
        "insert",
        "update",
        "update",
    ]
    for _ in range(2):
        serving_table.upsert(changes_df, delete_where="action = 'delete'")
        assert_same_rows(serving_table.read(), new_rows)
