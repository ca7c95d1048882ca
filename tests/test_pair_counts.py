"""Test that pair counts are exact and that parallelism scales with the number of pairs."""

import re

import pyarrow.parquet as pq

from tests import support
from tests.support import (
    assert_same_rows,
    create_session,
    make_skewed_interactions,
    create_df,
)
from viewkin.operators import matrix
from viewkin.operators.matrix import ViewMatrix
from viewkin.operators.similarity import compute_item_similarity, compute_top_neighbours
from viewkin.store import Store

LIMITS_CONF = {
    "spark.viewkin.blockSize": "16",
    "spark.viewkin.taskRows": "1000",
    "spark.viewkin.hotKeyRows": "50",
}


def test_short_and_wide_ids_produce_exact_pairs_in_bounded_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(matrix, "SHORT_IDS", 32)
    views = make_skewed_interactions(seed=4, products=150)
    interactions_df = create_df(create_session(spark, LIMITS_CONF), views)
    model_df = compute_item_similarity(interactions_df)
    assert support.max_partition_fraction(model_df) < 0.3
    assert_same_rows(model_df, support.brute_force_model(views))
    assert_same_rows(
        compute_top_neighbours(ViewMatrix.of(interactions_df)).drop("co"),
        support.brute_force_lists(views, 3),
    )


def test_keeps_all_pairs_when_product_ids_exceed_16_bits(spark):
    chain_df = spark.range(70_000).selectExpr(
        "id AS customer", "explode(array(id, id + 1)) AS product"
    )
    step_counts_df = (
        compute_item_similarity(chain_df)
        .selectExpr("abs(int(p1) - int(p2)) AS step")
        .groupBy("step")
        .count()
    )
    assert_same_rows(step_counts_df, [(1, 70_000)])


def test_store_trains_from_packed_baskets(spark, tmp_path):
    views = make_skewed_interactions(seed=5, products=60)
    source_path = support.write_parquet(tmp_path / "views.parquet", views)
    model_df = Store(
        create_session(spark, LIMITS_CONF),
        str(tmp_path / "store"),
        interactions=source_path,
    ).train(0)
    assert not re.search(
        r"Exchange hashpartitioning\(customer.*REPARTITION",
        support.get_physical_plan(model_df),
    )
    assert_same_rows(model_df, support.brute_force_model(views))


def test_published_models_use_zstd_compression(spark, tmp_path):
    source_path = support.write_parquet(
        tmp_path / "views.parquet", [("C1", "A"), ("C1", "B")]
    )
    assert_same_rows(
        Store(spark, str(tmp_path / "store"), interactions=source_path).refresh(),
        [("A", "B", 1.0)],
    )
    (file,) = (tmp_path / "store" / "model").rglob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
