"""Test that retraining produces the exact model while limiting reads and shuffle volume."""

import pyarrow.parquet as pq

from tests import support
from tests.support import (
    assert_same_rows,
    brute_force_model,
    create_session,
    make_skewed_interactions,
    create_df,
    write_parquet,
)
from viewkin.store import Store

LIMITS_CONF = {"spark.viewkin.blockSize": "16", "spark.viewkin.taskRows": "1000"}
VIEWS = [("C1", "A"), ("C1", "B"), ("C1", "B"), ("C2", "A"), (None, "B")]


def test_pairs_are_packed_for_shuffle_and_spread_across_partitions(spark, tmp_path):
    views = make_skewed_interactions(seed=6, products=120)
    source_path = write_parquet(tmp_path / "views.parquet", views)
    model_df = Store(
        create_session(spark, LIMITS_CONF),
        str(tmp_path / "store"),
        interactions=source_path,
    ).train(0)
    assert "hashpartitioning(j1" not in support.get_physical_plan(model_df)
    assert support.max_partition_fraction(model_df) < 0.3
    assert_same_rows(model_df, brute_force_model(views))


def test_retraining_does_not_reread_processed_views(spark, tmp_path):
    store = Store(
        spark,
        str(tmp_path / "store"),
        interactions=write_parquet(tmp_path / "views.parquet", VIEWS),
    )
    store.refresh()
    # Deliberately corrupt the source file so that any further read fails.
    (tmp_path / "views.parquet").write_text("not a table")
    new_views = [("C1", "A"), ("C2", "B"), ("C2", "C"), ("C3", "C")]
    store.interactions.append(create_df(spark, new_views))
    assert_same_rows(store.refresh(), brute_force_model(VIEWS + new_views))
    for file in (tmp_path / "store" / "model").rglob("*.parquet"):
        scores = pq.read_table(file)["value"].to_pylist()
        assert scores == sorted(scores)


def test_training_excludes_overwritten_views_and_later_versions(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    replacement_views = [("C1", "X"), ("C1", "Y")]
    new_views = [("C1", "Z")]
    store.interactions.append(create_df(spark, VIEWS))
    store.refresh()
    store.interactions.replace(create_df(spark, replacement_views))
    store.interactions.append(create_df(spark, new_views))
    assert_same_rows(store.refresh(), brute_force_model(replacement_views + new_views))
    assert_same_rows(store.train(2), brute_force_model(replacement_views))
