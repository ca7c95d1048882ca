"""Test that reading a model after several daily merges resolves the latest row versions without a shuffle."""

from tests.support import (
    SAMPLE_BASKETS,
    assert_same_rows,
    timestamp_at,
    brute_force_model,
    baskets_to_pairs,
    get_physical_plan,
    rows,
    create_df,
)
from viewkin.online import OnlineModel
from viewkin.sources import tables


def test_reads_current_pairs_without_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "PARTS_PER_FOLD", 2)
    initial_views = [*baskets_to_pairs(SAMPLE_BASKETS), ("C7", "X"), ("C7", "Y")]
    new_views = [
        ("C2", "P131", timestamp_at(0)),
        ("C9", "P101", timestamp_at(1440)),
        ("C9", "new", timestamp_at(2880)),
    ]
    online = OnlineModel(spark, str(tmp_path))
    online.start(create_df(spark, initial_views))
    # Simulate an incomplete write, which leaves a gap in the version numbers.
    (tmp_path / "model" / "00000002-append-unfinished").mkdir()
    online.merge(
        create_df(
            spark,
            new_views,
            "customer string, product string, arrived_at timestamp_ntz",
        )
    )
    current_df = online.read()
    assert "hashpartitioning" not in get_physical_plan(current_df)
    assert_same_rows(current_df, rows(online.model.read()))
    assert_same_rows(
        current_df.select("p1", "p2", "value"),
        brute_force_model(initial_views + [view[:2] for view in new_views]),
    )
