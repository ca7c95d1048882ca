"""Test that partition sizes stay bounded when aggregating stored rows, regardless of table size."""

from collections import Counter

from tests.support import (
    assert_same_rows,
    timestamp_at,
    max_partition_fraction,
    create_session,
    write_parquet,
)
from viewkin.plans import loading
from viewkin.schemas import VIEW_MESSAGES

LIMITS_CONF = {"spark.viewkin.taskRows": "200", "spark.viewkin.hotKeyRows": "50"}
VIEWS = (
    [(f"C{n}", f"P{n % 7}") for n in range(2_000)]
    + [(None, "A")] * 300
    + [("A", None), (None, None)] * 2
)


def write_test_tables(data_dir):
    write_parquet(data_dir / "interactions.parquet", VIEWS)
    write_parquet(
        data_dir / "view_stream.parquet",
        [(1, timestamp_at(0), timestamp_at(0), "C1,P1")],
        VIEW_MESSAGES,
    )
    return str(data_dir)


def test_archive_counts_use_bounded_partitions(spark, tmp_path):
    counts_df = loading.archive_interactions(
        create_session(spark, LIMITS_CONF), write_test_tables(tmp_path)
    )
    assert_same_rows(
        counts_df,
        [(1, *view, count) for view, count in Counter(VIEWS).items()]
        + [(2, "C1", "P1", 1)],
    )
    assert max_partition_fraction(counts_df) < 0.2


def test_stream_ingest_counts_use_bounded_partitions(spark, tmp_path):
    counts_df = loading.stream_ingest(
        create_session(spark, LIMITS_CONF), write_test_tables(tmp_path)
    )
    assert_same_rows(
        counts_df,
        [(*view, count) for view, count in Counter([*VIEWS, ("C1", "P1")]).items()],
    )
    assert max_partition_fraction(counts_df) < 0.2


def test_long_keys_increase_partition_count(spark, tmp_path):
    views = [(f"C{n}", "x" * 1_000) for n in range(300)]
    data_dir = write_test_tables(tmp_path)
    write_parquet(tmp_path / "interactions.parquet", views)
    counts_df = loading.stream_ingest(
        create_session(spark, LIMITS_CONF | {"spark.viewkin.taskRows": "1000"}),
        data_dir,
    )
    assert_same_rows(counts_df, [(*view, 1) for view in [*views, ("C1", "P1")]])
    assert max_partition_fraction(counts_df) < 0.2
