"""Streaming results are independent of batch boundaries, batch order, redeliveries and crashes."""

import threading
import time

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    FileStreamSource,
    assert_same_rows,
    timestamp_at,
    brute_force_model,
    drain,
    rows,
    create_df,
)
from viewkin.operators.recommend import recommend_for_requests
from viewkin.schemas import (
    INTERACTIONS,
    REQUEST_LOG,
    SCORING_REQUESTS,
    SIMILARITY,
    VIEW_MESSAGES,
)
from viewkin.sources.tables import Table
from viewkin.streaming.charts import PopularProducts, TrendingProducts
from viewkin.streaming.customers import FollowThroughTracker, RecentViews
from viewkin.streaming.monitors import IngestHealthMonitor, RequestOutcomeMonitor


def message(message_id, value, minute=0, arrival=None):
    return (
        message_id,
        timestamp_at(minute),
        timestamp_at(minute if arrival is None else arrival),
        value,
    )


def wait_until(query, condition, timeout_seconds=180):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert not query.awaitTermination(0.2) and time.monotonic() < deadline


@pytest.fixture
def views(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "views", VIEW_MESSAGES)


@pytest.fixture
def requests(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "requests", SCORING_REQUESTS)


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "state")


@pytest.fixture
def crash_and_resume(monkeypatch):
    """Return a helper that fails a query right after it writes to the given table, then restarts it."""

    def run(start_query, table_name):
        original_write = Table._write

        def write_then_fail(self, *args):
            original_write(self, *args)
            if self.path.endswith(table_name):
                raise RuntimeError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(Table, "_write", write_then_fail)
            drain(start_query())
        drain(start_query())

    return run


def test_streaming_requests_are_scored_like_batch_requests(either, tmp_path, path):
    requests = FileStreamSource(either, tmp_path / "requests", INTERACTIONS)
    requests.send(("C1", "B"), ("C1", "new"))
    scored_df = recommend_for_requests(
        requests.stream(), create_df(either, [("A", "B", 0.5)], SIMILARITY)
    )
    drain(
        scored_df.writeStream.start(
            f"{path}/scored", "parquet", checkpointLocation=f"{path}/checkpoint"
        )
    )
    assert_same_rows(
        either.read.parquet(f"{path}/scored"),
        [("C1", "B", 1, "A", 0.5), ("C1", "new", 1, "A", 0.0)],
    )


def test_popular_products_counts_distinct_customers(
    spark, views, path, crash_and_resume
):
    def start_query():
        return PopularProducts(spark, path, size=1).start(views.stream())

    views.send(message(1, "C1,A"), message(2, "C1,B"))
    drain(start_query())
    assert rows(PopularProducts(spark, path).chart.read()) == [(1, "A", 1, 1)]
    views.send(message(3, "C1,A"), message(4, "C2,B"))
    crash_and_resume(start_query, "audiences")
    assert rows(PopularProducts(spark, path).chart.read()) == [(1, "B", 2, 2)]


def test_late_views_update_earlier_trending_window(
    spark, views, path, crash_and_resume
):
    trending = TrendingProducts(spark, path, hours=1, size=1)
    views.send(message(1, "C1,A"), message(2, "C1,B"), message(3, "C1,A", 6000))
    crash_and_resume(lambda: trending.start(views.stream()), "chart")
    views.send(message(1, "C1,A"), message(4, "C2,B", 59, arrival=7000))
    drain(trending.start(views.stream()))
    assert_same_rows(
        trending.chart.read(),
        [(timestamp_at(0), 1, "B", 2), (timestamp_at(6000), 1, "A", 1)],
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_recent_views_orders_late_views_by_event_time(spark, views, path):
    model = create_df(
        spark,
        [("A", "B", 0.9), ("A", "X", 0.2), ("C", "X", 0.8), ("A", "C", 1.0)],
        SIMILARITY,
    )
    recent_views = RecentViews(spark, path, model, remembered=2)
    for batch in (
        [message(1, "C1,A", 30), message(2, "C1,B", 10), message(3, "C2,Z")],
        [message(4, "C1,C", 20, 900)],
    ):
        views.send(*batch)
        drain(recent_views.start(views.stream()))
    assert_same_rows(
        recent_views.read(), [("C1", ["A", "C"], ["B", "X"]), ("C2", ["Z"], [])]
    )


def test_follow_through_matches_late_requests_and_views(
    spark, views, requests, path, crash_and_resume
):
    tracker = FollowThroughTracker(
        spark, path, create_df(spark, [("A", "B", 0.5)], SIMILARITY)
    )

    def start_query():
        return tracker.start(requests.stream(), views.stream())

    requests.send((1, timestamp_at(10), "C1", "A"), (2, timestamp_at(9), "C2", "A"))
    views.send(message(1, "C1,B", 40), message(2, "C2,B", 40), message(3, "C2,B", 9))
    drain(start_query())
    assert rows(tracker.matches.read()) == [(1, 1, "B", timestamp_at(40))]
    requests.send((3, timestamp_at(29), "C2", "A"))
    views.send(message(4, "C1,B", 15, arrival=5000))
    crash_and_resume(start_query, "moments")
    assert_same_rows(
        tracker.matches.read(),
        [(1, 1, "B", timestamp_at(15)), (3, 1, "B", timestamp_at(40))],
    )


def test_new_pair_is_reassigned_to_earliest_arrival_hour(
    spark, views, path, crash_and_resume
):
    monitor = IngestHealthMonitor(spark, path, create_df(spark, [("C1", "known")]))
    late_message = message(1, "C1,new", 0, arrival=70)
    views.send(late_message, message(2, "C1,known", 70), message(3, "junk", 70))
    drain(monitor.start(views.stream()))
    assert rows(monitor.hours.read()) == [(timestamp_at(60), 3, 3, 1, 1, 1)]
    views.send(late_message, message(4, "C1,new", 5))
    crash_and_resume(lambda: monitor.start(views.stream()), "hours")
    assert_same_rows(
        monitor.hours.read(),
        [(timestamp_at(0), 1, 1, 0, 0, 1), (timestamp_at(60), 4, 3, 1, 1, 0)],
    )


def test_requests_are_deduplicated_across_batches(spark, tmp_path, path):
    request_log = FileStreamSource(spark, tmp_path / "log", REQUEST_LOG)
    monitor = RequestOutcomeMonitor(spark, path)
    ok_request = (1, timestamp_at(5), "GET", "customer=C&product=A")
    for batch in (
        [ok_request, (2, timestamp_at(9000), "PUT", None)],
        [ok_request, (3, timestamp_at(6), "GET", "product=A&customer=")],
    ):
        request_log.send(*batch)
        drain(monitor.start(request_log.stream()))
    assert_same_rows(
        monitor.hours.read(),
        [(timestamp_at(0), "ok", 2), (timestamp_at(9000), "bad_method", 1)],
    )


def test_health_monitor_checkpoints_snapshots_instead_of_changelogs(
    spark, views, tmp_path
):
    monitor = IngestHealthMonitor(
        spark, str(tmp_path / "health"), create_df(spark, [("C1", "A")])
    )
    views.send(message(1, "C1,B"))
    drain(monitor.start(views.stream()))
    assert any(tmp_path.rglob("*.zip")) and not any(tmp_path.rglob("*.changelog"))


def test_health_monitor_excludes_historical_views_from_state(spark, views, path):
    monitor = IngestHealthMonitor(
        spark,
        path,
        create_df(spark, [(f"C{n}", "A") for n in range(500)] * 2 + [(None, "B")]),
    )
    views.send(message(1, "C1,A"), message(2, "C1,B"))
    query = monitor.start(views.stream())
    drain(query)
    assert (
        max(
            state.numRowsTotal
            for progress in query.recentProgress
            for state in progress.stateOperators
        )
        == 5
    )
    assert rows(monitor.hours.read()) == [(timestamp_at(0), 2, 2, 0, 0, 1)]
