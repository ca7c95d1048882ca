"""Operators on time-ordered views: sessionization, view transitions and recommendation follow-through.

A window partitioned only by customer would send all of a crawler's views to one task. To avoid that skew,
these operators also partition by time bucket, or number the rows using range partitioning.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewkin.functions.times import time_bucket, within_minutes
from viewkin.operators.joins import lookup_join
from viewkin.operators.matrix import ViewMatrix
from viewkin.operators.ranking import add_row_numbers, top_k
from viewkin.operators.similarity import select_canonical_pairs, score_pairs
from viewkin.sources.scratch import materialize

# Inactivity longer than this ends a session.
SESSION_GAP_MINUTES = 30

# Use the event time if present, otherwise the arrival time.
VIEW_TIME_EXPR = "coalesce(sent_at, arrived_at)"


def sessionize_views(
    views: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Return `(customer, session_start, product)`, possibly with duplicates.

    Inactivity longer than `gap_minutes` starts a new session. Views in one time bucket of that length always
    share a session, so the window that detects gaps processes one row per customer and bucket, not one per view.
    """
    timed_views = views.selectExpr("customer", "product", f"{VIEW_TIME_EXPR} AS time")
    grouped = timed_views.groupBy(
        "customer", time_bucket("time", gap_minutes).alias("slot"), "product"
    )
    product_buckets = materialize(
        grouped.agg(F.min("time").alias("first"), F.max("time").alias("last"))
    )
    buckets = product_buckets.groupBy("customer", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    window = Window.partitionBy("customer").orderBy("slot")
    with_previous = buckets.withColumn("previous", F.lag("last").over(window))
    new_session_start = F.when(
        within_minutes("previous", "first", gap_minutes), None
    ).otherwise(F.col("first"))
    sessions = with_previous.select(
        "customer", "slot", F.max(new_session_start).over(window).alias("session_start")
    )
    return lookup_join(product_buckets, sessions, ["customer", "slot"]).select(
        "customer", "session_start", "product"
    )


def compute_session_similarity(
    views: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Return `(p1 < p2, sessions, value)`: cosine similarity with sessions instead of customers as baskets."""
    baskets = sessionize_views(views, gap_minutes).selectExpr(
        "concat(string(session_start), '/', customer) AS customer", "product"
    )
    return select_canonical_pairs(
        score_pairs(ViewMatrix.of(baskets)), F.col("co").alias("sessions"), "value"
    )


def deduplicate_timed_views(views: DataFrame) -> DataFrame:
    """Deduplicate view messages and drop those with a null `sent_at`."""
    return (
        views.where("sent_at IS NOT NULL")
        .select("customer", "sent_at", "message_id", "product")
        .distinct()
    )


def with_next_views(views: DataFrame, max_distance: int = 1) -> DataFrame:
    """Pair each view from `deduplicate_timed_views` with the customer's next `max_distance` views.

    Adds `next_product`, `next_at` and the `distance` between the two views, starting at 1.
    """
    ordered = add_row_numbers(
        views, ["customer", "sent_at", "message_id"], "position"
    ).df
    current_views = ordered.selectExpr(
        *views.columns, "position", f"explode(sequence(1, {max_distance})) AS distance"
    )
    next_views = ordered.selectExpr(
        "customer", "position", "product AS next_product", "sent_at AS next_at"
    )
    shifted_views = current_views.withColumn("position", F.expr("position + distance"))
    return shifted_views.join(next_views, ["customer", "position"]).drop("position")


def get_transitions(
    views: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Return the views immediately followed by a view of a different `next_product` in the same session."""
    consecutive_views = with_next_views(deduplicate_timed_views(views))
    return consecutive_views.where(
        within_minutes("sent_at", "next_at", gap_minutes)
    ).where("product != next_product")


def rank_next_viewed(views: DataFrame, k: int = 3) -> DataFrame:
    """Return `(product, rank, item, customers)`: the `k` items most customers viewed next, with ties broken by key.

    Unlike cosine similarity, this is directional. Counting distinct customers keeps one heavy user from dominating.
    """
    grouped = get_transitions(views).groupBy(
        "product", F.col("next_product").alias("item")
    )
    customer_count = F.count_distinct("customer").alias("customers")
    ranked = top_k(
        grouped.agg(customer_count), "product", [F.desc("customers"), "item"], k
    )
    return ranked.select("product", "rank", "item", "customers")


def with_next_event(
    requests: DataFrame, events: DataFrame, on: list[str], time_col: str, minutes: int
) -> DataFrame:
    """Add `time_col`: the earliest event time within `minutes` after `requested_at`, or null."""
    return _asof_join(requests, events, on, time_col, minutes, later=True)


def with_previous_event(
    requests: DataFrame, events: DataFrame, on: list[str], time_col: str, minutes: int
) -> DataFrame:
    """Add `time_col`: the latest event time within `minutes` before `requested_at`, or null."""
    return _asof_join(requests, events, on, time_col, minutes, later=False)


def _asof_join(
    requests: DataFrame,
    events: DataFrame,
    on: list[str],
    time_col: str,
    minutes: int,
    later: bool,
) -> DataFrame:
    """Perform an as-of join in one sorted pass over the distinct request and event timestamps.

    A range join would pair every request of a heavy user with every nearby event. Here each event
    is only replicated to the one adjacent time bucket whose requests could still match it.
    """
    request_times = requests.selectExpr(
        *on, "requested_at AS time", "false AS is_event"
    )
    timeline = (
        request_times.union(events.selectExpr(*on, time_col, "true"))
        .dropna()
        .distinct()
    )
    bucket = time_bucket("time", minutes)
    buckets = F.when(
        F.col("is_event"), F.array(bucket, bucket - 1 if later else bucket + 1)
    ).otherwise(F.array(bucket))
    # On equal timestamps the request sorts first, so it does not match the event.
    order_by = [F.desc("time") if later else F.asc("time"), "is_event"]
    window = (
        Window.partitionBy(*on, "slot")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    last_event = F.last(F.expr("if(is_event, time, NULL)"), ignorenulls=True).over(
        window
    )
    nearest = (
        timeline.withColumn("slot", F.explode(buckets))
        .withColumn(time_col, last_event)
        .where("NOT is_event")
    )
    within_tolerance = (
        within_minutes("time", time_col, minutes)
        if later
        else within_minutes(time_col, "time", minutes)
    )
    matches = nearest.where(within_tolerance).selectExpr(
        *on, "time AS requested_at", time_col
    )
    return lookup_join(requests, matches, [*on, "requested_at"], "left")


def with_follow_through(
    impressions: DataFrame, views: DataFrame, minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Add `viewed_at` to each `(customer, item, requested_at)` row: the item's next view within `minutes`, or null."""
    item_views = views.selectExpr("customer", "product AS item", "sent_at AS viewed_at")
    return with_next_event(
        impressions, item_views, ["customer", "item"], "viewed_at", minutes
    )
