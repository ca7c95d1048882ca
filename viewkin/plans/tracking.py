"""Streaming jobs that maintain product rankings, per-customer state and health metrics."""

from pyspark.sql import DataFrame, SparkSession

from viewkin.plans import definitions as sql
from viewkin.plans.inputs import Inputs, new_output_folder
from viewkin.sources.streams import backfill
from viewkin.streaming.charts import PopularProducts, TrendingProducts
from viewkin.streaming.customers import FollowThroughTracker, RecentViews
from viewkin.streaming.monitors import IngestHealthMonitor, RequestOutcomeMonitor


def stream_popular_products(
    spark: SparkSession, data_dir: str, size: int = 100
) -> DataFrame:
    """Maintain the ranking of the most popular products from the view stream."""
    inputs = Inputs(spark, data_dir)
    popular = PopularProducts(
        spark, new_output_folder(spark, "popular"), inputs["interactions"], size
    )
    views = inputs.replay("view_stream")
    backfill([views], lambda: popular.start(views.stream()))
    return popular.chart.read()


STREAM_POPULAR_PRODUCTS_SQL = f"""
WITH {sql.VIEWS_CTE}, {sql.cells(sql.ALL_INTERACTIONS_SUBQUERY)}
SELECT row_number() OVER (ORDER BY n DESC, product)::INT AS rank, product, n AS customers,
       n - (SELECT count(DISTINCT customer) FROM interactions i WHERE i.product = a.product) AS gained
FROM audiences a QUALIFY rank <= 100"""


def stream_trending_products(
    spark: SparkSession, data_dir: str, hours: int = 6, size: int = 3
) -> DataFrame:
    """Rank products by distinct viewers over a window of `hours` hours that slides hourly."""
    trending = TrendingProducts(
        spark, new_output_folder(spark, "trending"), hours, size
    )
    views = Inputs(spark, data_dir).replay("view_stream")
    backfill([views], lambda: trending.start(views.stream()))
    return trending.chart.read()


STREAM_TRENDING_PRODUCTS_SQL = f"""
WITH {sql.VIEWS_CTE},
counts AS (
    SELECT date_trunc('hour', sent_at) - to_hours(back) AS window_start, product, count(DISTINCT customer) AS customers
    FROM views, range(6) AS hours(back) WHERE sent_at IS NOT NULL GROUP BY ALL)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY customers DESC, product)::INT AS rank,
       product, customers
FROM counts QUALIFY rank <= 3"""


def stream_recent_view_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each customer's five most recently viewed products and three recommendations based on them."""
    inputs = Inputs(spark, data_dir)
    recent_views = RecentViews(
        spark, new_output_folder(spark, "recent_views"), inputs["stored_similarity"]
    )
    views = inputs.replay("view_stream")
    backfill([views], lambda: recent_views.start(views.stream()))
    return recent_views.read()


STREAM_RECENT_VIEW_RECOMMENDATIONS_SQL = f"""
WITH {sql.VIEWS_CTE}, {sql.STORED_LISTS_CTE},
latest AS (
    SELECT customer, product, max(place) AS newest
    FROM (SELECT *, rank() OVER (ORDER BY coalesce(sent_at, arrived_at), message_id) AS place FROM views)
    GROUP BY customer, product QUALIFY row_number() OVER (PARTITION BY customer ORDER BY newest DESC) <= 5),
candidates AS (
    SELECT customer, item, max(score) AS best FROM latest l JOIN partners USING (product)
    WHERE NOT EXISTS (FROM latest o WHERE o.customer = l.customer AND o.product = item) GROUP BY ALL)
SELECT customer, recent, coalesce(items, []) AS items
FROM (SELECT customer, list(product ORDER BY newest DESC) AS recent FROM latest GROUP BY customer)
LEFT JOIN (SELECT customer, list(item ORDER BY best DESC, item)[:3] AS items FROM candidates GROUP BY customer)
USING (customer)"""


def stream_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the request and view streams to find recommendations that the customer subsequently viewed."""
    inputs = Inputs(spark, data_dir)
    tracker = FollowThroughTracker(
        spark, new_output_folder(spark, "follow_through"), inputs["stored_similarity"]
    )
    requests = inputs.replay("scoring_requests")
    views = inputs.replay("view_stream")
    backfill(
        [requests, views], lambda: tracker.start(requests.stream(), views.stream())
    )
    return tracker.matches.read()


STREAM_FOLLOW_THROUGH_SQL = f"""
WITH {sql.VIEWS_CTE}, {sql.VALID_REQUESTS_CTE}, {sql.STORED_LISTS_CTE}
SELECT request_id, rank, item, min(sent_at) AS viewed_at
FROM asked a JOIN stored_lists USING (product)
JOIN views v ON v.customer = a.customer AND v.product = item
            AND sent_at > requested_at AND sent_at <= requested_at + INTERVAL 30 MINUTES
GROUP BY ALL"""


def stream_ingest_health(
    spark: SparkSession, data_dir: str, late_seconds: int = 120
) -> DataFrame:
    """Monitor the view stream by hour: redeliveries, malformed and late messages, and new customer-product pairs."""
    inputs = Inputs(spark, data_dir)
    monitor = IngestHealthMonitor(
        spark,
        new_output_folder(spark, "ingest_health"),
        inputs["interactions"],
        late_seconds,
    )
    views = inputs.replay("view_stream")
    backfill([views], lambda: monitor.start(views.stream()))
    return monitor.hours.read()


STREAM_INGEST_HEALTH_SQL = f"""
WITH {sql.VIEWS_CTE},
firsts AS (
    SELECT date_trunc('hour', min(arrived_at)) AS hour_start
    FROM views ANTI JOIN interactions USING (customer, product) GROUP BY customer, product),
hours AS (
    SELECT date_trunc('hour', arrived_at) AS hour_start, count(*) AS deliveries,
           count(DISTINCT message_id) AS messages,
           count(DISTINCT message_id) FILTER (product IS NULL) AS unusable,
           count(DISTINCT message_id) FILTER (arrived_at > sent_at + INTERVAL 120 SECONDS) AS late
    FROM messages GROUP BY ALL)
SELECT *, (SELECT count(*) FROM firsts f WHERE f.hour_start = h.hour_start) AS new_pairs FROM hours h"""


def stream_request_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the request log by hour: counts of served requests, and of rejected requests by reason."""
    monitor = RequestOutcomeMonitor(spark, new_output_folder(spark, "request_outcomes"))
    request_log = Inputs(spark, data_dir).replay("request_log")
    backfill([request_log], lambda: monitor.start(request_log.stream()))
    return monitor.hours.read()


STREAM_REQUEST_ERRORS_SQL = f"""
WITH {sql.REQUESTS_CTE}
SELECT date_trunc('hour', requested_at) AS hour_start, outcome, count(*) AS requests FROM checked GROUP BY ALL"""
