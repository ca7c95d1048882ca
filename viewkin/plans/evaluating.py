"""Jobs that evaluate model quality, staleness and exposure bias."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from viewkin.operators import evaluation, reports
from viewkin.operators.backtest import (
    compare_refresh_intervals,
    recommend_as_of_midnight,
)
from viewkin.operators.similarity import compute_item_similarity
from viewkin.plans import definitions as sql
from viewkin.plans.inputs import Inputs


def holdout_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's hit rate on held-out views with a popularity baseline."""
    return evaluation.holdout_hit_rate(Inputs(spark, data_dir)["interactions"])


HOLDOUT_HIT_RATE_SQL = f"""
WITH drawn AS (
    SELECT *, count(*) OVER (PARTITION BY customer) > 1
              AND row_number() OVER (PARTITION BY customer ORDER BY md5(customer || '|' || product)) = 1 AS is_hidden
    FROM (SELECT DISTINCT customer, product FROM interactions WHERE customer || product IS NOT NULL)),
hidden AS (SELECT customer, product AS item FROM drawn WHERE is_hidden),
{sql.build_model_cte("(FROM drawn WHERE NOT is_hidden)")}, {sql.HISTORY_RECOMMENDATIONS_CTE},
places AS (SELECT product, row_number() OVER (ORDER BY n DESC, product) AS place FROM audiences),
popular AS (
    SELECT customer, product AS item, row_number() OVER (PARTITION BY customer ORDER BY place) AS rank
    FROM (SELECT customer, unnest(range(1, count(*) + 11)) AS place FROM cells GROUP BY customer)
    JOIN places USING (place) ANTI JOIN cells USING (customer, product)),
found AS (
    SELECT 'similarity' AS method, rank FROM from_history JOIN hidden USING (customer, item)
    UNION ALL SELECT 'popular', rank FROM popular JOIN hidden USING (customer, item)),
counts AS (
    SELECT method, k, (SELECT count(*) FROM hidden) AS customers,
           (SELECT count(*) FROM found f WHERE f.method = m.method AND rank <= k) AS hits
    FROM (VALUES ('similarity'), ('popular')) m(method), (VALUES (1), (3), (10)) cutoffs(k))
SELECT *, hits / nullif(customers, 0) AS hit_rate FROM counts"""


def next_view_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily rate at which the stored model's recommendations include the next product viewed."""
    inputs = Inputs(spark, data_dir)
    return evaluation.next_view_hit_rate(inputs.views(), inputs["stored_similarity"])


NEXT_VIEW_HIT_RATE_SQL = f"""
WITH {sql.VIEWS_CTE}, {sql.TRANSITIONS_CTE}, {sql.STORED_LISTS_CTE}
SELECT sent_at::DATE AS day, count(*) AS transitions, count(items) AS covered,
       count(*) FILTER (list_contains(items, next_product)) AS hits, hits / transitions AS hit_rate
FROM moves LEFT JOIN (SELECT product, list(item) AS items FROM stored_lists GROUP BY product) USING (product)
GROUP BY day"""


def replay_requests_by_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the recommendations each request would have received from a model retrained every midnight."""
    inputs = Inputs(spark, data_dir)
    recommendations = recommend_as_of_midnight(
        inputs["scoring_requests"], inputs["interactions"], inputs.views()
    )
    return recommendations.select("request_id", "model_day", "rank", "item", "score")


REPLAY_REQUESTS_BY_REFRESH_SQL = f"""
WITH {sql.VIEWS_CTE}, {sql.VALID_REQUESTS_CTE},
dated AS (SELECT *, requested_at::DATE AS model_day FROM asked),
days AS (SELECT DISTINCT model_day FROM dated),
known AS (
    SELECT *, count(*) OVER (PARTITION BY model_day, product) AS n
    FROM (SELECT model_day, customer, product FROM days, interactions WHERE customer || product IS NOT NULL
          UNION SELECT model_day, customer, product FROM days, views WHERE arrived_at < model_day)),
pairs AS (
    SELECT model_day, a.product, b.product AS item, sqrt((count(*) * count(*))::DOUBLE / (a.n * b.n)) AS score
    FROM known a JOIN known b USING (model_day, customer) WHERE a.product != b.product
    GROUP BY model_day, a.product, b.product, a.n, b.n),
lists AS (
    SELECT *, row_number() OVER (PARTITION BY model_day, product ORDER BY score DESC, item)::INT AS rank
    FROM pairs QUALIFY rank <= 3),
fallbacks AS (
    SELECT model_day, product AS item, row_number() OVER (PARTITION BY model_day ORDER BY product)::INT AS rank
    FROM pairs WHERE product < pairs.item GROUP BY model_day, product QUALIFY rank <= 3)
SELECT request_id, model_day, rank, item, score FROM dated JOIN lists USING (model_day, product)
UNION ALL
SELECT request_id, model_day, rank, item, 0.0
FROM (FROM dated ANTI JOIN lists USING (model_day, product)) JOIN fallbacks USING (model_day)"""


def model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-product drift between the stored model and a retrained model."""
    inputs = Inputs(spark, data_dir)
    return reports.compute_model_drift(
        inputs["stored_similarity"], compute_item_similarity(inputs["interactions"])
    )


MODEL_DRIFT_SQL = f"""
WITH {sql.STORED_LISTS_CTE}, {sql.build_model_cte()}
SELECT product, count(o.score + n.score) AS kept, count(*) - count(n.score) AS lost,
       count(*) - count(o.score) AS gained, count(*) FILTER (round(abs(o.score - n.score), 9) > 0.05) AS moved
FROM partners o FULL JOIN neighbours n USING (product, item) GROUP BY product"""


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, by listing month, how much of the catalogue the stored model serves and recommends."""
    inputs = Inputs(spark, data_dir)
    return reports.compute_catalog_coverage(
        inputs["product_catalog"], inputs["stored_similarity"]
    )


CATALOG_COVERAGE_SQL = f"""
WITH {sql.STORED_LISTS_CTE}
SELECT date_trunc('month', listed_on)::DATE AS listed_month, count(*) AS products,
       count(*) FILTER (entries = 3) AS full_lists, count(*) FILTER (entries < 3) AS short_lists,
       count(*) - count(entries) AS no_list,
       count(*) FILTER (product IN (SELECT item FROM stored_lists)) AS recommended
FROM product_catalog
LEFT JOIN (SELECT product, count(*) AS entries FROM stored_lists GROUP BY product) USING (product)
GROUP BY listed_month"""


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how often each product is recommended with how many customers view it."""
    inputs = Inputs(spark, data_dir)
    return reports.compute_exposure(
        inputs["scoring_requests"], inputs["stored_similarity"], inputs["interactions"]
    )


RECOMMENDATION_EXPOSURE_SQL = f"""
WITH {sql.VALID_REQUESTS_CTE}, {sql.STORED_LISTS_CTE}, {sql.cells()}, {sql.build_impressions_cte("asked", "stored_lists", "stored_fallback")}
SELECT item, count(*) AS shown, count(*) FILTER (rank = 1) AS shown_first,
       count(*) FILTER (is_fallback) AS shown_as_fallback, count(DISTINCT customer) AS customers_reached,
       coalesce(min(n), 0) AS viewers
FROM shown LEFT JOIN audiences a ON a.product = item GROUP BY item"""


def cold_start_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requested products that get only fallback recommendations, and whether retraining would help."""
    inputs = Inputs(spark, data_dir)
    return reports.compute_cold_start_demand(
        inputs["scoring_requests"],
        inputs["stored_similarity"],
        inputs["interactions"],
        inputs["product_catalog"],
    )


COLD_START_DEMAND_SQL = f"""
WITH {sql.VALID_REQUESTS_CTE}, {sql.STORED_LISTS_CTE}, {sql.build_model_cte()}
SELECT product, count(*) AS requests, count(DISTINCT customer) AS customers,
       product IN (SELECT product FROM product_catalog) AS listed,
       product IN (SELECT product FROM lists) AS retrain_helps
FROM asked ANTI JOIN stored_lists USING (product) GROUP BY product"""


def new_product_warmup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time from a new product's first view to its first possible recommendation."""
    inputs = Inputs(spark, data_dir)
    return reports.compute_new_product_warmup(inputs["interactions"], inputs.views())


NEW_PRODUCT_WARMUP_SQL = f"""
WITH {sql.VIEWS_CTE}, {sql.cells()},
known AS (SELECT *, NULL::TIMESTAMP AS arrived_at FROM cells UNION SELECT customer, product, arrived_at FROM views)
SELECT v.product, min(v.arrived_at) AS first_view_at,
       min(greatest(v.arrived_at, o.arrived_at)) FILTER (o.product IS NOT NULL) AS first_neighbour_at,
       count(DISTINCT v.customer) AS customers
FROM (FROM views ANTI JOIN audiences USING (product)) v
LEFT JOIN known o ON o.customer = v.customer AND o.product != v.product GROUP BY v.product"""


def refresh_interval_tradeoff(
    spark: SparkSession,
    data_dir: str,
    intervals: Sequence[int] = (120, 600, 3600, 21600, 86400),
) -> DataFrame:
    """Compare refresh intervals by training runs, mean view-to-model latency and fallback responses."""
    inputs = Inputs(spark, data_dir)
    return compare_refresh_intervals(
        inputs["scoring_requests"], inputs["interactions"], inputs.views(), intervals
    )


REFRESH_INTERVAL_TRADEOFF_SQL = f"""
WITH {sql.VIEWS_CTE}, {sql.VALID_REQUESTS_CTE}, {sql.cells()},
added AS (
    SELECT customer, product, epoch_us(min(arrived_at)) AS t FROM views ANTI JOIN cells USING (customer, product)
    GROUP BY ALL),
known AS (FROM added UNION ALL SELECT *, -1e18::BIGINT FROM cells),
ready AS (
    SELECT a.product, min(greatest(a.t, b.t)) AS t FROM known a JOIN known b USING (customer)
    WHERE a.product != b.product GROUP BY a.product),
intervals AS (SELECT seconds, seconds * 1000000::BIGINT AS span FROM unnest([120, 600, 3600, 21600, 86400]) u(seconds))
SELECT seconds AS interval_seconds,
       (SELECT count(DISTINCT t // span) FROM added) AS trainings,
       (SELECT avg(span - t % span) / 1e6 FROM added) AS mean_wait,
       (SELECT count(*) FROM asked) AS requests,
       (SELECT count(*) FROM asked LEFT JOIN ready USING (product)
        WHERE t IS NULL OR t >= epoch_us(requested_at) // span * span) AS fallbacks
FROM intervals"""
