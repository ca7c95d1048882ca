"""Maintenance jobs: customer erasure, model validation and rollback, and storage retention."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewkin.erasure import ErasableStore
from viewkin.operators.interactions import drop_null_keys
from viewkin.operators.recommend import symmetrize_pairs, get_top_neighbours
from viewkin.plans import definitions as sql
from viewkin.plans.inputs import Inputs, new_output_folder
from viewkin.releases import ModelRegistry
from viewkin.schemas import RANKED_LISTS
from viewkin.sources.tables import Table
from viewkin.store import Store
from viewkin.streaming.ingest import keep_model_current


def _collect_distinct_days(df: DataFrame, time_col: str) -> list[date]:
    return sorted(
        day for (day,) in df.selectExpr(f"date({time_col})").distinct().collect()
    )


def forget_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply customer erasure requests, decrementing the stored counts without retraining."""
    inputs = Inputs(spark, data_dir)
    store = ErasableStore(spark, new_output_folder(spark, "store"))
    store.load(inputs["interactions"])
    store.forget(inputs["erasure_requests"])
    return store.similarity()


FORGET_CUSTOMERS_SQL = f"""
WITH remaining AS (FROM interactions ANTI JOIN erasure_requests USING (customer)),
at_first AS (WITH {sql.build_model_cte()} SELECT p1, p2, co AS first_co FROM model),
afterwards AS (WITH {sql.build_model_cte("remaining")} FROM model)
SELECT p1, p2, co, n1, n2, value, first_co - co AS lost FROM afterwards JOIN at_first USING (p1, p2)"""


def model_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release each model version in order, roll back those that fail validation, and record what was served."""
    model_versions = Inputs(spark, data_dir)["model_versions"]
    store = Store(spark, new_output_folder(spark, "store"))
    registry = ModelRegistry(store)
    served_table = Table(
        spark,
        f"{store.path}/served",
        f"trained_on date, served_from date, {RANKED_LISTS}",
    )
    for day in _collect_distinct_days(model_versions, "trained_on"):
        registry.release(str(day), model_versions.where(F.col("trained_on") == day))
        if serving_version := registry.serving():
            ranked_lists = get_top_neighbours(store.model.read())
            served_table.append(
                ranked_lists.withColumns(
                    {"trained_on": F.lit(day), "served_from": F.lit(serving_version)}
                )
            )
    return served_table.read()


MODEL_ROLLBACK_SQL = """
WITH RECURSIVE directed AS (
    SELECT trained_on, p1 AS product, p2 AS item, value AS score FROM model_versions
    UNION ALL SELECT trained_on, p2, p1, value FROM model_versions),
products AS (SELECT DISTINCT trained_on, product FROM directed),
sound AS (
    SELECT trained_on, row_number() OVER (ORDER BY trained_on) AS turn,
           bool_and(p1 != p2 AND value > 0 AND value <= 1.000000001)
           AND count(*) = count(DISTINCT (least(p1, p2), greatest(p1, p2))) AS is_sound
    FROM model_versions GROUP BY trained_on),
too_few AS (
    SELECT s.trained_on, a.trained_on AS served_from
    FROM sound s CROSS JOIN products a LEFT JOIN products b ON b.trained_on = s.trained_on AND b.product = a.product
    GROUP BY ALL HAVING 10 * (count(*) - count(b.product)) > count(*)),
serving AS (
    SELECT 0::BIGINT AS turn, NULL::DATE AS trained_on, NULL::DATE AS served_from
    UNION ALL
    SELECT s.turn, s.trained_on, if(is_sound AND f.trained_on IS NULL, s.trained_on, p.served_from)
    FROM serving p JOIN sound s ON s.turn = p.turn + 1
    LEFT JOIN too_few f ON f.trained_on = s.trained_on AND f.served_from = p.served_from)
SELECT s.trained_on, served_from, product,
       row_number() OVER (PARTITION BY s.trained_on, product ORDER BY score DESC, item)::INT AS rank, item, score
FROM serving s JOIN directed d ON d.trained_on = served_from QUALIFY rank <= 3"""


def store_retention(spark: SparkSession, data_dir: str, models: int = 2) -> DataFrame:
    """Restart ingestion for each day's views, refresh the model and purge old versions; count the retained entries."""
    inputs = Inputs(spark, data_dir)
    path = new_output_folder(spark, "store")
    store = Store(spark, path)
    views = inputs.replay("view_stream")
    day_by_version = {}
    store.interactions.append(inputs["interactions"])
    for day in _collect_distinct_days(inputs["view_stream"], "arrived_at"):
        day_start = f"TIMESTAMP_NTZ '{day}'"
        views.release_where(
            f"arrived_at >= {day_start} AND arrived_at < {day_start} + INTERVAL 1 DAY"
        )
        keep_model_current(
            views.stream(), Store(spark, path), drain=True, keep_models=models
        ).awaitTermination()
        day_by_version[store.model.version()] = day

    retained = drop_null_keys(store.interactions.read()).selectExpr(
        "'store' AS kind", "date(NULL) AS day", "product"
    )
    for part in store.model.parts():
        directed_pairs = symmetrize_pairs(store.model.read(part.version))
        retained = retained.union(
            directed_pairs.select(
                F.lit("model"), F.lit(day_by_version[part.version]), "product"
            )
        )
    return retained.groupBy(retained.columns).agg(F.count("*").alias("entries"))


STORE_RETENTION_SQL = f"""
WITH {sql.VIEWS_CTE},
stored AS (
    SELECT customer, product, DATE '0001-01-01' AS since FROM interactions WHERE customer || product IS NOT NULL
    UNION ALL SELECT customer, product, arrived_at::DATE FROM views),
days AS (SELECT DISTINCT arrived_at::DATE AS day FROM view_stream ORDER BY day DESC LIMIT 2),
cells AS (SELECT DISTINCT day, customer, product FROM stored JOIN days ON since <= day)
SELECT 'store' AS kind, NULL::DATE AS day, product, count(*) AS entries FROM stored GROUP BY product
UNION ALL
SELECT 'model', day, a.product, count(DISTINCT b.product) FROM cells a JOIN cells b USING (day, customer)
WHERE a.product != b.product GROUP BY ALL"""
