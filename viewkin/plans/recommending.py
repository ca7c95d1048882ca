"""Jobs that produce recommendations for products, customers and batches of requests."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewkin import schemas
from viewkin.operators.interactions import from_orders
from viewkin.operators.matrix import ViewMatrix
from viewkin.operators.personal import recommend_from_history, recommend_without_seen
from viewkin.operators.recommend import (
    DEFAULT_K,
    SERVING_DOCUMENT_SCHEMA,
    ServingLists,
    diff_ranked_lists,
    get_neighbours,
    recommend,
    recommend_from_catalog,
    recommend_or_popular,
    get_top_neighbours,
)
from viewkin.operators.sequences import rank_next_viewed
from viewkin.operators.similarity import compute_top_neighbours
from viewkin.plans import definitions as sql
from viewkin.plans.inputs import Inputs, new_output_folder
from viewkin.sources.scratch import materialize
from viewkin.sources.tables import KeyedTable, Table

# The shop's most popular product and an unknown product, at several values of k.
DEFAULT_LOOKUPS = (
    ("P7001", DEFAULT_K),
    ("P7001", 10),
    ("P7001", 0),
    ("no-such-product", 3),
    ("no-such-product", 0),
)


def product_neighbours(
    spark: SparkSession, data_dir: str, product: str = "P7001"
) -> DataFrame:
    """Look up all neighbours of one product in the stored model."""
    return get_neighbours(Inputs(spark, data_dir)["stored_similarity"], product)


PRODUCT_NEIGHBOURS_SQL = f"WITH {sql.STORED_LISTS_CTE} SELECT item, score FROM partners WHERE product = 'P7001'"


def recommend_one_product(
    spark: SparkSession,
    data_dir: str,
    lookups: Sequence[tuple[str, int]] = DEFAULT_LOOKUPS,
) -> DataFrame:
    """Serve individual `(product, k)` lookups from the stored model, using the fallback for unknown products."""
    model = Inputs(spark, data_dir)["stored_similarity"]
    results = (
        recommend(model, product, k).select(
            F.lit(product).alias("product"), F.lit(k).alias("k"), "*"
        )
        for product, k in lookups
    )
    return reduce(DataFrame.union, results)


RECOMMEND_ONE_PRODUCT_SQL = f"""
WITH {sql.STORED_LISTS_CTE}, lookups(product, k) AS (VALUES {", ".join(map(str, DEFAULT_LOOKUPS))}),
firsts AS (
    SELECT row_number() OVER (ORDER BY p1)::INT AS rank, p1 AS item, 0.0::DOUBLE AS score
    FROM stored_similarity GROUP BY p1),
{sql.build_impressions_cte("lookups", "partners", "firsts")}
SELECT product, k, rank, item, score FROM shown WHERE rank <= k"""


def recommend_all_products(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Compute the top-k neighbours of every product from raw interactions."""
    return compute_top_neighbours(
        ViewMatrix.of(Inputs(spark, data_dir)["interactions"]), k
    ).drop("co")


RECOMMEND_ALL_PRODUCTS_SQL = f"WITH {sql.build_model_cte()} SELECT * FROM lists"


def purchase_recommendations(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Compute each part's top-k neighbours by co-purchase similarity, treating orders as interactions."""
    inputs = Inputs(spark, data_dir)
    return compute_top_neighbours(
        ViewMatrix.of(from_orders(inputs["orders"], inputs["lineitem"])), k
    ).drop("co")


PURCHASE_RECOMMENDATIONS_SQL = f"""
WITH purchases AS (
    SELECT o_custkey::VARCHAR AS customer, l_partkey::VARCHAR AS product
    FROM orders JOIN lineitem ON o_orderkey = l_orderkey),
{sql.build_model_cte("purchases")}
SELECT * FROM lists"""


def recommend_unseen(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Score the requests, excluding products that the customer has already viewed."""
    inputs = Inputs(spark, data_dir)
    scored = recommend_without_seen(
        inputs["scoring_requests"],
        inputs["stored_similarity"],
        inputs["interactions"],
        k,
    )
    return scored.select("request_id", "rank", "item", "score")


RECOMMEND_UNSEEN_SQL = f"""
WITH {sql.VALID_REQUESTS_CTE}, {sql.STORED_LISTS_CTE},
firsts AS (SELECT DISTINCT 0 AS rank, p1 AS item, 0.0::DOUBLE AS score FROM stored_similarity),
{sql.build_impressions_cte("asked", "partners", "firsts")}
SELECT * FROM (
    SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, item)::INT AS rank, item, score
    FROM shown s WHERE NOT EXISTS (FROM interactions i WHERE i.customer = s.customer AND i.product = s.item))
WHERE rank <= 3"""


def recommend_popular_fallback(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Score the requests, falling back to the most popular products when the model has no neighbours."""
    inputs = Inputs(spark, data_dir)
    scored = recommend_or_popular(
        inputs["scoring_requests"],
        inputs["stored_similarity"],
        inputs["interactions"],
        k,
    )
    return scored.select("request_id", "rank", "item", "score", "source")


RECOMMEND_POPULAR_FALLBACK_SQL = f"""
WITH {sql.STORED_LISTS_CTE}, {sql.cells()}, popular AS (FROM audiences ORDER BY n DESC, product LIMIT 4)
SELECT request_id, rank, item, score, 'similar' AS source FROM scoring_requests JOIN stored_lists USING (product)
UNION ALL
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY n DESC, p.product)::INT AS rank,
       p.product, 0.0, 'popular'
FROM (FROM scoring_requests ANTI JOIN stored_lists USING (product)) r, popular p
WHERE p.product IS DISTINCT FROM r.product QUALIFY rank <= 3"""


def listed_product_recommendations(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Score the requests using only items listed in the catalogue as of the request date."""
    inputs = Inputs(spark, data_dir)
    scored = recommend_from_catalog(
        inputs["scoring_requests"],
        inputs["stored_similarity"],
        inputs["product_catalog"],
        k,
    )
    return scored.select("request_id", "rank", "item", "score")


LISTED_PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH {sql.VALID_REQUESTS_CTE}, {sql.STORED_LISTS_CTE}
SELECT * FROM (
    SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY p.rank)::INT AS rank, item, score
    FROM asked JOIN partners p USING (product) JOIN product_catalog c ON c.product = item
    WHERE listed_on IS NULL OR listed_on <= requested_at)
WHERE rank <= 3"""


def next_view_recommendations(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Rank the items viewed immediately after each product by distinct customer count."""
    return rank_next_viewed(Inputs(spark, data_dir).views(), k)


NEXT_VIEW_RECOMMENDATIONS_SQL = f"""
WITH {sql.VIEWS_CTE}, {sql.TRANSITIONS_CTE},
counts AS (SELECT product, next_product AS item, count(DISTINCT customer) AS customers FROM moves GROUP BY ALL)
SELECT product, row_number() OVER (PARTITION BY product ORDER BY customers DESC, item)::INT AS rank, item, customers
FROM counts QUALIFY rank <= 3"""


def customer_recommendations(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Recommend unseen products to every customer, with the viewed product that explains each recommendation."""
    return recommend_from_history(
        ViewMatrix.of(Inputs(spark, data_dir)["interactions"]), k
    )


CUSTOMER_RECOMMENDATIONS_SQL = f"""
WITH {sql.build_model_cte()}, {sql.HISTORY_RECOMMENDATIONS_CTE}
SELECT customer, rank, item, score, because FROM from_history WHERE rank <= 10"""


def serving_table_export(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Export one JSON document of recommendations per catalogue product, and read the export back."""
    inputs = Inputs(spark, data_dir)
    serving_lists = ServingLists.from_interactions(inputs["interactions"], k)
    export_table = Table(
        spark,
        new_output_folder(spark, "serving_export"),
        SERVING_DOCUMENT_SCHEMA,
        format="json",
    )
    export_table.replace(serving_lists.documents(inputs["product_catalog"]))
    return export_table.read()


SERVING_TABLE_EXPORT_SQL = f"""
WITH {sql.build_model_cte()}, {sql.build_impressions_cte("product_catalog", "lists", "fallback")},
packed AS (
    SELECT product, list(item ORDER BY rank) AS items, list(score ORDER BY rank) AS scores, is_fallback
    FROM shown GROUP BY ALL)
SELECT product, coalesce(items, []) AS items, coalesce(scores, []) AS scores, coalesce(is_fallback, true) AS fallback
FROM product_catalog LEFT JOIN packed USING (product)"""


def serving_table_upsert(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Retrain, apply only the changed rows to the serving table, and return those changes."""
    inputs = Inputs(spark, data_dir)
    serving_table = KeyedTable(
        spark,
        new_output_folder(spark, "serving_table"),
        schemas.RANKED_LISTS,
        key=["product", "rank"],
    )
    serving_table.upsert(get_top_neighbours(inputs["stored_similarity"], k))
    changes = materialize(
        diff_ranked_lists(
            serving_table.read(),
            compute_top_neighbours(ViewMatrix.of(inputs["interactions"]), k),
        )
    )
    serving_table.upsert(changes, delete_where="action = 'delete'")
    return changes


SERVING_TABLE_UPSERT_SQL = f"""
WITH {sql.STORED_LISTS_CTE}, {sql.build_model_cte()}
SELECT product, rank,
       CASE WHEN o.item IS NULL THEN 'insert' WHEN n.item IS NULL THEN 'delete' ELSE 'update' END AS action,
       o.item AS old_item, n.item, n.score
FROM stored_lists o FULL JOIN lists n USING (product, rank)
WHERE o.item IS DISTINCT FROM n.item OR abs(o.score - n.score) > 1e-9"""
