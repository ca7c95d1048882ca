"""Jobs that run graph algorithms on the product similarity graph."""

from pyspark.sql import DataFrame, SparkSession

from viewkin.operators import groups, walks
from viewkin.operators.interactions import get_most_popular, count_customers_per_product
from viewkin.plans import definitions as sql
from viewkin.plans.inputs import Inputs, report_metrics


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families: the connected components of the graph of strongly similar pairs."""
    return groups.find_product_families(Inputs(spark, data_dir)["interactions"])


PRODUCT_FAMILIES_SQL = f"""
WITH RECURSIVE {sql.build_model_cte()},
strong AS (FROM model WHERE co >= 3 AND 100 * co * co >= n1 * n2),
links AS MATERIALIZED (SELECT p1, p2 FROM strong UNION ALL SELECT p2, p1 FROM strong),
families(product, family) USING KEY (product) AS (
    SELECT product, product FROM audiences
    UNION ALL
    SELECT p2, min(told.family) FROM families told JOIN links ON p1 = told.product
    JOIN recurring.families known ON known.product = p2 WHERE told.family < known.family GROUP BY p2)
SELECT *, count(*) OVER (PARTITION BY family) AS family_size FROM families"""


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the similarity graph for use as merchandising groups, and report their modularity."""
    communities = groups.product_communities(Inputs(spark, data_dir)["interactions"])
    report_metrics(spark, "communities", modularity=communities.modularity)
    return communities.members


def recommendation_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the recommendation graph."""
    return walks.pagerank(Inputs(spark, data_dir)["stored_similarity"])


RECOMMENDATION_PAGERANK_SQL = f"""
WITH RECURSIVE {sql.STORED_LISTS_CTE},
links AS MATERIALIZED (SELECT product, item, 0.85 / count(*) OVER (PARTITION BY product) AS weight FROM stored_lists),
products AS MATERIALIZED (SELECT product, 1 / count(*) OVER () AS even FROM links GROUP BY product),
clicks AS (
    SELECT 0 AS click, product, even AS share FROM products
    UNION ALL
    SELECT click + 1, product, sum(flow)
    FROM (SELECT click, item AS product, share * weight AS flow FROM clicks JOIN links USING (product)
          UNION ALL SELECT click, product, 0.15 * even FROM clicks JOIN products USING (product))
    WHERE click < 200 GROUP BY click, product)
SELECT product, (SELECT count(*) FROM links WHERE item = c.product) AS listed_by, share
FROM clicks c WHERE click = 200"""


def random_walk_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each product's recommendations to multi-hop neighbours using short random walks."""
    return walks.compute_random_walk_neighbours(
        Inputs(spark, data_dir)["stored_similarity"]
    )


RANDOM_WALK_NEIGHBOURS_SQL = f"""
WITH {sql.STORED_LISTS_CTE},
one AS (SELECT product, item, score / sum(score) OVER (PARTITION BY product) AS p FROM partners WHERE rank <= 10),
two AS (SELECT a.product, b.item, sum(a.p * b.p) AS p FROM one a JOIN one b ON b.product = a.item GROUP BY ALL),
three AS (SELECT a.product, b.item, sum(a.p * b.p) AS p FROM two a JOIN one b ON b.product = a.item GROUP BY ALL),
visits AS (
    SELECT product, item, sum(p) AS score FROM (FROM one UNION ALL FROM two UNION ALL FROM three)
    WHERE product != item GROUP BY ALL)
SELECT product, row_number() OVER (PARTITION BY product ORDER BY round(score, 9) DESC, item)::INT AS rank, item, score
FROM visits QUALIFY rank <= 10"""


def recommendation_reach(
    spark: SparkSession, data_dir: str, entry_products: int = 100
) -> DataFrame:
    """Compute each product's hop distance from the most popular products, or null if it is unreachable."""
    inputs = Inputs(spark, data_dir)
    popular_products = get_most_popular(
        count_customers_per_product(inputs["interactions"]), entry_products
    )
    return walks.compute_hop_distances(popular_products, inputs["stored_similarity"])


RECOMMENDATION_REACH_SQL = f"""
WITH RECURSIVE {sql.STORED_LISTS_CTE}, {sql.cells()},
reached(product, hops) USING KEY (product) AS (
    (SELECT product, 0 FROM audiences ORDER BY n DESC, product LIMIT 100)
    UNION ALL
    SELECT DISTINCT item, hops + 1 FROM reached JOIN stored_lists USING (product)
    WHERE item NOT IN (SELECT product FROM recurring.reached))
SELECT product, hops FROM (SELECT DISTINCT product FROM stored_lists) FULL JOIN reached USING (product)"""
