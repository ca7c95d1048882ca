"""Jobs on the interaction matrix: its key dictionaries, entries, rows and columns."""

from pyspark.sql import DataFrame, SparkSession

from viewkin.operators import indexing, interactions
from viewkin.operators.interactions import (
    INTERACTION_KEYS,
    distinct_interactions,
    drop_null_keys,
)
from viewkin.operators.patterns import compute_k_core, find_frequent_itemsets
from viewkin.operators.similarity import compute_cooccurrence, compute_item_similarity
from viewkin.plans import definitions as sql
from viewkin.plans.inputs import Inputs, new_output_folder
from viewkin.sources.scratch import materialize, materialize_with_stats
from viewkin.sources.tables import Table

_DICTIONARIES = f"""{sql.cells()},
dictionaries AS (
    SELECT *, row_number() OVER (PARTITION BY kind ORDER BY name) - 1 AS idx
    FROM (SELECT 'customer' AS kind, customer AS name FROM cells UNION SELECT 'product', product FROM cells))"""


def key_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign contiguous zero-based indices to customers and, separately, to products."""
    dictionary_table = Table(
        spark, new_output_folder(spark, "dictionaries"), indexing.DICTIONARIES
    )
    indexing.extend_dictionaries(
        dictionary_table, Inputs(spark, data_dir)["interactions"]
    )
    return dictionary_table.read()


KEY_DICTIONARIES_SQL = f"WITH {_DICTIONARIES} SELECT * FROM dictionaries"


def extend_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the dictionaries and append the stream's new keys; existing keys keep their indices, even on a rerun."""
    inputs = Inputs(spark, data_dir)
    dictionary_table = Table(
        spark, new_output_folder(spark, "dictionaries"), indexing.DICTIONARIES
    )
    indexing.extend_dictionaries(dictionary_table, inputs["interactions"])
    initial_indices = dictionary_table.read().withColumnRenamed("idx", "old_idx")
    indexing.extend_dictionaries(dictionary_table, inputs.views())
    indexing.extend_dictionaries(dictionary_table, inputs.views())
    joined = dictionary_table.read().join(initial_indices, ["kind", "name"], "left")
    return joined.selectExpr(
        "kind", "name", "old_idx IS NULL AS is_new", "old_idx", "idx"
    )


EXTEND_DICTIONARIES_SQL = f"""
WITH {_DICTIONARIES}, {sql.VIEWS_CTE}
SELECT kind, name, false AS is_new, idx AS old_idx, idx FROM dictionaries
UNION ALL
SELECT kind, name, true, NULL,
       (SELECT count(*) FROM dictionaries d WHERE d.kind = v.kind)
           + row_number() OVER (PARTITION BY kind ORDER BY name) - 1
FROM ((SELECT 'customer' AS kind, customer AS name FROM views UNION SELECT 'product', product FROM views)
      EXCEPT SELECT kind, name FROM dictionaries) v"""


def encode_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the interactions as the entries of a sparse binary matrix."""
    entries = materialize(
        distinct_interactions(Inputs(spark, data_dir)["interactions"])
    )
    return indexing.encode_interactions(
        entries,
        *(indexing.index_keys(entries, key_col) for key_col in INTERACTION_KEYS),
    )


ENCODE_INTERACTIONS_SQL = f"""
WITH {sql.cells()}
SELECT *, dense_rank() OVER (ORDER BY customer) - 1 AS i, dense_rank() OVER (ORDER BY product) - 1 AS j,
       1.0::DOUBLE AS value
FROM cells"""


def decode_similarity_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the model as a product dictionary and an integer-indexed triangular matrix, then decode the product keys."""
    interactions_df = drop_null_keys(Inputs(spark, data_dir)["interactions"])
    product_index = indexing.index_keys(interactions_df, "product")
    dictionary_table = Table(
        spark, new_output_folder(spark, "product_dictionary"), indexing.DICTIONARY
    )
    entries_table = Table(
        spark, new_output_folder(spark, "similarity_entries"), indexing.TRIANGLE
    )
    dictionary_table.replace(product_index.df)
    entries_table.replace(
        indexing.encode_pairs(compute_item_similarity(interactions_df), product_index)
    )
    return indexing.decode_pairs(
        entries_table.read(), materialize_with_stats(dictionary_table.read())
    )


DECODE_SIMILARITY_ENTRIES_SQL = f"""
WITH {sql.build_model_cte()}, numbers AS (SELECT product, row_number() OVER (ORDER BY product) - 1 AS j FROM audiences)
SELECT p1, p2, a.j AS j1, b.j AS j2, value
FROM model JOIN numbers a ON a.product = p1 JOIN numbers b ON b.product = p2"""


def customer_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each customer's distinct products (the rows of the matrix)."""
    return interactions.build_customer_baskets(Inputs(spark, data_dir)["interactions"])


CUSTOMER_BASKETS_SQL = f"""
WITH {sql.cells()}
SELECT customer, list(product ORDER BY product) AS products, count(*) AS n_products FROM cells GROUP BY customer"""


def product_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each product's distinct customers and compute the L2 norm of its matrix column."""
    return interactions.compute_product_norms(Inputs(spark, data_dir)["interactions"])


PRODUCT_NORMS_SQL = (
    f"WITH {sql.cells()} SELECT product, n AS customers, sqrt(n) AS norm FROM audiences"
)


def pair_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared customers of every co-occurring product pair."""
    return compute_cooccurrence(Inputs(spark, data_dir)["interactions"])


PAIR_COOCCURRENCE_SQL = f"WITH {sql.build_model_cte()} SELECT p1, p2, co FROM model"


def interaction_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 3-core of the matrix, in which every customer and product has at least three entries."""
    return compute_k_core(Inputs(spark, data_dir)["interactions"])


INTERACTION_CORE_SQL = f"""
WITH RECURSIVE {sql.cells()},
passes AS (
    SELECT customer, product, false AS settled FROM cells
    UNION ALL
    SELECT customer, product, bool_and(strong) OVER ()
    FROM (SELECT *, least(count(*) OVER (PARTITION BY customer), count(*) OVER (PARTITION BY product)) >= 3 AS strong
          FROM passes WHERE NOT settled)
    QUALIFY strong)
SELECT customer, product FROM passes WHERE settled"""


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products viewed by the same customers."""
    return find_frequent_itemsets(Inputs(spark, data_dir)["interactions"])


FREQUENT_PRODUCT_SETS_SQL = f"""
WITH RECURSIVE {sql.cells()},
support AS (SELECT greatest(5, ceil(count(DISTINCT customer) / 1000)) FROM cells),
common AS (FROM cells QUALIFY count(*) OVER (PARTITION BY product) >= (FROM support)),
held AS (
    SELECT customer, [product] AS products FROM common
    UNION ALL
    SELECT customer, list_append(products, product) FROM held JOIN common USING (customer)
    WHERE product > products[-1] AND len(products) < 4
    QUALIFY count(*) OVER (PARTITION BY products, product) >= (FROM support))
SELECT products, len(products)::INT AS set_size, count(*) AS customers
FROM held WHERE len(products) > 1 GROUP BY products"""
