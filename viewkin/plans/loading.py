"""Jobs that load, audit and maintain the interaction store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewkin.operators.audits import (
    INVALID_VERDICTS,
    profile_basket_costs,
    find_key_variants,
    classify_messages,
)
from viewkin.operators.grouping import aggregate_by_key
from viewkin.operators.interactions import INTERACTION_KEYS, parse_lines
from viewkin.plans import definitions as sql
from viewkin.plans.inputs import Inputs, new_output_folder
from viewkin.sources.history import audit_files
from viewkin.sources.scratch import materialize
from viewkin.sources.streams import backfill
from viewkin.sources.tables import Table
from viewkin.store import Store, add_new_interactions
from viewkin.streaming.ingest import append_new_views, append_views

QUARANTINED_MESSAGES = "message_id bigint, value string, verdict string"


def _count_duplicates(df: DataFrame) -> DataFrame:
    return aggregate_by_key(
        df,
        df.columns,
        lambda part_df: part_df.groupBy(*df.columns).agg(F.count("*").alias("copies")),
    )


def history_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a new store from the CSV history, restart it (which skips the load), and return its interactions."""
    history_path = Inputs(spark, data_dir).history_folder()
    store_path = new_output_folder(spark, "store")
    Store(spark, store_path).bootstrap(history_path)
    restarted_store = Store(spark, store_path)
    restarted_store.bootstrap(history_path)
    return restarted_store.interactions.read()


HISTORY_BOOTSTRAP_SQL = f"WITH {sql.HISTORY_CTE} SELECT customer, product FROM history"


def history_load_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history pairs missing from an existing store and return row counts per pair.

    The load is idempotent, so the second run adds no rows.
    """
    inputs = Inputs(spark, data_dir)
    history_path = inputs.history_folder()
    store = Store(
        spark,
        new_output_folder(spark, "store"),
        interactions=inputs.path("interactions"),
    )
    store.load_missing(history_path)
    store.load_missing(history_path)
    table = store.interactions
    existing_df = table.read(0).withColumn("added", F.lit(False))
    added_df = table.appended(after=0, through=table.version()).withColumn(
        "added", F.lit(True)
    )
    return (
        existing_df.union(added_df)
        .groupBy(INTERACTION_KEYS)
        .agg(F.count("*").alias("copies"), F.max("added").alias("added"))
    )


HISTORY_LOAD_MISSING_SQL = f"""
WITH {sql.HISTORY_CTE}, {sql.cells("history")}
SELECT customer, product, count(*) AS copies, false AS added FROM interactions GROUP BY customer, product
UNION ALL
SELECT *, 1, true FROM (FROM cells EXCEPT SELECT customer, product FROM interactions)"""


def history_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each history file's header and count its valid records."""
    return audit_files(Inputs(spark, data_dir)["history_lines"])


HISTORY_FILE_AUDIT_SQL = f"""
WITH {sql.HISTORY_CTE},
records AS (
    SELECT path, count(*) - count(customer || product) AS incomplete,
           count(DISTINCT (customer, product)) FILTER (customer || product IS NOT NULL) AS pairs
    FROM history GROUP BY path)
SELECT path, coalesce(customer_at > 0 AND product_at > 0, false) AS accepted,
       total - coalesce(written, 0) AS blank_lines, coalesce(written - 1, 0) AS data_lines,
       if(accepted, coalesce(incomplete, 0), NULL) AS incomplete_rows,
       if(accepted, coalesce(pairs, 0), NULL) AS distinct_pairs
FROM (SELECT path, count(*) AS total FROM history_lines GROUP BY path)
LEFT JOIN (SELECT path, count(*) AS written FROM csv_lines GROUP BY path) USING (path)
LEFT JOIN headers USING (path) LEFT JOIN records USING (path)"""


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every stream message to the store across query restarts, and return row counts per pair."""
    inputs = Inputs(spark, data_dir)
    store = Store(
        spark,
        new_output_folder(spark, "store"),
        interactions=inputs.path("interactions"),
    )
    view_source = inputs.replay("view_stream")
    backfill(
        [view_source],
        lambda: append_views(
            view_source.stream(), store.interactions, store.checkpoint("views")
        ),
    )
    return _count_duplicates(store.interactions.read())


STREAM_INGEST_SQL = f"""
WITH {sql.VIEWS_CTE}
SELECT customer, product, count(*) AS copies
FROM (SELECT customer, product FROM interactions UNION ALL SELECT customer, product FROM messages) GROUP BY ALL"""


def stream_store_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream into a store deduplicated by customer and product, and return its interactions."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, new_output_folder(spark, "store"))
    add_new_interactions(store.interactions, inputs["interactions"])
    view_source = inputs.replay("view_stream")
    backfill(
        [view_source],
        lambda: append_new_views(
            view_source.stream(), store.interactions, store.checkpoint("views")
        ),
    )
    return store.interactions.read()


STREAM_STORE_UNIQUE_SQL = f"WITH {sql.VIEWS_CTE}, {sql.cells(sql.ALL_INTERACTIONS_SUBQUERY)} SELECT * FROM cells"


def compact_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the store by removing duplicates and rows with null keys, so that training scans less data."""
    store = Store(
        spark,
        new_output_folder(spark, "store"),
        interactions=Inputs(spark, data_dir).path("interactions"),
    )
    store.compact()
    return store.interactions.read()


COMPACT_INTERACTIONS_SQL = f"WITH {sql.cells()} SELECT * FROM cells"


def archive_interactions(
    spark: SparkSession, data_dir: str, first_run_at: str = "2025-03-07"
) -> DataFrame:
    """Archive the store at `first_run_at` and again at the end of the stream; return row counts per run and pair."""
    inputs = Inputs(spark, data_dir)
    store = Store(
        spark,
        new_output_folder(spark, "store"),
        interactions=inputs.path("interactions"),
    )
    archive_path = new_output_folder(spark, "archive")
    messages = parse_lines(inputs["view_stream"])
    is_before_first_run = F.col("arrived_at") < F.lit(first_run_at).cast(
        "timestamp_ntz"
    )
    store.interactions.append(messages.where(is_before_first_run))
    store.archive(archive_path)
    store.interactions.append(messages.where(~is_before_first_run))
    return _count_duplicates(store.archive(archive_path))


ARCHIVE_INTERACTIONS_SQL = f"""
WITH {sql.VIEWS_CTE}
SELECT *, count(*) AS copies
FROM (SELECT 1 AS archive_run, customer, product FROM interactions
      UNION ALL SELECT if(arrived_at < TIMESTAMP '2025-03-07', 1, 2), customer, product FROM messages)
GROUP BY ALL"""


def replay_stream_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every retained stream message and quarantine those that cannot be parsed into a view."""
    classified_messages = materialize(
        classify_messages(Inputs(spark, data_dir)["view_stream"])
    )
    quarantine = Table(
        spark, new_output_folder(spark, "quarantined_messages"), QUARANTINED_MESSAGES
    )
    quarantine.replace(
        classified_messages.where(F.col("verdict").isin(*INVALID_VERDICTS))
    )
    return classified_messages.select(
        "message_id", *INTERACTION_KEYS, "verdict", "deliveries"
    )


REPLAY_STREAM_LINES_SQL = f"""
WITH {sql.VIEWS_CTE}
SELECT message_id, customer, product,
       CASE WHEN value IS NULL THEN 'null_value' WHEN value NOT LIKE '%,%' THEN 'no_product'
            WHEN '' IN (customer, product) THEN 'empty_key' WHEN value LIKE '%,%,%' THEN 'extra_fields'
            ELSE 'ok' END AS verdict,
       count(*) AS deliveries
FROM messages GROUP BY ALL"""


def key_variant_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and products whose views are split across case or whitespace variants of the same key."""
    return find_key_variants(Inputs(spark, data_dir)["interactions"])


KEY_VARIANT_AUDIT_SQL = f"""
WITH {sql.KEY_VARIANTS_CTE}
SELECT kind, base, count(*) AS spellings, sum(n)::BIGINT AS views, first(name ORDER BY n DESC, name) AS main_key,
       (sum(n) - max(n))::BIGINT AS stray_views
FROM spellings GROUP BY kind, base HAVING count(*) > 1"""


def basket_cost_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how many product pairs each basket size bucket would generate during training."""
    return profile_basket_costs(Inputs(spark, data_dir)["interactions"])


BASKET_COST_PROFILE_SQL = f"""
WITH {sql.cells()},
bands AS (
    SELECT (2 ** floor(log2(d)))::BIGINT AS size_from, count(*) AS customers, sum(d)::BIGINT AS entries,
           max(d) AS largest, sum(d * (d - 1) // 2)::BIGINT AS pairs
    FROM (SELECT count(*) AS d FROM cells GROUP BY customer) GROUP BY ALL)
SELECT *, pairs / nullif(sum(pairs) OVER (), 0) AS pair_share FROM bands"""
