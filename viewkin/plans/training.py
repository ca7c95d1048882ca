"""Jobs that train the similarity model, refresh it, or compute a variant of it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewkin.application import Recommender
from viewkin.online import OnlineModel
from viewkin.operators import sequences, similarity
from viewkin.operators.audits import merge_key_variants
from viewkin.operators.comparing import with_previous_values
from viewkin.operators.interactions import from_events
from viewkin.operators.matrix import ViewMatrix
from viewkin.operators.recommend import get_top_neighbours
from viewkin.plans import definitions as sql
from viewkin.plans.inputs import Inputs, new_output_folder
from viewkin.sources.scratch import materialize
from viewkin.sources.streams import backfill
from viewkin.sources.tables import Table, AggregateTable
from viewkin.store import COMPRESSION_OPTIONS, Store
from viewkin.streaming.ingest import (
    DEFAULT_REFRESH_SECONDS,
    PAIR_COUNTS,
    append_views,
    count_online,
    keep_model_current,
)

PRUNED_MODEL = "product string, rank int, item string, co bigint, score double"
CRAWLERS = "customer string, products bigint"


def cold_start_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store a model from CSV history on a cold start, then return the model loaded after a restart."""
    history_dir = Inputs(spark, data_dir).history_folder()
    path = new_output_folder(spark, "store")
    Recommender(Store(spark, path), history_dir).prepare()
    return Recommender(Store(spark, path), history_dir).prepare()


COLD_START_TRAINING_SQL = f"WITH {sql.HISTORY_CTE}, {sql.build_model_cte('history')} SELECT p1, p2, value FROM model"


def train_similarity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train exact cosine similarities on a store with interactions but no model, persist them and read them back."""
    store = Store(
        spark,
        new_output_folder(spark, "store"),
        interactions=Inputs(spark, data_dir).path("interactions"),
    )
    return Recommender(store).prepare()


TRAIN_SIMILARITY_MODEL_SQL = (
    f"WITH {sql.build_model_cte()} SELECT p1, p2, value FROM model"
)


def forced_retrain_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Force a retrain that replaces the stored model, and return each product's top neighbours before and after."""
    inputs = Inputs(spark, data_dir)
    path = new_output_folder(spark, "store")

    def prepare_model(retrain: bool = False) -> DataFrame:
        store = Store(
            spark,
            path,
            interactions=inputs.path("interactions"),
            model=inputs.path("stored_similarity"),
        )
        return Recommender(store).prepare(retrain)

    before_df = materialize(get_top_neighbours(prepare_model()))
    prepare_model(retrain=True)
    after_df = get_top_neighbours(prepare_model())
    return before_df.selectExpr("'before' AS phase", "*").union(
        after_df.selectExpr("'after'", "*")
    )


FORCED_RETRAIN_SWAP_SQL = f"""
WITH {sql.STORED_LISTS_CTE}, {sql.build_model_cte()}
SELECT 'before' AS phase, * FROM stored_lists UNION ALL SELECT 'after', * FROM lists"""


def stream_model_refresh(
    spark: SparkSession, data_dir: str, refresh_seconds: int = DEFAULT_REFRESH_SECONDS
) -> DataFrame:
    """Ingest the view stream and publish a retrained model at each refresh; return the latest model.

    A replay need not wait for the refresh interval, so the model is refreshed as soon as each time range is stored.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(
        spark,
        new_output_folder(spark, "store"),
        interactions=inputs.path("interactions"),
    )
    views = inputs.replay("view_stream")
    backfill(
        [views],
        lambda: keep_model_current(views.stream(), store, refresh_seconds, drain=True),
    )
    return store.refresh()


STREAM_MODEL_REFRESH_SQL = f"""
WITH {sql.VIEWS_CTE}, {sql.build_model_cte(sql.ALL_INTERACTIONS_SUBQUERY)} SELECT p1, p2, value FROM model"""


def ingest_during_retrain(
    spark: SparkSession, data_dir: str, first_training_at: str = "2025-03-07"
) -> DataFrame:
    """Continue ingesting views during a training run, and compare its model with the next one.

    The first run reads a snapshot with the views that arrived before `first_training_at`, and its model is published
    only after the stream has ingested the rest. That model must not include any of the later views.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(
        spark,
        new_output_folder(spark, "store"),
        interactions=inputs.path("interactions"),
    )
    views = inputs.replay("view_stream")
    is_before_cutoff = F.col("arrived_at") < F.lit(first_training_at).cast(
        "timestamp_ntz"
    )
    views.release_where(is_before_cutoff)
    ingest_query = append_views(
        views.stream(), store.interactions, store.checkpoint("views")
    )
    try:
        ingest_query.processAllAvailable()
        snapshot_version = store.interactions.version()
        pending_model = store.train(snapshot_version)
        views.release_where(~is_before_cutoff)
        trained_model = materialize(pending_model, **COMPRESSION_OPTIONS)
        ingest_query.processAllAvailable()
    finally:
        ingest_query.stop()
    first_model = store.publish(trained_model, snapshot_version)
    return with_previous_values(store.refresh(), first_model, "first_value")


INGEST_DURING_RETRAIN_SQL = f"""
WITH {sql.VIEWS_CTE},
early AS (FROM interactions UNION ALL SELECT customer, product FROM views WHERE arrived_at < '2025-03-07'),
first_model AS (WITH {sql.build_model_cte("early")} SELECT p1, p2, value AS first_value FROM model),
second_model AS (WITH {sql.build_model_cte(sql.ALL_INTERACTIONS_SUBQUERY)} SELECT p1, p2, value FROM model)
SELECT p1, p2, first_value, value FROM second_model LEFT JOIN first_model USING (p1, p2)"""


def incremental_model_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each day's views into a stored model instead of retraining, and report when each pair last changed."""
    inputs = Inputs(spark, data_dir)
    online_model = OnlineModel(spark, new_output_folder(spark, "online_model"))
    online_model.start(inputs["interactions"])
    online_model.merge(inputs.views())
    return online_model.read()


INCREMENTAL_MODEL_MERGE_SQL = f"""
WITH {sql.VIEWS_CTE}, {sql.build_model_cte(sql.ALL_INTERACTIONS_SUBQUERY)},
added AS (
    SELECT customer, product, min(arrived_at)::DATE AS day
    FROM views ANTI JOIN interactions USING (customer, product) GROUP BY ALL),
grown AS (SELECT product, max(day) AS day FROM added GROUP BY product)
SELECT p1, p2, co, value, greatest(a.day, b.day) AS changed_on
FROM model LEFT JOIN grown a ON a.product = p1 LEFT JOIN grown b ON b.product = p2"""


def stream_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the co-occurrence counts with each micro-batch, starting from empty state."""
    views = Inputs(spark, data_dir).replay("view_stream")
    path = new_output_folder(spark, "pair_counts")
    counts_table = AggregateTable(spark, f"{path}/counts", PAIR_COUNTS, {"co": "sum"})
    backfill(
        [views],
        lambda: count_online(views.stream(), counts_table, f"{path}/checkpoint"),
    )
    return counts_table.read()


STREAM_COOCCURRENCE_SQL = (
    f"WITH {sql.VIEWS_CTE}, {sql.build_model_cte('views')} SELECT p1, p2, co FROM model"
)


def event_view_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model from the view and click events of a generic event log."""
    return similarity.compute_item_similarity(
        from_events(Inputs(spark, data_dir)["events"])
    )


EVENT_VIEW_SIMILARITY_SQL = f"""
WITH looks AS (
    SELECT user_id AS customer, CASE WHEN json_valid(props) THEN json_extract_string(props, '$.k') END AS product
    FROM events WHERE event_type IN ('view', 'click')),
{sql.build_model_cte("looks")}
SELECT p1, p2, value FROM model"""


def pruned_neighbour_model(
    spark: SparkSession, data_dir: str, k: int = 50, min_shared: int = 2
) -> DataFrame:
    """Store a model pruned for serving: each product's top-k neighbours that share at least `min_shared` customers."""
    matrix = ViewMatrix.of(Inputs(spark, data_dir)["interactions"])
    pruned_table = Table(spark, new_output_folder(spark, "pruned_model"), PRUNED_MODEL)
    return pruned_table.replace(
        similarity.compute_top_neighbours(matrix, k, min_shared)
    )


PRUNED_NEIGHBOUR_MODEL_SQL = f"""
WITH {sql.build_model_cte()}
SELECT * FROM (
    SELECT product, row_number() OVER (PARTITION BY product ORDER BY score DESC, item)::INT AS rank, item, co, score
    FROM neighbours WHERE co >= 2)
WHERE rank <= 50"""


def similarity_without_crawlers(
    spark: SparkSession, data_dir: str, max_basket: int = 200
) -> DataFrame:
    """Train without customers whose oversized baskets distort the scores, and store the excluded customers."""
    model, crawlers = similarity.similarity_without_crawlers(
        Inputs(spark, data_dir)["interactions"], max_basket
    )
    Table(spark, new_output_folder(spark, "crawlers"), CRAWLERS).replace(crawlers)
    return model


SIMILARITY_WITHOUT_CRAWLERS_SQL = f"""
WITH people AS (FROM interactions QUALIFY count(DISTINCT product) OVER (PARTITION BY customer) <= 200),
{sql.build_model_cte("people")}
SELECT p1, p2, value FROM model"""


def merged_key_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train after merging keys that differ only in case or padding, so that their views are counted together."""
    return similarity.compute_item_similarity(
        merge_key_variants(Inputs(spark, data_dir)["interactions"])
    )


MERGED_KEY_SIMILARITY_SQL = f"""
WITH {sql.KEY_VARIANTS_CTE},
mains AS (SELECT kind, name, first(name) OVER (PARTITION BY kind, base ORDER BY n DESC, name) AS main FROM spellings),
merged AS (
    SELECT c.main AS customer, p.main AS product FROM interactions i
    JOIN mains c ON c.kind = 'customer' AND c.name = i.customer
    JOIN mains p ON p.kind = 'product' AND p.name = i.product),
{sql.build_model_cte("merged")}
SELECT p1, p2, value FROM model"""

_WEIGHTED_MODEL = """
lengths AS (SELECT *, sum(w * w) OVER (PARTITION BY product) AS s FROM weights),
model AS (
    SELECT a.product AS p1, b.product AS p2, sum(a.w * b.w) AS dot,
           sqrt(dot::DOUBLE * dot / (min(a.s)::DOUBLE * min(b.s))) AS value
    FROM lengths a JOIN lengths b ON a.customer = b.customer AND a.product < b.product GROUP BY p1, p2)"""


def view_count_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cosine similarity weighted by view count."""
    return similarity.compute_weighted_similarity(
        similarity.compute_view_count_weights(Inputs(spark, data_dir)["interactions"])
    )


VIEW_COUNT_SIMILARITY_SQL = f"""
WITH weights AS (
    SELECT customer, product, count(*) AS w FROM interactions
    WHERE customer IS NOT NULL AND product IS NOT NULL GROUP BY ALL),
{_WEIGHTED_MODEL}
SELECT p1, p2, dot::BIGINT AS dot, value FROM model"""


def recency_weighted_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cosine similarity over the stream's last 30 days, with weights that decay with a two-day half-life."""
    inputs = Inputs(spark, data_dir)
    as_of = inputs["view_stream"].agg(F.max("arrived_at")).scalar()
    return similarity.compute_weighted_similarity(
        similarity.compute_recency_weights(inputs.views(), as_of)
    ).drop("dot")


RECENCY_WEIGHTED_SIMILARITY_SQL = f"""
WITH {sql.VIEWS_CTE},
ages AS (
    SELECT customer, product,
           min(epoch_us((SELECT max(arrived_at) FROM view_stream)) - epoch_us(arrived_at)) / 86400e6 AS age
    FROM views GROUP BY customer, product),
weights AS (SELECT customer, product, 0.5 ** (age / 2) AS w FROM ages WHERE age <= 30),
{_WEIGHTED_MODEL}
SELECT p1, p2, value FROM model"""


def session_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the similarity of products viewed in the same session."""
    return sequences.compute_session_similarity(Inputs(spark, data_dir).views())


SESSION_SIMILARITY_SQL = f"""
WITH {sql.VIEWS_CTE},
pauses AS (
    SELECT customer, product, coalesce(sent_at, arrived_at) AS t,
           t - lag(t) OVER (PARTITION BY customer ORDER BY t) > INTERVAL 30 MINUTES AS opens
    FROM views),
visits AS (
    SELECT count(*) FILTER (opens) OVER (PARTITION BY p.customer ORDER BY t) || '/' || p.customer AS customer, product
    FROM pauses p),
{sql.build_model_cte("visits")}
SELECT p1, p2, co AS sessions, value FROM model"""


def association_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score product pairs by confidence, lift and Jaccard index, as alternatives to cosine similarity."""
    return similarity.compute_association_scores(
        Inputs(spark, data_dir)["interactions"]
    )


ASSOCIATION_SCORES_SQL = f"""
WITH {sql.build_model_cte()}
SELECT product, item, co, co / n1 AS confidence,
       co * (SELECT count(DISTINCT customer) FROM cells) / (n1 * n2) AS lift, co / (n1 + n2 - co) AS jaccard
FROM (SELECT p1 AS product, p2 AS item, co, n1, n2 FROM model UNION ALL SELECT p2, p1, co, n2, n1 FROM model)
WHERE co >= 2"""
