"""Start streaming queries whose micro-batches update stored tables exactly once.

Spark retries the last micro-batch after a failure. Handlers therefore receive a label that is stable
across retries and pass it to the tables as an idempotency key, so already committed writes are skipped.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewkin import schemas
from viewkin.operators.interactions import distinct_interactions
from viewkin.session import get_default_num_partitions
from viewkin.sources.scratch import materialize, scratch_scope
from viewkin.sources.tables import Table

BatchHandler = Callable[[DataFrame, str], Any]

# Arguments for `DataStreamWriter.trigger`, such as `{"availableNow": True}`. None runs micro-batches back to back.
Trigger = Mapping[str, Any] | None

# State without a watermark is unbounded, so keep it on disk rather than on the heap. Each batch saves its new
# state files; with changelog checkpointing, a restart would have to replay every entry since the last snapshot.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
}


def for_each_batch(
    stream_df: DataFrame,
    checkpoint_path: str,
    handler: BatchHandler,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Start a stateless query that calls `handler(batch_df, label)` for every micro-batch."""
    return _start_query(stream_df, "append", checkpoint_path, handler, trigger)


def for_each_update(
    stateful_df: DataFrame,
    checkpoint_path: str,
    handler: BatchHandler,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Start a stateful query that calls `handler(batch_df, label)` with the groups updated by each micro-batch.

    State is keyed and stored on disk, so a batch costs only its own lookups, regardless of total state size.
    """

    def handle_updates(updates_df: DataFrame, label: str) -> None:
        # The batch must be computed to commit its state, even if the tables then skip an already committed label.
        handler(materialize(updates_df), label)

    spark = stateful_df.sparkSession
    with _with_default_conf(
        spark,
        {
            **ROCKSDB_STATE_CONF,
            "spark.sql.shuffle.partitions": str(get_default_num_partitions(spark)),
        },
    ):
        return _start_query(
            stateful_df, "update", checkpoint_path, handle_updates, trigger
        )


def for_each_new_row(
    stream_df: DataFrame,
    checkpoint_path: str,
    handler: BatchHandler,
    trigger: Trigger = None,
    known_df: DataFrame | None = None,
) -> StreamingQuery:
    """Start a query that calls `handler(batch_df, label)` with the distinct rows not seen in any earlier batch.

    Rows from the optional `known_df` stream count as already seen. Deduplication uses an aggregation,
    which combines duplicates before the shuffle, whereas `dropDuplicates` would send every duplicate
    of a row to one task. A row is new if its first and last batch timestamps are equal.
    """
    timestamped_df = stream_df.withColumn("_batch", F.current_timestamp())
    if known_df is not None:
        timestamped_df = timestamped_df.unionByName(
            known_df.withColumn("_batch", F.timestamp_seconds(F.lit(0)))
        )
    is_new = F.expr(
        "min(_batch) = max(_batch) AND unix_seconds(min(_batch)) > 0 AS _is_new"
    )

    def handle_new_rows(updates_df: DataFrame, label: str) -> None:
        handler(updates_df.where("_is_new").drop("_is_new"), label)

    return for_each_update(
        timestamped_df.groupBy(stream_df.columns).agg(is_new),
        checkpoint_path,
        handle_new_rows,
        trigger,
    )


class KnownPairsSource:
    """Stored `(customer, product)` pairs as a stream, by which a query takes them into its state once."""

    def __init__(self, spark: SparkSession, checkpoint_path: str):
        self._table = Table(spark, f"{checkpoint_path}/known", schemas.INTERACTIONS)

    def add(self, interactions_df: DataFrame, label: str) -> DataFrame:
        """Append the distinct pairs to the stream and return them. Idempotent per label."""
        return self._table.append(distinct_interactions(interactions_df), label)

    def catch_up(self, table: Table) -> None:
        """Add a full snapshot of `table` on the first call, and only newly appended rows on later calls."""
        synced_version = max(map(int, self._table.labels()), default=None)
        current_version = table.version()
        self.add(
            (
                table.read(current_version)
                if synced_version is None
                else table.appended(synced_version, current_version)
            ),
            str(current_version),
        )

    def stream(self) -> DataFrame:
        reader = self._table.spark.readStream.schema(schemas.INTERACTIONS)
        return reader.parquet(self._table.path, recursiveFileLookup=True)


def _start_query(
    stream_df: DataFrame,
    output_mode: str,
    checkpoint_path: str,
    handler: BatchHandler,
    trigger: Trigger,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        # Batch IDs reset with a new checkpoint, but the query ID changes too, so labels stay unique.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if query_id is None:
            query_id = (
                spark.read.json(f"{checkpoint_path}/metadata", schema="id string")
                .first()
                .id
            )
        with scratch_scope(spark):
            handler(batch_df, f"{query_id}-{batch_id}")

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(process_batch)
    )
    return (writer.trigger(**trigger) if trigger else writer).start()


@contextmanager
def _with_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` not already set on the session. A query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
