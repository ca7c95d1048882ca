"""Hourly health metrics for the view stream and the request log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewkin.functions.times import truncate_to_hour
from viewkin.operators.grouping import aggregate_by_key
from viewkin.operators.interactions import (
    INTERACTION_KEYS,
    as_interactions,
    parse_lines,
    drop_null_keys,
)
from viewkin.operators.joins import prefilter_by_keys
from viewkin.operators.requests import check_requests
from viewkin.schemas import INTERACTIONS
from viewkin.sources.scratch import materialize_with_stats
from viewkin.sources.tables import Table, AggregateTable
from viewkin.streaming.batches import Trigger, for_each_new_row, for_each_update

# Aggregate functions that merge the rows appended by each batch. Deliveries are running totals, so they use max.
MESSAGE_COUNT_AGGREGATES = {
    "deliveries": "max",
    "messages": "sum",
    "unusable": "sum",
    "late": "sum",
}
MESSAGE_COUNT_SCHEMA = "hour_start timestamp_ntz, " + ", ".join(
    f"{name} bigint" for name in MESSAGE_COUNT_AGGREGATES
)
ARRIVAL_SCHEMA = f"{INTERACTIONS}, hour_start timestamp_ntz"
OUTCOME_SCHEMA = "hour_start timestamp_ntz, outcome string, requests bigint"


class HourlyHealthTables:
    """Tables for `IngestHealthMonitor`: hourly message counts, each streamed pair's first arrival hour, and historical views."""

    def __init__(self, spark: SparkSession, path: str):
        self.messages = AggregateTable(
            spark, f"{path}/hours", MESSAGE_COUNT_SCHEMA, MESSAGE_COUNT_AGGREGATES
        )
        self.arrivals = AggregateTable(
            spark, f"{path}/arrivals", ARRIVAL_SCHEMA, {"hour_start": "min"}
        )
        self.earlier = Table(spark, f"{path}/earlier", INTERACTIONS)

    def read(self) -> DataFrame:
        """Return `messages` with each hour's `new_pairs` count. Unlike `messages.read()`, this scans the historical views."""

        def find_new_pairs(pairs: DataFrame) -> DataFrame:
            aggregated = pairs.groupBy(INTERACTION_KEYS).agg(
                F.expr("min(hour_start) AS hour_start"), F.expr("max(stored) AS stored")
            )
            return aggregated.where("stored IS NULL")

        arrivals = materialize_with_stats(
            self.arrivals.read().where("hour_start IS NOT NULL")
        )
        historical_pairs = prefilter_by_keys(
            self.earlier.read(), arrivals.select(*INTERACTION_KEYS)
        ).withColumn("stored", F.lit(True))
        new_pairs = aggregate_by_key(
            arrivals.df.unionByName(historical_pairs, allowMissingColumns=True),
            INTERACTION_KEYS,
            find_new_pairs,
        )
        counts = new_pairs.groupBy("hour_start").agg(F.count("*").alias("new_pairs"))
        return (
            self.messages.read()
            .join(counts, "hour_start", "left")
            .fillna({"new_pairs": 0})
        )


class IngestHealthMonitor:
    """Count deliveries, distinct messages, unusable and late messages, and new customer-product pairs per arrival hour.

    A pair is new if it was not in `interactions` on the first start, and is counted in its earliest arrival hour. The
    query state has one entry per hour, message and streamed pair. Each batch reads only its own entries and appends
    them to `hours`. Historical views far outnumber streamed views, so they are kept out of the state store.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        interactions: DataFrame,
        late_seconds: int = 120,
    ):
        self.hours = HourlyHealthTables(spark, path)
        self._checkpoint = f"{path}/checkpoint"
        self._interactions = interactions
        self._late_seconds = late_seconds

    def start(self, messages: DataFrame, trigger: Trigger = None) -> StreamingQuery:
        """Start or resume the streaming query over `VIEW_MESSAGES`."""
        self.hours.earlier.append(
            drop_null_keys(as_interactions(self._interactions)), "earlier"
        )
        is_late_expr = (
            f"arrived_at - sent_at > INTERVAL {self._late_seconds} SECONDS AS late"
        )
        parsed_messages = parse_lines(messages).select(
            F.expr(
                f"struct(message_id, product IS NULL AS unusable, {is_late_expr}) AS message"
            ),
            F.when(F.col("product").isNotNull(), F.struct(*INTERACTION_KEYS)).alias(
                "pair"
            ),
            F.current_timestamp().alias("batch"),
            truncate_to_hour("arrived_at").alias("hour_start"),
        )
        state_keys_expr = "stack(3, hour_start, NULL, NULL, NULL, message, NULL, NULL, NULL, pair) AS (hour, message, pair)"
        entries = parsed_messages.selectExpr(state_keys_expr, "batch", "hour_start")
        grouped_entries = entries.dropna(
            how="all", subset=["hour", "message", "pair"]
        ).groupBy("hour", "message", "pair")
        state_updates = grouped_entries.agg(
            F.count("*").alias("rows"),
            F.min("hour_start").alias("hour_start"),
            F.expr("min(batch) = max(batch) AS is_new"),
        )
        return for_each_update(state_updates, self._checkpoint, self._update, trigger)

    def _update(self, state_updates: DataFrame, batch_label: str) -> None:
        self.hours.arrivals.append(
            state_updates.where("pair IS NOT NULL").select("pair.*", "hour_start"),
            batch_label,
        )
        by_hour = state_updates.where(
            "hour IS NOT NULL OR (message IS NOT NULL AND is_new)"
        ).groupBy("hour_start")
        counts = by_hour.agg(
            F.expr("sum(if(hour IS NULL, 0, rows)) AS deliveries"),
            F.expr("count(message) AS messages"),
            F.expr("count_if(message.unusable) AS unusable"),
            F.expr("count_if(message.late) AS late"),
        )
        self.hours.messages.append(counts, batch_label)


class RequestOutcomeMonitor:
    """Count requests per hour by outcome (served, or the rejection reason). Duplicates are counted once."""

    def __init__(self, spark: SparkSession, path: str):
        self.hours = AggregateTable(
            spark, f"{path}/hours", OUTCOME_SCHEMA, {"requests": "sum"}
        )
        self._checkpoint = f"{path}/checkpoint"

    def start(self, request_log: DataFrame, trigger: Trigger = None) -> StreamingQuery:
        """Start or resume the streaming query over `REQUEST_LOG` rows."""
        outcomes = check_requests(request_log).select(
            "request_id",
            truncate_to_hour("requested_at").alias("hour_start"),
            "outcome",
        )
        return for_each_new_row(outcomes, self._checkpoint, self._update, trigger)

    def _update(self, requests: DataFrame, batch_label: str) -> None:
        self.hours.append(
            requests.groupBy("hour_start", "outcome").agg(
                F.count("*").alias("requests")
            ),
            batch_label,
        )
