"""Streaming product rankings: all-time most popular and currently trending."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewkin.operators.interactions import (
    INTERACTION_KEYS,
    get_most_popular,
    parse_valid_views,
)
from viewkin.operators.joins import prefilter_by_keys
from viewkin.operators.ranking import top_k
from viewkin.sources.scratch import materialize_with_stats
from viewkin.sources.tables import KeyedTable, Table, AggregateTable
from viewkin.streaming.batches import KnownPairsSource, Trigger, for_each_new_row

AUDIENCE_SCHEMA = "product string, customers bigint, gained bigint"
WINDOW_AUDIENCE_SCHEMA = "window_start timestamp_ntz, product string, customers bigint"
TREND_SCHEMA = "window_start timestamp_ntz, rank int, product string, customers bigint"


class PopularProducts:
    """Rank products by distinct customer count, overwriting the `chart` table after every micro-batch.

    `interactions` holds the historical views, and `gained` counts the customers seen only in the stream.
    Each batch reads only its own customer-product pairs from the query state, plus the per-product count table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        interactions: DataFrame | None = None,
        size: int = 100,
    ):
        self.chart = Table(spark, f"{path}/chart", f"rank int, {AUDIENCE_SCHEMA}")
        self._audiences = AggregateTable(
            spark,
            f"{path}/audiences",
            AUDIENCE_SCHEMA,
            {"customers": "sum", "gained": "sum"},
        )
        self._checkpoint = f"{path}/checkpoint"
        self._interactions = interactions
        self._size = size

    def start(self, messages: DataFrame, trigger: Trigger = None) -> StreamingQuery:
        """Start or resume the streaming query. Historical views are counted on the first start."""
        historical_pairs = None
        if self._interactions is not None:
            known_pairs_source = KnownPairsSource(
                messages.sparkSession, self._checkpoint
            )
            counts = (
                known_pairs_source.add(self._interactions, "earlier")
                .groupBy("product")
                .count()
            )
            self._audiences.append(
                counts.selectExpr("product", "count AS customers", "0 AS gained"),
                "earlier",
            )
            historical_pairs = known_pairs_source.stream()
        return for_each_new_row(
            parse_valid_views(messages).select(INTERACTION_KEYS),
            self._checkpoint,
            self._update,
            trigger,
            historical_pairs,
        )

    def _update(self, new_pairs: DataFrame, batch_label: str) -> None:
        new_customer_counts = new_pairs.groupBy("product").count()
        self._audiences.append(
            new_customer_counts.selectExpr(
                "product", "count AS customers", "count AS gained"
            ),
            batch_label,
        )
        self.chart.replace(
            get_most_popular(self._audiences.read(), self._size), batch_label
        )


class TrendingProducts:
    """Maintain a `chart` table of the top products by distinct viewers, in `sent_at` windows that slide hourly.

    There is no watermark, so late views update their windows regardless of the delay.
    """

    def __init__(self, spark: SparkSession, path: str, hours: int = 6, size: int = 3):
        self.chart = KeyedTable(
            spark, f"{path}/chart", TREND_SCHEMA, key=["window_start", "rank"]
        )
        self._audiences = AggregateTable(
            spark, f"{path}/audiences", WINDOW_AUDIENCE_SCHEMA, {"customers": "sum"}
        )
        self._checkpoint = f"{path}/checkpoint"
        self._hours = hours
        self._size = size

    def start(self, messages: DataFrame, trigger: Trigger = None) -> StreamingQuery:
        """Start or resume the streaming query over messages with `value` and `sent_at` columns."""
        window = F.window("sent_at", f"{self._hours} hours", "1 hour")
        timestamped_views = parse_valid_views(messages).where("sent_at IS NOT NULL")
        viewers = timestamped_views.select(
            window["start"].alias("window_start"), *INTERACTION_KEYS
        )
        return for_each_new_row(viewers, self._checkpoint, self._update, trigger)

    def _update(self, new_viewers: DataFrame, batch_label: str) -> None:
        counts = new_viewers.groupBy("window_start", "product").agg(
            F.count("*").alias("customers")
        )
        windows = (
            self._audiences.append(counts, batch_label)
            .select("window_start")
            .distinct()
        )
        affected_windows = materialize_with_stats(
            windows, first="string(min(window_start))"
        )
        # The lower bound is pushed down to the scan, which skips the files for older windows.
        min_window_start = F.lit(affected_windows.totals["first"]).cast("timestamp_ntz")
        viewer_counts = prefilter_by_keys(
            self._audiences.read().where(F.col("window_start") >= min_window_start),
            affected_windows,
        )
        self.chart.upsert(
            top_k(
                viewer_counts,
                "window_start",
                [F.desc("customers"), "product"],
                self._size,
            ),
            batch_label,
        )
