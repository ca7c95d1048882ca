"""Per-customer streaming results: recently viewed products and recommendation follow-through."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from viewkin.functions.times import epoch_micros, time_bucket
from viewkin.operators.interactions import (
    INTERACTION_KEYS,
    parse_valid_views,
    drop_null_keys,
)
from viewkin.operators.joins import lookup_join
from viewkin.operators.personal import recommend_from_recent
from viewkin.operators.recommend import DEFAULT_K, get_top_neighbours
from viewkin.operators.sequences import (
    VIEW_TIME_EXPR,
    SESSION_GAP_MINUTES,
    with_follow_through,
)
from viewkin.session import get_num_partitions_for_rows
from viewkin.sources.scratch import materialize, materialize_with_stats
from viewkin.sources.tables import CompactingTable, KeyedTable, AggregateTable
from viewkin.streaming.batches import Trigger, for_each_batch, for_each_update

PROFILE_SCHEMA = "customer string, recent array<string>, items array<string>"
# Each event is either an impression (an item shown for a request) or a view (null `request_id` and `rank`).
EVENT_SCHEMA = "customer string, item string, time timestamp_ntz, slot bigint, request_id bigint, rank int"
MATCH_SCHEMA = "request_id bigint, rank int, item string, viewed_at timestamp_ntz"


class RecentViews:
    """Maintain each customer's most recently viewed distinct products and the recommendations based on them.

    The query state stores each of these products with its latest view time, so late views are ordered
    correctly. Each batch reads and rewrites only the customers it contains.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        model: DataFrame,
        remembered: int = 5,
        k: int = DEFAULT_K,
    ):
        self._profiles = KeyedTable(
            spark, f"{path}/profiles", PROFILE_SCHEMA, key=["customer"]
        )
        self._checkpoint = f"{path}/checkpoint"
        self._lists = materialize_with_stats(
            get_top_neighbours(model, k + remembered - 1)
        )
        self._candidates = remembered * (k + remembered - 1)
        self._remembered = remembered
        self._k = k

    def read(self) -> DataFrame:
        """Return `(customer, recent, items)` rows, with `recent` ordered newest first and `items` best first."""
        return self._profiles.read()

    def start(self, messages: DataFrame, trigger: Trigger = None) -> StreamingQuery:
        """Start or resume the streaming query over `VIEW_MESSAGES`."""
        max_recent = self._remembered

        # No built-in aggregate keeps a bounded list of distinct values. A high-volume customer's views arrive in chunks.
        def update_recent_views(
            key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            latest_views = list(zip(*state.get)) if state.exists else []
            for chunk in chunks:
                new_views = zip(
                    *(
                        chunk[name].tolist()
                        for name in ("time", "message_id", "product")
                    )
                )
                sorted_views = sorted([*latest_views, *new_views])
                latest_views = sorted(
                    {view[-1]: view for view in sorted_views}.values(), reverse=True
                )[:max_recent]
            state.update(tuple(map(list, zip(*latest_views))))
            yield pd.DataFrame(
                {"customer": key, "recent": [[product for *_, product in latest_views]]}
            )

        views = parse_valid_views(messages).select(
            *INTERACTION_KEYS, epoch_micros(VIEW_TIME_EXPR).alias("time"), "message_id"
        )
        state_schema = (
            "times array<bigint>, message_ids array<bigint>, products array<string>"
        )
        recent_products = views.groupBy("customer").applyInPandasWithState(
            update_recent_views,
            "customer string, recent array<string>",
            state_schema,
            "update",
            "NoTimeout",
        )
        return for_each_update(recent_products, self._checkpoint, self._update, trigger)

    def _update(self, profiles: DataFrame, batch_label: str) -> None:
        # Repartition by customer once so candidates are scored, ranked and collected into arrays without another shuffle.
        repartitioned = profiles.repartition(
            get_num_partitions_for_rows(
                profiles.sparkSession, self._candidates * profiles.count()
            ),
            "customer",
        )
        self._profiles.upsert(
            recommend_from_recent(repartitioned, self._lists, self._k), batch_label
        )


class FollowThroughTracker:
    """Maintain `matches` between recommended items and the customer's next view of them within a session.

    A stream-stream join would either need a watermark, which drops late rows, or pair every request from
    a high-volume customer with every view. Instead, both sides are stored and each batch recomputes an as-of
    join for only the affected customers, items and time buckets. A late view can only make a match
    earlier, so the table keeps the minimum `viewed_at`.
    """

    def __init__(
        self, spark: SparkSession, path: str, model: DataFrame, k: int = DEFAULT_K
    ):
        self.matches = AggregateTable(
            spark, f"{path}/matches", MATCH_SCHEMA, {"viewed_at": "min"}
        )
        self._moments = CompactingTable(spark, f"{path}/moments", EVENT_SCHEMA)
        self._checkpoint = f"{path}/checkpoint"
        self._lists = materialize_with_stats(get_top_neighbours(model, k))

    def start(
        self, requests: DataFrame, messages: DataFrame, trigger: Trigger = None
    ) -> StreamingQuery:
        """Start or resume a single query over the `SCORING_REQUESTS` and `VIEW_MESSAGES` streams."""
        request_events = drop_null_keys(requests).selectExpr(
            *INTERACTION_KEYS, "requested_at AS time", "request_id"
        )
        view_events = (
            parse_valid_views(messages)
            .where("sent_at IS NOT NULL")
            .selectExpr(*INTERACTION_KEYS, "sent_at", "NULL")
        )
        return for_each_batch(
            request_events.union(view_events), self._checkpoint, self._update, trigger
        )

    def _update(self, batch_df: DataFrame, batch_label: str) -> None:
        impressions = lookup_join(
            batch_df.where("request_id IS NOT NULL"), self._lists, "product"
        )
        view_events = (
            batch_df.where("request_id IS NULL")
            .withColumnRenamed("product", "item")
            .distinct()
        )
        events = impressions.unionByName(view_events, allowMissingColumns=True)
        new_events = self._moments.append(
            events.withColumn("slot", time_bucket("time", SESSION_GAP_MINUTES)),
            batch_label,
        )

        candidates = new_events.unionByName(
            materialize(
                _find_match_candidates(
                    new_events, self._moments.read_before(batch_label)
                )
            )
        )
        requests = candidates.where("request_id IS NOT NULL").withColumnRenamed(
            "time", "requested_at"
        )
        views = candidates.where("request_id IS NULL").selectExpr(
            "customer", "item AS product", "time AS sent_at"
        )
        self.matches.append(
            with_follow_through(requests, views).where("viewed_at IS NOT NULL"),
            batch_label,
        )


def _find_match_candidates(
    new_events: DataFrame, stored_events: DataFrame
) -> DataFrame:
    """Return the stored views that could follow a new request and the stored requests that could precede a new view."""
    candidate_slots_expr = (
        "stack(2, slot, slot + if(request_id IS NULL, -1, 1)) AS slot"
    )
    join_keys = new_events.selectExpr(
        "customer", "item", "request_id IS NOT NULL AS is_view", candidate_slots_expr
    )
    distinct_keys = materialize_with_stats(
        join_keys.distinct(), first="min(slot)", last="max(slot)"
    )
    # The range filter is pushed down to the scan, which skips the files for other time buckets.
    events_in_range = stored_events.where(
        F.col("slot").between(
            distinct_keys.totals["first"], distinct_keys.totals["last"]
        )
    )
    flagged_events = events_in_range.withColumn("is_view", F.col("request_id").isNull())
    return lookup_join(
        flagged_events, distinct_keys, join_keys.columns, "left_semi"
    ).drop("is_view")
