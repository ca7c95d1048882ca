"""Streaming sources that read a live message bus or replay a stored table."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewkin.schemas import require_columns
from viewkin.sources.scratch import new_folder


def read_messages(
    spark: SparkSession,
    format: str,
    options: Mapping[str, str],
    schema: str | None = None,
) -> DataFrame:
    """Stream view messages from any Spark source with a `value` column, such as `kafka` or `text`."""
    reader = spark.readStream.format(format).options(**options)
    messages_df = (reader.schema(schema) if schema else reader).load()
    require_columns(messages_df, "value")
    return messages_df


class ReplaySource:
    """Replays a stored table as a file stream, in equal intervals of `timestamp_col`.

    This allows a streaming query to be backfilled with the same code that processes live data.
    """

    def __init__(self, df: DataFrame, timestamp_col: str):
        self._table = df
        self._clock = timestamp_col
        self._inbox = new_folder(df.sparkSession, "replay")
        self._first, self._last = df.agg(
            F.min(timestamp_col), F.max(timestamp_col)
        ).first()

    def stream(self) -> DataFrame:
        """Return a stream of all rows released so far or in future. Release at least one interval first."""
        return self._table.sparkSession.readStream.schema(self._table.schema).parquet(
            self._inbox
        )

    def release(self, interval_index: int, num_intervals: int) -> None:
        """Write one interval's rows to the stream. Rows with a null timestamp belong to the first interval."""
        self.release_where(
            f"{self._reaches(interval_index, num_intervals)} AND NOT {self._reaches(interval_index + 1, num_intervals)}"
        )

    def release_where(self, condition: Column | str) -> None:
        """Write the rows that match `condition` to the stream."""
        self._table.where(condition).write.mode("append").parquet(self._inbox)

    def _reaches(self, interval_index: int, num_intervals: int) -> str:
        if interval_index == 0:
            return "true"
        if interval_index == num_intervals or self._first is None:
            return "false"
        interval_start = (
            self._first + (self._last - self._first) * interval_index / num_intervals
        )
        return f"({self._clock} IS NOT NULL AND {self._clock} >= TIMESTAMP_NTZ '{interval_start.isoformat()}')"


def backfill(
    sources: Sequence[ReplaySource],
    *query_factories: Callable[[], StreamingQuery],
    num_intervals: int = 3,
) -> None:
    """Run streaming queries over replayed tables, one interval at a time.

    For each interval, every factory is called to start its query, and the queries run concurrently
    until they have processed all available data. They are then stopped, and resume from their
    checkpoints for the next interval.
    """
    for interval_index in range(num_intervals):
        for source in sources:
            source.release(interval_index, num_intervals)
        queries = []
        try:
            for start_query in query_factories:
                queries.append(start_query())
            for query in queries:
                query.processAllAvailable()
        finally:
            for query in queries:
                query.stop()
