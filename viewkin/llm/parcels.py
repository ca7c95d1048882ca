"""Shuffle NumPy records in compressed batches.

Some operators emit a record for every few bytes of text. As Spark rows these would be several times
larger than the corpus, so each task packs all its records for one hash block into a single compressed
row, called a message. Spark still handles partitioning, shuffling, storage and retries. The number of blocks
scales with the corpus, so block size stays constant. Records are passed as one array or as `Columns`.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewkin.llm.arrays import run_start_indices
from viewkin.llm.columns import Columns, pack_columns, take_rows, unpack_columns
from viewkin.session import get_default_num_partitions

PARCELS = "kind string, block int, data binary, sums array<bigint>"
_ARROW_PARCELS = pa.schema(
    {
        "kind": pa.string(),
        "block": pa.int32(),
        "data": pa.binary(),
        "sums": pa.list_(pa.int64()),
    }
)

# Maximum number of destinations per task, which keeps messages large regardless of the number of blocks.
FAN_OUT = 1024

# Parquet options for serialised payloads, which are already compressed, never repeat and are never filtered by value.
AS_PACKED = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}

Table = np.ndarray | Columns


def records(**columns: np.ndarray | int) -> np.ndarray:
    """Build a structured array. The first column sets the length; a 2-D array becomes a vector field."""
    arrays = {name: np.asarray(column) for name, column in columns.items()}
    table = np.empty(
        len(next(iter(arrays.values()))),
        [(name, a.dtype, a.shape[1:]) for name, a in arrays.items()],
    )
    for name, array in arrays.items():
        table[name] = array
    return table


def serialize_records(table: Table) -> bytes:
    """Serialise records, grouping bytes of the same significance (byte shuffling) to improve compression."""
    if isinstance(table, dict):
        return pickle.dumps(next(pack_columns(table)))
    byte_planes = (
        np.ascontiguousarray(table)
        .view(np.uint8)
        .reshape(len(table), table.itemsize)
        .T.ravel()
    )
    return pickle.dumps(
        (table.dtype, len(table), pa.compress(byte_planes, "zstd", asbytes=True))
    )


def deserialize_records(*data: bytes | pa.Buffer) -> Table:
    """Deserialise and concatenate the payloads of messages of the same kind."""
    parts = [pickle.loads(payload) for payload in data]
    if isinstance(parts[0][0], np.dtype):
        return np.concatenate([_deserialize_array(*part) for part in parts])
    return unpack_columns(parts)


def _deserialize_array(dtype: np.dtype, count: int, compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(compressed, count * dtype.itemsize, "zstd", asbytes=True),
        np.uint8,
    )
    return byte_planes.reshape(dtype.itemsize, count).T.copy().reshape(-1).view(dtype)


def keep(
    kind: str, block: int, table: Table, sums: Sequence[int] | None = None
) -> pa.RecordBatch:
    """Build one message for a later step of the same block, with optional `sums` for Spark to aggregate across blocks."""
    return pa.record_batch(
        [[kind], [block], [serialize_records(table)], [sums]], _ARROW_PARCELS
    )


def send(kind: str, table: Table, fan_out: int) -> pa.RecordBatch:
    """Partition records into first-hop messages by their destination block `to`. `route_messages` runs any further hops."""
    destinations = table["to"]
    # NumPy uses radix sort for small integer types, which is many times faster.
    bucket_ids = (
        destinations
        if destinations.max(initial=0) < fan_out
        else destinations % fan_out
    ).astype(np.min_scalar_type(fan_out))
    if (bucket_ids[1:] < bucket_ids[:-1]).any():
        order = np.argsort(bucket_ids, kind="stable")
        bucket_ids, table = bucket_ids.take(order), (
            take_rows(table, order) if isinstance(table, dict) else table.take(order)
        )
    bucket_starts = run_start_indices(bucket_ids)
    if isinstance(table, dict):
        payloads = [
            pickle.dumps(part) for part in pack_columns(table, bucket_starts.tolist())
        ]
    else:
        payloads = [
            serialize_records(part) for part in np.split(table, bucket_starts)[1:]
        ]
    return pa.record_batch(
        [
            [kind] * len(payloads),
            np.int32(bucket_ids[bucket_starts]),
            payloads,
            [None] * len(payloads),
        ],
        _ARROW_PARCELS,
    )


def pivot_by_kind(messages: DataFrame, *kinds: str) -> DataFrame:
    """Pivot payloads into one column per kind, so that `select_kinds` benefits from column pruning once they are written."""
    columns = {kind: F.when(F.col("kind") == kind, F.col("data")) for kind in kinds}
    return messages.withColumns(columns).drop("kind", "data")


def select_kinds(pivoted_df: DataFrame, *kinds: str) -> DataFrame:
    """Unpivot the given kinds from the output of `pivot_by_kind` back into messages."""
    return pivoted_df.unpivot("block", list(kinds), "kind", "data").where(
        F.col("data").isNotNull()
    )


@dataclass(frozen=True)
class Blocks:
    """A partitioning of the 64-bit hash space into `count` equal ranges."""

    count: int
    fan_out: int

    @classmethod
    def holding(cls, total: int, block_size: int) -> "Blocks":
        return cls(total // block_size + 1, FAN_OUT)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * self.count >> 32).astype(np.int32)


def compute_num_tasks(spark: SparkSession, blocks: Blocks, per_task: int) -> int:
    """Return the number of tasks, aiming for `per_task` blocks each unless that would leave cores idle."""
    desired_tasks = max(
        math.ceil(blocks.count / per_task), spark.sparkContext.defaultParallelism
    )
    return min(blocks.count, get_default_num_partitions(spark), desired_tasks)


def route_messages(
    blocks: Blocks,
    messages: DataFrame,
    combiner: Callable[[Table], Table] | None = None,
) -> DataFrame:
    """Route messages from `send` to their destination blocks.

    With more than `fan_out` blocks this takes additional shuffles. The optional `combiner` merges records
    at each hop, so a hot key is reduced by tree aggregation rather than in a single task.
    """

    def forward(fan_out: int, _: int, **tables: Table) -> Iterator[pa.RecordBatch]:
        return (
            send(kind, combiner(table) if combiner else table, fan_out)
            for kind, table in tables.items()
        )

    num_buckets = blocks.fan_out
    while num_buckets < blocks.count:
        salted_block = F.col("block") + num_buckets * F.pmod(
            F.hash("data"), F.lit(blocks.count // num_buckets + 1)
        )
        num_buckets = min(num_buckets * blocks.fan_out, blocks.count)
        messages = per_block(
            blocks,
            partial(forward, num_buckets),
            messages.withColumn("block", salted_block),
        )
    return messages


def per_block(
    blocks: Blocks,
    step: Callable[..., Iterable[pa.RecordBatch]],
    *inputs: DataFrame,
    schema: str = PARCELS,
    per_task: int = 1,
) -> DataFrame:
    """Call `step(block, kind=records, ...)` for every block that has messages, one block at a time.

    Increase `per_task`, the number of blocks per task, when task startup costs more than processing a block.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for block, messages in groupby(rows, lambda row: row[0].as_py()):
            payloads_by_kind = defaultdict(list)
            for _, kind, data in messages:
                payloads_by_kind[kind.as_py()].append(data.as_buffer())
            yield from step(
                block,
                **{
                    kind: deserialize_records(*payloads_by_kind.pop(kind))
                    for kind in list(payloads_by_kind)
                },
            )

    unioned_df = reduce(
        lambda a, b: a.union(b), (df.select("block", "kind", "data") for df in inputs)
    )
    num_tasks = compute_num_tasks(unioned_df.sparkSession, blocks, per_task)
    # Sort the input deterministically so that a retried task emits identical messages.
    sorted_df = unioned_df.repartitionById(num_tasks, "block").sortWithinPartitions(
        "block", "kind", "data"
    )
    return sorted_df.mapInArrow(process_partition, schema)
