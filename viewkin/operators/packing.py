"""Shuffle product pairs as compressed arrays, using a few bytes per pair instead of one row per pair.

A pair of ids below `width` is encoded as the key `j1 * width + j2`. Key ranges are assigned to tasks round-robin,
which spreads a product with many neighbours across tasks while keeping products with adjacent ids together.
"""

import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Maximum length of a range of consecutive pair keys assigned to one task.
MAX_SPAN = 1 << 19

_PACKET_SCHEMA = "task int, size int, gaps binary, values binary"
_BATCH_ROWS = 1 << 16

Batches = Iterator[pa.RecordBatch]

# Pickle by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class PackedPairs:
    """Process pairs of ids below `width` across `tasks` tasks. Each map task packs about `chunk` pairs at a time."""

    width: int
    tasks: int
    chunk: int

    def counted(self, tiles: DataFrame, id_offset: int) -> DataFrame:
        """Return `(j1 < j2, co)`: the number of `(diagonal, own, others)` tiles that contain each pair.

        `id_offset` is subtracted from the ids in the tiles.
        """

        def encode(batches: Batches) -> Batches:
            chunks = (
                (pair_keys,)
                for batch in batches
                for pair_keys in self._pairs_in(batch, id_offset)
            )
            for (pair_keys,) in _coalesce_chunks(chunks, self.chunk):
                yield self._packed(
                    *np.unique(pair_keys, return_counts=True), _pack_integers
                )

        def decode(batches: Batches) -> Batches:
            for pair_keys, counts in _unpack_packets(batches, _unpack_integers):
                group_starts = np.flatnonzero(np.diff(pair_keys, prepend=-1))
                yield from self._rows(
                    pair_keys[group_starts], co=np.add.reduceat(counts, group_starts)
                )

        return self._exchanged(tiles, encode, decode, "co bigint")

    def matched(self, earlier_df: DataFrame, later_df: DataFrame) -> DataFrame:
        """Right join two `(j1, j2, value)` tables, each unique on `(j1, j2)`.

        Returns `(j1, j2, earlier, value)`, with one row per pair in `later_df`.
        """

        def encode(batches: Batches) -> Batches:
            chunks = (
                (batch["key"].to_numpy(), batch["value"].to_numpy())
                for batch in batches
            )
            for keys, values in _coalesce_chunks(chunks, self.chunk):
                order = np.argsort(keys)
                yield self._packed(keys[order], values[order], _pack_doubles, sides=2)

        def decode(batches: Batches) -> Batches:
            for keys, values in _unpack_packets(batches, _unpack_doubles):
                later_idx = np.flatnonzero(keys % 2)
                earlier_values = pa.array(
                    values[later_idx - 1],
                    mask=keys[later_idx - 1] != keys[later_idx] - 1,
                )
                yield from self._rows(
                    keys[later_idx] // 2,
                    earlier=earlier_values,
                    value=values[later_idx],
                )

        keyed_earlier, keyed_later = (
            df.selectExpr(f"(j1 * {self.width} + j2) * 2 + {side} AS key", "value")
            for side, df in enumerate((earlier_df, later_df))
        )
        return self._exchanged(
            keyed_earlier.union(keyed_later),
            encode,
            decode,
            "earlier double, value double",
        )

    def _exchanged(
        self, df: DataFrame, encode: Callable, decode: Callable, value_schema: str
    ) -> DataFrame:
        packets = df.mapInArrow(encode, _PACKET_SCHEMA).repartitionById(
            self.tasks, "task"
        )
        return packets.mapInArrow(decode, f"j1 bigint, j2 bigint, {value_schema}")

    def _pairs_in(self, tiles: pa.RecordBatch, id_offset: int) -> Iterator[np.ndarray]:
        """Yield keys pairing each `own` id with the subsequent ids in a diagonal tile, or otherwise with `others`."""
        sides = tiles["own"], tiles["others"]
        ids = (
            np.concatenate([side.flatten().to_numpy() for side in sides]).astype(
                np.int64
            )
            - id_offset
        )
        own_lens, other_lens = (
            side.value_lengths().to_numpy().astype(np.int64) for side in sides
        )
        positions = np.arange(own_lens.sum())
        is_diagonal = np.repeat(
            tiles["diagonal"].to_numpy(zero_copy_only=False), own_lens
        )
        ends = np.where(
            is_diagonal,
            np.repeat(own_lens.cumsum(), own_lens),
            np.repeat(len(positions) + other_lens.cumsum(), own_lens),
        )
        pair_counts = np.where(
            is_diagonal, ends - positions - 1, np.repeat(other_lens, own_lens)
        )
        for chunk_idx in np.split(
            positions, np.flatnonzero(np.diff(pair_counts.cumsum() // self.chunk)) + 1
        ):
            counts = pair_counts[chunk_idx]
            left_ids = np.repeat(ids[chunk_idx], counts)
            right_ids = ids[
                np.repeat(ends[chunk_idx] - counts.cumsum(), counts)
                + np.arange(len(left_ids))
            ]
            yield np.minimum(left_ids, right_ids) * self.width + np.maximum(
                left_ids, right_ids
            )

    def _packed(
        self, keys: np.ndarray, values: np.ndarray, pack: Callable, sides: int = 1
    ) -> pa.RecordBatch:
        """Build one `_PACKET_SCHEMA` row per target task from ascending keys, with `sides` keys per pair."""
        span = max(1, min(MAX_SPAN, self.width**2 // (4 * self.tasks)))
        task_ids = (keys // (span * sides) % self.tasks).astype(
            np.min_scalar_type(self.tasks)
        )
        order = np.argsort(task_ids, kind="stable")
        packet_indices = np.split(order, np.flatnonzero(np.diff(task_ids[order])) + 1)
        return pa.RecordBatch.from_pydict(
            {
                "task": pa.array(
                    [int(task_ids[idx[0]]) for idx in packet_indices], pa.int32()
                ),
                "size": pa.array([len(idx) for idx in packet_indices], pa.int32()),
                "gaps": [
                    _pack_integers(np.diff(keys[idx], prepend=0))
                    for idx in packet_indices
                ],
                "values": [pack(values[idx]) for idx in packet_indices],
            }
        )

    def _rows(
        self, pair_keys: np.ndarray, **value_columns: np.ndarray | pa.Array
    ) -> list[pa.RecordBatch]:
        j1, j2 = np.divmod(pair_keys, self.width)
        return pa.table({"j1": j1, "j2": j2, **value_columns}).to_batches(_BATCH_ROWS)


def _coalesce_chunks(
    chunks: Iterable[tuple[np.ndarray, ...]], target_rows: float
) -> Iterator[list[np.ndarray]]:
    """Concatenate column chunks until they reach `target_rows` rows. Never yields an empty chunk."""
    buffer, num_rows = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_rows += len(chunk[0])
        if num_rows >= target_rows:
            yield [np.concatenate(column) for column in zip(*buffer)]
            buffer, num_rows = [], 0
    if num_rows:
        yield [np.concatenate(column) for column in zip(*buffer)]


def _unpack_packets(
    batches: Batches, unpack: Callable
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Decode a task's packets into ascending keys and their values. Yields nothing if there are no packets."""
    packets = (packet for batch in batches for packet in batch.to_pylist())
    chunks = (
        (
            _unpack_integers(p["gaps"], p["size"]).cumsum(),
            unpack(p["values"], p["size"]),
        )
        for p in packets
    )
    for keys, values in _coalesce_chunks(chunks, np.inf):
        order = np.argsort(keys, kind="stable")
        yield keys[order], values[order]


def _pack_integers(numbers: np.ndarray) -> bytes:
    # Byte-shuffle first: the high bytes of small integers are zero and compress well when stored contiguously.
    return pa.compress(
        numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(),
        "zstd",
        asbytes=True,
    )


def _unpack_integers(packed: bytes, size: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(packed, 8 * size, "zstd"), np.uint8
    ).reshape(8, size)
    return np.frombuffer(byte_planes.T.tobytes(), "<i8")


def _pack_doubles(numbers: np.ndarray) -> bytes:
    return pa.compress(numbers.astype("<f8").tobytes(), "zstd", asbytes=True)


def _unpack_doubles(packed: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, 8 * size, "zstd"), "<f8")
