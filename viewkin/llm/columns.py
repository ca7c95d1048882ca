"""Columnar record batches and their binary serialization.

Counts and indices use few of their bytes, and hashes are incompressible. Packing by column makes it possible to
drop the unused bytes and skip compression for the hashes.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

# One-dimensional arrays of equal length, keyed by column name.
Columns = dict[str, np.ndarray]

# (layout, row count, compressed byte planes, uncompressed buffers)
PackedColumns = tuple[list, int, bytes, list[bytes]]


def take_rows(table: Columns, indices: np.ndarray) -> Columns:
    return {name: column.take(indices) for name, column in table.items()}


def pack_columns(
    table: Columns, start_indices: Sequence[int] = (0,)
) -> Iterator[PackedColumns]:
    """Split the rows at `start_indices` and serialize each part. Byte planes that are all zero are omitted."""
    layout, raw_columns, planes = [], [], []
    num_rows = len(next(iter(table.values())))
    for name, column in table.items():
        column = np.ascontiguousarray(column)
        raw_width, byte_positions = _count_incompressible_bytes(column), []
        if raw_width:
            raw_columns.append(_low_bytes(column, raw_width))
        if raw_width < column.itemsize:
            used_bits = np.bitwise_or.reduce(column).tobytes()
            byte_positions = [
                position
                for position in range(raw_width, column.itemsize)
                if used_bits[position]
            ]
        planes += _split_byte_planes(column, byte_positions)
        layout.append((name, column.dtype.str, raw_width, byte_positions))
    codec = pa.Codec("zstd")
    for start, end in pairwise([*start_indices, num_rows]):
        stacked_planes = np.empty((len(planes), end - start), np.uint8)
        for i, plane in enumerate(planes):
            stacked_planes[i] = plane[start:end]
        compressed = codec.compress(stacked_planes.ravel(), asbytes=True)
        yield layout, end - start, compressed, [
            np.ascontiguousarray(raw[start:end]).tobytes() for raw in raw_columns
        ]


def unpack_columns(parts: Sequence[PackedColumns]) -> Columns:
    """Deserialize and concatenate packed parts that have the same schema."""
    total_rows = sum(num_rows for _, num_rows, _, _ in parts)
    table = {name: np.zeros(total_rows, dtype) for name, dtype, _, _ in parts[0][0]}
    codec, start = pa.Codec("zstd"), 0
    for layout, num_rows, compressed, raw_buffers in parts:
        raw_iter, planes = iter(raw_buffers), []
        for name, _, raw_width, byte_positions in layout:
            column = table[name][start : start + num_rows]
            if raw_width:
                _low_bytes(column, raw_width)[:] = np.frombuffer(
                    next(raw_iter), f"u{raw_width}"
                )
            planes += _split_byte_planes(column, byte_positions)
        stacked_planes = np.frombuffer(
            codec.decompress(compressed, len(planes) * num_rows, asbytes=True), np.uint8
        )
        for plane, values in zip(planes, stacked_planes.reshape(len(planes), num_rows)):
            plane[:] = values
        start += num_rows
    return table


def _count_incompressible_bytes(column: np.ndarray) -> int:
    """Return how many low bytes to store uncompressed: all for floats and hashes, half for strictly sorted hashes."""
    if column.dtype == np.uint64:
        return 4 if (column[1:] > column[:-1]).all() else 8
    return column.itemsize if column.dtype.kind == "f" else 0


def _low_bytes(column: np.ndarray, num_bytes: int) -> np.ndarray:
    return column.view(f"u{num_bytes}")[:: column.itemsize // num_bytes]


def _split_byte_planes(
    column: np.ndarray, byte_positions: Sequence[int]
) -> list[np.ndarray]:
    data = column.view(np.uint8)
    return [data[position :: column.itemsize] for position in byte_positions]
