"""Vectorized NumPy helpers for tokenizing and hashing a batch of texts inside a task."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")

# The multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def make_translation_table(separators: bytes) -> bytes:
    """Build a translation table that lower-cases A-Z, then maps bytes matching the `separators` regex to spaces."""
    return re.sub(separators, b" ", bytes(range(256)).lower())


WHITESPACE_TOKEN_TABLE = make_translation_table(rb"[\x20\x09-\x0D]")
ALPHANUMERIC_TOKEN_TABLE = make_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


def get_bytes_and_offsets(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of `texts`, and each text's start offset followed by the total length."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Return slices of consecutive texts of about `target_bytes` each. Individual texts are never split."""
    sizes = pc.binary_length(texts).to_numpy() + 1
    starts = run_start_indices(
        (np.cumsum(sizes, dtype=np.int64) - sizes) // target_bytes
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def run_start_indices(*columns: np.ndarray) -> np.ndarray:
    return np.flatnonzero(run_start_mask(*columns))


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort uint64 hashes in ascending order and return them with their original indices.

    NumPy's sort is many times faster than its argsort, so the indices are packed into the low bits of the sort keys.
    """
    if not len(hashes):
        return hashes, np.empty(0, np.int64)
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    sort_keys = hashes - hashes.min()
    sort_keys <<= np.uint64(64 - max(int(sort_keys.max()).bit_length(), 1))
    sort_keys &= ~index_mask
    sort_keys |= np.arange(len(hashes), dtype=np.min_scalar_type(len(hashes)))
    sort_keys.sort()
    sort_keys &= index_mask
    order = sort_keys.view(np.int64)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        # Some hashes differ only in the bits overwritten by the indices, so fall back to argsort.
        order = order.take(np.argsort(sorted_hashes, kind="stable"))
        sorted_hashes = hashes.take(order)
    return sorted_hashes, order


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique hashes and the index of each input hash among them."""
    sorted_hashes, order = sort_hashes(hashes)
    is_run_start = run_start_mask(sorted_hashes)
    uniques = sorted_hashes.compress(is_run_start)
    codes = np.empty(len(hashes), np.int32)
    is_run_start[:1] = False
    codes[order] = np.cumsum(is_run_start, dtype=np.int32)
    return uniques, codes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return the merged starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    return np.concatenate([starts[:1], starts[1:][has_gap]]), np.concatenate(
        [ends[:-1][has_gap], ends[-1:]]
    )


def lists(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to uint64 values."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST_MIX
    mixed ^= mixed >> 27
    mixed *= _SECOND_MIX
    mixed ^= mixed >> 31
    return mixed


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix64(first * _GOLDEN + second)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` consecutive hashes."""
    num_windows = max(0, len(hashes) - width + 1)
    windows = hashes[:num_windows].copy()
    for shift in range(1, width):
        windows *= _GOLDEN
        windows += hashes[shift : shift + num_windows]
    return mix64(windows)


def hash_spans(
    data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int = 1
) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty span of `data`, reading eight bytes at a time."""
    if not len(starts):
        return np.empty(0, np.uint64)
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(7), strides=1)
    lengths = ends - starts
    salt = np.uint64((seed << 32) * _GOLDEN % 2**64)
    sums = mix64(
        (uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")) + salt
    )
    # Most words fit in the first eight-byte chunk, so few spans need further chunks.
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        last_byte_indices = lengths.take(long_spans) - 1
        extra_chunk_counts = last_byte_indices >> 3
        offsets = lengths_to_offsets(extra_chunk_counts)
        chunk_indices = concat_ranges(1, extra_chunk_counts)
        chunks = uint64_view[
            np.repeat(starts.take(long_spans), extra_chunk_counts)
            + (chunk_indices << 3)
        ]
        chunks[offsets[1:] - 1] &= _LOW_BYTE_MASKS[(last_byte_indices & 7) + 1]
        chunks += chunk_indices.view(np.uint64) * _GOLDEN + salt
        sums[long_spans] += np.add.reduceat(mix64(chunks), offsets[:-1])
    return mix64(sums + lengths.astype(np.uint64))


class TokenizedTexts(NamedTuple):
    """A batch of tokenized texts, with each word stored as a span of the normalised bytes.

    Text `i` starts at byte `offsets[i]` of `data` and contains the words in the range `bounds[i]:bounds[i + 1]`.
    """

    data: bytes
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def strings(self) -> pa.Array:
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        words_and_separators = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(self.data)
        )
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))


def split_words(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    """Tokenize non-null texts after normalising them with a table from `make_translation_table`."""
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    )
    data = data.translate(translation_table)
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != SPACE, prepend=False)
    )
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return TokenizedTexts(data, offsets, starts, ends, np.searchsorted(starts, offsets))
