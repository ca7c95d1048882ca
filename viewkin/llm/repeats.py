"""Exact substring deduplication with suffix arrays (after Lee et al., 2022).

A corpus is too large for one suffix array, so it is partitioned in a way that co-locates equal strings.
The anchor of a window is its minimizer (the substring with the smallest hash), and a segment is a run of
windows with the same anchor. Equal windows have equal anchors, hence:

1. Segments are grouped by anchor, at first only as hashes. Duplicate segments are collapsed into their
   first occurrence, and an anchor with a single segment needs no further processing.
2. The distinct segments of an anchor are put into a suffix array, where equal windows are adjacent.
3. A skewed anchor with too many segments for one task, such as a boilerplate line, is split again using
   longer anchors. The longest is the window itself, so no group stays large.
"""

import logging
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewkin.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    merge_spans,
    mix64,
    concat_ranges,
    run_start_indices,
    slice_by_bytes,
    hash_spans,
    get_bytes_and_offsets,
)
from viewkin.llm.documents import (
    KEY_COLUMNS,
    annotate,
    pack_row,
    total_text_bytes,
    unpack_row,
    text_or_empty,
    select_with_key,
)
from viewkin.llm.parcels import (
    PARCELS,
    Blocks,
    route_messages,
    per_block,
    records,
    send,
)
from viewkin.llm.suffix_array import suffix_array
from viewkin.session import get_default_num_partitions
from viewkin.sources.scratch import materialize, materialize_with_stats, shuffles_freed

log = logging.getLogger(__name__)

# An anchor with more distinct segments than this is considered skewed and is split again.
MAX_PIECES = 256

# Approximate batch sizes per task: hashed segments held in memory, and symbols per suffix array.
PIECES_AT_ONCE = 400_000
SYMBOLS_AT_ONCE = 16_000

# Long texts are read in overlapping chunks of this many windows.
STRETCH = 128 * 1024

# Segment status: unresolved, duplicate or skewed. An unresolved record with no windows marks its anchor as skewed.
_OPEN, _REPEATED, _CROWDED = 0, 1, 2

_PLACE = ["id", "text_hash", "start", "windows"]
_PLACES = "id bigint, text_hash bigint, start int, windows int"

_ROLLING_FACTOR = 0x9E3779B1


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `length` bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a smaller offset in the same one. Substrings never cross
    documents, may overlap, and are matched against the original input. Adds `n_bytes`, the maximal `removed` spans
    as byte offsets and the remaining `kept_bytes`. `text` is replaced by those bytes, excluding any partial
    characters left at span boundaries.

    A null text stays null, and texts shorter than `length` are unchanged. Duplicate rows count as one document
    and get the same result. Different texts with the same id are ordered by hash, and null ids sort last. Output
    columns overwrite input columns of the same name; an empty input gives an empty result.
    """
    if length < 1:
        raise ValueError(f"The length must be positive, got {length}")
    with shuffles_freed(docs.sparkSession):
        # Pack each span's start and end into one bigint to keep the table small.
        packed_span = F.expr(
            f"shiftleft(bigint(start), 32) + start + windows + {length - 1}"
        )
        spans = materialize(
            _find_repeated_windows(docs, length)
            .groupBy(KEY_COLUMNS)
            .agg(F.collect_set(packed_span).alias("spans"))
        )
    docs_with_spans = select_with_key(docs, pack_row(docs.drop("text")), "text").join(
        spans, KEY_COLUMNS, "left"
    )
    schema = "n_bytes bigint, removed array<struct<start: int, end: int>>, kept_bytes binary, mended string"
    deduplicated = annotate(docs_with_spans, _remove_spans, schema, "spans").withColumn(
        "text", F.coalesce("mended", "text")
    )
    return unpack_row(deduplicated, "text", "n_bytes", "removed", "kept_bytes")


def _find_repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """Return the runs of windows that also occur earlier in the corpus, with the `_PLACES` schema."""
    texts = select_with_key(docs, text_or_empty().cast("binary").alias("data")).where(
        f"length(data) >= {length}"
    )
    chunks = texts.withColumn(
        "start", F.expr(f"explode(sequence(0, length(data) - {length}, {STRETCH}))")
    )
    pending_chunks = chunks.withColumn(
        "data", F.expr(f"substring(data, start + 1, {STRETCH + length - 1})")
    )
    num_windows = total_text_bytes(docs)
    repeat_dfs = []
    for anchor_length in sorted({(length + 1) // 2, length - length // 8, length}):
        blocks = Blocks.holding(
            2 * num_windows // (length - anchor_length + 2), PIECES_AT_ONCE
        )
        segments = materialize_with_stats(
            _classify_segments(pending_chunks, length, anchor_length, blocks),
            **{
                name: f"coalesce(sum(if(verdict = {status}, windows, 0)), 0)"
                for name, status in (
                    ("sorted", _OPEN),
                    ("merged", _REPEATED),
                    ("crowded", _CROWDED),
                )
            },
        )
        log.info(
            "Windows by anchors of %d bytes: %s", anchor_length, dict(segments.totals)
        )
        repeat_dfs.append(segments.df.where(f"verdict = {_REPEATED}").select(_PLACE))
        num_windows = segments.totals["crowded"]
        if num_windows or segments.totals["sorted"]:
            with_bytes = materialize(
                _attach_segment_bytes(
                    segments.df.where(f"verdict != {_REPEATED}"), pending_chunks, length
                )
            )
            repeat_dfs.append(
                _find_repeats_in_segments(
                    with_bytes.where(f"verdict = {_OPEN}"), length, anchor_length
                )
            )
            pending_chunks = with_bytes.where(f"verdict = {_CROWDED}")
        if not num_windows:
            break
    return reduce(lambda a, b: a.union(b), repeat_dfs)


def _classify_segments(
    chunks: DataFrame, length: int, anchor_length: int, blocks: Blocks
) -> DataFrame:
    """Return the `_PLACES` of segments that share an anchor, with the anchor offset (`lead`) and status (`verdict`)."""

    def combine(segments: np.ndarray) -> np.ndarray:
        unresolved, resolved = _resolve_segments(segments)
        resolved["to"] = blocks.of(
            mix64(
                (resolved["text_hash"] ^ resolved["id"] ^ resolved["start"] >> 16).view(
                    np.uint64
                )
            )
        )
        return np.concatenate([unresolved, resolved])

    def emit_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for sub_batch in (
            batch[rows]
            for batch in batches
            for rows in slice_by_bytes(batch["data"], STRETCH)
        ):
            buffer.append(
                _split_into_segments(sub_batch, length, anchor_length, blocks)
            )
            if sum(map(len, buffer)) >= PIECES_AT_ONCE:
                yield send("pieces", combine(np.concatenate(buffer)), blocks.fan_out)
                buffer = []
        if buffer:
            yield send("pieces", combine(np.concatenate(buffer)), blocks.fan_out)

    def classify_block(_: int, segments: np.ndarray) -> Iterator[pa.RecordBatch]:
        unresolved, resolved = _resolve_segments(segments)
        classified = np.concatenate(
            [
                unresolved[
                    _has_duplicate_anchor(unresolved) & (unresolved["windows"] > 0)
                ],
                resolved,
            ]
        )
        yield pa.record_batch(
            {name: classified[name] for name in [*_PLACE, "lead", "verdict"]}
        )

    messages = (
        chunks.select(*KEY_COLUMNS, "start", "data")
        .sortWithinPartitions(*KEY_COLUMNS, "start")
        .mapInArrow(emit_segments, PARCELS)
    )
    return per_block(
        blocks,
        classify_block,
        route_messages(blocks, messages, combine),
        schema=f"{_PLACES}, lead int, verdict tinyint",
    )


def _split_into_segments(
    chunks: pa.RecordBatch, length: int, anchor_length: int, blocks: Blocks
) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(chunks["data"])
    starts = concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)
    anchors = _find_minimizer_positions(data, length, anchor_length)[starts]
    run_starts = run_start_indices(anchors)
    window_counts = np.diff(run_starts, append=len(starts))
    starts = starts[run_starts]
    anchors = anchors[run_starts]
    rows = np.searchsorted(offsets, starts, side="right") - 1
    anchor_hashes = hash_spans(data, anchors, anchors + anchor_length, seed=2)
    return records(
        to=blocks.of(anchor_hashes),
        anchor=anchor_hashes,
        content=hash_spans(data, starts, starts + window_counts + length - 1),
        id=chunks["id"].to_numpy()[rows],
        text_hash=chunks["text_hash"].to_numpy()[rows],
        start=(starts - offsets[rows] + chunks["start"].to_numpy()[rows]).astype(
            np.int32
        ),
        windows=window_counts.astype(np.int32),
        lead=(anchors - starts).astype(np.int32),
        verdict=np.int8(_OPEN),
    )


def _find_minimizer_positions(
    data: bytes, length: int, anchor_length: int
) -> np.ndarray:
    """Return the start of each window's minimizer: its leftmost substring with the smallest hash."""
    hashes = (
        mix64(np.arange(1, 257, dtype=np.uint64))
        .astype(np.uint32)
        .take(np.frombuffer(data, np.uint8))
    )
    for step in _doubling_steps(anchor_length):
        left_hashes = hashes[:-step] * _ROLLING_FACTOR
        hashes = (left_hashes ^ left_hashes >> 15) + hashes[step:]
    packed = hashes.astype(np.int64) << 32 | np.arange(len(hashes))
    for step in _doubling_steps(length - anchor_length + 1):
        packed = np.minimum(packed[:-step], packed[step:])
    return packed & 0xFFFFFFFF


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that build a sliding-window aggregate over `width` positions by repeated doubling."""
    covered = 1
    while step := min(covered, width - covered):
        yield step
        covered += step


def _has_duplicate_anchor(segments: np.ndarray) -> np.ndarray:
    return pd.Index(segments["anchor"]).duplicated(keep=False)


def _resolve_segments(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split any subset of the segments into unresolved (at most `MAX_PIECES` per anchor) and resolved ones."""
    is_unresolved = segments["verdict"] == _OPEN
    is_candidate = is_unresolved & _has_duplicate_anchor(segments)
    candidates = segments.compress(is_candidate)
    candidates = candidates.take(
        np.lexsort(
            [
                candidates[name]
                for name in ("start", "text_hash", "id", "content", "anchor")
            ]
        )
    )
    candidates = candidates.compress(
        run_start_mask(
            *(candidates[name] for name in ("anchor", "content", *KEY_COLUMNS, "start"))
        )
    )

    is_first = run_start_mask(candidates["anchor"], candidates["content"])
    anchor_ids = np.cumsum(run_start_mask(candidates["anchor"])) - 1
    is_skewed = (np.bincount(anchor_ids, is_first) > MAX_PIECES) | (
        np.bincount(anchor_ids, candidates["windows"] == 0) > 0
    )
    first_skewed = candidates[run_start_indices(anchor_ids)[is_skewed]]
    skew_markers = np.zeros_like(first_skewed)
    skew_markers["to"], skew_markers["anchor"] = (
        first_skewed["to"],
        first_skewed["anchor"],
    )
    candidates["verdict"] = np.where(
        is_first, np.where(is_skewed[anchor_ids], _CROWDED, _OPEN), _REPEATED
    )

    still_unresolved = candidates["verdict"] == _OPEN
    resolved = np.concatenate(
        [
            segments.compress(~is_unresolved),
            candidates.compress(~still_unresolved & (candidates["windows"] > 0)),
        ]
    )
    return np.concatenate(
        [
            segments.compress(is_unresolved & ~is_candidate),
            candidates.compress(still_unresolved),
            skew_markers,
        ]
    ), _merge_adjacent_segments(resolved)


def _merge_adjacent_segments(resolved: np.ndarray) -> np.ndarray:
    """Merge adjacent segments with the same status, and zero the fields that are no longer needed."""
    resolved = resolved.take(
        np.lexsort([resolved[name] for name in ("start", "text_hash", "id")])
    )
    is_run_start = run_start_mask(
        *(resolved[name] for name in (*KEY_COLUMNS, "verdict")),
        resolved["start"] // STRETCH,
    )
    is_run_start[1:] |= (
        resolved["start"][1:] != (resolved["start"] + resolved["windows"])[:-1]
    )
    merged = resolved.compress(is_run_start)
    merged["windows"] = np.bincount(np.cumsum(is_run_start) - 1, resolved["windows"])
    merged["anchor"] = merged["content"] = merged["lead"] = 0
    return merged


def _attach_segment_bytes(
    segments: DataFrame, chunks: DataFrame, length: int
) -> DataFrame:
    """Add each segment's bytes as `data`. A segment merged from several chunks produces one row per chunk."""
    section = F.expr(f"start DIV {STRETCH} AS section")
    by_section = segments.groupBy(*KEY_COLUMNS, section).agg(
        F.expr("collect_set(struct(start, windows, lead, verdict)) AS pieces")
    )
    joined = chunks.select(
        *KEY_COLUMNS, section, F.col("start").alias("first"), "data"
    ).join(by_section, [*KEY_COLUMNS, "section"])
    parts = joined.withColumn("piece", F.explode("pieces")).selectExpr(
        *KEY_COLUMNS,
        "greatest(piece.start, first) AS start",
        f"least(piece.start + piece.windows, first + length(data) - {length - 1}) - start AS windows",
        "piece.start + piece.lead - start AS lead",
        "piece.verdict",
        f"substring(data, start - first + 1, windows + {length - 1}) AS data",
    )
    return parts.where("windows > 0")


class _Segment(NamedTuple):
    anchor: bytes
    id: int
    text_hash: int
    start: int
    before: bytes
    after: bytes


def _find_repeats_in_segments(
    segments: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            _Segment(*row)
            for batch in batches
            for row in zip(*batch.to_pydict().values())
        )
        buffer = []
        for _, anchor_group in groupby(rows, lambda segment: segment.anchor):
            buffer += anchor_group
            if len(buffer) * width >= SYMBOLS_AT_ONCE:
                yield _find_duplicate_windows(buffer, width)
                buffer = []
        if buffer:
            yield _find_duplicate_windows(buffer, width)

    width = length - anchor_length + 1
    split_at_anchor = segments.selectExpr(
        f"substring(data, lead + 1, {anchor_length}) AS anchor",
        *KEY_COLUMNS,
        "start",
        "substring(data, 1, lead) AS before",
        f"substring(data, lead + {anchor_length + 1}) AS after",
    )
    by_anchor = split_at_anchor.distinct().repartition(
        get_default_num_partitions(segments.sparkSession), "anchor"
    )
    return by_anchor.sortWithinPartitions("anchor", *KEY_COLUMNS, "start").mapInArrow(
        search_partition, _PLACES
    )


def _find_duplicate_windows(segments: list[_Segment], width: int) -> pa.RecordBatch:
    """Return the `_PLACES` of windows that also occur earlier. `segments` must be sorted by anchor and position.

    Every window contains its whole anchor, so the anchor is encoded as one symbol and a window is `width` symbols long.
    """
    anchors, ids, text_hashes, starts, prefixes, postfixes = zip(*segments)
    prefix_lengths = np.array([len(prefix) for prefix in prefixes])
    lengths = prefix_lengths + [len(postfix) + 1 for postfix in postfixes]
    offsets = lengths_to_offsets(lengths)[:-1]
    symbols = np.frombuffer(
        b"".join(map(b"\0".join, zip(prefixes, postfixes))), np.uint8
    ).astype(np.int32)
    symbols[offsets + prefix_lengths] = 255 + np.cumsum(
        run_start_mask(np.array(anchors, object))
    )

    window_counts = lengths - width + 1
    window_index = np.full(len(symbols), -1)
    window_index[concat_ranges(offsets, window_counts)] = np.arange(window_counts.sum())
    suffixes = suffix_array(symbols)
    suffixes = suffixes[window_index[suffixes] >= 0]
    contents = np.lib.stride_tricks.sliding_window_view(symbols, width)[suffixes]
    is_group_start = np.append(True, (contents[1:] != contents[:-1]).any(axis=1))

    # Segments from duplicate rows may overlap, so windows are compared by their position in the corpus.
    ids = np.array(ids)
    text_hashes = np.array(text_hashes)
    segment_index = np.repeat(np.arange(len(segments)), window_counts)
    starts = concat_ranges(np.array(starts), window_counts)
    positions = (
        np.cumsum(run_start_mask(ids, text_hashes))[segment_index] << 32 | starts
    )[window_index[suffixes]]
    first_positions = np.minimum.reduceat(positions, np.flatnonzero(is_group_start))[
        np.cumsum(is_group_start) - 1
    ]
    duplicates = np.sort(window_index[suffixes[positions > first_positions]])

    run_starts = run_start_indices(
        duplicates - np.arange(len(duplicates)), segment_index[duplicates]
    )
    first_windows = duplicates[run_starts]
    run_lengths = np.diff(run_starts, append=len(duplicates))
    columns = [
        ids[segment_index[first_windows]],
        text_hashes[segment_index[first_windows]],
        np.int32(starts[first_windows]),
        np.int32(run_lengths),
    ]
    return pa.record_batch(columns, names=_PLACE)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> dict[str, Any]:
    data, offsets = get_bytes_and_offsets(texts)
    kept_bytes = [data[start:end] for start, end in zip(offsets, offsets[1:])]
    removed_spans = [[] for _ in kept_bytes]
    cleaned_texts = [None] * len(kept_bytes)
    for row in np.flatnonzero(spans.is_valid()):
        packed_spans = spans[row].values.to_numpy()
        starts, ends = (
            bounds.tolist()
            for bounds in merge_spans(packed_spans >> 32, packed_spans & 0xFFFFFFFF)
        )
        parts = [
            kept_bytes[row][start:end]
            for start, end in zip([0, *ends], [*starts, None])
        ]
        removed_spans[row], kept_bytes[row] = list(zip(starts, ends)), b"".join(parts)
        cleaned_texts[row] = "".join(part.decode(errors="ignore") for part in parts)
    return {
        "n_bytes": np.diff(offsets),
        "removed": removed_spans,
        "kept_bytes": kept_bytes,
        "mended": cleaned_texts,
    }
