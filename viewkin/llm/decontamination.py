"""Detect and remove benchmark contamination in training documents.

The hashes of the benchmark's word n-grams are broadcast as a set. Each task hashes every n-gram in
its documents and verifies hash matches by comparing the actual words. The documents are not shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewkin.llm.arrays import (
    ALPHANUMERIC_TOKEN_TABLE,
    TokenizedTexts,
    merge_spans,
    concat_ranges,
    split_words,
    window_hashes,
)
from viewkin.llm.documents import annotate, text_or_empty
from viewkin.sources.scratch import materialize, materialize_with_stats

_SPANS = "array<struct<start: int, end: int>>"
_LEAKS = f"n_words bigint, n_hit bigint, item_ids array<string>, spans {_SPANS}"

# Minimum hash filter slots per n-gram, so that few false positives reach the binary search.
_SLOTS_PER_WINDOW = 16


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    block_bytes: int = 8 * 1024 * 1024,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `item_ids` and `spans` for each text's n-gram matches in `benchmark (item_id, text)`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. An n-gram is
    `width` consecutive words of an item, or all words of a shorter item. `n_hit` counts the words covered by
    any match, `spans` are their runs as UTF-8 byte offsets, and `item_ids` are distinct and sorted as strings.

    A benchmark larger than `block_bytes` is broadcast one block at a time, with one pass over the documents
    per block. A block's index is about ten times the size of the block.

    Null and empty texts have no words, in both inputs. An item with a null id matches but is omitted from
    `item_ids`. Duplicate items count once, and duplicate documents each get a result. Result columns overwrite
    input columns of the same name. An empty benchmark matches nothing, and empty `docs` gives no rows.
    """
    items = materialize_with_stats(
        benchmark.select(
            F.col("item_id").cast("string"), text_or_empty().alias("text")
        ).distinct()
    )
    num_blocks = max(1, math.ceil(items.bytes / block_bytes))
    result_df = docs.withColumns(
        {"item_ids": F.array().cast("array<string>"), "spans": F.array().cast(_SPANS)}
    )
    for block in range(num_blocks):
        block_items = items.df.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        ).toArrow()
        index = docs.sparkSession.sparkContext.broadcast(
            _build_benchmark_index(block_items, width)
        )
        result_df = annotate(
            materialize(result_df) if block else result_df,
            partial(_scan, index),
            _LEAKS,
            "item_ids",
            "spans",
        )
    return result_df


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = 10
) -> DataFrame:
    """Return the rows of `docs`, unchanged, for which `find_leaks` reports no matches."""
    return (
        _find_leaks_with_rows(docs, benchmark, width).where("n_hit = 0").select("row.*")
    )


def remove_leaked_spans(
    docs: DataFrame, benchmark: DataFrame, width: int = 10
) -> DataFrame:
    """Return all rows of `docs` with the spans from `find_leaks` removed from `text`. A null text stays null."""
    clean_segments_sql = """zip_with(
        concat(array(0), spans.end), concat(spans.start, array(octet_length(text))),
        (start, end) -> string(substring(binary(text), start + 1, end - start)))"""
    clean_text = F.when(
        F.col("text").isNotNull(), F.concat_ws("", F.expr(clean_segments_sql))
    )
    clean_row = F.col("row").withField("text", clean_text).alias("row")
    return (
        _find_leaks_with_rows(docs, benchmark, width).select(clean_row).select("row.*")
    )


def _find_leaks_with_rows(
    docs: DataFrame, benchmark: DataFrame, width: int
) -> DataFrame:
    return find_leaks(docs.select(F.struct("*").alias("row"), "text"), benchmark, width)


def _build_benchmark_index(items: pa.Table, width: int) -> dict[str, Any]:
    """Tokenize the items and build a hash filter, sorted hashes and start positions for each n-gram length."""
    words = split_words(items["text"].combine_chunks(), ALPHANUMERIC_TOKEN_TABLE)
    word_hashes = words.hashes()
    word_counts = words.counts()
    lengths = np.minimum(word_counts, width)
    ngrams_by_length = {}
    for length in np.unique(lengths[lengths > 0]).tolist():
        ngram_starts = concat_ranges(
            words.bounds[:-1][lengths == length],
            word_counts[lengths == length] - length + 1,
        )
        keys = window_hashes(word_hashes, length)[ngram_starts]
        hash_filter = np.zeros(1 << (len(keys) * _SLOTS_PER_WINDOW).bit_length(), bool)
        hash_filter[keys & (len(hash_filter) - 1)] = True
        order = np.argsort(keys)
        ngrams_by_length[length] = (hash_filter, keys[order], ngram_starts[order])
    return {
        "words": tuple(words),
        "ids": items["item_id"].to_pylist(),
        "windows": ngrams_by_length,
    }


def _iter_verified_matches(
    index: dict[str, Any], words: TokenizedTexts
) -> Iterator[tuple[int, int, int, frozenset]]:
    """Yield `(text index, start byte, end byte, item ids)` for every occurrence of a benchmark n-gram.

    Each occurrence is converted to bytes only once, so an n-gram that is frequent on both sides costs the
    sum of its occurrence counts rather than their product.
    """
    word_hashes = words.hashes()
    for length, (hash_filter, keys, ngram_starts) in index["windows"].items():
        ngram_hashes = window_hashes(word_hashes, length)
        candidates = np.flatnonzero(hash_filter[ngram_hashes & (len(hash_filter) - 1)])
        candidates = candidates[
            words.text_of(candidates) == words.text_of(candidates + length - 1)
        ]
        unique_hashes, inverse = np.unique(
            ngram_hashes[candidates], return_inverse=True
        )
        low, high = (
            np.searchsorted(keys, unique_hashes, side) for side in ("left", "right")
        )
        ids_by_ngram = _map_ngrams_to_items(
            index, ngram_starts[concat_ranges(low, high - low)], length
        )
        hash_matches = candidates[(low < high)[inverse]]
        for first, text_idx in zip(hash_matches, words.text_of(hash_matches)):
            if ids := ids_by_ngram.get(_get_ngram_bytes(words, first, length)):
                offset = words.offsets[text_idx]
                yield text_idx, words.starts[first] - offset, words.ends[
                    first + length - 1
                ] - offset, ids


def _map_ngrams_to_items(
    index: dict[str, Any], ngram_starts: np.ndarray, length: int
) -> dict[bytes, frozenset]:
    """Map each distinct benchmark n-gram starting at the word indices `ngram_starts` to its item ids."""
    item_words = TokenizedTexts(*index["words"])
    ids_by_ngram = defaultdict(set)
    for first, item_idx in zip(ngram_starts, item_words.text_of(ngram_starts)):
        ids_by_ngram[_get_ngram_bytes(item_words, first, length)].add(
            index["ids"][item_idx]
        )
    return {ngram: frozenset(ids) for ngram, ids in ids_by_ngram.items()}


def _get_ngram_bytes(words: TokenizedTexts, first: int, length: int) -> bytes:
    return b" ".join(
        words.data[words.starts[first] : words.ends[first + length - 1]].split()
    )


def _scan(
    index: Broadcast, texts: pa.Array, earlier_ids: pa.Array, earlier_spans: pa.Array
) -> dict[str, Any]:
    words = split_words(texts, ALPHANUMERIC_TOKEN_TABLE)
    ids = earlier_ids.to_pylist()
    spans = earlier_spans.to_pylist()
    id_sets_by_text = defaultdict(set)
    for text_idx, start, end, item_ids in _iter_verified_matches(index.value, words):
        id_sets_by_text[text_idx].add(item_ids)
        spans[text_idx].append({"start": start, "end": end})

    n_hit = np.zeros(len(texts), np.int64)
    for text_idx in (i for i, text_spans in enumerate(spans) if text_spans):
        offset = words.offsets[text_idx]
        word_ranges = np.searchsorted(
            words.starts,
            [
                (offset + span["start"], offset + span["end"])
                for span in spans[text_idx]
            ],
        )
        merged_starts, merged_ends = merge_spans(*word_ranges.T)
        n_hit[text_idx] = (merged_ends - merged_starts).sum()
        spans[text_idx] = list(
            zip(
                words.starts[merged_starts] - offset,
                words.ends[merged_ends - 1] - offset,
            )
        )
        ids[text_idx] = sorted(
            set(ids[text_idx]).union(*id_sets_by_text[text_idx]) - {None}
        )
    return {"n_words": words.counts(), "n_hit": n_hit, "item_ids": ids, "spans": spans}
