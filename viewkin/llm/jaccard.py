"""Exact, size-aware Jaccard similarity self-join on word shingles.

Applies the size-aware join of Deng, Tao and Li (2018) to prefix filtering. With all shingles ordered
by ascending frequency, two similar sets share at least one prefix shingle, or two if the prefixes are
extended by one. A small set is indexed by every two-shingle subset of its prefix, which produces more
keys but few candidates. A large set scans the posting lists of single shingles. The size boundary
between small and large sets is chosen from the estimated cost of both strategies.

Identical sets are deduplicated first, and a set with too many shingles unique to it is pruned, since
it cannot reach the threshold. Shingles are compared by their 64-bit hashes.
"""

import hashlib
import logging
import math
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewkin.llm.arrays import (
    WHITESPACE_TOKEN_TABLE,
    lengths_to_offsets,
    run_start_mask,
    lists,
    concat_ranges,
    split_words,
    window_hashes,
)
from viewkin.llm.documents import (
    KEY_COLUMNS,
    NULL_ID,
    annotate,
    attach,
    pack_row,
    select_with_key,
)
from viewkin.operators.groups import connected_components
from viewkin.operators.joins import (
    grid_join,
    lookup_join,
    lookup_join_pairs,
    prefilter_by_keys,
    salted_join,
)
from viewkin.sources.scratch import (
    Measured,
    materialize,
    materialize_with_stats,
    shuffles_freed,
)

log = logging.getLogger(__name__)

# Shuffling one key costs about as much as scanning this many posting list entries inside a join.
KEY_COST = 200

# A set's subsets are built in memory, so sets above this size always scan posting lists.
LARGEST_BOUNDARY = 1024

# Long posting lists are joined in tiles of about this many sets per side.
TILE_SETS = 2048

# Number of 64-bit words in a set's parity bitmap. The Hamming distance between two bitmaps is a lower
# bound on the size of the sets' symmetric difference.
BITMAP_WORDS = 8

_SETS = "size bigint, fingerprint binary, shingles array<bigint>, bitmap array<bigint>"
_COMPARED = ("set", "doc_id", "size", "shingles")


@dataclass(frozen=True)
class JaccardJoin:
    """An index for finding documents whose shingle sets have a Jaccard similarity of at least `percent` percent.

    Words are split on whitespace, with A-Z lower-cased. A set holds the distinct shingles of `width` words; a
    shorter text is a single shingle. Null and blank texts have an empty set and match nothing. The threshold
    is inclusive. Rows with a duplicate id are treated as separate documents, and a null id sorts after all
    others. Other columns are ignored; empty input gives empty results.
    """

    docs: DataFrame
    percent: int
    boundary: int
    rows: DataFrame
    sets: Measured
    entries: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        width: int = 5,
        percent: int = 80,
        boundary: int | None = None,
    ) -> "JaccardJoin":
        """Index the documents. `boundary`, the maximum size of a small set, affects performance but never the result."""
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(
                f"Need a positive width and a threshold from 1 to 100 percent, got {width} and {percent}"
            )
        with shuffles_freed(docs.sparkSession):
            texts = select_with_key(docs, "doc_id", "text")
            # Sampling this fraction of the hash range is enough to prune sets whose shingles are mostly unique.
            sampled_shingles_df = annotate(
                texts,
                partial(_build_shingle_sets, width, 1.75 * (1 - percent / 100)),
                _SETS,
            )
            rows = materialize(
                sampled_shingles_df.drop("text", "bitmap").withColumn(
                    "set", F.monotonically_increasing_id()
                )
            )
            candidates_df = attach(
                texts, _filter_candidate_sets(rows, percent)
            ).dropDuplicates(["set"])
            shingled_df = annotate(
                candidates_df, partial(_build_shingle_sets, width, 1.0), _SETS
            )
            sets = materialize_with_stats(
                shingled_df.select(
                    "set", "doc_id", "size", "fingerprint", "shingles", "bitmap"
                )
            )
            prefixes = materialize(_build_prefixes(sets.df, percent))
            boundary = _choose_size_boundary(prefixes) if boundary is None else boundary
            log.info(
                "Joining %d sets; those of up to %d shingles by their subsets",
                sets.rows,
                boundary,
            )
            entries = materialize(
                _filter_shared_posting_lists(
                    _build_index_entries(prefixes, percent, boundary)
                )
            )
        return cls(docs, percent, boundary, rows.drop("shingles", "set"), sets, entries)

    def members(self) -> DataFrame:
        """Return `(doc_id, n_shingles, representative)`, mapping each row to the smallest id with the same non-empty set."""
        representatives_df = (
            self.rows.where("size > 0")
            .groupBy("fingerprint")
            .agg(F.min("doc_id").alias("first"))
        )
        joined_df = lookup_join(self.rows, representatives_df, "fingerprint", "left")
        return joined_df.selectExpr(
            "doc_id", "size AS n_shingles", "coalesce(first, doc_id) AS representative"
        )

    def links(self) -> DataFrame:
        """Return `(a, b, similarity)` for every matching pair of representatives from `members`, with a <= b."""
        entries = self._with_bitmaps(self.entries.withColumn("v", F.col("set")))
        verified_df = self._verified(self._scanned(entries, entries, "v1 < v2"))
        return verified_df.selectExpr(
            "least(doc_id1, doc_id2) AS a",
            "greatest(doc_id1, doc_id2) AS b",
            "similarity",
        )

    def components(self) -> DataFrame:
        """Return `(doc_id, n_shingles, component_id)`, mapping each row to the smallest id in its connected component."""
        component_id_sql = (
            f"if(keeper.id < id, nullif(keeper.id, {NULL_ID}), doc_id) AS component_id"
        )
        return self._with_keepers().selectExpr(
            "doc_id", "size AS n_shingles", component_id_sql
        )

    def deduplicated(self) -> DataFrame:
        """Return the input row with the smallest id in each component, unchanged. Duplicate rows are returned once."""
        is_retained_sql = f"bool_or(keeper IS NULL OR keeper = struct({', '.join(KEY_COLUMNS)})) AS stays"
        key_status_df = (
            self._with_keepers()
            .groupBy(KEY_COLUMNS)
            .agg(F.expr(is_retained_sql), F.count("*").alias("rows"))
        )
        duplicate_keys = materialize_with_stats(
            key_status_df.where("NOT stays OR rows > 1").drop("rows"),
            repeated="bool_or(stays)",
        )
        flagged_df = attach(
            select_with_key(self.docs, pack_row(self.docs)), duplicate_keys, "left"
        )
        retained_df = flagged_df.where("stays IS NULL")
        if duplicate_keys.totals["repeated"]:
            retained_df = retained_df.union(
                flagged_df.where("stays").dropDuplicates(KEY_COLUMNS)
            )
        return retained_df.select("row.*")

    def _with_keepers(self) -> DataFrame:
        """Add `keeper`, the smallest key in each row's component. It may be null for a singleton component."""
        with shuffles_freed(self.rows.sparkSession):
            by_fingerprint = self.rows.where("size > 0").groupBy("fingerprint")
            min_keys_df = by_fingerprint.agg(
                F.min(F.struct(*KEY_COLUMNS)).alias("first"), F.count("*").alias("rows")
            )
            joined_df = min_keys_df.join(self._connected_sets(), "fingerprint", "left")
            clustered_df = materialize(joined_df.where("rows > 1 OR v IS NOT NULL"))
            component_min_df = (
                clustered_df.where("v IS NOT NULL")
                .groupBy("v")
                .agg(F.min("first").alias("smallest"))
            )
            canonical_keys_df = lookup_join(
                clustered_df, component_min_df, "v", "left"
            ).selectExpr("fingerprint", "nvl(smallest, first) AS keeper")
            return lookup_join(self.rows, canonical_keys_df, "fingerprint", "left")

    def _connected_sets(self) -> DataFrame:
        """Return `(fingerprint, v)`, where `v` is the set's connected component label.

        Each set is first compared with the pivots of its posting lists, which connects a cluster of
        near-duplicates in linear time. Then only the sets outside a list's largest component scan that list.
        """
        non_pivots_df = self.entries.where("set != pivot")
        pivot_pairs_df = non_pivots_df.selectExpr(
            "least(set, pivot) AS set1", "greatest(set, pivot) AS set2"
        )
        pivot_edges_df = self._verified(pivot_pairs_df).selectExpr(
            "set1 AS v1", "set2 AS v2"
        )
        labels = materialize_with_stats(
            connected_components(
                self.sets.df.selectExpr("set", "fingerprint", "set AS v"),
                pivot_edges_df,
            )
        )

        labelled_df = lookup_join(self.entries, labels.select("set", "v"), "set")
        components_by_key = labelled_df.groupBy("key", "v").count().groupBy("key")
        multi_component_df = components_by_key.agg(
            F.expr("max(struct(count, v)).v AS largest"), F.count("*").alias("parts")
        ).where("parts > 1")
        unresolved_df = self._with_bitmaps(
            lookup_join(labelled_df, multi_component_df.drop("parts"), "key")
        )
        candidates_df = self._scanned(
            unresolved_df.where("v != largest"),
            unresolved_df,
            "v1 < v2 OR v2 = largest2",
        )
        cross_edges_df = lookup_join_pairs(
            self._verified(candidates_df).select("set1", "set2"),
            labels.select("set", "v"),
            "set",
        )
        return connected_components(labels.df, cross_edges_df).select(
            "fingerprint", "v"
        )

    def _with_bitmaps(self, entries: DataFrame) -> DataFrame:
        return materialize(
            lookup_join(
                entries.drop("pivot"), self.sets.df.select("set", "bitmap"), "set"
            )
        )

    def _scanned(
        self, probe_df: DataFrame, index_df: DataFrame, condition: str
    ) -> DataFrame:
        """Return the candidate pairs that share a posting list and pass the positional and bitmap filters."""
        left, right = (
            df.select(
                "key",
                *(
                    F.col(name).alias(f"{name}{suffix}")
                    for name in df.columns
                    if name != "key"
                ),
            )
            for suffix, df in ((1, probe_df), (2, index_df))
        )
        hamming_sql = " + ".join(
            f"bit_count(bitmap1[{word}] ^ bitmap2[{word}])"
            for word in range(BITMAP_WORDS)
        )
        pairs_df = (
            grid_join(left, right, "key", TILE_SETS)
            .where(condition)
            .where("scans1 OR scans2")
        )
        candidates_df = pairs_df.where(self._reached_by("least(reach1, reach2)"))
        return candidates_df.where(
            self._reached_by(f"(size1 + size2 - ({hamming_sql})) DIV 2")
        ).select("set1", "set2")

    def _verified(self, pairs: DataFrame) -> DataFrame:
        distinct_pairs = materialize_with_stats(pairs.distinct())
        joined_df = distinct_pairs.df
        for suffix in (1, 2):
            sets = self.sets.df.select(
                [F.col(name).alias(f"{name}{suffix}") for name in _COMPARED]
            )
            joined_df = salted_join(
                joined_df,
                prefilter_by_keys(sets, distinct_pairs.select(f"set{suffix}")),
                f"set{suffix}",
                like=distinct_pairs.df,
            )
        # Exploding a one-element array stops Spark from inlining the intersection into the filter and computing it twice.
        overlap_df = joined_df.withColumn(
            "shared",
            F.expr("explode(array(size(array_intersect(shingles1, shingles2))))"),
        )
        matches_df = overlap_df.where(self._reached_by("shared"))
        similarity_sql = "shared / (size1 + size2 - shared) AS similarity"
        return matches_df.selectExpr(
            "set1", "set2", "doc_id1", "doc_id2", similarity_sql
        )

    def _reached_by(self, overlap_sql: str) -> str:
        return f"{100 + self.percent}L * ({overlap_sql}) >= {self.percent} * (size1 + size2)"


def _build_shingle_sets(width: int, share: float, texts: pa.Array) -> dict[str, Any]:
    """Return each full set's size, fingerprint and bitmap, and its shingles in the lowest `share` of the hash range."""
    words = split_words(texts, WHITESPACE_TOKEN_TABLE)
    word_counts = words.counts()
    offsets = lengths_to_offsets(np.maximum(word_counts, width))
    padded_hashes = np.zeros(offsets[-1], np.uint64)
    padded_hashes[concat_ranges(offsets[:-1], word_counts)] = words.hashes()
    shingle_hashes = window_hashes(padded_hashes, width)
    stops = np.where(word_counts > 0, offsets[1:] - width + 1, offsets[:-1])
    sorted_shingles = (
        np.sort(shingle_hashes[start:stop]) for start, stop in zip(offsets, stops)
    )
    sets = [shingles[run_start_mask(shingles)] for shingles in sorted_shingles]

    sizes = np.array([len(shingle_set) for shingle_set in sets])
    shingles = np.concatenate(sets)
    set_indices = np.repeat(np.arange(len(sets)), sizes)
    num_bits = 64 * BITMAP_WORDS
    parities = (
        np.bincount(
            set_indices * num_bits + (shingles % num_bits).view(np.int64),
            minlength=len(sets) * num_bits,
        )
        & 1
    )
    is_sampled = shingles >> 32 < share * 2**32
    return {
        "size": sizes,
        "fingerprint": [
            hashlib.blake2b(shingle_set, digest_size=16).digest()
            for shingle_set in sets
        ],
        "shingles": lists(
            np.bincount(set_indices[is_sampled], minlength=len(sets)),
            shingles[is_sampled].view(np.int64),
        ),
        "bitmap": lists(
            np.full(len(sets), BITMAP_WORDS), np.packbits(parities).view(np.int64)
        ),
    }


def _filter_candidate_sets(rows: DataFrame, percent: int) -> Measured:
    """Return `KEY_COLUMNS` and a `set` id per distinct set, pruning sets with too many shingles found in no other."""
    by_fingerprint = rows.where("size > 0").groupBy("fingerprint", "size")
    distinct_sets_df = by_fingerprint.agg(
        F.min("set").alias("set"),
        F.min(F.struct(*KEY_COLUMNS)).alias("key"),
        F.first("shingles").alias("own"),
    )
    by_shingle = distinct_sets_df.select(
        "set", F.explode("own").alias("shingle")
    ).groupBy("shingle")
    unique_counts_df = (
        by_shingle.agg(F.min("set").alias("set"), F.count("*").alias("sets"))
        .where("sets = 1")
        .groupBy("set")
        .count()
    )
    candidates_df = distinct_sets_df.join(unique_counts_df, "set", "left").where(
        f"100 * (size - coalesce(count, 0)) >= {percent} * size"
    )
    return materialize_with_stats(candidates_df.select("key.*", "set"))


def _build_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Build each set's prefixes from its rarest shared shingles.

    Any matching set contains one shingle of `prefix`, and two of `longer_prefix` if the overlap is at least two.
    """
    shingles_df = sets.select("set", "size", F.explode("shingles").alias("shingle"))
    frequencies_df = (
        shingles_df.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    )
    by_set = salted_join(shingles_df, frequencies_df, "shingle").groupBy("set", "size")
    sorted_shingles_df = by_set.agg(
        F.expr("sort_array(collect_list(struct(sets, shingle))) AS ordered")
    )
    overlap_bounds_df = sorted_shingles_df.selectExpr(
        "*",
        "size(ordered) AS shared",
        f"int(({percent} * size + 99) DIV 100) AS needed",
    )
    return overlap_bounds_df.where("shared >= needed").selectExpr(
        "set",
        "size",
        "shared",
        "needed",
        "slice(ordered, 1, shared - needed + 1) AS prefix",
        "slice(ordered, 1, shared - needed + 2) AS longer_prefix",
    )


def _choose_size_boundary(prefixes: DataFrame) -> int:
    """Return the maximum set size for subset indexing, a power of two or 0, that minimizes the total estimated cost.

    A set is compared with half of each posting list it scans. The length of a subset's posting list is between
    one and the frequency of its rarer shingle, and is estimated as their geometric mean.
    """
    scan_cost_sql = (
        f"aggregate(prefix, 0D, (cost, s) -> cost + {KEY_COST} + s.sets / 2)"
    )
    shingle_cost_sql = (
        f"(s, at) -> (size(longer_prefix) - at - 1) * ({KEY_COST} + sqrt(s.sets) / 2)"
    )
    subset_cost_sql = (
        f"aggregate(transform(longer_prefix, {shingle_cost_sql}), 0D, (a, b) -> a + b)"
    )
    size_buckets = prefixes.where(f"size <= {LARGEST_BOUNDARY}").groupBy(
        F.expr("int(ceil(log2(size)))")
    )
    boundary = 0
    cumulative_saving = 0.0
    best_saving = 0.0
    for exponent, saving in sorted(
        size_buckets.agg(F.expr(f"sum({scan_cost_sql} - {subset_cost_sql})")).collect()
    ):
        cumulative_saving += saving
        if cumulative_saving > best_saving:
            boundary = 2**exponent
            best_saving = cumulative_saving
    return boundary


def _build_index_entries(prefixes: DataFrame, percent: int, boundary: int) -> DataFrame:
    """Return the inverted index entries `(set, size, scans, key, reach)`.

    `reach` is an upper bound on the overlap with any set whose first common key is this one. Two sets in a
    posting list are compared if either has `scans` set. Small sets appear in the single-shingle lists only so
    that large sets can find them, or if they are small enough to match on one shingle.
    """
    subset_keys_sql = """flatten(transform(longer_prefix, (later, at) -> transform(slice(longer_prefix, 1, at),
        earlier -> struct(xxhash64(earlier.shingle, later.shingle) AS key, shared - at + 1 AS reach))))"""
    subset_entries_df = prefixes.where(f"size <= {boundary}").selectExpr(
        "set", "size", "true AS scans", f"{subset_keys_sql} AS keys"
    )
    shingle_entries_df = prefixes.where(
        f"size > {math.floor(boundary * percent / 100)} OR needed < 2"
    ).selectExpr(
        "set",
        "size",
        f"size > {boundary} OR needed < 2 AS scans",
        "transform(prefix, (s, at) -> struct(s.shingle AS key, shared - at AS reach)) AS keys",
    )
    return subset_entries_df.union(shingle_entries_df).selectExpr(
        "set", "size", "scans", "inline(keys)"
    )


def _filter_shared_posting_lists(entries: DataFrame) -> DataFrame:
    """Keep posting lists with multiple sets, at least one of which `scans`, and add each list's `pivot`.

    The pivot is the set with the fewest shingles that are rarer than the list's key.
    """
    pivots_df = entries.groupBy("key").agg(
        F.expr("min(struct(size - reach, set)).set AS pivot"),
        F.expr("count(*) > 1 AND bool_or(scans) AS met"),
    )
    return salted_join(entries, pivots_df.where("met").drop("met"), "key")
