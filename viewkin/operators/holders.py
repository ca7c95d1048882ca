"""Candidate generation for similar customers, from the smallest-basket customers that share a blocking key.

A customer has dozens of keys and hundreds of matches, which is too many to shuffle as one row each. Customers are
therefore partitioned into blocks and keys into buckets, and Spark shuffles one row of packed arrays per block and
bucket. Each block emits its local top customers per key (those with the smallest baskets), each bucket merges them
into the global top customers, and each block ranks the resulting candidates. This bounds the data that a block
sends per key, even for hot keys.
"""

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from viewkin.session import get_num_partitions_for_rows

# Approximate number of key matches that a task ranks per batch.
MEETINGS_AT_ONCE = 500_000

# Two integers are packed into one sort key, with the second in these low bits.
ID_BITS = 32
ID_MASK = (1 << ID_BITS) - 1


def generate_candidate_pairs(
    baskets: DataFrame, signature: int, holders: int, length: int
) -> DataFrame:
    """Return `(id1, id2)` pairs with each customer's top `length` candidates by estimated similarity.

    Candidates come from the `holders` customers with the smallest baskets for each blocking key. The keys are each
    single member, plus all combinations of 2 or 3 of the `signature` smallest members.

    `baskets` has columns `(id, size, members)`, in one or more rows per customer, with consecutive ids from 0 in
    order of size. Functions that run on executors are nested so that Spark serializes them by value.
    """
    # Safe to collect: the number of distinct sizes is below sqrt(2 * interactions).
    id_ranges = sorted(baskets.groupBy("size").agg(F.min("id"), F.max("id")).collect())
    sizes = np.array([size for size, *_ in id_ranges])
    first_ids = np.array([first for _, first, _ in id_ranges])
    if id_ranges and id_ranges[-1][2] > ID_MASK:
        raise ValueError(f"At most {ID_MASK + 1} customers can take part")
    num_keys = sum(
        (last - first + 1) * (size + math.comb(min(size, signature) + 1, 3))
        for size, first, last in id_ranges
    )
    num_partitions = get_num_partitions_for_rows(baskets.sparkSession, num_keys)
    count_dtype = np.min_scalar_type(holders)

    def find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and length of each run of equal values."""
        is_first = np.ones(len(sorted_values), bool)
        is_first[1:] = sorted_values[1:] != sorted_values[:-1]
        starts = np.flatnonzero(is_first)
        return starts, np.diff(starts, append=len(sorted_values))

    def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return np.arange(lengths.sum()) + np.repeat(
            starts - (np.cumsum(lengths) - lengths), lengths
        )

    def unpack(column: pa.ChunkedArray, dtype: np.dtype) -> list[np.ndarray]:
        return [np.frombuffer(packed, dtype) for packed in column.to_pylist()]

    def build_blocking_keys(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return keys and their customer ids. A key is a sum of hashes whose two low bits hold its product count."""
        members = block["members"].combine_chunks()
        customer_ids = (
            block["id"]
            .to_numpy()
            .repeat(members.value_lengths().to_numpy())
            .astype(np.uint64)
        )
        cells = np.sort(
            customer_ids << ID_BITS | members.flatten().to_numpy().astype(np.uint64)
        )
        customer_ids, hashes = (cells >> ID_BITS).astype(np.uint32), (
            cells & ID_MASK
        ) + 1
        for factor, shift in (
            (0x9E3779B97F4A7C15, 30),
            (0xBF58476D1CE4E5B9, 27),
            (0x94D049BB133111EB, 31),
        ):
            hashes *= np.uint64(factor)
            hashes ^= hashes >> shift
        hashes = hashes << 2 | 1
        (starts, lengths), parts = find_runs(customer_ids), [(hashes, customer_ids)]
        lengths = np.minimum(lengths, signature)
        for signature_length in np.unique(lengths).tolist():
            offsets = starts[lengths == signature_length]
            columns, group_ids = [
                hashes[offsets + i] for i in range(signature_length)
            ], customer_ids[offsets]
            parts += [
                (sum(subset), group_ids)
                for key_size in (2, 3)
                for subset in combinations(columns, key_size)
            ]
        return tuple(map(np.concatenate, zip(*parts)))

    def get_top_ids_per_key(
        keys: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Keep the smallest ids per key. Return the unique keys, inverse indices, kept counts and kept ids."""
        unique_keys, key_indices = np.unique(keys, return_inverse=True)
        by_key = np.sort(key_indices << ID_BITS | ids)
        starts, counts = find_runs(by_key >> ID_BITS)
        counts = np.minimum(counts, holders)
        return (
            unique_keys,
            key_indices,
            counts,
            (by_key[expand_ranges(starts, counts)] & ID_MASK).astype(np.uint32),
        )

    def emit_local_top_ids(block: pa.Table) -> pa.Table:
        unique_keys, _, counts, ids = get_top_ids_per_key(*build_blocking_keys(block))
        splits = np.searchsorted(
            (unique_keys >> 32) * num_partitions >> 32,
            np.arange(1, num_partitions, dtype=np.uint64),
        )
        arrays = {
            "keys": np.split(unique_keys, splits),
            "counts": np.split(counts.astype(count_dtype), splits),
            "ids": np.split(ids, np.append(0, np.cumsum(counts))[splits]),
        }
        packed = {
            name: [part.tobytes() for part in parts] for name, parts in arrays.items()
        }
        block_ids = np.full(num_partitions, block["block"][0].as_py(), np.int32)
        return pa.table(
            {
                "block": block_ids,
                "bucket": np.arange(num_partitions, dtype=np.int32),
                **packed,
            }
        )

    def merge_top_ids(local_top: pa.Table) -> pa.Table:
        block_keys = unpack(local_top["keys"], np.uint64)
        local_counts = np.concatenate(unpack(local_top["counts"], count_dtype)).astype(
            int
        )
        keys, ids = np.concatenate(block_keys).repeat(local_counts), np.concatenate(
            unpack(local_top["ids"], np.uint32)
        )
        _, key_indices, counts, ids = get_top_ids_per_key(keys, ids)
        starts, counts = np.cumsum(counts) - counts, np.where(counts > 1, counts, 0)
        indices_by_block = np.split(
            key_indices[np.cumsum(local_counts) - local_counts],
            np.cumsum([len(part) for part in block_keys])[:-1],
        )
        packed = {
            "counts": [
                counts[part].astype(count_dtype).tobytes() for part in indices_by_block
            ],
            "ids": [
                ids[expand_ranges(starts[part], counts[part])].tobytes()
                for part in indices_by_block
            ],
        }
        return pa.table(
            {"block": local_top["block"], "bucket": local_top["bucket"], **packed}
        )

    def select_top_candidates(
        local_ids: np.ndarray, candidate_ids: np.ndarray, key_sizes: np.ndarray
    ) -> np.ndarray:
        matches = np.sort((local_ids << ID_BITS | candidate_ids) << 2 | key_sizes)
        starts, lengths = find_runs(matches >> 2)
        pairs = matches[starts] >> 2
        bins = 4 * np.arange(len(starts)).repeat(lengths) + (matches & 3)
        _, singles, doubles, triples = (
            np.bincount(bins, minlength=4 * len(starts)).reshape(-1, 4).T
        )
        # Lower bound on the number of shared products, given the number of matching keys of each size.
        key_counts = np.arange(max(doubles.max(initial=0), triples.max(initial=0)) + 1)
        double_bounds = np.ceil((1 + np.sqrt(1 + 8 * key_counts)) / 2)
        triple_bounds = np.ceil(1 + np.cbrt(6 * key_counts) - 1e-9)
        min_overlap = np.maximum(
            singles, np.maximum(double_bounds[doubles], triple_bounds[triples])
        )
        estimated_scores = (
            min_overlap
            / np.sqrt(sizes)[np.searchsorted(first_ids, pairs & ID_MASK, "right") - 1]
        )
        starts, lengths = find_runs(pairs >> ID_BITS)
        score_levels = np.unique(-estimated_scores)
        order = np.argsort(
            (pairs >> ID_BITS) * len(score_levels)
            + np.searchsorted(score_levels, -estimated_scores),
            kind="stable",
        )
        return pairs[order[expand_ranges(starts, np.minimum(lengths, length))]]

    def rank_candidates(block: pa.Table, global_top: pa.Table) -> pa.Table:
        keys, customer_ids = build_blocking_keys(block)
        unique_keys, key_indices = np.unique(keys, return_inverse=True)
        global_top = global_top.sort_by("bucket")
        block_id = block["block"][0].as_py()
        counts = np.concatenate(unpack(global_top["counts"], count_dtype)).astype(int)
        ids = np.concatenate(unpack(global_top["ids"], np.uint32))
        starts = np.cumsum(counts) - counts
        by_customer = np.sort(
            (customer_ids.astype(int) // num_partitions << ID_BITS | key_indices)[
                counts[key_indices] > 0
            ]
        )
        customer_ids = by_customer >> ID_BITS
        key_indices = by_customer & ID_MASK
        splits = np.unique(
            np.searchsorted(
                customer_ids, customer_ids[:: MEETINGS_AT_ONCE // holders + 1]
            )
        )[1:]
        batch_results = []
        for local_ids, indices in zip(
            np.split(customer_ids, splits), np.split(key_indices, splits)
        ):
            candidate_ids = ids[expand_ranges(starts[indices], counts[indices])]
            local_ids = local_ids.repeat(counts[indices])
            key_sizes = (unique_keys[indices] & 3).astype(int).repeat(counts[indices])
            not_self = local_ids * num_partitions + block_id != candidate_ids
            batch_results.append(
                select_top_candidates(
                    local_ids[not_self], candidate_ids[not_self], key_sizes[not_self]
                )
            )
        pairs = np.concatenate(batch_results)
        return pa.table(
            {
                "id1": (pairs >> ID_BITS) * num_partitions + block_id,
                "id2": pairs & ID_MASK,
            }
        )

    def group_by_partition(df: DataFrame, partition_col: str) -> GroupedData:
        return df.repartitionById(num_partitions, partition_col).groupBy(partition_col)

    def group_by_block() -> GroupedData:
        return group_by_partition(
            baskets.selectExpr("id", "members", f"int(id % {num_partitions}) AS block"),
            "block",
        )

    local_top_df = group_by_block().applyInArrow(
        emit_local_top_ids,
        "block int, bucket int, keys binary, counts binary, ids binary",
    )
    global_top_df = group_by_partition(local_top_df, "bucket").applyInArrow(
        merge_top_ids, "block int, bucket int, counts binary, ids binary"
    )
    return (
        group_by_block()
        .cogroup(group_by_partition(global_top_df, "block"))
        .applyInArrow(rank_candidates, "id1 bigint, id2 bigint")
    )
