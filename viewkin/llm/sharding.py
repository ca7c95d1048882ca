"""Equal-sized shards that co-locate linked documents, using balanced label propagation (Ugander and Backstrom, 2013).

Linked documents are first assigned to shards round-robin. In each round, every document proposes a move to
the shard that holds most of its neighbours, and the proposals with the highest gain are accepted within quotas
that keep each shard within its capacity. Unlinked documents then fill the remaining capacity.
Everything runs in Spark SQL; only counts per pair of shards are collected to the driver.
"""

import logging
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewkin.llm.documents import pack_row, unpack_row, text_or_empty
from viewkin.operators.joins import lookup_join
from viewkin.operators.ranking import add_row_numbers
from viewkin.sources.scratch import Measured, materialize, materialize_with_stats

log = logging.getLogger(__name__)

Route = tuple[int, int]


def link_by_keys(docs: DataFrame, *keys: Column) -> DataFrame:
    """Return links `(a, b)` from each document to the smallest `doc_id` with the same value for one of the `keys`.

    A group of n documents therefore has n - 1 links. Null ids and null keys produce no links.
    """
    key_hashes = F.array(
        *(
            F.when(key.isNotNull(), F.xxhash64(F.lit(index), key))
            for index, key in enumerate(keys)
        )
    )
    keyed = materialize(
        docs.select(F.col("doc_id").alias("a"), F.explode(key_hashes).alias("key"))
    ).dropna()
    groups = (
        keyed.groupBy("key")
        .agg(F.min("a").alias("b"), F.max("a").alias("last"))
        .where("b != last")
    )
    return (
        lookup_join(keyed, groups.select("key", "b"), "key")
        .where("a != b")
        .select("a", "b")
    )


def longest_line(text: Column) -> Column:
    """Return the longest line, which near-duplicates and documents that share a passage tend to have in common."""
    lines_with_length = F.transform(
        F.split(text, "\n"),
        lambda line: F.struct(F.octet_length(line), line.alias("line")),
    )
    return F.array_max(lines_with_length)["line"]


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    shards: int = 16,
    rounds: int = 10,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Add a `shard` from 0 to `shards` - 1, and a `slot` that numbers each shard's rows consecutively from 0.

    Shard row counts differ by at most one. `links (a, b)` are undirected pairs of `doc_id`. Propagation
    stops after `rounds`, or when a round no longer reduces the number of cross-shard links. `carry` lists
    the input columns to return, by default all.

    Duplicate links count once; self-links and links to a null or missing id are ignored. Rows with a null id
    have no links, and rows with the same id go to the same shard as far as capacity allows. A group larger than a
    shard is split. Ties are broken by the smaller id. Texts, null or not, only affect the slot order. Output columns
    overwrite input columns of the same name; an empty input gives an empty result.
    """
    if shards < 1:
        raise ValueError(f"There must be at least one shard, got {shards}")
    node = F.col("doc_id").cast("long").alias("node")
    rows = docs.select(
        pack_row(docs, carry), node, F.xxhash64("doc_id", text_or_empty()).alias("lot")
    )
    base_size, remainder = divmod(docs.count(), shards)
    capacity = [base_size + (shard < remainder) for shard in range(shards)]

    symmetric_links = links.selectExpr(
        "stack(2, bigint(a), bigint(b), bigint(b), bigint(a)) AS (node, neighbour)"
    )
    edges = materialize(symmetric_links.where("node != neighbour").distinct())
    linked_nodes = (
        edges.groupBy("node")
        .agg(F.count("*").alias("degree"))
        .join(rows.select("node").distinct(), "node")
    )
    initial_labels = add_row_numbers(
        linked_nodes, [F.xxhash64("node")], "place"
    ).select("node", "degree", f"int(place % {shards}) label")
    labels = _propagate_labels(edges, initial_labels, capacity, rounds).select(
        "node", "label"
    )
    return unpack_row(
        _assign_slots(lookup_join(rows, labels, "node", "left"), capacity),
        "shard",
        "slot",
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` to a new directory, partitioned by `shard` with each file sorted by `slot`."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def compute_move_quotas(
    requested: Mapping[Route, int], free_capacity: Sequence[int]
) -> dict[Route, int]:
    """Return the move quota per route: swaps with the reverse route, plus a share of the target's free capacity."""
    free_capacity = list(free_capacity)
    quotas = {}
    pending_routes = Counter(target for _, target in requested)
    for (source, target), count in sorted(
        requested.items(), key=lambda item: (item[1], item[0])
    ):
        swapped = min(count, requested.get((target, source), 0))
        extra = min(count - swapped, free_capacity[target] // pending_routes[target])
        pending_routes[target] -= 1
        free_capacity[target] -= extra
        free_capacity[source] += extra
        quotas[source, target] = swapped + extra
    return {route: count for route, count in quotas.items() if count}


def _propagate_labels(
    edges: DataFrame, labels: Measured, capacity: list[int], rounds: int
) -> Measured:
    base_size, remainder = divmod(labels.rows, len(capacity))
    free_capacity = [
        size - base_size - (shard < remainder) for shard, size in enumerate(capacity)
    ]
    proposals = _propose_moves(edges, labels)
    for _ in range(rounds):
        moves, quotas = _select_moves(proposals, free_capacity)
        if not quotas:
            break
        next_labels = materialize_with_stats(
            labels.df.join(moves, "node", "left").selectExpr(
                "node", "degree", "nvl(target, label) label"
            )
        )
        next_proposals = _propose_moves(edges, next_labels)
        if next_proposals.totals["cut"] >= proposals.totals["cut"]:
            break
        labels, proposals = next_labels, next_proposals
        for (source, target), count in quotas.items():
            free_capacity[source] += count
            free_capacity[target] -= count
        log.info(
            "Moved %d documents; %d links cross shards",
            sum(quotas.values()),
            proposals.totals["cut"] // 2,
        )
    return labels


def _propose_moves(edges: DataFrame, labels: Measured) -> Measured:
    """For each node, find the other shard with most of its neighbours and the gain in local links from moving there."""
    neighbour_labels = lookup_join(
        edges,
        labels.select("node AS neighbour", "label AS target", "degree"),
        "neighbour",
    )
    votes = neighbour_labels.groupBy("node", "target").agg(
        F.count("*").alias("links"),
        F.min("neighbour").alias("leader"),
        F.min("degree").alias("crowd"),
    )
    votes_by_node = lookup_join(votes, labels, "node").groupBy("node", "label")
    best_targets = votes_by_node.agg(
        F.expr("sum(if(target = label, links, 0)) AS at_home"),
        F.expr("sum(if(target = label, 0, links)) AS away"),
        F.expr(
            "min(if(target = label, NULL, struct(-links AS loss, leader, target, crowd))) AS best"
        ),
    )
    proposals = best_targets.selectExpr(
        "node",
        "label",
        "away",
        "best.*",
        "-best.loss - at_home gain",
        "best.leader < node down",
    )
    return materialize_with_stats(
        proposals, cut="sum(away)", wishes="count_if(gain > 0)"
    )


def _select_moves(
    proposals: Measured, free_capacity: list[int]
) -> tuple[DataFrame | None, dict[Route, int]]:
    """Return `(node, target)` for the best proposals within each route's quota, along with those quotas.

    Two neighbours that each moved to the other's shard would only swap places. To prevent this, a round moves
    nodes towards smaller ids, and towards larger ones only if none of those can move. At equal gain,
    small groups take priority, because they can still be fully co-located.
    """
    if not proposals.totals["wishes"]:
        return None, {}
    order = ["down", "label", "target", F.desc("gain"), "crowd", "leader", "node"]
    ranked = add_row_numbers(proposals.df.where("gain > 0"), order, "rank").df
    route_stats = (
        ranked.groupBy("down", "label", "target")
        .agg(F.min("rank"), F.count("*"))
        .collect()
    )
    for towards_smaller in (True, False):
        quotas = compute_move_quotas(
            {
                (source, target): count
                for direction, source, target, _, count in route_stats
                if direction == towards_smaller
            },
            free_capacity,
        )
        if quotas:
            cutoffs = [
                (direction, source, target, min_rank + quotas.get((source, target), 0))
                for direction, source, target, min_rank, _ in route_stats
                if direction == towards_smaller
            ]
            cutoffs_df = ranked.sparkSession.sql(
                f"VALUES {', '.join(map(str, cutoffs))} AS t(down, label, target, stop)"
            )
            moves = ranked.join(
                F.broadcast(cutoffs_df), ["down", "label", "target"]
            ).where("rank < stop")
            return moves.select("node", "target"), quotas
    return None, {}


def _assign_slots(rows: DataFrame, capacity: list[int]) -> DataFrame:
    """Number the rows by label, unlabelled last, and map ranges of row numbers to shards and slots."""
    numbered = add_row_numbers(
        rows.drop("node"), [F.asc_nulls_last("label"), "lot"], "place"
    ).df
    label_counts = Counter(dict(numbered.groupBy("label").count().collect()))
    assigned_ranges, unassigned_ranges, start = [], [], 0
    for shard, size in enumerate(capacity):
        assigned_ranges.append((start, min(label_counts[shard], size), shard, 0))
        unassigned_ranges.append((start + size, start + label_counts[shard]))
        start += label_counts[shard]
    unassigned_ranges.append((start, start + label_counts[None]))

    used_slots, shard = [length for _, length, _, _ in assigned_ranges], 0
    for start, stop in unassigned_ranges:
        while start < stop:
            length = min(stop - start, capacity[shard] - used_slots[shard])
            assigned_ranges.append((start, length, shard, used_slots[shard]))
            start, used_slots[shard] = start + length, used_slots[shard] + length
            shard += used_slots[shard] == capacity[shard]

    ranges_sql = ", ".join(
        f"struct({start}L AS start, {start + length}L AS stop, {shard} AS shard, {slot}L AS slot)"
        for start, length, shard, slot in assigned_ranges
    )
    with_range = numbered.selectExpr(
        "*",
        f"filter(array({ranges_sql}), s -> s.start <= place AND place < s.stop)[0] AS own",
    )
    return with_range.selectExpr(
        "row", "own.shard AS shard", "own.slot + place - own.start AS slot"
    )
