"""Suffix array construction by grouping (Baier, "Linear-time Suffix Sorting", 2016), without recursion or renaming.

The Lyndon prefix of a suffix extends up to the next position whose suffix is smaller. The first phase
groups the suffixes by that prefix, and the second sorts each group.
"""

import numpy as np

from viewkin.llm.arrays import run_start_indices


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start index of each suffix of a sequence of non-negative integers, in lexicographic order."""
    # A sentinel terminates the text. Index -1 also refers to it, and so means "no previous smaller suffix".
    group_ids, previous_smaller = _group_by_lyndon_prefix(
        np.append(symbols.astype(np.int64), -1)
    )
    return np.array(_order_within_groups(group_ids, previous_smaller)[1:], np.int64)


def _group_by_lyndon_prefix(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Return each position's group id (the group's first slot in the suffix array) and previous smaller suffix.

    Suffixes are initially grouped by first symbol, and groups are processed in descending order. The prefix of a
    processed suffix extends that of its parent, the nearest unprocessed position to its left. Parents whose
    prefixes were extended identically are split off into a new group directly above their old one.
    """
    length = len(symbols)
    order = np.argsort(symbols, kind="stable")
    group_starts = run_start_indices(symbols[order])
    counts = np.diff(group_starts, append=length)
    initial_group_ids = np.empty(length, np.int64)
    initial_group_ids[order] = np.repeat(group_starts, counts)

    group_ids = initial_group_ids.tolist()
    positions = order.tolist()
    group_sizes = [0] * length
    group_by_end = [0] * length
    members = [[]] * length
    for start, count in zip(group_starts.tolist(), counts.tolist()):
        group_sizes[start], group_by_end[start + count - 1], members[start] = (
            count,
            start,
            positions[start : start + count],
        )

    # Doubly linked list of the unprocessed positions. A processed position keeps its parent in `left`.
    left = list(range(-1, length - 1))
    right = list(range(1, length + 1))
    current_group = group_by_end[-1]
    while current_group:
        extended_parents, next_position = {}, 0
        for position in members[current_group]:
            if position < next_position or group_ids[position] != current_group:
                continue
            parent = left[position]
            next_position = right[position]
            run_length = 1
            while group_ids[next_position] == current_group:
                left[next_position] = parent
                next_position = right[next_position]
                run_length = run_length + 1
            right[parent], left[next_position] = next_position, parent
            if parent >= 0:
                extended_parents.setdefault((run_length, group_ids[parent]), []).append(
                    parent
                )

        for (_, old_group), parents in sorted(extended_parents.items(), reverse=True):
            group_sizes[old_group] -= len(parents)
            new_group = old_group + group_sizes[old_group]
            if new_group > old_group:
                group_by_end[new_group - 1] = old_group
            (
                group_sizes[new_group],
                group_by_end[new_group + len(parents) - 1],
                members[new_group],
            ) = (len(parents), new_group, parents)
            for parent in parents:
                group_ids[parent] = new_group
        current_group = group_by_end[current_group - 1]
    return group_ids, left


def _order_within_groups(
    group_ids: list[int], previous_smaller: list[int]
) -> list[int]:
    """Sort each group by induced sorting on the suffix after the shared prefix, which is always placed earlier."""
    order = [len(group_ids) - 1] * len(group_ids)
    next_slot = list(range(len(group_ids)))
    for suffix in order:
        position = suffix - 1
        while group_id := group_ids[position]:
            order[next_slot[group_id]] = position
            next_slot[group_id] += 1
            group_ids[position] = 0
            position = previous_smaller[position]
    return order
