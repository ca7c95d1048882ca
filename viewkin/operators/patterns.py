"""K-core filtering and frequent itemset mining on the interaction matrix."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewkin.operators.interactions import (
    INTERACTION_KEYS,
    distinct_interactions,
    unpivot_keys,
)
from viewkin.operators.joins import grid_join, lookup_join
from viewkin.sources.scratch import (
    Measured,
    IterationScratch,
    materialize,
    materialize_with_stats,
)


def compute_k_core(interactions: DataFrame, min_degree: int = 3) -> DataFrame:
    """Return the largest subset of interactions in which every customer and product has at least `min_degree`.

    Pruning a low-degree key can push others below the threshold, so this iterates until convergence. Degrees
    are computed once. Each iteration then only decrements the degrees of the pruned keys' neighbours.
    """
    cells = materialize(distinct_interactions(interactions))
    scratch = IterationScratch(cells.sparkSession)
    is_low_degree = f"degree < {min_degree}"
    next_degrees = (
        unpivot_keys(cells).groupBy("kind", "name").agg(F.count("*").alias("degree"))
    )
    while True:
        with scratch.next():
            degrees = materialize_with_stats(
                next_degrees, weak=f"count_if({is_low_degree})"
            )
            if not degrees.totals["weak"]:
                return _filter_cells_by_keys(
                    _filter_cells_by_keys(cells, degrees, "customer"),
                    degrees,
                    "product",
                ).select(INTERACTION_KEYS)
            pruned_keys = materialize_with_stats(degrees.df.where(is_low_degree))
            affected_products, affected_customers = (
                _filter_cells_by_keys(cells, pruned_keys, kind).selectExpr(
                    f"'{other_kind}' AS kind", f"{other_kind} AS name"
                )
                for kind, other_kind in (INTERACTION_KEYS, reversed(INTERACTION_KEYS))
            )
            decrements = (
                affected_products.union(affected_customers)
                .groupBy("kind", "name")
                .count()
            )
            remaining_keys = degrees.df.where(f"NOT {is_low_degree}").join(
                decrements, ["kind", "name"], "left"
            )
            next_degrees = remaining_keys.selectExpr(
                "kind", "name", "degree - coalesce(count, 0) AS degree"
            )


def _filter_cells_by_keys(cells: DataFrame, keys: Measured, kind: str) -> DataFrame:
    return lookup_join(
        cells,
        keys.where(f"kind = '{kind}'").select(f"name AS {kind}"),
        kind,
        "left_semi",
    )


def find_frequent_itemsets(
    interactions: DataFrame,
    max_size: int = 4,
    min_customers: int = 5,
    support_divisor: int = 1_000,
) -> DataFrame:
    """Return `(products, set_size, customers)` for the frequent itemsets of 2 to `max_size` products.

    An itemset is frequent if its support is at least `min_customers` and at least `1 / support_divisor` of
    all customers. As in Apriori, each level extends only frequent itemsets. The minimum support scales with
    the number of customers, so even a crawler has a bounded number of them, and no basket is ever collected.
    """
    if max_size < 2:
        raise ValueError(f"Sets have at least 2 products, got max_size={max_size}")
    candidates = materialize(
        distinct_interactions(interactions).withColumnRenamed("product", "item1")
    )
    min_support = max(
        min_customers,
        math.ceil(candidates.select("customer").distinct().count() / support_divisor),
    )

    levels = []
    for size in range(1, max_size + 1):
        item_cols = [f"item{position}" for position in range(1, size + 1)]
        frequent = materialize_with_stats(
            candidates.groupBy(item_cols).count().where(f"count >= {min_support}")
        )
        levels.append(frequent.df.select(F.array(item_cols), F.lit(size), "count"))
        if size < max_size:
            candidates = _extend_itemsets(
                materialize(lookup_join(candidates, frequent, item_cols, "left_semi")),
                item_cols,
            )
    return reduce(DataFrame.union, levels[1:]).toDF("products", "set_size", "customers")


def _extend_itemsets(itemsets: DataFrame, item_cols: list[str]) -> DataFrame:
    """Generate each customer's next-level candidates by self-joining itemsets that differ only in the last item."""
    *prefix_cols, last_col = item_cols
    new_col = f"item{len(item_cols) + 1}"
    return grid_join(
        itemsets,
        itemsets.withColumnRenamed(last_col, new_col),
        ["customer", *prefix_cols],
    ).where(f"{last_col} < {new_col}")
