"""Ranking and row numbering without shuffling a whole group or table into one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewkin.sources.scratch import Measured, materialize_with_stats

# `monotonically_increasing_id` stores the row index in this many low bits, and the partition id above them.
PARTITION_SHIFT = 33
ROW_MASK = (1 << PARTITION_SHIFT) - 1


def validate_list_length(k: int) -> None:
    if k < 0:
        raise ValueError(f"The number of results must not be negative, got {k}")


def top_k(
    df: DataFrame,
    partition_by: str | list[str],
    order_by: Sequence[str | Column],
    k: int,
) -> DataFrame:
    """Return the first `k` rows of each group in the given order, with a 1-based `rank`.

    Spark applies the limit before the shuffle as well (for `k` up to
    `spark.sql.optimizer.windowGroupLimitThreshold`), so a hot key shuffles only `k` rows per task.
    """
    validate_list_length(k)
    rank = F.row_number().over(Window.partitionBy(partition_by).orderBy(*order_by))
    return df.withColumn("rank", rank).where(f"rank <= {k}")


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str, start: int = 0
) -> Measured:
    """Number all rows consecutively from `start`, in the given order.

    Each range partition numbers its own rows. Those numbers are materialized so that they cannot
    change between reads, and are then offset by the row counts of the preceding partitions.
    """
    indexed = materialize_with_stats(
        df.orderBy(*order_by).withColumn("_place", F.monotonically_increasing_id())
    )
    partition_expr = f"int(shiftright(_place, {PARTITION_SHIFT}))"
    partition_sizes = dict(indexed.df.groupBy(F.expr(partition_expr)).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=start,
    )
    offset_expr = (
        f"array({', '.join(f'{value}L' for value in offsets)})[{partition_expr}]"
    )
    return indexed.select(
        *df.columns, f"{offset_expr} + (_place & {ROW_MASK}) AS {output_col}"
    )
