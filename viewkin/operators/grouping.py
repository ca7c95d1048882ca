"""Aggregate persisted data by high-cardinality keys, with bounded memory per task."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewkin.operators.joins import MAX_SALTED_KEYS, SAMPLED_ROWS_AT_LIMIT
from viewkin.session import HOT_KEY_ROWS, get_num_partitions_for_rows
from viewkin.sources.scratch import materialize_with_stats

# Approximate bytes of aggregation state per key, excluding the key's text.
ENTRY_BYTES = 48

# Aggregation state budget per row of `TASK_ROWS`. Spark holds the state twice, for partial and final aggregation.
BYTES_PER_TASK_ROW = 16


def aggregate_by_key(
    df: DataFrame, keys: list[str], agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `agg_fn`, which must aggregate each key independently. `df` is scanned up to three times.

    Map-side partial aggregation holds a whole file split in memory, and does not help when keys rarely
    repeat. It is therefore used only for hot keys; the rest are first repartitioned by estimated size in bytes.
    Sampling determines the hot keys and the partition count, and does not affect the result.
    """
    spark = df.sparkSession
    hash_expr = f"xxhash64({', '.join(keys)})"
    hot_key_threshold = HOT_KEY_ROWS.of(spark)
    fraction = min(1.0, SAMPLED_ROWS_AT_LIMIT / hot_key_threshold)
    state_bytes = F.expr(
        f"sum({ENTRY_BYTES} + octet_length(concat_ws('', {', '.join(keys)}))) AS bytes"
    )
    by_key = (
        df.select(keys)
        .sample(fraction, seed=0)
        .groupBy(F.expr(f"{hash_expr} AS digest"))
    )
    sampled = by_key.agg(F.count("*").alias("count"), state_bytes)
    key_stats = materialize_with_stats(
        sampled,
        held=f"nvl(sum(bytes), 0) / {fraction}D",
        most=f"nvl(max(count), 0) / {fraction}D",
    )
    num_partitions = get_num_partitions_for_rows(
        spark, key_stats.totals["held"] / BYTES_PER_TASK_ROW
    )
    if key_stats.totals["most"] <= hot_key_threshold:
        return agg_fn(df.repartition(num_partitions, *keys))
    hot_keys = (
        key_stats.df.where(f"count / {fraction}D > {hot_key_threshold}")
        .orderBy(F.desc("count"))
        .take(MAX_SALTED_KEYS)
    )
    is_hot = F.expr(
        f"{hash_expr} IN ({', '.join(f'{key.digest}L' for key in hot_keys)})"
    )
    return agg_fn(df.where(~is_hot).repartition(num_partitions, *keys)).union(
        agg_fn(df.where(is_hot))
    )
