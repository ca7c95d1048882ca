"""Skew-resistant joins that keep partitions balanced when one key holds a large share of the rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, FractionalType, MapType, StructType

from viewkin.functions.hashing import uniform_hash
from viewkin.session import (
    BLOCK_SIZE,
    BROADCAST_BYTES,
    HOT_KEY_ROWS,
    get_default_num_partitions,
)
from viewkin.sources.scratch import Measured, materialize, materialize_with_stats

# A key outside the 10,000 most frequent holds under 0.01% of the rows, so it needs no salting.
MAX_SALTED_KEYS = 10_000

# Maximum number of salt buckets per key on one side of a join.
MAX_PIECES = 8_192

# Hot key detection samples about this many rows of a key whose size is at the threshold.
SAMPLED_ROWS_AT_LIMIT = 16


def fits_broadcast(table: Measured) -> bool:
    return table.bytes <= BROADCAST_BYTES.of(table.df.sparkSession)


def lookup_join(
    df: DataFrame, lookup: DataFrame | Measured, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to a `lookup` table with few rows per key.

    The lookup table is broadcast if its measured size allows. Otherwise both sides are shuffled, with
    hot keys salted by a hash of the row, so aggregate identical rows first. A stream cannot
    be salted, but its micro-batches can. `how` is `inner`, `left`, `left_semi` or `left_anti`.
    """
    lookup = lookup if isinstance(lookup, Measured) else materialize_with_stats(lookup)
    keys = _as_list(on)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup.df), keys, how)
    if df.isStreaming:
        return df.join(lookup.df, keys, how)
    return salted_join(df, lookup.df, keys, how)


def lookup_join_pairs(
    pairs: DataFrame, lookup: Measured, on: str, how: str = "inner"
) -> DataFrame:
    """Join `lookup` to both sides of each pair. The join key and lookup columns are suffixed with 1 and 2."""
    lookups_by_key = {
        f"{on}{side}": lookup.select(
            *(f"{name} AS {name}{side}" for name in lookup.df.columns)
        )
        for side in (1, 2)
    }
    # Salting needs an extra pass over the pairs, and they are expensive to recompute.
    joined = pairs = pairs if fits_broadcast(lookup) else materialize(pairs)
    for key, side in lookups_by_key.items():
        joined = (
            lookup_join(joined, side, key, how)
            if fits_broadcast(lookup)
            else salted_join(joined, side.df, key, how, pairs)
        )
    return joined


def estimate_hot_keys(df: DataFrame, keys: list[str], threshold: int) -> DataFrame:
    """Return the keys estimated to have more than `threshold` rows, with their estimated `size`.

    The estimate comes from a sample and is only used to decide how finely to partition each key.
    """
    fraction = min(1.0, SAMPLED_ROWS_AT_LIMIT / threshold)
    sampled = df.where(
        uniform_hash(*_get_deterministic_columns(df)) < fraction
    ).groupBy(*keys)
    return sampled.agg(F.expr(f"bigint(count(*) / {fraction}D) AS size")).where(
        f"size > {threshold}"
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Perform a `lookup_join` that always shuffles, for a lookup table that grows with the data.

    Each hot key's rows are spread over several salt buckets, and its lookup rows are replicated to all of them. Hot
    keys are detected in an extra pass over `df`, or over `like`, which has the same keys and is cheaper to read.
    """
    keys = _as_list(on)
    threshold = HOT_KEY_ROWS.of(df.sparkSession)
    hot_keys = (
        estimate_hot_keys(like or df, keys, threshold)
        .orderBy(F.desc("size"))
        .limit(MAX_SALTED_KEYS)
    )
    salt_counts = materialize_with_stats(
        hot_keys.select(
            *keys, _num_salt_buckets(F.col("size"), threshold).alias("_salts")
        )
    )
    if not salt_counts.rows and how in ("inner", "left_semi"):
        return df.join(lookup.hint("merge"), keys, how)
    salt_counts_df = F.broadcast(salt_counts.df)
    # Null keys never match but would all hash to one partition, so spread them over all salt buckets.
    num_salts = F.expr(
        f"if({' OR '.join(f'{key} IS NULL' for key in keys)}, {MAX_PIECES}, _salts)"
    )
    salted_df = (
        df.join(salt_counts_df, keys, "left")
        .withColumn("_salts", num_salts)
        .withColumn("_salt", _assign_salt(df, "_salts"))
    )
    replicated_df = lookup.join(salt_counts_df, keys, "left").withColumn(
        "_salt", _explode_salts("_salts")
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts").hint("merge"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def grid_join(
    left: DataFrame,
    right: DataFrame,
    on: str | list[str],
    block_size: int | None = None,
) -> DataFrame:
    """Perform a many-to-many inner join in which a key may be skewed on both sides.

    The cross product of a hot key is split into tiles of about `block_size` rows per side, and each
    tile is joined independently. Both sides are read twice, so they should be cheap to scan.
    """
    spark = left.sparkSession
    block_size = block_size or BLOCK_SIZE.of(spark)
    keys = _as_list(on)
    tagged_keys = left.selectExpr(*keys, "true AS is_left").union(
        right.selectExpr(*keys, "false")
    )
    grid_shapes = tagged_keys.groupBy(keys).agg(
        _num_salt_buckets(F.expr("count_if(is_left)"), block_size).alias("_height"),
        _num_salt_buckets(F.expr("count_if(NOT is_left)"), block_size).alias("_width"),
    )
    hot_key_grids = materialize_with_stats(
        grid_shapes.where("_height > 1 OR _width > 1")
    )
    if not hot_key_grids.rows:
        return left.join(right, on)

    tile_keys = [*keys, "_down", "_across"]

    def partition_by_tile(
        df: DataFrame, row_salt: Column, col_salt: Column
    ) -> DataFrame:
        salted_df = (
            lookup_join(df, hot_key_grids, keys, "left")
            .withColumn("_down", row_salt)
            .withColumn("_across", col_salt)
        )
        return salted_df.drop("_height", "_width").repartition(
            get_default_num_partitions(spark), *tile_keys
        )

    left_tiles = partition_by_tile(
        left, _assign_salt(left, "_height"), _explode_salts("_width")
    )
    right_tiles = partition_by_tile(
        right, _explode_salts("_height"), _assign_salt(right, "_width")
    )
    return left_tiles.join(right_tiles.hint("merge"), tile_keys).drop(
        "_down", "_across"
    )


def prefilter_by_keys(df: DataFrame, keys: Measured) -> DataFrame:
    """Semi-join `df` to `keys` if they can be broadcast; otherwise return `df` unchanged.

    Before a join, this lets the small side filter the scan of the large side without a shuffle.
    """
    return (
        df.join(F.broadcast(keys.df), keys.df.columns, "left_semi")
        if fits_broadcast(keys)
        else df
    )


def exclude_known_keys(
    candidates: DataFrame, known: DataFrame, on: list[str]
) -> DataFrame:
    """Anti-join `candidates` to `known`, which may be much larger and contain many duplicates."""
    materialized = materialize_with_stats(candidates)
    return materialized.df.join(
        prefilter_by_keys(known.select(on), materialized.select(*on)).distinct(),
        on,
        "left_anti",
    )


def _as_list(on: str | list[str]) -> list[str]:
    return [on] if isinstance(on, str) else on


def _num_salt_buckets(row_count: Column, bucket_size: int) -> Column:
    return F.greatest(
        F.lit(1), F.least(F.ceil(row_count / bucket_size), F.lit(MAX_PIECES))
    ).cast("int")


def _get_deterministic_columns(df: DataFrame) -> list[Column]:
    """Return the leaf columns that are stable across task retries. Float sums and collections depend on row order."""

    def get_leaves(column: Column, data_type: DataType) -> list[Column]:
        if isinstance(data_type, StructType):
            return [
                leaf
                for field in data_type
                for leaf in get_leaves(column[field.name], field.dataType)
            ]
        return (
            []
            if isinstance(data_type, (FractionalType, ArrayType, MapType))
            else [column]
        )

    return [
        leaf
        for field in df.schema
        for leaf in get_leaves(F.col(field.name), field.dataType)
    ]


def _assign_salt(df: DataFrame, num_salts_col: str) -> Column:
    return F.when(
        F.col(num_salts_col) > 1,
        F.pmod(F.xxhash64(*_get_deterministic_columns(df)), num_salts_col).cast("int"),
    ).otherwise(0)


def _explode_salts(num_salts_col: str) -> Column:
    return F.expr(f"explode(sequence(0, coalesce({num_salts_col}, 1) - 1))")
