"""Materialize intermediate tables in the cluster's shared directory.

Results that are read more than once, or that feed the next iteration, are written as Parquet under
`spark.checkpoint.dir`. Unlike cached data they survive executor loss, and Spark plans the next
step using their actual size.
"""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from viewkin.session import is_local
from viewkin.sources.folders import ManagedFolder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="viewkin-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str, parent: str | None = None) -> str:
    """Return a unique path under `parent`, which defaults to the current scratch scope or else the shared directory."""
    parent = (
        parent
        or _scope.get()
        or f"{get_shared_folder(spark)}/viewkin-{spark.sparkContext.applicationId}"
    )
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_in(folder: ManagedFolder) -> Iterator[None]:
    """Use `folder` for the intermediate tables that this thread writes inside the block."""
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables that this thread wrote inside the block.

    Operators return DataFrames backed by those tables, so consume the results inside the block.
    """
    folder = ManagedFolder(spark, new_folder(spark, "scope"))
    try:
        with scratch_in(folder):
            yield
    finally:
        folder.remove()


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Inside the block, delete each query's shuffle files when it finishes instead of waiting for garbage collection.

    Peak disk usage for a job with several materialized steps is then that of the largest step, not their sum.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


class IterationScratch:
    """Scratch space for a loop in which each iteration reads only the previous iteration's output."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._latest: ManagedFolder | None = None

    @contextmanager
    def next(self) -> Iterator[None]:
        """Keep the tables written inside the block, then delete those from the previous iteration."""
        folder = ManagedFolder(self._spark, new_folder(self._spark, "pass"))
        with scratch_in(folder):
            yield
        if self._latest:
            self._latest.remove()
        self._latest = folder


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Write `df` to scratch storage and read it back. `options` are passed to the Parquet writer."""
    spark = df.sparkSession
    path = new_folder(spark, "step")
    df.write.options(**options).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Measured:
    """A materialized table with its row count, uncompressed size and any additional aggregates."""

    df: DataFrame
    rows: int
    bytes: int
    totals: Mapping[str, Any]

    def select(self, *expressions: str) -> "Measured":
        """Select or rename columns. The recorded size remains a valid upper bound."""
        return replace(self, df=self.df.selectExpr(*expressions))

    def where(self, condition: str) -> "Measured":
        """Filter rows. The recorded count and size remain valid upper bounds."""
        return replace(self, df=self.df.where(condition))

    def distinct(self, *columns: str) -> "Measured":
        """Select the distinct values of `columns`. The recorded count and size remain valid upper bounds."""
        return replace(self, df=self.df.select(*columns).distinct())

    def union(self, other: "Measured") -> "Measured":
        return Measured(
            self.df.unionByName(other.df),
            self.rows + other.rows,
            self.bytes + other.bytes,
            {},
        )


def materialize_with_stats(
    df: DataFrame, options: Mapping[str, str] | None = None, /, **aggregates: str
) -> Measured:
    """Materialize `df` with the writer `options`, computing its row count, size and SQL `aggregates` in the same pass."""
    metrics = {
        "_rows": "count(*)",
        "_bytes": f"coalesce(sum({_struct_size_expr(df.schema)}), 0)",
        **aggregates,
    }
    observation = Observation()
    metric_columns = [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in metrics.items()
    ]
    materialized_df = materialize(
        df.observe(observation, *metric_columns), **(options or {})
    )
    stats = observation.get
    return Measured(
        materialized_df,
        stats["_rows"],
        stats["_bytes"],
        {name: stats[name] for name in aggregates},
    )


def _struct_size_expr(schema: StructType, prefix: str = "") -> str:
    return " + ".join(["16L", *(_field_size_expr(field, prefix) for field in schema)])


def _field_size_expr(field: StructField, prefix: str) -> str:
    name = f"{prefix}`{field.name.replace('`', '``')}`"
    data_type = field.dataType
    if isinstance(data_type, StructType):
        return _struct_size_expr(data_type, f"{name}.")
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"24 + 8L * coalesce(array_size({name}), 0)"
    if isinstance(data_type, (ArrayType, MapType)):
        return f"24 + 2L * coalesce(octet_length(to_json({name})), 0)"
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({name}), 0)"
    return "8"
