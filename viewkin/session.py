"""Spark session setup and the tuning settings that control partitioning and task size."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column makes building plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs cycle through more generated classes than the default 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by `conf`."""
    settings = {**SESSION_DEFAULTS, **(conf or {})}
    return SparkSession.builder.appName("viewkin").config(map=settings).getOrCreate()


@dataclass(frozen=True)
class ConfigLimit:
    """A size threshold that the session config can override. Limits affect how work is partitioned, never results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a table that is broadcast to the executors.
BROADCAST_BYTES = ConfigLimit("spark.viewkin.broadcastBytes", 64 * 1024 * 1024)

# A join key with more rows than this is treated as skewed and split across several tasks.
HOT_KEY_ROWS = ConfigLimit("spark.viewkin.hotKeyRows", 100_000)

# A basket with more products than this is split into blocks of about this size.
BLOCK_SIZE = ConfigLimit("spark.viewkin.blockSize", 256)

# Jobs that need only high-scoring pairs avoid enumerating the pairs of baskets larger than this.
GIANT_BASKET_SIZE = ConfigLimit("spark.viewkin.giantBasket", 2_000)

# Target rows per task for aggregations and sorts whose size is known in advance.
TASK_ROWS = ConfigLimit("spark.viewkin.taskRows", 2_000_000)

# Minimum number of rows that justifies a separate task.
MIN_TASK_ROWS = 20_000


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_default_num_partitions(spark: SparkSession) -> int:
    """Return the partition count for work that adaptive query execution (AQE) cannot size.

    AQE sizes a stage by its input bytes, so it assigns too few tasks to a stage with high
    fan-out. It does not apply to streaming state at all.
    """
    partitions_key = "spark.sql.shuffle.partitions"
    num_cores = spark.sparkContext.defaultParallelism
    if is_local(spark) and spark.conf.get(partitions_key, None) is None:
        return num_cores
    return max(int(spark.conf.get(partitions_key)), num_cores)


def get_num_partitions_for_rows(spark: SparkSession, num_rows: float) -> int:
    """Return a partition count for about `num_rows` rows, scaling with the data to keep task size bounded."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / MIN_TASK_ROWS)
    )
    return max(1, parallelism, math.ceil(num_rows / TASK_ROWS.of(spark)))
