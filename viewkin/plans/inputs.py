"""Input table access and output locations for jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewkin import schemas
from viewkin.operators.interactions import parse_valid_views
from viewkin.sources.history import restore_files
from viewkin.sources.scratch import new_folder
from viewkin.sources.streams import ReplaySource
from viewkin.sources.tables import read_table

log = logging.getLogger(__name__)

# Spark config key for the job output directory. Jobs write to scratch space if it is unset.
OUTPUT_DIR_KEY = "spark.viewkin.outputDir"

TABLE_SCHEMAS = {
    "interactions": schemas.INTERACTIONS,
    "stored_similarity": schemas.SIMILARITY,
    "history_lines": schemas.HISTORY_LINES,
    "view_stream": schemas.VIEW_MESSAGES,
    "request_log": schemas.REQUEST_LOG,
    "scoring_requests": schemas.SCORING_REQUESTS,
    "product_catalog": schemas.CATALOG,
    "erasure_requests": schemas.ERASURE_REQUESTS,
    "model_versions": schemas.MODEL_VERSIONS,
    "orders": "o_orderkey bigint, o_custkey bigint",
    "lineitem": "l_orderkey bigint, l_partkey bigint",
    "events": "user_id bigint, event_type string, props string",
}

# The timestamp column used to replay each table as a stream.
TIME_COLUMNS = {
    "view_stream": "arrived_at",
    "request_log": "requested_at",
    "scoring_requests": "requested_at",
}


def new_output_folder(spark: SparkSession, name: str) -> str:
    """Return a unique output folder, so that a run never modifies the output of an earlier one."""
    folder = new_folder(spark, name, spark.conf.get(OUTPUT_DIR_KEY, None))
    log.info("Storing %s in %s", name, folder)
    return folder


def report_metrics(spark: SparkSession, name: str, **metrics: float | None) -> None:
    """Log a job's metrics and write them as a single JSON record."""
    log.info("Report on %s: %s", name, metrics)
    columns = [F.lit(value).alias(metric) for metric, value in metrics.items()]
    spark.range(0, 1, numPartitions=1).select(columns).write.json(
        new_output_folder(spark, f"{name}_report")
    )


class Inputs:
    """Read-only access to the tables at `<folder>/<name>.parquet`, each read with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self._spark, self.path(name), TABLE_SCHEMAS[name])

    def views(self) -> DataFrame:
        """Return the valid `view_stream` messages with their parsed customer and product."""
        return parse_valid_views(self["view_stream"])

    def replay(self, name: str) -> ReplaySource:
        return ReplaySource(self[name], TIME_COLUMNS[name])

    def history_folder(self) -> str:
        """Restore `history_lines` to a partitioned folder of CSV files and return its path."""
        folder = new_folder(self._spark, "history")
        restore_files(self["history_lines"], folder)
        return folder
