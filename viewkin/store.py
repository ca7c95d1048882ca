"""The recommender's persistent state, and the batch jobs that populate and maintain it."""

import logging
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewkin import schemas
from viewkin.operators.interactions import (
    INTERACTION_KEYS,
    deduplicate_by_customer,
    distinct_interactions,
)
from viewkin.operators.joins import exclude_known_keys
from viewkin.operators.matrix import ViewMatrix
from viewkin.operators.sampling import validate_threshold, estimate_similarity
from viewkin.sources.history import read_history
from viewkin.sources.scratch import scratch_scope, shuffles_freed
from viewkin.sources.tables import Table

log = logging.getLogger(__name__)

ARCHIVE_SCHEMA = f"archive_run int, {schemas.INTERACTIONS}"

# Maximum number of rejected files listed in the warning; the `rejected_files` table has the full list.
MAX_LOGGED_REJECTIONS = 10

# `retain` compacts the interactions into a single commit when there are more live commits than this.
MAX_LIVE_COMMITS = 4

COMPRESSION_OPTIONS = {"compression": "zstd"}


class Store:
    """The interaction table and the similarity model, stored under one directory.

    `interactions` and `model` may point to existing Parquet tables to use as initial data. They are read
    in place and never modified. Every training run passes the sampling `threshold` to `estimate_similarity`
    and persists its distinct pairs, so the next run only has to add the views appended since then.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        interactions: str | None = None,
        model: str | None = None,
        threshold: float = 0.0,
    ):
        validate_threshold(threshold)
        if not path:
            raise ValueError("A path for the store is needed, but it is empty")
        self.spark = spark
        self.path = path.rstrip("/")
        self.threshold = threshold
        self.interactions = Table(
            spark,
            f"{self.path}/interactions",
            schemas.INTERACTIONS,
            origin=interactions,
        )
        self.model = Table(
            spark,
            f"{self.path}/model",
            schemas.SIMILARITY,
            origin=model,
            options=COMPRESSION_OPTIONS,
        )
        self.rejected_files = Table(spark, f"{self.path}/rejected_files", "path string")
        self._cells = Table(
            spark,
            f"{self.path}/cells",
            schemas.INTERACTIONS,
            options=COMPRESSION_OPTIONS,
        )
        # An external table may differ at the next startup, so its cached pairs are valid for this run only.
        self._source = uuid.uuid4().hex if interactions else "store"

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this store."""
        return f"{self.path}/checkpoints/{stream_name}"

    def bootstrap(self, history_path: str) -> bool:
        """Load the CSV history unless the interaction table exists, and return whether it was loaded.

        If the table exists, `history_path` is ignored and may be empty.
        """
        if self.interactions.exists():
            log.info("Found interactions for %s; not loading history", self.path)
            return False
        with scratch_scope(self.spark):
            self.interactions.append(self._history_records(history_path), "history")
        return True

    def load_missing(self, history_path: str) -> DataFrame:
        """Append the distinct history pairs that are not yet stored, and return them."""
        with scratch_scope(self.spark):
            return add_new_interactions(
                self.interactions, self._history_records(history_path)
            )

    def load_or_train(self, force: bool = False) -> DataFrame:
        """Return the current model, training first if none is committed or `force` is set.

        A stored model is reused even if it is stale. A new model becomes current only once it is
        fully written, so a failed training run leaves the previous model in place.
        """
        if not self.model.exists():
            return self.refresh()
        if force:
            self._train(self.interactions.version())
        return self._reported_model()

    def refresh(self) -> DataFrame:
        """Return the model for the latest interactions. Skips training if they are unchanged since the last refresh."""
        version = self.interactions.version()
        if not self.has_model_of(version):
            self._train(version, _model_label(version))
        return self._reported_model()

    def has_model_of(self, version: int) -> bool:
        """Return whether a model has been published for the given interactions version."""
        return _model_label(version) in self.model.labels()

    def train(self, version: int) -> DataFrame:
        """Train a model on the given interactions version, ignoring later writes. The model is not published."""
        if not self.interactions.exists():
            raise LookupError(f"{self.path} has no interactions to train on")
        matrix = replace(ViewMatrix.from_cells(self._cells_of(version)), clustered=True)
        # Many pairs have the same score, so sorting by score greatly improves compression.
        return estimate_similarity(matrix, self.threshold).sortWithinPartitions("value")

    def publish(self, model: DataFrame, version: int) -> DataFrame:
        """Publish the result of `train(version)` as the current model and return the stored copy."""
        return self.model.replace(model, _model_label(version))

    def compact(self) -> None:
        """Deduplicate the interactions and drop incomplete pairs. The result trains the same model.

        This is safe to run while a stream is appending, and an interrupted run leaves the table unchanged.
        """
        if self.interactions.exists():
            with shuffles_freed(self.spark):
                self.interactions.rewrite(distinct_interactions)

    def archive(self, path: str) -> DataFrame:
        """Copy the rows appended since the last run to the Parquet archive at `path`, and return the archive.

        Each run is labelled with the last table version it covers, so its rows and its progress are
        committed atomically and no row is archived twice.
        """
        archive_table = Table(self.spark, path, ARCHIVE_SCHEMA)
        run_labels = archive_table.labels()
        archived_version = max(map(int, run_labels), default=-1)
        current_version = self.interactions.version()
        if current_version > archived_version:
            new_rows_df = self.interactions.appended(
                after=archived_version, through=current_version
            )
            archive_table.append(
                new_rows_df.withColumn("archive_run", F.lit(len(run_labels) + 1)),
                str(current_version),
            )
        return archive_table.read()

    def retain(self, models: int = 1, archive: str | None = None) -> list[str]:
        """Keep the latest `models` models and every interaction row, compacting if needed, and vacuum the rest.

        If `archive` is set, appends not yet archived are kept. Only directories written by this process are deleted.
        Obsolete directories from earlier processes are returned; nothing reads them, so their owner may delete them.
        Reading a vacuumed version fails, so keep as many models as could be published during a single read.
        """
        if len(self.interactions.live_parts()) > MAX_LIVE_COMMITS:
            self.interactions.rewrite(lambda df: df)
        archived_version = (
            max(
                map(int, Table(self.spark, archive, ARCHIVE_SCHEMA).labels()),
                default=-1,
            )
            if archive
            else None
        )
        return (
            self.model.free(models)
            + self.interactions.free(appends_after=archived_version)
            + self._cells.free()
        )

    def _cells_of(self, version: int) -> DataFrame:
        """Persist and return a version's distinct pairs, incrementally if only appends followed the last training run."""
        views_df = self.interactions.read(version)
        if commits := self._cells.parts():
            source_id, cached_version, _ = commits[-1].label.split("-")
            append_versions = {
                commit.version
                for commit in self.interactions.parts()
                if commit.mode == "append"
            }
            new_versions = range(int(cached_version) + 1, version + 1)
            if (
                source_id == self._source
                and new_versions
                and append_versions.issuperset(new_versions)
            ):
                views_df = self._cells.read(commits[-1].version).union(
                    self.interactions.appended(int(cached_version), version)
                )
        return self._cells.replace(
            deduplicate_by_customer(views_df),
            f"{self._source}-{version}-{uuid.uuid4().hex}",
        )

    def _train(self, version: int, label: str | None = None) -> None:
        with scratch_scope(self.spark), shuffles_freed(self.spark):
            self.model.replace(self.train(version), label)

    def _history_records(self, path: str) -> DataFrame:
        history = read_history(self.spark, path)
        rejected_paths = [
            row.path
            for row in self.rejected_files.replace(history.rejected_files).take(
                MAX_LOGGED_REJECTIONS
            )
        ]
        if rejected_paths:
            log.warning(
                "History files without a customer or product column were rejected; %s lists them: %s",
                self.rejected_files.path,
                ", ".join(rejected_paths),
            )
        return history.records

    def _reported_model(self) -> DataFrame:
        version = self.model.version()
        model = self.model.read(version)
        log.info(
            "Model version %d of %s has %d pairs", version, self.path, model.count()
        )
        return model


def _model_label(version: int) -> str:
    return f"interactions-{version}"


def add_new_interactions(table: Table, interactions: DataFrame) -> DataFrame:
    """Append the distinct complete pairs that are not already in `table`, and return the stored rows."""
    pairs_df = distinct_interactions(interactions)
    return table.append(
        exclude_known_keys(pairs_df, table.read(), INTERACTION_KEYS)
        if table.exists()
        else pairs_df
    )
