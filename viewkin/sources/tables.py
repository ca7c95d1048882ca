"""Versioned tables that support appends and overwrites alongside concurrent reads.

Plain Spark writers offer neither atomic overwrites nor idempotent appends. A naming convention
provides both: every write goes to a new numbered subdirectory, such as `00000007-append-monday`,
and is committed once Spark writes its `_SUCCESS` marker. The table consists of the latest
committed replacement plus all later committed appends. A table supports one writer at a time
and any number of readers.
"""

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewkin.schemas import require_columns
from viewkin.sources import folders

_PART_NAME = re.compile(r"(\d+)-(append|fold|replace|rewrite)-([\w.-]+)", re.ASCII)

# A writer deletes one of its own full snapshots only once this many newer ones exist, so in-flight reads can finish.
KEPT_VERSIONS = 5

# Compaction fan-in: a `CompactingTable` merges this many appends into one commit, this many of those into one, and so on.
PARTS_PER_FOLD = 8

# Commit directories written by this process, keyed by path. Only these are ever deleted.
_written_here: dict[str, folders.ManagedFolder] = {}


def read_table(
    spark: SparkSession,
    location: str | list[str] | None,
    schema: str | StructType,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table from any Spark source with an explicit schema. Pass `location=None` for connectors."""
    return (
        spark.read.format(format)
        .options(**(options or {}))
        .schema(schema)
        .load(location)
    )


@dataclass(frozen=True, order=True)
class Commit:
    """A single write to a table.

    An `append` or `replace` creates a new version. A `rewrite` compacts the whole table and a `fold`
    compacts its latest appends; both reuse the version they compact and sort after its original commit.
    """

    version: int
    mode: str
    label: str

    @property
    def name(self) -> str:
        return f"{self.version:08d}-{self.mode}-{self.label}"

    @property
    def first_version(self) -> int:
        """The start of the version range this commit covers. A `fold` stores it as its label prefix."""
        if self.mode == "fold":
            return int(self.label.partition("-")[0])
        return self.version if self.mode == "append" else 0


class Table:
    """A directory-backed table with idempotent appends and atomic replacement.

    `origin` is the path of an existing table to use as version 0. It is read in place and never
    modified, so adopting a large table requires no copy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *,
        origin: str | None = None,
        format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        if origin and not folders.exists(spark, origin):
            raise FileNotFoundError(f"There is no table at {origin} to start from")
        self.spark = spark
        self.path = path.rstrip("/")
        self._schema = StructType.fromDDL(schema)
        self._origin = origin
        self._format = format
        self._options = dict(options or {})
        self._complete: set[Commit] = set()
        self._own_copies: list[Commit] = []

    def parts(self) -> list[Commit]:
        """Return the completed commits, oldest first."""
        return [commit for commit in self._started_parts() if self._is_complete(commit)]

    def exists(self) -> bool:
        """Return whether the table has an origin or a completed commit, even an empty one. Partial writes do not count."""
        return bool(self._origin or self.version())

    def version(self) -> int:
        """Return the current version, which increases with every completed append or replacement."""
        return next(
            (
                commit.version
                for commit in reversed(self._started_parts())
                if self._is_complete(commit)
            ),
            0,
        )

    def labels(self) -> list[str]:
        """Return the labels of completed appends and replacements, oldest first."""
        return [
            commit.label
            for commit in self.parts()
            if commit.mode in ("append", "replace")
        ]

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot as of `version`. Later writes do not affect the result."""
        commits = [
            commit
            for commit in self.parts()
            if version is None or commit.version <= version
        ]
        if version and not (commits and commits[-1].version == version):
            raise LookupError(f"{self.path} has no version {version}")
        return self._contents(commits)

    def read_before(self, label: str) -> DataFrame:
        """Read the snapshot before the commit with `label`, or the latest snapshot if there is no such commit."""
        labelled_commit = self._find(label)
        return self._contents(
            [
                commit
                for commit in self.parts()
                if labelled_commit is None or commit < labelled_commit
            ]
        )

    def appended(self, after: int, through: int) -> DataFrame:
        """Return the rows appended by versions in `(after, through]`. The origin counts as version 0."""
        origin_paths = [self._origin] if self._origin and after < 0 else []
        append_commits = [
            commit
            for commit in self.parts()
            if commit.mode == "append" and after < commit.version <= through
        ]
        return self._scan(
            origin_paths + [self._folder(commit) for commit in append_commits]
        )

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append `df` and return the stored rows. Reusing a label writes nothing and returns that commit's rows."""
        return self._write_once(df, "append", label)

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with `df` and return the stored rows. Idempotent per label, like `append`."""
        return self._write_once(df, "replace", label)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite the current version in a more compact but logically equivalent form.

        This creates no new version, so it can run concurrently with the table's writer: commits
        made in the meantime still apply on top of it.
        """
        version = self.version()
        self._write(
            transform(self.read(version)), Commit(version, "rewrite", uuid.uuid4().hex)
        )

    def live_parts(self) -> list[Commit]:
        """Return the commits that make up the latest snapshot."""
        return _get_live_commits(self.parts())

    def free(
        self, num_versions: int = 1, appends_after: int | None = None
    ) -> list[str]:
        """Vacuum commits that this process wrote and that the latest `num_versions` versions do not need.

        Returns the paths of obsolete commits from other processes, which the table's owner may delete. Keeps the latest
        append, since a stream may retry it, and all appends after version `appends_after`. Failed writes are cleaned up.
        """
        if num_versions < 1:
            raise ValueError(f"At least one version must stay, got {num_versions}")
        all_commits = self._started_parts()
        completed_commits = self.parts()
        retained_versions = sorted(
            {0, *(commit.version for commit in completed_commits)}
        )[-num_versions:]
        retained_commits = {
            commit
            for version in retained_versions
            for commit in _get_live_commits(
                [commit for commit in completed_commits if commit.version <= version]
            )
        }
        append_cutoff = (
            retained_versions[-1] - 1
            if appends_after is None
            else min(appends_after, retained_versions[-1] - 1)
        )
        retained_commits |= {
            commit
            for commit in completed_commits
            if commit.mode == "append" and commit.version > append_cutoff
        }
        retained_commits |= {
            commit
            for commit in set(all_commits) - set(completed_commits)
            if commit.version >= retained_versions[-1]
        }
        return [
            self._folder(commit)
            for commit in all_commits
            if commit not in retained_commits and not self._remove(commit)
        ]

    def _remove(self, commit: Commit) -> bool:
        if owned_folder := _written_here.pop(self._folder(commit), None):
            owned_folder.remove()
        return owned_folder is not None

    def _write_once(self, df: DataFrame, mode: str, label: str | None) -> DataFrame:
        commit = self._find(label) if label else None
        if commit is None:
            version = (
                max((existing.version for existing in self._started_parts()), default=0)
                + 1
            )
            commit = Commit(version, mode, label or f"v{version}")
            self._write(df, commit)
        return self._scan([self._folder(commit)])

    def _write(self, df: DataFrame, commit: Commit) -> None:
        if not _PART_NAME.fullmatch(commit.name):
            raise ValueError(
                f"A label may hold letters, digits, '_', '.' and '-', got {commit.label!r}"
            )
        require_columns(df, *self._schema.names)
        cast_exprs = (
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in self._schema
        )
        writer = (
            df.selectExpr(*cast_exprs)
            .write.format(self._format)
            .options(**self._options)
        )
        folder = _written_here[self._folder(commit)] = folders.ManagedFolder(
            self.spark, self._folder(commit)
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            folder.path
        )
        if commit.first_version == 0:
            self._own_copies.append(commit)
        if len(self._own_copies) > KEPT_VERSIONS:
            self._remove(self._own_copies.pop(0))

    def _contents(self, parts: list[Commit]) -> DataFrame:
        live_commits = _get_live_commits(parts)
        include_origin = self._origin and not any(
            commit.first_version == 0 for commit in live_commits
        )
        return self._scan(
            ([self._origin] if include_origin else [])
            + [self._folder(commit) for commit in live_commits]
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            null_exprs = (
                f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in self._schema
            )
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        return read_table(self.spark, paths, self._schema, self._format, self._options)

    def _find(self, label: str) -> Commit | None:
        return next(
            (
                commit
                for commit in self._started_parts()
                if commit.label == label and self._is_complete(commit)
            ),
            None,
        )

    def _started_parts(self) -> list[Commit]:
        matches = map(
            _PART_NAME.fullmatch, folders.list_child_names(self.spark, self.path)
        )
        return sorted(
            Commit(int(match[1]), match[2], match[3]) for match in matches if match
        )

    def _is_complete(self, commit: Commit) -> bool:
        if commit not in self._complete and folders.exists(
            self.spark, f"{self._folder(commit)}/_SUCCESS"
        ):
            self._complete.add(commit)
        return commit in self._complete

    def _folder(self, commit: Commit) -> str:
        return f"{self.path}/{commit.name}"


def _get_live_commits(parts: list[Commit]) -> list[Commit]:
    """Return the commits that have not been superseded by a later one."""
    live_commits: list[Commit] = []
    for commit in parts:
        while live_commits and live_commits[-1].version >= commit.first_version:
            live_commits.pop()
        live_commits.append(commit)
    return live_commits


class CompactingTable(Table):
    """A table with tiered compaction, so reads stay fast when a stream appends to and reads it in every micro-batch.

    Small commits are merged into progressively larger ones, so a read opens few commits and each row is
    rewritten only a few times. Rows from the same period stay together, which lets time filters skip files.
    """

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        self._fold_if_due()
        return super().append(df, label)

    def _merged(self, df: DataFrame) -> DataFrame:
        """Merge stored rows into the smallest equivalent set of rows, in the same storage schema."""
        return df

    def _contents(self, parts: list[Commit]) -> DataFrame:
        return self._merged(super()._contents(parts))

    def _fold_if_due(self) -> None:
        live_commits = _get_live_commits(self.parts())
        version = live_commits[-1].version if live_commits else 0
        tier_size = 1
        while version and version % (tier_size * PARTS_PER_FOLD) == 0:
            tier_size *= PARTS_PER_FOLD
        commits_to_compact = [
            commit
            for commit in live_commits
            if commit.first_version > version - tier_size
        ]
        if len(commits_to_compact) > 1:
            merged_df = self._merged(
                self._scan([self._folder(commit) for commit in commits_to_compact])
            )
            self._write(
                merged_df,
                Commit(
                    version,
                    "fold",
                    f"{commits_to_compact[0].first_version}-{uuid.uuid4().hex}",
                ),
            )


class AggregateTable(CompactingTable):
    """A merge-on-read table of running aggregates per key. Each append writes only its own rows.

    `combine` maps each non-key column to its SQL aggregate function: `sum`, `min` or `max`.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, combine: Mapping[str, str]
    ):
        super().__init__(spark, path, schema)
        self._combine = combine

    def _merged(self, df: DataFrame) -> DataFrame:
        key_columns = [column for column in df.columns if column not in self._combine]
        agg_exprs = [
            F.expr(f"{aggregate}({name}) AS {name}")
            for name, aggregate in self._combine.items()
        ]
        return df.groupBy(*key_columns).agg(*agg_exprs).select(*df.columns)


class KeyedTable(CompactingTable):
    """A merge-on-read table with one row per key. `upsert` writes only the changes; reads return the latest row per key."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        super().__init__(spark, path, f"{schema}, _version bigint, _deleted boolean")
        self._key = list(key)

    def upsert(
        self, df: DataFrame, label: str | None = None, delete_where: str = "false"
    ) -> None:
        """Insert or update one row per key, or delete the key if its row matches `delete_where`."""
        metadata_exprs = (
            f"{self.version() + 1} AS _version",
            f"({delete_where}) IS TRUE AS _deleted",
        )
        self.append(df.selectExpr("*", *metadata_exprs), label)

    def upserted(self, parts: list[Commit]) -> DataFrame:
        """Return the rows in the given commits, including superseded rows. Their `_version` exceeds that of all earlier commits."""
        return self._scan([self._folder(commit) for commit in _get_live_commits(parts)])

    def _merged(self, df: DataFrame) -> DataFrame:
        latest_values = [
            F.max_by(column, "_version").alias(column)
            for column in df.columns
            if column not in self._key
        ]
        return df.groupBy(*self._key).agg(*latest_values).select(*df.columns)

    def _contents(self, parts: list[Commit]) -> DataFrame:
        return (
            super()._contents(parts).where("NOT _deleted").drop("_version", "_deleted")
        )
