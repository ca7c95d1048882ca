"""Tables stay consistent under retries, failures and concurrent access, and scratch space is cleaned up."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from tests.support import EDGE_CASE_KEYS, assert_same_rows, create_df, write_parquet
from viewkin.schemas import INTERACTIONS
from viewkin.sources import tables
from viewkin.sources.folders import ManagedFolder
from viewkin.sources.scratch import materialize, scratch_scope, get_shared_folder
from viewkin.sources.tables import CompactingTable, KeyedTable, Table, AggregateTable

A, B, C = ("C1", "A"), ("C1", "B"), ("C2", None)


@pytest.fixture
def stored(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), INTERACTIONS)


def make_failing_df(spark):
    return spark.range(2).selectExpr(
        "'C' AS customer", "if(id = 1, raise_error('disk full'), 'P') AS product"
    )


def test_missing_table_reads_as_empty_and_empty_table_exists(spark, stored):
    assert not stored.exists() and stored.read().columns == ["customer", "product"]
    stored.replace(create_df(spark, []))
    assert stored.exists() and stored.read().isEmpty()


@pytest.mark.parametrize("format", ["parquet", "json", "orc"])
def test_edge_case_keys_round_trip_and_columns_resolve_by_name(spark, tmp_path, format):
    table = Table(spark, str(tmp_path), INTERACTIONS, format=format)
    table.append(
        create_df(
            spark,
            [(key, 7) for key in [*EDGE_CASE_KEYS, None]],
            "product string, customer int",
        )
    )
    assert_same_rows(table.read(), [("7", key) for key in [*EDGE_CASE_KEYS, None]])


def test_append_is_idempotent_per_label(spark, stored):
    stored.append(create_df(spark, [A]), "first")
    reopened_table = Table(spark, stored.path, INTERACTIONS)
    assert_same_rows(reopened_table.append(create_df(spark, [B]), "first"), [A])
    reopened_table.append(create_df(spark, [A]), "second")
    assert_same_rows(reopened_table.read(), [A, A])
    assert_same_rows(reopened_table.read_before("second"), [A])


def test_rejects_path_traversal_in_label(spark, stored):
    with pytest.raises(ValueError, match="label"):
        stored.append(create_df(spark, [A]), "../elsewhere")


def test_reader_keeps_snapshot_when_table_is_replaced(spark, stored):
    stored.append(create_df(spark, [A]))
    snapshot_df = stored.read()
    stored.replace(create_df(spark, [B]))
    assert_same_rows(snapshot_df, [A])
    assert_same_rows(stored.read(), [B])


def test_failed_write_is_not_committed_and_can_be_retried(spark, stored):
    stored.replace(create_df(spark, [A]))
    with pytest.raises(PySparkException, match="disk full"):
        stored.replace(make_failing_df(spark), "next")
    assert_same_rows(stored.read(), [A])
    stored.replace(create_df(spark, [B]), "next")
    assert_same_rows(stored.read(), [B])


def test_rewrite_preserves_concurrent_append(spark, stored):
    stored.append(create_df(spark, [A, A]))

    def deduplicate_with_concurrent_append(df):
        Table(spark, stored.path, INTERACTIONS).append(create_df(spark, [B]))
        return df.distinct()

    stored.rewrite(deduplicate_with_concurrent_append)
    assert_same_rows(stored.read(), [A, B])


def test_writer_removes_only_its_own_expired_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "KEPT_VERSIONS", 2)
    origin = write_parquet(tmp_path / "origin.parquet", [A])
    path = str(tmp_path / "table")
    Table(spark, path, INTERACTIONS, origin=origin).replace(create_df(spark, [B]))
    reopened_table = Table(spark, path, INTERACTIONS, origin=origin)
    for _ in range(3):
        reopened_table.replace(create_df(spark, [C]))
    assert [part.version for part in reopened_table.parts()] == [1, 3, 4]
    assert_same_rows(reopened_table.read(0), [A])
    with pytest.raises(LookupError):
        reopened_table.read(2)


def test_compaction_limits_part_count_without_copying_origin(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "PARTS_PER_FOLD", 2)
    origin = write_parquet(tmp_path / "origin.parquet", [A])
    table = CompactingTable(spark, str(tmp_path / "table"), INTERACTIONS, origin=origin)
    batches = [("C", str(i)) for i in range(7)]
    for batch in batches:
        table.append(create_df(spark, [batch]))
    assert_same_rows(table.read(), [A, *batches])
    assert_same_rows(table.read(3), [A, *batches[:3]])
    scanned_parts = {
        Path(file).parent.name[:13]
        for file in table.read().inputFiles()
        if origin not in file
    }
    assert scanned_parts == {"00000004-fold", "00000006-fold", "00000007-appe"}


def test_aggregates_are_correct_after_compaction_and_replayed_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "PARTS_PER_FOLD", 2)
    schema = "key string, total bigint, latest int"
    table = AggregateTable(
        spark, str(tmp_path), schema, {"total": "sum", "latest": "max"}
    )
    for batch_id in (1, 2, 2, 3, 4, 1):
        table.append(
            create_df(spark, [("a", 10, batch_id)], schema), f"batch-{batch_id}"
        )
    assert_same_rows(table.read(), [("a", 40, 4)])
    assert_same_rows(table.read_before("batch-3"), [("a", 20, 2)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2


def test_upsert_keeps_latest_row_per_key_after_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "PARTS_PER_FOLD", 2)
    table = KeyedTable(spark, str(tmp_path), INTERACTIONS, key=["customer"])
    # The tombstone for C3 is compacted separately from the row it deletes, so compaction must retain it.
    for batch in (
        [A, C, ("C3", "A")],
        [("C1", "gone")],
        [A],
        [],
        [("C3", "gone")],
        [B],
        [],
    ):
        table.upsert(create_df(spark, batch), delete_where="product = 'gone'")
    assert_same_rows(table.read(), [B, C])


def test_materialized_tables_stay_in_shared_folder_until_scope_exits(spark):
    with scratch_scope(spark):
        file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert (
            file.is_relative_to(urlparse(get_shared_folder(spark)).path)
            and file.exists()
        )
    assert not file.exists()


def test_shared_folder_must_be_configured_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_cluster_session({}))


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))
