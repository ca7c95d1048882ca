"""Test history loading, training, compaction and archiving across restarts."""

import gzip
import logging

import pytest

from tests.support import (
    FIXED_PARTITIONS_CONF,
    SAMPLE_BASKETS,
    assert_same_rows,
    brute_force_model,
    max_partition_fraction,
    baskets_to_pairs,
    rows,
    create_session,
    create_df,
    write_parquet,
)
from viewkin.schemas import HISTORY_LINES, SIMILARITY
from viewkin.sources.history import audit_files, read_history, read_lines, restore_files
from viewkin.sources.scratch import materialize
from viewkin.store import Store

VIEWS = baskets_to_pairs(SAMPLE_BASKETS)


@pytest.fixture
def history(tmp_path):
    history_dir = tmp_path / "history"
    (history_dir / "month=2").mkdir(parents=True)
    (history_dir / "a.csv").write_text(
        "\ufeffcustomer,product\r\nC1,A\r\n\r\nC1,A\r\nC2,\r\n", "utf-8"
    )
    (history_dir / "month=2" / "b c.csv.gz").write_bytes(
        gzip.compress(b'Product,channel,"Customer"\n"B,XL",web,C1\n')
    )
    (history_dir / "month=2" / "foreign.csv").write_text("account,sku\nC9,Z\n")
    return str(history_dir)


@pytest.fixture
def start(spark, tmp_path):
    """Return a factory that reopens the same store to simulate a process restart."""
    return lambda: Store(spark, str(tmp_path / "store"))


def test_bootstrap_resolves_columns_per_file_and_reports_rejected_files(
    start, history, caplog
):
    assert start().bootstrap(history)
    assert_same_rows(
        start().interactions.read(),
        [("C1", "A"), ("C1", "A"), ("C2", None), ("C1", "B,XL")],
    )
    assert [
        row.path.rpartition("/")[2] for row in start().rejected_files.read().collect()
    ] == ["foreign.csv"]
    assert "foreign.csv" in caplog.text


def test_empty_history_path_raises_only_for_uninitialized_store(start, history):
    with pytest.raises(ValueError, match="history"):
        start().bootstrap("")
    assert start().bootstrap(f"{history}/a.csv")
    assert not start().bootstrap("") and not start().bootstrap("/no/such/folder")
    assert start().interactions.read().count() == 3


def test_multi_split_read_skips_only_first_header(spark, tmp_path):
    records = [
        ("customer", "product") if n % 7 == 0 else (f"C{n}", f"P{n}")
        for n in range(200)
    ]
    file = tmp_path / "long.csv"
    file.write_text("product,customer\n" + "".join(f"{a},{b}\n" for a, b in records))
    spark = create_session(spark, {"spark.sql.files.maxPartitionBytes": "200"})
    assert_same_rows(
        read_history(spark, str(file)).records, [(b, a) for a, b in records]
    )
    assert rows(
        audit_files(materialize(read_lines(spark, str(file)))).drop("path")
    ) == [(True, 0, 200, 0, 172)]


def test_loader_and_audit_agree_on_control_characters_and_byte_order_marks(
    spark, tmp_path
):
    lines = ["\ufeffcustomer,product", "\x01", "C1,A", "\x0c\x0b", " \t"]
    lines_df = create_df(
        spark,
        [("x/odd.csv", n, line) for n, line in enumerate(lines, 1)],
        HISTORY_LINES,
    )
    restore_files(lines_df, str(tmp_path / "restored"))
    records_df = read_history(spark, str(tmp_path / "restored")).records
    assert_same_rows(records_df, [("\x01", None), ("C1", "A"), ("\x0c\x0b", None)])
    assert rows(audit_files(lines_df).drop("path")) == [(True, 1, 3, 2, 1)]


def test_large_file_is_spread_across_partitions_with_broadcast_disabled(
    spark, history, tmp_path
):
    (tmp_path / "history" / "large.csv").write_text(
        "PRODUCT,CUSTOMER\n" + "".join(f"P{n},C\n" for n in range(20_000))
    )
    spark = create_session(
        spark,
        FIXED_PARTITIONS_CONF
        | {"spark.viewkin.broadcastBytes": "0", "spark.viewkin.hotKeyRows": "200"},
    )
    assert max_partition_fraction(read_history(spark, history).records) < 0.25


def test_restore_files_repeats_header_in_each_chunk(spark, tmp_path):
    lines = [
        "",
        "",
        "",
        "product,customer",
        "A,C1",
        "",
        "B,C2",
        "product,customer",
        "C,C3",
    ]
    lines_df = create_df(
        spark,
        [("x/long.csv", n, line) for n, line in enumerate(lines, 1)],
        HISTORY_LINES,
    )
    restore_files(lines_df, str(tmp_path / "restored"), lines_per_file=2)
    records_df = read_history(spark, str(tmp_path / "restored")).records
    assert_same_rows(
        records_df, [("C1", "A"), ("C2", "B"), ("customer", "product"), ("C3", "C")]
    )


def test_only_missing_pairs_are_loaded(spark, start, history):
    start().interactions.append(create_df(spark, [("C1", "A"), (None, "A")]))
    assert rows(start().load_missing(history)) == [("C1", "B,XL")]
    assert rows(start().load_missing(history)) == []


def test_stale_model_is_reused_until_retrain_is_forced(spark, start, caplog):
    caplog.set_level(logging.INFO, "viewkin")
    start().interactions.append(create_df(spark, VIEWS))
    start().load_or_train()
    assert "6 pairs" in caplog.text
    start().interactions.append(create_df(spark, [("C1", "P234")]))
    assert_same_rows(start().load_or_train(), brute_force_model(VIEWS))
    start().load_or_train(force=True)
    assert_same_rows(
        start().load_or_train(), brute_force_model([*VIEWS, ("C1", "P234")])
    )


def test_invalid_path_raises_instead_of_returning_empty_model(spark, start, tmp_path):
    with pytest.raises(LookupError, match="no interactions"):
        start().load_or_train()
    with pytest.raises(FileNotFoundError):
        Store(spark, str(tmp_path / "store"), model=str(tmp_path / "missing.parquet"))


def test_partially_written_model_is_ignored(spark, start, tmp_path):
    start().interactions.append(create_df(spark, VIEWS))
    write_parquet(
        tmp_path / "store/model/00000001-replace-v1/part-0.parquet",
        [("X", "Y", 1.0)],
        SIMILARITY,
    )
    assert_same_rows(start().load_or_train(), brute_force_model(VIEWS))


def test_refresh_skips_training_without_new_views(spark, start):
    start().interactions.append(create_df(spark, VIEWS * 2))
    start().refresh()
    start().compact()
    start().refresh()
    assert start().model.version() == 1
    assert_same_rows(start().interactions.read(), VIEWS)


def test_rows_are_archived_exactly_once_across_reruns_and_compaction(
    spark, start, tmp_path
):
    archive_path = str(tmp_path / "archive")
    start().interactions.append(create_df(spark, [("C1", "A"), ("C1", "A")]))
    start().archive(archive_path)
    start().archive(archive_path)
    start().interactions.append(create_df(spark, [("C1", "A"), (None, "B")]))
    start().compact()
    assert_same_rows(
        start().archive(archive_path),
        [(1, "C1", "A"), (1, "C1", "A"), (2, "C1", "A"), (2, None, "B")],
    )
