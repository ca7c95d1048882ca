"""Test that merges, erasure, model releases and retention are exact, idempotent and crash-safe."""

import shutil
from collections import Counter
from contextlib import contextmanager

import pytest

from tests.support import (
    SAMPLE_BASKETS,
    assert_same_rows,
    timestamp_at,
    brute_force_model,
    baskets_to_pairs,
    rows,
    create_df,
)
from viewkin.erasure import ErasableStore
from viewkin.online import OnlineModel
from viewkin.releases import ModelRegistry
from viewkin.schemas import SIMILARITY
from viewkin.sources import tables
from viewkin.sources.tables import Table
from viewkin.store import MAX_LIVE_COMMITS, Store

VIEWS_SCHEMA = "customer string, product string, arrived_at timestamp_ntz"


@contextmanager
def dying_after_write_to(table_name):
    original_write = Table._write

    def write_then_fail(self, *args):
        original_write(self, *args)
        if self.path.endswith(table_name):
            raise RuntimeError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="power cut"
    ):
        patch.setattr(Table, "_write", write_then_fail)
        yield


def test_incremental_model_matches_full_retrain_after_each_day(spark, tmp_path):
    cumulative_views = baskets_to_pairs(SAMPLE_BASKETS | {"C8": "XY"})
    daily_batches = [
        [("C4", "P234"), ("C1", "P234"), ("C8", "X")],
        [("C4", "P101"), ("C1", "P234")],
    ]
    views_df = create_df(
        spark,
        [
            (*pair, timestamp_at(1440 * day))
            for day, pairs in enumerate(daily_batches)
            for pair in pairs
        ],
        VIEWS_SCHEMA,
    )
    online = OnlineModel(spark, str(tmp_path))
    online.start(create_df(spark, cumulative_views))
    with dying_after_write_to("model"):
        online.merge(views_df)
    online.merge(views_df)

    assert online.model.version() == 3
    for version, pairs in enumerate(daily_batches, 2):
        cumulative_views += pairs
        assert_same_rows(
            online.model.read(version).select("p1", "p2", "value"),
            brute_force_model(cumulative_views),
        )
    assert [
        online.model.appended(version - 1, version).count() for version in (2, 3)
    ] == [4, 4]
    assert Counter(row.changed_on for row in online.model.read().collect()) == {
        None: 4,
        timestamp_at(0).date(): 3,
        timestamp_at(1440).date(): 4,
    }


def test_erasure_retry_is_idempotent_and_purges_data_from_disk(spark, tmp_path):
    retained_views = [("C1", product) for product in SAMPLE_BASKETS["C1"]] + [
        (None, "P101"),
        ("c2", "P101"),
    ]
    erased_views = [
        pair for pair in baskets_to_pairs(SAMPLE_BASKETS) if pair[0] != "C1"
    ] * 2 + [("C2", None), ("C2", "only theirs")]
    store = ErasableStore(spark, str(tmp_path))
    store.load(create_df(spark, retained_views + erased_views))
    with dying_after_write_to("counts"):
        store.forget(create_df(spark, [("C2", None), (None, None), ("unknown", None)]))
    assert store.forget(create_df(spark, [("C2", None), ("C3", None)])) == []

    similarity_df = store.similarity()
    assert_same_rows(
        similarity_df.select("p1", "p2", "value"), brute_force_model(retained_views)
    )
    assert_same_rows(
        similarity_df.where("lost > 0").select("p1", "p2", "lost"),
        [("P101", "P201", 1), ("P121", "P201", 1)],
    )
    recursive_reader = spark.read.option("recursiveFileLookup", True)
    assert_same_rows(recursive_reader.parquet(store.interactions.path), retained_views)
    assert recursive_reader.parquet(store.counts.path).count() == 6 + 4


def test_failed_release_falls_back_to_last_valid_version(spark, tmp_path):
    valid_pairs = [(f"P{n}", f"Q{n}", 1.0000000001) for n in range(10)]
    versions = {
        "too early": ([("A", "A", 0.5)], "a product is paired with itself"),
        "good": (valid_pairs, None),
        "both ways": (
            [*valid_pairs, ("Q1", "P1", 0.0)],
            "a value is out of range; a pair comes twice",
        ),
        "a tenth less": (valid_pairs[1:], None),
        "a ninth less": (valid_pairs[2:], "too many products are missing"),
    }

    def release(version, pairs):
        return ModelRegistry(Store(spark, str(tmp_path))).release(
            f"v{version}", create_df(spark, pairs, SIMILARITY)
        )

    for version, (pairs, failure) in enumerate(versions.values()):
        with dying_after_write_to("model"):
            release(version, pairs)
        assert release(version, pairs) == (failure is None)

    reopened_store = Store(spark, str(tmp_path))
    assert_same_rows(reopened_store.load_or_train(), valid_pairs[1:])
    checks = ModelRegistry(reopened_store).checks.read().orderBy("name").collect()
    assert [check.failure for check in checks] == [
        failure for _, failure in versions.values()
    ]
    assert [check.serving for check in checks] == [None, "v1", "v1", "v3", "v3"]


@pytest.mark.parametrize("new_process", [False, True])
def test_retention_bounds_storage_across_restarts_and_archives_all_rows(
    spark, tmp_path, monkeypatch, new_process
):
    archive_path = str(tmp_path / "archive")
    views = [("C", "P")] * 11
    for run, pair in enumerate(views):
        if new_process:
            monkeypatch.setattr(tables, "_written_here", {})
        store = Store(spark, str(tmp_path / "store"))
        store.interactions.append(create_df(spark, [pair]))
        store.model.replace(create_df(spark, [("A", "B", float(run))], SIMILARITY))
        manual_cleanup_paths = store.retain(models=2, archive=archive_path)
        assert bool(manual_cleanup_paths) == (new_process and run >= 2)
        for path in manual_cleanup_paths:
            shutil.rmtree(path)
        assert (
            len(store.model.parts()) <= 2
            and len(store.interactions.parts()) <= MAX_LIVE_COMMITS + 3
        )
        if run % 3 == 0:
            store.archive(archive_path)
    assert (
        rows(store.interactions.read())
        == rows(store.archive(archive_path).drop("archive_run"))
        == views
    )
    assert rows(store.model.read(10)) == [("A", "B", 9.0)]
