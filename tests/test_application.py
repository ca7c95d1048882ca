"""End-to-end tests of the application and its CLI, from CSV files and a text stream to responses."""

import json
import re

import pytest

from tests.support import (
    SAMPLE_BASKETS,
    assert_same_rows,
    baskets_to_pairs,
    rows,
    create_df,
    write_parquet,
)
from viewkin.cli import main
from viewkin.plans.inputs import OUTPUT_DIR_KEY
from viewkin.store import Store


@pytest.fixture
def shop(tmp_path):
    lines = [
        ",".join(pair)
        for pair in [("customer", "product"), *baskets_to_pairs(SAMPLE_BASKETS)]
    ]
    (tmp_path / "history.csv").write_text("\n".join(lines))
    (tmp_path / "bus").mkdir()
    (tmp_path / "bus" / "views.txt").write_text("C4,P234\nC1,P234\n")
    return tmp_path


def test_cli_options_apply_to_store_and_responses(spark, shop):
    store_args = ["--store", str(shop / "store")]
    (shop / "bus" / "repeats.txt").write_text("C1,P101\nC4,P234\nbroken\n")
    stream_args = [
        "--stream-format",
        "text",
        "--stream-option",
        f"path={shop / 'bus'}",
        "--drain",
    ]
    options = ["--unique", "--threshold", "0.2", "--keep-models", "1"]
    main(
        [
            "run",
            *store_args,
            "--history",
            str(shop / "history.csv"),
            *stream_args,
            *options,
        ]
    )
    store = Store(spark, str(shop / "store"))
    assert store.interactions.read().count() == 10 and len(store.model.parts()) == 1

    request_rows = [
        (1, "GET", "customer=C2&product=P101"),
        (2, "GET", "customer=C3&product=new"),
        (3, "GET", "product=new"),
    ]
    requests_path = write_parquet(
        shop / "requests.parquet",
        request_rows,
        "request_id int, method string, query string",
    )
    main(
        [
            "answer",
            *store_args,
            requests_path,
            "--output",
            str(shop / "responses"),
            "--unseen-only",
            "--popular-fallback",
        ]
    )
    messages = [
        row.message
        for row in spark.read.parquet(str(shop / "responses"))
        .orderBy("request_id")
        .collect()
    ]
    assert [re.findall(r"(P\d+) \(", message) for message in messages] == [
        ["P131", "P121", "P234"],
        ["P101", "P234", "P131"],
        [],
    ]


def test_cli_run_maintenance_and_recommend_commands(spark, shop, capsys):
    store_args = ["--store", str(shop / "store")]
    history_path = str(shop / "history.csv")
    with pytest.raises(SystemExit, match="no model"):
        main(["recommend", *store_args, "P234"])
    stream_args = ["--stream-format", "text", "--stream-option", f"path={shop / 'bus'}"]
    main(["run", *store_args, "--history", history_path, *stream_args, "--drain"])
    main(["load-missing", *store_args, history_path])
    main(["compact", *store_args])
    main(["archive", *store_args, "--to", str(shop / "archive")])
    main(["train", *store_args])
    main(["recommend", *store_args, "P234", "-k", "1"])
    assert json.loads(capsys.readouterr().out) == {
        "rank": 1,
        "item": "P131",
        "score": pytest.approx(0.5**0.5),
    }
    assert (
        spark.read.parquet(str(shop / "archive"), recursiveFileLookup=True).count()
        == 10
    )


def test_cli_answers_requests_and_exports_lists(spark, shop):
    store_args = ["--store", str(shop / "store")]
    main(["train", *store_args, "--history", str(shop / "history.csv")])
    (shop / "requests.json").write_text(
        json.dumps({"request_id": 1, "method": "GET", "query": "customer=C1"})
    )
    main(
        [
            "answer",
            *store_args,
            str(shop / "requests.json"),
            "--format",
            "json",
            "--output",
            str(shop / "responses"),
        ]
    )
    assert rows(spark.read.json(str(shop / "responses"))) == [
        ("Error: Product is not provided", 1, 400)
    ]

    for products in (["P101", "withdrawn"], ["P201", "new"]):
        catalog_path = write_parquet(
            shop / f"{products[0]}.parquet",
            [(product,) for product in products],
            "product string",
        )
        main(["export", *store_args, catalog_path, "--to", str(shop / "export")])
    latest_export_df = spark.read.json(str(max((shop / "export").iterdir()))).select(
        "product", "items", "fallback"
    )
    assert_same_rows(
        latest_export_df,
        [
            ("P201", ["P101", "P121", "P131"], False),
            ("new", ["P101", "P121", "P131"], True),
        ],
    )


def test_cli_lists_and_runs_jobs(spark, data_root, tmp_path, capsys, request):
    request.addfinalizer(lambda: spark.conf.unset(OUTPUT_DIR_KEY))
    main(["jobs"])
    assert "pruned_neighbour_model: Store a model" in capsys.readouterr().out
    job_args = [
        "job",
        "pruned_neighbour_model",
        "--tables",
        str(data_root / "sf0.001"),
        "--output",
        str(tmp_path),
    ]
    with pytest.raises(SystemExit, match="min_shared"):
        main([*job_args, "--set", "depth=2"])
    main([*job_args, "--set", "k=2"])
    assert (
        spark.read.parquet(str(tmp_path / "result")).selectExpr("max(rank)").first()[0]
        == 2
    )
    assert list(tmp_path.glob("pruned_model-*/*/_SUCCESS"))
