"""Command-line interface to run the application, look up recommendations, maintain a store, or run a job."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from viewkin.application import Recommender
from viewkin.operators.recommend import DEFAULT_K, recommend
from viewkin.operators.sampling import validate_threshold
from viewkin.plans import JOBS
from viewkin.plans.inputs import OUTPUT_DIR_KEY
from viewkin.releases import ModelRegistry
from viewkin.session import build_session
from viewkin.sources.scratch import scratch_scope
from viewkin.sources.streams import read_messages
from viewkin.store import Store
from viewkin.streaming.ingest import DEFAULT_REFRESH_SECONDS, require_refresh_interval


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("viewkin").setLevel(logging.INFO)
    if options.command is None:
        _list_jobs()
    else:
        options.command(build_session(), options)


def _run_application(spark: SparkSession, options: argparse.Namespace) -> None:
    store = Store(spark, options.store, threshold=options.threshold)
    recommender = Recommender(
        store,
        options.history,
        options.refresh_seconds,
        unique=options.unique,
        keep_models=options.keep_models,
    )
    messages = read_messages(spark, options.stream_format, dict(options.stream_option))
    recommender.start(messages, options.drain).awaitTermination()


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    Recommender(
        Store(spark, options.store, threshold=options.threshold), options.history
    ).prepare(options.force)


def _load_recommender(
    spark: SparkSession, options: argparse.Namespace, **response_options: bool
) -> Recommender:
    store = Store(spark, options.store)
    if not store.model.exists():
        raise SystemExit(f"{options.store} holds no model; run `train` first")
    return Recommender(store, **response_options)


def _recommend(spark: SparkSession, options: argparse.Namespace) -> None:
    # Read the model table directly; caching it is not worthwhile for a single lookup.
    for row in recommend(
        _load_recommender(spark, options).store.model.read(), options.product, options.k
    ).collect():
        print(json.dumps(row.asDict()))


def _answer_requests(spark: SparkSession, options: argparse.Namespace) -> None:
    with scratch_scope(spark):
        requests = spark.read.load(options.requests, options.format)
        response_options = {
            "unseen_only": options.unseen_only,
            "popular_fallback": options.popular_fallback,
        }
        recommender = _load_recommender(spark, options, **response_options)
        recommender.respond(requests).write.save(options.output, options.format)


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    with scratch_scope(spark):
        _load_recommender(spark, options).export(
            spark.read.parquet(options.catalog), options.to
        )


def _load_missing(spark: SparkSession, options: argparse.Namespace) -> None:
    Store(spark, options.store).load_missing(options.history)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    Store(spark, options.store).compact()


def _archive(spark: SparkSession, options: argparse.Namespace) -> None:
    Store(spark, options.store).archive(options.to)


def _apply_retention(spark: SparkSession, options: argparse.Namespace) -> None:
    for folder in Store(spark, options.store).retain(
        options.keep_models, options.archive
    ):
        print(folder)


def _release(spark: SparkSession, options: argparse.Namespace) -> None:
    if not ModelRegistry(Store(spark, options.store)).release(
        options.name, spark.read.parquet(options.model)
    ):
        raise SystemExit(f"{options.name} failed its check and was rolled back")


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = JOBS[options.name]
    defaults = {
        name: parameter.default
        for name, parameter in list(inspect.signature(job).parameters.items())[2:]
    }
    if unknown := {name for name, _ in options.set} - set(defaults):
        raise SystemExit(
            f"{options.name} has no parameter {', '.join(unknown)}; it takes {list(defaults)}"
        )
    parameters = {
        name: text if isinstance(defaults[name], str) else json.loads(text)
        for name, text in options.set
    }
    spark.conf.set(OUTPUT_DIR_KEY, options.output)
    with scratch_scope(spark):
        job(spark, options.tables, **parameters).write.parquet(
            f"{options.output}/result"
        )


def _list_jobs() -> None:
    print(
        "".join(
            f"{name}: {inspect.getdoc(job).splitlines()[0]}\n"
            for name, job in JOBS.items()
        ),
        end="",
    )


def _parse_interval(text: str) -> int:
    try:
        require_refresh_interval(int(text))
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return int(text)


def _parse_threshold(text: str) -> float:
    try:
        validate_threshold(float(text))
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return float(text)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="viewkin", description="Item-to-item recommendations on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, help_text: str, needs_store: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=handler)
        if needs_store:
            subparser.add_argument(
                "--store",
                required=True,
                help="folder of the interactions and the model",
            )
        return subparser

    history_help = "CSV file or folder, read only if the store has no interactions yet"
    run = add_command(
        "run",
        _run_application,
        "load history, train, and keep the model current from a stream",
    )
    run.add_argument("--history", default="", help=history_help)
    run.add_argument(
        "--stream-format",
        required=True,
        help="a Spark streaming source, such as kafka or text",
    )
    run.add_argument(
        "--stream-option",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="KEY=VALUE",
    )
    run.add_argument(
        "--refresh-seconds", type=_parse_interval, default=DEFAULT_REFRESH_SECONDS
    )
    run.add_argument(
        "--drain", action="store_true", help="take in what is waiting, refresh and exit"
    )
    run.add_argument(
        "--unique",
        action="store_true",
        help="store each customer and product pair only once",
    )
    run.add_argument(
        "--keep-models",
        type=int,
        metavar="N",
        help="free older models and merged batches of this run",
    )

    train = add_command(
        "train", _train, "load history and train, where that has not been done"
    )
    train.add_argument("--history", default="", help=history_help)
    train.add_argument(
        "--force", action="store_true", help="retrain although a model exists"
    )
    for subparser in (run, train):
        subparser.add_argument(
            "--threshold",
            type=_parse_threshold,
            default=0.0,
            help="sample; weaker cosines get inexact",
        )

    lookup = add_command(
        "recommend",
        _recommend,
        "print the products most like one product, as JSON lines",
    )
    lookup.add_argument("product")
    lookup.add_argument("-k", type=int, default=DEFAULT_K)

    answer = add_command(
        "answer", _answer_requests, "give each raw request its status and response text"
    )
    answer.add_argument(
        "requests", help="table with the columns request_id, method and query"
    )
    answer.add_argument("--output", required=True, help="new folder for the responses")
    answer.add_argument(
        "--format", choices=["parquet", "json", "orc"], default="parquet"
    )
    answer.add_argument(
        "--unseen-only",
        action="store_true",
        help="leave out what the customer has viewed",
    )
    answer.add_argument(
        "--popular-fallback",
        action="store_true",
        help="offer popular products for new ones",
    )

    export = add_command(
        "export", _export, "publish every catalogue product's list as JSON lines"
    )
    export.add_argument("catalog", help="Parquet table with a product column")
    export.add_argument(
        "--to",
        required=True,
        help="folder whose newest complete subfolder is the export",
    )

    add_command(
        "load-missing", _load_missing, "add the history records that the store lacks"
    ).add_argument("history")
    add_command(
        "compact", _compact, "rewrite the interactions without repeats and null keys"
    )
    add_command(
        "archive", _archive, "copy the new interactions to a Parquet archive"
    ).add_argument("--to", required=True)

    retain = add_command(
        "retain",
        _apply_retention,
        "merge the store's parts and print the superseded folders, which may be deleted",
    )
    retain.add_argument("--keep-models", type=int, default=1, metavar="N")
    retain.add_argument("--archive", help="keep the batches that this archive lacks")

    release = add_command(
        "release",
        _release,
        "make a model current, check it, and roll it back if it fails",
    )
    release.add_argument(
        "model", help="Parquet table with the columns p1, p2 and value"
    )
    release.add_argument("--name", required=True)

    job = add_command(
        "job", _run_job, "run a job over a folder of input tables", needs_store=False
    )
    job.add_argument("name", choices=JOBS, metavar="NAME")
    job.add_argument(
        "--tables", required=True, help="folder with one <table>.parquet per input"
    )
    job.add_argument(
        "--output",
        required=True,
        help="new folder for the result and what the job stores",
    )
    job.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="PARAMETER=VALUE",
    )
    add_command("jobs", None, "list the jobs", needs_store=False)
    return parser
