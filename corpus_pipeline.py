"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage consumes the previous stage's output. `sf_dir` contains the tables described in `viewkin.llm.jobs`.
Stages inherit their operators' handling of nulls, empty and long texts, duplicate rows and empty tables. All but
the last preserve the input columns, regardless of their names.

    python corpus_pipeline.py /data/tables /data/shards
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from viewkin.llm import jobs
from viewkin.llm.decontamination import drop_contaminated
from viewkin.llm.documents import pack_row
from viewkin.llm.jaccard import JaccardJoin
from viewkin.llm.mixing import fit_mixture
from viewkin.llm.quality import evaluate_quality
from viewkin.llm.sharding import assign_shards, write_shards
from viewkin.session import build_session
from viewkin.sources.scratch import IterationScratch, materialize, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null and empty texts) or come from a mostly failing source."""
    return (
        evaluate_quality(docs.select(pack_row(docs), "text", "source"), carry=["row"])
        .where("kept")
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates, then release the join index."""
    scratch = IterationScratch(spark)
    with scratch.next():
        jaccard_join = JaccardJoin.of(docs)
    with scratch.next():
        return jaccard_join.deduplicated()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or an entire item shorter than ten words."""
    return drop_contaminated(docs, jobs.read(spark, sf_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample languages that exceed their target weight. Rates are capped at 1 to avoid reintroducing duplicates."""
    return fit_mixture(
        docs,
        jobs.train_language_classifier(spark, sf_dir),
        jobs.LANGUAGE_WEIGHTS,
        max_rate=1.0,
    ).sample()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the `shard` (one of 16 with equal row counts) and `slot` (position in the shard) columns."""
    return assign_shards(docs, jobs.link_related_documents(docs))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_languages),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materializing each result as Parquet and freeing the previous scratch data."""
    docs = jobs.read(spark, sf_dir, "documents")
    scratch = IterationScratch(spark)
    for _, stage in STAGES:
        with scratch.next():
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the shards")
    args, spark = parser.parse_args(), build_session()
    with scratch_scope(spark):
        write_shards(run(spark, args.tables), args.output)


if __name__ == "__main__":
    main()
