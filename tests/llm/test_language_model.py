import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark import TaskContext

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    tokenize_lowercase,
    make_document_rows,
)
from tests.support import assert_same_rows, rows, create_session
from viewkin.llm import language_model, parcels
from viewkin.llm.language_model import PitmanYorModel, SamplerConfig
from viewkin.llm.seating import sample_table_counts, log_stirling_numbers


def enumerate_seatings(n_customers, discount):
    """Yield every Chinese restaurant process seating as `(table sizes, weight)`.

    The weight includes only the factors for customers who join an existing table.
    """
    if not n_customers:
        yield (), 1.0
        return
    for sizes, weight in enumerate_seatings(n_customers - 1, discount):
        yield (*sizes, 1), weight
        for i, size in enumerate(sizes):
            yield (*sizes[:i], size + 1, *sizes[i + 1 :]), weight * (size - discount)


def test_sampled_table_counts_match_exhaustive_enumeration():
    weights = np.zeros(7)
    for sizes, weight in enumerate_seatings(6, 0.6):
        weights[len(sizes)] += weight * 1.3 ** len(sizes)
    samples = sample_table_counts(
        np.full(50_000, 6), np.full(50_000, 1.3), 0.6, np.random.default_rng(0)
    )
    np.testing.assert_allclose(
        np.bincount(samples) / len(samples), weights / weights.sum(), atol=0.01
    )


@pytest.mark.parametrize("weight", [1e-9, 3.0, 100.0, 5000.0, 1e9])
def test_sampling_approximates_exact_distribution_for_large_counts(weight):
    table_counts = np.arange(1, 1001)
    log_weights = log_stirling_numbers(0.8, 1000)[-1] + table_counts * math.log(weight)
    mean = np.average(table_counts, weights=np.exp(log_weights - log_weights.max()))
    std = (
        np.average(
            (table_counts - mean) ** 2, weights=np.exp(log_weights - log_weights.max())
        )
        ** 0.5
    )
    samples = sample_table_counts(
        np.full(5000, 1000), np.full(5000, weight), 0.8, np.random.default_rng(0)
    )
    assert samples.mean() == pytest.approx(
        mean, rel=0.02
    ) and samples.std() == pytest.approx(std, rel=0.1, abs=0.1)


def test_scores_match_closed_form_without_repeated_ngrams(spark):
    model = PitmanYorModel.fit(
        documents(spark, make_document_rows(["A b"])),
        SamplerConfig(0.5, 1.0, burn_in=0, samples=1),
    )
    # The root context has one table each for a, b and the end token; every other context has one observation.
    p_unknown = 2.5 / 4 / 4
    p_known = 0.5 / 4 + p_unknown
    p_seen = (0.5 + 1.5 * p_known) / 2
    p_unseen = 1.5 * p_known / 2
    expected = {
        "a B": p_seen**3,
        "b a": p_unseen**3,
        "a new": p_seen * (1.5 * p_unknown / 2) * p_known,
        None: p_unseen,
    }
    scores_df = model.score(documents(spark, make_document_rows(expected)))
    assert_same_rows(
        scores_df.select("doc_id", "log10_probability"),
        list(enumerate(map(math.log10, expected.values()))),
    )


def make_markov_texts(seed, count):
    """Yield texts from a Markov chain in which each word has few likely successors."""
    rng = random.Random(seed)
    for _ in range(count):
        word_id = 0
        yield " ".join(
            f"w{(word_id := (3 * word_id + rng.choice([1, 1, 1, 2, 5])) % 20)}"
            for _ in range(rng.randint(1, 40))
        )


def test_multi_block_model_has_exact_counts_and_beats_unigram_baseline(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "BATCH_BYTES", 4000)
    monkeypatch.setattr(parcels, "FAN_OUT", 3)
    train_rows = make_document_rows(make_markov_texts(0, 200)) + EDGE_CASE_ROWS[:3]
    held_out_rows = make_document_rows(make_markov_texts(1, 50), first=1000)
    model = PitmanYorModel.fit(
        documents(spark, train_rows), SamplerConfig(burn_in=1, samples=2)
    )
    doc_rows = held_out_rows + EDGE_CASE_ROWS
    scores = model.score(documents(spark, doc_rows)).collect()

    counts = Counter(
        token
        for _, text, *_ in train_rows
        for token in [*tokenize_lowercase(text), None]
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = [
        (
            row[0],
            len(token_counts),
            sum(map(bool, token_counts)),
            sum(math.log10((count + 1) / smoothed_total) for count in token_counts),
        )
        for row in doc_rows
        for token_counts in [
            [counts[token] for token in [*tokenize_lowercase(row[1]), None]]
        ]
    ]
    assert_same_rows([tuple(row[:4]) for row in scores], expected)
    held_out_scores = [row for row in scores if 1000 <= (row.doc_id or 0) < 2000]
    assert sum(row.log10_probability for row in held_out_scores) > 0.5 * sum(
        row.unigram_log10 for row in held_out_scores
    )
    assert all(
        row.perplexity == pytest.approx(10 ** (-row.log10_probability / row.n_tokens))
        for row in scores
    )


def measure_sweep_cost(docs_df, read_counter):
    """Return the counter increase caused by one extra sweep, and the model fitted with that sweep."""
    readings = [read_counter()]
    for burn_in in (0, 1):
        model = PitmanYorModel.fit(docs_df, SamplerConfig(burn_in=burn_in, samples=1))
        readings.append(read_counter())
    return np.diff(readings, 2).item(), model


def test_sweep_does_not_read_singleton_ngrams(spark):
    rng = random.Random(0)
    texts = [
        " ".join(f"w{rng.randrange(1000)}" for _ in range(1000)) for _ in range(60)
    ]
    # Hadoop's file system statistics do not count vectored reads.
    docs_df = documents(
        create_session(spark, {"parquet.hadoop.vectored.io.enabled": "false"}),
        make_document_rows(texts),
    )
    hadoop_fs = spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem
    bytes_read, model = measure_sweep_cost(
        docs_df,
        lambda: sum(stats.getBytesRead() for stats in hadoop_fs.getAllStatistics()),
    )
    # Nearly every token forms a singleton n-gram, whose key alone takes more than six bytes.
    assert 0 < bytes_read < 3 * model.tokens


def test_sweep_launches_fewer_tasks_than_blocks(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BATCH_BYTES", 600)
    docs_df = documents(
        create_session(spark, {"spark.sql.shuffle.partitions": "30"}),
        make_document_rows(make_markov_texts(0, 200)),
    )
    task_id_rdd = spark.sparkContext.parallelize([0], 1).map(
        lambda _: TaskContext.get().taskAttemptId()
    )
    n_tasks, model = measure_sweep_cost(docs_df, task_id_rdd.first)
    assert 0 < n_tasks < model.blocks.count


def test_predicted_probabilities_sum_to_one(spark):
    model = PitmanYorModel.fit(
        documents(spark, make_document_rows(["a"] * 300 + ["a a a", "", ""])),
        SamplerConfig(burn_in=1, samples=2),
    )
    # With a one-word vocabulary, every text is a sequence of that word and unknown words.
    # Long texts have negligible probability.
    texts = [
        " ".join("ax"[int(bit)] for bit in f"{number:b}"[1:])
        for number in range(1, 2**13)
    ]
    total = sum(
        10**score
        for (score,) in rows(
            model.score(documents(spark, make_document_rows(texts))).select(
                "log10_probability"
            )
        )
    )
    assert 0.9999 < total <= 1 + 1e-9


def test_empty_model_treats_all_tokens_as_unknown(spark):
    scores_df = PitmanYorModel.fit(
        documents(spark, []), SamplerConfig(burn_in=0, samples=1)
    ).score(documents(spark, make_document_rows(["a"])))
    assert rows(scores_df) == [(0, 2, 0, 0.0, 0.0, 1.0)]
