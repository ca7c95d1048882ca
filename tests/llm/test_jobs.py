"""Test the jobs against their reference SQL and on empty tables, and test the pipeline end to end."""

import hashlib
import re
import zlib
from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from tests.llm import test_repeats, test_sharding
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    make_document_rows,
    random_text,
    write_tables,
)
from tests.support import assert_same_rows, connect_duckdb, rows, written_plans
from viewkin.llm import jobs
from viewkin.sources.scratch import materialize, scratch_scope

NATIVE_JOBS = [jobs.shard_assignment, jobs.mixture_rates, jobs.quality_verdicts]
JOBS = [
    *NATIVE_JOBS,
    jobs.toxicity_scores,
    jobs.language_model_scores,
    jobs.secret_findings,
    jobs.near_duplicate_groups,
    jobs.pseudonymized_texts,
    jobs.repeated_passages,
    jobs.benchmark_leaks,
]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.near_duplicate_groups, jobs.NEAR_DUPLICATE_GROUPS_SQL),
        (jobs.quality_verdicts, jobs.TEXT_STATISTICS_SQL),
        (jobs.benchmark_leaks, jobs.BENCHMARK_LEAKS_SQL),
    ],
    ids=["near_duplicate_groups", "quality_verdicts", "benchmark_leaks"],
)
def test_job_matches_reference_sql(spark, data_root, job, sql):
    expected = connect_duckdb(data_root / "sf0.001").sql(sql)
    assert_same_rows(
        job(spark, data_root / "sf0.001").select(expected.columns), expected.fetchall()
    )


@pytest.fixture
def texts(data_root):
    return (
        connect_duckdb(data_root / "sf0.01")
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )


def test_repeated_passages_match_brute_force(spark, data_root, texts):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in test_repeats.brute_force(texts, 100)
    ]
    assert_same_rows(jobs.repeated_passages(spark, data_root / "sf0.01"), expected)


def test_plaintext_secrets_are_counted_and_included_in_spans(spark, data_root, texts):
    rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    findings = {
        row.doc_id: row
        for row in jobs.secret_findings(spark, data_root / "sf0.01").collect()
    }
    for doc_id, text in texts:
        matches = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        )
        spans = [span for *_, span in matches]
        counts = [
            sum(match[1] == rule_index for match in matches) for rule_index in range(3)
        ]
        assert findings[doc_id][1:5] == (
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert set(spans) <= set(findings[doc_id].spans.split(","))


def test_valid_pii_is_replaced_and_other_texts_are_unchanged(spark, data_root, texts):
    def passes_luhn(digits):
        return (
            sum(
                sum(divmod(int(digit) * (2 - i % 2), 10))
                for i, digit in enumerate(digits)
            )
            % 10
            == 0
        )

    pseudonymized = dict(
        rows(
            jobs.pseudonymized_texts(spark, data_root / "sf0.01").select(
                "doc_id", "text"
            )
        )
    )
    for doc_id, text in texts:
        pii_values = re.findall(
            r"\S+@\S+\.com|\(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b", text
        )
        pii_values += filter(passes_luhn, re.findall(r"\b\d{16}\b", text))
        assert (pseudonymized[doc_id] != text) == bool(pii_values) and not [
            value for value in pii_values if value in pseudonymized[doc_id]
        ]


def test_shards_are_balanced_and_colocate_duplicate_texts(spark, data_root, texts):
    assignments = jobs.shard_assignment(spark, data_root / "sf0.01").collect()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for doc_id, text in texts
    ]
    assert_same_rows([row[:4] for row in assignments], expected)
    test_sharding.assert_balanced_and_contiguous(assignments, 16)
    assert len({(row.text_crc32, row.shard) for row in assignments}) == len(
        {text for _, text in texts}
    )


@pytest.mark.parametrize("job", NATIVE_JOBS)
def test_native_job_plans_have_no_python_operators(spark, data_root, job):
    with written_plans() as plans:
        assert materialize(job(spark, data_root / "sf0.001")).count() == 200
    assert len(plans) > 1
    assert not [
        keyword
        for plan in plans
        for keyword in ("Python", "Pandas", "Arrow", "RDD", "Cartesian")
        if keyword in plan
    ]


def test_empty_tables_return_empty_results(spark, tmp_path):
    tables_dir = write_tables(tmp_path, [])

    def count_output_rows(job):
        with scratch_scope(spark):
            return len(job(spark.newSession(), tables_dir).collect())

    with ThreadPoolExecutor(4) as pool:
        assert set(pool.map(count_output_rows, [corpus_pipeline.run, *JOBS])) == {0}


def test_held_out_labels_do_not_leak_into_toxicity_model(spark, tmp_path):
    # Synthetic insults: one is labelled toxic only in the held-out set, the other only in the training set.
    held_out = [zlib.crc32(str(n).encode()) % 5 == 0 for n in range(200)]
    texts = [
        random_text(n, 20)
        + (" blorfhead" if is_held_out else " grumple") * 2 * (n % 4 == 0)
        for n, is_held_out in enumerate(held_out)
    ]
    tables_dir = write_tables(
        tmp_path,
        make_document_rows(texts),
        [(n, 1, int(n % 4 == 0)) for n in range(200)],
    )
    expected = [
        (n, is_held_out, int(n % 4 == 0 and not is_held_out))
        for n, is_held_out in enumerate(held_out)
    ]
    assert_same_rows(
        jobs.toxicity_scores(spark, tables_dir).select(
            "doc_id", "held_out", "predicted"
        ),
        expected,
    )


def test_each_pipeline_stage_takes_effect_and_handles_edge_case_rows(spark, tmp_path):
    question = random_text("question", 12)
    english_texts = [random_text(n, 100) for n in range(40)]
    bad_texts = [
        "junk " * 50,
        english_texts[0],
        replace_words(english_texts[1], 50),
        f"{random_text('leak', 80)} {question}",
    ]
    clean_rows = make_document_rows(english_texts) + make_document_rows(
        (random_text(n, 100, "xyz") for n in range(20)), "de", first=40
    )
    all_rows = clean_rows + make_document_rows(bad_texts, first=100) + EDGE_CASE_ROWS
    tables_dir = write_tables(
        tmp_path, all_rows, [(n, 1, 0) for n in range(60)], [(1, question)]
    )

    docs_df, ids_by_stage = documents(spark, all_rows), {}
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, tables_dir))
        ids_by_stage[name] = sorted((row.doc_id for row in docs_df.collect()), key=str)

    clean_ids = [*range(60), None, 9004, 9005, 9005, -9006]
    assert ids_by_stage["quality"] == sorted([*clean_ids, 9005, 101, 102, 103], key=str)
    assert ids_by_stage["near_duplicates"] == sorted([*clean_ids, 103], key=str)
    assert ids_by_stage["decontamination"] == sorted(clean_ids, key=str)
    assert set(range(40, 60)) <= set(ids_by_stage["mixing"]) < set(clean_ids)
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"] and docs_df.columns == [
        *columns,
        "shard",
        "slot",
    ]
    assert {row[4:-2] for row in rows(docs_df)} == {(7,) * len(CONFLICTING_COLUMNS)}
