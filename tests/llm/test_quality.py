import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_document_rows, random_text
from tests.support import assert_same_rows, rows
from viewkin.llm import quality
from viewkin.llm.quality import STATISTICS, evaluate_quality


def brute_force_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(windows)
    repeated_positions = {
        start + offset
        for start, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_brute_force_on_edge_case_rows(spark):
    phrase = random_text(1, 8)
    texts = [
        "a " * 8,
        "a " * 9,
        f"{phrase} x {phrase}\ny {phrase.upper()}",
        "l\n\n \nl\nl\r\n \n<#>",
        random_text(2, 400, "a"),
    ]
    doc_rows = make_document_rows(texts) + EDGE_CASE_ROWS
    result_df = evaluate_quality(documents(spark, doc_rows))
    assert_same_rows(
        result_df.select("doc_id", *STATISTICS),
        [(row[0], *brute_force_statistics(row[1] or "")) for row in doc_rows],
    )
    assert result_df.columns.count("kept") == 1 and rows(
        result_df.select("host", "row", "`a.b`").distinct()
    ) == [(7, 7, 7)]


def test_window_hash_collisions_are_not_counted_as_repeats(spark, monkeypatch):
    monkeypatch.setattr(
        quality,
        "_window_hashes",
        lambda words: F.array_repeat(F.lit(0), F.size(words) - 7),
    )
    texts = [
        random_text(0, 50),
        f"{random_text(1, 9)} x {random_text(1, 9)} y {random_text(2, 7)} z {random_text(2, 7)}",
    ]
    result_df = evaluate_quality(documents(spark, make_document_rows(texts)))
    assert_same_rows(result_df.select("doc_id", "n_repeat_words"), [(0, 0), (1, 18)])


def test_each_rule_fails_only_beyond_its_threshold(spark):
    repeated_phrase = f"{random_text(1, 15)} between {random_text(1, 15)} "
    cases = {
        random_text(0, 20): [],
        random_text(0, 19): ["too_short"],
        repeated_phrase + random_text(2, 69): [],
        repeated_phrase + random_text(2, 68): ["repeated_words"],
        random_text(0, 30) + "###": [],
        random_text(0, 30) + "####": ["symbols"],
        random_text(0, 30) + "\nmenu" * 3: [],
        random_text(0, 30) + "\nmenu" * 4: ["repeated_lines"],
        " ".join(map(chr, range(0x4E00, 0x4E20))): ["word_length"],
    }
    result_df = evaluate_quality(
        documents(spark, make_document_rows(cases, source=None))
    )
    assert_same_rows(
        result_df.select("text", "failed_rules", "kept"),
        [(*case, not case[1]) for case in cases.items()],
    )


def test_host_filter_rejects_high_failure_rate_hosts_unless_sample_is_small(either):
    page_counts = {f"host{n}": (20 - n % 4, n % 4) for n in range(30)} | {
        "spam": (10, 90),
        "small": (1, 2),
        None: (1, 9),
    }
    doc_rows = [
        (None, text, "en", host)
        for host, (n_good, n_bad) in page_counts.items()
        for text in [random_text(0, 30)] * n_good + ["junk"] * n_bad
    ]
    passing_df = evaluate_quality(documents(either, doc_rows)).where(
        "size(failed_rules) = 0"
    )
    results_by_host = {row.source: row for row in passing_df.collect()}
    assert {host for host, row in results_by_host.items() if not row.kept} == {"spam"}
    assert (
        0.2 < results_by_host["small"].host_failure_rate < 0.5
        and results_by_host[None].host_failure_rate is None
    )
    assert results_by_host["spam"].host_failure_rate == pytest.approx(0.88, abs=0.02)
