import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    tokenize_lowercase,
    make_document_rows,
    random_text,
)
from tests.support import assert_same_rows, rows, create_df
from viewkin.llm import decontamination
from viewkin.llm.arrays import ALPHANUMERIC_TOKEN_TABLE, split_words
from viewkin.llm.decontamination import (
    remove_leaked_spans,
    drop_contaminated,
    find_leaks,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
QUESTION = random_text("question", 14)
BENCHMARK = [
    (9, QUESTION),
    (9, QUESTION),
    (10, f"so {QUESTION}"),
    (2, "Short, Étude"),
    (3, None),
    (4, "?!"),
    (None, "lost id"),
]


def brute_force_leaks(text):
    words = tokenize_lowercase(text, WORD_PATTERN)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in BENCHMARK:
        item_words = tokenize_lowercase(item_text, WORD_PATTERN)
        width = min(10, len(item_words))
        ngrams = {
            tuple(item_words[pos : pos + width])
            for pos in range(len(item_words) - width + 1)
            if item_words
        }
        for pos in (
            pos
            for pos in range(len(words))
            if tuple(words[pos : pos + width]) in ngrams
        ):
            matched_positions.update(range(pos, pos + width))
            matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.mark.parametrize("block_bytes", [10**6, 200])
def test_leaks_match_brute_force_regardless_of_block_size(spark, block_bytes):
    words = QUESTION.split()
    texts = [
        f"Before. {QUESTION.upper().replace(' ', ', ')}! short ÉTUDE after",
        *(" ".join(part) for part in (words[:9], words[9:], words[4:])),
        "short étude, lost_id lost id",
    ]
    doc_rows = make_document_rows(texts) + EDGE_CASE_ROWS
    leaks_df = find_leaks(
        documents(spark, doc_rows).coalesce(1),
        create_df(spark, BENCHMARK, BENCHMARK_SCHEMA),
        block_bytes=block_bytes,
    )
    expected = [(row[0], *brute_force_leaks(row[1])) for row in doc_rows]
    assert_same_rows(
        leaks_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected
    )
    assert expected[0][2:] == (16, ["10", "2", "9"])


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "window_hashes",
        lambda hashes, width: np.zeros_like(hashes[width - 1 :]),
    )
    index = decontamination._build_benchmark_index(
        pa.table({"item_id": ["1"], "text": ["b c"]}), 10
    )
    words = split_words(pa.array(["a b", "c a b, c"]), ALPHANUMERIC_TOKEN_TABLE)
    assert list(decontamination._iter_verified_matches(index, words)) == [
        (1, 4, 8, {"1"})
    ]


def test_ngram_frequent_on_both_sides_avoids_join_explosion(spark):
    # A pairwise join of the 100,000 occurrences on each side would require ten billion comparisons.
    benchmark_df = create_df(
        spark, [(item_id, "0 " * 109) for item_id in range(1000)], BENCHMARK_SCHEMA
    )
    result = find_leaks(
        documents(spark, make_document_rows(["clean " + "0, " * 100_009])), benchmark_df
    ).first()
    assert (result.n_words, result.n_hit, len(result.spans)) == (100_010, 100_009, 1)
    assert result.item_ids == sorted(map(str, range(1000)))


def test_removes_only_contaminated_spans_or_documents(spark):
    docs_df = documents(
        spark, make_document_rows([f"é {QUESTION}; mid lost id", "clean", None, ""])
    )
    benchmark_df = create_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
    cleaned_df = remove_leaked_spans(docs_df, benchmark_df)
    assert cleaned_df.columns == docs_df.columns
    assert_same_rows(
        cleaned_df.select("doc_id", "text"),
        list(enumerate(["é ; mid ", "clean", None, ""])),
    )
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df), rows(docs_df.where("doc_id > 0"))
    )
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 4
