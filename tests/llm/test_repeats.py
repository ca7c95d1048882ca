import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    make_document_rows,
    random_text,
)
from tests.support import assert_same_rows
from viewkin.llm import parcels, repeats
from viewkin.llm.repeats import remove_repeats
from viewkin.llm.suffix_array import suffix_array


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.integers(0, 2), max_size=20),
    st.integers(1, 6),
    st.lists(st.integers(0, 300), max_size=5),
)
def test_suffix_array_matches_naive_sort(period, n_repeats, tail):
    text = period * n_repeats + tail + period
    assert suffix_array(np.array(text, int)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def brute_force(doc_rows, min_length):
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in doc_rows}, key=lambda row: (row[0] is None, row[0])
    ):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removed_mask[start : start + min_length] = b"x" * min_length
            seen.add(data[start : start + min_length])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results[doc_id, text] = (
            len(data),
            [match.span() for match in re.finditer(b"x+", removed_mask)],
            kept_bytes,
        )
    return [(row[0], *results[row[:2]]) for row in doc_rows]


def make_corpus():
    """Build rows with duplicates, near-duplicates, random substrings, periodic texts and a widely shared line."""
    rng = random.Random(0)
    passage = random_text("passage", 120)
    texts = [
        passage,
        passage,
        *(replace_words(passage, position) for position in range(0, 120, 17)),
        "a" * 700,
        "ab" * 300,
        "a" * 100,
    ]
    texts += [
        f"{random_text(n, 3)}{passage[rng.randrange(200) :][: rng.randint(95, 130)]}{random_text(-n, 3)}"
        for n in range(60)
    ]
    texts += [
        f"{random_text(n, 9, 'ab')}{random_text('line', 14)}{random_text(n + 99, 9, 'ab')}"
        for n in range(120)
    ]
    texts += [
        random_text("very long", 120_000)[start : start + 300]
        for start in (900, 131_000)
    ]
    rng.shuffle(texts)
    return make_document_rows(texts) + EDGE_CASE_ROWS


def test_remove_repeats_matches_brute_force(spark):
    result_df = remove_repeats(documents(spark, make_corpus()))
    assert_same_rows(
        result_df.select("doc_id", "n_bytes", "removed", "kept_bytes"),
        brute_force(make_corpus(), 100),
    )


@pytest.mark.parametrize("length", [84, 1])
def test_result_is_unchanged_with_hot_anchors_many_blocks_and_small_chunks(
    tight, monkeypatch, length
):
    for name, value in {
        "MAX_PIECES": 2,
        "PIECES_AT_ONCE": 4000,
        "STRETCH": 250,
        "SYMBOLS_AT_ONCE": 300,
    }.items():
        monkeypatch.setattr(repeats, name, value)
    monkeypatch.setattr(parcels, "FAN_OUT", 4)
    doc_rows = [
        row for row in make_corpus() if length > 1 or row[0] not in (9004, 9005)
    ]
    result_df = remove_repeats(documents(tight, doc_rows), length)
    assert_same_rows(
        result_df.select("doc_id", "n_bytes", "removed", "kept_bytes"),
        brute_force(doc_rows, length),
    )


def test_drops_multibyte_characters_split_by_a_removed_span(spark):
    result_df = remove_repeats(
        documents(spark, make_document_rows(["abcdé!", "x abcdè?", None, ""])), 4
    )
    assert_same_rows(
        result_df.select("text", "spans"),
        [("abcdé!", 7), ("x ?", 7), (None, 7), ("", 7)],
    )
