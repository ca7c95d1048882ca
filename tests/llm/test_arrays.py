"""Tests for word hashing and batched shuffles."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import tokenize_lowercase
from viewkin.llm.arrays import (
    WHITESPACE_TOKEN_TABLE,
    factorize_hashes,
    merge_spans,
    slice_by_bytes,
    split_words,
)
from viewkin.llm.parcels import (
    PARCELS,
    Blocks,
    route_messages,
    serialize_records,
    per_block,
    records,
    send,
    deserialize_records,
)


@given(st.lists(st.text("aAb \n\x00é", max_size=30), min_size=1))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(pa.array(["skipped", *texts])[1:], WHITESPACE_TOKEN_TABLE)
    expected = [word for text in texts for word in tokenize_lowercase(text)]
    assert words.strings().to_pylist() == expected
    assert words.counts().tolist() == [len(tokenize_lowercase(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 5))))
def test_merge_spans_returns_maximal_intervals(spans):
    covered = {pos for start, length in spans for pos in range(start, start + length)}
    starts, ends = merge_spans(
        np.array([start for start, _ in spans]), np.array([sum(span) for span in spans])
    )
    assert starts.tolist() == sorted(pos for pos in covered if pos - 1 not in covered)
    assert ends.tolist() == sorted(pos + 1 for pos in covered if pos + 1 not in covered)


def test_slice_by_bytes_covers_all_texts_without_splitting_any():
    assert list(slice_by_bytes(pa.array(["", "a" * 25, "b", "c", "d" * 9]), 10)) == [
        slice(0, 2),
        slice(2, 4),
        slice(4, 5),
    ]


@given(
    st.lists(
        st.integers(0, 9)
        | st.integers(2**64 - 9, 2**64 - 1)
        | st.integers(0, 2**64 - 1)
    )
)
def test_factorize_hashes_compares_all_64_bits(hashes):
    unique_hashes, inverse = factorize_hashes(np.array(hashes, np.uint64))
    assert unique_hashes.tolist() == sorted(set(hashes))
    assert unique_hashes[inverse].tolist() == hashes


@given(
    st.lists(
        st.lists(
            st.tuples(
                st.integers(0, 2**64 - 1),
                st.integers(-(2**63), 2**63 - 1),
                st.booleans(),
                st.floats(),
            )
        ),
        min_size=1,
    )
)
def test_column_serialization_round_trips_with_mixed_byte_widths(chunks):
    dtype = np.dtype([("key", "u8"), ("count", "i8"), ("flag", "?"), ("weight", "f8")])
    tables = [np.array(chunk, dtype) for chunk in chunks]
    deserialized = deserialize_records(
        *(
            serialize_records({name: table[name] for name in dtype.names})
            for table in tables
        )
    )
    assert records(**deserialized).tobytes() == np.concatenate(tables).tobytes()


@given(st.lists(st.integers(0, 9)), st.integers(1, 12))
def test_send_partitions_columns_by_destination(destinations, fan_out):
    messages = send(
        "places",
        {"to": np.array(destinations, np.int32), "place": np.arange(len(destinations))},
        fan_out,
    ).to_pylist()
    received = [
        (row["block"], idx)
        for row in messages
        for idx in deserialize_records(row["data"])["place"]
    ]
    assert received == sorted(
        (block % fan_out, idx) for idx, block in enumerate(destinations)
    )


def test_record_serialization_round_trips():
    for length in (0, 5):
        table = records(
            key=np.arange(length, dtype=np.uint64),
            flag=True,
            samples=np.ones((length, 3)),
        )
        assert np.array_equal(deserialize_records(serialize_records(table)), table)


def test_route_messages_delivers_all_records_with_partial_aggregation(spark):
    blocks = Blocks(count=20, fan_out=3)

    def scatter(batches):
        for _ in (row for batch in batches for row in range(len(batch))):
            yield send(
                "counts",
                records(to=np.arange(20, dtype=np.int32), count=1),
                blocks.fan_out,
            )

    def combine(counts):
        totals = np.bincount(counts["to"], counts["count"]).astype(np.int64)
        return records(
            to=np.flatnonzero(totals).astype(np.int32), count=totals[totals > 0]
        )

    def emit_counts(block, counts):
        yield pa.record_batch(
            {
                "block": [block] * len(counts),
                "to": np.int64(counts["to"]),
                "n": counts["count"].copy(),
            }
        )

    messages_df = spark.range(100).mapInArrow(scatter, PARCELS)
    received = per_block(
        blocks,
        emit_counts,
        route_messages(blocks, messages_df, combine),
        schema="block long, to long, n long",
    ).collect()
    assert Counter(
        row.block for row in received for _ in range(row.n) if row.to == row.block
    ) == dict.fromkeys(range(20), 100)
    assert len(received) <= 3 * 20
