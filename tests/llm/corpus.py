"""Synthetic test documents and the edge-case rows that every operator must handle."""

import random
import re
import string

from pyspark.sql import functions as F

from tests.support import create_df, write_parquet

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "key",
    "set",
    "size",
    "spans",
    "found",
    "block",
    "host",
    "label",
    "rate",
    "kept",
    "a.b",
)

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed, num_words, alphabet="abcdefgh"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def replace_words(text, *positions):
    """Return the text with the words at the given positions replaced by new tokens."""
    return " ".join(
        f"new{positions}{idx}".replace(" ", "") if idx in positions else word
        for idx, word in enumerate(text.split())
    )


def tokenize_lowercase(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(_TO_LOWER))


# Covers nulls in every column; empty, whitespace-only and very long texts; a duplicate row; and a duplicate id.
EDGE_CASE_ROWS = [
    (9001, None, None, None),
    (9002, "", "en", "odd"),
    (9003, " \t\r\n\x0b\x0c", "en", None),
    (None, random_text("no id", 40), "en", "odd"),
    (9004, random_text("very long", 120_000), None, "odd"),
    (9005, random_text("twice", 30), "en", "odd"),
    (9005, random_text("twice", 30), "en", "odd"),
    (9005, random_text("same id", 30), "en", "odd"),
    (
        -9006,
        "ÉCOLE école x \x00 \U0001f9e6 " + random_text("wide", 30, "äßж語\U0001f9e6"),
        "fr",
        "odd",
    ),
]


def make_document_rows(texts, lang="en", source="web", first=0):
    return [(doc_id, text, lang, source) for doc_id, text in enumerate(texts, first)]


def documents(spark, rows):
    """Create a multi-partition DataFrame from the rows, with `CONFLICTING_COLUMNS` added."""
    return (
        create_df(spark, rows, DOCUMENTS_SCHEMA)
        .repartition(3, "text")
        .select("*", *(F.lit(7).alias(name) for name in CONFLICTING_COLUMNS))
    )


def write_tables(directory, docs, labels=(), benchmark=()):
    write_parquet(directory / "documents.parquet", docs, DOCUMENTS_SCHEMA)
    write_parquet(
        directory / "labels.parquet", labels, "doc_id bigint, quality int, toxic int"
    )
    write_parquet(
        directory / "benchmark.parquet", benchmark, "item_id bigint, text string"
    )
    return str(directory)
