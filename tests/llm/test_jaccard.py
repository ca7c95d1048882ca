import random
from itertools import combinations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    tokenize_lowercase,
    make_document_rows,
    random_text,
)
from tests.support import assert_same_rows, rows
from viewkin.llm import jaccard
from viewkin.llm.jaccard import JaccardJoin


def shingles(text, width):
    words = tokenize_lowercase(text)
    return frozenset(
        tuple(words[pos : pos + width])
        for pos in range(max(1, len(words) - width + 1))
        if words
    )


def brute_force(doc_rows, width, threshold_percent):
    """Return the edges between representative documents, and each row's shingle count and connected component."""
    doc_shingles = [(doc_id, shingles(text, width)) for doc_id, text, *_ in doc_rows]
    representatives = {
        shingle_set: doc_id
        for doc_id, shingle_set in sorted(doc_shingles, key=lambda row: -(row[0] or 0))
        if shingle_set
    }
    edges = []
    components = {shingle_set: {shingle_set} for shingle_set in representatives}
    for x, y in combinations(representatives, 2):
        if 100 * (overlap := len(x & y)) >= threshold_percent * (
            union := len(x) + len(y) - overlap
        ):
            edges.append(
                (*sorted((representatives[x], representatives[y])), overlap / union)
            )
            components.update(
                dict.fromkeys(merged := components[x] | components[y], merged)
            )
    return edges, [
        (
            doc_id,
            len(shingle_set),
            (
                min(map(representatives.get, components[shingle_set]))
                if shingle_set
                else doc_id
            ),
        )
        for doc_id, shingle_set in doc_shingles
    ]


def make_near_duplicate_corpus():
    """Build document rows with near duplicates of many sizes around the threshold, a transitive chain, short texts and a shared footer."""
    rng = random.Random(0)
    texts = [
        "one two",
        "ONE\ttwo",
        "one two three",
        random_text("tie", 14),
        random_text("tie", 12),
    ]
    for size in (8, 14, 25, 60, 150, 400):
        texts += [
            replace_words(
                random_text(size, size),
                *rng.sample(range(size), rng.randint(0, 1 + size // 40)),
            )
            for _ in range(9)
        ]
        texts += [
            random_text(size, size - num_dropped)
            for num_dropped in (1, 2, 3, size // 5)
        ]
    texts += [
        " ".join(random_text("chain", 200).split()[start : start + 100])
        for start in range(0, 100, 9)
    ]
    rng.shuffle(texts)
    return (
        make_document_rows(
            texts
            + [
                f"{random_text('footer', 30)} {random_text(f'own {n}', n)}"
                for n in range(2, 40)
            ]
        )
        + EDGE_CASE_ROWS
    )


@pytest.mark.parametrize("boundary", [0, 57, 1000])
def test_edges_match_brute_force_regardless_of_boundary(spark, boundary):
    edges, _ = brute_force(make_near_duplicate_corpus(), 5, 80)
    assert any(similarity == 0.8 for *_, similarity in edges)
    assert_same_rows(
        JaccardJoin.of(
            documents(spark, make_near_duplicate_corpus()), boundary=boundary
        ).links(),
        edges,
    )


def test_components_match_brute_force_and_deduplicate_to_one_row_each(
    tight, monkeypatch
):
    monkeypatch.setattr(jaccard, "TILE_SETS", 3)
    docs_df, (_, components) = documents(
        tight, make_near_duplicate_corpus()
    ), brute_force(make_near_duplicate_corpus(), 5, 80)
    join = JaccardJoin.of(docs_df, boundary=20)
    assert_same_rows(join.components(), components)
    retained_ids = {
        doc_id for doc_id, _, component in components if doc_id == component
    }
    assert_same_rows(
        join.deduplicated(),
        [row for row in set(rows(docs_df)) if row[0] in retained_ids],
    )


def test_selects_subset_join_for_small_sets_of_frequent_words(spark):
    rng = random.Random(1)
    doc_rows = make_document_rows(
        " ".join(rng.sample("abcdefghijklmnopqrstuvwx", rng.choice([1, 2, 4, 4, 4, 4])))
        for _ in range(1200)
    )
    edges, components = brute_force(doc_rows, 1, 50)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(jaccard, "KEY_COST", 2)
        join = JaccardJoin.of(documents(spark, doc_rows), width=1, percent=50)
    assert join.boundary == 4
    assert_same_rows(join.links(), edges)
    assert {row.representative for row in join.members().collect()} >= {
        vertex for edge in edges for vertex in edge[:2]
    }


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []
    original_verified = JaccardJoin._verified

    def count_and_verify(join, pairs_df):
        candidate_counts.append(pairs_df.distinct().count())
        return original_verified(join, pairs_df)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    doc_rows = make_document_rows(
        replace_words(random_text(0, 300), n % 300, n // 300) for n in range(900)
    )
    assert rows(
        JaccardJoin.of(documents(spark, doc_rows))
        .components()
        .select("component_id")
        .distinct()
    ) == [(0,)]
    assert sum(candidate_counts) < 20 * len(doc_rows)
