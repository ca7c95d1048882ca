import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_document_rows, random_text
from tests.support import create_df
from viewkin.llm.lexicon import LETTERS_PER_EDIT, Lexicon
from viewkin.llm.toxicity import ToxicityModel

EXAMPLES_SCHEMA = "text string, toxic int"


def prefix_edit_distances(term, word):
    row = list(range(len(word) + 1))
    for i, term_char in enumerate(term, 1):
        prev_row, row = row, [i]
        for j, word_char in enumerate(word):
            row.append(
                min(
                    prev_row[j] + (term_char != word_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.tuples(st.text("abé", min_size=1, max_size=12), st.sampled_from(["", "*"])),
        max_size=6,
    ),
    st.lists(st.text("abéx", min_size=1, max_size=40), max_size=20),
    st.integers(0, 2),
)
def test_trie_nearest_term_matches_brute_force(terms, words, max_edits):
    words += [term[:3] + "x" + term[4:] + "b" * (len(term) // 10) for term, _ in terms]
    term_ids, edit_counts = Lexicon(["".join(term) for term in terms], max_edits).match(
        words
    )
    for word, term_id, n_edits in zip(words, term_ids, edit_counts):
        distances = [
            (prefix_edit_distances(term, word), term, wildcard)
            for term, wildcard in terms
        ]
        candidates = [
            (distance, index)
            for index, (row, term, wildcard) in enumerate(distances)
            if (distance := min(row) if wildcard else row[-1])
            <= min(max_edits, len(term) // LETTERS_PER_EDIT)
        ]
        assert (n_edits, term_id) == min(candidates) if candidates else term_id == -1


def make_labelled_examples(seed, count):
    """Yield synthetic `(text, toxic)` examples.

    Toxic texts contain invented insults. Any text may contain a harmless word that is one edit from an insult.
    """
    rng = random.Random(seed)
    for i in range(count):
        words = random_text(f"{seed} {i}", 40).split() + ["grumble"] * (i % 3 == 0)
        insults = ["blorfhead", "grumple", f"snark{random_text(i, 1)}"]
        words += rng.choices(insults, k=3) if i % 5 == 0 else []
        rng.shuffle(words)
        yield " ".join(words), int(i % 5 == 0)


def test_learned_terms_classify_held_out_texts_despite_misspellings(spark):
    examples = [
        *make_labelled_examples(0, 400),
        (None, 1),
        ("", 0),
        ("blorfhead", None),
        *[(random_text("copied", 30), 1)] * 50,
    ]
    model = ToxicityModel.fit(create_df(spark, examples, EXAMPLES_SCHEMA))
    assert {"blorfhead", "grumple", "snark*"} <= set(model.terms) and not set(
        random_text("copied", 30).split()
    ) & set(model.terms)

    held_out = [
        *make_labelled_examples(1, 100),
        ("bl0rfhead, BLORF*EAD!", 1),
        ("blorfhad and blorfheead", 1),
        ("grumble grumble", 0),
    ]
    doc_rows = make_document_rows(text for text, _ in held_out) + EDGE_CASE_ROWS
    scored_rows = model.score(documents(spark, doc_rows)).collect()
    assert len(scored_rows) == len(doc_rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert {row.doc_id for row in scored_rows if row.score >= 0.5} == {
        n for n, (_, toxic) in enumerate(held_out) if toxic
    }


def test_quotes_and_reported_speech_score_lower_than_direct_abuse(spark):
    model = ToxicityModel.fit(
        create_df(spark, [], EXAMPLES_SCHEMA), known_terms=["blorfhead"]
    )
    texts = [
        "you blorfhead",
        '"Fine." What a blorfhead',
        "they called it a blorfhead",
        "the word “blorfhead” is rude",
        "fine",
    ]
    scored_rows = (
        model.score(documents(spark, make_document_rows(texts)).coalesce(1))
        .orderBy("doc_id")
        .collect()
    )
    assert [
        match.context for row in scored_rows for match in row.matches
    ] == pytest.approx([1.5, 1.0, 0.5, 0.1])
    assert all(
        higher.score > lower.score
        for higher, lower in zip(scored_rows, scored_rows[1:])
    )
    assert scored_rows[0].score > 0.5 > scored_rows[3].score
