import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    tokenize_lowercase,
    make_document_rows,
    random_text,
)
from tests.support import assert_same_rows, rows, create_df
from viewkin.llm.mixing import DomainClassifier, fit_mixture

DOMAIN_ALPHABETS = {"code": "01", "news": "ab", "spam": "xy"}
EXAMPLES_SCHEMA = "text string, domain string"


@pytest.fixture
def classifier(either):
    examples = [
        (random_text(f"example {n}", 200, alphabet), domain)
        for domain, alphabet in DOMAIN_ALPHABETS.items()
        for n in range(9)
    ]
    return DomainClassifier.fit(
        create_df(either, [*examples, (None, "news"), ("ab", None)], EXAMPLES_SCHEMA),
        max_examples=25,
    )


def make_corpus():
    docs_per_domain = {"code": 40, "news": 200, "spam": 60}
    texts = [
        random_text(n, 10 + n % 50, DOMAIN_ALPHABETS[domain])
        for domain, count in docs_per_domain.items()
        for n in range(count)
    ]
    return make_document_rows(
        [f"{random_text(0, 200, '01')} {random_text(0, 200, 'ab')}", *texts]
    )


def test_sampling_rates_meet_token_targets(either, classifier):
    doc_rows = make_corpus() + [row for row in EDGE_CASE_ROWS if row[0] != 9004]
    mixture = fit_mixture(
        documents(either, doc_rows),
        classifier,
        {"code": 5, "news": 4, "spam": 1, "unheard of": 5},
    )
    plan = mixture.plan().collect()
    assert_same_rows(
        [(row.doc_id, row.n_tokens) for row in plan],
        [(row[0], len(tokenize_lowercase(row[1]))) for row in doc_rows],
    )

    total_tokens = sum(row.n_tokens for row in plan)
    expected_tokens = [
        sum(row.rate * row.n_tokens * row.posteriors[domain] for row in plan)
        for domain in DOMAIN_ALPHABETS
    ]
    np.testing.assert_allclose(
        expected_tokens,
        [0.5 * total_tokens, 0.4 * total_tokens, 0.1 * total_tokens],
        atol=0.001 * total_tokens,
    )
    assert list(mixture.expected_tokens.values()) == pytest.approx(expected_tokens)
    assert all(0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in plan)
    assert sum(row.copies for row in plan) == pytest.approx(
        sum(row.rate for row in plan), rel=0.1
    )

    plan_by_id = {row.doc_id: row for row in plan}
    assert [plan_by_id[n].domain for n in range(1, 301)] == ["code"] * 40 + [
        "news"
    ] * 200 + ["spam"] * 60
    assert 0.2 < plan_by_id[0].posteriors["code"] < 0.8
    assert_same_rows(
        mixture.sample().select("doc_id", "rate"),
        [(row.doc_id, 7) for row in plan for _ in range(row.copies)],
    )


def test_unreachable_targets_clamp_rates_to_bounds(either, classifier):
    mixture = fit_mixture(
        documents(either, make_corpus()[1:]),
        classifier,
        {"code": 1},
        total_tokens=1e6,
        max_rate=2,
    )
    assert set(rows(mixture.plan().selectExpr("domain", "round(rate, 2)"))) == {
        ("code", 2),
        ("news", 0),
        ("spam", 0),
    }


def test_corpus_is_unchanged_without_training_examples(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    assert_same_rows(
        fit_mixture(
            docs_df,
            DomainClassifier.fit(create_df(spark, [], EXAMPLES_SCHEMA)),
            {"en": 1},
        ).sample(),
        rows(docs_df),
    )
