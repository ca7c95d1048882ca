"""Resample a corpus to match target domain weights, with domains learned from labelled examples.

A naive Bayes classifier, fitted to a labelled table, gives each document a posterior over the domains.
A document with sampling rate r adds r * tokens * posterior to the expected token count of each domain. The
rates are fitted by projected gradient descent on the squared error between those counts and the targets.
Everything runs in Spark SQL; each iteration collects only one total per domain to the driver.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewkin.functions.hashing import uniform_hash
from viewkin.llm.documents import (
    KEY_COLUMNS,
    attach,
    deterministic_sample,
    pack_row,
    unpack_row,
    text_or_empty,
    select_with_key,
    split_on_whitespace,
)
from viewkin.operators.joins import lookup_join
from viewkin.sources.scratch import (
    Measured,
    IterationScratch,
    materialize,
    materialize_with_stats,
)

log = logging.getLogger(__name__)

# Words are not independent, so cap the effective word count to avoid overconfident posteriors on mixed-domain text.
EVIDENCE_WORDS = 8

SMOOTHING = 0.5


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes over hashed words. `weights` holds `(feature, log_likelihoods)`."""

    domains: list[str]
    log_priors: list[float]
    weights: Measured
    features: int

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        max_examples: int = 10_000,
        num_features: int = 1 << 16,
    ) -> "DomainClassifier":
        """Fit to at most `max_examples` distinct texts of `examples (text, domain)`. Null domains are skipped."""
        labelled_df = examples.select(
            text_or_empty().alias("text"), F.col("domain").cast("string")
        ).dropna()
        sample_df = materialize(deterministic_sample(labelled_df, max_examples))
        domain_counts = sorted(
            sample_df.groupBy("domain")
            .agg(F.count("*"), F.sum(F.size(split_on_whitespace(F.col("text")))))
            .collect()
        )
        words_df = sample_df.select(
            "domain", F.explode(split_on_whitespace(F.col("text"))).alias("word")
        )
        log_likelihoods = [
            F.log(
                (F.count_if(F.col("domain") == domain) + SMOOTHING)
                / (num_tokens + SMOOTHING * num_features)
            )
            for domain, _, num_tokens in domain_counts
        ]
        weights_df = words_df.groupBy(_hash_feature(num_features)).agg(
            _to_double_array(log_likelihoods).alias("log_likelihoods")
        )
        return cls(
            [row[0] for row in domain_counts],
            [math.log(row[1]) for row in domain_counts],
            materialize_with_stats(weights_df),
            num_features,
        )

    def posteriors(self, docs: DataFrame) -> DataFrame:
        """Return `KEY_COLUMNS`, the row count `rows`, `n_tokens` and the domain `posterior` of each distinct document."""
        words_df = select_with_key(docs, text_or_empty().alias("text")).select(
            *KEY_COLUMNS,
            F.posexplode_outer(split_on_whitespace(F.col("text"))).alias(
                "place", "word"
            ),
        )
        weighted_df = lookup_join(
            words_df.select(*KEY_COLUMNS, "place", _hash_feature(self.features)),
            self.weights,
            "feature",
            "left",
        )
        log_likelihood_sums = [
            F.sum(F.coalesce(F.col("log_likelihoods")[i], F.lit(0.0)))
            for i in range(len(self.domains))
        ]
        aggregated_df = weighted_df.groupBy(KEY_COLUMNS).agg(
            F.expr("count_if(coalesce(place, 0) = 0) AS rows"),
            F.count("place").alias("words"),
            _to_double_array(log_likelihood_sums).alias("sums"),
        )
        n_tokens = F.expr("words DIV rows")
        scale = F.least(n_tokens, F.lit(EVIDENCE_WORDS)) / F.greatest("words", F.lit(1))
        logits = _to_double_array(
            [
                F.col("sums")[i] * scale + log_prior
                for i, log_prior in enumerate(self.log_priors)
            ]
        )
        return (
            aggregated_df.withColumns({"n_tokens": n_tokens, "logits": logits})
            .withColumn(
                "odds",
                F.expr("transform(logits, logit -> exp(logit - array_max(logits)))"),
            )
            .withColumn(
                "posterior",
                F.expr(
                    "transform(odds, own -> own / aggregate(odds, 0D, (a, b) -> a + b))"
                ),
            )
            .select(*KEY_COLUMNS, "rows", "n_tokens", "posterior")
        )


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the target and expected token counts per domain."""

    docs: DataFrame
    rates: Measured
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]

    def plan(self, seed: int = 0) -> DataFrame:
        """Return the documents with `n_tokens`, a `posteriors` map, the most likely `domain`, `rate` and `copies`.

        `copies` is the rate rounded up or down by a hash of the document, so its expected value is the rate.
        These columns overwrite input columns of the same name.
        """
        domains = F.array(*map(F.lit, self.target_tokens)).cast("array<string>")
        predicted_domain = F.get(
            domains, F.expr("int(array_position(posterior, array_max(posterior))) - 1")
        )
        domain_columns = {
            "posteriors": F.map_from_arrays(domains, "posterior"),
            "domain": predicted_domain,
        }
        return unpack_row(
            self._drawn(seed).withColumns(domain_columns),
            "n_tokens",
            "posteriors",
            "domain",
            "rate",
            "copies",
        )

    def sample(self, seed: int = 0) -> DataFrame:
        """Return the resampled corpus: each input row, unchanged, repeated `copies` times (see `plan`)."""
        return (
            self._drawn(seed)
            .select("row", F.explode(F.array_repeat(F.lit(0), "copies")))
            .select("row.*")
        )

    def _drawn(self, seed: int) -> DataFrame:
        docs_with_rates = attach(
            select_with_key(self.docs, pack_row(self.docs), F.lit(seed).alias("seed")),
            self.rates,
        )
        return docs_with_rates.withColumn(
            "copies",
            F.ceil(F.col("rate") - uniform_hash(*KEY_COLUMNS, "seed")).cast("int"),
        )


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 0.001,
    max_iterations: int = 100,
) -> Mixture:
    """Fit a sampling rate between 0 and `max_rate` per document, so that the domains' token shares match `weights`.

    Tokens are whitespace-separated words. `total_tokens` defaults to the corpus size, reduced if a domain
    cannot supply its share at `max_rate`. Fitting stops when every domain is within `tolerance` times the
    total of its target, or when progress stalls because the targets are infeasible.

    Domains missing from `weights` get a target of zero. Weights of domains unknown to the classifier are
    redistributed among the rest; if no weight remains, the corpus is unchanged. Null and empty texts have no
    tokens and use the prior as their posterior. Duplicate rows are each counted and get the same rate and
    copies. Ties for the most likely domain are broken by name. Empty input gives an empty mixture.
    """
    if max_rate <= 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError(
            "The highest rate must be positive, and no weight may be negative"
        )
    domains = classifier.domains
    token_sum_exprs = {
        f"tokens{i}": f"sum(rows * n_tokens * rate * posterior[{i}])"
        for i in range(len(domains))
    }
    scratch = IterationScratch(docs.sparkSession)

    def materialize_rates(df: DataFrame, rate: Column) -> tuple[Measured, list[float]]:
        with scratch.next():
            materialized = materialize_with_stats(
                df.withColumn(
                    "rate", F.least(F.greatest(rate, F.lit(0.0)), F.lit(max_rate))
                ),
                **token_sum_exprs,
            )
        return materialized, [
            materialized.totals[name] or 0.0 for name in token_sum_exprs
        ]

    rates, expected = materialize_rates(classifier.posteriors(docs), F.lit(1.0))
    available_tokens = [tokens / min(1.0, max_rate) for tokens in expected]
    targets = _compute_token_targets(
        [weights.get(domain, 0.0) for domain in domains],
        available_tokens,
        total_tokens,
        max_rate,
    )
    for _ in range(max_iterations):
        if _max_abs_difference(expected, targets) <= tolerance * sum(targets):
            break
        # Normalise each domain's error by its available tokens, and each rate's gradient by the document's tokens.
        # This bounds the curvature by 1, so a step size of 1 never overshoots.
        errors = [
            (current - target) / available if available else 0.0
            for current, target, available in zip(expected, targets, available_tokens)
        ]
        gradient = sum(F.col("posterior")[i] * error for i, error in enumerate(errors))
        previous_expected = expected
        rates, expected = materialize_rates(rates.df, F.col("rate") - gradient)
        if (
            _max_abs_difference(expected, previous_expected)
            <= _max_abs_difference(expected, targets) / 100
        ):
            break
    log.info("Tokens of %s: aimed at %s, expecting %s", domains, targets, expected)
    return Mixture(
        docs, rates, dict(zip(domains, targets)), dict(zip(domains, expected))
    )


def _compute_token_targets(
    weights: list[float],
    available_tokens: list[float],
    total_tokens: float | None,
    max_rate: float,
) -> list[float]:
    if not sum(weights):
        return available_tokens
    shares = [weight / sum(weights) for weight in weights]
    if total_tokens is None:
        total_tokens = min(
            sum(available_tokens),
            *(
                max_rate * available / share
                for available, share in zip(available_tokens, shares)
                if share
            ),
        )
    return [total_tokens * share for share in shares]


def _max_abs_difference(left: Sequence[float], right: Sequence[float]) -> float:
    return max((abs(a - b) for a, b in zip(left, right)), default=0.0)


def _hash_feature(num_features: int) -> Column:
    return F.pmod(F.xxhash64("word"), F.lit(num_features)).alias("feature")


def _to_double_array(values: Sequence[Column]) -> Column:
    return F.array(*values).cast("array<double>")
