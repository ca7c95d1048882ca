"""Lexicon-based toxicity scoring with fuzzy matching and context-aware weighting.

The lexicon is learned: its terms are the words and stems that occur far more often in labelled toxic texts
than in non-toxic ones. A match is weighted up when it addresses someone, and down when it is quoted or reported
speech. A logistic regression then scores the matches, with separate weights for exact and fuzzy matches of each
term, so that a term within a small edit distance of ordinary words only counts when matched exactly.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewkin.llm.arrays import (
    TokenizedTexts,
    run_start_mask,
    lists,
    slice_by_bytes,
    split_words,
    make_translation_table,
)
from viewkin.llm.documents import annotate, deterministic_sample, text_or_empty
from viewkin.llm.lexicon import MAX_TERM_LENGTH, STEM_WILDCARD, Lexicon, validate_terms
from viewkin.sources.scratch import materialize, materialize_with_stats

log = logging.getLogger(__name__)

# Cue words for direct address and for reported speech, in English, German, French and Spanish.
SECOND_PERSON_WORDS = (
    "you",
    "your",
    "yourself",
    "du",
    "dich",
    "dein",
    "tu",
    "toi",
    "vous",
    "tú",
    "eres",
    "usted",
)
REPORTED_SPEECH_WORDS = (
    "said",
    "says",
    "called",
    "wrote",
    "quoted",
    "word",
    "term",
    "sagte",
    "nannte",
    "wort",
    "dit",
    "mot",
    "dijo",
)

# Bytes of text per batch. The distinct words of a batch are looked up in the trie together.
BATCH_BYTES = 6 * 1024 * 1024

STEM_LENGTHS = (4, 8)

# Match counts in longer texts are normalized to this many words. Otherwise chance matches would flag any long text.
PAGE_WORDS = 1000

# Priors: the weight of a term, the fraction of that weight given to fuzzy matches, and the intercept in log-odds.
# With these values, a single match only makes a text toxic if it addresses someone.
PRIOR_WEIGHT = 3.0
MISSPELT_SHARE = 0.8
PRIOR_LOG_ODDS = -2.5
PRIOR_PRECISION = 0.1

_QUOTE = '"'
_TOKEN_TABLE = make_translation_table(rb'[^a-z0-9"*\x80-\xFF]')
_EVIDENCE_SCHEMA = "length double, features array<int>, evidence array<double>"
_MATCHES_SCHEMA = (
    "array<struct<word: string, term: string, edits: int, context: double>>"
)


@dataclass(frozen=True)
class ContextRules:
    """Multipliers applied to a match's weight when a cue occurs within `window` words on either side."""

    window: int = 6
    addressed: float = 1.5
    reported: float = 0.5
    quoted: float = 0.2

    def scores(self, tokens: "_Tokens", match_positions: np.ndarray) -> np.ndarray:
        """Return each match's multiplier. A match is quoted if its opening and closing quotes are both in the window."""
        text_indices = tokens.words.text_of(match_positions)
        text_start = tokens.words.bounds[text_indices]
        window_start = np.maximum(match_positions - self.window, text_start)
        window_end = np.minimum(
            match_positions + self.window + 1, tokens.words.bounds[text_indices + 1]
        )

        def count_between(
            cues: np.ndarray, start: np.ndarray, stop: np.ndarray
        ) -> np.ndarray:
            return np.searchsorted(cues, stop) - np.searchsorted(cues, start)

        quotes = tokens.places_of([_QUOTE])
        quoted = (count_between(quotes, text_start, match_positions) % 2 == 1) & (
            count_between(quotes, window_start, match_positions)
            * count_between(quotes, match_positions, window_end)
            > 0
        )
        addressed, reported = (
            count_between(tokens.places_of(cues), window_start, window_end) > 0
            for cues in (SECOND_PERSON_WORDS, REPORTED_SPEECH_WORDS)
        )
        multiplier = np.select([quoted, addressed], [self.quoted, self.addressed], 1.0)
        return multiplier * np.where(reported, self.reported, 1.0)


class _Tokens(NamedTuple):
    """Lowercased words and quotation marks, dictionary-encoded: `places` holds their indices into `vocabulary`."""

    words: TokenizedTexts
    places: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "_Tokens":
        normalized = pc.utf8_lower(texts)
        for pattern, replacement in (
            ('["“”„«»]', f" {_QUOTE} "),
            (r"[\x{A0}\x{A1}\x{BF}\x{2000}-\x{200A}\x{2010}-\x{2027}]", " "),
            # Treat a single symbol between letters as a masked letter, and any other symbol as punctuation.
            (r"\b[@$!]\b", "*"),
            (r"\*\*+|\B\*|\*\B", " "),
        ):
            normalized = pc.replace_substring_regex(normalized, pattern, replacement)
        words = split_words(normalized, _TOKEN_TABLE)
        encoded = words.strings().dictionary_encode()
        return cls(words, encoded.indices.to_numpy(), encoded.dictionary)

    def places_of(self, target_words: Sequence[str]) -> np.ndarray:
        is_target = pc.is_in(
            self.vocabulary, pa.array(target_words, self.vocabulary.type)
        )
        return np.flatnonzero(is_target.to_numpy(zero_copy_only=False)[self.places])


@dataclass(frozen=True)
class _TermScanner:
    """Finds lexicon matches in texts. Term `i` has feature index `2i` for exact matches and `2i + 1` for fuzzy ones."""

    terms: tuple[str, ...]
    max_edits: int
    context: ContextRules

    @cached_property
    def lexicon(self) -> Lexicon:
        return Lexicon(self.terms, self.max_edits)

    def scan(self, texts: pa.Array) -> dict[str, Any]:
        tokens = _Tokens.of(texts)
        term_by_word, edits_by_word = self.lexicon.match(tokens.vocabulary.to_pylist())
        match_positions = np.flatnonzero((term_by_word >= 0)[tokens.places])
        word_ids = tokens.places[match_positions]
        text_indices = tokens.words.text_of(match_positions)
        multipliers = self.context.scores(tokens, match_positions)
        term_ids = term_by_word[word_ids]
        edits = edits_by_word[word_ids]

        width = 2 * len(self.terms) + 1
        flat_indices, inverse = np.unique(
            text_indices * width + 2 * term_ids + (edits > 0), return_inverse=True
        )
        features_per_text = np.bincount(flat_indices // width, minlength=len(texts))
        length_norm = np.maximum(1, tokens.words.counts() / PAGE_WORDS)
        matches = pa.StructArray.from_arrays(
            [
                tokens.vocabulary.take(word_ids),
                pa.array(self.terms, pa.string()).take(term_ids),
                edits,
                multipliers,
            ],
            ["word", "term", "edits", "context"],
        )
        return {
            "length": np.log1p(tokens.words.counts() / 100),
            "features": lists(features_per_text, flat_indices % width),
            "evidence": lists(
                features_per_text,
                np.log1p(
                    np.bincount(inverse, multipliers)
                    / length_norm[flat_indices // width]
                ),
            ),
            "matches": lists(np.bincount(text_indices, minlength=len(texts)), matches),
        }


class _Evidence(NamedTuple):
    """Sparse text-by-feature matrix in COO format. The last two columns are the intercept and the log text length."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, scanned: dict[str, Any], width: int) -> "_Evidence":
        text_indices = np.arange(len(scanned["length"]))
        return cls(
            np.concatenate(
                [
                    pc.list_parent_indices(scanned["features"]),
                    text_indices,
                    text_indices,
                ]
            ),
            np.concatenate(
                [
                    pc.list_flatten(scanned["features"]),
                    np.repeat([width - 2, width - 1], len(text_indices)),
                ]
            ),
            np.concatenate(
                [
                    pc.list_flatten(scanned["evidence"]),
                    np.ones(len(text_indices)),
                    scanned["length"],
                ]
            ),
        )

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(
            np.bincount(self.rows, self.values * weights[self.columns]) / 2
        )


@dataclass(frozen=True)
class ToxicityModel:
    scanner: _TermScanner
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        known_terms: Sequence[str] = (),
        max_terms: int = 1000,
        max_edits: int = 1,
        max_examples: int = 30_000,
        context: ContextRules = ContextRules(),
    ) -> "ToxicityModel":
        """Train a model on `examples (text, toxic)`, where `toxic` is 0 or 1.

        Up to `max_terms` terms are selected from the counts over all examples, and added to any lowercase
        `known_terms`. Their weights are fitted on at most `max_examples` texts. Rows with a null label are dropped
        and the rest are deduplicated. Without toxic examples no term is learned, and only known terms raise a score.
        """
        validate_terms(known_terms, max_edits)
        labelled = examples.select(
            text_or_empty().alias("text"),
            (F.col("toxic").cast("int") > 0).alias("toxic"),
        ).dropna()
        deduplicated = materialize(labelled.distinct())
        terms = tuple(
            dict.fromkeys(
                [*known_terms, *_select_discriminative_terms(deduplicated, max_terms)]
            )
        )
        scanner = _TermScanner(terms, max_edits, context)
        log.info("The lexicon has %d terms", len(terms))

        sample = deterministic_sample(deduplicated, max_examples)
        scanned = annotate(
            sample, scanner.scan, _EVIDENCE_SCHEMA, slice_bytes=BATCH_BYTES
        )
        table = scanned.drop("text").toArrow()
        columns = {name: table[name].combine_chunks() for name in table.column_names}
        features = _Evidence.of(columns, 2 * len(terms) + 2)
        return cls(
            scanner, _fit_weights(features, table["toxic"].to_numpy(), len(terms))
        )

    @property
    def terms(self) -> tuple[str, ...]:
        return self.scanner.terms

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` from 0 to 1 and `matches`: each match's word, term, edits and context multiplier, in text order.

        Only the `text` column is read. Null and empty texts have no matches and get the baseline score. Duplicate
        rows get equal scores, and a word equally close to two terms matches the more discriminative one. Output
        columns overwrite input columns of the same name; an empty input gives an empty result.
        """
        scanner, weights = self.scanner, self.weights

        def score_batch(texts: pa.Array) -> dict[str, Any]:
            scanned = scanner.scan(texts)
            return scanned | {
                "score": _Evidence.of(scanned, len(weights)).probabilities(weights)
            }

        return annotate(
            docs,
            score_batch,
            f"score double, matches {_MATCHES_SCHEMA}",
            slice_bytes=BATCH_BYTES,
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's document frequency in toxic texts and in all texts, one chunk of examples at a time."""
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], BATCH_BYTES)
    ):
        tokens = _Tokens.of(chunk["text"])
        text_word_keys = np.sort(
            np.repeat(np.arange(len(chunk)), tokens.words.counts()) << 32
            | tokens.places
        )
        text_word_keys = text_word_keys[run_start_mask(text_word_keys)]
        word_ids, is_toxic = (
            text_word_keys & 0xFFFFFFFF,
            chunk["toxic"].to_numpy(zero_copy_only=False)[text_word_keys >> 32],
        )
        counts = [
            np.bincount(ids, minlength=len(tokens.vocabulary))
            for ids in (word_ids[is_toxic], word_ids)
        ]
        yield pa.record_batch(
            [tokens.vocabulary.cast(pa.string()), *counts],
            names=["term", "toxic", "uses"],
        )


def _select_discriminative_terms(examples: DataFrame, limit: int) -> list[str]:
    """Return words and stems that occur mostly in toxic texts, beyond chance, by descending log-likelihood ratio."""
    partial_counts = examples.mapInArrow(
        _count_words, "term string, toxic bigint, uses bigint"
    )
    by_term = partial_counts.where(
        f"length(term) BETWEEN 2 AND {MAX_TERM_LENGTH}"
    ).groupBy("term")
    sums = (F.sum("toxic").alias("toxic"), F.sum("uses").alias("uses"))
    word_counts = materialize_with_stats(
        by_term.agg(*sums), toxic="sum(toxic)", uses="sum(uses)"
    )
    if (
        not word_counts.totals["toxic"]
        or word_counts.totals["toxic"] == word_counts.totals["uses"]
    ):
        return []

    min_length, max_length = STEM_LENGTHS
    prefixes = word_counts.df.where(f"length(term) >= {min_length}").withColumn(
        "letters",
        F.expr(f"explode(sequence({min_length}, least({max_length}, length(term))))"),
    )
    by_stem = prefixes.groupBy(
        F.expr(f"concat(left(term, letters), '{STEM_WILDCARD}') AS term")
    )
    stems = by_stem.agg(*sums, F.max("toxic").alias("most"))
    # Keep a stem only if no single word accounts for more than half of its toxic count.
    candidates = word_counts.df.unionByName(
        stems.where("2 * most <= toxic").drop("most")
    )

    base_rate = word_counts.totals["toxic"] / word_counts.totals["uses"]
    llr_expr = f"toxic * ln(toxic / uses / {base_rate}D) + nvl((uses - toxic) * ln((1 - toxic / uses) / {1 - base_rate}D), 0)"
    scored = candidates.where(f"toxic >= {(1 + base_rate) / 2}D * uses").withColumn(
        "ratio", F.expr(llr_expr)
    )
    significant = scored.where(
        F.col("ratio") >= math.log(word_counts.rows) / 2
    ).orderBy(F.desc("ratio"), "term")
    return [row.term for row in significant.limit(limit).collect()]


def _fit_weights(
    features: _Evidence, labels: np.ndarray, num_terms: int, num_iterations: int = 400
) -> np.ndarray:
    """Fit a logistic regression with Gaussian priors, using projected gradient descent with adaptive step sizes.

    The weights are constrained so that a match never lowers a score, and length alone never raises one.
    """
    weights = np.append(
        np.tile([PRIOR_WEIGHT, MISSPELT_SHARE * PRIOR_WEIGHT], num_terms),
        [PRIOR_LOG_ODDS, 0.0],
    )
    prior = weights.copy()
    exact = slice(0, -2, 2)
    fuzzy = slice(1, -2, 2)
    step_size = np.full(len(weights), 0.1)
    direction = np.zeros(len(weights))
    for _ in range(num_iterations):
        prior[fuzzy] = MISSPELT_SHARE * weights[exact]
        errors = (features.probabilities(weights) - labels)[features.rows]
        gradient = PRIOR_PRECISION * (weights - prior)
        gradient += np.bincount(
            features.columns, errors * features.values, len(weights)
        )
        step_size = np.clip(
            step_size * np.where(direction * gradient > 0, 1.2, 0.5), 1e-6, 0.5
        )
        direction = np.sign(gradient)
        weights -= step_size * direction
        weights[:-2], weights[-1] = np.maximum(weights[:-2], 0), min(weights[-1], 0)
    return weights
