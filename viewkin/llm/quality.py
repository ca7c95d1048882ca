"""Rule-based quality filtering at the document and host level.

A host whose documents mostly fail is rejected entirely, because its remaining documents tend to be
similar low-quality content that barely passes. Failure rates are first shrunk towards a beta prior
fitted to all hosts, so a small host is not rejected for two bad pages. Everything runs in Spark SQL.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewkin.llm.documents import (
    let,
    pack_row,
    unpack_row,
    text_or_empty,
    split_on_whitespace,
)
from viewkin.operators.joins import lookup_join
from viewkin.sources.scratch import Measured, materialize, materialize_with_stats

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"

# Bounds on the prior's weight, in documents. The minimum is that of a uniform prior. Without a maximum, the
# weight would tend to infinity when hosts barely differ, and no number of failures could flag a host.
PRIOR_DOCUMENTS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Per-document thresholds, and the smoothed failure rate above which a host is rejected."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_100_words: int = 10
    max_duplicate_line_percent: int = 30
    tolerated_duplicate_lines: int = 2
    mean_word_length: tuple[int, int] = (2, 20)
    max_host_failure_rate: float = 0.5

    def failures(self) -> Column:
        """Return an array of the names of the rules that a row fails, based on its `STATISTICS` columns."""
        n_words = F.col("n_words")
        n_dup_lines = F.col("n_dup_lines")
        min_mean_length, max_mean_length = self.mean_word_length
        failure_conditions = {
            "too_short": n_words < self.min_words,
            "repeated_words": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbols": 100 * F.col("n_symbols")
            > self.max_symbols_per_100_words * n_words,
            "repeated_lines": (n_dup_lines > self.tolerated_duplicate_lines)
            & (100 * n_dup_lines > self.max_duplicate_line_percent * F.col("n_lines")),
            "word_length": ~F.col("word_chars").between(
                min_mean_length * n_words, max_mean_length * n_words
            ),
        }
        return F.array_compact(
            F.array(
                *(
                    F.when(condition, name)
                    for name, condition in failure_conditions.items()
                )
            )
        )


def evaluate_quality(
    docs: DataFrame,
    host: Column | str = "source",
    rules: QualityRules = QualityRules(),
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Add the `STATISTICS` columns, `failed_rules`, `host_failure_rate`, `host_rejected` and `kept`.

    A document is kept if it passes every rule and its host is not rejected. `host` is a column such as
    `try_parse_url(url, 'HOST')`. `carry` lists the input columns to pass through, by default all; they are
    materialised together with the statistics, so each text is analysed only once.

    Null and empty texts have no words and fail `too_short`. A row with a null host is evaluated on the document
    rules only and has a null rate. Duplicate rows each count towards their host, and a rate equal to the threshold
    passes. Output columns overwrite input columns of the same name; empty input gives an empty result.
    """
    host = (F.col(host) if isinstance(host, str) else host).cast("string")
    stats_df = docs.select(
        pack_row(docs, carry),
        host.alias("host"),
        F.inline(F.array(text_statistics(text_or_empty()))),
    )
    checked_df = materialize(stats_df.withColumn("failed_rules", rules.failures()))
    joined_df = lookup_join(
        checked_df,
        estimate_host_failure_rates(checked_df).select("host", "host_failure_rate"),
        "host",
        "left",
    )
    host_rejected = F.coalesce(
        F.col("host_failure_rate") > rules.max_host_failure_rate, F.lit(False)
    )
    result_df = joined_df.withColumns(
        {
            "host_rejected": host_rejected,
            "kept": (F.size("failed_rules") == 0) & ~host_rejected,
        }
    )
    return unpack_row(
        result_df,
        *STATISTICS,
        "failed_rules",
        "host_failure_rate",
        "host_rejected",
        "kept",
    )


def estimate_host_failure_rates(checked_df: DataFrame) -> DataFrame:
    """Aggregate `(host, failed_rules)` into `(host, documents, failures, host_failure_rate)`; the rate is a posterior mean."""
    grouped_by_host = checked_df.where("host IS NOT NULL").groupBy("host")
    host_stats = materialize_with_stats(
        grouped_by_host.agg(
            F.count("*").alias("documents"),
            F.count_if(F.size("failed_rules") > 0).alias("failures"),
        ),
        documents="sum(documents)",
        failures="sum(failures)",
        squared_sizes="sum(pow(documents, 2))",
        squared_rates="sum(pow(failures, 2) / documents)",
    )
    prior_mean, prior_weight = _fit_beta_prior(host_stats)
    return host_stats.df.withColumn(
        "host_failure_rate",
        (F.col("failures") + prior_mean * prior_weight)
        / (F.col("documents") + prior_weight),
    )


def _fit_beta_prior(host_stats: Measured) -> tuple[float, float]:
    """Estimate the prior's mean and its weight in documents by the method of moments (Kleinman, 1973)."""
    min_weight, max_weight = PRIOR_DOCUMENTS
    if not host_stats.rows:
        return 0.0, min_weight
    num_documents = host_stats.totals["documents"]
    mean = host_stats.totals["failures"] / num_documents
    denominator = (
        num_documents
        - host_stats.totals["squared_sizes"] / num_documents
        - (host_stats.rows - 1)
    )
    if denominator <= 0 or mean in (0, 1):
        return mean, min_weight
    chi_squared = (host_stats.totals["squared_rates"] - num_documents * mean**2) / (
        mean * (1 - mean)
    )
    correlation = (chi_squared - (host_stats.rows - 1)) / denominator
    return mean, (
        min(max(1 / correlation - 1, min_weight), max_weight)
        if correlation > 0
        else max_weight
    )


def text_statistics(text: Column) -> Column:
    """Return a struct column with the `STATISTICS` of a text.

    `word_chars` counts code points in words, `n_lines` counts non-blank lines, and `n_dup_lines`
    counts non-blank lines that duplicate an earlier one. `n_repeat_words` counts the words covered
    by any 8-word window that occurs more than once in the text.
    """

    def build_stats_struct(words: Column, lines: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
            F.size(lines),
            F.size(lines) - F.size(F.array_distinct(lines)),
            _count_repeated_words(words),
        )
        return F.struct(
            *(value.cast("long").alias(name) for name, value in zip(STATISTICS, values))
        )

    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        split_on_whitespace(text),
        lambda words: let(
            non_blank_lines, lambda lines: build_stats_struct(words, lines)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows.

    Building a window's text is expensive, so only windows with a duplicate hash are compared exactly.
    """

    def build_text_window(start: Column) -> Column:
        return _window_struct(
            F.concat_ws(
                " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
            ),
            start,
        )

    def count_from_hashes(hashes: Column) -> Column:
        candidate_starts = _find_repeat_starts(F.transform(hashes, _window_struct))
        n_repeat_words = let(
            _find_repeat_starts(F.transform(candidate_starts, build_text_window)),
            _count_covered_words,
        )
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes), n_repeat_words
        ).otherwise(0)

    return F.when(
        F.size(words) > REPEAT_WINDOW, let(_window_hashes(words), count_from_hashes)
    ).otherwise(0)


def _window_hashes(words: Column) -> Column:
    """Hash each window by combining the hashes of shorter n-grams, so that every word is hashed only once."""

    def extend_hashes(step: int, ngram_hashes: Column) -> Column:
        shifted_hashes = F.slice(ngram_hashes, step + 1, F.size(ngram_hashes))
        return F.zip_with(
            ngram_hashes,
            shifted_hashes,
            lambda left, right: F.shiftleft(left, step).bitwiseXOR(right),
        )

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    width = 1
    while step := min(width, REPEAT_WINDOW - width):
        hashes = let(hashes, partial(extend_hashes, step))
        width = width + step
    return F.slice(hashes, 1, F.size(words) - (REPEAT_WINDOW - 1))


def _window_struct(key: Column, start: Column) -> Column:
    return F.struct(key.alias("key"), start.alias("start"))


def _find_repeat_starts(windows: Column) -> Column:
    def select_duplicates(sorted_windows: Column) -> Column:
        def has_duplicate_key(window: Column, index: Column) -> Column:
            prev_window = F.get(sorted_windows, index - 1)
            next_window = F.get(sorted_windows, index + 1)
            return (window["key"] == prev_window["key"]) | (
                window["key"] == next_window["key"]
            )

        return F.filter(sorted_windows, has_duplicate_key)

    return F.sort_array(let(F.sort_array(windows), select_duplicates)["start"])


def _count_covered_words(starts: Column) -> Column:
    non_overlapping_lengths = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(
        non_overlapping_lengths, F.lit(0), lambda acc, length: acc + length
    )
