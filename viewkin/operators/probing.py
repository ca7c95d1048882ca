"""Estimate the quality of an approximate search by comparing a sample of its lists with the exact results."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The number of lists that are also computed exactly.
NUM_PROBES = 100


def validate_quality(quality: float) -> None:
    if not 0 < quality < 1:
        raise ValueError(
            f"The quality must lie strictly between 0 and 1, got {quality}"
        )


def sample_probes(df: DataFrame, key_col: str) -> DataFrame:
    """Sample up to `NUM_PROBES` rows deterministically, by a hash of their key."""
    return df.orderBy(F.xxhash64(key_col)).limit(NUM_PROBES)


def collect_score_sums(lists: DataFrame, key_col: str) -> dict[int, float]:
    """Return the total `score` per key. Intended for probe lists only, as the result is collected to the driver."""
    return dict(lists.groupBy(key_col).sum("score").collect())


def estimate_quality_lower_bound(
    approx_scores: dict[int, float], exact_scores: dict[int, float]
) -> float:
    """Return the ratio of the probes' approximate scores to their exact scores, minus two standard errors."""
    total = sum(exact_scores.values())
    if not total:
        return 1.0
    ratio = sum(approx_scores.get(probe, 0) for probe in exact_scores) / total
    std_error = (
        math.hypot(
            *(
                approx_scores.get(probe, 0) - ratio * exact
                for probe, exact in exact_scores.items()
            )
        )
        / total
    )
    return ratio - 2 * std_error
