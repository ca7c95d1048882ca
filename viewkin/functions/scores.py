"""Expressions for computing and formatting similarity scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def cosine(dot_product: str, left_sq_norm: str, right_sq_norm: str) -> Column:
    """Compute the cosine similarity of two vectors from their dot product and squared norm columns.

    The square root is applied last. For integer inputs the division is then the only earlier step
    that rounds, so mathematically equal cosines yield identical doubles and ties are preserved.
    """
    return F.expr(
        f"sqrt(double({dot_product}) * {dot_product} / (double({left_sq_norm}) * {right_sq_norm}))"
    )


def quantize_score(score: str) -> Column:
    """Round a summed score to integer units of 1e-9, so that summation order does not break ties in a ranking."""
    return F.expr(f"floor({score} * 1e9D + 0.5D)")


def score_text(score: Column) -> Column:
    """Format `score` as the shortest string that round-trips, e.g. 1.0, 0.89 or, below 0.001, 5.0E-4."""
    default_text = score.cast("string")
    # Before Java 19, some very small powers of two are formatted with a redundant 17th digit.
    mantissa = F.substring_index(default_text, "E", 1).try_cast("decimal(17, 16)")

    def format_if_exact(rounded_mantissa: Column) -> Column:
        text = F.concat_ws(
            "E",
            F.rtrim(rounded_mantissa.cast("string"), F.lit("0")),
            F.substring_index(default_text, "E", -1),
        )
        return F.when(text.try_cast("double") == score, text)

    shortest_text = F.coalesce(
        format_if_exact(F.round(mantissa, 15)),
        format_if_exact(F.ceil(mantissa, 15)),
        default_text,
    )
    return F.when(default_text.rlike(r"\.\d{16}E-"), shortest_text).otherwise(
        default_text
    )
