"""Approximate distinct counts and quantiles using mergeable sketches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AUDIENCE_SKETCH_SCHEMA = "product string, day date, sketch binary"

# A sketch keeps the 2^12 smallest hashes (at most 32 KB). It is exact up to 4,096 customers, with
# a relative error of about 1.6% above that.
SKETCH_BITS = 12


def build_audience_sketches(views: DataFrame) -> DataFrame:
    """Build a theta sketch of customers per product and arrival date.

    The sketch depends only on the set of customers, so row order and duplicates do not affect it.
    """
    # Hash the key first: sketches ignore empty strings, but an empty string is a valid customer key.
    sketch = F.theta_sketch_agg(F.xxhash64("customer"), SKETCH_BITS).alias("sketch")
    return views.groupBy("product", F.expr("date(arrived_at) AS day")).agg(sketch)


def estimate_audience_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct customers per product, merging sketches for the same day."""
    merged_sketch = F.theta_union_agg("sketch", SKETCH_BITS)
    daily_sketches = sketches.groupBy("product", "day").agg(
        merged_sketch.alias("sketch")
    )
    cumulative_sketch = merged_sketch.over(Window.partitionBy("product").orderBy("day"))
    return daily_sketches.select(
        "product",
        "day",
        F.theta_sketch_estimate("sketch").alias("daily_customers"),
        F.theta_sketch_estimate(cumulative_sketch).alias("total_customers"),
    )


def compute_score_percentiles(model: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Return approximate score percentiles 1 to 99 as `(pct, value)`.

    Each value is an actual score from the model, with a relative rank error of at most `1 / accuracy`.
    """
    fractions = ", ".join(f"{pct / 100}D" for pct in range(1, 100))
    percentiles = model.selectExpr(
        f"percentile_approx(value, array({fractions}), {accuracy}) AS percentiles"
    )
    return percentiles.selectExpr("posexplode(percentiles)").selectExpr(
        "pos + 1 AS pct", "col AS value"
    )
