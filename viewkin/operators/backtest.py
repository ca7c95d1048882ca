"""Backtest historical requests against a model that is retrained on a schedule."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewkin.functions.scores import cosine
from viewkin.functions.times import epoch_micros
from viewkin.operators.interactions import (
    INTERACTION_KEYS,
    as_interactions,
    drop_null_keys,
)
from viewkin.operators.joins import lookup_join
from viewkin.operators.matrix import ViewMatrix
from viewkin.operators.ranking import top_k
from viewkin.operators.recommend import DEFAULT_K, collect_ranked_lists
from viewkin.sources.scratch import Measured, materialize, materialize_with_stats

_VALID_ON_MODEL_DAY = "since <= model_day AND (until IS NULL OR model_day < until)"

# Sentinel timestamp, in epoch microseconds, for interactions that are known from the start.
_MIN_DAY = -(2**62)


def recommend_as_of_midnight(
    requests: DataFrame, interactions: DataFrame, views: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Add point-in-time recommendations (`model_day`, `rank`, `item`, `score`) to each request, without data leakage.

    A day's model covers `interactions` and the views that arrived before that day. The models are
    not trained separately: co-occurrences of the requested products are counted once, grouped by the day
    they take effect, and running totals then give each day's counts.
    """
    dated_requests = drop_null_keys(requests).withColumn(
        "model_day", F.expr("date(requested_at)")
    )
    product_days = materialize_with_stats(
        dated_requests.select("product", "model_day").distinct(),
        days="collect_set(model_day)",
    )
    # Safe to inline: the array has one element per distinct day, regardless of the number of requests.
    days_expr = "CAST(array({}) AS array<date>)".format(
        ", ".join(f"DATE '{day}'" for day in product_days.totals["days"])
    )

    requested_products = product_days.distinct("product").select(
        "product", "true AS wanted"
    )
    flagged_cells = lookup_join(
        _get_cells_with_start_day(interactions, views, days_expr),
        requested_products,
        "product",
        "left",
    )
    cells = materialize(
        flagged_cells.selectExpr(
            *INTERACTION_KEYS, "since", "struct(since, wanted) AS known"
        )
    )
    matrix = ViewMatrix.from_cells(
        cells, fewest=f"greatest(1, count_if(since = array_min({days_expr})))"
    )
    pairs = matrix.pairs("known").where("x.wanted OR y.wanted")
    deltas = pairs.groupBy(
        "j1", "j2", F.expr("greatest(x.since, y.since) AS since")
    ).count()
    cooccurrences = materialize(_compute_running_totals(deltas, ["j1", "j2"], "co"))

    with_lists = lookup_join(
        dated_requests,
        _build_daily_lists(matrix, cooccurrences, product_days, days_expr, k),
        ["product", "model_day"],
        "left",
    )
    with_fallbacks = lookup_join(
        with_lists, _build_daily_fallbacks(cells, days_expr, k), "model_day"
    )
    return with_fallbacks.select(
        *dated_requests.columns, F.inline(F.coalesce("entries", "fallback"))
    )


def _get_cells_with_start_day(
    interactions: DataFrame, views: DataFrame, days_expr: str
) -> DataFrame:
    """Return each interaction with the day `since` which models include it, dropping those after the last model day."""
    historical = drop_null_keys(as_interactions(interactions)).selectExpr(
        *INTERACTION_KEYS, f"array_min({days_expr}) AS since"
    )
    streamed = views.selectExpr(
        *INTERACTION_KEYS,
        f"greatest(date_add(date(arrived_at), 1), array_min({days_expr}))",
    )
    in_range = historical.union(streamed).where(f"since <= array_max({days_expr})")
    return in_range.groupBy(INTERACTION_KEYS).agg(F.min("since").alias("since"))


def _compute_running_totals(
    deltas: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    """Convert a `count` per key and `since` day into running totals, each valid for the interval `[since, until)`."""
    window = Window.partitionBy(keys).orderBy("since")
    total = F.sum("count").over(window)
    until = F.lead("since").over(window)
    return deltas.select(*keys, "since", until.alias("until"), total.alias(output_col))


def _build_daily_lists(
    matrix: ViewMatrix,
    cooccurrences: DataFrame,
    product_days: Measured,
    days_expr: str,
    k: int,
) -> DataFrame:
    deltas = matrix.numbered_cells().groupBy("product", "j", "since").count()
    running_counts = _compute_running_totals(deltas, ["product", "j"], "n").selectExpr(
        "*", f"explode({days_expr}) AS model_day"
    )
    daily_counts = materialize_with_stats(
        running_counts.where(_VALID_ON_MODEL_DAY).select(
            "product", "j", "model_day", "n"
        )
    )
    queries = materialize_with_stats(
        daily_counts.df.join(product_days.df, ["product", "model_day"], "left_semi")
    )

    valid_candidates = lookup_join(
        _prune_candidates(matrix, cooccurrences, queries, days_expr, k), queries, "j"
    ).where(_VALID_ON_MODEL_DAY)
    item_counts = daily_counts.select(
        "product AS item", "j AS other", "model_day", "n AS other_n"
    )
    scored = lookup_join(valid_candidates, item_counts, ["other", "model_day"]).select(
        "product", "model_day", "item", cosine("co", "n", "other_n").alias("score")
    )
    return collect_ranked_lists(
        top_k(scored, ["product", "model_day"], [F.desc("score"), "item"], k),
        "product",
        "model_day",
    )


def _prune_candidates(
    matrix: ViewMatrix,
    cooccurrences: DataFrame,
    queries: Measured,
    days_expr: str,
    k: int,
) -> DataFrame:
    """Return the `(j, other)` co-occurrence counts of requested products, dropping those that never reach the top k.

    Within one list, candidates rank by `co * co / n`, where `n` is the candidate's customer count. Neither count
    decreases, so the first day's neighbours give a lower bound for all days, leaving few pairs to score daily.
    """
    directed = cooccurrences.selectExpr(
        "stack(2, j1, j2, j2, j1) AS (j, other)", "co", "since", "until"
    )
    requested = lookup_join(directed, queries.distinct("j"), "j", "left_semi")
    with_count_bounds = lookup_join(
        requested, matrix.products.select("j AS other", "fewest", "n AS most"), "other"
    )
    lower_bounds = with_count_bounds.where(
        f"since = array_min({days_expr})"
    ).selectExpr("j", "double(co) * co / most AS floor")
    thresholds = (
        top_k(lower_bounds, "j", [F.desc("floor")], k)
        .where(f"rank = {k}")
        .select("j", "floor")
    )
    candidates = lookup_join(with_count_bounds, thresholds, "j", "left").where(
        "floor IS NULL OR double(co) * co / fewest >= floor"
    )
    return candidates.select(*directed.columns)


def _build_daily_fallbacks(cells: DataFrame, days_expr: str, k: int) -> DataFrame:
    """Build each day's fallback list from the `k` smallest product keys in that day's `p1` column.

    A product appears in `p1` once it shares a basket with a greater key, so only a basket's smallest keys can qualify.
    """
    smallest_keys = top_k(
        cells.select(*INTERACTION_KEYS, "since"),
        ["customer", "since"],
        ["product"],
        k + 1,
    )
    greater_keys_window = (
        Window.partitionBy("customer")
        .orderBy(F.desc("product"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    paired = smallest_keys.withColumn(
        "partnered", F.min("since").over(greater_keys_window)
    ).where("partnered IS NOT NULL")
    start_days = paired.groupBy(F.col("product").alias("item")).agg(
        F.expr("min(greatest(since, partnered)) AS since")
    )
    candidates = top_k(start_days, "since", ["item"], k).selectExpr(
        "item", "since", f"explode({days_expr}) AS model_day"
    )
    ranked = top_k(candidates.where("since <= model_day"), "model_day", ["item"], k)
    return collect_ranked_lists(
        ranked.withColumn("score", F.lit(0.0)), "model_day"
    ).withColumnRenamed("entries", "fallback")


def compare_refresh_intervals(
    requests: DataFrame,
    interactions: DataFrame,
    views: DataFrame,
    intervals: Sequence[int],
) -> DataFrame:
    """Return cost and freshness metrics for refreshing the model at every multiple of each interval, in seconds.

    A refresh covers the views that arrived strictly before it. `trainings` counts the refreshes that cover a new
    interaction, and `mean_wait` is the mean delay in seconds until a new interaction is covered. `fallbacks` counts
    the `requests` whose product had no neighbour at the last refresh. No product pairs are generated: a product
    has a neighbour as soon as one of its customers is known to have viewed two products.
    """
    historical = drop_null_keys(as_interactions(interactions)).withColumn(
        "time", F.lit(_MIN_DAY)
    )
    events = historical.union(
        views.select(*INTERACTION_KEYS, epoch_micros("arrived_at"))
    )
    cells = materialize(
        events.groupBy(INTERACTION_KEYS).agg(F.min("time").alias("time"))
    )
    second_product_times = (
        top_k(cells, "customer", ["time"], 2)
        .where("rank = 2")
        .selectExpr("customer", "time AS second")
    )
    first_neighbour_times = (
        lookup_join(cells, second_product_times, "customer")
        .groupBy("product")
        .agg(F.expr("min(greatest(time, second)) AS ready"))
    )

    def explode_intervals(df: DataFrame) -> DataFrame:
        exploded = df.withColumn("interval_seconds", F.explode(F.lit(list(intervals))))
        return exploded.selectExpr(
            "*",
            "interval_seconds * 1000000L AS span",
            "time - pmod(time, span) AS last_refresh",
        )

    refresh_stats = (
        explode_intervals(cells.where(F.col("time") > _MIN_DAY))
        .groupBy("interval_seconds")
        .agg(
            F.count_distinct("last_refresh").alias("trainings"),
            F.expr("avg(last_refresh + span - time) / 1e6 AS mean_wait"),
        )
    )
    valid_requests = drop_null_keys(requests).select(
        "request_id", "product", epoch_micros("requested_at").alias("time")
    )
    request_stats = (
        explode_intervals(
            lookup_join(valid_requests, first_neighbour_times, "product", "left")
        )
        .groupBy("interval_seconds")
        .agg(
            F.count("*").alias("requests"),
            F.expr("count_if(ready IS NULL OR ready >= last_refresh) AS fallbacks"),
        )
    )
    all_intervals = requests.sparkSession.range(1).select(
        F.explode(F.lit(list(intervals))).alias("interval_seconds")
    )
    metrics = all_intervals.join(refresh_stats, "interval_seconds", "left").join(
        request_stats, "interval_seconds", "left"
    )
    return metrics.fillna(0, ["trainings", "requests", "fallbacks"])
