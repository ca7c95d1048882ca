"""Recommendations from a similarity model.

A product's list is its top `k` neighbours, by score descending and then key ascending. Short lists
are not padded. A product without any neighbour gets the cold-start fallback: the `k` smallest keys
in the model's `p1` column, scored 0.0.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewkin.operators.interactions import (
    get_most_popular,
    count_customers_per_product,
    drop_null_keys,
)
from viewkin.operators.joins import fits_broadcast, lookup_join, prefilter_by_keys
from viewkin.operators.matrix import ViewMatrix
from viewkin.operators.ranking import validate_list_length, top_k
from viewkin.operators.similarity import compute_top_neighbours
from viewkin.schemas import require_columns
from viewkin.sources.scratch import Measured, materialize_with_stats

DEFAULT_K = 3

# Fraction of a model's pairs sampled to find a lower bound on each product's top-k scores.
SCORE_BOUND_SAMPLE_FRACTION = 1 / 32

# Schema of a product's precomputed list, as loaded by the web tier.
SERVING_DOCUMENT_SCHEMA = (
    "product string, items array<string>, scores array<double>, fallback boolean"
)


def symmetrize_pairs(model: DataFrame) -> DataFrame:
    """Return `(product, item, score)` for both directions of every pair, regardless of its stored order."""
    require_columns(model, "p1", "p2", "value")
    return model.selectExpr(
        "stack(2, p1, p2, p2, p1) AS (product, item)", "value AS score"
    )


def get_neighbours(model: DataFrame, product: str) -> DataFrame:
    """Return `(item, score)` for every neighbour of one product. The filter is pushed down to the scan."""
    is_p1 = F.col("p1") == product
    neighbour = F.when(is_p1, F.col("p2")).otherwise(F.col("p1"))
    matching_pairs = model.where(is_p1 | (F.col("p2") == product))
    return matching_pairs.select(neighbour.alias("item"), F.col("value").alias("score"))


def get_fallback_candidates(model: DataFrame) -> DataFrame:
    """Return `(item, score)` for every item eligible for the cold-start fallback."""
    return model.selectExpr("p1 AS item").distinct().withColumn("score", F.lit(0.0))


def get_fallback_items(model: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return the cold-start list as `(item, score)`."""
    validate_list_length(k)
    return get_fallback_candidates(model).orderBy("item").limit(k)


def recommend(
    model: DataFrame,
    product: str,
    k: int = DEFAULT_K,
    fallback: DataFrame | None = None,
) -> DataFrame:
    """Return one product's list as `(rank, item, score)`, or the fallback if it has no neighbours.

    The fallback requires a full scan of the model, so it is computed only on a miss. Callers making many
    lookups should pass the cached result of `get_fallback_items`.
    """
    validate_list_length(k)
    entries = get_neighbours(model, product)
    if k and entries.isEmpty():
        entries = fallback or get_fallback_items(model, k)
    top_entries = entries.orderBy(F.desc("score"), "item").limit(k)
    sorted_entries = top_entries.selectExpr(
        "sort_array(collect_list(struct(-score, item, score))) AS entries"
    )
    return sorted_entries.selectExpr("posexplode(entries)").selectExpr(
        "pos + 1 AS rank", "col.item", "col.score"
    )


def get_top_neighbours(model: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return `(product, rank, item, score)` for the top `k` neighbours of every product in a model."""
    ranked = top_k(symmetrize_pairs(model), "product", [F.desc("score"), "item"], k)
    return ranked.select("product", "rank", "item", "score")


def prune_neighbour_candidates(model: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return the symmetrized pairs without most of those outside a product's top `k`. Reads the model twice.

    A product's `k`-th best score in a sample is a lower bound on its `k`-th best overall, so lower scores can be
    dropped safely. The sample affects only how many rows remain to be sorted.
    """
    sample_top_k = top_k(
        symmetrize_pairs(model.sample(SCORE_BOUND_SAMPLE_FRACTION, seed=0)).drop(
            "item"
        ),
        "product",
        [F.desc("score")],
        k,
    )
    lower_bounds = materialize_with_stats(
        sample_top_k.where(f"rank = {k}").selectExpr("product", "score AS floor")
    )
    if not fits_broadcast(lower_bounds):
        return symmetrize_pairs(model)
    return (
        lookup_join(symmetrize_pairs(model), lower_bounds, "product", "left")
        .where("floor IS NULL OR score >= floor")
        .drop("floor")
    )


def collect_ranked_lists(ranked: DataFrame, *key_cols: str) -> DataFrame:
    """Aggregate ranked rows into one `entries` array per key, sorted by rank."""
    return ranked.groupBy(*key_cols).agg(
        F.expr("sort_array(collect_list(struct(rank, item, score))) AS entries")
    )


def to_unscored_entries(items: Column) -> Column:
    """Convert an array of items to ranked list entries with a score of 0.0."""
    return F.transform(
        items,
        lambda item, idx: F.struct(
            (idx + 1).alias("rank"), item.alias("item"), F.lit(0.0).alias("score")
        ),
    )


@dataclass(frozen=True)
class ServingLists:
    """Every product's list and the fallback, precomputed to serve any number of requests."""

    lists: Measured
    fallback: list[str]

    @classmethod
    def from_model(cls, model: DataFrame, k: int = DEFAULT_K) -> "ServingLists":
        ranked = top_k(
            prune_neighbour_candidates(model, k),
            "product",
            [F.desc("score"), "item"],
            k,
        )
        lists = materialize_with_stats(collect_ranked_lists(ranked, "product"))
        return cls(lists, [row.item for row in get_fallback_items(model, k).collect()])

    @classmethod
    def from_interactions(
        cls, interactions: DataFrame, k: int = DEFAULT_K
    ) -> "ServingLists":
        """Compute the lists that a freshly trained model would produce, without building that model."""
        matrix = ViewMatrix.of(interactions)
        lists = materialize_with_stats(
            collect_ranked_lists(compute_top_neighbours(matrix, k), "product")
        )
        return cls(lists, _compute_fallback_from_cells(matrix.cells, lists.df, k))

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the `entries` for each row's product, and a `fallback` flag set when the product has no list."""
        fallback_entries = to_unscored_entries(
            F.lit(self.fallback).cast("array<string>")
        )
        return lookup_join(df, self.lists, "product", "left").withColumns(
            {
                "fallback": F.col("entries").isNull(),
                "entries": F.coalesce("entries", fallback_entries),
            }
        )

    def score(self, requests: DataFrame) -> DataFrame:
        """Return one row per request and list entry. The customer is required but does not affect the list."""
        require_columns(requests, "customer", "product")
        return self.attach(drop_null_keys(requests)).select(
            *requests.columns, F.inline("entries")
        )

    def documents(self, catalog: DataFrame) -> DataFrame:
        """Return one `SERVING_DOCUMENT_SCHEMA` row per catalogue product."""
        with_entries = self.attach(catalog.select("product"))
        return with_entries.selectExpr(
            "product", "entries.item AS items", "entries.score AS scores", "fallback"
        )


def _compute_fallback_from_cells(
    cells: DataFrame, lists: DataFrame, k: int
) -> list[str]:
    """Return the `k` smallest products that share a basket with a greater key, and so would appear in `p1`."""
    # The lists confirm this for most products, so only baskets with a key up to the k-th confirmed one matter.
    confirmed = (
        lists.where("product < array_max(entries.item)").orderBy("product").limit(k)
    )
    upper_bound = confirmed.selectExpr(
        f"if(count(*) = {k}, max(product), NULL)"
    ).first()[0]
    if upper_bound is not None:
        cells = prefilter_by_keys(
            cells,
            materialize_with_stats(
                cells.where(F.col("product") <= upper_bound)
                .select("customer")
                .distinct()
            ),
        )
    smallest_products = top_k(cells, "customer", ["product"], k + 1)
    next_product = F.lead("product").over(
        Window.partitionBy("customer").orderBy("product")
    )
    pairs = smallest_products.select(
        F.col("product").alias("p1"), next_product.alias("p2")
    ).where("p2 IS NOT NULL")
    return [row.item for row in get_fallback_items(pairs, k).collect()]


def recommend_for_requests(
    requests: DataFrame, model: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Add `rank`, `item` and `score` to a table of requests. Requests with a null key are dropped."""
    return ServingLists.from_model(model, k).score(requests)


def recommend_or_popular(
    requests: DataFrame, model: DataFrame, interactions: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Recommend for every request, falling back to the most popular other products if the model has no list.

    The `source` column is `similar` or `popular` accordingly.
    """
    return explode_with_source(
        attach_lists_or_popular(requests, model, interactions, k), requests.columns
    )


def attach_lists_or_popular(
    df: DataFrame, model: DataFrame, interactions: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Like `ServingLists.attach`, with the most popular other products as the fallback."""
    popular = [
        row.product
        for row in get_most_popular(
            count_customers_per_product(interactions), k + 1
        ).collect()
    ]
    other_popular = F.filter(
        F.lit(popular).cast("array<string>"),
        lambda item: ~item.eqNullSafe(F.col("product")),
    )
    fallback_entries = to_unscored_entries(F.slice(other_popular, 1, k))
    return lookup_join(
        df,
        collect_ranked_lists(get_top_neighbours(model, k), "product"),
        "product",
        "left",
    ).withColumns(
        {
            "fallback": F.col("entries").isNull(),
            "entries": F.coalesce("entries", fallback_entries),
        }
    )


def explode_with_source(df: DataFrame, columns: list[str]) -> DataFrame:
    """Explode `entries` into rows, setting `source` to `popular` for fallback lists and `similar` otherwise."""
    return df.select(
        *columns,
        F.inline("entries"),
        F.expr("if(fallback, 'popular', 'similar') AS source"),
    )


def recommend_from_catalog(
    requests: DataFrame, model: DataFrame, catalog: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Recommend the top neighbours available in the catalogue on each request's date, with no fallback.

    A catalogue product without a `listed_on` date is treated as always available.
    """
    dated_requests = drop_null_keys(requests).withColumn(
        "_day", F.expr("date(requested_at)")
    )
    join_keys = ["product", "_day"]
    order_by = [F.desc("score"), "item"]
    product_days = materialize_with_stats(
        dated_requests.select(join_keys).distinct(), first="min(_day)"
    )
    # Items listed before the first request are equally available, so group them: only a group's top `k` can matter.
    available_since = F.greatest(
        "listed_on", F.lit(product_days.totals["first"])
    ).alias("since")
    catalog_neighbours = lookup_join(
        symmetrize_pairs(model),
        catalog.select(F.col("product").alias("item"), available_since),
        "item",
    )
    candidates = lookup_join(
        top_k(catalog_neighbours, ["product", "since"], order_by, k),
        product_days,
        "product",
    )
    lists = collect_ranked_lists(
        top_k(candidates.where("since <= _day"), join_keys, order_by, k), *join_keys
    )
    return lookup_join(dated_requests, lists, join_keys).select(
        *requests.columns, F.inline("entries")
    )


def diff_ranked_lists(
    old: DataFrame, new: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Return the inserts, updates and deletes by `(product, rank)` that turn the `old` ranked lists into `new`."""
    old_entries = old.selectExpr(
        "product", "rank", "item AS old_item", "score AS old_score"
    )
    action = (
        F.when(F.col("old_item").isNull(), "insert")
        .when(F.col("item").isNull(), "delete")
        .when(
            F.expr(f"item != old_item OR abs(score - old_score) > {tolerance}"),
            "update",
        )
    )
    compared = old_entries.join(new, ["product", "rank"], "full").withColumn(
        "action", action
    )
    return compared.where("action IS NOT NULL").select(
        "product", "rank", "action", "old_item", "item", "score"
    )
