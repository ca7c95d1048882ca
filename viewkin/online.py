"""A persisted similarity model that is updated incrementally from new views, without retraining."""

from datetime import date
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewkin.functions.scores import cosine
from viewkin.operators.interactions import (
    INTERACTION_KEYS,
    distinct_interactions,
    drop_null_keys,
)
from viewkin.operators.joins import (
    fits_broadcast,
    grid_join,
    lookup_join,
    lookup_join_pairs,
)
from viewkin.operators.matrix import ViewMatrix
from viewkin.operators.similarity import select_canonical_pairs, score_pairs
from viewkin.sources.scratch import (
    Measured,
    materialize,
    materialize_with_stats,
    scratch_scope,
)
from viewkin.sources.tables import CompactingTable, KeyedTable, AggregateTable

SEEN_SCHEMA = "customer string, product string, day date"
MODEL_SCHEMA = "p1 string, p2 string, co bigint, value double, changed_on date"


class OnlineModel:
    """Maintains the `model` table by upserting only the pairs affected by each day's views.

    A pair is affected when either product gains a customer. `changed_on` is the latest such day, or null if the
    pair is unchanged since the initial model. A merge first writes its new views to `seen` and commits by adding
    them to `audiences`, so an interrupted merge is detected and completed by the next one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.seen = CompactingTable(spark, f"{path}/seen", SEEN_SCHEMA)
        self.audiences = AggregateTable(
            spark, f"{path}/audiences", "product string, n bigint", {"n": "sum"}
        )
        self.model = KeyedTable(spark, f"{path}/model", MODEL_SCHEMA, key=["p1", "p2"])
        # Per-product watermark: the product's pairs written up to this model version have all been superseded.
        self._outdated = AggregateTable(
            spark, f"{path}/outdated", "p string, through bigint", {"through": "max"}
        )

    def read(self) -> DataFrame:
        """Return the same rows as `model.read()`, without shuffling every version of every pair.

        Each daily update rewrites all pairs of the products that gained a customer, so a stored row is current
        unless either product has gained one since. A small watermark table tracks this, but can only be used
        if it covers every stored day.
        """
        parts = self.model.parts()
        daily_labels = {part.label for part in parts if part.mode == "append"} - {
            "first"
        }
        watermark_parts = [
            part for part in self._outdated.parts() if part.mode == "append"
        ]
        if not daily_labels or daily_labels != {part.label for part in watermark_parts}:
            return self.model.read()
        watermarks = materialize_with_stats(
            self._outdated.read(watermark_parts[-1].version)
        )
        if not fits_broadcast(watermarks):
            return self.model.read()
        versioned_pairs = lookup_join_pairs(
            self.model.upserted(parts), watermarks, "p", "left"
        )
        return versioned_pairs.where(
            "_version > greatest(through1, through2, 0)"
        ).select("p1", "p2", "co", "value", "changed_on")

    def start(self, interactions: DataFrame) -> None:
        """Train and persist the initial model, unless one already exists."""
        if self.audiences.exists():
            return
        with scratch_scope(self.seen.spark):
            cells = self.seen.append(
                distinct_interactions(interactions).withColumn("day", F.lit(None)),
                "first",
            )
            matrix = ViewMatrix.from_cells(cells.select(INTERACTION_KEYS))
            initial_model = select_canonical_pairs(
                score_pairs(matrix), "co", "value", F.lit(None).alias("changed_on")
            )
            self.model.upsert(initial_model, "first")
            self.audiences.append(matrix.products.df, str(self.seen.version()))

    def merge(self, views: DataFrame) -> None:
        """Upsert the pairs affected by new interactions, one `arrived_at` day at a time. Known interactions are ignored.

        The stored views and the model are each read once, regardless of the number of days.
        """
        with scratch_scope(self.seen.spark):
            merged_version = max(map(int, self.audiences.labels()), default=0)
            stored_version = self.seen.version()
            if merged_version < stored_version:
                pending = materialize_with_stats(
                    self.seen.appended(after=merged_version, through=stored_version)
                )
                self._apply(
                    pending.df,
                    _lookup_customer_baskets(pending, self.seen.read(merged_version)),
                )
            incoming = materialize_with_stats(
                drop_null_keys(views)
                .groupBy(INTERACTION_KEYS)
                .agg(F.expr("date(min(arrived_at)) AS day"))
            )
            existing_cells = _lookup_customer_baskets(incoming, self.seen.read())
            self._apply(
                self.seen.append(
                    incoming.df.join(existing_cells, INTERACTION_KEYS, "left_anti")
                ),
                existing_cells,
            )

    def _apply(self, new_cells: DataFrame, existing_cells: DataFrame) -> None:
        version = self.seen.version()
        product_deltas = materialize_with_stats(
            new_cells.groupBy("product", "day").agg(F.count("*").alias("n")),
            days="collect_set(day)",
        )
        days = sorted(product_deltas.totals["days"])
        if days:
            products = materialize_with_stats(
                _with_count_deltas(
                    self.audiences.read(), product_deltas.df, ["product"], "n"
                ).toDF("p", "n", "gains")
            )
            previous_counts = self.model.read_before(f"{version}-{days[0]}").select(
                "p1", "p2", "co"
            )
            pair_deltas = compute_cooccurrence_deltas(
                new_cells.withColumnRenamed("day", "step"), existing_cells
            ).withColumnRenamed("step", "day")
            pairs = materialize(
                _with_count_deltas(previous_counts, pair_deltas, ["p1", "p2"], "co")
            )
            for day in days:
                label = f"{version}-{day}"
                self.model.upsert(_rescore_affected_pairs(day, pairs, products), label)
                previous_parts = takewhile(
                    lambda part, label=label: part.label != label, self.model.parts()
                )
                watermark = max((part.version for part in previous_parts), default=0)
                changed_products = product_deltas.df.where(F.col("day") == day)
                self._outdated.append(
                    changed_products.selectExpr(
                        "product AS p", f"{watermark} AS through"
                    ),
                    label,
                )
        self.audiences.append(product_deltas.df, str(version))


def compute_cooccurrence_deltas(
    new_cells: DataFrame, existing_cells: DataFrame
) -> DataFrame:
    """`(p1 < p2, step, co)`: the shared customers that `new (customer, product, step)` cells add at each step.

    `earlier` holds the other cells of their customers.
    """
    history = existing_cells.selectExpr(
        "customer", "product AS other", "NULL AS other_step"
    )
    baskets = materialize(history.union(new_cells.select(*INTERACTION_KEYS, "step")))
    pairs = grid_join(new_cells, baskets, "customer").where(
        "other_step IS NULL OR (other_step, other) < (step, product)"
    )
    by_pair = pairs.groupBy(
        F.expr("least(product, other) AS p1"),
        F.expr("greatest(product, other) AS p2"),
        "step",
    )
    return by_pair.agg(F.count("*").alias("co"))


def _lookup_customer_baskets(views: Measured, history: DataFrame) -> DataFrame:
    return materialize(
        lookup_join(
            history.select(INTERACTION_KEYS),
            views.distinct("customer"),
            "customer",
            "left_semi",
        )
    )


def _with_count_deltas(
    counts: DataFrame, deltas: DataFrame, keys: list[str], count_col: str
) -> DataFrame:
    """Return each key's pre-merge count, with its daily deltas in the `gains` array."""
    deltas_by_key = deltas.groupBy(keys).agg(
        F.expr(f"collect_list(struct(day, {count_col} AS gain)) AS gains")
    )
    joined = counts.join(deltas_by_key, keys, "full")
    return joined.selectExpr(
        *keys, f"nvl({count_col}, 0) AS {count_col}", "nvl(gains, array()) AS gains"
    )


def _rescore_affected_pairs(
    day: date, pairs: DataFrame, products: Measured
) -> DataFrame:
    def count_as_of_day(count_col: str) -> str:
        return f"aggregate(gains, {count_col}, (total, g) -> total + if(g.day <= DATE '{day}', g.gain, 0)) AS {count_col}"

    existing = pairs.selectExpr("p1", "p2", count_as_of_day("co")).where("co > 0")
    product_counts = products.select(
        "p", count_as_of_day("n"), f"array_contains(gains.day, DATE '{day}') AS grew"
    )
    affected = lookup_join_pairs(existing, product_counts, "p").where("grew1 OR grew2")
    return affected.select(
        "p1",
        "p2",
        "co",
        cosine("co", "n1", "n2").alias("value"),
        F.lit(day).alias("changed_on"),
    )
