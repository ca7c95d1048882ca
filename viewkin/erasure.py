"""Storage for interactions and co-occurrence counts that supports erasing customers without retraining."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewkin import schemas
from viewkin.functions.scores import cosine
from viewkin.operators.interactions import as_interactions
from viewkin.operators.joins import lookup_join, lookup_join_pairs
from viewkin.operators.matrix import ViewMatrix
from viewkin.operators.similarity import select_canonical_pairs, score_pairs
from viewkin.sources.scratch import materialize_with_stats, scratch_scope
from viewkin.sources.tables import Table, AggregateTable

# Each product's distinct customer count is stored as the self-pair `(p, p)`.
COUNTS_SCHEMA = "p1 string, p2 string, co bigint, lost bigint"


class ErasableStore:
    """Manage the `interactions` and `counts` tables under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.interactions = Table(spark, f"{path}/interactions", schemas.INTERACTIONS)
        self.counts = AggregateTable(
            spark, f"{path}/counts", COUNTS_SCHEMA, {"co": "sum", "lost": "sum"}
        )
        self._pending = Table(spark, f"{path}/pending", "customer string")
        self._spark = spark

    def load(self, interactions: DataFrame) -> None:
        """Write the interactions and their co-occurrence counts, unless they are already loaded."""
        if not self.counts.exists():
            with scratch_scope(self._spark):
                stored_df = self.interactions.replace(
                    as_interactions(interactions), "first"
                )
                self.counts.replace(
                    _compute_cooccurrence_counts(stored_df).withColumn("lost", F.lit(0))
                )

    def forget(self, requests: DataFrame) -> list[str]:
        """Delete all rows for each `customer` in `requests` and subtract only their pairs from the counts.

        Null and unknown customer IDs are ignored. The IDs are persisted first as a write-ahead log, so the next call
        completes an interrupted erasure without subtracting twice. Returns the superseded folders written by earlier
        processes. These may still contain erased rows, so the erasure is complete only once their owner deletes them.
        """
        with scratch_scope(self._spark):
            if self._step() in self._pending.labels():
                self._erase(self._pending.read())
            self._erase(
                self._pending.replace(
                    requests.select("customer").distinct(), self._step()
                )
            )
            self._pending.replace(requests.select("customer").limit(0))
            self.counts.replace(self.counts.read().where("co > 0"))
        return [
            folder
            for table in (self.interactions, self.counts, self._pending)
            for folder in table.free()
        ]

    def similarity(self) -> DataFrame:
        """Return `(p1 < p2, co, n1, n2, value, lost)`, where `lost` is the total that erasures subtracted from `co`."""
        counts = self.counts.read().where("co > 0")
        product_counts = materialize_with_stats(
            counts.where("p1 = p2").selectExpr("p1 AS p", "co AS n")
        )
        pairs = lookup_join_pairs(counts.where("p1 != p2"), product_counts, "p")
        return pairs.select(
            "p1",
            "p2",
            "co",
            "n1",
            "n2",
            cosine("co", "n1", "n2").alias("value"),
            "lost",
        )

    def _step(self) -> str:
        return f"erasure-{self.interactions.version()}"

    def _erase(self, customers: DataFrame) -> None:
        customer_keys = materialize_with_stats(customers)
        stored_df = self.interactions.read()
        erased_counts = _compute_cooccurrence_counts(
            lookup_join(stored_df, customer_keys, "customer", "left_semi")
        )
        self.counts.append(
            erased_counts.selectExpr("p1", "p2", "-co AS co", "co AS lost"),
            self._step(),
        )
        self.interactions.replace(
            lookup_join(stored_df, customer_keys, "customer", "left_anti")
        )


def _compute_cooccurrence_counts(interactions: DataFrame) -> DataFrame:
    matrix = ViewMatrix.of(interactions)
    return select_canonical_pairs(score_pairs(matrix), "co").union(
        matrix.products.df.select("product", "product", "n")
    )
