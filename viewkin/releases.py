"""Publish externally trained models, with validation and rollback."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewkin.sources.tables import Table
from viewkin.store import Store

log = logging.getLogger(__name__)

# `failure` is null if the version passed validation. `serving` is the version being served after validation.
CHECK_SCHEMA = "name string, failure string, serving string"

# Slightly above 1 to allow for floating-point rounding in the cosine similarity.
MAX_SIMILARITY = 1.000000001


class ModelRegistry:
    """Tracks named versions of a store's model and records their validation results in the `checks` table."""

    def __init__(self, store: Store, max_missing_percent: int = 10):
        self.checks = Table(store.spark, f"{store.path}/model_checks", CHECK_SCHEMA)
        self._model = store.model
        self._max_missing_percent = max_missing_percent

    def serving(self) -> str | None:
        """Return the name of the latest version that passed validation, or None."""
        version = self.checks.version()
        return (
            self.checks.appended(version - 1, version).first().serving
            if version
            else None
        )

    def release(self, name: str, model: DataFrame) -> bool:
        """Publish `model` and validate the stored copy, rolling back to the previous model on failure.

        Rollback copies the previous model without retraining; if there was none, the current model is empty.
        Idempotent: a retry completes an interrupted release and is otherwise a no-op. Returns whether validation passed.
        """
        if name not in self.checks.labels():
            previous_model = self._model.read_before(name)
            failure = check_model(
                self._model.replace(model, name),
                previous_model,
                self._max_missing_percent,
            )
            if failure:
                log.warning("Model %s is rolled back: %s", name, failure)
                self._model.replace(previous_model, f"{name}-undone")
            result_cols = (
                F.lit(value)
                for value in (name, failure, self.serving() if failure else name)
            )
            result_df = self.checks.spark.range(0, 1, numPartitions=1).select(
                *result_cols
            )
            self.checks.append(result_df.toDF("name", "failure", "serving"), name)
        return self.checks.read().where(F.col("name") == name).first().failure is None


def check_model(
    model: DataFrame, previous_model: DataFrame, max_missing_percent: int = 10
) -> str | None:
    """Validate `model` as a replacement for `previous_model`; return the failure reasons, or None if it passes."""
    pairs = model.groupBy(
        F.expr("least(p1, p2) AS a"), F.expr("greatest(p1, p2) AS b")
    ).agg(
        F.expr("count(*) > 1 AS repeated"),
        F.expr(f"NOT every(value > 0 AND value <= {MAX_SIMILARITY}D) AS invalid"),
    )
    candidate_products = pairs.selectExpr(
        "stack(2, a, b) AS product",
        "true AS is_new",
        "a = b AS own",
        "repeated",
        "invalid",
    )
    previous_products = previous_model.selectExpr(
        "stack(2, p1, p2)", "false", "false", "false", "false"
    )
    flag_aggs = (
        F.bool_or(flag).alias(flag) for flag in ("is_new", "own", "repeated", "invalid")
    )
    product_flags = (
        candidate_products.union(previous_products)
        .groupBy("product")
        .agg(*flag_aggs, F.expr("bool_or(NOT is_new) AS was_known"))
    )
    failure_conditions = {
        "a product is paired with itself": "bool_or(own)",
        "a value is out of range": "bool_or(invalid)",
        "a pair comes twice": "bool_or(repeated)",
        "too many products are missing": f"100 * count_if(NOT is_new) > {max_missing_percent} * count_if(was_known)",
    }
    results = product_flags.selectExpr(*failure_conditions.values()).first()
    return (
        "; ".join(
            reason for reason, failed in zip(failure_conditions, results) if failed
        )
        or None
    )
