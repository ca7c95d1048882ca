"""Rerank recommendations by the predicted probability that the customer views each item."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewkin.operators.interactions import distinct_interactions, drop_null_keys
from viewkin.operators.joins import lookup_join, prefilter_by_keys
from viewkin.operators.recommend import get_top_neighbours
from viewkin.operators.sequences import (
    SESSION_GAP_MINUTES,
    with_follow_through,
    with_previous_event,
)
from viewkin.sources.scratch import materialize, materialize_with_stats

log = logging.getLogger(__name__)

# All features are available at request time.
FEATURES = (
    "rank",
    "score",
    "log1p(coalesce(item_customers, 0))",
    "log1p(coalesce(basket_size, 0))",
    "int(seen_before IS NOT NULL)",
    "int(last_active_at IS NOT NULL)",
)


@dataclass(frozen=True)
class RerankResult:
    """Predictions as `(request_id, item, followed, probability)` and their ROC AUC, or None if it is undefined."""

    predictions: DataFrame
    area_under_roc: float | None


def build_labelled_impressions(
    requests: DataFrame, model: DataFrame, views: DataFrame, interactions: DataFrame
) -> DataFrame:
    """Return one row per request and recommended item, with its `features` and `followed` label."""
    # Use arrival time to avoid leakage: a view sent before the request but arriving after it was not yet available.
    arrivals = views.selectExpr("customer", "arrived_at AS last_active_at")
    enriched_requests = with_previous_event(
        drop_null_keys(requests),
        arrivals,
        ["customer"],
        "last_active_at",
        SESSION_GAP_MINUTES,
    )
    impressions = materialize(
        lookup_join(enriched_requests, get_top_neighbours(model), "product")
    )
    features_df = lookup_join(
        with_follow_through(impressions, views),
        _compute_history_features(impressions, interactions),
        ["customer", "item"],
    )
    feature_exprs = ", ".join(f"double({feature})" for feature in FEATURES)
    return features_df.selectExpr(
        "request_id",
        "requested_at",
        "item",
        "viewed_at IS NOT NULL AS followed",
        f"array({feature_exprs}) AS features",
    )


def _compute_history_features(
    impressions: DataFrame, interactions: DataFrame
) -> DataFrame:
    """Compute `item_customers`, `basket_size` and `seen_before` for each customer-item pair in `impressions`."""
    history = materialize(
        distinct_interactions(interactions).withColumnRenamed("product", "item")
    )
    item_counts = history.groupBy("item").agg(F.count("*").alias("item_customers"))
    pairs = materialize_with_stats(impressions.select("customer", "item").distinct())
    customer_history = prefilter_by_keys(history, pairs.distinct("customer"))
    basket_sizes = customer_history.groupBy("customer").agg(
        F.count("*").alias("basket_size")
    )
    pairs_with_counts = lookup_join(
        lookup_join(pairs.df, item_counts, "item", "left"),
        basket_sizes,
        "customer",
        "left",
    )
    return pairs_with_counts.join(
        customer_history.withColumn("seen_before", F.lit(True)),
        ["customer", "item"],
        "left",
    )


def rerank(impressions: DataFrame, split_date: date) -> RerankResult:
    """Fit a logistic regression on impressions before `split_date` and score those on or after it."""
    split = materialize_with_stats(
        impressions.withColumn(
            "training", F.expr(f"date(requested_at) < DATE '{split_date}'")
        ),
        training="array(count_if(training AND followed), count_if(training AND NOT followed))",
        scored="array(count_if(NOT training AND followed), count_if(NOT training AND NOT followed))",
    )
    labelled_df = split.df.withColumn("label", F.expr("double(followed)"))
    num_positive, num_negative = split.totals["training"]
    if num_positive and num_negative:
        probability = _fit_click_probability(labelled_df.where("training"))
    else:
        # Fitting requires both classes, so fall back to the Laplace-smoothed base rate.
        probability = F.lit((num_positive + 1) / (num_positive + num_negative + 2))
    scored_df = labelled_df.where("NOT training").withColumn("probability", probability)

    auc = None
    if all(split.totals["scored"]):
        auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
            scored_df
        )
    log.info("Area under the ROC curve from %s on: %s", split_date, auc)
    return RerankResult(
        scored_df.select("request_id", "item", "followed", "probability"), auc
    )


def _fit_click_probability(training_df: DataFrame) -> Column:
    """Fit the model and return it as a SQL expression over `features`, which also works in streaming queries."""
    estimator = LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4)
    model = estimator.fit(
        training_df.withColumn("features", array_to_vector("features"))
    )
    terms = [
        f"{weight}D * features[{index}]"
        for index, weight in enumerate(model.coefficients)
    ]
    return F.expr(f"1 / (1 + exp(-({model.intercept}D + {' + '.join(terms)})))")
