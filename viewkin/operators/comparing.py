"""Compare two persisted models."""

from pyspark.sql import DataFrame

from viewkin.operators.joins import fits_broadcast, lookup_join_pairs
from viewkin.operators.packing import PackedPairs
from viewkin.operators.ranking import add_row_numbers
from viewkin.session import TASK_ROWS, get_num_partitions_for_rows


def with_previous_values(
    model: DataFrame, previous_model: DataFrame, output_col: str
) -> DataFrame:
    """Return `(p1, p2, <output_col>, value)`: each pair in `model` with its value in `previous_model`, or null if absent.

    Both inputs must be trained models: no nulls, and one row per pair with `p1 < p2`. They are scanned more than once.
    """
    spark = model.sparkSession
    neighbour_counts = model.selectExpr("stack(2, p1, p2) AS p").groupBy("p").count()
    # Assign IDs by neighbour count: products with similar counts share many scores, which improves compression.
    product_ids = add_row_numbers(neighbour_counts, ["count", "p"], "j").select(
        "p", "j"
    )
    if not fits_broadcast(product_ids):
        return previous_model.withColumnRenamed("value", output_col).join(
            model, ["p1", "p2"], "right"
        )
    packed = PackedPairs(
        product_ids.rows,
        get_num_partitions_for_rows(spark, model.count() + previous_model.count()),
        TASK_ROWS.of(spark),
    )
    matched = packed.matched(
        lookup_join_pairs(previous_model, product_ids, "p"),
        lookup_join_pairs(model, product_ids, "p"),
    )
    return lookup_join_pairs(matched, product_ids, "j").selectExpr(
        "p1", "p2", f"earlier AS {output_col}", "value"
    )
