"""Test that two models are compared by product pair without shuffling their rows."""

from itertools import combinations

from tests import support
from tests.support import (
    EDGE_CASE_KEYS,
    assert_same_rows,
    timestamp_at,
    create_session,
    create_df,
    write_parquet,
)
from viewkin.operators.comparing import with_previous_values
from viewkin.plans.training import ingest_during_retrain
from viewkin.schemas import SIMILARITY, VIEW_MESSAGES


def test_each_pair_gets_previous_value_or_null(spark):
    session = create_session(spark, {"spark.viewkin.taskRows": "20"})
    pairs = list(combinations(sorted(EDGE_CASE_KEYS), 2))
    previous_values = {
        pair: 1 / (n + 1) for n, pair in enumerate([*pairs, ("gone", "p1")]) if n % 3
    }
    current_rows = [(*pair, 1 / (n + 2)) for n, pair in enumerate(pairs) if n % 4 != 1]
    previous_df = create_df(
        session, [(*pair, value) for pair, value in previous_values.items()], SIMILARITY
    )
    result_df = with_previous_values(
        create_df(session, current_rows, SIMILARITY), previous_df, "before"
    )
    assert_same_rows(
        result_df,
        [(a, b, previous_values.get((a, b)), value) for a, b, value in current_rows],
    )


def test_training_runs_are_compared_without_shuffle_join(spark, tmp_path):
    write_parquet(tmp_path / "interactions.parquet", [("C1", "A"), ("C1", "B")])
    write_parquet(
        tmp_path / "view_stream.parquet",
        [(1, timestamp_at(0), timestamp_at(0), "C1,C")],
        VIEW_MESSAGES,
    )
    result_df = ingest_during_retrain(
        create_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        str(tmp_path),
    )
    assert "hashpartitioning(p1" not in support.get_physical_plan(result_df)
    assert_same_rows(
        result_df, [("A", "B", 1.0, 1.0), ("A", "C", None, 1.0), ("B", "C", None, 1.0)]
    )
