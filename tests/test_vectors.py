"""SVD embeddings can be computed without materializing customer vectors."""

import numpy as np
import pyarrow.parquet as pq

from tests.support import create_session, make_skewed_interactions, create_df
from viewkin.learning.vectors import compute_svd_embeddings
from viewkin.sources.folders import ManagedFolder
from viewkin.sources.scratch import scratch_in


def test_basket_aggregation_matches_join_based_embeddings(spark, tmp_path):
    def compute_projection(session):
        embeddings = sorted(
            compute_svd_embeddings(
                create_df(session, make_skewed_interactions()), rank=3
            ).collect()
        )
        basis = np.array([row.vector for row in embeddings])
        return basis @ basis.T

    with scratch_in(ManagedFolder(spark, str(tmp_path / "scratch"))):
        basket_projection = compute_projection(spark)
    assert not any(
        {"customer", "vector"} <= set(pq.read_schema(file).names)
        for file in tmp_path.rglob("*.parquet")
    )
    join_projection = compute_projection(
        create_session(spark, {"spark.viewkin.broadcastBytes": "0"})
    )
    np.testing.assert_allclose(basket_projection, join_projection, atol=1e-8)
