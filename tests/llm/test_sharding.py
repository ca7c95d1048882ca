import random
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_document_rows, random_text
from tests.support import assert_same_rows, rows, create_df
from viewkin.llm.jobs import link_related_documents
from viewkin.llm.sharding import assign_shards, compute_move_quotas, write_shards


def assert_balanced_and_contiguous(assignments, n_shards):
    sizes = [
        sum(row.shard == shard for row in assignments) for shard in range(n_shards)
    ]
    assert max(sizes) - min(sizes) <= 1
    assert sorted((row.shard, row.slot) for row in assignments) == [
        (shard, slot) for shard in range(n_shards) for slot in range(sizes[shard])
    ]


@given(
    st.dictionaries(
        st.permutations(range(4)).map(lambda order: tuple(order[:2])), st.integers(1, 9)
    ),
    st.lists(st.integers(0, 5), min_size=4, max_size=4),
)
def test_quotas_allow_all_swaps_and_respect_shard_capacity(
    requested_moves, spare_capacity
):
    quotas = Counter(compute_move_quotas(requested_moves, spare_capacity))
    assert all(
        min(count, requested_moves.get(move[::-1], 0)) <= quotas[move] <= count
        for move, count in requested_moves.items()
    )
    assert all(
        sum(quotas[other, shard] - quotas[shard, other] for other in range(4))
        <= spare_capacity[shard]
        for shard in range(4)
    )


def test_duplicates_are_colocated_and_oversized_group_fills_its_shard(either, tmp_path):
    texts = (
        ["hot"] * 70
        + [random_text(n % 12, 5) for n in range(36)]
        + [random_text(f"own {n}", 5) for n in range(90)]
    )
    docs_df = documents(either, make_document_rows(texts) + EDGE_CASE_ROWS)
    sharded_df = assign_shards(docs_df, link_related_documents(docs_df), shards=4)
    assignments = sharded_df.collect()
    assert_same_rows([tuple(row[:-2]) for row in assignments], rows(docs_df))
    assert_balanced_and_contiguous(assignments, 4)
    assert (
        len({(row.text, row.shard) for row in assignments if row.text in texts[70:106]})
        == 12
    )
    assert (
        max(Counter(row.shard for row in assignments if row.text == "hot").values())
        >= 35
    )

    write_shards(sharded_df.select("doc_id", "shard", "slot"), str(tmp_path / "shards"))
    assert len(list(tmp_path.glob("shards/shard=*"))) == 4


def test_swaps_reduce_edge_cut_when_all_shards_are_full(spark):
    rng = random.Random(0)
    edges = [
        (a, a // 10 * 10 + rng.randrange(10)) for a in range(200) for _ in range(4)
    ]
    docs_df = documents(spark, make_document_rows(["text"] * 200))
    edges_df = create_df(spark, [*edges, (1, None), (2, 999)], "a int, b int")

    def count_cut_edges(rounds):
        assignments = assign_shards(
            docs_df, edges_df, shards=4, rounds=rounds
        ).collect()
        assert_balanced_and_contiguous(assignments, 4)
        shard_by_id = {row.doc_id: row.shard for row in assignments}
        return sum(shard_by_id[a] != shard_by_id[b] for a, b in edges)

    assert count_cut_edges(4) < count_cut_edges(0) / 2


def test_rows_with_duplicate_ids_overflow_into_other_shards(spark):
    docs_df = documents(
        spark, [(1, "same", "en", "web")] * 9 + make_document_rows(["same"], first=2)
    )
    assert_balanced_and_contiguous(
        assign_shards(docs_df, link_related_documents(docs_df), shards=16).collect(), 16
    )
