"""Test that shards are balanced, co-locate identical texts and have contiguous slot numbers."""

import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_corpus_df,
    generate_prose,
    read_stored_rows,
)
from tests.support import MANY_PARTITIONS_CONF, to_multiset
from tickloom.llm import queries, sharding


def compute_shard_skew(assignments: pd.DataFrame) -> pd.Series:
    """Return the maximum relative deviation from the per-shard mean for bytes, tokens and rows."""
    totals = (
        assignments.assign(rows=1).groupby("shard")[["size", "n_tokens", "rows"]].sum()
    )
    return (totals / totals.mean() - 1).abs().max()


def assert_contiguous_slots(assignments: pd.DataFrame) -> None:
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard")["slot"]
    )


def test_bin_pack_maximizes_dot_product_among_shards_with_capacity():
    capacity = np.array([[5.0, 9.0, 1.0], [5.0, 1.0, 9.0], [0.5, 99.0, 99.0]])
    shard_ids, remaining_capacity = sharding.bin_pack(
        np.array([[1.0, 0.0, 3.0], [1.0, 4.0, 0.0]]), capacity
    )
    assert shard_ids.tolist() == [1, 0]
    assert remaining_capacity.tolist() == [[4, 5, 1], [4, 1, 6], [0.5, 99, 99]]


def test_oversized_groups_are_spread_across_shards():
    shard_ids = {
        sharding.bin_pack(np.ones((1, 3)), np.full((8, 3), 1 / 8), seed=batch_id)[0][0]
        for batch_id in range(100)
    }
    assert shard_ids == set(range(8))


def test_sample_corpus_is_balanced_in_all_dimensions(spark, sample_dir):
    assignments = queries.balanced_shards(spark, sample_dir).toPandas()
    texts = assignments["doc_id"].map(
        dict(read_stored_rows(sample_dir, "documents", "doc_id", "text"))
    )
    assert set(assignments["shard"]) == set(range(8))
    assert (compute_shard_skew(assignments) <= [0.005, 0.05, 0.05]).all()
    assert assignments.groupby(texts)["shard"].nunique().max() == 1
    assert_contiguous_slots(assignments)


def test_balances_competing_dimensions_across_batches_regardless_of_partitioning(
    spark, settings
):
    rng = random.Random(6)
    rows = [
        (doc_id, f"{doc_id}" + rng.choice(["x", " x"]) * int(rng.paretovariate(2) * 50))
        for doc_id in range(4000)
    ]
    baseline_df = sharding.assign_shards(
        create_corpus_df(spark, rows), 5, groups_per_lot=500
    )
    assert (compute_shard_skew(baseline_df.toPandas()) <= [0.01, 0.03, 0.03]).all()
    expected = to_multiset(baseline_df)
    settings(MANY_PARTITIONS_CONF)
    assert (
        to_multiset(
            sharding.assign_shards(
                create_corpus_df(spark, rows[::-1]).repartition(7),
                5,
                groups_per_lot=500,
            )
        )
        == expected
    )


@pytest.mark.parametrize("common, shards_of_group", [(generate_prose(0), 8), (None, 1)])
def test_bytes_stay_balanced_with_heavily_duplicated_text(
    spark, settings, common, shards_of_group
):
    settings(MANY_PARTITIONS_CONF)
    rows = [
        (doc_id, generate_prose(doc_id) if doc_id % 3 else common)
        for doc_id in range(1800)
    ]
    assignments = sharding.assign_shards(create_corpus_df(spark, rows), 8).toPandas()
    assert compute_shard_skew(assignments)["size"] <= 0.01
    assert (
        assignments["shard"][assignments["doc_id"] % 3 == 0].nunique()
        == shards_of_group
    )
    assert_contiguous_slots(assignments)


def test_handles_edge_case_rows(spark):
    assignments_df = sharding.assign_shards(
        create_corpus_df(spark, EDGE_CASE_DOCUMENTS), 3
    )
    encoded_docs = [
        (doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    expected = Counter(
        (doc_id, len(text_bytes) + 1, zlib.crc32(text_bytes))
        for doc_id, text_bytes in encoded_docs
    )
    assert to_multiset(assignments_df, "doc_id", "size", "text_crc32") == expected
    assert_contiguous_slots(assignments_df.toPandas())


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    docs_df = create_corpus_df(
        spark,
        [
            *EDGE_CASE_DOCUMENTS,
            *[(doc_id, generate_prose(doc_id)) for doc_id in range(40)],
        ],
    )
    sharding.write_shards(docs_df, str(tmp_path / "shards"), 3)
    assignments = sharding.assign_shards(docs_df, 3).orderBy("slot").collect()
    for shard in range(3):
        shard_table = pq.read_table(tmp_path / "shards" / f"shard={shard}")
        assert shard_table["doc_id"].to_pylist() == [
            row.doc_id for row in assignments if row.shard == shard
        ]
