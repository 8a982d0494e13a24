"""Test SimHash grouping against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_corpus_df,
    null_last,
    generate_prose,
    read_stored_rows,
)
from tests.support import to_multiset, create_df
from tickloom.llm import queries, simhash


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = {fp: {fp} for fp in fingerprints}
    for left, right in combinations(groups, 2):
        if (left ^ right).bit_count() <= 2:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    doc_ids = [doc_id for doc_id, _ in rows]
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in zip(doc_ids, fingerprints)
                    if other_fp in groups[fp]
                ),
                key=null_last,
            ),
        )
        for doc_id, fp in zip(doc_ids, fingerprints)
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    near_duplicates = [
        (doc_id, generate_prose(7, 1500) + " " + generate_prose(doc_id, doc_id % 9))
        for doc_id in range(10, 70)
    ]
    return [*EDGE_CASE_DOCUMENTS, *near_duplicates, (5, generate_prose(3).upper())]


@pytest.fixture(scope="module")
def expected(rows) -> list[tuple]:
    return reference_groups(rows)


def test_groups_match_reference_on_edge_cases_and_near_duplicates(
    spark, rows, expected
):
    actual = simhash.find_near_duplicate_groups(create_corpus_df(spark, rows)).collect()
    assert Counter(
        (doc_id, fp % 2**64, canonical_id) for doc_id, fp, canonical_id in actual
    ) == Counter(expected)
    assert len({fp for _, fp, canonical_id in expected if canonical_id == 10}) > 3


def test_keeps_exactly_one_row_per_group(spark, rows, expected):
    docs_df = create_corpus_df(spark, rows)
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df, "doc_id") == Counter(
        (doc_id,) for doc_id, _, canonical_id in set(expected) if doc_id == canonical_id
    )


@pytest.mark.parametrize(
    "distance, bucket_limit", [(2, 256), (2, 4), (3, 64), (1, 2), (0, 256)]
)
def test_finds_all_pairs_in_oversized_buckets(spark, distance, bucket_limit):
    rng = random.Random(3)
    base_fp = rng.getrandbits(64)
    perturbed_fps = {
        base_fp ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for _ in range(500)
    }
    fingerprints = [
        fp - 2**63
        for fp in perturbed_fps | {base_fp ^ low_bits for low_bits in range(300)}
    ]
    pairs_df = simhash.find_near_duplicate_pairs(
        create_df(spark, "fingerprint bigint", zip(fingerprints)),
        distance,
        bucket_limit,
    )
    all_pairs = combinations(sorted(fingerprints), 2)
    assert to_multiset(pairs_df) == Counter(
        (low, high)
        for low, high in all_pairs
        if ((low ^ high) % 2**64).bit_count() <= distance
    )


def test_groups_match_reference_on_sample_corpus(spark, sample_dir):
    expected = reference_groups(
        read_stored_rows(sample_dir, "documents", "doc_id", "text")
    )
    expected_hex = Counter(
        (doc_id, f"{fp:016x}", canonical_id) for doc_id, fp, canonical_id in expected
    )
    assert to_multiset(queries.simhash_groups(spark, sample_dir)) == expected_hex
