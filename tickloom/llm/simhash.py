"""Near-duplicate document detection using SimHash fingerprints.

Fingerprints follow Charikar (2002). Candidate generation uses the pigeonhole scheme of Manku, Jain and Das Sarma,
"Detecting Near-Duplicates for Web Crawling" (2007): with the 64 bits split into blocks, two fingerprints within
Hamming distance ``d`` differ in at most ``d`` blocks. Each combination of ``d`` *free* blocks defines one table, keyed
by the remaining blocks, and every near-duplicate pair shares a bucket in at least one table.

Fingerprints are deduplicated before the search. Oversized buckets are never self-joined: their free bits are split
into blocks again, which does not lose any pairs.
"""

from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tickloom.llm.documents import document_key, unique_column_name, with_lookup
from tickloom.llm.texts import sliced_udf
from tickloom.operators.components import find_connected_components
from tickloom.operators.joins import join_lookup
from tickloom.operators.ranking import top_n_per_key
from tickloom.runtime import write_and_reread

FINGERPRINT_BITS = 64
ALL_BITS_MASK = -1
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Two free blocks out of six give 15 tables with keys of at least 42 bits, which keeps random collisions rare
# among hundreds of billions of fingerprints.
SHARED_BLOCKS = 4
BUCKET_LIMIT = 256
SHINGLES_PER_BATCH = (1 << 16) - 1

BUCKET_COLUMNS = ["free", "shared"]


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a text as a signed 64-bit integer.

    Words are split on ASCII whitespace, and A-Z are lowercased. A bit is set if it is set in more than half of the
    XXH64 hashes of the space-joined shingles, including duplicates. A text shorter than ``shingle_words`` forms a
    single shingle. Null texts and texts without words have fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        contents = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return pa.array(
            [
                _compute_simhash(content.lower().split(), shingle_words)
                for content in contents
            ],
            pa.int64(),
        )

    return sliced_udf(fingerprint_batch, "bigint")(text)


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return all pairs ``low`` < ``high`` of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    ``bucket_limit`` is the maximum bucket size for pairwise comparison. It does not affect the result.
    """
    # A bucket with at most max_distance free bits cannot be split further, and has at most 2**max_distance members.
    bucket_limit = max(bucket_limit, 2**max_distance)
    initial_masks = lit(_generate_submasks(ALL_BITS_MASK, max_distance)).cast(
        "array<bigint>"
    )
    pending = fingerprints.select("fingerprint", explode(initial_masks).alias("free"))
    pair_dfs = []
    while True:
        entries = pending.withColumn(
            "shared", col("fingerprint").bitwiseAND(bitwise_not("free"))
        )
        bucket_sizes = entries.groupBy(*BUCKET_COLUMNS).count().filter(col("count") > 1)
        members = write_and_reread(join_lookup(entries, bucket_sizes, BUCKET_COLUMNS))
        pair_dfs.append(
            _verify_candidate_pairs(
                members.filter(col("count") <= bucket_limit), max_distance
            )
        )
        oversized = members.filter(col("count") > bucket_limit)
        # Safe to collect: the possible masks depend only on the distance (at distance 2: 15, then 225 the next round).
        masks = [row.free for row in oversized.select("free").distinct().collect()]
        if not masks:
            return reduce(DataFrame.unionByName, pair_dfs).distinct()
        pending = _split_oversized_buckets(
            oversized.select("fingerprint", "free").distinct(), masks, max_distance
        )


def find_near_duplicate_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each input row's id, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints within ``max_distance`` bits are connected, and grouping is transitive. Null and empty texts have
    fingerprint 0 and are matched like any other. ``component_id`` is null only if every id in the group is null.
    """
    return _with_representative_keys(
        documents, id_column, text_column, shingle_words, max_distance
    ).select(
        col("key.id").alias(id_column),
        "fingerprint",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row per group from :func:`find_near_duplicate_groups`: the one with the minimum id.

    Ties between rows with that id are broken by a content hash, so the result is deterministic.
    """
    clustered = _with_representative_keys(
        documents, id_column, text_column, shingle_words, max_distance
    )
    key_counts = clustered.groupBy(
        "key", (col("key") == col("leader")).alias("leads")
    ).count()
    duplicate_keys = write_and_reread(
        key_counts.filter(~col("leads") | (col("count") > 1)).select("key", "leads")
    )
    key = document_key(id_column, text_column)
    flag_column = unique_column_name(documents, "leads")
    flagged = with_lookup(documents, key, duplicate_keys, flag_column)
    deduped = flagged.filter(col(flag_column).isNull())
    if not duplicate_keys.filter("leads").isEmpty():
        rank_column = unique_column_name(documents, "place")
        row_hash = xxhash64(struct("*").cast("string"))
        deduped = deduped.union(
            top_n_per_key(
                flagged.filter(col(flag_column)), [key], [row_hash], 1, rank_column
            ).drop(rank_column)
        )
    return deduped.drop(flag_column)


def _with_representative_keys(
    documents: DataFrame,
    id_column: str,
    text_column: str,
    shingle_words: int,
    max_distance: int,
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader``, the minimum key in its group."""
    key = document_key(id_column, text_column).alias("key")
    fingerprints = write_and_reread(
        documents.select(
            key, fingerprint(text_column, shingle_words).alias("fingerprint")
        )
    )
    min_keys = write_and_reread(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    roots = find_connected_components(
        find_near_duplicate_pairs(min_keys, max_distance)
    ).toDF("fingerprint", "root")
    with_roots = min_keys.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    representatives = join_lookup(
        with_roots,
        with_roots.groupBy("root").agg(F.min("first").alias("leader")),
        ["root"],
    )
    return join_lookup(
        fingerprints, representatives.select("fingerprint", "leader"), ["fingerprint"]
    )


def _split_oversized_buckets(
    oversized: DataFrame, masks: list[int], max_distance: int
) -> DataFrame:
    """Expand each fingerprint to one row per submask of its ``free`` bits."""
    rows = [
        {"free": mask, "narrower": submask}
        for mask in masks
        for submask in _generate_submasks(mask, max_distance)
    ]
    submasks = oversized.sparkSession.createDataFrame(pa.Table.from_pylist(rows))
    return oversized.join(broadcast(submasks), "free").select(
        "fingerprint", col("narrower").alias("free")
    )


def _generate_submasks(mask: int, max_distance: int) -> list[int]:
    """Split the set bits of ``mask`` into blocks and return a mask for each combination of ``max_distance`` blocks."""
    bits = [
        bit
        for bit in np.left_shift(np.int64(1), np.arange(FINGERPRINT_BITS)).tolist()
        if mask & bit
    ]
    blocks = [
        int(block.sum())
        for block in np.array_split(bits, min(len(bits), max_distance + SHARED_BLOCKS))
    ]
    return [sum(free_blocks) for free_blocks in combinations(blocks, max_distance)]


def _verify_candidate_pairs(members: DataFrame, max_distance: int) -> DataFrame:
    low, high = (
        members.select(*BUCKET_COLUMNS, col("fingerprint").alias(name))
        for name in ("low", "high")
    )
    within_distance = bit_count(col("low").bitwiseXOR(col("high"))) <= max_distance
    return (
        low.join(high, BUCKET_COLUMNS)
        .filter((col("low") < col("high")) & within_distance)
        .select("low", "high")
    )


def _compute_simhash(words: list[bytes], shingle_words: int) -> int:
    shingles = zip(
        *[islice(words, shift, None) for shift in range(min(shingle_words, len(words)))]
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(chunk)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )
