"""Balance shards by bytes, tokens and rows using vector bin packing.

Documents with identical text form a group, whose *demand* is its fraction of the corpus in each of the three
dimensions. Groups are assigned largest first, each to the shard that maximises the dot product of its demand and the
residual capacity (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011).

The heuristic is sequential, so it runs in two stages. The few heavy groups are packed first, on the driver. The rest
are hashed into batches (the ``lot`` column), and one task packs each batch into its share of the remaining capacity.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from tickloom.llm.documents import (
    WORD_PATTERN,
    document_key,
    unique_column_name,
    with_lookup,
)
from tickloom.llm.ranges import with_exclusive_running_sum
from tickloom.operators.joins import join_lookup
from tickloom.runtime import write_and_reread

DIMENSIONS = ["bytes", "tokens", "rows"]
# A heavy group fills at least this fraction of a shard in some dimension, so there are at most 3 * 64 per shard.
HEAVY_GROUP_FRACTION = 1 / 64
GROUPS_PER_BATCH = 20_000
# At high shard counts, batches grow so that each still has this many groups per shard for balancing.
BATCH_GROUPS_PER_SHARD = 64


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokens_column: str | None = None,
    groups_per_lot: int = GROUPS_PER_BATCH,
) -> DataFrame:
    """Return the id, ``size``, ``n_tokens``, ``text_crc32``, ``shard`` and ``slot`` of each input row.

    ``size`` is the text's UTF-8 byte length plus one for a separator; null text is treated as empty. Token counts
    come from ``tokens_column`` (null or negative values count as 0) and default to the word count. ``slot`` is the
    zero-based row number within a shard, ordered by id. The result is independent of input partitioning.

    Bytes are the hard constraint; tokens and rows are balanced as far as byte balance allows. Identical texts,
    including duplicate rows, share a shard. A group is split, by id, only if it exceeds a shard's byte capacity.
    """
    assigned = _assign_shard_slots(
        documents, num_shards, id_column, text_column, tokens_column, groups_per_lot
    )
    return assigned.select(
        col("key.id").alias(id_column),
        "size",
        "n_tokens",
        "text_crc32",
        "shard",
        "slot",
    )


def write_shards(
    documents: DataFrame,
    output_dir: str,
    num_shards: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokens_column: str | None = None,
) -> None:
    """Write full rows as Parquet to ``shard=N`` in a new ``output_dir``, as assigned by :func:`assign_shards`.

    A large shard is written by multiple tasks. Reading its files in name order yields its rows in slot order.
    """
    assigned = _assign_shard_slots(
        documents, num_shards, id_column, text_column, tokens_column, GROUPS_PER_BATCH
    )
    slots = assigned.groupBy("key").agg(F.min(struct("shard", "slot")))
    slot_column = unique_column_name(documents, "place")
    with_slots = with_lookup(
        documents, document_key(id_column, text_column), slots, slot_column
    )
    ordered = with_slots.withColumn("shard", col(slot_column)["shard"]).orderBy(
        "shard", col(slot_column)["slot"]
    )
    ordered.drop(slot_column).write.partitionBy("shard").parquet(output_dir)


def bin_pack(
    demands: np.ndarray, capacity: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard for each row of ``demands`` and the residual capacity. ``capacity`` has one row per shard.

    Only shards with enough free bytes are candidates for a group; if there are none, it goes to one of the shards
    with the most free bytes. ``seed`` breaks ties so that batches do not all send their largest group to one shard.
    """
    shard_order = np.random.default_rng(seed).permutation(len(capacity))
    residual = capacity[shard_order]
    assignments = np.zeros(len(demands), np.int32)
    for group in np.argsort(-demands.max(axis=1), kind="stable"):
        demand = demands[group]
        free_space = residual[:, 0]
        fits = free_space >= demand[0]
        best = np.where(fits, residual @ demand, -np.inf).argmax()
        if not fits[best]:
            best = np.isclose(
                free_space, free_space.max(), rtol=2 * HEAVY_GROUP_FRACTION, atol=0
            ).argmax()
        assignments[group] = shard_order[best]
        residual[best] -= demand
    return assignments, residual[np.argsort(shard_order)]


def _assign_shard_slots(
    documents: DataFrame,
    num_shards: int,
    id_column: str,
    text_column: str,
    tokens_column: str | None,
    groups_per_lot: int,
) -> DataFrame:
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    sizes = _split_oversized_groups(
        write_and_reread(
            _compute_document_sizes(documents, id_column, text_column, tokens_column)
        ),
        num_shards,
    )
    demand_aggs = [
        F.sum("size").alias("bytes"),
        F.sum("n_tokens").alias("tokens"),
        count("*").alias("rows"),
    ]
    groups = write_and_reread(sizes.groupBy("group").agg(*demand_aggs))
    assigned = join_lookup(
        sizes,
        write_and_reread(_assign_groups_to_shards(groups, num_shards, groups_per_lot)),
        ["group"],
    )
    return with_exclusive_running_sum(
        assigned, ["shard"], ["key", "serial"], lit(1), "slot"
    )


def _compute_document_sizes(
    documents: DataFrame, id_column: str, text_column: str, tokens_column: str | None
) -> DataFrame:
    """Project documents to narrow rows of keys, sizes and hashes. A hash collision only co-locates two texts."""
    text = coalesce(text_column, lit(""))
    n_tokens = (
        greatest(col(tokens_column), lit(0))
        if tokens_column
        else regexp_count(text, lit(WORD_PATTERN))
    )
    return documents.select(
        document_key(id_column, text_column).alias("key"),
        monotonically_increasing_id().alias("serial"),
        xxhash64(text).alias("group"),
        (octet_length(text).cast("bigint") + 1).alias("size"),
        n_tokens.cast("bigint").alias("n_tokens"),
        crc32(text.cast("binary")).alias("text_crc32"),
    )


def _split_oversized_groups(sizes: DataFrame, num_shards: int) -> DataFrame:
    """Split groups that exceed a shard's byte capacity. There are fewer such groups than shards."""
    shard_bytes = (sizes.agg(F.sum("size")).first()[0] or 0) / num_shards
    group_flags = sizes.groupBy("group").agg(
        (F.sum("size") > shard_bytes).alias("oversized")
    )
    flagged = sizes.join(
        broadcast(write_and_reread(group_flags.filter("oversized"))), "group", "left"
    )
    return flagged.withColumn(
        "group", when(col("oversized"), xxhash64("key")).otherwise(col("group"))
    )


def _assign_groups_to_shards(
    groups: DataFrame, num_shards: int, groups_per_lot: int
) -> DataFrame:
    """Return the ``shard`` assigned to each ``group``."""
    num_groups, *sums = groups.agg(
        count("*"), *[F.sum(name) for name in DIMENSIONS]
    ).first()
    totals = np.array([total or 1 for total in sums], float)
    is_heavy = _largest_share(totals) >= HEAVY_GROUP_FRACTION / num_shards

    def compute_demands(table: pa.Table) -> np.ndarray:
        return np.column_stack([table[name].to_numpy() for name in DIMENSIONS]) / totals

    heavy = groups.filter(is_heavy).toArrow().sort_by("group")
    heavy_shards, residual = bin_pack(
        compute_demands(heavy), np.full((num_shards, len(DIMENSIONS)), 1 / num_shards)
    )
    residual = np.maximum(residual, np.finfo(float).tiny)
    capacity_shares = residual / residual.sum(axis=0)

    def pack_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by("group")
        demands = compute_demands(batch)
        assignments, _ = bin_pack(
            demands, capacity_shares * demands.sum(axis=0), seed=batch["lot"][0].as_py()
        )
        return pa.table({"group": batch["group"], "shard": assignments})

    num_batches = max(
        1,
        math.ceil(
            num_groups / max(groups_per_lot, BATCH_GROUPS_PER_SHARD * num_shards)
        ),
    )
    batched = groups.filter(~is_heavy).withColumn(
        "lot", pmod("group", lit(num_batches))
    )
    light = batched.groupBy("lot").applyInArrow(pack_batch, "group bigint, shard int")
    return light.union(
        groups.sparkSession.createDataFrame(
            pa.table({"group": heavy["group"], "shard": heavy_shards})
        )
    )


def _largest_share(totals: np.ndarray) -> Column:
    return greatest(
        *[col(name) / float(total) for name, total in zip(DIMENSIONS, totals)]
    )
