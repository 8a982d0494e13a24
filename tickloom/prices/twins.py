"""Find symbol pairs with highly correlated returns, using locality-sensitive hashing (LSH) to avoid a cross join.

Returns are hashed with random hyperplanes (Charikar, "Similarity Estimation Techniques from Rounding Algorithms",
2002), so strongly correlated symbols tend to share a bucket. Both the full history and overlapping windows of 4, 8,
16 and more weeks are hashed, so a recent listing can match an older one even if both are thinly traded. Bucket keys
grow longer with the number of symbols, which keeps the buckets small. No candidate is dropped, and each is verified
by computing its exact correlation.

A bucket key is a subset of the bits in a window's sketch. Spark shuffles the sketches into cells (coarse partitions)
by key prefix. Each cell is then sorted by the remaining bits for each band, which avoids shuffling a sketch once per
band.

The joins use explicit strategy hints. Spark's size estimates do not account for rows produced by Python UDFs or
exploded arrays, so it could otherwise collect arbitrarily large relations on the driver for a broadcast.
"""

import math
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    unix_date,
    xxhash64,
)

from tickloom.functions.numbers import content_digest, is_finite, varies
from tickloom.operators.joins import join_lookup
from tickloom.runtime import fits_broadcast, write_and_reread

MIN_COMMON_DAYS = 60
MIN_CORRELATION = 0.95

MIN_STEP_DAYS = 7
STEPS_PER_WINDOW = 4
# With doubling window lengths and four steps per window, any date range contains a full window of 40% of its length.
# Windows with fewer returns than about that fraction of the common days are skipped; longer windows cover them.
MIN_WINDOW_FRACTION = 0.35
# Prime, so that symbols trading at any regular interval use all slots.
DATE_SLOTS = 257
TILE_SYMBOLS = 64
SKETCH_WORDS = 4
SKETCH_BITS = 64 * SKETCH_WORDS
SKETCH_WORD_COLUMNS = [f"word_{index}" for index in range(SKETCH_WORDS)]
# Probability that a single window misses a pair right at the threshold. Most pairs share many windows.
FALSE_NEGATIVE_RATE = 0.05
SEED = 2002

# Approximate limits on what a task holds in memory. Larger inputs produce more cells, blocks and chunks.
CELL_SYMBOLS = 65_536
BLOCK_RETURNS = 4_000_000
PAIRS_PER_BLOCK = 250_000
SYMBOLS_PER_CHUNK = 64
VALUES_PER_CHUNK = 65_536


class Hashing(NamedTuple):
    """LSH parameters: cells per sketch, bands per cell, key bits for each, and the maximum Hamming distance."""

    cells: int
    bits_per_cell: int
    bands: int
    bits_per_band: int
    max_distance: int

    @classmethod
    def for_size(cls, symbols: int, min_correlation: float) -> Self:
        """Choose parameters that maintain the target false negative rate as the number of symbols grows."""
        flip_prob = max(math.acos(min_correlation) / math.pi, 1e-6)
        cell_bits = (symbols // CELL_SYMBOLS).bit_length()
        band_bits = 8 + symbols.bit_length() - cell_bits

        # Probability of each number of matching bits in two sketches, then of a cell or bucket collision given it.
        match_counts = range(SKETCH_BITS + 1)
        pmf = np.array(
            [
                math.comb(SKETCH_BITS, n)
                * (1 - flip_prob) ** n
                * flip_prob ** (SKETCH_BITS - n)
                for n in match_counts
            ]
        )
        cell_prob, bucket_prob = (
            np.array(
                [
                    math.comb(n, bits) / math.comb(SKETCH_BITS, bits)
                    for n in match_counts
                ]
            )
            for bits in (cell_bits, band_bits)
        )

        def find_min_trials(success_prob: np.ndarray) -> int:
            return next(
                trials
                for trials in count(1)
                if pmf @ (1 - success_prob) ** trials <= FALSE_NEGATIVE_RATE
            )

        bands = find_min_trials(bucket_prob)
        cells = find_min_trials(cell_prob * (1 - (1 - bucket_prob) ** bands))
        max_distance = math.ceil(
            SKETCH_BITS * flip_prob
            + 3 * math.sqrt(SKETCH_BITS * flip_prob * (1 - flip_prob))
        )
        return cls(cells, cell_bits, bands, band_bits, max_distance)


def find_correlated_pairs(
    returns: DataFrame,
    min_common_days: int = MIN_COMMON_DAYS,
    min_correlation: float = MIN_CORRELATION,
) -> DataFrame:
    """Return highly correlated symbol pairs with their exact ``common_days`` and ``correlation``.

    A few pairs may be missed, but there are no false positives. Symbols with identical returns are searched and
    verified once, with the minimum symbol as their representative.
    """
    if not 0.8 <= min_correlation <= 1:
        raise ValueError("Hashing only pays for a least correlation from 0.8 to 1")
    histories = write_and_reread(_collect_return_histories(returns, min_common_days))
    members = write_and_reread(_group_identical_histories(histories))
    representatives = members.where(col("symbol") == col("leader"))
    symbol_count, return_count = representatives.agg(
        F.count("*"), F.sum("return_count")
    ).first()
    lsh_params = Hashing.for_size(symbol_count, min_correlation)

    duplicate_symbols = members.where(col("symbol") != col("leader")).select("symbol")
    unique_histories = histories.join(
        _with_join_hint(duplicate_symbols), "symbol", "left_anti"
    )
    sketches = _compute_sketches(
        unique_histories, max(2, round(MIN_WINDOW_FRACTION * min_common_days))
    )
    scored_pairs = _compute_pair_correlations(
        write_and_reread(_find_candidates(sketches, lsh_params)),
        histories,
        return_count or 0,
    )
    correlated_pairs = scored_pairs.where(
        (col("common_days") >= min_common_days)
        & (col("correlation") >= min_correlation)
    )
    self_pairs = representatives.where("has_copies AND all_finite").select(
        "leader", "leader", "return_count", lit(1.0)
    )
    return _expand_group_pairs(correlated_pairs.union(self_pairs), members)


def _with_join_hint(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if materialized ``df`` fits by measured (not estimated) size, else a sort-merge join."""
    return df.hint("broadcast" if fits_broadcast(df) else "merge")


def _collect_return_histories(returns: DataFrame, min_returns: int) -> DataFrame:
    """Collect each eligible symbol's ``days`` and ``returns`` in date order. The date range bounds the array sizes."""
    histories = returns.groupBy("symbol").agg(
        content_digest("trade_date", "daily_return").alias("digest"),
        F.count("*").alias("return_count"),
        varies("daily_return").alias("varies"),
        bool_and(is_finite(col("daily_return"))).alias("all_finite"),
        sort_array(
            collect_list(struct(unix_date("trade_date").alias("day"), "daily_return"))
        ).alias("entries"),
    )
    eligible = histories.where(
        col("symbol").isNotNull() & col("varies") & (col("return_count") >= min_returns)
    )
    array_columns = {"days": col("entries.day"), "returns": col("entries.daily_return")}
    return eligible.withColumns(array_columns).drop("varies", "entries")


def _group_identical_histories(histories: DataFrame) -> DataFrame:
    """Group symbols with identical returns and map each to its group's representative (``leader``)."""
    groups = histories.groupBy("digest").agg(
        F.min("symbol").alias("leader"), (F.count("*") > 1).alias("has_copies")
    )
    return join_lookup(histories, groups.hint("merge"), ["digest"]).drop(
        "digest", "days", "returns"
    )


def _find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and size of each run of equal ``keys``."""
    is_run_start = np.arange(len(keys[0])) == 0
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    offsets = np.flatnonzero(is_run_start)
    return offsets, np.diff(offsets, append=len(is_run_start))


def _expand_run_indices(offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given runs."""
    return np.arange(sizes.sum()) + np.repeat(offsets + sizes - sizes.cumsum(), sizes)


def _iter_windows(
    symbol_ids: np.ndarray, days: np.ndarray, min_returns: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(step, starts, offsets, sizes)`` for windows with enough returns over each symbol's sorted ``days``.

    Step 0 denotes the full history.
    """
    offsets, sizes = _find_runs(symbol_ids)
    yield 0, np.zeros_like(days[offsets]), offsets, sizes
    span_days = np.repeat(days[offsets + sizes - 1] - days[offsets], sizes)
    step = MIN_STEP_DAYS
    while step <= span_days.max(initial=0):
        for shift in range(STEPS_PER_WINDOW):
            starts = (
                days // step - shift
            ) // STEPS_PER_WINDOW * STEPS_PER_WINDOW + shift
            offsets, sizes = _find_runs(symbol_ids, starts)
            is_eligible = (sizes >= min_returns) & (step <= span_days[offsets])
            yield step, starts[offsets[is_eligible]], offsets[is_eligible], sizes[
                is_eligible
            ]
        step *= 2


def _compute_sketches(histories: DataFrame, min_returns: int) -> DataFrame:
    """Compute a sketch for each window with non-constant returns: one sign bit per hyperplane, in 64-bit words."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hyperplanes = np.random.default_rng(SEED).standard_normal(
            (DATE_SLOTS, SKETCH_BITS)
        )
        chunks = (
            batch.slice(row, SYMBOLS_PER_CHUNK)
            for batch in batches
            for row in range(0, len(batch), SYMBOLS_PER_CHUNK)
        )
        for symbols, days, returns in (chunk.columns for chunk in chunks):
            finite_mask = pc.is_finite(returns.flatten())
            flat_columns = (
                pc.list_parent_indices(days),
                days.flatten(),
                returns.flatten(),
            )
            symbol_ids, days, returns = (
                column.filter(finite_mask).to_numpy() for column in flat_columns
            )
            slots = days % DATE_SLOTS
            for step, starts, offsets, sizes in _iter_windows(
                symbol_ids, days, min_returns
            ):
                if not len(sizes):
                    continue
                indices = _expand_run_indices(offsets, sizes)
                bounds = sizes.cumsum() - sizes
                values = returns[indices]
                centred = values - np.repeat(
                    np.add.reduceat(values, bounds) / sizes, sizes
                )
                flat_indices = (
                    np.repeat(np.arange(len(sizes)) * DATE_SLOTS, sizes)
                    + slots[indices]
                )
                vectors = np.bincount(
                    flat_indices, centred, len(sizes) * DATE_SLOTS
                ).reshape(-1, DATE_SLOTS)
                words = np.packbits(vectors @ hyperplanes > 0, axis=1).view(np.int64)
                columns = [
                    symbols.take(symbol_ids[offsets]),
                    np.full_like(starts, step),
                    starts,
                    *words.T,
                ]
                has_variance = np.minimum.reduceat(
                    values, bounds
                ) < np.maximum.reduceat(values, bounds)
                yield pa.record_batch(
                    columns, ["symbol", "step", "start", *SKETCH_WORD_COLUMNS]
                ).filter(has_variance)

    schema = "symbol string, step int, start int, " + ", ".join(
        f"{word} bigint" for word in SKETCH_WORD_COLUMNS
    )
    return histories.select("symbol", "days", "returns").mapInArrow(
        sketch_batches, schema
    )


def _generate_bit_masks(seed: int, num_masks: int, num_bits: int) -> np.ndarray:
    """Generate ``num_masks`` random masks as 64-bit words, each selecting ``num_bits`` bits of a sketch."""
    mask_bits = np.tile(np.arange(SKETCH_BITS) < num_bits, (num_masks, 1))
    return np.packbits(
        np.random.default_rng(abs(seed)).permuted(mask_bits, axis=1), axis=1
    ).view(np.int64)


def _find_candidates(sketches: DataFrame, lsh_params: Hashing) -> DataFrame:
    """Return candidate pairs: all pairs in buckets dense with near-duplicates, and similar pairs in other buckets."""

    def find_cell_pairs(cell: pa.Table) -> pa.Table:
        cell = cell.take(
            pd.util.hash_array(cell["symbol"].to_numpy(), categorize=False).argsort()
        )
        masks = _generate_bit_masks(
            cell["cell"][0].as_py(), lsh_params.bands, lsh_params.bits_per_band
        )
        words = np.array([cell[word].to_numpy() for word in SKETCH_WORD_COLUMNS])
        similar_pairs, dense_pairs = _find_bucket_pairs(
            words, masks, lsh_params.max_distance, TILE_SYMBOLS
        )
        symbol_columns = [
            cell["symbol"].take(rows)
            for rows in np.divmod(
                np.concatenate([similar_pairs, dense_pairs]), len(cell)
            )
        ]
        is_dense = np.repeat([False, True], [len(similar_pairs), len(dense_pairs)])
        return pa.table([*symbol_columns, is_dense], ["a", "b", "crowded"])

    cell_keys = [
        xxhash64(
            lit(index),
            "step",
            "start",
            *[
                col(word).bitwiseAND(word_mask)
                for word, word_mask in zip(SKETCH_WORD_COLUMNS, mask)
            ],
        )
        for index, mask in enumerate(
            _generate_bit_masks(
                SEED, lsh_params.cells, lsh_params.bits_per_cell
            ).tolist()
        )
    ]
    by_cell = sketches.select(
        explode(array(cell_keys)).alias("cell"), "symbol", *SKETCH_WORD_COLUMNS
    ).groupBy("cell")
    cell_pairs = write_and_reread(
        by_cell.applyInArrow(find_cell_pairs, "a string, b string, crowded boolean")
    )
    filtered_pairs = (
        cell_pairs.where("NOT crowded")
        .select(least("a", "b"), greatest("a", "b"))
        .toDF("symbol_a", "symbol_b")
    )
    # Near-duplicates collide in every band and window. Merge dense buckets with the same first member to pair them once.
    dense_buckets = (
        cell_pairs.where("crowded").drop("crowded").toDF("crowd", "symbol").distinct()
    )
    return filtered_pairs.union(_generate_tiled_pairs(dense_buckets)).distinct()


def _iter_lsh_buckets(
    words: np.ndarray, masks: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask, yield the row indices of colliding sketches, ordered by bucket, and the bucket sizes."""
    row_bits = words.shape[1].bit_length()
    multipliers = np.random.default_rng(SEED).integers(2**63, size=SKETCH_WORDS) | 1
    for mask in masks:
        keys = sum(
            (word & word_mask) * multiplier
            for word, word_mask, multiplier in zip(words, mask, multipliers)
        )
        # Pack the row index into the key's low bits so that a single sort orders both buckets and their members.
        keys = np.sort(keys >> row_bits << row_bits | np.arange(len(keys)))
        offsets, sizes = _find_runs(keys >> row_bits)
        if (has_collision := sizes > 1).any():
            yield keys[
                _expand_run_indices(offsets[has_collision], sizes[has_collision])
            ] % 2**row_bits, sizes[has_collision]


def _find_bucket_pairs(
    words: np.ndarray, masks: np.ndarray, max_distance: int, dense_threshold: int
) -> tuple[np.ndarray, ...]:
    """Return the similar pairs in a cell's buckets. In dense buckets, only pair each member with the first one.

    Sketches are in random order, so the number of similar adjacent pairs in a bucket estimates the matches per
    member. A bucket is dense once that number reaches ``dense_threshold``. A pair of rows ``a`` and ``b`` is encoded
    as ``a * row_count + b``.
    """

    def is_within_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (
            np.sum(
                [np.bitwise_count(word[a] ^ word[b]) for word in words.view(np.uint64)],
                axis=0,
            )
            <= max_distance
        )

    row_count = words.shape[1]
    similar_pairs = dense_pairs = np.empty(0, np.int64)
    for rows, sizes in _iter_lsh_buckets(words, masks):
        offsets = sizes.cumsum() - sizes
        num_following = np.repeat(offsets + sizes, sizes) - np.arange(len(rows)) - 1
        adjacent_matches = np.add.reduceat(
            is_within_distance(rows, np.roll(rows, -1)) & (num_following > 0), offsets
        )
        is_dense = np.repeat(adjacent_matches >= dense_threshold, sizes)
        dense_pairs = _concat_unique(
            dense_pairs, (np.repeat(rows[offsets], sizes) * row_count + rows)[is_dense]
        )

        sparse_indices, matches = np.flatnonzero(~is_dense), []
        num_chunks = math.ceil(num_following[sparse_indices].sum() / VALUES_PER_CHUNK)
        for indices in (
            sparse_indices[chunk::num_chunks] for chunk in range(num_chunks)
        ):
            a, b = (
                np.repeat(rows[indices], num_following[indices]),
                rows[_expand_run_indices(indices + 1, num_following[indices])],
            )
            matches.append((a * row_count + b)[is_within_distance(a, b)])
        similar_pairs = _concat_unique(similar_pairs, *matches)
    return similar_pairs, dense_pairs


def _concat_unique(*arrays: np.ndarray) -> np.ndarray:
    values = np.sort(np.concatenate(arrays))
    return values[_find_runs(values)[0]]


def _generate_tiled_pairs(dense_buckets: DataFrame) -> DataFrame:
    """Generate all pairs in each dense bucket (``crowd``), tiling the self-join to spread large buckets across tasks."""
    tile_counts = (
        dense_buckets.groupBy("crowd")
        .agg(ceil(F.count("*") / TILE_SYMBOLS).alias("tiles"))
        .hint("merge")
    )
    tiled = join_lookup(dense_buckets, tile_counts, ["crowd"]).withColumn(
        "tile", pmod(xxhash64("symbol"), "tiles")
    )
    join_keys = ["crowd", "row", "column"]
    left = tiled.select(
        "crowd", "tile", explode(sequence("tile", col("tiles") - 1)), "symbol"
    )
    right = tiled.select("crowd", explode(sequence(lit(0), "tile")), "tile", "symbol")
    pairs = left.toDF(*join_keys, "a").join(
        right.toDF(*join_keys, "b").hint("merge"), join_keys
    )
    return pairs.where("row <> column OR a < b").select(
        least("a", "b"), greatest("a", "b")
    )


def _compute_pair_correlations(
    pairs: DataFrame, histories: DataFrame, return_count: int
) -> DataFrame:
    """Compute each pair's ``common_days`` and ``correlation`` (null if a side is constant or non-finite on those days).

    Symbols are hashed into shards, and the pairs between two shards form a block. A history is shuffled once to each
    block that needs it, regardless of how many of the block's pairs use it.
    """

    def correlate_block(block_pairs: pa.Table, block_histories: pa.Table) -> pa.Table:
        row_indices = [
            pc.index_in(block_pairs[name], block_histories["symbol"]).to_numpy()
            for name in ("symbol_a", "symbol_b")
        ]
        counts, correlations = _correlate_histories(block_histories, *row_indices)
        metrics = {
            "common_days": counts,
            "correlation": pa.array(correlations, from_pandas=True),
        }
        return pa.table(
            {
                "symbol_a": block_pairs["symbol_a"],
                "symbol_b": block_pairs["symbol_b"],
                **metrics,
            }
        )

    num_shards = math.ceil(
        max(
            1,
            2 * return_count / BLOCK_RETURNS,
            math.sqrt(2 * pairs.count() / PAIRS_PER_BLOCK),
        )
    )
    shard_a, shard_b = (
        pmod(xxhash64(name), lit(num_shards)) for name in ("symbol_a", "symbol_b")
    )
    block_id = (
        least(shard_a, shard_b) * num_shards + greatest(shard_a, shard_b)
    ).alias("block")
    required_symbols = pairs.select(
        block_id, explode(array("symbol_a", "symbol_b")).alias("symbol")
    ).distinct()
    required_histories = required_symbols.join(
        histories.select("symbol", "days", "returns").hint("merge"), "symbol"
    )
    blocks = (
        pairs.select(block_id, "symbol_a", "symbol_b")
        .groupBy("block")
        .cogroup(required_histories.groupBy("block"))
    )
    return blocks.applyInArrow(
        correlate_block,
        "symbol_a string, symbol_b string, common_days bigint, correlation double",
    )


def _correlate_histories(
    histories: pa.Table, rows_a: np.ndarray, rows_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of common days and the correlation over them for each given pair of ``histories`` rows."""
    sizes = pc.list_value_length(histories["days"]).to_numpy()
    offsets = sizes.cumsum() - sizes
    days = pc.list_flatten(histories["days"]).combine_chunks().dictionary_encode()
    num_days = len(days.dictionary)
    day_indices = days.indices.to_numpy()
    returns = pc.list_flatten(histories["returns"]).to_numpy()

    def pivot_by_day(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values = np.zeros(len(rows) * num_days)
        traded = np.zeros(len(rows) * num_days, bool)
        indices = _expand_run_indices(offsets[rows], sizes[rows])
        flat_indices = (
            np.repeat(np.arange(len(rows)) * num_days, sizes[rows])
            + day_indices[indices]
        )
        values[flat_indices], traded[flat_indices] = returns[indices], True
        return values.reshape(-1, num_days), traded.reshape(-1, num_days)

    counts = np.empty(len(rows_a), np.int64)
    correlations = np.empty(len(rows_a))
    chunk_size = math.ceil(VALUES_PER_CHUNK / num_days)
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(rows_a), chunk_size)
    ):
        (a, traded_a), (b, traded_b) = pivot_by_day(rows_a[chunk]), pivot_by_day(
            rows_b[chunk]
        )
        common = traded_a & traded_b
        counts[chunk], correlations[chunk] = common.sum(axis=1), _masked_correlation(
            a, b, common
        )
    return counts, correlations


@np.errstate(all="ignore")
def _masked_correlation(a: np.ndarray, b: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Compute the row-wise Pearson correlation under the ``common`` mask; NaN if either side is constant there."""
    first_index = common.argmax(axis=1, keepdims=True)
    counts = common.sum(axis=1, keepdims=True)
    a, b = np.where(common, a, 0), np.where(common, b, 0)
    a_varies, b_varies = (
        (common & (x != np.take_along_axis(x, first_index, 1))).any(axis=1)
        for x in (a, b)
    )
    a, b = ((x - x.sum(axis=1, keepdims=True) / counts) * common for x in (a, b))
    correlations = np.vecdot(a, b) / np.sqrt(np.vecdot(a, a)) / np.sqrt(np.vecdot(b, b))
    return np.where(a_varies & b_varies, np.clip(correlations, -1, 1), np.nan)


def _expand_group_pairs(group_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand pairs of representatives into pairs of their group members. Every generated pair is part of the result."""
    duplicates = _with_join_hint(members.where("has_copies").select("leader", "symbol"))
    left, right = (duplicates.toDF(f"symbol_{side}", side) for side in "ab")
    pairs = (
        group_pairs.join(left, "symbol_a", "left")
        .hint("rebalance")
        .join(right, "symbol_b", "left")
    )
    pairs = pairs.withColumns({side: coalesce(side, f"symbol_{side}") for side in "ab"})
    return pairs.where(
        (col("symbol_a") != col("symbol_b")) | (col("a") < col("b"))
    ).select(
        least("a", "b").alias("symbol_a"),
        greatest("a", "b").alias("symbol_b"),
        col("common_days").cast("int"),
        "correlation",
    )
