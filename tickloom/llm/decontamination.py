"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each benchmark item is split into sliding *windows* of words, and each window is represented by its word shingles and
their offsets. A document span of the same length matches the window if it shares enough of those shingles. If a window
has ``m`` shingles and ``k`` are required, any ``m - k + 1`` of them must include one that the span shares. So only
that many are joined, choosing the rarest in the corpus (Chaudhuri et al., "A Primitive Operator for Similarity
Joins in Data Cleaning", 2006; Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).

The corpus is never shuffled. It is scanned twice: to count the benchmark's shingles, then to locate the prefix
shingles. A bounded-size Bloom filter discards other shingles during the scan. It allows false positives but no false
negatives, and all candidates are verified word by word, so neither it nor a hash collision can change the result.
"""

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    expr,
    greatest,
    inline,
    least,
    lit,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    unhex,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tickloom.functions.evaluation import bind_once, evaluate_once
from tickloom.llm.documents import (
    ascii_lower,
    covered_length,
    document_key,
    merge_spans,
    unique_column_name,
    with_lookup,
)
from tickloom.llm.texts import (
    Tokens,
    to_list_array,
    byte_class,
    concatenated_ranges,
    flatten_bytes,
    lengths_to_offsets,
    sliced_udf,
    translate,
)
from tickloom.operators.joins import join_lookup
from tickloom.runtime import broadcast_if_small, write_and_reread

# Words are runs of digits, letters and non-ASCII characters, after A-Z have been lower-cased.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
SHINGLE_WORDS = 5
# Matches Spark's xxhash64 seed, so UDFs and column expressions produce the same hash for a word.
HASH_SEED = 42
HASH_ROTATION_BITS = 7
FILTER_BITS_PER_SHINGLE = 1024
MAX_FILTER_BITS = 1 << 27

LOWER_CASE_BYTES = np.frombuffer(bytes(range(256)).lower(), np.uint8)
WORD_BYTES = byte_class(WORD_PATTERN.encode())


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a document span to a benchmark window.

    A window has ``window_words`` words; a shorter, non-empty item is a single window. With ``None``, every item is a
    single window regardless of length. ``min_containment`` is the fraction of a window's shingles that a span must
    contain at the same offsets. A value of 1 requires an exact word-for-word match.
    """

    window_words: int | None = WINDOW_WORDS
    shingle_words: int = SHINGLE_WORDS
    min_containment: float = 1.0

    def __post_init__(self):
        empty_window = self.window_words is not None and self.window_words < 1
        if empty_window or self.shingle_words < 1 or not 0 < self.min_containment <= 1:
            raise ValueError(
                "Windows and shingles need a word, and the containment must be above 0 and at most 1."
            )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's id, ``n_words`` and overlap with ``benchmark`` (``item_id``, ``text``).

    ``spans`` are the merged ranges of matched word positions, ``n_hit`` is their total length, and ``item_ids`` are
    the sorted ids of items with a matching window. Null text has zero words, and clean documents get empty arrays.
    Items without words match nothing, item ids are deduplicated, and an item with a null id contributes to ``spans``
    but not to ``item_ids``.
    """
    scanned_df, matches, window_items = _search(
        documents, benchmark, config, id_column, text_column
    )
    matched_items = join_lookup(
        matches.select("key", "window").distinct(), window_items, ["window"]
    )
    item_ids = matched_items.groupBy("key").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    contamination_df = merge_spans(matches).join(item_ids, "key")
    return join_lookup(
        scanned_df.select("key", "n_words"), contamination_df, ["key"], "left"
    ).select(
        col("key.id").alias(id_column),
        "n_words",
        covered_length("spans").alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows in which :func:`find_contamination` finds a match, preserving all input columns."""
    _, matches, _ = _search(documents, benchmark, config, id_column, text_column)
    count_column = unique_column_name(documents, "occurrences")
    joined_df = with_lookup(
        documents,
        document_key(id_column, text_column),
        matches.groupBy("key").count(),
        count_column,
    )
    return joined_df.filter(col(count_column).isNull()).drop(count_column)


def _search(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig,
    id_column: str,
    text_column: str,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the scanned documents, the verified window matches and the window-to-item mapping."""
    item_windows = write_and_reread(_build_item_windows(benchmark, config.window_words))
    shingles = write_and_reread(
        _build_shingles(item_windows.select("window", "words").distinct(), config)
    )
    prefixes = write_and_reread(
        _select_prefix_shingles(
            shingles, _count_corpus_shingles(documents, text_column, shingles)
        )
    )

    bloom_filter = documents.sparkSession.sparkContext.broadcast(_Sieve.of(prefixes))
    scan_udf = sliced_udf(
        lambda texts: bloom_filter.value.probes(texts),
        "n_words bigint, probes array<struct<shingle: bigint, position: bigint, lead: bigint, context: array<string>>>",
    )
    key = document_key(id_column, text_column).alias("key")
    scanned_df = write_and_reread(
        documents.select(key, scan_udf(text_column).alias("scan")).select(
            "key", "scan.*"
        )
    )

    candidates = scanned_df.select("key", "n_words", inline("probes")).join(
        broadcast_if_small(prefixes), "shingle"
    )
    start = col("position") - col("offset")
    length = size("words")
    long_enough = col("n_words") >= length
    in_bounds = (start >= 0) & (start + length <= col("n_words"))
    verified_df = candidates.filter(
        when(long_enough & in_bounds, _count_shared_shingles() >= col("needed"))
    )
    matches = verified_df.select(
        "key", "window", start.alias("start"), (start + length).alias("stop")
    ).distinct()
    return (
        scanned_df,
        write_and_reread(matches),
        item_windows.select("window", "item_id"),
    )


def _build_item_windows(benchmark: DataFrame, window_words: int | None) -> DataFrame:
    """Return each item's distinct sliding windows, with their ``words`` and a SHA-256 digest as the ``window`` key."""
    tokenized_df = benchmark.select(
        "item_id",
        evaluate_once(
            regexp_extract_all(ascii_lower("text"), lit(WORD_PATTERN), 0)
        ).alias("all"),
    )
    length = least(size("all"), lit(window_words))
    starts = sequence(lit(1), size("all") - length + 1)
    words = explode(
        transform(starts, lambda start: F.slice("all", start, length))
    ).alias("words")
    windows = tokenized_df.filter(size("all") > 0).select("item_id", words).distinct()
    return windows.withColumn("window", unhex(sha2(array_join("words", " "), 256)))


def _build_shingles(windows: DataFrame, config: MatchConfig) -> DataFrame:
    """Return one row per window and ``offset``, with the ``shingle`` hash and the shingle count ``needed`` to match."""

    def hash_shingle(words: Column) -> Column:
        def combine_hash(acc: Column, word: Column) -> Column:
            rotated = shiftleft(acc, HASH_ROTATION_BITS).bitwiseOR(
                shiftrightunsigned(acc, 64 - HASH_ROTATION_BITS)
            )
            return rotated.bitwiseXOR(xxhash64(word))

        return aggregate(words, lit(0).cast("bigint"), combine_hash)

    width = least(size("words"), lit(config.shingle_words))
    count = size("words") - width + 1
    min_overlap = greatest(ceil(F.round(count * config.min_containment, 9)), lit(1))
    sized_df = windows.withColumns(
        {"width": width, "count": count, "needed": min_overlap}
    )
    exploded_df = sized_df.withColumn(
        "offset", explode(sequence(lit(0), col("count") - 1))
    )
    return exploded_df.withColumn(
        "shingle", hash_shingle(F.slice("words", col("offset") + 1, col("width")))
    )


def _count_corpus_shingles(
    documents: DataFrame, text_column: str, shingles: DataFrame
) -> DataFrame:
    """Compute the ``frequency`` of each benchmark shingle across all documents."""
    bloom_filter = documents.sparkSession.sparkContext.broadcast(_Sieve.of(shingles))
    candidate_hashes = sliced_udf(
        lambda texts: bloom_filter.value.shingles(texts), "array<bigint>"
    )(text_column)
    # Use explode_outer so Spark does not evaluate the UDF a second time just to filter out empty arrays.
    exploded_df = documents.select(explode_outer(candidate_hashes).alias("shingle"))
    return exploded_df.groupBy("shingle").agg(F.count("*").alias("frequency"))


def _select_prefix_shingles(shingles: DataFrame, counts: DataFrame) -> DataFrame:
    """Select just enough of each window's rarest shingles that every match must contain at least one."""
    by_frequency = Window.partitionBy("window").orderBy(
        asc_nulls_first("frequency"), "shingle", "offset"
    )
    ranked_df = join_lookup(shingles, counts, ["shingle"], "left").withColumn(
        "rank", row_number().over(by_frequency)
    )
    # Prefix shingles that are absent from the corpus cannot produce candidates.
    return ranked_df.filter("rank <= count - needed + 1 AND frequency > 0").select(
        shingles.columns
    )


def _count_shared_shingles() -> Column:
    """Count the candidate window's shingles that the document has at the same offsets, comparing word by word."""

    def count_shared(window_start: Column) -> Column:
        def is_shared(offset: Column) -> Column:
            document_shingle = F.slice(
                "context", window_start + offset + 1, col("width")
            )
            return when(
                window_start >= 0,
                document_shingle == F.slice("words", offset + 1, col("width")),
            )

        return size(F.filter(sequence(lit(0), col("count") - 1), is_shared))

    return bind_once((col("lead") - col("offset")).cast("int"), count_shared)


@dataclass(frozen=True)
class _Sieve:
    """A Bloom filter over shingles. ``reach`` maps each shingle width to how far a window can extend past a shingle."""

    cells: np.ndarray
    reach: dict[int, int]

    @classmethod
    def of(cls, shingles: DataFrame) -> "_Sieve":
        """Build the filter, setting one bit per 32-bit hash half. Collects 64-bit bitset words, not the hashes."""
        width_stats = (
            shingles.groupBy("width").agg(F.max("count") - 1, F.count("*")).collect()
        )
        target_bits = FILTER_BITS_PER_SHINGLE * max(
            1, sum(count for _, _, count in width_stats)
        )
        num_bits = min(MAX_FILTER_BITS, 1 << target_bits.bit_length())
        bit_indices = [
            shiftrightunsigned("shingle", shift).bitwiseAND(num_bits - 1)
            for shift in (0, 32)
        ]
        bits_df = shingles.select(explode(array(*bit_indices)).alias("bit"))
        bitmasks = (
            bits_df.groupBy(shiftright("bit", 6))
            .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))"))
            .toArrow()
        )
        bitset = np.zeros(num_bits // 64, np.int64)
        bitset[bitmasks.column(0).to_numpy()] = bitmasks.column(1).to_numpy()
        return cls(
            bitset, {width: context_size for width, context_size, _ in width_stats}
        )

    def shingles(self, texts: pa.Array) -> pa.ListArray:
        """Return the hashes of each text's shingles that pass the filter."""
        words = _tokenize_words(texts)
        positions, hashes, _, _ = self._passing(words)
        return to_list_array(hashes, np.searchsorted(positions, words.offsets))

    def probes(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's word count and its shingles that pass the filter.

        Each shingle includes the ``context`` words that an enclosing window could cover; ``lead`` of them precede it.
        """
        words = _tokenize_words(texts)
        positions, hashes, widths, context_sizes = self._passing(words)
        text_indices = np.searchsorted(words.offsets, positions, "right") - 1
        starts = np.maximum(positions - context_sizes, words.offsets[text_indices])
        lengths = (
            np.minimum(
                positions + widths + context_sizes, words.offsets[text_indices + 1]
            )
            - starts
        )
        context = words.vocabulary.take(
            words.ids[concatenated_ranges(starts, lengths)]
        ).cast(pa.string(), safe=False)
        probes = pa.StructArray.from_arrays(
            [
                hashes,
                positions - words.offsets[text_indices],
                positions - starts,
                to_list_array(context, lengths_to_offsets(lengths)),
            ],
            ["shingle", "position", "lead", "context"],
        )
        probes_by_text = to_list_array(
            probes, np.searchsorted(positions, words.offsets)
        )
        return pa.StructArray.from_arrays(
            [words.counts, probes_by_text], ["n_words", "probes"]
        )

    def _passing(self, words: Tokens) -> np.ndarray:
        """Return the shingles that pass the filter as four rows: sorted positions, hashes, widths and context sizes."""
        vocab_hashes = np.fromiter(
            map(xxh64_intdigest, words.vocabulary.to_numpy(False), repeat(HASH_SEED)),
            np.uint64,
        )
        word_hashes = vocab_hashes[words.ids]
        hits_by_width = [np.zeros((4, 0), np.int64)]
        acc = word_hashes
        for width in range(1, max(self.reach, default=0) + 1):
            if width > 1:
                acc = (
                    acc[:-1] << HASH_ROTATION_BITS | acc[:-1] >> 64 - HASH_ROTATION_BITS
                ) ^ word_hashes[width - 1 :]
            if width in self.reach:
                hashes = acc.view(np.int64)
                positions = np.flatnonzero(self._has(hashes))
                positions = positions[self._has(hashes[positions] >> 32)]
                positions = positions[
                    positions + width
                    <= words.offsets[np.searchsorted(words.offsets, positions, "right")]
                ]
                hits_by_width.append(
                    np.stack(
                        np.broadcast_arrays(
                            positions, hashes[positions], width, self.reach[width]
                        )
                    )
                )
        hits = np.concatenate(hits_by_width, axis=1)
        return hits.take(np.argsort(hits[0], kind="stable"), axis=1)

    def _has(self, hashes: np.ndarray) -> np.ndarray:
        return (
            self.cells[hashes >> 6 & len(self.cells) - 1] >> (hashes & 63) & 1
        ).astype(bool)


def _tokenize_words(texts: pa.Array) -> Tokens:
    data, offsets = flatten_bytes(texts)
    lowercased = translate(data, LOWER_CASE_BYTES)
    return Tokens.split(lowercased, offsets, translate(lowercased, WORD_BYTES))
