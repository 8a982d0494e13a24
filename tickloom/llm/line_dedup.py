"""Corpus-wide deduplication of line sequences, using only DataFrame functions.

A *window* is any three consecutive lines. The first occurrence of each window in the corpus is kept, and the lines
of all later occurrences are removed. Only hashes and positions are shuffled to find duplicates. Partial aggregation
first reduces a hot key, such as a window shared by a third of the corpus, to one row per task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    col,
    concat,
    count,
    flatten,
    greatest,
    inline,
    lit,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tickloom.functions.evaluation import bind_once
from tickloom.llm.documents import (
    WORD_PATTERN,
    covered_length,
    document_key,
    merge_spans,
    unique_column_name,
    with_lookup,
)
from tickloom.operators.joins import join_lookup
from tickloom.runtime import write_and_reread

WINDOW_LINES = 3
# Identify each window by two 64-bit hashes, since a single hash would collide across billions of windows.
DIGEST_COLUMNS = ["digest_a", "digest_b"]


def remove_repeated_lines(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window_lines: int = WINDOW_LINES,
) -> DataFrame:
    """Remove duplicate windows from each row's text, keeping first occurrences, and add ``n_removed_lines``.

    Lines are split on ``\\n`` and compared exactly. Lines with no words are skipped when building windows, and are
    removed only if they fall inside a removed window. Occurrences are ordered by id (nulls last) and then by
    position, so duplicates within a single text are also removed. Different texts with the same id are ordered by
    their hash.

    Null texts, empty texts and texts shorter than one window are unchanged. A text becomes empty if all its lines
    are removed. Rows with the same id and text are treated as one document, not as duplicates of each other.
    """
    key = document_key(id_column, text_column)
    spans_column = unique_column_name(documents, "repeated")
    with_spans = with_lookup(
        documents,
        key,
        find_repeated_spans(documents, id_column, text_column, window_lines),
        spans_column,
    )
    text = col(text_column)
    spans = col(spans_column)
    cleaned_text = when(spans.isNull(), text).otherwise(
        bind_once(split(text, "\n"), lambda lines: _remove_spans(lines, spans))
    )
    return with_spans.withColumns(
        {text_column: cleaned_text, "n_removed_lines": covered_length(spans)}
    ).drop(spans_column)


def find_repeated_spans(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window_lines: int = WINDOW_LINES,
) -> DataFrame:
    """Return the ``key`` and merged zero-based line ``spans`` to remove for each document with duplicate windows."""
    # Project the key first: in the same select as the generator, it would rehash the full text for every window.
    keyed = documents.select(document_key(id_column, text_column), text_column).toDF(
        "key", "text"
    )
    exploded_windows = inline(
        bind_once(
            _hash_lines("text"), lambda lines: _build_line_windows(lines, window_lines)
        )
    )
    windows = write_and_reread(keyed.select("key", exploded_windows))
    position = struct("key", "start")
    first_occurrences = windows.groupBy(*DIGEST_COLUMNS).agg(
        F.min(position).alias("first"), count("*").alias("occurrences")
    )
    duplicates = join_lookup(
        windows, first_occurrences.filter("occurrences > 1"), DIGEST_COLUMNS
    ).filter(position != col("first"))
    return merge_spans(duplicates.select("key", "start", "stop").distinct())


def _hash_lines(text: Column | str) -> Column:
    """Return the line number and hashes of each line that contains a word."""

    def hash_line(line: Column, line_number: Column) -> Column:
        digests = [xxhash64(lit(name), line).alias(name) for name in DIGEST_COLUMNS]
        return when(
            line.rlike(WORD_PATTERN), struct(line_number.alias("number"), *digests)
        )

    return array_compact(transform(split(text, "\n"), hash_line))


def _build_line_windows(lines: Column, window_lines: int) -> Column:
    def build_window(first_line: Column, index: Column) -> Column:
        lines_in_window = [lines[index + offset] for offset in range(window_lines)]
        digests = [
            xxhash64(*[line[name] for line in lines_in_window]).alias(name)
            for name in DIGEST_COLUMNS
        ]
        return struct(
            *digests,
            first_line["number"].alias("start"),
            (lines_in_window[-1]["number"] + 1).alias("stop")
        )

    return transform(
        F.slice(lines, 1, greatest(array_size(lines) - window_lines + 1, lit(0))),
        build_window,
    )


def _remove_spans(lines: Column, spans: Column) -> Column:
    """Drop the lines covered by ``spans`` and join the rest into a string."""
    gap_starts = concat(array(lit(0)), spans["stop"])
    gap_stops = concat(spans["start"], array(size(lines)))
    gaps = zip_with(
        gap_starts,
        gap_stops,
        lambda start, stop: F.slice(lines, start + 1, stop - start),
    )
    return array_join(flatten(gaps), "\n")
