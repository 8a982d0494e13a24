"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams in every labelled text. Each task pre-aggregates its counts before the shuffle, so only a
bucket-by-language matrix is collected, regardless of corpus size. Scoring broadcasts the log probabilities and
multiplies each batch's sparse n-gram matrix by them.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, make_valid_utf8, struct

from tickloom.llm.documents import with_struct_fields
from tickloom.llm.texts import iter_bounded_slices, flatten_code_points, sliced_udf

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
SMOOTHING = 0.1
# Maximum model size in buckets times languages, equivalent to a 128 MB broadcast.
MAX_CELLS = 1 << 25
CELLS_PER_BATCH = 1 << 18
LANGUAGES_PER_FLUSH = 64
# Knuth's multiplier for hashing 32-bit words.
HASH_MULTIPLIER = np.uint32(2654435761)
# Spaces hash to zero, so a separate odd multiplier per n-gram length distinguishes "a" from "a ".
LENGTH_MULTIPLIERS = [
    np.uint32(pow(69069, length, 2**32)) for length in range(MAX_NGRAM_LENGTH)
]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: language labels, their log priors, and a bucket-by-language log probability matrix."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language and its posterior probability for each text."""
        letters, offsets = _extract_letters(texts)
        scores = np.tile(self.log_priors, (len(texts), 1))
        bucket_bits = len(self.log_probabilities).bit_length() - 1
        for start, buckets in _iter_ngram_blocks(
            letters, bucket_bits, max(1024, CELLS_PER_BATCH // len(self.languages))
        ):
            # In CSR terms, the buckets are the column indices and the offsets are the row pointers.
            log_likelihoods = sum(
                self.log_probabilities.take(indices, axis=0) for indices in buckets
            )
            rows = slice(
                np.searchsorted(offsets, start, "right") - 1,
                np.searchsorted(offsets, start + len(log_likelihoods)),
            )
            scores[rows] += np.add.reduceat(
                log_likelihoods, np.maximum(offsets[rows] - start, 0), dtype=np.float64
            )
        posteriors = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        predictions = np.array(self.languages, object)[scores.argmax(axis=1)]
        predictions[np.maximum.reduceat(letters, offsets[:-1]) == 0] = UNDETERMINED
        fields = [
            pa.array(predictions, pa.string()),
            np.where(predictions == UNDETERMINED, 0.0, posteriors),
        ]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])


def train(
    documents: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    bucket_bits: int = BUCKET_BITS,
) -> LanguageModel:
    """Train on the full text of every row with a non-null text and language. Rows are not deduplicated.

    With no such rows, the model predicts ``und`` for every text. Raises if the model would exceed ``MAX_CELLS``.
    """
    labelled = (
        documents.select(language_column, make_valid_utf8(text_column))
        .toDF("language", "text")
        .dropna()
    )
    max_languages = MAX_CELLS >> bucket_bits
    # N-grams with no letters hash to bucket 0 and are not counted, so that bucket stores the document count instead.
    partial_counts = labelled.mapInArrow(
        lambda batches: _count_ngrams(batches, bucket_bits),
        "language string, bucket int, count bigint",
    )
    total_counts = partial_counts.groupBy("language", "bucket").agg(
        F.sum("count").alias("count")
    )
    counts_by_language = total_counts.groupBy("language").agg(
        collect_list(struct("bucket", "count")).alias("cells")
    )
    counts_table = (
        counts_by_language.limit(max_languages + 1).toArrow().sort_by("language")
    )
    if len(counts_table) > max_languages:
        raise ValueError(
            f"{bucket_bits} bucket bits allow {max_languages} languages at most; use fewer bits."
        )
    if not len(counts_table):
        return LanguageModel(
            [UNDETERMINED], np.zeros(1), np.zeros((1 << bucket_bits, 1), np.float32)
        )

    doc_counts = np.zeros(len(counts_table))
    log_probabilities = np.zeros((1 << bucket_bits, len(counts_table)), np.float32)
    for language_index, cells in enumerate(counts_table["cells"]):
        bucket_counts = np.bincount(
            cells.values.field("bucket"), cells.values.field("count"), 1 << bucket_bits
        )
        doc_counts[language_index], smoothed = (
            bucket_counts[0],
            bucket_counts[1:] + SMOOTHING,
        )
        log_probabilities[1:, language_index] = np.log(smoothed / smoothed.sum())
    return LanguageModel(
        counts_table["language"].to_pylist(),
        np.log(doc_counts / doc_counts.sum()),
        log_probabilities,
    )


def with_language(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``, based only on each row's full text.

    Null texts and texts with no letters get ``und`` with score 0. Ties go to the language that sorts first.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    predict_udf = sliced_udf(
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )
    return with_struct_fields(documents, predict_udf(make_valid_utf8(text_column)))


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], bucket_bits: int
) -> Iterator[pa.RecordBatch]:
    counts_by_language = defaultdict(lambda: np.zeros(1 << bucket_bits, np.int64))

    def flush() -> Iterator[pa.RecordBatch]:
        while counts_by_language:
            language, bucket_counts = counts_by_language.popitem()
            buckets = np.flatnonzero(bucket_counts).astype(np.int32)
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(buckets)),
                    "bucket": buckets,
                    "count": bucket_counts[buckets],
                }
            )

    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            texts, bucket_counts = (
                batch["text"].filter(pc.equal(batch["language"], language)),
                counts_by_language[language],
            )
            bucket_counts[0] += len(texts)
            for row_slice in iter_bounded_slices(texts):
                for _, buckets in _iter_ngram_blocks(
                    _extract_letters(texts[row_slice])[0], bucket_bits, CELLS_PER_BATCH
                ):
                    bucket_counts[1:] += np.bincount(
                        np.concatenate(buckets), minlength=len(bucket_counts)
                    )[1:]
            if len(counts_by_language) >= LANGUAGES_PER_FLUSH:
                yield from flush()
    yield from flush()


def _extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points (0 for non-letters) and offsets. Padding stops n-grams from spanning texts."""
    code_points, offsets = flatten_code_points(
        [(text or "") + " " * (MAX_NGRAM_LENGTH - 1) for text in texts.to_pylist()]
    )
    return _build_letter_table().take(code_points), offsets


@cache
def _build_letter_table() -> np.ndarray:
    table = np.zeros(0x110000, np.uint32)
    letters = np.flatnonzero(
        np.char.isalpha(np.arange(len(table), dtype="<u4").view("<U1"))
    )
    table[letters] = [
        ord(chr(code_point).lower()[0]) for code_point in letters.tolist()
    ]
    return table


def _iter_ngram_blocks(
    letters: np.ndarray, bucket_bits: int, block_size: int
) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield each block's start offset and, for each n, the hash buckets of the n-grams ending in that block."""
    overlap = MAX_NGRAM_LENGTH - 1
    padded = np.concatenate([np.zeros(overlap, np.uint32), letters])
    for start in range(0, len(letters), block_size):
        window = padded[start : start + block_size + overlap]
        hashes, buckets = np.uint32(0), []
        for lag, multiplier in enumerate(LENGTH_MULTIPLIERS):
            hashes = (
                hashes + window[overlap - lag : len(window) - lag]
            ) * HASH_MULTIPLIER
            buckets.append(hashes * multiplier >> np.uint32(32 - bucket_bits))
        yield start, buckets
