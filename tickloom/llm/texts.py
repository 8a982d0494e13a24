"""Helpers for processing Arrow text batches as flat NumPy arrays inside Spark tasks."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Intermediate arrays are a few dozen times larger than the input, so cap how much text a task processes at once.
SLICE_SIZE = 1 << 19


def iter_bounded_slices(
    values: pa.Array, max_size: int = SLICE_SIZE
) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_size`` bytes or list elements. A larger value gets its own slice."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_func(values).fill_null(0).to_numpy() + 1)
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sliced_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_size: int = SLICE_SIZE
) -> Callable[[Column | str], Column]:
    """Wrap ``func`` in an Arrow UDF that calls it on bounded slices, regardless of Spark's batch size."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_bounded_slices(batch, max_size):
                yield func(batch[batch_slice])

    return arrow_udf(apply_to_slices, return_type)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each element of a flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and segment offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def byte_class(pattern: bytes) -> np.ndarray:
    """Build a boolean lookup table of the byte values that match a regex character class."""
    return np.array(
        [re.fullmatch(pattern, bytes([value])) is not None for value in range(256)]
    )


def translate(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Map bytes through a lookup table of 256 one-byte values. Several times faster than ``table[data]``."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), table.dtype)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Null text is treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and their offsets."""
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"), lengths_to_offsets(
        [len(text) for text in texts]
    )


def dictionary_encode_segments(
    data: np.ndarray, offsets: np.ndarray
) -> pa.DictionaryArray:
    """Dictionary-encode the segments of a flat array, storing each distinct segment once as bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded words or lines of a batch of texts. Tokens share an id if and only if they are equal."""

    ids: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray

    @classmethod
    def split(
        cls, data: np.ndarray, text_offsets: np.ndarray, token_mask: np.ndarray
    ) -> "Tokens":
        """Split ``data`` into maximal runs of bytes where ``token_mask`` is true. No token spans two texts."""
        is_start = token_mask.copy()
        is_start[1:] &= ~token_mask[:-1]
        text_starts = text_offsets[text_offsets < len(data)]
        is_start[text_starts] = token_mask[text_starts]
        token_bytes = data[token_mask]
        encoded = dictionary_encode_segments(
            token_bytes,
            np.append(np.flatnonzero(is_start[token_mask]), len(token_bytes)),
        )
        offsets = np.searchsorted(np.flatnonzero(is_start), text_offsets)
        return cls(
            encoded.indices.to_numpy().astype(np.int64), encoded.dictionary, offsets
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)
