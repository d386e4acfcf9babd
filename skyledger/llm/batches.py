"""Vectorized byte, tokenization and hashing utilities for text batches inside Spark tasks.

Variable-length lists are stored as a flat values array plus the `sizes` of its segments.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in chunks of this size to bound memory regardless of Spark's batch size.
CHUNK_BYTES = 1 << 20

_SPACE, _LETTER, _SYMBOL = 0, 1, 2
_WORD_BYTE_CLASSES = bytes(
    _LETTER if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
)
_WORD_AND_SYMBOL_BYTE_CLASSES = bytes(
    kind or _SYMBOL * (byte > 32) for byte, kind in enumerate(_WORD_BYTE_CLASSES)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# SplitMix64 constants.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for all segments."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def iter_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of segments totalling at most `max_size`; an oversized segment gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_chunks(
    texts: pa.Array | pa.ChunkedArray, max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield (row slice, chunk) pairs of about `max_bytes` without splitting texts. Nulls become empty strings."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 16
    for row_slice in iter_slices(sizes, max_bytes):
        chunk = texts[row_slice].cast(pa.string()).fill_null("")
        yield row_slice, (
            chunk.combine_chunks() if isinstance(chunk, pa.ChunkedArray) else chunk
        )


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and per-row sizes of a string or binary column that has no nulls."""
    column = column.cast(pa.large_binary())
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    _, offsets, content = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, np.diff(offsets) // values.itemsize


def pack(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build a binary column from flat values and per-row sizes. Inverse of `unpack`."""
    buffers = [
        sizes_to_offsets(sizes) * values.itemsize,
        np.ascontiguousarray(values).view(np.uint8),
    ]
    column = pa.Array.from_buffers(
        pa.large_binary(), len(sizes), [None, *map(pa.py_buffer, buffers)]
    )
    return column.cast(pa.binary())


def to_list_array(values: pa.Array, sizes: np.ndarray) -> pa.Array:
    """Build a list column from flat values and per-row sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + _GOLDEN
    for shift, factor in ((30, _MIX_1), (27, _MIX_2)):
        values ^= values >> np.uint64(shift)
        values *= factor
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return mix64(first) + second


class WordSpans(NamedTuple):
    """Byte spans of the words in a batch of texts, with the word count of each text."""

    content: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, with_symbols: bool = False) -> WordSpans:
        """Tokenize texts into runs of ASCII letters, digits and non-ASCII characters.

        If `with_symbols` is set, runs of ASCII punctuation also count as words.
        """
        content, sizes = unpack(pc.binary_join_element_wise(texts, "", " "), np.uint8)
        class_table = (
            _WORD_AND_SYMBOL_BYTE_CLASSES if with_symbols else _WORD_BYTE_CLASSES
        )
        byte_classes = np.frombuffer(content.tobytes().translate(class_table), np.uint8)
        boundaries = np.flatnonzero(is_run_start(byte_classes))
        word_runs = np.flatnonzero(byte_classes.take(boundaries) != _SPACE)
        starts = boundaries.take(word_runs)
        counts = np.diff(np.searchsorted(starts, sizes_to_offsets(sizes)))
        return cls(content, starts, boundaries.take(word_runs + 1) - starts, counts)

    def spelled(self) -> pa.Array:
        """Return the words as a binary column."""
        offsets = np.append(
            np.column_stack([self.starts, self.starts + self.lengths]),
            len(self.content),
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.content)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))

    def hashed(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte blocks."""
        padded = np.append(self.content, np.zeros(8, np.uint8))
        u64_view = np.ndarray(len(self.content), "<u8", padded, strides=(1,))
        hashes = mix64(
            u64_view[self.starts] & _LOW_BYTE_MASKS.take(np.minimum(self.lengths, 8))
        )
        long_words = np.flatnonzero(self.lengths > 8)
        tail_counts = (self.lengths[long_words] - 1) // 8
        word = np.repeat(long_words, tail_counts)
        offset = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        blocks = u64_view[self.starts[word] + offset] & _LOW_BYTE_MASKS.take(
            np.minimum(self.lengths[word] - offset, 8)
        )
        np.add.at(hashes, word, mix64(combine_hashes(offset.astype(np.uint64), blocks)))
        return hashes
