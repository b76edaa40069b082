"""Executor-side text utilities: chunking, and dictionary-encoded tokenization to process each distinct token once.

A text is never split across chunks, so memory usage scales with the chunk size (a few MB) or the longest text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
)

from fitloom.functions.numeric import as_column

STRETCH_BYTES = 4 * 2**20

# Tokenizing or hashing needs dozens of times the input size in memory, so map_texts uses smaller chunks.
MAPPED_BYTES = 2**20

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(as_column(text).cast("string")), lit(""))


def count_words(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace. Returns 0 for null."""
    return regexp_count(sanitize_text(text), lit(WORD_PATTERN)).cast("bigint")


def chunk_texts(texts: pa.Array, chunk_bytes: int | None = None) -> Iterator[pa.Array]:
    """Yield chunks of whole texts, each about ``chunk_bytes`` in size (default: ``STRETCH_BYTES``)."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // (chunk_bytes or STRETCH_BYTES), prepend=-1))
    for start, end in pairwise([*starts, len(texts)]):
        # Copy the slice because Arrow's case conversion assumes the array starts at offset zero.
        yield pa.concat_arrays([texts[start:end]]).cast(pa.large_string())


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to chunks of whole texts. It must return one value of Spark type ``return_type`` per text."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, chunk_texts(batch, min(STRETCH_BYTES, MAPPED_BYTES)))
            # Python workers are reused across tasks and would otherwise retain freed Arrow memory while idle.
            pa.default_memory_pool().release_unused()

    return arrow_udf(apply, return_type)(sanitize_text(text))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment, returning 0 for empty segments. The segments must cover all values."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of a large string or large binary array, and the offsets of its values."""
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a large binary array from bytes and offsets. Inverse of ``to_byte_buffer``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def byte_class(pattern: str) -> np.ndarray:
    """Build a boolean lookup table of the bytes matching ``pattern``, which must only list ASCII characters."""
    return np.array(
        [re.fullmatch(pattern, chr(byte)) is not None for byte in range(256)]
    )


def mark_run_starts(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag the first byte of each run selected by ``mask``. Runs never cross text boundaries."""
    previous_in_run = np.concatenate([[False], mask])
    previous_in_run[offsets] = False
    return mask & ~previous_in_run[:-1]


def extract_runs(
    data: np.ndarray, mask: np.ndarray, is_run_start: np.ndarray
) -> pa.Array:
    """Extract the runs of bytes selected by ``mask`` into a large string array."""
    run_bytes = data[mask]
    return from_byte_buffer(
        run_bytes, np.append(np.flatnonzero(is_run_start[mask]), len(run_bytes))
    ).view(pa.large_string())


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts as dictionary-encoded tokens. Text i consists of ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def words(cls, texts: pa.Array) -> TokenizedTexts:
        """Lowercase ASCII letters and split each text into words on ASCII whitespace."""
        parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_word = pc.binary_length(parts.values).to_numpy() > 0
        return cls._of(
            parts.values.filter(is_word),
            lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
        )

    @classmethod
    def spaced(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts losslessly before each space that follows a word, a boundary no subword token can span.

        Only visible ASCII and U+00C0 to U+07FF count as the end of a word, since none of them is whitespace.
        """
        data, text_offsets = to_byte_buffer(texts)
        spaces = np.flatnonzero(data == ord(" "))
        prev_byte, lead_byte = (data.take(spaces - lag, mode="clip") for lag in (1, 2))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces] = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
            (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
        )
        is_boundary[text_offsets] = True
        token_offsets = np.flatnonzero(is_boundary)
        return cls._of(
            from_byte_buffer(data, token_offsets).view(pa.large_string()),
            np.searchsorted(token_offsets, text_offsets),
        )

    @classmethod
    def _of(cls, tokens: pa.Array, offsets: np.ndarray) -> TokenizedTexts:
        encoded = tokens.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the token values of each text, given one value per distinct token."""
        return segment_sums(values.take(self.codes), self.bounds)
