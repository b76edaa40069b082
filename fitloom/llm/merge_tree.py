"""Byte-pair encoding (BPE) as a monoid, so that encodings of adjacent texts can be merged by tree reduction.

A token sequence is the encoding of its text if and only if every adjacent pair is the encoding of that pair's
text: the first merge across any token boundary would also occur for the pair in isolation. Merging two encodings
therefore only requires checking their boundary. Once a re-encoded window around it starts and ends with the same
tokens as before, the pairs crossing the window's edges are valid and no token outside it can change.

``merge_encoded_pairs`` handles the lower tree levels, which have many boundaries and short windows.
``merge_encoded_parts`` handles the few boundaries at higher levels, where a change can propagate arbitrarily far.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np

from fitloom.llm.merging import MergeTable, RaggedArray, Text
from fitloom.llm.texts import lengths_to_offsets

WINDOW_CACHE_SIZE = 2**14


def merge_encoded_pairs(
    table: MergeTable, symbols: np.ndarray, parts: RaggedArray
) -> RaggedArray:
    """Merge the encodings of consecutive parts of ``symbols`` in pairs, vectorised across all boundaries.

    Each side of a window doubles until its outermost token is unchanged or it reaches the end of its part.
    """
    tokens, bounds = parts
    start = bounds[:-1:2]
    boundary = bounds[1::2]
    end = bounds[2::2]
    token_offsets = lengths_to_offsets(table.widths.take(tokens))
    has_boundary = (start < boundary) & (boundary < end)
    low = boundary - has_boundary
    high = boundary + has_boundary
    pending = np.flatnonzero(has_boundary)
    buffers = [tokens]
    window_starts = np.zeros_like(boundary)
    window_ends = np.zeros_like(boundary)
    while len(pending):
        left, right = low[pending], high[pending]
        encoded, window_bounds = table.merge(
            RaggedArray.of_ranges(symbols, token_offsets[left], token_offsets[right])
        )
        offset = sum(map(len, buffers))
        window_starts[pending], window_ends[pending] = (
            offset + window_bounds[:-1],
            offset + window_bounds[1:],
        )
        buffers.append(encoded)

        expand_left = (left > start[pending]) & (
            encoded[window_bounds[:-1]] != tokens[left]
        )
        expand_right = (right < end[pending]) & (
            encoded[window_bounds[1:] - 1] != tokens[right - 1]
        )
        low[pending] = np.maximum(
            left + expand_left * (left - boundary[pending]), start[pending]
        )
        high[pending] = np.minimum(
            right + expand_right * (right - boundary[pending]), end[pending]
        )
        pending = pending[expand_left | expand_right]
    starts = np.column_stack([start, window_starts, high])
    ends = np.column_stack([low, window_ends, end])
    merged = RaggedArray.of_ranges(
        np.concatenate(buffers), starts.ravel(), ends.ravel()
    )
    return RaggedArray(merged.symbols, merged.bounds[::3])


def merge_encoded_parts(
    table: MergeTable, parts: RaggedArray, part_offsets: np.ndarray
) -> RaggedArray:
    """Merge the encoded parts in ``part_offsets[i]:part_offsets[i + 1]`` into the encoding of sequence i."""
    buffers = [parts.symbols]
    offset = len(parts.symbols)
    starts = parts.bounds[part_offsets[:-1]]
    ends = parts.bounds[part_offsets[1:]]
    encode = lru_cache(WINDOW_CACHE_SIZE)(partial(_encode_window, table.ranks))
    for i in np.flatnonzero(np.diff(part_offsets) > 1):
        part_ranges = pairwise(parts.bounds[part_offsets[i] : part_offsets[i + 1] + 1])
        part_tokens = [
            [table.spellings[symbol] for symbol in parts.symbols[start:end]]
            for start, end in part_ranges
        ]
        buffers.append(
            np.array(
                [
                    table.symbol_of[token]
                    for token in _reduce_parts(part_tokens, encode)
                ],
                parts.symbols.dtype,
            )
        )
        starts[i], ends[i] = offset, offset + len(buffers[-1])
        offset = ends[i]
    return RaggedArray.of_ranges(np.concatenate(buffers), starts, ends)


def _reduce_parts(
    parts: Sequence[list[Text]], encode: Callable[[Text], list[Text]]
) -> list[Text]:
    """Recursively merge encoded parts, re-encoding a window at each boundary.

    The window doubles leftwards but advances right one token at a time, so a change propagates in linear time.
    """
    if len(parts) == 1:
        return parts[0]
    tokens = _reduce_parts(parts[: len(parts) // 2], encode)
    right = _reduce_parts(parts[len(parts) // 2 :], encode)
    for num_consumed, token in enumerate(right, 1):
        lookback, window = 1, encode(tokens[-1] + token)
        while lookback < len(tokens) and window[0] != tokens[-lookback]:
            lookback *= 2
            window = encode(token[:0].join([*tokens[-lookback:], token]))
        tokens[-lookback:] = window
        if window[-1] == token:
            return tokens + right[num_consumed:]
    return tokens


def _encode_window(ranks: Mapping[Text, int], window: Text) -> list[Text]:
    tokens = [window[i : i + 1] for i in range(len(window))]
    while len(tokens) > 1:
        rank, i = min(
            (ranks.get(left + right, math.inf), i)
            for i, (left, right) in enumerate(pairwise(tokens))
        )
        if rank == math.inf:
            break
        tokens[i] += tokens.pop(i + 1)
    return tokens
