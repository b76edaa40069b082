"""Vectorised byte-pair merging of many short sequences stored in one flat array."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from fitloom.llm.texts import lengths_to_offsets

Text = bytes | str

# Each merge costs one iteration, so longer sequences are encoded in parts of this length and combined afterwards.
SYMBOLS_PER_PART = 64


class RaggedArray(NamedTuple):
    """Variable-length sequences in a flat array, where sequence i is ``symbols[bounds[i]:bounds[i + 1]]``."""

    symbols: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_ranges(
        cls, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> RaggedArray:
        bounds = lengths_to_offsets(ends - starts)
        return cls(
            values.take(
                np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], ends - starts)
            ),
            bounds,
        )

    def take(self, indices: np.ndarray) -> RaggedArray:
        return RaggedArray.of_ranges(
            self.symbols, self.bounds.take(indices), self.bounds.take(indices + 1)
        )


def part_bounds(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split non-empty sequences into short parts. Return the part bounds and each sequence's offsets into the parts."""
    part_counts = -(-np.diff(bounds) // SYMBOLS_PER_PART)
    part_offsets = lengths_to_offsets(part_counts)
    starts = SYMBOLS_PER_PART * np.arange(part_offsets[-1]) + np.repeat(
        bounds[:-1] - SYMBOLS_PER_PART * part_offsets[:-1], part_counts
    )
    return np.append(starts, bounds[-1]), part_offsets


class MergeTable:
    """BPE merge lookup table. Symbols index ``spellings``, and a pair can merge if its concatenated text has a rank."""

    def __init__(self, vocab: Sequence[Text | None], ranks: Mapping[Text, int]):
        self.spellings, self.ranks = vocab, ranks
        self.symbol_of = {token: symbol for symbol, token in enumerate(vocab) if token}
        self.widths = np.array([len(token or "") for token in vocab])
        merges = [
            (
                self.pair_key(self.symbol_of[token[:i]], self.symbol_of[token[i:]]),
                rank << 32,
                self.symbol_of[token],
            )
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in self.symbol_of and token[i:] in self.symbol_of
        ]
        # Looking up an unmergeable pair returns -1, which selects the trailing sentinel with the largest rank.
        keys, self._shifted_ranks, self._merged = np.array(
            [*merges, (-1, 2**62, 0)]
        ).T.copy()
        self._pairs = pd.Index(keys)

    def pair_key(self, left: int | np.ndarray, right: int | np.ndarray) -> np.ndarray:
        return left * np.int64(len(self.spellings)) + right

    def merge(self, sequences: RaggedArray) -> RaggedArray:
        """Encode non-empty sequences, merging each one's lowest-ranked pair per iteration until no merges remain."""
        symbols = sequences.symbols.copy()
        lengths = np.diff(sequences.bounds)
        pairs = self._find(symbols, np.arange(len(symbols)), sequences.bounds[1:] - 1)
        active = np.arange(len(lengths))
        final_lengths = lengths.copy()
        outputs = [symbols[:0]]
        starts = np.zeros_like(lengths)
        offset = 0
        while len(active):
            # Pack the position into the low bits so that ties go to the leftmost pair.
            keys = self._shifted_ranks.take(pairs) | np.arange(len(pairs))
            bounds = lengths_to_offsets(lengths)
            merge_pos = np.minimum.reduceat(keys, bounds[:-1]) & 0xFFFFFFFF
            can_merge = pairs.take(merge_pos) >= 0
            done = np.flatnonzero(~can_merge)
            pending = np.flatnonzero(can_merge)
            keep_mask = can_merge.repeat(lengths)

            outputs.append(symbols[~keep_mask])
            starts[active[done]], final_lengths[active[done]] = (
                offset + lengths_to_offsets(lengths[done])[:-1],
                lengths[done],
            )
            offset += len(outputs[-1])

            merge_pos = merge_pos[pending]
            ends = bounds[pending + 1]
            symbols[merge_pos] = symbols[merge_pos + 1] = self._merged.take(
                pairs[merge_pos]
            )
            prev_pos = merge_pos[merge_pos > bounds[pending]] - 1
            pairs[prev_pos] = self._find(symbols, prev_pos)
            pairs[merge_pos + 1], keep_mask[merge_pos] = (
                self._find(symbols, merge_pos + 1, merge_pos + 2 == ends),
                False,
            )
            keep_indices = np.flatnonzero(keep_mask)
            symbols = symbols.take(keep_indices)
            pairs = pairs.take(keep_indices)
            active = active[pending]
            lengths = lengths[pending] - 1
        return RaggedArray.of_ranges(
            np.concatenate(outputs), starts, starts + final_lengths
        )

    def _find(
        self, symbols: np.ndarray, starts: np.ndarray, at_end: np.ndarray | None = None
    ) -> np.ndarray:
        """Look up the pairs beginning at ``starts``. ``at_end`` selects positions that end a sequence, which get -1."""
        pairs = self._pairs.get_indexer(
            self.pair_key(symbols.take(starts), symbols.take(starts + 1, mode="clip"))
        )
        if at_end is not None:
            pairs[at_end] = -1
        return pairs
