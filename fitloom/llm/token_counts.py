"""Token counting for SentencePiece BPE models, using vectorized rank-synchronous merges.

The distinct pre-tokens of a chunk of texts are concatenated into one symbol array. At each step, all pre-tokens
merge their own lowest-ranked pair simultaneously, and those with no mergeable pair leave the active set.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column

from fitloom.llm.merge_tree import merge_encoded_parts
from fitloom.llm.merging import MergeTable, RaggedArray, part_bounds
from fitloom.llm.texts import (
    TokenizedTexts,
    lengths_to_offsets,
    code_points,
    map_texts,
    to_byte_buffer,
    segment_sums,
)
from fitloom.sources.folders import Location

SPACE_MARK = "▁"


class TokenCounter:
    """Token counter that matches the sentencepiece library, without BOS/EOS tokens, truncation or padding.

    Supports BPE models with no normalization, a dummy space prefix and byte fallback. Special token strings
    such as ``<s>`` are treated as plain text.
    """

    def __init__(self, scores: Mapping[str, float]):
        ranks = dict(
            zip(
                scores,
                np.unique(-np.array(list(scores.values())), return_inverse=True)[
                    1
                ].tolist(),
            )
        )
        char_bigrams = {pair for piece in ranks for pair in pairwise(piece)}
        if any(left != SPACE_MARK == right for left, right in char_bigrams):
            raise ValueError("the model has pieces that span several words")
        # The first four symbols are reserved for out-of-vocabulary characters of one to four bytes.
        vocab = sorted({*ranks, *"".join(ranks)})
        self._table = MergeTable([None] * 4 + vocab, ranks)
        self._costs = np.array(
            [
                1,
                2,
                3,
                4,
                *(1 if piece in ranks else len(piece.encode()) for piece in vocab),
            ]
        )
        symbol_ids = self._table.symbol_of
        self._characters = {
            ord(piece): symbol
            for piece, symbol in symbol_ids.items()
            if len(piece) == 1
        }
        keys = [
            self._table.pair_key(symbol_ids[left], symbol_ids[right])
            for left, right in char_bigrams
        ]
        self._neighbours = pa.array(keys, pa.int64())

    @classmethod
    def load(cls, path: Location) -> TokenCounter:
        """Load a model file, raising ``ValueError`` if token counts differ from sentencepiece on sample texts."""
        model = sentencepiece.SentencePieceProcessor(
            model_proto=Path(path).read_bytes()
        )
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        normal_ids = [
            i
            for i in range(len(model))
            if not any(is_special(i) for is_special in special_checks)
        ]
        scores = {model.id_to_piece(i): model.get_score(i) for i in normal_ids}
        counter = cls(scores)
        samples = [
            "  Two  spaces\t\n",
            "ﬁ Ａ \U0010fffd",
            *(a + b for a, b in pairwise(scores)),
        ]
        if counter.count_array(pa.array(samples, pa.large_string())).tolist() != list(
            map(len, model.encode(samples))
        ):
            raise ValueError(
                f"{path} is no BPE model with byte fallback and without normalisation"
            )
        return counter

    def count(self, text: Column | str) -> Column:
        """Count the tokens in each text without truncation. Returns 0 for null or empty text.

        Requires no shuffle and reads no other column. Duplicate rows get identical counts, and empty input
        returns no rows.
        """
        return map_texts(text, self.count_array, "bigint")

    def count_array(self, texts: pa.Array) -> pa.Array:
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        segments = TokenizedTexts.spaced(prefixed)
        symbols = self._symbols(
            to_byte_buffer(segments.distinct)[0]
            .tobytes()
            .decode()
            .replace(" ", SPACE_MARK)
        )
        segment_offsets = lengths_to_offsets(
            pc.utf8_length(segments.distinct).to_numpy()
        )

        # Also split pre-tokens between two characters that are never adjacent in a vocabulary token.
        is_boundary = np.zeros(len(symbols) + 1, bool)
        is_boundary[1:-1] = ~np.asarray(
            pc.is_in(self._table.pair_key(symbols[:-1], symbols[1:]), self._neighbours)
        )
        is_boundary[segment_offsets] = True
        pre_token_offsets = np.flatnonzero(is_boundary)

        part_offsets, first_parts = part_bounds(pre_token_offsets)
        merged = merge_encoded_parts(
            self._table,
            self._table.merge(RaggedArray(symbols, part_offsets)),
            first_parts,
        )
        merged_offsets = merged.bounds[
            np.searchsorted(pre_token_offsets, segment_offsets)
        ]
        return pa.array(
            segments.total(
                segment_sums(self._costs.take(merged.symbols), merged_offsets)
            )
        )

    def _symbols(self, text: str) -> np.ndarray:
        lookup = np.repeat(
            np.arange(4, dtype=np.int32),
            np.diff([0, 0x80, 0x800, 0x10000, sys.maxunicode + 1]),
        )
        lookup[list(self._characters)] = list(self._characters.values())
        return lookup.take(code_points(text))
