"""Byte-level BPE encoding and decoding by tree reduction, producing the same token ids as tiktoken."""

from __future__ import annotations

import base64
import re
import sys
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from fitloom.llm.merge_tree import merge_encoded_pairs, merge_encoded_parts
from fitloom.llm.merging import MergeTable, RaggedArray, part_bounds
from fitloom.llm.texts import (
    TokenizedTexts,
    lengths_to_offsets,
    code_points,
    from_byte_buffer,
    map_texts,
    to_byte_buffer,
)
from fitloom.sources.folders import Location

# Pre-tokenization regex for the rank files, adapted to ASCII texts concatenated with END_OF_TEXT_BYTE as delimiter.
END_OF_TEXT_BYTE = 0xFF
SPLIT_PATTERN = re.compile(
    rb"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9\xff]+|\s+(?![^\s\xff])|\s+"
)


def build_ascii_class_table() -> np.ndarray:
    """Build a lookup table from each code point to an ASCII character that the split pattern treats the same way.

    Unicode versions vary across regex engines, so tiktoken's engine classifies letters, numbers and whitespace.
    """
    non_ascii_chars = "".join(
        map(chr, [*range(0x80, 0xD800), *range(0xE000, sys.maxunicode + 1)])
    )
    byte_ranks = {bytes([value]): value for value in range(256)}
    ascii_table = np.full(sys.maxunicode + 1, ord("!"), np.uint8)
    ascii_table[:0x80] = range(0x80)
    for character_class, ascii_char in {
        r"\p{L}": "a",
        r"\p{N}": "0",
        r"\s": "\t",
    }.items():
        matcher = tiktoken.Encoding(
            "class",
            pat_str=character_class,
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        ascii_table[
            code_points(bytes(matcher.encode_ordinary(non_ascii_chars)).decode())
        ] = ord(ascii_char)
    return ascii_table


class ByteBpe:
    """Column functions that convert between text and token ids. They need no shuffle and read only the input column.

    Each split pattern match is encoded independently, with no special tokens. Null and empty texts produce no
    ids. Texts are encoded without truncation, in near-linear time even if a match is megabytes long. Duplicate
    rows produce identical results, and empty input produces empty output.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._table = MergeTable(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], ranks
        )
        self._tokens = pa.array(self._table.spellings, pa.large_binary())
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        self._stand_ins = build_ascii_class_table()
        if len(
            self._encode_matches(*to_byte_buffer(self._tokens.drop_null())).symbols
        ) != len(ranks):
            raise ValueError(
                "the vocabulary has tokens that merging by rank never makes"
            )

    @classmethod
    def load(cls, path: Location) -> ByteBpe:
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = [line.split() for line in Path(path).read_bytes().splitlines() if line]
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids."""
        return map_texts(text, self.encode_array, "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Return null if the array is null or contains a null or unknown id."""
        return arrow_udf(lambda id_lists: self.decode_array(id_lists), "binary")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the token ``ids`` and their ``decoded`` bytes, using a single Python UDF call."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self.encode_array(texts)
            return pa.StructArray.from_arrays(
                [ids, self.decode_array(ids)], ["ids", "decoded"]
            )

        return map_texts(
            text, encode_and_decode, "struct<ids: array<int>, decoded: binary>"
        )

    def encode_array(self, texts: pa.Array) -> pa.Array:
        pieces = TokenizedTexts.spaced(texts)
        data, piece_offsets = to_byte_buffer(pieces.distinct)
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        ascii_codes = self._stand_ins.take(code_points(data.tobytes().decode()))
        ascii_codes = np.insert(
            ascii_codes, np.searchsorted(char_offsets, piece_offsets), END_OF_TEXT_BYTE
        )
        matches = SPLIT_PATTERN.findall(ascii_codes.tobytes())
        match_offsets = char_offsets[
            lengths_to_offsets(np.fromiter(map(len, matches), np.int64))
        ]
        ids, offsets = self._encode_matches(data, match_offsets)
        ids, offsets = RaggedArray(
            ids, offsets[np.searchsorted(match_offsets, piece_offsets)]
        ).take(pieces.codes)
        return pa.ListArray.from_arrays(offsets[pieces.bounds].astype(np.int32), ids)

    def _encode_matches(
        self, data: np.ndarray, match_offsets: np.ndarray
    ) -> RaggedArray:
        offsets, first_part_indices = part_bounds(match_offsets)
        return merge_encoded_parts(
            self._table, self._encode_halves(data, offsets), first_part_indices
        )

    def _encode_halves(self, data: np.ndarray, offsets: np.ndarray) -> RaggedArray:
        """Recursively split each distinct sequence in half down to single bytes, then merge the encoded halves."""
        if np.diff(offsets).max(initial=0) <= 1:
            return RaggedArray(self._byte_ids.take(data), offsets)
        sequences = from_byte_buffer(data, offsets).dictionary_encode()
        data, offsets = to_byte_buffer(sequences.dictionary)
        half_offsets = (offsets.repeat(2)[:-1] + offsets.repeat(2)[1:]) // 2
        merged = merge_encoded_pairs(
            self._table,
            self._byte_ids.take(data),
            self._encode_halves(data, half_offsets),
        )
        return merged.take(sequences.indices.to_numpy())

    def decode_array(self, id_lists: pa.Array) -> pa.Array:
        """Decode all texts at once by concatenating adjacent parts pairwise until one remains per text."""
        ids = id_lists.flatten()
        counts = id_lists.value_lengths().fill_null(0).to_numpy()
        is_in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        parts = self._tokens.take(pc.if_else(is_in_range, ids, None))
        while counts.max(initial=0) > 2:
            pair_counts = (counts + 1) // 2
            shifts = lengths_to_offsets(counts - 2 * pair_counts)[:-1]
            starts = np.arange(0, 2 * pair_counts.sum(), 2) + np.repeat(
                shifts, pair_counts
            )
            parts = _concatenate(parts, np.append(starts, len(parts)))
            counts = pair_counts
        return pc.if_else(
            id_lists.is_valid(), _concatenate(parts, lengths_to_offsets(counts)), None
        ).cast(pa.binary())


def _concatenate(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, parts), pa.scalar(b"", pa.large_binary())
    )
