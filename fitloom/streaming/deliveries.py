"""Deduplication and gap detection for streams of numbered steps that may arrive arbitrarily late.

``dropDuplicates`` without a watermark would keep one state row for every step ever seen. Step
numbers are dense, so one compressed bitmap tracks thousands of them instead, and the ranges of a
long run are distributed across all tasks.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, expr, shiftright
from pyspark.sql.streaming.state import GroupStateTimeout

from fitloom.operators.arrow import dense_codes

WORD_BITS = 62


def drop_duplicates_within_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate each Arrow batch by ``keys`` to reduce shuffle volume when there are many duplicates."""

    def deduplicate_batches(batches):
        for batch in batches:
            codes = dense_codes(pa.table(batch).select(keys).columns)
            yield batch.take(np.unique(codes, return_index=True)[1])

    return df.mapInArrow(deduplicate_batches, df.schema.toNullable())


def deduplicate_steps(
    steps: DataFrame, keys: Sequence[str], counter_bits: Mapping[str, int]
) -> DataFrame:
    """Deduplicate steps across micro-batches. NaN values become null.

    A step is identified by ``keys`` and the integer counter columns in ``counter_bits``, which maps each
    counter to the number of low-order bits that one bitmap covers.
    """
    schema = steps.schema.toNullable()
    shape = [2**bits for bits in counter_bits.values()]

    def emit_unseen_steps(_, pdf_iter, state):
        seen = np.zeros(math.prod(shape), dtype=bool)
        if state.exists:
            seen = np.unpackbits(
                np.frombuffer(zlib.decompress(state.get[0]), np.uint8)
            ).astype(bool)
        for pdf in pdf_iter:
            flat_indices = np.ravel_multi_index(
                [pdf[name] for name in counter_bits], shape, mode="wrap"
            )
            bit_indices, row_indices = np.unique(flat_indices, return_index=True)
            yield pdf.iloc[row_indices[~seen[bit_indices]], : len(schema)]
            seen[bit_indices] = True
        state.update((zlib.compress(np.packbits(seen).tobytes()),))

    ranges = {
        f"_range_{name}": shiftright(name, bits) for name, bits in counter_bits.items()
    }
    grouped = (
        drop_duplicates_within_batches(steps, [*keys, *counter_bits])
        .withColumns(ranges)
        .groupBy(*keys, *ranges)
    )
    return grouped.applyInPandasWithState(
        emit_unseen_steps, schema, "seen binary", "append", GroupStateTimeout.NoTimeout
    )


def count_contiguous_offsets(steps: DataFrame, key: str, offset: Column) -> DataFrame:
    """Count each key's contiguous offsets from 0 up to the first gap, as column ``unbroken``.

    Offsets are pre-aggregated into bitmap words within each task, so duplicates and long runs shuffle little data.
    """
    bit_mask = expr(f"shiftleft(1L, int(offset % {WORD_BITS}))")
    bitmap_words = (
        steps.select(key, offset.alias("offset"))
        .groupBy(key, expr(f"offset div {WORD_BITS}").alias("word"))
        .agg(bit_or(bit_mask).alias("bits"))
    )
    # The first gap must be in an observed word, the word after an observed word, or word 0.
    candidates = bitmap_words.selectExpr(
        key, "stack(3, word, bits, word + 1, 0L, 0L, 0L) AS (word, bits)"
    )
    gap_words = (
        candidates.groupBy(key, "word")
        .agg(bit_or("bits").alias("bits"))
        .where(f"bit_count(bits) < {WORD_BITS}")
    )
    first_gap = expr(f"word * {WORD_BITS} + bit_count(bits ^ (bits + 1)) - 1")
    return gap_words.groupBy(key).agg(F.min(first_gap).alias("unbroken"))
