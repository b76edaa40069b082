"""Random access to Arrow IPC stream files.

A stream has no footer, but every message encodes its own length. Scanning the message headers is therefore enough
to find the offset and row count of each record batch without reading its body.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pyarrow as pa

# From the Arrow IPC specification: the marker preceding a message's length; the FlatBuffers field indices for a
# message and for a record batch's row count; and the header type of a record batch.
CONTINUATION_MARKER = -1
HEADER_TYPE, HEADER, BODY_LENGTH = 1, 2, 3
ROW_COUNT_FIELD = 0
RECORD_BATCH = 3


def find_byte_ranges(file: pa.NativeFile, target_bytes: int) -> list[list[int]]:
    """Split a stream into batch-aligned ranges of about ``target_bytes``, each as ``[start, end, num_rows]``."""
    ranges: list[list[int]] = []
    for start, end, num_rows in _iter_batch_extents(file):
        if not ranges or start - ranges[-1][0] >= target_bytes:
            ranges.append([start, end, num_rows])
        else:
            ranges[-1][1:] = end, ranges[-1][2] + num_rows
    return ranges


def read_byte_range(
    file: pa.NativeFile, expected: pa.Schema, start: int, num_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield record batches from byte offset ``start`` until ``num_rows`` rows have been read."""
    schema = pa.ipc.read_schema(file)
    if dict(zip(schema.names, schema.types)) != dict(
        zip(expected.names, expected.types)
    ):
        raise ValueError("the file differs from the stored schema")
    file.seek(max(start, file.tell()))
    while num_rows > 0:
        batch = pa.ipc.read_record_batch(pa.ipc.read_message(file), schema)
        num_rows -= len(batch)
        yield batch


def _iter_batch_extents(file: pa.NativeFile) -> Iterator[tuple[int, int, int]]:
    size, end = file.size(), 0

    def advance(length: int) -> int:
        nonlocal end
        if not 0 <= length <= size - end:
            raise ValueError("the file is cut short or is no Arrow stream")
        end += length
        return end - length

    while (start := end) < size:
        length = CONTINUATION_MARKER
        while length == CONTINUATION_MARKER:
            (length,) = struct.unpack("<i", file.read_at(4, advance(4)))
        if not length:
            return
        message = _FlatBufferTable(file.read_at(length, advance(length)), 0)
        advance(message.number(BODY_LENGTH, "q"))
        if message.number(HEADER_TYPE, "B") == RECORD_BATCH:
            yield start, end, message.table(HEADER).number(ROW_COUNT_FIELD, "q")


class _FlatBufferTable:
    """A reader for the FlatBuffers table referenced by the offset stored at ``pointer``."""

    def __init__(self, data: bytes, pointer: int):
        self._data = data
        self._start = pointer + self._value("I", pointer)
        self._directory = self._start - self._value("i", self._start)

    def number(self, field: int, format_char: str) -> int:
        """Read a scalar field, returning 0 if it is absent."""
        return (
            self._value(format_char, self._start + offset)
            if (offset := self._offset(field))
            else 0
        )

    def table(self, field: int) -> _FlatBufferTable:
        return _FlatBufferTable(self._data, self._start + self._offset(field))

    def _offset(self, field: int) -> int:
        slot = 4 + 2 * field
        return (
            self._value("H", self._directory + slot)
            if slot < self._value("H", self._directory)
            else 0
        )

    def _value(self, format_char: str, position: int) -> int:
        return struct.unpack_from(f"<{format_char}", self._data, position)[0]
