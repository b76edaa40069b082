"""Read image files and decode them into pixel arrays.

Spark's built-in image source only reads from paths and reports every failure the same way. This
decoder works on a binary column and distinguishes corrupt files from valid ones in the wrong format.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, element_at, xxhash64

from fitloom.sources.folders import Location

# From the PNG specification: the file signature; samples per pixel and allowed bit depths by colour
# type; and the interlacing passes as (first row, first column, row step, column step).
PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
COLOUR_TYPES = {
    0: (1, (1, 2, 4, 8, 16)),
    2: (3, (8, 16)),
    3: (1, (1, 2, 4, 8)),
    4: (2, (8, 16)),
    6: (4, (8, 16)),
}
INTERLACE_PASSES = {
    0: [(0, 0, 1, 1)],
    1: [
        (0, 0, 8, 8),
        (0, 4, 8, 8),
        (4, 0, 8, 4),
        (0, 2, 4, 4),
        (2, 0, 4, 2),
        (0, 1, 2, 2),
        (1, 0, 2, 1),
    ],
}

# Pixel data is decompressed and validated in blocks of this size to bound memory use on large images.
DECOMPRESS_BLOCK_BYTES = 2**20


def read_image_folder(spark: SparkSession, path: Location) -> DataFrame:
    """Read files laid out as ``<split>/<label>/<name>`` into columns ``scan_id, split, label, file_name, png``.

    ``scan_id`` is a hash of the three path components. A non-numeric label folder produces a null label.
    """
    files_df = spark.read.format("binaryFile").load(f"{os.fspath(path)}/*/*")
    split, label, name = (
        element_at(F.split("path", "/"), index) for index in (-3, -2, -1)
    )
    return files_df.select(
        xxhash64(split, label, name).alias("scan_id"),
        split.alias("split"),
        label.try_cast("int").alias("label"),
        name.alias("file_name"),
        col("content").alias("png"),
    )


def decode_grey_png(png: Column | str, image_size: int) -> Column:
    """Decode PNG bytes into a struct of ``status`` and, if it is 'ok', the raw greyscale ``pixels`` in row-major order.

    The status is 'missing' for null or empty input, 'unreadable' for an invalid or truncated PNG, and
    'wrong_format' unless the image is ``image_size`` by ``image_size`` in 8-bit greyscale without alpha.
    """

    def decode(files):
        parsed = [_parse_png(data, image_size) for data in files.to_pylist()]
        images = np.zeros((len(parsed), image_size, image_size), dtype=np.int16)
        for method in INTERLACE_PASSES:
            if indices := [
                index
                for index, (_, interlace, _) in enumerate(parsed)
                if interlace == method
            ]:
                scanlines = np.array(
                    [np.frombuffer(parsed[index][2], np.uint8) for index in indices]
                )
                images[indices] = _reconstruct_images(scanlines, image_size, method)
        statuses = [status for status, _, _ in parsed]
        failed = np.array(statuses) != "ok"
        offsets = (
            np.append(0, np.cumsum(~failed)).astype(np.int32) * image_size * image_size
        )
        pixels = pa.ListArray.from_arrays(
            offsets, images[~failed].ravel(), mask=pa.array(failed)
        )
        return pa.StructArray.from_arrays(
            [pa.array(statuses), pixels], ["status", "pixels"]
        )

    return arrow_udf(decode, "status string, pixels array<smallint>")(png)


def _parse_png(
    data: bytes | None, image_size: int
) -> tuple[str, int | None, bytes | None]:
    """Return a file's status and, if it is 'ok', its interlace method and filtered scanlines."""
    if not data:
        return "missing", None, None
    try:
        chunks = _read_chunks(data)
        width, height, depth, colour, compression, filtering, interlace = struct.unpack(
            ">IIBBBBB", chunks[b"IHDR"]
        )
        samples, allowed_depths = COLOUR_TYPES[colour]
        if (
            compression
            or filtering
            or depth not in allowed_depths
            or not width * height
        ):
            raise ValueError("invalid header")
        if colour == 3 and b"PLTE" not in chunks:
            raise ValueError("missing palette")
        passes = [
            (
                len(range(top, height, row_step)),
                1 + (len(range(left, width, col_step)) * samples * depth + 7) // 8,
            )
            for top, left, row_step, col_step in INTERLACE_PASSES[interlace]
            if top < height and left < width
        ]
        matches_format = (width, height, depth, colour) == (
            image_size,
            image_size,
            8,
            0,
        )
        scanlines = b"".join(
            block
            for block in _decompress_scanlines(chunks[b"IDAT"], passes)
            if matches_format
        )
    except (KeyError, ValueError, struct.error, zlib.error):
        return "unreadable", None, None
    return (
        ("ok", interlace, scanlines) if matches_format else ("wrong_format", None, None)
    )


def _read_chunks(data: bytes) -> dict[bytes, bytearray]:
    """Verify each chunk's checksum and return the concatenated payloads by chunk type."""
    if not data.startswith(PNG_SIGNATURE) or data[12:16] != b"IHDR":
        raise ValueError("not a PNG file")
    chunks, offset = {}, len(PNG_SIGNATURE)
    while b"IEND" not in chunks:
        length, chunk_type = struct.unpack_from(">I4s", data, offset)
        end = offset + 8 + length
        if struct.unpack_from(">I", data, end)[0] != zlib.crc32(data[offset + 4 : end]):
            raise ValueError("wrong checksum")
        chunks.setdefault(chunk_type, bytearray()).extend(data[offset + 8 : end])
        offset = end + 4
    return chunks


def _decompress_scanlines(
    compressed: bytes, passes: list[tuple[int, int]]
) -> Iterator[bytes]:
    """Yield decompressed scanlines in blocks, validating the total size and each scanline's filter type."""
    decompressor = zlib.decompressobj()
    for num_rows, stride in passes:
        remaining = num_rows * stride
        while remaining:
            block = decompressor.decompress(
                compressed, min(remaining, DECOMPRESS_BLOCK_BYTES)
            )
            if not block:
                raise ValueError("too little pixel data")
            if max(block[remaining % stride :: stride], default=0) > 4:
                raise ValueError("unknown filter")
            compressed = decompressor.unconsumed_tail
            remaining = remaining - len(block)
            yield block
    if decompressor.decompress(compressed, 1) or not decompressor.eof:
        raise ValueError("too much pixel data, or no proper end")


def _reconstruct_images(
    scanlines: np.ndarray, image_size: int, interlace: int
) -> np.ndarray:
    images = np.zeros((len(scanlines), image_size, image_size), dtype=np.int16)
    start = 0
    for top, left, row_step, col_step in INTERLACE_PASSES[interlace]:
        subimages = images[:, top::row_step, left::col_step]
        if subimages.size:
            _, num_rows, num_cols = subimages.shape
            end = start + num_rows * (num_cols + 1)
            subimages[:], start = (
                _unfilter_scanlines(
                    scanlines[:, start:end].reshape(-1, num_rows, num_cols + 1)
                ),
                end,
            )
    return images


def _unfilter_scanlines(scanlines: np.ndarray) -> np.ndarray:
    """Reverse the scanline filters for a batch of images. Pixels on an anti-diagonal are independent of each other."""
    num_images, num_rows, stride = scanlines.shape
    scanlines = np.ascontiguousarray(scanlines.transpose(1, 2, 0))
    pixels = np.zeros((num_rows + 1, stride, num_images), dtype=np.int16)
    for diagonal in range(num_rows + stride - 2):
        row = np.arange(max(0, diagonal - stride + 2), min(num_rows, diagonal + 1))
        column = diagonal - row
        left = pixels[row + 1, column]
        above = pixels[row, column + 1]
        corner = pixels[row, column]
        d_left, d_above, d_corner = np.abs(
            [above - corner, left - corner, left + above - 2 * corner]
        )
        paeth = np.select(
            [d_left <= np.minimum(d_above, d_corner), d_above <= d_corner],
            [left, above],
            corner,
        )
        filter_masks = [
            scanlines[row, 0] == filter_type for filter_type in (1, 2, 3, 4)
        ]
        predicted = np.select(filter_masks, [left, above, (left + above) // 2, paeth])
        pixels[row + 1, column + 1] = (predicted + scanlines[row, column + 1]) & 255
    return pixels[1:, 1:].transpose(2, 0, 1)
