"""Vectorised equivalent of ``draws.md5_key`` for hashing arrays of keys inside a task.

Each epoch sorts all rows by a new digest. Hashing arrays (RFC 1321) avoids a Spark row per key and epoch.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, concat, concat_ws, lit

# Number of keys hashed per batch, chosen to fit in the CPU cache.
KEY_BATCH_SIZE = 16_384

# Maximum message size in bytes, including the 0x80 padding byte, that fits in a single MD5 block.
BLOCK_BYTES = 56

MD5_INITIAL_STATE = 0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476
MD5_SINE_TABLE = [int(abs(math.sin(step + 1)) * 2**32) for step in range(64)]
MD5_ROTATIONS = (7, 12, 17, 22), (5, 9, 14, 20), (4, 11, 16, 23), (6, 10, 15, 21)


def key_bytes(key_col: str) -> Column:
    """Encode ``':<key>'`` and append MD5's 0x80 padding byte, which also stops NumPy trimming trailing null bytes."""
    return concat(
        concat_ws(":", lit(""), col(key_col).cast("string")).cast("binary"),
        lit(b"\x80"),
    )


def epoch_digests(seed: int, epoch: int, keys: np.ndarray) -> np.ndarray:
    """MD5-hash ``'<seed>:<epoch>:<key>'`` for an array of ``key_bytes``. Return high and low halves as [2, keys]."""
    prefix = f"{seed}:{epoch}".encode()
    if len(prefix) + keys.itemsize > BLOCK_BYTES:
        digests = [hashlib.md5(prefix + key[:-1]).digest() for key in keys.tolist()]
    else:
        digests = [
            _md5_single_block(prefix, keys[i : i + KEY_BATCH_SIZE])
            for i in range(0, len(keys), KEY_BATCH_SIZE)
        ]
    return (
        np.frombuffer(b"".join(digests), ">u8")
        .reshape(-1, 2)
        .T.astype(np.uint64, order="C")
    )


def _md5_single_block(prefix: bytes, keys: np.ndarray) -> bytes:
    messages = np.strings.add(prefix, keys)
    messages = messages.astype(f"S{4 * math.ceil(messages.itemsize / 4)}")
    words = dict(enumerate(messages.view("<u4").reshape(len(keys), -1).T.copy()))
    words[14] = (8 * np.strings.str_len(messages) - 8).astype(np.uint32)
    a, b, c, d = (np.full(len(keys), value, np.uint32) for value in MD5_INITIAL_STATE)
    for step, sine in enumerate(MD5_SINE_TABLE):
        if step < 16:
            mixed, word_index = (c ^ d) & b ^ d, step
        elif step < 32:
            mixed = (b ^ c) & d ^ c
            word_index = (5 * step + 1) % 16
        elif step < 48:
            mixed, word_index = b ^ c ^ d, (3 * step + 5) % 16
        else:
            mixed, word_index = (~d | b) ^ c, 7 * step % 16
        a += mixed
        a += sine
        if word_index in words:
            a += words[word_index]
        rotation = MD5_ROTATIONS[step // 16][step % 4]
        np.right_shift(a, 32 - rotation, out=mixed)
        a <<= rotation
        a |= mixed
        a += b
        a, b, c, d = d, a, b, c
    return np.stack(
        [word + value for word, value in zip((a, b, c, d), MD5_INITIAL_STATE)],
        axis=1,
        dtype="<u4",
    ).tobytes()
