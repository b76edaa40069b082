"""Seeded randomness derived from row keys.

A draw depends on the seed and the key alone, so it survives task retries, repartitioning and any
change of file layout. Draws with different ``purpose`` strings are independent of each other.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    cos,
    floor,
    get,
    lit,
    log,
    md5,
    shiftrightunsigned,
    sqrt,
    substring,
    xxhash64,
)

from fitloom.functions.numeric import as_column, first_true_index

Keys = Sequence[Column | str]


def md5_key(seed: int, keys: Keys) -> Column:
    """Hex MD5 of ``'<seed>:<key>:...'``, which any other tool can reproduce."""
    return md5(
        concat_ws(":", lit(str(seed)), *[as_column(key).cast("string") for key in keys])
    )


def hex_prefix_to_long(digest: Column | str, digits: int) -> Column:
    """The leading hex digits of a digest as a number."""
    return conv(substring(digest, 1, digits), 16, 10).cast("bigint")


def assign_fold(seed: int, keys: Keys, folds: int = 10) -> Column:
    """A stable fold number: a row keeps its fold when other rows come or go."""
    return (hex_prefix_to_long(md5_key(seed, keys), 8) % folds).cast("int")


def uniform(seed: int, purpose: str, keys: Keys) -> Column:
    """A uniform draw strictly between 0 and 1, with 52 random bits."""
    bits = shiftrightunsigned(xxhash64(lit(f"{seed}:{purpose}"), *keys), 12)
    return (bits + 0.5) * 2.0**-52


def normal(seed: int, purpose: str, keys: Keys) -> Column:
    """A standard normal draw by the Box-Muller transform."""
    radius = sqrt(-2.0 * log(uniform(seed, f"{purpose}:radius", keys)))
    return radius * cos(math.tau * uniform(seed, f"{purpose}:angle", keys))


def choice(options: Sequence[int], draw: Column) -> Column:
    """One of the options, each equally likely under a uniform ``draw``."""
    return get(lit(list(options)), floor(draw * len(options)).cast("int"))


def sample_categorical(probabilities: Sequence[str], draw: Column) -> Column:
    """The zero-based class that a uniform ``draw`` picks under the given probability columns."""
    *inner, total = accumulate(col(name) for name in probabilities)
    return first_true_index([*[draw < bound for bound in inner], total.isNotNull()])
