"""Skew-resistant joins that keep partitions balanced in the presence of hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from fitloom.operators.partitioning import (
    reliable_checkpoint,
    join_lookup,
    get_shuffle_partitions,
)

TILE_COLUMNS = ["low_part", "high_part"]


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Left-join ``df`` to a lookup table of any size with one row per key, without broadcasting.

    Rows are salted by a hash of ``salt_by``, and each lookup row is replicated only to the salts its key uses.
    """
    salted = df.withColumn(
        "salt", pmod(xxhash64(salt_by), get_shuffle_partitions(df.sparkSession))
    )
    salted_lookup = salted.select(join_key, "salt").distinct().join(lookup_df, join_key)
    return salted.join(salted_lookup, [join_key, "salt"], "left").drop("salt")


def assign_tiles(
    members: DataFrame,
    bucket_columns: Sequence[str],
    part_rows: int,
    probe_part_rows: int = 0,
) -> DataFrame:
    """Assign bucket members to tiles of at most about ``2 * part_rows`` rows for pairwise comparison.

    Each member has a ``node``, unique in its bucket, and an ``is_visitor`` flag marking probe rows. Build rows must
    be compared with all members of their bucket, whereas probe rows need not be compared with each other.
    An oversized bucket is hash-partitioned into parts, build parts first, and gets one tile per pair of parts to
    compare. Any other bucket is a single tile. Callers that stream the probe side can allow larger probe parts with
    ``probe_part_rows``. Adds the member's ``part`` and the ``TILE_COLUMNS``, which identify a tile within its bucket.
    """
    is_probe, build_parts, probe_parts = map(
        col, ("is_visitor", "own_parts", "visiting_parts")
    )
    part_counts = members.groupBy(*bucket_columns).agg(
        greatest(ceil(count_if(~is_probe) / part_rows), lit(1))
        .cast("int")
        .alias("own_parts"),
        ceil(count_if(is_probe) / (probe_part_rows or part_rows))
        .cast("int")
        .alias("visiting_parts"),
    )
    oversized = reliable_checkpoint(part_counts.filter(build_parts + probe_parts > 2))
    with_counts = join_lookup(members, oversized, bucket_columns, "left").fillna(
        {"own_parts": 1, "visiting_parts": 0}
    )

    node_hash = xxhash64("node")
    probe_part = when(
        is_probe & (probe_parts > 0), build_parts + pmod(node_hash, probe_parts)
    )
    partner_parts = sequence(
        lit(0), build_parts + when(is_probe, 0).otherwise(probe_parts) - 1
    )
    part = probe_part.otherwise(pmod(node_hash, build_parts)).cast("int")
    exploded = with_counts.select(
        *members.columns, part.alias("part"), explode(partner_parts).alias("partner")
    )
    tile_exprs = dict(
        zip(TILE_COLUMNS, (least("part", "partner"), greatest("part", "partner")))
    )
    return exploded.withColumns(tile_exprs).drop("partner")
