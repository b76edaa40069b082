"""Utilities for repartitioning, reliable checkpointing and skew-resistant joins."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from fitloom.sources.folders import get_shared_folder
from fitloom.sources.scratch import create_scratch_folder

# Broadcast threshold for a lookup table with a few fixed-width columns (tens of MB).
BROADCAST_ROWS = 500_000

# Target number of rows per salt bucket of a join key.
ROWS_PER_SALT = 200_000

# Only the most frequent keys are salted. Any other key holds less than 1/MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 100_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, for compute-heavy stages that must not be coalesced."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame) -> DataFrame:
    """Repartition so that a scan of few files uses every core. Skips the shuffle if there are enough partitions."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def reliable_checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, so it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame) -> DataFrame:
    """Materialise like ``reliable_checkpoint``, but as Parquet, which is smaller and allows pruning on read."""
    return create_scratch_folder(rows.sparkSession).store(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def join_lookup(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed fact table to a narrow lookup table with one row per key.

    Counts the lookup table and broadcasts it if it is small. Otherwise hot keys are salted.
    """
    if lookup_df.count() <= BROADCAST_ROWS:
        return fact_df.join(broadcast(lookup_df), list(keys), how)
    salted_join = SaltedJoin(fact_df, keys)
    return (
        salted_join.scatter(fact_df)
        .join(salted_join.replicate(lookup_df), salted_join.join_keys, how)
        .drop("_salt")
    )


class SaltedJoin:
    """Salts hot join keys to split them across tasks in proportion to their row counts."""

    def __init__(self, fact_df: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.join_keys = [*keys, "_salt"]
        salt_counts_df = fact_df.groupBy(*keys).agg(
            ceil(count("*") / ROWS_PER_SALT).alias("_salts")
        )
        hot_keys_df = (
            salt_counts_df.filter(col("_salts") > 1)
            .orderBy(desc("_salts"))
            .limit(MAX_HOT_KEYS)
        )
        self._heavy = reliable_checkpoint(
            hot_keys_df.select(struct(*keys).alias("_key"), "_salts")
        )
        self._is_needed = not self._heavy.isEmpty()

    def _with_salt_counts(self, rows: DataFrame) -> DataFrame:
        if not self._is_needed:
            return rows.withColumn("_salts", lit(1).cast("bigint"))
        # Use null-safe equality: null keys never match in the final join, but can still cause skew.
        join_condition = [col(key).eqNullSafe(col("_key")[key]) for key in self.keys]
        return (
            rows.join(broadcast(self._heavy), join_condition, "left")
            .drop("_key")
            .fillna({"_salts": 1})
        )

    def scatter(self, fact_df: DataFrame) -> DataFrame:
        """Assign each fact row one of its key's salts by hashing the whole row."""
        salt = pmod(xxhash64(*fact_df.columns), col("_salts"))
        return self._with_salt_counts(fact_df).withColumn("_salt", salt).drop("_salts")

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each lookup row once for every salt of its key."""
        salts = explode(sequence(lit(0).cast("bigint"), col("_salts") - 1))
        return (
            self._with_salt_counts(lookup_df).withColumn("_salt", salts).drop("_salts")
        )
