"""Parquet result tables with atomic overwrite, append and upsert.

Every write goes to a new subfolder (a part) and becomes visible only when a versioned JSON manifest lists it.
An interrupted job therefore never leaves a partially written table. Superseded parts are retained unless the job
that wrote them runs inside ``scratch.cleaning_up``. Concurrent writers are not supported.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import StructType

from fitloom.operators.partitioning import join_lookup, get_shuffle_partitions
from fitloom.sources.folders import Folder
from fitloom.sources.key_ranges import prune_files_by_keys, write_key_ranges
from fitloom.sources.scratch import ManagedFolder
from fitloom.sources.tables import create_local_dataframe

# This many parts of one generation are compacted into one part of the next, so after n small
# writes a table is read from O(log n) parts and each row has been rewritten O(log n) times.
PARTS_PER_MERGE = 8

# Maximum rows per file in a range-partitioned table, which bounds the per-part cost of a single-key lookup.
RANGED_FILE_ROWS = 1_000_000


class StoredTable:
    """A versioned Parquet table stored in a folder.

    With ``keys``, added rows are upserted: they replace all stored rows with the same key values. A key may
    identify one row or a whole group, such as a run, and key comparison is null-safe. Without keys,
    added rows are appended. ``notes`` holds small JSON metadata values committed atomically with the rows.

    A ``ranged`` table is range-partitioned by key, so lookups on its first key column skip files that
    cannot contain a match. Writing to it evaluates the input DataFrame twice.
    """

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        ranged: bool = False,
    ):
        if ranged and (partition_by or not keys):
            raise ValueError("a ranged table needs keys and can't be partitioned")
        self.folder, self._is_ranged = folder, ranged
        self._own_parts: dict[str, ManagedFolder] = {}
        self._version = self._latest_version()
        self._record = {
            "keys": list(keys),
            "partition_by": list(partition_by),
            "parts": [],
            "notes": {},
        }
        if self._version:
            self._record = (folder / "_commits").read_json(
                _manifest_name(self._version)
            )

    @property
    def exists(self) -> bool:
        return self._version > 0

    @property
    def notes(self) -> dict[str, Any]:
        return self._record["notes"]

    @property
    def paths(self) -> list[str]:
        """The Parquet folders of the current version. Other subfolders are superseded."""
        return [(self.folder / part["name"]).path for part in self._record["parts"]]

    def read(
        self,
        default_schema: str | StructType | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current version, optionally filtered to the key values in ``matching``.

        If the table has no commits, return an empty DataFrame with ``default_schema``, or raise if none is given.
        """
        if self.exists:
            return self._merged(self._record["parts"], self._schema, matching)
        if default_schema is None:
            raise FileNotFoundError(
                f"no table has been committed in {self.folder.path}"
            )
        return create_local_dataframe(self.folder.spark, [], default_schema)

    def replace(self, df: DataFrame, **notes: Any) -> StoredTable:
        """Overwrite the table with ``df``."""
        return self._commit([self._write(df, generation=0)], df.schema, notes)

    def add(self, df: DataFrame, **notes: Any) -> StoredTable:
        """Upsert or append ``df``. The cost scales with the size of the input, not the table."""
        if self.exists and df.schema.simpleString() != self._schema.simpleString():
            raise ValueError(
                f"rows of {df.schema.simpleString()} don't fit {self._schema.simpleString()}"
            )
        parts = [*self._record["parts"], self._write(df, generation=0)]
        while (
            len(parts) >= PARTS_PER_MERGE
            and parts[-PARTS_PER_MERGE]["generation"] == parts[-1]["generation"]
        ):
            compacted_df = self._merged(parts[-PARTS_PER_MERGE:], df.schema)
            parts[-PARTS_PER_MERGE:] = [
                self._write(compacted_df, parts[-1]["generation"] + 1)
            ]
        return self._commit(parts, df.schema, {**self.notes, **notes})

    @property
    def _schema(self) -> StructType:
        return StructType.fromJson(self._record["schema"])

    def _latest_version(self) -> int:
        """Binary search the consecutive version numbers, which is cheaper than listing a stream's many commits."""

        def is_missing(version: int) -> bool:
            return not (self.folder / "_commits" / _manifest_name(version)).exists()

        if not self.folder.is_folder():
            return 0
        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _write(self, df: DataFrame, generation: int) -> dict[str, Any]:
        folder = ManagedFolder(self.folder, f"v{self._version + 1:06d}-")
        self._own_parts[folder.name] = folder
        keys = self._record["keys"]
        partition_by = self._record["partition_by"]
        if self._is_ranged:
            df = df.repartitionByRange(*keys, xxhash64(*df.columns))
        if keys:
            # Sorted files let Parquet statistics skip most of the table on a single-key lookup.
            df = df.sortWithinPartitions(*partition_by, *keys)
        options = {"maxRecordsPerFile": RANGED_FILE_ROWS} if self._is_ranged else {}
        df.write.partitionBy(*partition_by).options(**options).parquet(folder.path)
        if self._is_ranged:
            write_key_ranges(folder, df.schema[keys[0]])
        return {
            "name": folder.name,
            "generation": generation,
            "is_ranged": self._is_ranged,
        }

    def _sources(
        self, parts: list[dict[str, Any]], matching: DataFrame | None
    ) -> list[list[str]]:
        """Return the paths to scan for each part: its folder, or the files left after key-range pruning."""
        folders = {part["name"]: self.folder / part["name"] for part in parts}
        paths = {name: [folder.path] for name, folder in folders.items()}
        ranged_parts = [part["name"] for part in parts if part.get("is_ranged")]
        if (
            ranged_parts
            and matching is not None
            and (key := self._record["keys"][0]) in matching.columns
        ):
            paths.update(
                zip(
                    ranged_parts,
                    prune_files_by_keys(
                        [folders[name] for name in ranged_parts], matching.select(key)
                    ),
                )
            )
        return list(paths.values())

    def _merged(
        self,
        parts: list[dict[str, Any]],
        schema: StructType,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        reader = self.folder.spark.read.schema(schema)
        keys = self._record["keys"]
        salt = col("_metadata.row_index") % get_shuffle_partitions(self.folder.spark)
        part_dfs = [
            reader.parquet(*paths).withColumns(
                {"_part": lit(part_index), "_slot": salt}
            )
            for part_index, paths in enumerate(self._sources(parts, matching))
            if paths
        ]
        if not part_dfs:
            return create_local_dataframe(self.folder.spark, [], schema)
        df = reduce(DataFrame.unionByName, part_dfs)
        if matching is not None:
            df = join_lookup(df, matching, matching.columns, "left_semi")
        if keys and len(part_dfs) > 1:
            df = _keep_latest_part_per_key(df, keys)
        return df.select(*schema.names)

    def _commit(
        self, parts: list[dict[str, Any]], schema: StructType, notes: dict[str, Any]
    ) -> StoredTable:
        manifest = {
            **self._record,
            "parts": parts,
            "schema": schema.jsonValue(),
            "notes": notes,
        }
        (self.folder / "_commits").publish_json(
            _manifest_name(self._version + 1), manifest
        )
        self._version, self._record = self._version + 1, manifest
        for name in self._own_parts.keys() - {part["name"] for part in parts}:
            self._own_parts.pop(name).remove_at_clean_up()
        return self


def _keep_latest_part_per_key(salted_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep each key's rows from the latest part that contains it. Rows are salted to avoid skew from large groups."""
    latest_df = salted_df.groupBy(*keys, "_slot").agg(F.max("_part").alias("_part"))
    latest_df = latest_df.withColumn(
        "_part", F.max("_part").over(Window.partitionBy(*keys))
    )
    join_conditions = [
        col(f"stored.{name}").eqNullSafe(col(f"last.{name}"))
        for name in latest_df.columns
    ]
    return salted_df.alias("stored").join(
        latest_df.alias("last"), join_conditions, "left_semi"
    )


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"
