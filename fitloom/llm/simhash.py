"""Near-duplicate text detection with SimHash, using a candidate search with no false negatives.

The search uses covering locality-sensitive hashing (Pagh, SODA 2016): fingerprints are bucketed under a family
of bit masks such that, for any pair within the Hamming distance threshold, some mask clears all differing bits.
"""

from __future__ import annotations

from functools import partial
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnull, lit, posexplode, struct, xxhash64

from fitloom.llm.components import UnionFind, label_components
from fitloom.llm.joins import TILE_COLUMNS, assign_tiles, salted_join
from fitloom.llm.tables import pack_row_struct
from fitloom.llm.texts import map_texts
from fitloom.operators.arrow import map_sorted_groups
from fitloom.operators.partitioning import reliable_checkpoint

HASH_SEED = 42

# Number of shingle hashes processed per batch when counting set bits for a long text.
SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash as a bigint: the bits set in over half of the word shingles' XXH64 hashes.

    ASCII letters are lowercased and every occurrence of a shingle counts. A text shorter than ``shingle_words``
    is treated as a single shingle. Returns 0 for a text that is null or has no words.
    """

    def hash_text(content: bytes) -> bytes:
        words = content.lower().split()
        shingles = zip(
            *[
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            ]
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
            "<u8",
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(map(hash_text, texts.cast(pa.large_binary()).to_pylist())),
                "<i8",
            )
        )

    return map_texts(text, hash_batch, "bigint")


def covering_masks(max_distance: int) -> list[int]:
    """Build ``2 ** (max_distance + 1) - 1`` signed masks such that any ``max_distance`` bits are zero in some mask.

    Each bit is assigned a non-zero binary vector of dimension ``max_distance + 1``. Each such vector v defines a
    mask of the bits whose vectors have an odd inner product with v. The vectors of any ``max_distance`` bits
    cannot span the space, so some v is orthogonal to all of them.
    """
    vectors = np.arange(1, 2 ** (max_distance + 1))
    mask_bits = np.bitwise_count(vectors[:, None] & np.resize(vectors, 64)) % 2
    return np.packbits(mask_bits, axis=1).view(np.int64).ravel().tolist()


def fingerprint_components(
    df: DataFrame, max_distance: int = 3, part_rows: int = 512
) -> DataFrame:
    """Label each (id, fingerprint) row with ``component_id``, the smallest id in its connected component.

    Fingerprints are deduplicated before the search. Large buckets are split into tiles of about ``2 * part_rows``
    rows, and each tile emits at most one edge per fingerprint.
    """
    df = reliable_checkpoint(df.select("id", col("fingerprint").alias("node")))
    nodes = df.groupBy("node").agg(F.min("id").alias("first_id"))
    masks = array(*[lit(mask).cast("bigint") for mask in covering_masks(max_distance)])
    bucket_members = nodes.select(
        "node", posexplode(masks).alias("table", "mask")
    ).select(
        "node",
        "table",
        col("node").bitwiseAND(col("mask")).alias("shown"),
        lit(False).alias("is_visitor"),
    )
    tiles = assign_tiles(bucket_members, ["table", "shown"], part_rows).drop(
        "part", "is_visitor"
    )
    find_edges = partial(_spanning_edges, max_distance=max_distance)
    edges = reliable_checkpoint(
        map_sorted_groups(
            tiles,
            ["shown", "table", *TILE_COLUMNS],
            [],
            find_edges,
            "node bigint, other bigint",
        )
    )
    labeled_df = salted_join(df, label_components(nodes, edges), "node", "id")
    return labeled_df.select("id", col("node").alias("fingerprint"), "component_id")


def _spanning_edges(tiles: pa.Table, starts: np.ndarray, max_distance: int) -> pa.Table:
    """Return spanning forest edges by comparing all pairs in each tile, one offset at a time across all tiles."""
    nodes = tiles["node"].to_numpy()
    bits = nodes.view(np.uint64)
    sizes = np.diff(starts, append=len(nodes))
    ends = np.repeat(starts + sizes, sizes)
    indices = np.arange(len(nodes))
    forest = UnionFind(len(nodes))
    for offset in count(1):
        indices = indices[indices + offset < ends[indices]]
        if not len(indices):
            break
        matches = indices[
            np.bitwise_count(bits[indices] ^ bits[indices + offset]) <= max_distance
        ]
        forest.link(matches, matches + offset)
    roots = nodes[forest.roots]
    return pa.table({"node": nodes, "other": roots}).filter(nodes != roots)


def find_simhash_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: its id, its ``fingerprint`` and ``component_id``, the smallest id in its cluster.

    Texts are never truncated. Null and empty texts have fingerprint 0 and are linked normally. Duplicate rows
    get identical results. Rows with a null id are also linked normally, but ``component_id`` is null only if the
    cluster has no non-null id. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints = docs.select(
        col(id_column).alias("id"),
        fingerprint(text_column, shingle_words).alias("fingerprint"),
    )
    return fingerprint_components(fingerprints, max_distance).withColumnRenamed(
        "id", id_column
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster found by ``find_simhash_duplicates``.

    The row with the smallest id is kept (nulls last), with ties broken by a hash of the row's values. Null and
    empty texts fall into one cluster. Other columns may have any names, and empty input returns no rows.
    """
    row_key = struct(
        isnull(id_column).alias("is_unnamed"),
        col(id_column).alias("id"),
        xxhash64(text_column),
    )
    packed_df = pack_row_struct(docs, identity=row_key, text=col(text_column))
    components = find_simhash_duplicates(
        packed_df, shingle_words, max_distance, "identity"
    )
    canonical_keys = (
        components.filter(col("identity") == col("component_id"))
        .select("identity")
        .distinct()
    )
    row_number = F.row_number().over(
        Window.partitionBy("identity").orderBy(xxhash64(col("row").cast("string")))
    )
    deduplicated_df = packed_df.withColumn("place", row_number).filter("place = 1")
    return deduplicated_df.join(canonical_keys, "identity", "left_semi").select("row.*")
