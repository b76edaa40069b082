"""Exact duplicates by deterministic block naming (Karp, Miller and Rosenberg, STOC 1972), in built-in functions only.

Texts are cut into blocks of a fixed size, and sorting gives equal blocks the same integer name. Adjacent names
are paired and named in the same way, level by level, until each text has a single name. Two texts get the same
one exactly if their bytes are equal: hashes only decide where a block is sorted, never what it equals.

The texts cross the network once. Every later level moves half as many pairs of integers as the one before it,
and the blocks of a very long text are spread over all tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    dense_rank,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
)

from fitloom.llm.joins import salted_join
from fitloom.llm.tables import pack_row_struct
from fitloom.operators.partitioning import reliable_checkpoint, staged

# Symbols are sorted within this many buckets, whatever the number of tasks.
NUM_BUCKETS = 2**24

# A text has fewer levels than this, so its last name and its level fit one integer.
MAX_LEVELS = 32

# A symbol with more than this share of all occurrences is named by a broadcast table, which the share bounds.
HOT_SYMBOL_FRACTION = 2**-14

# Common symbols are spotted among this share of the occurrences. One that is overlooked is merely sorted.
HOT_SYMBOL_SAMPLE_RATE = 1 / 32
MIN_SAMPLE_OCCURRENCES = 4


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    block_bytes: int = 1024,
) -> DataFrame:
    """Group the rows whose texts are equal byte for byte, and keep the one with the largest id of each group.

    Returns one row per input row: its id, ``keep_id`` (that of the row that stays), ``group_size``, ``kept`` and
    ``text_sha256``, which is for auditing and decides nothing. The result doesn't depend on ``block_bytes``.

    A null text is the empty one. Exactly one row of a group is kept, also among repeated rows, and a null id is
    lower than any other. Other columns are ignored, and an empty table gives no rows.
    """
    rows = _with_row_numbers(
        docs.select(col(id_column).alias("id"), _text_to_binary(text).alias("content"))
    )
    groups = _groups(rows, block_bytes)
    return groups.select(
        col("id").alias(id_column), "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    block_bytes: int = 1024,
) -> DataFrame:
    """The rows that ``exact_duplicates`` keeps, with all their columns, whatever those are called."""
    rows = staged(pack_row_struct(docs, number=monotonically_increasing_id()))
    texts = rows.select(
        "number",
        col("row")[id_column].alias("id"),
        _text_to_binary(col("row")[text]).alias("content"),
    )
    return rows.join(
        _groups(texts, block_bytes).filter("kept"), "number", "left_semi"
    ).select("row.*")


def _text_to_binary(text: Column | str) -> Column:
    return coalesce(text, lit("")).cast("binary")


def _with_row_numbers(rows: DataFrame) -> DataFrame:
    """The sort makes a task that is repeated give every row the same ``number`` again."""
    return rows.sortWithinPartitions("id", "content").withColumn(
        "number", monotonically_increasing_id()
    )


def _groups(rows: DataFrame, block_bytes: int) -> DataFrame:
    if block_bytes < 1:
        raise ValueError("a block holds at least one byte")
    blocks = _assign_symbol_ids(_blocks(rows, block_bytes))
    named = staged(
        blocks.filter("place = 0")
        .select("number", "id", "text_sha256")
        .join(_compute_text_identities(blocks), "number")
    )
    last = F.max(struct("id", "number")).alias("last")
    groups = named.groupBy("identity").agg(last, count("*").alias("group_size"))
    outcome = {"keep_id": col("last.id"), "kept": col("last.number") == col("number")}
    return salted_join(named, groups, "identity", "number").withColumns(outcome)


def _blocks(rows: DataFrame, block_bytes: int) -> DataFrame:
    """Each block as a ``symbol``, with its ``place`` and its text's ``last_place``. The empty text has one block."""
    last_place = expr(f"int(greatest(octet_length(content) - 1, 0) div {block_bytes})")
    is_first = col("place") == 0
    return rows.withColumn("place", explode(sequence(lit(0), last_place))).select(
        "number",
        "place",
        last_place.alias("last_place"),
        substring("content", col("place") * block_bytes + 1, lit(block_bytes)).alias(
            "symbol"
        ),
        when(is_first, col("id")).alias("id"),
        when(is_first, sha2("content", 256)).alias("text_sha256"),
    )


def _compute_text_identities(blocks: DataFrame) -> DataFrame:
    """Each text's ``identity``: the level at which it has a single name, and that name."""
    levels = [blocks]
    for _ in range((blocks.agg(F.max("last_place")).first()[0] or 0).bit_length()):
        levels.append(_assign_symbol_ids(_pairs(levels[-1].filter("last_place > 0"))))
    finished = [
        names.filter("last_place = 0").select(
            "number", (col("name") * MAX_LEVELS + level).alias("identity")
        )
        for level, names in enumerate(levels)
    ]
    return reduce(DataFrame.union, finished)


def _pairs(names: DataFrame) -> DataFrame:
    """The next level's symbols. A last name without a partner is paired with 0, which names nothing."""
    halved = [shiftright(column, 1).alias(column) for column in ("place", "last_place")]
    left, right = (
        F.sum(when(col("place") % 2 == side, col("name")).otherwise(0))
        for side in (0, 1)
    )
    return names.groupBy("number", *halved).agg(
        struct(left.alias("left"), right.alias("right")).alias("symbol")
    )


def _assign_symbol_ids(occurrences: DataFrame) -> DataFrame:
    """Replace each ``symbol`` with an integer ``name``, which is negative for the common ones.

    Their occurrences leave the symbol behind and scatter over all buckets, so a flood of copies burdens no task.
    """
    marked = occurrences.join(
        broadcast(_find_hot_symbols(occurrences)), "symbol", "left"
    )
    is_rare = col("common_name").isNull()
    bucket = when(is_rare, _hash_bucket("symbol")).otherwise(
        _hash_bucket("number", "place")
    )
    placed = marked.withColumns(
        {"bucket": bucket, "symbol": when(is_rare, col("symbol"))}
    )
    name = coalesce("common_name", _rank_based_id()).alias("name")
    return staged(placed.select(*occurrences.drop("symbol").columns, name))


def _find_hot_symbols(occurrences: DataFrame) -> DataFrame:
    sightings = reliable_checkpoint(
        occurrences.select("symbol")
        .sample(HOT_SYMBOL_SAMPLE_RATE, seed=0)
        .groupBy("symbol")
        .count()
    )
    total = sightings.agg(F.sum("count")).first()[0] or 0
    common = sightings.filter(
        col("count") >= max(MIN_SAMPLE_OCCURRENCES, total * HOT_SYMBOL_FRACTION)
    )
    return common.withColumn("bucket", _hash_bucket("symbol")).select(
        "symbol", (-_rank_based_id()).alias("common_name")
    )


def _hash_bucket(*columns: str) -> Column:
    return pmod(xxhash64(*columns), NUM_BUCKETS)


def _rank_based_id() -> Column:
    rank = dense_rank().over(Window.partitionBy("bucket").orderBy("symbol"))
    return rank.cast("bigint") * NUM_BUCKETS + col("bucket")
