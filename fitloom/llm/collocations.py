"""Collocations: phrases whose parts occur together far more often than apart.

A cut of a phrase scores ``a * a / (l * r)`` in millionths, where ``a`` counts the phrase and ``l`` and ``r`` its
two parts. That is the chance of the rest after the first part, times that of the first part before the rest. A
phrase is as strong as its weakest cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    xxhash64,
)

from fitloom.llm.hat_trie import DEPTH
from fitloom.llm.joins import salted_join
from fitloom.llm.phrase_counts import count_phrases
from fitloom.llm.texts import sanitize_text
from fitloom.operators.partitioning import get_shuffle_partitions, staged

UNDETERMINED_LANGUAGE = "und"

# A language's leading phrases are found in all tasks, and this many of their lists are merged at a time.
LISTS_PER_MERGE = 64


def mine_collocations(
    docs: DataFrame,
    min_count: int = 10,
    top: int | None = 2000,
    inside_percent: int = 50,
    text: str = "text",
    language: str = "lang",
) -> DataFrame:
    """Rank each language's phrases of two or three words that occur at least ``min_count`` times.

    Words are parted by spaces and tabs, with A to Z in lower case. No phrase reaches across a line end or one of
    ``.,;:!?``, and overlapping occurrences all count. A phrase is dropped if one longer candidate accounts for
    ``inside_percent`` of its occurrences or more.

    Returns the language, ``rank`` from 1, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of the parts at its
    weakest cut (the earliest on a tie), the language's number of words ``n``, and the exact, floored ``score``. The
    ``top`` phrases of a language are those of highest score, then highest count, then lowest UTF-8 bytes. With
    None, all are returned without ranks.

    A null text is empty, a null language is 'und', and repeated rows count again. Texts and words may be of any
    length. Other columns are ignored, and an empty table gives no rows.
    """
    lang = coalesce(col(language).cast("string"), lit(UNDETERMINED_LANGUAGE))
    counts = count_phrases(
        docs.select(lang.alias("lang"), sanitize_text(text).alias("text")), min_count
    )
    totals = counts.filter("length = 0").groupBy("lang").agg(F.sum("count").alias("n"))
    scored = score_phrases(counts.filter("length > 0"), inside_percent)
    listed, rank = (
        (scored, [])
        if top is None
        else (_top_phrases_per_language(scored, top), ["rank"])
    )
    listed = salted_join(staged(listed), totals, "lang", "phrase")
    return listed.select(
        col("lang").alias(language), *rank, "phrase", "a", "l", "r", "n", "score"
    )


def score_phrases(counts: DataFrame, inside_percent: int) -> DataFrame:
    """Score the phrases of ``count_phrases``. Every part of one is at least as frequent, so it is among them."""
    candidates = counts.filter("length > 1").withColumnRenamed("count", "a")
    holders = _split_phrases(candidates.filter("length > 2")).filter(
        col("part").contains(" ")
    )
    holders = holders.groupBy("lang", col("part").alias("phrase")).agg(
        F.max("a").alias("longer")
    )
    is_own = coalesce(100 * col("longer") < inside_percent * col("a"), lit(True))
    candidates = staged(
        candidates.join(holders, ["lang", "phrase"], "left")
        .filter(is_own)
        .drop("longer")
    )

    parts = _split_phrases(candidates).withColumn("part", _language_phrase_key("part"))
    parts = salted_join(
        parts,
        counts.select(_language_phrase_key("phrase").alias("part"), "count"),
        "part",
        "phrase",
    )

    def cut_after(words: int) -> Column:
        left, right = (
            f"max(if(cut = {words} AND side = {side}, count, NULL))" for side in (0, 1)
        )
        score = f"cast(a AS decimal(38)) * a * 1000000 div (cast({left} AS decimal(38)) * {right})"
        return expr(
            f"if({left} IS NULL, NULL, struct({score} AS score, {words} AS cut, {left} AS l, {right} AS r))"
        )

    weakest = parts.groupBy("lang", "phrase", "a").agg(
        least(*map(cut_after, range(1, DEPTH))).alias("weakest")
    )
    return weakest.select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score"
    )


def _split_phrases(candidates: DataFrame) -> DataFrame:
    """A row for the ``part`` on either ``side`` of every ``cut``."""
    cuts = candidates.withColumn("cut", explode(sequence(lit(1), col("length") - 1)))
    sides = expr(
        "array(substring_index(phrase, ' ', cut), substring_index(phrase, ' ', cut - length))"
    )
    return cuts.select(
        "lang", "phrase", "a", "cut", posexplode(sides).alias("side", "part")
    )


def _language_phrase_key(phrase: str) -> Column:
    """One key for a phrase and its language. No phrase holds a line end."""
    return concat_ws("\n", phrase, "lang")


def _top_phrases_per_language(scored: DataFrame, top: int) -> DataFrame:
    def ranked(rows: DataFrame, *share: Column) -> DataFrame:
        window = Window.partitionBy("lang", *share).orderBy(
            desc("score"), desc("a"), "phrase"
        )
        return rows.withColumn("rank", row_number().over(window).cast("bigint")).filter(
            col("rank") <= top
        )

    lists = get_shuffle_partitions(scored.sparkSession)
    while lists > 1:
        scored = ranked(scored, pmod(xxhash64("phrase"), lists))
        lists = lists // LISTS_PER_MERGE
    return ranked(scored)
