"""Licence detection by hashing canonicalised text, using only built-in Spark functions.

Texts that differ only in case, punctuation, layout, copyright statements, holder names or equivalent spellings
have the same canonical form. Its digest is joined against the digests of known licences, so only complete texts
match: a licence with a modified clause, or a sentence that merely mentions a licence, does not.

A licence embedded in a document must span whole lines. A span is hashed only when its prefix and length match
those of a known licence, which avoids hashing spans that cannot match.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_prepend,
    col,
    collect_list,
    collect_set,
    explode_outer,
    flatten,
    from_json,
    get,
    least,
    lit,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    url_decode,
    when,
)

from fitloom.llm.licence_forms import canonical_lines
from fitloom.llm.licence_texts import LONG_LICENCE_DIGESTS, known_licences
from fitloom.operators.partitioning import reliable_checkpoint, join_lookup
from fitloom.sources.folders import Location
from fitloom.sources.tables import create_local_dataframe

# Number of leading characters used to find candidate spans. Shorter licences only match whole documents.
PREFIX_LENGTH = 8

# Limit on distinct (prefix, length) pairs in a catalogue, because they are serialised with every task.
MAX_KNOWN_TEXTS = 200_000

CATALOGUE_SCHEMA = "name string, opening string, length int, digest string"


def make_catalogue(texts: DataFrame) -> DataFrame:
    """Build a ``CATALOGUE_SCHEMA`` DataFrame from rows of licence ``name`` and ``text`` (full text or notice).

    Texts that are null, or empty after canonicalisation, are dropped.
    """
    canonical_df = texts.select(
        "name", array_join(canonical_lines("text"), "").alias("form")
    ).filter("form != ''")
    prefix = substring("form", 1, PREFIX_LENGTH).alias("opening")
    return canonical_df.select(
        "name",
        prefix,
        F.length("form").alias("length"),
        sha2("form", 256).alias("digest"),
    )


def default_catalogue(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue of common licence texts, standard headers and one-line notices."""
    short_df = make_catalogue(
        create_local_dataframe(spark, known_licences(), "name string, text string")
    )
    long_rows = [
        (name, *entry)
        for name, entries in LONG_LICENCE_DIGESTS.items()
        for entry in entries
    ]
    return short_df.union(create_local_dataframe(spark, long_rows, CATALOGUE_SCHEMA))


def read_catalogue(spark: SparkSession, folder: Location) -> DataFrame:
    """Read one licence per file, using the file name without any ``.txt`` or ``.md`` suffix as the licence name."""
    file_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    name = regexp_replace(file_name, r"\.(txt|md)$", "")
    return make_catalogue(
        spark.read.text(str(folder), wholetext=True)
        .select(name, "value")
        .toDF("name", "text")
    )


def scan_licences(
    docs: DataFrame,
    catalogue: DataFrame | None = None,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Match each document, and each span of whole lines within it, against known licence texts.

    ``catalogue`` is the output of ``make_catalogue`` and defaults to ``default_catalogue``.
    Returns each document's id, canonical ``digest``, ``licence`` (the whole-document match or null; ties go to
    the name that sorts first) and ``licences`` (all matches, sorted).

    Null and empty texts get the digest of the empty string and never match. Rows are deduplicated by id (including
    null) and canonical form. Other columns are ignored, and empty input returns no rows.
    """
    catalogue = reliable_checkpoint(
        default_catalogue(docs.sparkSession) if catalogue is None else catalogue
    )
    names = reliable_checkpoint(
        catalogue.groupBy(col("digest").alias("run_digest")).agg(
            F.min("name").alias("name")
        )
    )

    canonical_df = docs.select(
        col(id_column).alias("id"), canonical_lines(text).alias("lines")
    )
    doc_digest = sha2(array_join("lines", ""), 256)
    digests = canonical_df.select(
        "id",
        array_distinct(
            array_prepend(_candidate_span_digests(catalogue), doc_digest)
        ).alias("digests"),
    )
    digests = digests.select(
        "id",
        col("digests")[0].alias("digest"),
        explode_outer("digests").alias("run_digest"),
    )

    is_full_doc = col("run_digest") == col("digest")
    matches = join_lookup(digests, names, ["run_digest"], "left").filter(
        is_full_doc | col("name").isNotNull()
    )
    return matches.groupBy(col("id").alias(id_column), "digest").agg(
        F.min(when(is_full_doc, col("name"))).alias("licence"),
        sort_array(collect_set("name")).alias("licences"),
    )


def _candidate_span_digests(catalogue: DataFrame) -> Column:
    """Return the digests of all spans of ``lines`` whose prefix and length match a catalogue entry."""
    lengths_by_prefix = _lengths_by_prefix(catalogue)
    lengths_map = from_json(
        lit(json.dumps(lengths_by_prefix)), "map<string, array<int>>"
    )

    def hash_spans(start: Column) -> Column:
        lengths = lengths_map[_prefix_at_line(start)]
        span = struct(
            lengths.alias("lengths"),
            _slice_lines(start, array_max(lengths)).alias("lines"),
        )
        return flatten(transform(array(span), _digests_at_line_ends))

    starts = transform("lines", lambda _, i: i)
    return flatten(
        transform(
            F.filter(starts, lambda i: _prefix_at_line(i).isin(*lengths_by_prefix)),
            hash_spans,
        )
    )


def _lengths_by_prefix(catalogue: DataFrame) -> dict[str, list[int]]:
    prefixes_df = (
        catalogue.filter(col("length") >= PREFIX_LENGTH)
        .select("opening", "length")
        .distinct()
    )
    if prefixes_df.count() > MAX_KNOWN_TEXTS:
        raise ValueError(
            f"a catalogue may hold at most {MAX_KNOWN_TEXTS} texts of different openings and lengths"
        )
    return dict(prefixes_df.groupBy("opening").agg(collect_list("length")).collect())


def _slice_lines(start: Column, count: Column | int) -> Column:
    """Return up to ``count`` lines from ``start``, avoiding the full array copy that ``slice`` makes."""
    return transform(
        sequence(start, least(start + count, size("lines")) - 1),
        lambda i: get("lines", i),
    )


def _prefix_at_line(start: Column) -> Column:
    """Return the prefix of the text starting at a line, continuing into later lines if that line is too short."""

    def truncate(text: Column) -> Column:
        return substring(text, 1, PREFIX_LENGTH)

    line_prefix = truncate(get("lines", start))
    joined = array_join(transform(_slice_lines(start, PREFIX_LENGTH), truncate), "")
    return when(F.length(line_prefix) == PREFIX_LENGTH, line_prefix).otherwise(
        truncate(joined)
    )


def _digests_at_line_ends(run: Column) -> Column:
    """Given a struct of ``lines`` and ``lengths``, hash the text up to each length that falls on a line boundary."""

    def accumulate_line(acc: Column, line: Column) -> Column:
        length = acc["length"] + F.length(line)
        ends = when(
            array_contains(run["lengths"], length), array_append(acc["ends"], length)
        )
        return struct(length.alias("length"), ends.otherwise(acc["ends"]).alias("ends"))

    initial = struct(lit(0).alias("length"), array().cast("array<int>").alias("ends"))
    ends = aggregate(run["lines"], initial, accumulate_line)["ends"]
    return transform(
        ends,
        lambda length: sha2(
            substring(array_join(run["lines"], ""), lit(1), length), 256
        ),
    )
