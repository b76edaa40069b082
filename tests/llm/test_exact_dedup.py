"""Tests for exact deduplication against a reference implementation that groups texts in a dictionary."""

import hashlib
import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col, lit, when

from fitloom.llm import exact_dedup, jobs, sql
from fitloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.helpers import DataFolder, assert_rows_equal
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    get_test_data_dir,
    physical_plan,
    generate_text,
    table,
)

TEXT_SCHEMA = "doc_id bigint, text string"


def reference_exact_dedup(rows):
    ids_by_text = {}
    for doc_id, text in rows:
        ids_by_text.setdefault(text or "", []).append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, ids[0], len(ids), i == 0, digest) for i, doc_id in enumerate(ids)
        )


def test_texts_with_shared_or_reordered_blocks_are_not_duplicates(spark):
    texts = [
        "".join(letters)
        for length in range(8)
        for letters in product("ab", repeat=length)
    ]
    rows = list(
        enumerate([*texts, *texts[::3], "ab\x00", "ab\x00\x00", "é", "è", "aé", "AB"])
    )
    assert_rows_equal(
        find_exact_duplicates(table(spark, rows, TEXT_SCHEMA), block_bytes=2),
        reference_exact_dedup(rows),
    )


def test_handles_edge_cases_duplicate_rows_and_very_long_texts(spark):
    long_text = generate_text("cc", 40_000, 1)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                long_text,
                long_text,
                long_text + " ",
                long_text[:99_999] + "x" + long_text[100_000:],
            ]
        )
    )
    rows += [
        (None, "One"),
        (None, "nameless"),
        (None, "nameless"),
        (7, "other"),
        (-5, "twice"),
        (-5, "twice"),
    ]
    actual = find_exact_duplicates(
        table(spark, rows, TEXT_SCHEMA), block_bytes=2**15
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(reference_exact_dedup(rows))


def test_invalid_utf8_is_compared_as_raw_bytes(spark):
    docs_df = spark.sql(
        "SELECT col1 AS doc_id, string(col2) AS text FROM VALUES (1, X'FF'), (2, X'FE'), (3, X'FF')"
    )
    assert_rows_equal(
        find_exact_duplicates(docs_df).select("doc_id", "keep_id"),
        [(1, 3), (2, 2), (3, 3)],
    )


def test_hot_key_is_assigned_an_id_without_sorting(spark):
    symbol = (
        when(col("id") % 3 == 0, "flood")
        .otherwise(col("id").cast("string"))
        .cast("binary")
    )
    occurrences_df = spark.range(3000).select(
        col("id").alias("number"), lit(0).alias("place"), symbol.alias("symbol")
    )
    id_counts = Counter(
        row.name for row in exact_dedup._assign_symbol_ids(occurrences_df).collect()
    )
    assert len(id_counts) == 2001 and [
        n for symbol_id, n in id_counts.items() if symbol_id < 0
    ] == [1000]

    rows = [
        (doc_id, "a flood of copies" if doc_id % 3 else f"a flood of {doc_id}")
        for doc_id in range(1500)
    ]
    assert_rows_equal(
        find_exact_duplicates(table(spark, rows, TEXT_SCHEMA), block_bytes=5),
        reference_exact_dedup(rows),
    )


def test_drop_duplicates_keeps_one_row_per_text_with_all_columns(spark):
    docs_df = table(
        spark,
        [(1, "a"), (2, "a"), (2, "a"), (3, None), (4, ""), (None, "b")],
        TEXT_SCHEMA,
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df,
        [(*row, *CONFLICTING_COLUMNS) for row in [(2, "a"), (4, ""), (None, "b")]],
    )


def test_plans_have_no_python_udfs_or_cartesian_products(spark, monkeypatch):
    plans, original_staged = [], exact_dedup.staged
    monkeypatch.setattr(
        exact_dedup,
        "staged",
        lambda df: plans.append(physical_plan(df)) or original_staged(df),
    )
    plans.append(
        physical_plan(
            find_exact_duplicates(
                table(spark, [(1, "abc")], TEXT_SCHEMA), block_bytes=2
            )
        )
    )
    assert len(plans) == 4 and not re.search(
        "Python|Arrow|Pandas|Cartesian", "".join(plans)
    )


def test_empty_input_returns_no_rows_and_zero_block_size_is_rejected(
    spark, empty_corpus
):
    assert jobs.exact_dedup(spark, empty_corpus).collect() == []
    with pytest.raises(ValueError, match="at least one byte"):
        find_exact_duplicates(table(spark, [], TEXT_SCHEMA), block_bytes=0)


def test_job_matches_reference_sql(spark):
    expected = DataFolder(get_test_data_dir("sf0.01")).sql(sql.EXACT_DUPLICATES_SQL)
    actual_df = jobs.exact_dedup(spark, get_test_data_dir("sf0.01"))
    assert actual_df.columns == expected.column_names
    assert_rows_equal(actual_df, [list(row.values()) for row in expected.to_pylist()])
