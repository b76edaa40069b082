"""Tests for BM25 search against a reference implementation that scores every document for every query."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from fitloom.llm import jobs, lexical_index, sorted_access, sql
from fitloom.llm.lexical_index import LexicalIndex, build_index
from fitloom.llm.sorted_access import ImpactLists
from fitloom.operators import partitioning
from tests.helpers import DataFolder, assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_test_data_dir,
    generate_text,
    table,
)

TEXT_SCHEMA = "doc_id bigint, text string"
QUERY_SCHEMA = "query_id bigint, text string"


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall("[a-z0-9\x80-\U0010ffff]+", lowered)


def reference_search(rows, queries, k):
    docs = [
        (doc_id, Counter(terms)) for doc_id, text in rows if (terms := tokenize(text))
    ]
    total_terms = sum(tf.total() for _, tf in docs)
    doc_freqs = Counter(term for _, tf in docs for term in tf)
    idf = {
        term: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * freq + 1)))
        for term, freq in doc_freqs.items()
    }
    for query_id in dict(queries):
        query_terms = {
            term
            for other_id, text in queries
            if other_id == query_id
            for term in tokenize(text)
        }
        scored = []
        for doc_id, tf in docs:
            length_norm = 10 + 90 * tf.total() * len(docs) // total_terms
            score = sum(
                idf[term] * (10**9 * tf[term] // (1000 * tf[term] + 8 * length_norm))
                for term in query_terms & set(tf)
            )
            scored += [(doc_id, score)] * (score > 0)
        scored.sort(key=lambda row: (-row[1], row[0] is None, row[0]))
        yield from ((query_id, rank, *row) for rank, row in enumerate(scored[:k], 1))


def build_impact_lists(impacts: np.ndarray) -> ImpactLists:
    """Build impact-ordered posting lists from a [terms, documents] matrix, where -1 marks a missing posting."""
    term_idx, doc_idx = np.nonzero(impacts >= 0)
    order = np.lexsort((-doc_idx, -impacts[term_idx, doc_idx], term_idx))
    offsets = term_idx.searchsorted(np.arange(len(impacts) + 1))
    return ImpactLists(
        offsets, doc_idx[order], impacts[term_idx, doc_idx][order], impacts.shape[1]
    )


def test_sorted_access_returns_exact_top_k_scores_and_tie_order(monkeypatch):
    monkeypatch.setattr(sorted_access, "FIRST_DEPTH", 1)
    monkeypatch.setattr(sorted_access, "DEPTH_GROWTH", 1)
    rng = np.random.default_rng(0)
    for _ in range(500):
        num_terms, num_docs, k, min_score = rng.integers(1, [6, 30, 8, 12])
        impacts = rng.integers(-1, 4, (num_terms, num_docs))
        weights = rng.integers(1, 3, num_terms)
        scores = weights @ np.maximum(impacts, 0)
        expected = [
            doc_idx
            for doc_idx in np.argsort(-scores, kind="stable")[:k]
            if scores[doc_idx] >= min_score
        ]
        actual = build_impact_lists(impacts).best(
            np.arange(num_terms), weights, k, min_score
        )
        assert (actual.places.tolist(), actual.scores.tolist()) == (
            expected,
            scores[expected].tolist(),
        )


def test_sorted_access_terminates_early_once_top_k_is_known():
    impacts = np.random.default_rng(1).integers(1, 100, (3, 50_000))
    impacts[:, [7, 40_000]] = 500
    actual = build_impact_lists(impacts).best(np.arange(3), np.array([1, 2, 3]), 2)
    assert actual.places.tolist() == [7, 40_000] and actual.postings_read < 500


@pytest.mark.parametrize("is_cut_small", [False, True])
def test_search_matches_reference_on_edge_cases(spark, monkeypatch, is_cut_small):
    if is_cut_small:
        for name, limit in {
            "SHARD_BYTES": 3000,
            "BLOCK_TERMS": 200,
            "TASK_POSTINGS": 2000,
        }.items():
            monkeypatch.setattr(lexical_index, name, limit)
        monkeypatch.setattr(sorted_access, "FIRST_DEPTH", 2)
        monkeypatch.setattr(partitioning, "BROADCAST_ROWS", 0)
    rows = [row[:2] for row in documents(90)]
    rows += [(500 - i, "a flood of copies") for i in range(40)]
    rows += [
        rows[3],
        (None, rows[3][1]),
        (1000, generate_text("aa", 150_000, 1) + " needle"),
    ]
    queries = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "FLOOD flood",
                "needle",
                "absent",
                *(text[:200] for _, text in rows[:12]),
            ]
        )
    )
    queries += [
        (None, "two"),
        (50, "ta ri"),
        (50, "ta ri"),
        (50, "mo"),
        (51, generate_text("bb", 30_000, 2)),
    ]
    actual_df = build_index(table(spark, rows, TEXT_SCHEMA)).search(
        table(spark, queries, QUERY_SCHEMA), k=5
    )
    assert_rows_equal(actual_df, reference_search(rows, queries, 5))


def test_term_in_every_document_of_large_corpus_scores_zero(spark):
    rows = [(doc_id, "all rare" if doc_id == 3 else "all") for doc_id in range(600)]
    queries = [(1, "all"), (2, "all rare")]
    actual = (
        build_index(table(spark, rows, TEXT_SCHEMA))
        .search(table(spark, queries, QUERY_SCHEMA))
        .collect()
    )
    assert [row[:3] for row in actual] == [(2, 1, 3)]


def test_index_with_string_ids_is_searchable_after_save_and_load(spark, tmp_path):
    rows = [(f"page {doc_id}", text) for doc_id, text, _, _ in documents(9)]
    queries = [(1, "ta ri sch"), (2, "words")]
    build_index(table(spark, rows, "url string, text string"), id_column="url").save(
        tmp_path
    )
    actual_df = LexicalIndex.load(spark, tmp_path).search(
        table(spark, queries, QUERY_SCHEMA), k=3
    )
    assert actual_df.columns == ["query_id", "rank", "url", "score"]
    assert_rows_equal(actual_df, reference_search(rows, queries, 3))


@pytest.mark.parametrize(
    "rows, queries",
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, "...")], [(1, "a")])],
)
def test_empty_input_returns_no_rows(spark, rows, queries):
    assert (
        build_index(table(spark, rows, TEXT_SCHEMA))
        .search(table(spark, queries, QUERY_SCHEMA))
        .collect()
        == []
    )


def test_job_matches_reference_sql(spark):
    expected = DataFolder(get_test_data_dir("sf0.01")).sql(sql.BM25_TOP_K_SQL)
    actual_df = jobs.lexical_search(spark, get_test_data_dir("sf0.01"))
    assert actual_df.columns == expected.column_names and expected.num_rows
    assert_rows_equal(actual_df, [list(row.values()) for row in expected.to_pylist()])
