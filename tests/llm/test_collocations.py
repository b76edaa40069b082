"""Tests for phrase counts and collocations against a dictionary-based reference implementation."""

import re
from collections import Counter, defaultdict

import numpy as np

from fitloom.llm import hat_trie, jobs, phrase_counts, sql
from fitloom.llm.collocations import mine_collocations, score_phrases
from fitloom.sources.tables import create_local_dataframe
from tests.helpers import DataFolder, assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_test_data_dir,
    read,
    table,
    words_of,
)


def reference_ngram_counts(rows) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for _, text, lang, _ in rows:
        for words in map(words_of, re.split(r"[.,;:!?\x0A-\x0D]", text or "")):
            for length in (1, 2, 3):
                counts["und" if lang is None else lang].update(
                    zip(*(words[offset:] for offset in range(length)))
                )
    return counts


def reference_collocations(rows, min_count=10, top=2000):
    for lang, counts in reference_ngram_counts(rows).items():
        total_words = sum(count for words, count in counts.items() if len(words) == 1)
        candidates = {
            words: count
            for words, count in counts.items()
            if len(words) > 1 and count >= min_count
        }
        subsumed = {
            part
            for words, count in candidates.items()
            for part in (words[1:], words[:-1])
            if 2 * count >= counts[part]
        }
        scored = []
        for words, count in candidates.items():
            split_counts = [
                (counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
            ]
            scores = [
                10**6 * count * count // (left * right) for left, right in split_counts
            ]
            if words not in subsumed:
                scored.append(
                    (
                        " ".join(words),
                        count,
                        *split_counts[np.argmin(scores)],
                        total_words,
                        min(scores),
                    )
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(scored[:top], 1))


def test_hat_trie_preserves_counts_when_containers_burst(monkeypatch):
    monkeypatch.setattr(hat_trie, "BURST_ENTRIES", 16)
    rng = np.random.default_rng(0)
    trie = hat_trie.TrieNode()
    expected = Counter()
    for _ in range(20):
        keys = hat_trie.pack_keys(rng.zipf(1.4, (3, 400)) % 2**20)
        trie.add(*np.unique(keys, return_counts=True))
        expected.update(keys.tolist())

    def walk_containers(node):
        for _, child in node.children:
            yield from (
                walk_containers(child)
                if isinstance(child, hat_trie.TrieNode)
                else [(node.depth, len(child))]
            )

    depths, sizes = zip(*walk_containers(trie))
    assert set(depths) == {1, 2, 3} and max(sizes) <= 16
    assert len(trie) == len(expected) and dict(zip(*trie.entries())) == expected


def test_counts_are_preserved_across_bursts_spills_partitions_and_merges(
    spark, monkeypatch
):
    monkeypatch.setattr(hat_trie, "BURST_ENTRIES", 64)
    limits = {
        "WORDS_AT_ONCE": 101,
        "SPILL_ENTRIES": 700,
        "RUN_ENTRIES": 9,
        "PARTITION_BYTES": 9000,
        "MERGE_ENTRIES": 0,
    }
    for name, limit in limits.items():
        monkeypatch.setattr(phrase_counts, name, limit)
    rows = [
        *documents(60),
        (99, "".join(f"hot pair {i % 900} " for i in range(2000)), "aa", None),
    ]
    texts_df = table(spark, rows).selectExpr(
        "coalesce(lang, 'und') AS lang", "coalesce(text, '') AS text"
    )
    actual_df = phrase_counts.count_phrases(texts_df, 1).filter("length > 0")
    expected = reference_ngram_counts(rows).items()
    assert_rows_equal(
        actual_df,
        [
            (lang, " ".join(words), len(words), n)
            for lang, counts in expected
            for words, n in counts.items()
        ],
    )


def test_job_matches_reference_with_very_long_text(spark, corpus):
    rows = [tuple(row.values()) for row in read(corpus, "documents")]
    assert_rows_equal(
        jobs.phrase_collocations(spark, corpus, top=300),
        reference_collocations(rows, top=300),
    )


def test_handles_edge_cases_duplicates_overlaps_and_ties(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ha ha ha ha ha",
        "New York\tCity; new york. York city",
        "é b, z b, \U0001f600 b, ～ b",
    ]
    texts.append(f"{'x' * 200_000} tail")
    rows = [
        (None, text, lang, None) for text in texts for lang in (None, "und", "", "")
    ]
    actual = mine_collocations(table(spark, rows), min_count=2).collect()
    assert_rows_equal(actual, reference_collocations(rows, min_count=2))
    phrases = {row.phrase: row.a for row in actual}
    assert (
        phrases["ha ha ha"] == 6
        and "new york city" in phrases
        and "new york" not in phrases
    )
    assert_rows_equal(
        mine_collocations(table(spark, rows), 2, top=None),
        [row[:1] + row[2:] for row in actual],
    )


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    count = 10**14
    left = 10**14 + 1
    right = 4 * 10**14
    rows = [("xx", "a b", 2, count), ("xx", "a", 1, left), ("xx", "b", 1, right)]
    counts_df = create_local_dataframe(
        spark, rows, "lang string, phrase string, length int, count bigint"
    )
    assert_rows_equal(
        score_phrases(counts_df, 50), [("xx", "a b", count, left, right, 249_999)]
    )


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert jobs.phrase_collocations(spark, empty_corpus).collect() == []


def test_job_matches_reference_sql(spark):
    expected = DataFolder(get_test_data_dir("sf0.01")).sql(sql.COLLOCATIONS_SQL)
    actual_df = jobs.phrase_collocations(spark, get_test_data_dir("sf0.01"))
    assert actual_df.columns == expected.column_names and expected.num_rows
    assert_rows_equal(actual_df, [list(row.values()) for row in expected.to_pylist()])
