"""Tests for the language and quality classifiers: held-out accuracy, reference comparisons and edge cases."""

import math
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from fitloom.llm import jobs
from fitloom.llm.language_id import (
    MAX_LEAD,
    MIN_NGRAM_FREQUENCY,
    NUM_PROBES,
    SLOT_BITS,
    CharNgrams,
    LanguageFilters,
    fit_language_filters,
)
from fitloom.llm.quality import fit_quality_classifier, text_statistics
from fitloom.llm.rules import _fit_lasso_logistic, fit_rule_ensemble
from fitloom.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    documents,
    get_test_data_dir,
    physical_plan,
    read,
    assign_fold,
    table,
    write_corpus,
)


def test_language_accuracy_on_held_out_documents(spark):
    languages = {
        row["doc_id"]: row["lang"]
        for row in read(get_test_data_dir("sf0.01"), "documents")
    }
    predictions = jobs.language_predictions(
        spark, get_test_data_dir("sf0.01")
    ).collect()
    assert sorted(row[:2] for row in predictions) == [
        (doc_id, assign_fold(doc_id, 4) == 2) for doc_id in sorted(languages)
    ]
    assert (
        np.mean(
            [
                row.lang_pred == languages[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )


def test_language_id_avoids_label_leakage_and_handles_edge_cases(spark, tmp_path):
    rows = documents()
    relabelled = [
        (doc_id, text, "leak" if assign_fold(doc_id, 4) == 2 else lang, source)
        for doc_id, text, lang, source in rows
    ]
    predictions = sorted(
        jobs.language_predictions(spark, write_corpus(tmp_path, relabelled)).collect()
    )
    for (_, text, language, _), row in zip(rows, predictions, strict=True):
        if any(map(str.isalpha, text or "")):
            assert (
                row.lang_pred in ([language] if language else ["aa", "bb", "cc"])
                and 0 <= row.score <= 1
            )
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_language_id_handles_many_languages_ties_and_sample_limit(spark):
    alphabets = {
        f"l{i:02}": chr(0x4E00 + 2 * i) + chr(0x4E01 + 2 * i) for i in range(11)
    }
    rows = [(None, letters * 3, lang, None) for lang, letters in alphabets.items()] * 2
    rows += [
        (1, "x", "most", None),
        (2, "y", "most", None),
        (3, "z", "most", None),
        (4, "qq", None, None),
    ]
    docs_df = table(spark, rows)
    filters = fit_language_filters(docs_df, texts_per_language=2)
    predictions = dict(docs_df.select("text", filters.identify("text")).collect())
    assert all(
        predictions[letters * 3] == (lang, 1) for lang, letters in alphabets.items()
    )
    assert predictions["qq"] == ("most", 0) and sorted(
        predictions[text].score for text in "xyz"
    ) == [0, 1, 1]
    assert filters.keep_identified(docs_df).count() == len(rows) - 2


def test_char_ngrams_do_not_cross_word_boundaries():
    ngrams = CharNgrams(pa.array(["ab,c", "12", "AB"]))
    hashes_by_size = [hashes[is_valid].tolist() for hashes, is_valid in ngrams]
    assert [(len(hashes), len(set(hashes))) for hashes in hashes_by_size] == [
        (5, 3),
        (8, 5),
        (5, 3),
        (2, 1),
        (0, 0),
    ]


def test_saturated_bloom_filter_score_is_corrected_for_false_positives():
    saturated_bits = (
        np.random.default_rng(1).random((1, 2**SLOT_BITS)) < 0.8
    ).astype(np.uint8)
    text = pa.array(["".join(map(chr, range(0x4E00, 0x6E00)))], pa.large_string())
    assert (
        LanguageFilters(["full"], saturated_bits, np.array([0.8**NUM_PROBES]))
        ._identify(text)[0]["score"]
        .as_py()
        < 0.03
    )


def test_quality_accuracy_on_held_out_documents(spark):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read(get_test_data_dir("sf0.01"), "labels")
    }
    predictions = jobs.quality_scores(spark, get_test_data_dir("sf0.01")).collect()
    assert all(
        row.held_out == (assign_fold(row.doc_id, 5) == 0)
        and row.predicted == (row.score >= 0.3)
        for row in predictions
    )
    held_out_rows = [
        row for row in predictions if row.held_out and row.doc_id in labels
    ]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.95
    )


def test_quality_classifier_avoids_label_leakage_and_handles_edge_cases(
    spark, corpus, tmp_path
):
    rows = [tuple(row.values()) for row in read(corpus, "documents")]
    unlabelled = [
        (doc_id, text, lang if assign_fold(doc_id, 5) else None, source)
        for doc_id, text, lang, source in rows
    ]
    predictions = sorted(jobs.quality_scores(spark, corpus).collect())
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        sorted(jobs.quality_scores(spark, write_corpus(tmp_path, unlabelled)).collect())
        == predictions
    )


def test_text_statistics_match_hand_computed_values(spark):
    df = create_local_dataframe(
        spark, [("Go go go!\n\n#1 | x.\n#1 | x.",), (None,)], "text string"
    )
    text_stats, null_stats = (
        row[0] for row in df.select(text_statistics("text")).collect()
    )
    assert text_stats == pytest.approx(
        (9, 26 / 9, 3, 6 / 9, 0, 2 / 3, 1 / 26, 2 / 26, 2 / 9, 1 / 9, 4 / 9, 5 / 9)
    )
    assert set(null_stats) == {0}


def test_quality_classifier_handles_invalid_labels_and_sample_limit(spark):
    docs_df = table(spark, documents(20) * 2)
    labels = [(1, 1), (1, 1), (2, 1), (3, 1), (None, 0), (4, None), (5, 7), (999, 0)]
    classifier = fit_quality_classifier(
        docs_df, table(spark, labels, "doc_id bigint, quality int"), max_examples=2
    )
    assert docs_df.select(classifier.score("text")).distinct().collect() == [
        (pytest.approx(2.5 / 3),)
    ]
    plan = physical_plan(classifier.keep_good(docs_df.checkpoint()))
    assert plan.count("regexp_extract_all") == 1 and "Python" not in plan


def test_rules_recover_a_conjunction_and_compile_to_columns(spark):
    features = np.random.default_rng(1).random((2000, 3))
    labels = (features[:, 0] > 0.6) & (features[:, 1] <= 0.4)
    rules = fit_rule_ensemble(
        ["x", "y", "z"], features[:1500], labels[:1500].astype(float)
    )
    assert 0 < len(rules.weights) < 15 and "x > 0.6" in str(rules)
    test_df = create_local_dataframe(
        spark, features[1500:], "x double, y double, z double"
    ).selectExpr("struct(*) AS v")
    scores = np.array(test_df.select(rules.probability(test_df["v"])).collect()).ravel()
    assert np.mean((scores > 0.5) == labels[1500:]) > 0.99


def test_lasso_weights_meet_the_optimality_conditions():
    rng = np.random.default_rng(2)
    design = np.column_stack([np.ones(3000, bool), rng.random((3000, 12)) < 0.3])
    labels = (
        rng.random(3000) < 1 / (1 + np.exp(1 - 3 * design[:, 1] + 2 * design[:, 2]))
    ).astype(float)
    weights = np.array(_fit_lasso_logistic(design, labels, 0.01))
    gradient = (1 / (1 + np.exp(-(design @ weights))) - labels) @ design / 3000
    assert (
        np.flatnonzero(weights).tolist() == [0, 1, 2]
        and np.abs(gradient[3:]).max() <= 0.01
    )
    assert gradient[:3] == pytest.approx([0, -0.01, 0.01], abs=1e-6)


def reference_ngrams(text: str | None) -> list[str]:
    words = "".join(
        character if character.isalpha() else " " for character in (text or "").lower()
    ).split()
    ngrams = [
        f" {word} "[i : i + n]
        for word in words
        for n in range(1, 6)
        for i in range(len(word) + 3 - n)
    ]
    return [ngram for ngram in ngrams if ngram != " "]


def test_language_scores_match_exact_ngram_sets(spark, tmp_path):
    rows, counts_by_lang = documents(), defaultdict(Counter)
    rows += [
        (500 + i, f"{rows[i][1]} {rows[i + 1][1]} never seen", None, None)
        for i in range(30)
    ]
    for doc_id, text, language, _ in rows:
        if language and assign_fold(doc_id, 4) != 2:
            counts_by_lang[language].update(reference_ngrams(text))
    freqs_by_lang = {
        lang: dict(zip(counts, np.divide([*counts.values()], counts.total())))
        for lang, counts in counts_by_lang.items()
    }

    def is_in_profile(ngram: str, language: str) -> bool:
        max_freq = max(freqs.get(ngram, 0) for freqs in freqs_by_lang.values())
        return freqs_by_lang[language].get(ngram, 0) >= max(
            MIN_NGRAM_FREQUENCY, max_freq / MAX_LEAD
        )

    predictions = sorted(
        jobs.language_predictions(spark, write_corpus(tmp_path, rows)).collect()
    )
    for (_, text, _, _), row in zip(rows, predictions, strict=True):
        if ngrams := reference_ngrams(text):
            scores = {
                lang: np.mean([is_in_profile(ngram, lang) for ngram in ngrams])
                for lang in freqs_by_lang
            }
            assert (
                row.score
                == pytest.approx(max(scores.values()), abs=1e-3)
                == scores[row.lang_pred]
            )


def reference_statistics(text: str | None) -> dict[str, float]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line]
    categories = [
        unicodedata.category(character)
        for character in "".join(words)
        if character not in ".,"
    ]
    ratios = {
        "words": (len(words), 1),
        "characters_per_word": (len(text), len(words)),
        "words_per_line": (len(words), len(lines)),
        "distinct_words": (len(set(words)), len(words)),
        "doubled_words": (
            sum(first == second for first, second in pairwise(words)),
            len(words),
        ),
        "distinct_lines": (len(set(lines)), len(lines)),
        "capitals": (categories.count("Lu"), len(text)),
        "digits": (sum(category[0] == "N" for category in categories), len(text)),
        "stops_per_word": (sum(map(text.count, ".,")), len(words)),
        "exclamations_per_word": (sum(map(text.count, "!?")), len(words)),
        "markup_per_word": (sum(map(text.count, "|#*<>{}~_")), len(words)),
        "symbols_per_word": (
            sum(category[0] not in "LMN" for category in categories),
            len(words),
        ),
    }
    return {
        name: count / total if total else 0.0 for name, (count, total) in ratios.items()
    }


def test_quality_scores_match_reference_rule_evaluation(spark, corpus, monkeypatch):
    classifiers = []

    def fit_and_capture(*dfs):
        classifiers.append(fit_quality_classifier(*dfs))
        return classifiers[-1]

    monkeypatch.setattr(jobs, "fit_quality_classifier", fit_and_capture)
    predictions = sorted(jobs.quality_scores(spark, corpus).collect())
    rules = classifiers[0].rules
    for document, row in zip(read(corpus, "documents"), predictions, strict=True):
        stats, log_odds = reference_statistics(document["text"]), rules.intercept
        for rule, weight in rules.weights.items():
            log_odds += weight * all(
                (stats[rules.features[i]] > threshold) == above
                for i, above, threshold in rule
            )
        score = 1 / (1 + math.exp(-log_odds))
        assert (row.doc_id, row.score, row.predicted) == (
            document["doc_id"],
            pytest.approx(score),
            score >= 0.3,
        )
    assert {row.predicted for row in predictions} == {0, 1}
