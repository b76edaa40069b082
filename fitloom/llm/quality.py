"""A text quality classifier: a few interpretable rules over text statistics, evaluated entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    col,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from fitloom.llm.rules import RuleEnsemble, fit_rule_ensemble
from fitloom.llm.texts import WORD_PATTERN, sanitize_text
from fitloom.operators.partitioning import reliable_checkpoint

MIN_SCORE = 0.3


def text_statistics(text: Column | str) -> Column:
    """Return language-agnostic statistics of the full text as a struct of doubles, all 0 for null or empty text."""
    text = sanitize_text(text)
    parts = struct(
        F.length(text).alias("length"),
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        array_remove(split(text, "\n"), "").alias("lines"),
        # Stripping whitespace and lowercase or caseless letters leaves a short string that is cheap to rescan.
        regexp_replace(text, r"[a-z\s\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "").alias("marks"),
    )

    def compute_statistics(parts: Column) -> Column:
        length, words, lines, marks = (
            parts[name] for name in ("length", "words", "lines", "marks")
        )
        n_words, n_lines = size(words), size(lines)

        def count_characters(character_class: str) -> Column:
            return F.length(regexp_replace(marks, f"[^{character_class}]+", ""))

        ratios = {
            "words": (n_words, lit(1)),
            "characters_per_word": (length, n_words),
            "words_per_line": (n_words, n_lines),
            "distinct_words": (size(array_distinct(words)), n_words),
            "doubled_words": (
                size(F.filter(words, lambda word, i: word == get(words, i + 1))),
                n_words,
            ),
            "distinct_lines": (size(array_distinct(lines)), n_lines),
            "capitals": (count_characters(r"\p{Lu}"), length),
            "digits": (count_characters(r"\p{N}"), length),
            "stops_per_word": (count_characters(".,"), n_words),
            "exclamations_per_word": (count_characters("!?"), n_words),
            "markup_per_word": (count_characters("|#*<>{}~_"), n_words),
            "symbols_per_word": (
                F.length(regexp_replace(marks, r"[\p{L}\p{N}.,]+", "")),
                n_words,
            ),
        }
        return struct(
            *[
                coalesce(try_divide(*ratio), lit(0.0)).alias(name)
                for name, ratio in ratios.items()
            ]
        )

    return _evaluate_once(parts, compute_statistics)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind an expensive expression to a lambda variable. In a filter, Spark would otherwise recompute it per use."""
    return transform(array(value), lambda x: func(x))[0]


@dataclass(frozen=True)
class QualityClassifier:
    """Scores texts using only their statistics. Inspect the model with ``print(classifier.rules)``."""

    rules: RuleEnsemble

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is of good quality. Null is scored as empty text.

        Scoring needs no shuffle and depends on no other column, so duplicate rows get identical scores.
        """
        return _evaluate_once(text_statistics(text), self.rules.probability)

    def keep_good(
        self, docs: DataFrame, min_score: float = MIN_SCORE, text: str = "text"
    ) -> DataFrame:
        """Keep the rows that score at least ``min_score``. All input columns are preserved, regardless of name."""
        return docs.filter(self.score(text) >= min_score)


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityClassifier:
    """Fit a rule ensemble to the statistics of at most ``max_examples`` labelled documents, sampled by id hash.

    Null ids and labels other than 0 and 1 are ignored. Rows are deduplicated, and conflicting labels resolve to 0.
    With only one class in the sample, every text gets the same score; with no examples, that score is 0.5.
    Hash ties are broken by ascending id, and a statistic equal to a rule's threshold is treated as below it.
    """
    docs = docs.select(col(id_column).alias("id"), col(text).alias("text"))
    labels_by_id = labels.filter(col(label).isin(0, 1)).groupBy(
        col(id_column).alias("id")
    )
    labelled = reliable_checkpoint(
        labels_by_id.agg(F.min(label).alias("label")).join(
            docs.select("id").distinct(), "id"
        )
    )
    # Pre-filter by hash so that the tasks' combined output stays near the sample size, regardless of task count.
    id_hash = xxhash64("id") / 2.0**64 + 0.5
    sample = (
        labelled.filter(id_hash * labelled.count() <= 2 * max_examples)
        .orderBy(id_hash, "id")
        .limit(max_examples)
    )

    doc_stats = docs.join(broadcast(sample), "id").select(
        "id", "label", text_statistics("text").alias("statistics")
    )
    features = doc_stats.schema["statistics"].dataType.names
    examples = (
        doc_stats.distinct().orderBy(id_hash, "id", "statistics").take(max_examples)
    )
    values = np.array([row.statistics for row in examples]).reshape(-1, len(features))
    return QualityClassifier(
        fit_rule_ensemble(
            features, values, np.array([row.label for row in examples], float)
        )
    )
