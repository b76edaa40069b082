"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share hash functions and are stored
transposed, with one bit per language in each slot, so a bitwise AND of an n-gram's slots tests membership in all
languages at once. A text is assigned the language with the highest hit rate, corrected for false positives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    row_number,
    xxhash64,
)

from fitloom.llm.tables import pack_row_struct
from fitloom.llm.texts import (
    TokenizedTexts,
    code_points,
    map_texts,
    segment_sums,
    chunk_texts,
    sanitize_text,
)
from fitloom.operators.partitioning import reliable_checkpoint, join_lookup
from fitloom.sources.tables import create_local_dataframe

UNDETERMINED_LANGUAGE = "und"

MAX_NGRAM_LENGTH = 5
SLOT_BITS = 21
NUM_PROBES = 2

# The filters take 64 MB at this limit.
MAX_LANGUAGES = 256

# An n-gram is characteristic of a language if it meets this relative frequency, which bounds the filter's fill
# ratio, and is at most MAX_LEAD times as frequent in any other language, which excludes quotations and label noise.
MIN_NGRAM_FREQUENCY = 2e-6
MAX_LEAD = 4

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters, most common language first. Bit b of ``slices[p, slot]`` belongs to language ``8 * p + b``."""

    languages: list[str]
    slices: np.ndarray
    false_positive_rates: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the full text's ``language`` and ``score``, the fraction of its n-grams that match it.

        Returns 'und' and 0 if the text is null or has no letters, or if no languages were fitted. Ties go to the
        language with more training documents. Requires no shuffle and reads only the text column.
        """
        return map_texts(
            text, self._identify, "struct<language: string, score: double>"
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.words(texts)
        ngrams = CharNgrams(words.distinct)
        ngram_flags, language_masks = [], []
        for hashes, is_ngram in ngrams:
            ngram_flags.append(is_ngram.view(np.uint8))
            language_masks.append(
                reduce(
                    np.bitwise_and,
                    (self.slices.take(slots, axis=1) for slots in _probe_slots(hashes)),
                )
                * is_ngram
            )
        totals = words.total(segment_sums(sum(ngram_flags), ngrams.word_bounds))

        scores = np.zeros((max(len(self.languages), 1), len(texts)))
        for language_idx, fp_rate in enumerate(self.false_positive_rates):
            plane, bit = divmod(language_idx, 8)
            hits = words.total(
                segment_sums(
                    sum(masks[plane] >> bit & 1 for masks in language_masks),
                    ngrams.word_bounds,
                )
            )
            scores[language_idx] = np.clip(
                (hits / np.maximum(totals, 1) - fp_rate) / (1 - fp_rate), 0, 1
            )
        best_indices = np.where(totals > 0, scores.argmax(axis=0), len(self.languages))
        labels = pa.array([*self.languages, UNDETERMINED_LANGUAGE]).take(best_indices)
        return pa.StructArray.from_arrays(
            [labels, scores.max(axis=0)], ["language", "score"]
        )

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = 0.1,
        text: str = "text",
        wanted: Sequence[str] = (),
        fill: str | None = None,
    ) -> DataFrame:
        """Keep rows whose detected language scores at least ``min_score`` and is in ``wanted``, if given.

        All columns are preserved, and nulls in the ``fill`` column are replaced with the detected language. Rows
        without letters are always dropped. If no languages were fitted, all other rows are kept.
        """
        if unknown := sorted(set(wanted) - set(self.languages)):
            raise ValueError(
                f"the languages {unknown} weren't learned, only {self.languages}"
            )
        if not self.languages:
            return docs.filter(sanitize_text(text).rlike(r"\p{L}"))
        detected_language = col("found.language")
        is_wanted = (
            detected_language.isin(*wanted)
            if wanted
            else detected_language != UNDETERMINED_LANGUAGE
        )
        # The explode blocks predicate pushdown, which would identify every text again in a second Python worker.
        identified = pack_row_struct(docs, found=explode(array(self.identify(text))))
        filtered = identified.filter(is_wanted & (col("found.score") >= min_score))
        columns = {name: col("row")[name] for name in docs.columns}
        if fill:
            columns[fill] = coalesce(
                columns[fill], detected_language.cast(docs.schema[fill].dataType)
            )
        return filtered.select(
            *[column.alias(name) for name, column in columns.items()]
        )


class CharNgrams:
    """Lowercase character n-grams of the letter runs in an array of words, including boundary markers.

    For each n-gram length, iteration yields the rolling hash ending at each position and a mask of valid n-grams.
    """

    def __init__(self, words: pa.Array):
        points = code_points(
            " ".join([*words.to_numpy(zero_copy_only=False), ""]).lower()
        )
        self.word_bounds = np.append(0, np.flatnonzero(points == ord(" ")) + 1)
        self._is_letter = np.strings.isalpha(points.view("<U1"))
        self._points = np.where(self._is_letter, points, ord(" "))

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        # The last position is a boundary marker, so np.roll also puts one before the first word.
        hashes = self._points * HASH_MULTIPLIER
        yield hashes, self._is_letter
        inside_run = np.ones_like(self._is_letter)
        for lag in range(1, MAX_NGRAM_LENGTH):
            hashes = (np.roll(hashes, 1) + self._points) * HASH_MULTIPLIER
            begins_with_letter = np.roll(self._is_letter, lag)
            yield hashes, (
                inside_run if lag > 1 else self._is_letter | begins_with_letter
            )
            inside_run = inside_run & begins_with_letter


def fit_language_filters(
    docs: DataFrame,
    texts_per_language: int = 5000,
    text: str = "text",
    language: str = "lang",
) -> LanguageFilters:
    """Fit each language's filter on at most ``texts_per_language`` distinct full texts, sampled by hash.

    Sampling operates on digests, and n-gram counting is spread across all tasks regardless of language.

    Rows with a null language or a null or empty text are ignored, and duplicate texts count once. Empty input
    produces filters with no languages. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    labelled = docs.select(
        col(language).cast("string").alias("language"),
        sanitize_text(text).alias("text"),
    )
    labelled = labelled.filter(col("language").isNotNull() & (col("text") != ""))
    labelled = labelled.withColumn("digest", xxhash64("text"))
    digests = reliable_checkpoint(labelled.select("language", "digest").distinct())
    doc_counts = (
        digests.groupBy("language")
        .count()
        .orderBy(desc("count"), "language")
        .take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"column {language} holds more than {MAX_LANGUAGES} languages")

    sampled_digests = _sample_digests(
        digests,
        create_local_dataframe(
            docs.sparkSession, doc_counts, "language string, n bigint"
        ),
        texts_per_language,
    )
    sample = (
        join_lookup(
            labelled, reliable_checkpoint(sampled_digests), ["language", "digest"]
        )
        .select("language", "text")
        .distinct()
    )
    counts = sample.mapInArrow(_count_ngrams, "language string, gram bigint, n double")
    counts = reliable_checkpoint(
        counts.groupBy("language", "gram").agg(F.sum("n").alias("n"))
    )
    totals = broadcast(counts.groupBy("language").agg(F.sum("n").alias("total")))
    frequencies = counts.join(totals, "language").withColumn(
        "share", col("n") / col("total")
    )
    frequencies = frequencies.filter(col("share") >= MIN_NGRAM_FREQUENCY)
    selected_ngrams = frequencies.withColumn(
        "lead", F.max("share").over(Window.partitionBy("gram")) / col("share")
    )
    selected_ngrams = selected_ngrams.filter(col("lead") <= MAX_LEAD).select(
        "language", "gram"
    )
    filters = dict(
        selected_ngrams.groupBy("language")
        .applyInArrow(_build_bloom_filter, "language string, bits binary")
        .collect()
    )

    languages = [name for name, _ in doc_counts]
    slices = np.zeros(((len(languages) + 7) // 8, 2**SLOT_BITS), np.uint8)
    fill_ratios = np.zeros(len(languages))
    for name, packed in filters.items():
        language_idx = languages.index(name)
        bits = np.unpackbits(np.frombuffer(packed, np.uint8))
        slices[language_idx // 8] |= bits << language_idx % 8
        fill_ratios[language_idx] = bits.mean()
    return LanguageFilters(languages, slices, fill_ratios**NUM_PROBES)


def _sample_digests(
    digests: DataFrame, doc_counts: DataFrame, texts_per_language: int
) -> DataFrame:
    """Return each language's lowest digests, prefiltering to about twice the sample size to keep windows small."""
    normalised_hash = col("digest") / 2.0**64 + 0.5
    candidates = digests.join(broadcast(doc_counts), "language").filter(
        normalised_hash * col("n") <= 2 * texts_per_language
    )
    rank = row_number().over(Window.partitionBy("language").orderBy("digest"))
    return (
        candidates.withColumn("place", rank)
        .filter(col("place") <= texts_per_language)
        .select("language", "digest")
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            for texts in chunk_texts(
                batch["text"].filter(pc.equal(batch["language"], language))
            ):
                yield from _count_ngrams_in_words(TokenizedTexts.words(texts), language)


def _count_ngrams_in_words(
    words: TokenizedTexts, language: pa.Scalar
) -> Iterator[pa.RecordBatch]:
    ngrams = CharNgrams(words.distinct)
    weights = np.repeat(np.bincount(words.codes), np.diff(ngrams.word_bounds))
    for hashes, is_ngram in ngrams:
        encoded = pa.array(hashes[is_ngram].view(np.int64)).dictionary_encode()
        counts = np.bincount(encoded.indices.to_numpy(), weights[is_ngram]).astype(
            np.float64
        )
        yield pa.record_batch(
            {
                "language": pa.repeat(language, len(counts)),
                "gram": encoded.dictionary,
                "n": counts,
            }
        )


def _build_bloom_filter(grams: pa.Table) -> pa.Table:
    bits = np.zeros(2**SLOT_BITS, bool)
    bits[np.concatenate(_probe_slots(grams["gram"].to_numpy().view(np.uint64)))] = True
    return pa.table(
        {"language": grams["language"][:1], "bits": [np.packbits(bits).tobytes()]}
    )


def _probe_slots(hashes: np.ndarray) -> list[np.ndarray]:
    """Return each probe's slots from a separate field of the high bits, which multiplicative hashing mixes best."""
    fields = (hashes >> (64 - SLOT_BITS * probe) for probe in range(1, NUM_PROBES + 1))
    return [(field & (2**SLOT_BITS - 1)).view(np.int64) for field in fields]
