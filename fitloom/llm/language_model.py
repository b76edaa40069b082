"""Text scoring with a log-bilinear language model trained on the full corpus.

A text is tokenized into words followed by an end token. The most frequent words are symbols of the neural model.
Every other word maps to a suffix class and receives a share of that class's probability in proportion to its count
plus one. Each class reserves a count of one for all unseen words, so probabilities sum to 1.

Training is independent of the input partitioning. Texts are split into passages and hash-partitioned across
trainers, whose number scales with the token count. Trainers run in rounds that double in size. Each round starts
from the previous round's averaged weights, so even the largest round only refines a sequentially trained model.

The full word counts stay in a DataFrame. Only a bounded set of frequent words is shipped with the tasks, which
also removes the hot keys from the join that looks up the remaining words.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    explode,
    expr,
    floor,
    least,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    right,
    sequence,
    when,
    xxhash64,
)

from fitloom.functions.tensors import indexed_column_names
from fitloom.llm.bilinear import BilinearModel, ContrastiveTrainer
from fitloom.llm.texts import (
    TokenizedTexts,
    lengths_to_offsets,
    from_byte_buffer,
    map_texts,
    to_byte_buffer,
    segment_sums,
    chunk_texts,
    sanitize_text,
)
from fitloom.operators.partitioning import get_shuffle_partitions, staged
from fitloom.operators.sequential import iter_waves

# Words are never empty, so the empty string is a safe end-of-text sentinel.
END_TOKEN = ""

NUM_WORD_CLASSES = 1024
SUFFIX_LENGTH = 3

# Default numbers of frequent words that get their own symbol and their own context embedding. Every task holds a
# normaliser for each pair of contexts: 16 MB with these defaults, or 100 MB with 4,096 context words.
MODEL_WORDS = 4096
CONTEXT_WORDS = 1024

# Maximum tokens per passage and target tokens per trainer.
PASSAGE_TOKENS = 1024
TOKENS_PER_TRAINER = 2**20

# Number of initial trainers that run sequentially. This is also the minimum number of trainers.
LONE_TRAINERS = 4

# Weights are summed in fixed point with this many fractional bits, so the sum is independent of order.
FRACTION_BITS = 30

# Longer words are excluded from the lexicon, which bounds the bytes shipped with each task.
MAX_LEXICON_WORD_LENGTH = 64

PARTIAL_SCORES_SCHEMA = "struct<n_tokens: bigint, n_known: bigint, log_counts: double, log_rest: double, rare: array<string>>"


@dataclass(frozen=True)
class Lexicon:
    """Frequent words and counts: the end token, then by descending count. The first ``model_words`` are symbols."""

    words: pa.Array
    counts: np.ndarray
    model_words: int
    context_words: int

    def places(self, words: pa.Array) -> np.ndarray:
        """Return the index of each word, or the lexicon's length for out-of-vocabulary words."""
        return pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()

    def examples(self, tokens: TokenizedTexts, word_indices: np.ndarray) -> np.ndarray:
        """Return each token's two preceding context ids and its symbol. Texts are left-padded with end tokens."""
        symbols = np.where(
            word_indices < self.model_words,
            NUM_WORD_CLASSES + word_indices,
            _suffix_classes(tokens.distinct),
        ).take(tokens.codes)
        contexts = self.contexts.take(symbols)
        lag2_contexts = np.roll(contexts, 2)
        lag2_contexts[tokens.bounds[:-1]] = NUM_WORD_CLASSES
        return np.stack([lag2_contexts, np.roll(contexts, 1), symbols])

    @cached_property
    def contexts(self) -> np.ndarray:
        """The context id of each symbol: the symbol itself, or its suffix class beyond ``context_words``."""
        backoff_words = self.words[self.context_words : self.model_words]
        return np.append(
            np.arange(NUM_WORD_CLASSES + self.context_words, dtype=np.int32),
            _suffix_classes(backoff_words),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language model. ``masses`` holds, per symbol, the sum of its words' add-one smoothed counts."""

    network: BilinearModel
    lexicon: Lexicon
    masses: np.ndarray
    word_counts: DataFrame
    train_tokens: int
    distinct_tokens: int

    def score(
        self, docs: DataFrame, id_column: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Score the full text of each document.

        Returns one row per input row: its id, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (the
        model's log10 probability of the text) and ``base_score`` (the same under an add-one unigram model).

        A null or empty text is scored as a single end token. Ids pass through unchanged, including nulls and
        duplicates. Other columns are ignored, and empty input produces no rows.
        """
        partial_scores = map_texts(
            text, _PartialScorer(self), PARTIAL_SCORES_SCHEMA
        ).alias("partial")
        scored = docs.select(col(id_column).alias("id"), partial_scores).select(
            "id", "partial.*"
        )
        scored = staged(scored.withColumn("row", monotonically_increasing_id()))
        rare_counts = scored.select("row", explode("rare").alias("word")).join(
            self.word_counts, "word"
        )
        rare_counts = rare_counts.groupBy("row").agg(
            count("*").alias("n_rare"), F.sum(log10(col("n") + 1)).alias("log_rare")
        )
        log_counts = col("log_counts") + coalesce("log_rare", lit(0.0))
        log_total = math.log10(self.train_tokens + self.distinct_tokens + 1)
        return scored.join(rare_counts, "row", "left").select(
            col("id").alias(id_column),
            "n_tokens",
            (col("n_known") + coalesce("n_rare", lit(0))).alias("n_known"),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
            (log_counts + col("log_rest")).alias("score"),
        )


class _PartialScorer:
    """Compute each text's scores without rare-word counts, and list the rare words for a later join."""

    def __init__(self, model: LanguageModel):
        self.network = model.network
        self.lexicon = model.lexicon
        self.log_masses = np.log(model.masses)
        self.log_normalisers = model.network.log_normalisers()

    def __call__(self, texts: pa.Array) -> pa.Array:
        tokens = _tokens(texts)
        word_indices = self.lexicon.places(tokens.distinct)
        examples = self.lexicon.examples(tokens, word_indices)
        log_ratios = self.network.log_probabilities(
            examples, self.log_normalisers
        ) - self.log_masses.take(examples[2])
        counts = np.append(self.lexicon.counts, 0)[word_indices]
        is_rare = word_indices == len(self.lexicon.words)
        rare_words = tokens.distinct.take(
            tokens.codes[is_rare.take(tokens.codes)]
        ).cast(pa.string())
        fields = {
            "n_tokens": np.diff(tokens.bounds),
            "n_known": tokens.total(counts > 0),
            "log_counts": tokens.total(np.log10(counts + 1)),
            "log_rest": segment_sums(log_ratios, tokens.bounds) / math.log(10),
            "rare": pa.ListArray.from_arrays(
                lengths_to_offsets(tokens.total(is_rare)).astype(np.int32), rare_words
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    model_words: int = MODEL_WORDS,
    context_words: int = CONTEXT_WORDS,
    max_lexicon_words: int = 2**18,
    embedding_dim: int = 16,
    seed: int = 0,
) -> LanguageModel:
    """Count all tokens in the corpus and train for one epoch. Results are independent of partitioning.

    The ``model_words`` most frequent words get embeddings of size ``embedding_dim``, and the first ``context_words``
    of them also get context embeddings. Other words back off to their suffix class. Counts for at most
    ``max_lexicon_words`` words are shipped with the tasks, and the rest are looked up with a join.

    A null or empty text contributes only its end token, and duplicate rows each count. Empty input produces a
    model that is uniform over the classes and the end token.
    """
    if min(model_words, context_words) < 1 or NUM_WORD_CLASSES + model_words > 2**16:
        raise ValueError(
            f"a model has from 1 to {2**16 - NUM_WORD_CLASSES} words, and at least one of them as context"
        )
    texts = docs.select(sanitize_text(text).alias("text"))
    word_counts = staged(
        texts.mapInArrow(_count_tokens, "word string, n bigint")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    frequent_words, frequent_counts = _collect_frequent_words(
        word_counts, max_lexicon_words
    )
    model_words = min(model_words, len(frequent_words))
    lexicon = Lexicon(
        frequent_words, frequent_counts, model_words, min(context_words, model_words)
    )
    model_lexicon = replace(
        lexicon,
        words=pa.concat_arrays([frequent_words[:model_words]]),
        counts=frequent_counts[:model_words],
    )

    word_class = crc32(right("word", lit(SUFFIX_LENGTH))) % NUM_WORD_CLASSES
    tokens_per_class, words_per_class = np.zeros((2, NUM_WORD_CLASSES), np.int64)
    for class_id, *totals in (
        word_counts.groupBy(word_class).agg(F.sum("n"), count("*")).collect()
    ):
        tokens_per_class[class_id], words_per_class[class_id] = totals
    model_word_masses = np.bincount(
        _suffix_classes(model_lexicon.words),
        model_lexicon.counts + (model_lexicon.counts > 0),
        NUM_WORD_CLASSES,
    )
    masses = np.concatenate(
        [
            tokens_per_class + words_per_class - model_word_masses + 1,
            model_lexicon.counts + 1,
        ]
    )

    network = BilinearModel.untrained(
        masses / masses.sum(),
        NUM_WORD_CLASSES + lexicon.context_words,
        embedding_dim,
        seed,
    )
    num_trainers = max(
        LONE_TRAINERS, math.ceil(tokens_per_class.sum() / TOKENS_PER_TRAINER)
    )
    round_number = when(col("trainer") < LONE_TRAINERS, col("trainer") - LONE_TRAINERS)
    round_number = round_number.otherwise(length(F.bin("trainer")))
    for passages, parallelism in iter_waves(
        _distribute_passages(texts, model_lexicon, num_trainers),
        "trainer",
        round_number,
    ):
        partitioned = passages.repartitionById(
            min(parallelism, get_shuffle_partitions(docs.sparkSession)), "trainer"
        )
        network = _train(
            partitioned,
            network,
            model_lexicon,
            tokens_per_class.sum() / num_trainers,
            seed,
        )
    return LanguageModel(
        network,
        lexicon,
        masses,
        word_counts,
        int(tokens_per_class.sum()),
        int(words_per_class.sum()),
    )


def _tokens(texts: pa.Array) -> TokenizedTexts:
    words = TokenizedTexts.words(texts)
    distinct = pa.concat_arrays(
        [words.distinct, pa.array([END_TOKEN], words.distinct.type)]
    )
    codes = np.insert(words.codes, words.bounds[1:], len(words.distinct))
    return TokenizedTexts(distinct, codes, words.bounds + np.arange(len(words.bounds)))


def _suffix_classes(words: pa.Array) -> np.ndarray:
    suffixes = pc.utf8_slice_codeunits(words, -SUFFIX_LENGTH).dictionary_encode()
    classes = [
        zlib.crc32(suffix.encode()) % NUM_WORD_CLASSES
        for suffix in suffixes.dictionary.to_pylist()
    ]
    return np.array(classes, np.int32)[suffixes.indices.to_numpy()]


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenizedTexts]:
    return (_tokens(texts) for batch in batches for texts in chunk_texts(batch["text"]))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tokens in _tokenize_batches(batches):
        yield pa.record_batch(
            {"word": tokens.distinct.cast(pa.string()), "n": np.bincount(tokens.codes)}
        )


def _collect_frequent_words(
    word_counts: DataFrame, max_lexicon_words: int
) -> tuple[pa.Array, np.ndarray]:
    """Collect the most frequent words and their counts, using a histogram cutoff to bound the rows collected."""
    bucket = floor(8 * log2("n"))
    short_words = word_counts.filter(octet_length("word") <= MAX_LEXICON_WORD_LENGTH)
    histogram = sorted(short_words.groupBy(bucket).count().collect(), reverse=True)
    cumulative_counts = np.cumsum([num_words for _, num_words in histogram])
    cutoff = max(
        (
            bucket_id
            for (bucket_id, _), total in zip(histogram, cumulative_counts)
            if total > max_lexicon_words
        ),
        default=-1,
    )
    frequent_words = short_words.filter(
        (bucket > cutoff) | (col("word") == END_TOKEN)
    ).toArrow()

    is_end = pc.field("word") == END_TOKEN
    end_count = sum(frequent_words.filter(is_end)["n"].to_pylist())
    sorted_words = frequent_words.filter(~is_end).sort_by(
        [("n", "descending"), ("word", "ascending")]
    )
    words = pa.concat_arrays(
        [pa.array([END_TOKEN], sorted_words["word"].type), *sorted_words["word"].chunks]
    ).cast(pa.large_string())
    return words, np.append(end_count, sorted_words["n"].to_numpy())


def _distribute_passages(
    texts: DataFrame, lexicon: Lexicon, num_trainers: int
) -> DataFrame:
    """Split texts into passages and assign them to trainers, returning ``trainer``, ``passage`` and ``copies``.

    A passage is two context ids followed by symbols, each 16 bits. Duplicates are assigned round-robin to avoid skew.
    """

    def split_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _tokenize_batches(batches):
            examples = lexicon.examples(tokens, lexicon.places(tokens.distinct))
            positions = np.arange(len(tokens.codes)) - np.repeat(
                tokens.bounds[:-1], np.diff(tokens.bounds)
            )
            starts = np.flatnonzero(positions % PASSAGE_TOKENS == 0)
            token_ids = np.insert(
                examples[2], np.repeat(starts, 2), examples[:2, starts].T.ravel()
            ).astype("<u2")
            offsets = np.append(starts + 2 * np.arange(len(starts)), len(token_ids))
            yield pa.record_batch(
                {"passage": from_byte_buffer(token_ids, 2 * offsets).cast(pa.binary())}
            )

    passage_counts = (
        texts.mapInArrow(split_passages, "passage binary")
        .groupBy("passage")
        .agg(count("*").alias("n"))
    )
    salted = passage_counts.withColumn(
        "lot", explode(sequence(lit(0), least("n", lit(num_trainers)) - 1))
    )
    trainer_id = (pmod(xxhash64("passage"), num_trainers) + col("lot")) % num_trainers
    num_copies = expr(f"(n - lot + {num_trainers - 1}) div {num_trainers}")
    return salted.select(
        trainer_id.cast("int").alias("trainer"), "passage", num_copies.alias("copies")
    )


def _passage_examples(passages: pa.Table, lexicon: Lexicon) -> np.ndarray:
    """Decode every copy of each passage into training examples, in an order independent of the input row order."""
    passages = passages.sort_by("passage")
    copies = passages["passage"].take(
        np.repeat(np.arange(len(passages)), passages["copies"].to_numpy())
    )
    data, offsets = to_byte_buffer(copies.combine_chunks().cast(pa.large_binary()))
    token_ids = data.view("<u2")
    is_symbol = np.ones(len(data) // 2, bool)
    is_symbol[offsets[:-1, None] // 2 + [0, 1]] = False
    positions = np.flatnonzero(is_symbol)
    contexts = lexicon.contexts.take(token_ids)
    return np.stack(
        [contexts[positions - 2], contexts[positions - 1], token_ids[positions]]
    )


def _train(
    passages: DataFrame,
    network: BilinearModel,
    lexicon: Lexicon,
    avg_tokens_per_trainer: float,
    seed: int,
) -> BilinearModel:
    """Train one model replica per trainer and return their average, weighted by token count."""
    feature_columns = indexed_column_names("feature", network.weights.shape[1])

    def train_replica(group: pa.Table) -> pa.Table:
        trainer = ContrastiveTrainer(
            network, np.random.default_rng([seed, group["trainer"][0].as_py()])
        )
        trainer.learn(examples := _passage_examples(group, lexicon))
        scale = round(2**FRACTION_BITS * examples.shape[1] / avg_tokens_per_trainer)
        scaled_weights = np.rint(scale * trainer.weights.astype(np.float64)).astype(
            np.int64
        )
        columns = {
            "row": np.arange(len(scaled_weights)),
            "share": np.full(len(scaled_weights), scale),
        }
        return pa.table(columns | dict(zip(feature_columns, scaled_weights.T)))

    schema = ", ".join(f"{name} bigint" for name in ("row", "share", *feature_columns))
    replicas = passages.groupBy("trainer").applyInArrow(train_replica, schema)
    _, scale_sums, *weight_sums = (
        replicas.groupBy("row")
        .sum("share", *feature_columns)
        .toArrow()
        .sort_by("row")
        .columns
    )
    return replace(
        network,
        weights=(np.column_stack(weight_sums) / scale_sums[0].as_py()).astype(
            np.float32
        ),
    )
