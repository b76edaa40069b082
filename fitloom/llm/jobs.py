"""Jobs that run each corpus operator on the full tables in a data directory."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from fitloom.llm.byte_bpe import ByteBpe
from fitloom.llm.collocations import mine_collocations
from fitloom.llm.embedding_dedup import find_embedding_duplicates
from fitloom.llm.exact_dedup import find_exact_duplicates
from fitloom.llm.language_id import fit_language_filters
from fitloom.llm.language_model import CONTEXT_WORDS, MODEL_WORDS, fit_language_model
from fitloom.llm.lexical_index import build_index
from fitloom.llm.licences import default_catalogue, read_catalogue, scan_licences
from fitloom.llm.mixing import compute_mix_rates
from fitloom.llm.nearest import nearest_neighbours
from fitloom.llm.quality import MIN_SCORE, fit_quality_classifier
from fitloom.llm.simhash import find_simhash_duplicates
from fitloom.llm.tables import (
    in_fold,
    read_benchmark,
    read_documents,
    read_embeddings,
    read_labels,
)
from fitloom.llm.texts import count_words
from fitloom.llm.token_counts import TokenCounter
from fitloom.llm.vocabularies import vocabulary_path
from fitloom.operators.partitioning import reliable_checkpoint, spread
from fitloom.sources.folders import Location

__all__ = [
    "bpe_round_trip",
    "embedding_dedup",
    "exact_dedup",
    "language_model_scores",
    "language_predictions",
    "lexical_search",
    "licence_scan",
    "neighbour_search",
    "phrase_collocations",
    "quality_scores",
    "simhash_dedup",
    "source_mix",
    "token_counts",
]

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

log = logging.getLogger(__name__)


def embedding_dedup(
    spark: SparkSession, data_dir: Location, min_cosine: float = 0.9
) -> DataFrame:
    """Compute each embedding's near-duplicate count and component, and mark one row to keep per component."""
    return find_embedding_duplicates(read_embeddings(spark, data_dir), min_cosine)


def neighbour_search(
    spark: SparkSession, data_dir: Location, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose id is divisible by ``query_every``."""
    embeddings = read_embeddings(spark, data_dir)
    return nearest_neighbours(
        embeddings.filter(col("vec_id") % query_every == 0), embeddings, k
    )


def quality_scores(
    spark: SparkSession, data_dir: Location, min_score: float = MIN_SCORE
) -> DataFrame:
    """Score every document for quality, holding out a fifth of the labels to evaluate the classifier."""
    docs = spread(read_documents(spark, data_dir).select("doc_id", "text"))
    held_out = in_fold(0, 5)
    classifier = fit_quality_classifier(
        docs, read_labels(spark, data_dir).filter(~held_out)
    )
    log.info("the log odds of good quality are\n%s", classifier.rules)
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), classifier.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= min_score).cast("int"))


def token_counts(
    spark: SparkSession,
    data_dir: Location,
    model: str = SENTENCEPIECE_MODEL_FILE,
    limit: int = 4096,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a context window of ``limit`` tokens."""
    docs = spread(read_documents(spark, data_dir).select("doc_id", "text"))
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    n_tokens = TokenCounter.load(vocabulary_path(model)).count("text")
    counts = docs.select("doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens"))
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def language_model_scores(
    spark: SparkSession,
    data_dir: Location,
    model_words: int = MODEL_WORDS,
    context_words: int = CONTEXT_WORDS,
) -> DataFrame:
    """Train a language model on six sevenths of the documents and compute every document's log10 probability.

    The ``model_words`` most frequent words get dedicated target features, and ``context_words`` of them also get
    dedicated context features. All other words share features by suffix but keep their exact counts.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    held_out = in_fold(2, 7)
    model = fit_language_model(
        docs.filter(~held_out), model_words=model_words, context_words=context_words
    )
    train_tokens = lit(model.train_tokens).cast("bigint").alias("train_tokens")
    scored = model.score(spread(docs)).withColumn("held_out", held_out)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def simhash_dedup(
    spark: SparkSession,
    data_dir: Location,
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Compute each document's hex-encoded SimHash fingerprint and its near-duplicate group."""
    docs = spread(read_documents(spark, data_dir).select("doc_id", "text"))
    groups = find_simhash_duplicates(docs, shingle_words, max_distance)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def licence_scan(
    spark: SparkSession, data_dir: Location, more_licences: Location | None = None
) -> DataFrame:
    """Detect the licence each document matches in full, if any, and the licences whose text or notice it contains.

    Contained licences are comma-separated. ``more_licences`` is a directory of texts that extend the built-in catalogue.
    """
    catalogue = default_catalogue(spark)
    if more_licences is not None:
        catalogue = catalogue.union(read_catalogue(spark, more_licences))
    scanned = scan_licences(
        spread(read_documents(spark, data_dir).select("doc_id", "text")), catalogue
    )
    return scanned.withColumns(
        {"licences": array_join("licences", ","), "n_licences": size("licences")}
    )


def language_predictions(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents to evaluate the filters."""
    docs = spread(read_documents(spark, data_dir).select("doc_id", "text", "lang"))
    held_out = in_fold(2, 4)
    prediction = fit_language_filters(docs.filter(~held_out)).identify("text")
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return scored.select(
        "doc_id", "held_out", col("found.language").alias("lang_pred"), "found.score"
    )


def source_mix(
    spark: SparkSession,
    data_dir: Location,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    budget: float = 1.0,
    max_copies: int = 3,
) -> DataFrame:
    """Compute how many words each document contributes, including repeats, when sources are mixed by ``weights``."""
    sizes = reliable_checkpoint(
        read_documents(spark, data_dir).select(
            "doc_id", "source", count_words("text").alias("size")
        )
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    rates = compute_mix_rates(sizes, "size", weights, budget, max_copies)
    return rates.select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "row.source",
        "copies",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: Location, ranks: str = BYTE_BPE_RANKS_FILE
) -> DataFrame:
    """Encode and decode every document, returning SHA-256 digests of the token ids and decoded text for auditing."""
    docs = spread(read_documents(spark, data_dir).select("doc_id", "text"))
    round_tripped = docs.select(
        "doc_id", ByteBpe.load(vocabulary_path(ranks)).round_trip("text").alias("coded")
    )
    return round_tripped.select(
        "doc_id",
        size("coded.ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("coded.ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def phrase_collocations(
    spark: SparkSession, data_dir: Location, min_count: int = 10, top: int = 2000
) -> DataFrame:
    """Return the most strongly associated bigram and trigram collocations for each language."""
    return mine_collocations(
        spread(read_documents(spark, data_dir).select("text", "lang")), min_count, top
    )


def lexical_search(spark: SparkSession, data_dir: Location, k: int = 10) -> DataFrame:
    """Rank documents by BM25 for each benchmark item to detect possible benchmark contamination."""
    index = build_index(
        spread(read_documents(spark, data_dir).select("doc_id", "text"))
    )
    return index.search(read_benchmark(spark, data_dir), k, id_column="item_id")


def exact_dedup(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute each document's exact-duplicate group size and the id to keep, which is the largest in the group."""
    return find_exact_duplicates(read_documents(spark, data_dir))
