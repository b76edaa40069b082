"""Pipeline that cleans, deduplicates, mixes and tokenizes raw documents into a training corpus.

Each stage takes the Spark session, the previous stage's output, and the data directory. Every stage except the
last preserves its input columns, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from fitloom.llm.byte_bpe import ByteBpe
from fitloom.llm.jobs import BYTE_BPE_RANKS_FILE, SOURCE_WEIGHTS
from fitloom.llm.language_id import fit_language_filters
from fitloom.llm.mixing import compute_mix_rates, resample_documents
from fitloom.llm.quality import fit_quality_classifier
from fitloom.llm.simhash import drop_near_duplicates
from fitloom.llm.tables import read_documents, read_labels
from fitloom.llm.texts import count_words
from fitloom.llm.vocabularies import vocabulary_path
from fitloom.operators.partitioning import spread
from fitloom.sources.folders import Location, get_results_folder


def identify_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: Location,
    languages: Sequence[str] = (),
) -> DataFrame:
    """Fit language filters on ``lang``, keep documents in one of ``languages``, and impute null ``lang`` values.

    All learned languages are kept by default. Texts that are null, have no letters or match no language are dropped.
    """
    docs = spread(docs)
    return fit_language_filters(docs).keep_identified(
        docs, wanted=languages, fill="lang"
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: Location) -> DataFrame:
    """Fit a quality classifier on the labels in the data directory and drop the documents it rejects.

    Null and empty texts are scored normally, with all statistics 0. If labels are empty or missing, all rows are kept.
    """
    docs = spread(docs)
    return fit_quality_classifier(docs, read_labels(spark, sf_dir)).keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: Location) -> DataFrame:
    """Drop duplicate rows and exact or near-duplicate texts, keeping one row with the smallest id per group.

    All null and empty texts are treated as duplicates of each other.
    """
    return drop_near_duplicates(spread(docs), shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: Location) -> DataFrame:
    """Resample to match the source weights, with null as a source. Rows keep their id and appear up to three times."""
    return resample_documents(
        compute_mix_rates(
            docs, count_words("text"), SOURCE_WEIGHTS, budget=1.0, max_copies=3
        )
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: Location) -> DataFrame:
    """Tokenize each document and flag whether its ids decode back to its text. Null texts produce no tokens."""
    round_trip = (
        ByteBpe.load(vocabulary_path(BYTE_BPE_RANKS_FILE))
        .round_trip("text")
        .alias("coded")
    )
    text_bytes = coalesce(col("text").cast("string"), lit("")).cast("binary")
    n_tokens = size("coded.ids").cast("bigint").alias("n_tokens")
    is_lossless = (col("coded.decoded") == text_bytes).alias("is_lossless")
    return (
        spread(docs)
        .select("doc_id", "text", round_trip)
        .select("doc_id", n_tokens, "coded.ids", is_lossless)
    )


STAGES = [
    ("language_id", identify_languages),
    ("quality", filter_quality),
    ("simhash_dedup", deduplicate),
    ("mix_sources", mix_sources),
    ("bpe_encode", encode),
]


def run_pipeline(
    spark: SparkSession,
    sf_dir: Location,
    results_dir: Location | None = None,
    languages: Sequence[str] = (),
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage reads the previous stage's Parquet output.

    Output is written to a new dated subdirectory of ``results_dir``, which defaults to the cluster's shared directory.
    ``languages`` restricts the corpus to documents identified as one of those languages.
    """
    run_dir = get_results_folder(spark, results_dir, "corpus_pipeline").dated()
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        options = {"languages": languages} if stage is identify_languages else {}
        result = stage(spark, docs, sf_dir, **options)
        result.write.parquet((run_dir / name).path)
        docs = spark.read.schema(result.schema).parquet((run_dir / name).path)
    return docs
