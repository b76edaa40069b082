"""End-to-end tests for the corpus pipeline, and empty-input tests for every text job."""

from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from fitloom.llm import jobs
from fitloom.llm.texts import map_texts
from tests.llm.corpus import (
    documents,
    physical_plan,
    generate_text,
    table,
    write_corpus,
)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path_factory):
    rows = documents()
    long_text = generate_text("bb", 30_000, 1)
    rows += [
        (501, long_text, "bb", "hot"),
        (502, f"{long_text} ung", "bb", None),
        (503, rows[1][1], None, "Zed"),
        rows[2],
    ]
    rows += [
        (None, generate_text("aa", 90, 504), None, None),
        (505, "ελληνικά γράμματα μόνο", None, "hot"),
    ]
    labelled_dir, input_dir, results_dir = (
        tmp_path_factory.mktemp(name) for name in ("labelled", "input", "results")
    )
    (input_dir / "labels.parquet").write_bytes(
        (write_corpus(labelled_dir, rows) / "labels.parquet").read_bytes()
    )
    docs = table(spark, rows)
    docs.write.parquet(str(input_dir / "documents.parquet"))

    encoded = corpus_pipeline.run_pipeline(spark, input_dir, results_dir).collect()
    (run_dir,) = results_dir.iterdir()
    stage_dfs = [
        spark.read.parquet(str(run_dir / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    identified, filtered, deduplicated, mixed = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )

    clean_ids = {doc_id for doc_id in range(240) if doc_id % 7} | {None, 501}
    low_quality_ids = set(range(0, 240, 7))
    assert clean_ids | low_quality_ids <= set(identified) and not {
        240,
        241,
        242,
        243,
        244,
        505,
    } & set(identified)
    assert (
        clean_ids | {502, 503} <= set(filtered)
        and filtered <= identified
        and not low_quality_ids & set(filtered)
    )
    assert filtered - deduplicated == Counter([2, 502, 503])
    assert set(mixed) < set(deduplicated) and max(mixed.values()) == 3
    assert Counter(row.doc_id for row in encoded) == mixed
    assert all(row.is_lossless and row.n_tokens == len(row.ids) > 0 for row in encoded)


def test_language_filter_and_imputation_share_one_udf_evaluation(spark, tmp_path):
    identified_df = corpus_pipeline.identify_languages(
        spark, table(spark, documents()), tmp_path
    )
    assert physical_plan(identified_df).count("ArrowEvalPython") == 1


def test_map_texts_limits_chunks_to_about_one_megabyte(spark):
    texts_df = spark.range(0, 150, 1, 1).selectExpr(
        "repeat(string(id % 10), 20000) AS text"
    )
    chunk_bytes = map_texts(
        "text", lambda chunk: pa.repeat(20_000 * len(chunk), len(chunk)), "bigint"
    )
    sizes = [size for (size,) in texts_df.select(chunk_bytes).collect()]
    assert len(sizes) == 150 and max(sizes) <= 2**20 + 20_000


def test_pipeline_handles_empty_table(spark, empty_corpus):
    assert corpus_pipeline.run_pipeline(spark, empty_corpus).collect() == []


def test_unlabelled_corpus_drops_only_texts_without_letters(spark, empty_corpus):
    docs = table(
        spark,
        [(1, "some text", None, None), (2, None, None, None), (3, "42", None, None)],
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.identify_languages(
            spark, docs, empty_corpus
        ).collect()
    ] == [1]
    assert corpus_pipeline.filter_quality(spark, docs, empty_corpus).count() == 3


def test_quality_filter_keeps_all_documents_when_labels_table_is_missing(
    spark, tmp_path
):
    assert corpus_pipeline.filter_quality(
        spark, table(spark, documents(7)), tmp_path
    ).count() == len(documents(7))


def test_quality_classifier_treats_null_text_as_empty(spark, tmp_path):
    blank_rows = [
        (7 * i, text, "aa", None) for i, text in enumerate([None, ""] * 6, 100)
    ]
    rows = [
        *documents()[:240],
        *blank_rows,
        (1001, None, None, None),
        (1002, "", None, None),
    ]
    filtered_df = corpus_pipeline.filter_quality(
        spark, table(spark, rows), write_corpus(tmp_path, rows)
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        doc_id for doc_id in range(240) if doc_id % 7
    ]


def test_filters_by_predicted_language_and_imputes_nulls(spark, empty_corpus):
    rows = [
        *documents(80),
        (901, generate_text("bb", 90, 901), None, None),
        (902, generate_text("cc", 90, 902), None, None),
    ]
    docs = table(spark, rows)
    filtered_df = corpus_pipeline.identify_languages(
        spark, docs.filter("doc_id NOT BETWEEN 80 AND 900"), empty_corpus, ["bb"]
    )
    assert sorted(filtered_df.select("doc_id", "lang").collect()) == [
        (doc_id, "bb") for doc_id in [*range(1, 80, 4), 901]
    ]
    with pytest.raises(ValueError, match="weren't learned"):
        corpus_pipeline.run_pipeline(spark, empty_corpus, languages=["bb"])


def test_downstream_stages_handle_null_texts(spark, empty_corpus):
    docs = table(spark, [(1, None, None, None), (None, "", None, None)])
    assert [
        row.doc_id
        for row in corpus_pipeline.deduplicate(spark, docs, empty_corpus).collect()
    ] == [1]
    assert corpus_pipeline.mix_sources(spark, docs, empty_corpus).count() == 2
    assert [
        row[1:] for row in corpus_pipeline.encode(spark, docs, empty_corpus).collect()
    ] == [(0, [], True)] * 2


@pytest.mark.parametrize(
    "job", [jobs.token_counts, jobs.language_model_scores, jobs.licence_scan]
)
def test_other_text_jobs_handle_empty_table(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []
