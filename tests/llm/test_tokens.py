"""Test token counts and BPE ids against the sentencepiece and tiktoken reference tokenizers."""

import base64
import hashlib
import random
import subprocess
import sys

import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from fitloom.llm import jobs
from fitloom.llm.byte_bpe import ByteBpe
from fitloom.llm.texts import TokenizedTexts, chunk_texts
from fitloom.llm.token_counts import TokenCounter
from fitloom.llm.vocabularies import vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, read, table, words_of

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TEXTS = st.lists(
    st.text() | st.text(" \n '▁.aelst1é", max_size=150), min_size=1, max_size=20
)


@pytest.fixture(scope="module")
def counter():
    return TokenCounter.load(vocabulary_path(jobs.SENTENCEPIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def pieces():
    return sentencepiece.SentencePieceProcessor(
        model_file=str(vocabulary_path(jobs.SENTENCEPIECE_MODEL_FILE))
    )


@pytest.fixture(scope="module")
def codec():
    return ByteBpe.load(vocabulary_path(jobs.BYTE_BPE_RANKS_FILE))


@pytest.fixture(scope="module")
def encoding():
    lines = map(
        bytes.split, vocabulary_path(jobs.BYTE_BPE_RANKS_FILE).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "expected", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def assert_same_tokens(texts, counter, pieces, codec, encoding):
    array = pa.array(texts, pa.large_string())
    assert counter.count_array(array).to_pylist() == [
        len(pieces.encode(text)) for text in texts
    ]
    ids = codec.encode_array(array)
    assert ids.to_pylist() == [encoding.encode_ordinary(text) for text in texts]
    assert codec.decode_array(ids).to_pylist() == [text.encode() for text in texts]


@settings(max_examples=150, deadline=None, database=None)
@given(texts=TEXTS)
def test_tokens_match_reference_on_arbitrary_texts(
    texts, counter, pieces, codec, encoding
):
    assert_same_tokens(texts, counter, pieces, codec, encoding)


def test_tokens_match_reference_on_long_unbroken_sequences(
    counter, pieces, codec, encoding
):
    rng = random.Random(1)
    texts = [
        "a" * 100_001,
        "x" + "a" * 50_000,
        " " * 100_000 + "x",
        "ab" * 9000,
        "é" + "th" * 9001,
        "=" * 30_003,
    ]
    texts += [
        "".join(rng.choices(alphabet, k=20_000))
        for alphabet in ("aeinst", "01", "日本語の", "-=.", " \n")
    ]
    assert_same_tokens(texts, counter, pieces, codec, encoding)


def test_unicode_character_classes_match_reference(counter, pieces, codec, encoding):
    code_points = [
        *range(0x3000),
        *range(0x3000, 0xD800, 7),
        *range(0xE000, 0x40000, 11),
    ]
    assert_same_tokens(
        [f"a{chr(cp)}'s {chr(cp)}  1" for cp in code_points],
        counter,
        pieces,
        codec,
        encoding,
    )


def test_chunking_preserves_all_words(monkeypatch):
    monkeypatch.setattr("fitloom.llm.texts.STRETCH_BYTES", 300)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_text("bb", n_words, n_words) for n_words in range(0, 90, 9)
    ]
    actual = []
    for words in map(TokenizedTexts.words, chunk_texts(pa.array(texts))):
        actual += pa.LargeListArray.from_arrays(
            words.bounds, words.distinct.take(words.codes)
        ).to_pylist()
    assert actual == [words_of(text) for text in texts]


def test_token_counts_job_matches_reference(spark, corpus, pieces):
    texts = {row["doc_id"]: row["text"] or "" for row in read(corpus, "documents")}
    counts = {doc_id: len(pieces.encode(text)) for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(texts[doc_id].encode()), counts[doc_id], counts[doc_id] > 4096)
        for doc_id in texts
    ]
    assert sorted(jobs.token_counts(spark, corpus).collect()) == expected


def test_bpe_round_trip_job_matches_reference(spark, corpus, encoding):
    expected = []
    for row in read(corpus, "documents"):
        ids = encoding.encode_ordinary(row["text"] or "")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"] or "")
        ]
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted(jobs.bpe_round_trip(spark, corpus).collect()) == expected


def test_column_expressions_handle_duplicate_rows_and_invalid_utf8(
    spark, counter, pieces, codec
):
    df = table(spark, [(b"same",), (b"same",), (b"cut \xff",), (None,)], "text binary")
    actual = df.select(
        codec.decode(codec.encode("text")), counter.count("text")
    ).collect()
    assert sorted(actual) == [
        (text.encode(), len(pieces.encode(text)))
        for text in ("", "cut �", "same", "same")
    ]


def test_invalid_token_ids_decode_to_null(codec):
    id_lists = pa.array(
        [[0], None, [0, None, 0], [-1], [0, 0, 0, 10**6], [], [0, 0, 0]],
        pa.list_(pa.int32()),
    )
    assert codec.decode_array(id_lists[1:]).to_pylist() == [
        None,
        None,
        None,
        None,
        b"",
        b"!!!",
    ]


def test_tokenizers_unpickle_without_fitloom_installed(counter, codec, tmp_path):
    script = "import pickle, sys; sys.modules['fitloom'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps([counter, codec]),
        cwd=tmp_path,
        check=True,
    )


def test_rejects_invalid_vocabularies():
    single_bytes = {bytes([value]): value for value in range(256)}
    with pytest.raises(ValueError, match="single bytes"):
        ByteBpe({b"a": 0})
    with pytest.raises(ValueError, match="never makes"):
        ByteBpe({**single_bytes, b"abc": 256})
    with pytest.raises(ValueError, match="several words"):
        TokenCounter({"a▁": -1.0})
