"""A synthetic corpus with edge cases, plus shared test helpers and reference implementations."""

from __future__ import annotations

import os
import random
import re
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fitloom.sources.tables import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>"

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "id",
    "size",
    "score",
    "salt",
    "node",
    "copies",
    "place",
    "found",
    "label",
    "language",
    "a.b",
]

SYLLABLES = {
    "aa": ["ta", "ri", "mo", "ka", "lu", "pe"],
    "bb": ["sch", "ung", "ö", "keit", "zw", "pf"],
    "cc": ["ж", "ло", "ви", "ст", "да", "ны"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "12345 !!! ...",
    "One",
    "Two WORDS",
    "  leading and   trailing  ",
    "İstanbul ÉCOLE straße   no break\u0085 next 　 wide  \x1c x",
    "it's we'll  'd they're\n\n\n 'LL \r\n",
    "<s> special </s> <unk> <|endoftext|> <0x41> ▁mark▁▁ ▁ x",
    "日本語のテキスト 😀👍🏽 \x00 \U0010ffff ՘a \U00011de0",
]


def generate_text(language: str, num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(
        word + rng.choices(["", ",", ".", ".\n"], [20, 2, 2, 1])[0] for word in words
    ).capitalize()


def corrupt_text(text: str, variant: int) -> str:
    """Simulate low-quality text by adding markup, uppercasing it or repeating its first word."""
    words = text.split()
    return [
        " ".join(f"{word}###" for word in words),
        text.upper(),
        " ".join(words[:1] * len(words)),
    ][variant % 3]


def documents(count: int = 240) -> list[tuple]:
    """Generate ``DOCUMENT_SCHEMA`` rows with every seventh text corrupted, followed by the edge-case texts."""
    rows = []
    for doc_id in range(count):
        language = list(SYLLABLES)[doc_id % 4 % 3]
        text = generate_text(language, 40 + doc_id * 37 % 200, doc_id)
        source = ["hot", "hot", "Zed", "älter", None][doc_id % 5]
        rows.append(
            (
                doc_id,
                text if doc_id % 7 else corrupt_text(text, doc_id),
                language,
                source,
            )
        )
    return rows + [
        (count + i, text, None, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)
    ]


def write_corpus(folder: Path, rows: list[tuple]) -> Path:
    names = ["doc_id", "text", "lang", "source"]
    schema = pa.schema(zip(names, [pa.int64(), pa.string(), pa.string(), pa.string()]))
    pq.write_table(
        pa.Table.from_pylist([dict(zip(names, row)) for row in rows], schema),
        folder / "documents.parquet",
    )
    labels = [
        {"doc_id": row[0], "quality": int(row[0] % 7 > 0)}
        for row in rows
        if row[0] is not None and row[2]
    ]
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    pq.write_table(pa.Table.from_pylist(labels, schema), folder / "labels.parquet")
    return folder


def table(spark, rows, schema: str = DOCUMENT_SCHEMA):
    """Create a three-partition DataFrame with extra columns to test for column name collisions."""
    extra_fields = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    return create_local_dataframe(
        spark,
        [(*row, *CONFLICTING_COLUMNS) for row in rows],
        f"{schema}, {extra_fields}",
    ).repartition(3)


def get_test_data_dir(scale: str) -> Path:
    return Path(os.environ["TEST_DATA_DIR"], scale)


def read(folder: Path, table_name: str) -> list[dict]:
    return pq.read_table(folder / f"{table_name}.parquet").to_pylist()


def words_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def connected_components(nodes, edges) -> dict:
    neighbours = {node: [] for node in nodes}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    labels = {}
    for start in sorted(neighbours):
        queue = [start]
        for node in queue:
            if node not in labels:
                labels[node] = start
                queue += neighbours[node]
    return labels


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
