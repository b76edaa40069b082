"""Test the Arrow dataset source: file splitting, filter pushdown and atomic commits."""

import json

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit
from pyspark.sql.datasource import EqualTo, GreaterThanOrEqual, In, IsNull, LessThan

from fitloom.sources import arrow_dataset
from fitloom.sources.arrow_dataset import (
    ArrowDatasetSource,
    Dataset,
    read_dataset,
    register,
    write_dataset,
)
from fitloom.sources.arrow_dataset.features import (
    arrow_type_to_feature,
    feature_to_arrow_type,
)
from fitloom.sources.arrow_dataset.snapshot import Snapshot
from fitloom.sources.arrow_dataset.streams import find_byte_ranges, read_byte_range
from fitloom.sources.arrow_dataset.writer import DatasetWriter, DatasetCommitMessage
from tests.helpers import assert_rows_equal, read_json
from tests.test_dataset_folders import write_dataset_folder

SAMPLE_TABLE = pa.table(
    {
        "n": np.arange(3000),
        "word": [None if n % 7 == 0 else f"wört{n % 5}" for n in range(3000)],
    }
)


def read_splits_directly(folder) -> dict[str, list]:
    """Read column ``n`` of each split directly from the files listed in its ``state.json``."""

    def read_values(split: str) -> list:
        files = [
            folder / split / file["filename"]
            for file in read_json(folder / split / "state.json")["_data_files"]
        ]
        return [
            n
            for file in files
            for n in pa.ipc.open_stream(file).read_all()["n"].to_pylist()
        ]

    return {
        split: read_values(split)
        for split in read_json(folder / "dataset_dict.json")["splits"]
    }


def scan_with_filters(folder, *filters, **options) -> tuple[list[tuple], int]:
    """Scan with filter pushdown and return the matching rows and the number of rows scanned."""
    source = ArrowDatasetSource(
        {"path": str(folder), "pushdown": "true", "split_column": "split", **options}
    )
    reader = source.reader(source.schema())
    assert not reader.pushFilters(list(filters))
    partitions = reader.partitions()
    rows = [
        tuple(row.values())
        for partition in partitions
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]
    return rows, sum(
        count for partition in partitions for _, _, _, count, _ in partition.value
    )


@pytest.mark.parametrize(
    "options", [{}, {"compression": "zstd"}, {"use_legacy_format": True}]
)
def test_byte_ranges_cover_stream_and_are_independently_readable(options):
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, SAMPLE_TABLE.schema, options=pa.ipc.IpcWriteOptions(**options)
    ) as stream:
        for batch in SAMPLE_TABLE.to_batches(77):
            stream.write_batch(batch[:0])
            stream.write_batch(batch)
    content = sink.getvalue()
    byte_ranges = find_byte_ranges(pa.BufferReader(content), 3000)
    parts = [
        read_byte_range(pa.BufferReader(content), SAMPLE_TABLE.schema, start, num_rows)
        for start, _, num_rows in byte_ranges
    ]
    assert (
        len(byte_ranges) > 5
        and pa.Table.from_batches([batch for part in parts for batch in part])
        == SAMPLE_TABLE
    )
    with pytest.raises(ValueError, match="cut short"):
        find_byte_ranges(pa.BufferReader(content[:-100]), 3000)


def test_splitting_large_files_preserves_rows_and_row_indices(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(arrow_dataset, "TASK_BYTES", 5000)
    df = read_dataset(
        spark,
        write_dataset_folder(tmp_path, {"train": SAMPLE_TABLE}),
        "train",
        place="place",
    )
    assert df.rdd.getNumPartitions() > 12
    assert df.collect() == [
        (row["n"], row["word"], row["n"]) for row in SAMPLE_TABLE.to_pylist()
    ]


def test_filter_pushdown_matches_post_scan_filtering(spark, tmp_path, capsys):
    table = SAMPLE_TABLE.append_column(
        "x", pa.array(np.where(np.arange(3000) % 2, np.nan, 1.0))
    )
    dataset = Dataset(
        spark, write_dataset_folder(tmp_path, {"train": table, "test": table[:50]})
    )
    unfiltered_df = dataset.read(place="place", split_column="split")
    for condition in [
        "split = 'test' AND n IN (3, 70, NULL) AND word IS NOT NULL",
        "place BETWEEN 990 AND 1010 AND word > 'wört2' AND x > 5",
        "word IS NULL AND n < 30 AND (n = 7 OR place > 20)",
        "split = 'other'",
    ]:
        pushdown_df = dataset.read(place="place", split_column="split", where=condition)
        assert_rows_equal(pushdown_df, unfiltered_df.filter(condition).collect())
    pushdown_df.explain("formatted")
    assert (
        "PushedFilters: [IsNotNull(split), EqualTo(split,other)]"
        in capsys.readouterr().out
    )


def test_filtered_dataframe_can_be_reused_with_different_filters(spark, tmp_path):
    df = read_dataset(
        spark,
        write_dataset_folder(tmp_path, {"train": SAMPLE_TABLE}),
        "train",
        ["n"],
        where="n < 5",
    )
    assert_rows_equal(df.filter("n = 1").union(df.filter("n = 2")), [(1,), (2,)])
    assert df.count() == 5


def test_pushdown_prunes_splits_byte_ranges_and_files(spark, tmp_path):
    external_folder = write_dataset_folder(
        tmp_path / "foreign", {"train": SAMPLE_TABLE, "test": SAMPLE_TABLE}
    )
    (external_folder / "test/a").write_bytes(b"a file that is damaged on purpose")
    filters = EqualTo(("split",), "train"), GreaterThanOrEqual(("place",), 2998)
    rows, num_scanned = scan_with_filters(
        external_folder, *filters, place="place", columns='["n"]', task_bytes="5000"
    )
    assert rows == [(2998, "train", 2998), (2999, "train", 2999)] and num_scanned < 300

    write_dataset(
        spark.range(0, 400, 1, 4).selectExpr("nullif(id, 150) AS n", "'a' AS split"),
        tmp_path / "own",
    )
    assert scan_with_filters(tmp_path / "own", In(("n",), (5, 399))) == (
        [(5, "a"), (399, "a")],
        200,
    )
    assert scan_with_filters(tmp_path / "own", IsNull(("n",))) == ([(None, "a")], 100)
    assert scan_with_filters(tmp_path / "own", LessThan(("n",), 0)) == ([], 0)


def test_registered_format_supports_read_and_append(spark, tmp_path):
    folder = str(
        write_dataset_folder(tmp_path, {"train": SAMPLE_TABLE.select(["n"])[:2]})
    )
    new_df = spark.range(2, 4).selectExpr(
        "id AS n", "if(id = 2, 'train', 'test') AS split"
    )
    new_df.write.format(register(spark)).mode("append").save(folder)
    df = (
        spark.read.format("arrow_dataset")
        .options(split_column="split", place="place")
        .load(folder)
    )
    assert df.collect() == [
        (0, "train", 0),
        (1, "train", 1),
        (2, "train", 2),
        (3, "test", 0),
    ]
    with pytest.raises(Exception, match="don't have the columns"):
        write_dataset(new_df.withColumn("n", lit("text")), folder, append=True)
    assert read_splits_directly(tmp_path) == {"train": [0, 1, 2], "test": [3]}


def test_row_indices_order_files_without_shuffle_and_must_be_contiguous(
    spark, tmp_path
):
    df = spark.range(0, 900, 1, 3).selectExpr(
        "(id + 450) % 900 AS n", "n AS place", "'a/..' AS split"
    )
    assert write_dataset(df, tmp_path, place="place", splits=["none"]) == {
        "none": 0,
        "a/..": 900,
    }
    assert read_dataset(spark, tmp_path, "a/..").collect() == list(zip(range(900)))
    assert read_dataset(spark, tmp_path, "none").collect() == []
    with pytest.raises(Exception, match="skip or repeat 5"):
        write_dataset(df.filter("n != 5"), tmp_path, place="place")


def test_failed_overwrite_preserves_dataset_and_leaves_no_orphan_files(spark, tmp_path):
    df = spark.range(0, 30, 1, 3).selectExpr(
        "id AS n", "if(id % 2 = 0, 'train', 'test') AS split"
    )
    write_dataset(df, tmp_path)
    original_splits = read_splits_directly(tmp_path)
    original_files = set(tmp_path.rglob("*"))
    with pytest.raises(PySparkException, match="not in range"):
        write_dataset(
            df.withColumn("n", df.n * 9).coalesce(1),
            tmp_path,
            features={"n": arrow_type_to_feature(pa.uint8())},
        )
    assert (
        read_splits_directly(tmp_path) == original_splits
        and set(tmp_path.rglob("*")) == original_files
    )

    original_dataset = Dataset(spark, tmp_path)
    assert write_dataset(df.filter("n = 1"), tmp_path) == {"test": 1}
    assert original_dataset.read().count() == 30 and read_splits_directly(tmp_path) == {
        "test": [1]
    }


@pytest.mark.parametrize("documents_written", range(7))
def test_interrupted_commit_never_exposes_mixed_versions(
    tmp_path, monkeypatch, documents_written
):
    old = pa.table({"n": [1]})
    new = pa.table({"n": [2]})
    write_dataset_folder(tmp_path, {"train": old, "test": old})
    writer = DatasetWriter(
        str(tmp_path),
        {"n": arrow_type_to_feature(pa.int64())},
        "split",
        "",
        ["train", "test"],
        overwrite=True,
    )
    for split in ("train", "test"):
        with pa.ipc.new_stream(tmp_path / split / writer.prefix, new.schema) as stream:
            stream.write_table(new)
    messages = [
        DatasetCommitMessage(
            [
                (split, (0,), {"filename": writer.prefix, "num_rows": 1})
                for split in ("train", "test")
            ]
        )
    ]
    allowed_writes = iter(range(documents_written))
    original_replace = Snapshot._replace

    def replace_or_fail(*args):
        next(allowed_writes)
        original_replace(*args)

    monkeypatch.setattr(Snapshot, "_replace", replace_or_fail)
    try:
        writer.commit(messages)
    except StopIteration:
        writer.abort(messages)
    n = 2 if documents_written else 1
    assert scan_with_filters(tmp_path)[0] == [(n, "train"), (n, "test")]
    assert read_splits_directly(tmp_path) == (
        {} if 0 < documents_written < 6 else {"train": [n], "test": [n]}
    )


def test_snapshot_load_retries_after_concurrent_commit(tmp_path, monkeypatch):
    write_dataset_folder(tmp_path, {"train": SAMPLE_TABLE, "test": SAMPLE_TABLE})
    empty_snapshot = Snapshot(
        str(tmp_path),
        {split: {"features": {}, "files": []} for split in ("train", "test")},
    )
    original_loads, parsed_texts = json.loads, []

    def loads_with_concurrent_commit(text):
        parsed_texts.append(text)
        if len(parsed_texts) == 3:
            empty_snapshot.publish()
        return original_loads(text)

    monkeypatch.setattr(json, "loads", loads_with_concurrent_commit)
    assert Snapshot.load(str(tmp_path)) == empty_snapshot


def test_feature_conversion_supports_nested_types_and_rejects_maps():
    arrow_type = pa.struct(
        {
            "a": pa.list_(pa.float32()),
            "b": pa.decimal128(9, 2),
            "c": pa.timestamp("us", "UTC"),
        }
    )
    assert feature_to_arrow_type(arrow_type_to_feature(arrow_type)) == arrow_type
    assert feature_to_arrow_type(
        {"feature": arrow_type_to_feature(pa.uint8()), "length": 4, "_type": "Sequence"}
    ) == pa.list_(pa.uint8(), 4)
    with pytest.raises(ValueError, match="can't be stored"):
        arrow_type_to_feature(pa.map_(pa.string(), pa.int8()))
