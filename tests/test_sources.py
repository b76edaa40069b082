"""Tests for stored tables, model persistence, Arrow datasets, image decoding and the shared folder."""

import json
import struct
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from fitloom.model import ModelError
from fitloom.operators import partitioning
from fitloom.operators.linear import LinearModel
from fitloom.sources import stored
from fitloom.sources.arrow_dataset import read_dataset, write_dataset
from fitloom.sources.folders import Folder, get_shared_folder
from fitloom.sources.images import decode_grey_png
from fitloom.sources.models import ModelStore
from fitloom.sources.stored import StoredTable
from fitloom.sources.tables import create_local_dataframe
from tests.helpers import assert_rows_equal
from tests.made_up import to_arrow_table, encode_png_chunk, encode_png


def test_upserts_persist_across_compaction_and_reopening(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "PARTS_PER_MERGE", 2)
    expected = {}
    for version in range(7):
        expected[version % 3] = [(version % 3, version, i) for i in range(7 - version)]
        df = create_local_dataframe(
            spark, expected[version % 3], "key int, version int, place int"
        )
        StoredTable(Folder(spark, tmp_path), keys=["key"]).add(df, version=version)
    table = StoredTable(Folder(spark, tmp_path))
    assert_rows_equal(table.read(), [row for rows in expected.values() for row in rows])
    assert (len(table.paths), table.notes) == (3, {"version": 6})


@pytest.mark.parametrize("broadcast_rows", [0, 10])
def test_upsert_replaces_all_rows_for_skewed_and_null_keys(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(partitioning, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(partitioning, "ROWS_PER_SALT", 50)
    initial_rows = [(key, i) for key in (1, 2) for i in range(300)] + [(None, 0)]
    table = StoredTable(Folder(spark, tmp_path), keys=["key"])
    for rows in (initial_rows, [(1, -1), (None, -1)], [(3, 0)]):
        table.add(create_local_dataframe(spark, rows, "key int, place int"))
    matched_rows = [(1, -1), *initial_rows[300:600]]
    assert_rows_equal(table.read(), [*matched_rows, (3, 0), (None, -1)])
    assert_rows_equal(
        table.read(matching=create_local_dataframe(spark, [(1,), (2,)], "key int")),
        matched_rows,
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(Folder(spark, tmp_path)).replace(spark.range(3))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(
            spark.range(0, 9, 1, 3).selectExpr(
                "if(id < 8, id, raise_error('made-up failure')) AS id"
            )
        )
    with pytest.raises(ValueError, match="don't fit"):
        table.add(spark.range(3).toDF("other"))
    assert_rows_equal(
        StoredTable(Folder(spark, tmp_path)).add(spark.range(1)).read(),
        [(0,), (0,), (1,), (2,)],
    )


def test_rejects_concurrent_writer(spark, tmp_path):
    first_writer = StoredTable(Folder(spark, tmp_path))
    second_writer = StoredTable(Folder(spark, tmp_path))
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace(spark.range(2))


def test_models_round_trip_exactly_and_save_overwrites_by_name(spark, tmp_path):
    first = LinearModel.random(5, seed=1)
    second = LinearModel.random(3, seed=2)
    ModelStore(spark, tmp_path).save({"a": first, "b": first}).save(
        {"a": second}, {"note": [1, "two"]}
    )
    store = ModelStore(spark, tmp_path)
    model, config = store.load_with_config("a", LinearModel)
    assert (model.flatten().tolist(), config) == (
        second.flatten().tolist(),
        {"features": 3, "note": [1, "two"]},
    )
    assert store.load("b", LinearModel).flatten().tolist() == first.flatten().tolist()


@pytest.mark.parametrize(
    "tensors, complaint",
    [
        ([], "no model"),
        ([("weight", [2], [1.0, 2.0])], "has tensors"),
        (
            [("weight", [2], [1.0, 2.0]), ("bias", [1], [0.0]), ("bias", [1], [1.0])],
            "has tensors",
        ),
        ([("weight", [2], [1.0]), ("bias", [1], [0.0])], "1 numbers for shape"),
        ([("weight", [2, 1], [1.0, 2.0]), ("bias", [1], [0.0])], "has shape"),
        (
            [("weight", [3], [1.0, 2.0, 3.0]), ("bias", [1], [0.0])],
            "3 features, expected 2",
        ),
        ([("weight", [2], [1.0, None]), ("bias", [1], [0.0])], "not finite"),
    ],
)
def test_load_raises_on_missing_or_malformed_model(spark, tmp_path, tensors, complaint):
    rows = [("model", *tensor) for tensor in tensors] + [
        ("other", "weight", [1], [1.0])
    ]
    columns = ["model_name", "tensor_name", "shape", "numbers"]
    pq.write_table(
        to_arrow_table([dict(zip(columns, row)) for row in rows]),
        tmp_path / "tensors.parquet",
    )
    with pytest.raises(ModelError, match=complaint):
        ModelStore(spark, tmp_path / "tensors.parquet").load(
            "model", LinearModel, features=2
        )


def test_load_raises_on_missing_model_folder(spark, tmp_path):
    with pytest.raises(ModelError, match="no models"):
        ModelStore(spark, tmp_path / "absent").load("model", LinearModel)


def write_arrow(path, table):
    with pa.ipc.new_stream(path, table.schema) as writer:
        writer.write_table(table)


def test_read_dataset_reads_only_manifest_files_and_rejects_invalid_input(
    spark, tmp_path
):
    folder = tmp_path / "my data"
    df = spark.range(0, 20, 1, 3).selectExpr(
        "id", "float(id) AS x", "timestamp_seconds(id) AS at", "'a' AS split"
    )
    write_dataset(df, folder)
    assert write_dataset(df, folder) == {"a": 20}
    assert_rows_equal(read_dataset(spark, folder, "a"), df.drop("split").collect())
    with pytest.raises(ValueError, match="no split"):
        read_dataset(spark, folder, "A")
    with pytest.raises(ValueError, match="no columns"):
        read_dataset(spark, folder, "a", ["y"])
    state = json.loads((folder / "a/state.json").read_text())
    write_arrow(
        folder / "a" / state["_data_files"][0]["filename"], pa.table({"id": ["text"]})
    )
    with pytest.raises(PythonException, match="differs from the stored schema"):
        read_dataset(spark, folder, "a", ["id"]).collect()
    Folder(spark, folder / "a").write_json(
        "state.json", {"_data_files": [{"filename": "absent.arrow"}]}
    )
    with pytest.raises(FileNotFoundError):
        read_dataset(spark, folder, "a")


def test_reads_dataset_written_by_external_tool(spark, tmp_path):
    features = {
        "image": {"_type": "Image"},
        "label": {"names": ["no", "yes"], "_type": "ClassLabel"},
        "flat": {"feature": {"dtype": "uint8", "_type": "Value"}, "_type": "Sequence"},
    }
    Folder(spark, tmp_path).write_json("dataset_dict.json", {"splits": ["train"]})
    Folder(spark, tmp_path / "train").write_json(
        "dataset_info.json", {"features": features}
    )
    Folder(spark, tmp_path / "train").write_json(
        "state.json", {"_data_files": [{"filename": "only.arrow"}]}
    )
    columns = [
        [{"bytes": b"1", "path": "a"}],
        [1],
        pa.array([[0, 255]], pa.list_(pa.uint8())),
    ]
    write_arrow(tmp_path / "train/only.arrow", pa.table(columns, list(features)))
    assert read_dataset(spark, tmp_path, "train").collect() == [
        ((b"1", "a"), 1, [0, 255])
    ]


def test_png_decoding(spark):
    image = np.random.default_rng(0).integers(256, size=(28, 28))
    valid = [
        encode_png(image, [filter_type], interlace)
        for filter_type in range(5)
        for interlace in (False, True)
    ]
    valid.append(
        encode_png(image, extra=encode_png_chunk(b"tEXt", b"Comment\0" + b"x" * 40_000))
    )

    def build_png(scanlines: bytes, bit_depth: int = 8, size: int = 28) -> bytes:
        header = encode_png_chunk(
            b"IHDR", struct.pack(">IIBBBBB", size, size, bit_depth, 0, 0, 0, 0)
        )
        return (
            valid[0][:8]
            + header
            + encode_png_chunk(b"IDAT", zlib.compress(scanlines))
            + encode_png_chunk(b"IEND", b"")
        )

    # Synthetic files, deliberately corrupted for this test.
    corrupt = [
        valid[0][:-1],
        valid[0][:60],
        valid[0][:70] + b"??" + valid[0][72:],
        build_png(bytes(29 * 28), bit_depth=3),
    ]
    corrupt += [
        build_png(bytes(29 * 27)),
        build_png(bytes(10**6)),
        build_png(b"\x09" * 29 * 28),
    ]
    large_scanlines = (b"\x01" + b"\x09" * 3000) * 3000
    corrupt += [
        build_png(b"", size=20_000),
        build_png(large_scanlines[:-3001] + b"\x09" * 3001, size=3000),
    ]
    wrong_format = [
        build_png(bytes(57 * 28), bit_depth=16),
        build_png(large_scanlines, size=3000),
    ]
    png_df = create_local_dataframe(
        spark, zip([*valid, *corrupt, *wrong_format]), "png binary"
    )
    decoded = [
        tuple(row[0]) for row in png_df.select(decode_grey_png("png", 28)).collect()
    ]
    expected = [("ok", image.ravel().tolist())] * len(valid) + [
        ("unreadable", None)
    ] * len(corrupt)
    assert decoded == expected + [("wrong_format", None)] * 2


def test_shared_folder_uses_checkpoint_dir_and_is_required_on_cluster(spark):
    assert get_shared_folder(spark).path == spark.conf.get("spark.checkpoint.dir")
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
