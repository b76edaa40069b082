"""Test jobs on externally written dataset folders with multiple shards, different schemas and no ID column."""

import hashlib
import json

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fitloom.operators.logistic import LogisticModel
from fitloom.plans import digits, timings
from fitloom.plans.digits.data import read_images
from fitloom.sources.models import ModelStore
from fitloom.sources.parquet_splits import read_parquet_splits
from tests.brute_force import encode, fit_ridge, add_bias_column
from tests.helpers import assert_rows_equal, read_json, sigmoid
from tests.made_up import encode_png


def write_dataset_folder(folder, splits: dict[str, pa.Table]):
    """Write each split as three Arrow shards, listed in reverse alphabetical order."""

    def to_feature(arrow_type):
        if pa.types.is_list(arrow_type):
            return {"feature": to_feature(arrow_type.value_type), "_type": "Sequence"}
        return {"dtype": str(arrow_type), "_type": "Value"}

    for split, table in splits.items():
        (folder / split).mkdir(parents=True)
        for shard, name in enumerate("cba"):
            with pa.ipc.new_stream(folder / split / name, table.schema) as writer:
                writer.write_table(
                    table[len(table) * shard // 3 : len(table) * (shard + 1) // 3],
                    max_chunksize=25,
                )
        features = {field.name: to_feature(field.type) for field in table.schema}
        (folder / split / "dataset_info.json").write_text(
            json.dumps({"features": features})
        )
        (folder / split / "state.json").write_text(
            json.dumps({"_data_files": [{"filename": n} for n in "cba"]})
        )
    (folder / "dataset_dict.json").write_text(json.dumps({"splits": list(splits)}))
    return folder


def test_timings_are_split_by_row_index_and_scored_with_saved_models(spark, tmp_path):
    rng = np.random.default_rng(1)
    raw = rng.integers(8, 33, size=(503, 14))
    times = np.exp(raw[:, 0] / 10 + rng.normal(size=503))
    times[[4, 490]] = [np.nan, 0.0]
    columns = {
        **{f"S{i}": values for i, values in enumerate(raw.T)},
        "ms": times,
        "__index_level_0__": range(503),
    }
    folder = write_dataset_folder(tmp_path / "dataset", {"train": pa.table(columns)})
    result = timings.timing_folder_train_evaluate(spark, folder, tmp_path, target="ms")

    valid_indices = np.flatnonzero(times > 0)
    x = (raw[valid_indices] - 8) / 24
    y = np.log(times[valid_indices])
    predictions = add_bias_column(x[450:]) @ fit_ridge(x[:450], y[:450], 10)
    is_slow = (y > predictions.mean()).astype(int)
    probs = sigmoid(
        add_bias_column(x)
        @ ModelStore(spark, tmp_path / "models")
        .load("slow_logistic", LogisticModel)
        .beta
    )
    assert np.abs((probs - is_slow)[:450] @ add_bias_column(x[:450])).max() < 1e-6
    assert_rows_equal(
        result,
        zip(
            valid_indices[450:],
            predictions,
            [predictions.mean()] * 51,
            is_slow[450:],
            probs[450:],
        ),
    )
    assert read_json(tmp_path / "measures.json")["accuracy"] == pytest.approx(
        ((probs > 0.5) == is_slow)[450:].mean()
    )
    assert read_json(tmp_path / "input_rows.json")["left_out"] == 2

    missing_column_folder = write_dataset_folder(
        tmp_path / "narrow", {"train": pa.table(columns).drop_columns("S3")}
    )
    with pytest.raises(ValueError, match="expected 14 settings"):
        timings.timing_folder_train_evaluate(spark, missing_column_folder, target="ms")


def test_parquet_shards_are_ordered_numerically_in_any_layout(spark, tmp_path):
    folder = tmp_path / "my download"
    numbers = pa.table({"n": range(4000)})
    files = {
        "train/9": numbers[:3000],
        "train/10": numbers[3000:],
        "split=a%2Fb/0": numbers[:1],
        "none/0": numbers[:0],
    }
    files |= {
        "dev-set-00001-of-00002": numbers[2:5],
        "dev-set-00000-of-00002": numbers[:2],
    }
    for name, table in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=500)
    (folder / "README.md").write_text("not a table")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 5000)
    try:
        df, splits = read_parquet_splits(spark, folder, "split", "place")
        sizes = {"a/b": 1, "dev-set": 5, "none": 0, "train": 4000}
        assert_rows_equal(
            df, [(n, split, n) for split, size in sizes.items() for n in range(size)]
        )
        assert splits == list(sizes) and df.rdd.getNumPartitions() > len(files)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_ingest_converts_download_to_readable_dataset_with_decoded_pixels(
    spark, tmp_path
):
    pixel_arrays = np.random.default_rng(3).integers(256, size=(3, 28, 28))
    valid = [
        (encode_png(pixels), pixels.ravel().tolist(), [pixels.tolist()])
        for pixels in pixel_arrays
    ]
    # Synthetic invalid images: missing, truncated or with the wrong dimensions.
    invalid = [
        (content, None, None)
        for content in (None, valid[0][0][:50], encode_png(np.zeros((32, 32), int)))
    ]
    splits = {"train": [*valid, *invalid, valid[0]], "test": valid[:1]}
    (tmp_path / "download").mkdir()
    for split, files in splits.items():
        images = [
            {"bytes": content, "path": f"{i}.png"}
            for i, (content, _, _) in enumerate(files)
        ]
        columns = {
            "scan": images,
            "label": [None, *range(1, len(files))],
            "place": ["kept"] * len(files),
        }
        table = pa.table(columns | {"label": pa.array(columns["label"], pa.int64())})
        pq.write_table(table, tmp_path / f"download/{split}-00000-of-00001.parquet")
    expected = [
        (
            split,
            i,
            i or None,
            f"{i}.png",
            content and hashlib.md5(content).hexdigest(),
            flat,
            grid,
        )
        for split, files in splits.items()
        for i, (content, flat, grid) in enumerate(files)
    ]

    folder = write_dataset_folder(
        tmp_path / "dataset", {"earlier": pa.table({"n": [1]})}
    )
    for source in (tmp_path / "download", folder):
        assert_rows_equal(
            digits.digit_folder_ingest(spark, source, folder, image_column="scan"),
            expected,
        )
    report = read_json(folder / "ingest_report.json")
    assert report == {
        "splits": {"test": 1, "train": 7},
        "images": 8,
        "without_pixels": 3,
    }
    assert (
        read_json(folder / "train/dataset_info.json")["splits"]["train"]["num_examples"]
        == 7
    )
    reader = pa.ipc.open_stream(
        folder
        / "test"
        / read_json(folder / "test/state.json")["_data_files"][0]["filename"]
    )
    assert reader.schema.names == ["scan", "label", "place", "image1D", "image2D"]
    assert reader.schema.types[3:] == [
        pa.list_(pa.uint8()),
        pa.list_(pa.list_(pa.list_(pa.uint8()))),
    ]
    expected_images = [
        (i + (split == "train"), split, label, flat)
        for split, i, label, _, _, flat, _ in expected
    ]
    assert_rows_equal(read_images(spark, folder), expected_images)
    assert read_images(spark, folder, "validation").collect() == []
    with pytest.raises(ValueError, match="no column 'image'"):
        digits.digit_folder_ingest(spark, folder)
