"""Generate small synthetic input tables that cover the edge cases real tables may contain."""

from __future__ import annotations

import math
import struct
import zlib
from datetime import UTC, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from fitloom.plans.flowers.preparation import MEASUREMENT_COLUMNS
from fitloom.plans.timings.data import SETTING_COLUMNS
from tests.brute_force import encode

NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
INT32_COLUMNS = {
    *SETTING_COLUMNS,
    *"target label batch_size t action trial pos_bin vel_bin next_pos_bin next_vel_bin".split(),
}
OTHER_TYPES = {
    **dict.fromkeys(["pos", "vel", "next_pos", "next_vel"], pa.float32()),
    "obs": pa.list_(pa.float32()),
    "pixels": pa.list_(pa.int16()),
    "shape": pa.list_(pa.int32()),
}
ADAM7 = [
    (0, 0, 8, 8),
    (0, 4, 8, 8),
    (4, 0, 8, 4),
    (0, 2, 4, 4),
    (2, 0, 4, 2),
    (0, 1, 2, 2),
    (1, 0, 2, 1),
]


def write_tables(data_dir: Path) -> Path:
    rng = np.random.default_rng(7)
    images = _digit_images(rng)
    tables = {
        "kernel_timings": _kernel_timings(rng),
        "flower_samples": _flower_samples(rng),
        "digit_images": images,
        "digit_scans": _simulate_delivery(rng, _digit_scans(rng), "scanned_at"),
        "model_tensors": _model_tensors(rng, images),
        "agent_runs": _agent_runs(),
        "transitions": _simulate_delivery(rng, _transitions(rng), "logged_at"),
        "car_steps": _simulate_delivery(rng, _car_steps(rng), "logged_at"),
        "pole_steps": _simulate_delivery(rng, _pole_steps(rng), "logged_at"),
        "run_metrics": _simulate_delivery(rng, _run_metrics(rng), "logged_at"),
        "saved_entries": _simulate_delivery(rng, _saved_entries(rng), "saved_at"),
        "decision_edges": _decision_edges(rng),
    }
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(rows), data_dir / f"{name}.parquet")
    return data_dir


def to_arrow_table(rows: list[dict]) -> pa.Table:
    types = {**dict.fromkeys(INT32_COLUMNS, pa.int32()), **OTHER_TYPES}
    return pa.table(
        {
            name: pa.array([row[name] for row in rows], types.get(name))
            for name in rows[0]
        }
    )


def encode_png_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def encode_png(
    image: np.ndarray, filters=(0,), interlace: bool = False, extra: bytes = b""
) -> bytes:
    """Encode a greyscale or RGB image as PNG pixel by pixel, cycling through ``filters`` by scanline."""
    scanlines = b""
    channels = 1 if image.ndim == 2 else 3
    for row_start, col_start, row_stride, col_stride in (
        ADAM7 if interlace else [(0, 0, 1, 1)]
    ):
        subimage = image[row_start::row_stride, col_start::col_stride].astype(int)
        padded = np.pad(
            subimage.reshape(len(subimage), -1), [(1, 0), (channels, 0)]
        ).tolist()
        for i, (prev_scanline, scanline) in enumerate(zip(padded, padded[1:])):
            filter_type = filters[i % len(filters)]
            filtered = []
            for x, a, b, c in zip(
                scanline[channels:], scanline, prev_scanline[channels:], prev_scanline
            ):
                paeth = min((a, b, c), key=lambda neighbour: abs(a + b - c - neighbour))
                filtered.append((x - (0, a, b, (a + b) // 2, paeth)[filter_type]) % 256)
            scanlines += bytes([filter_type, *filtered])
    header = struct.pack(
        ">IIBBBBB", image.shape[1], image.shape[0], 8, channels - 1, 0, 0, interlace
    )
    compressed = zlib.compress(scanlines)
    idat_chunks = encode_png_chunk(b"IDAT", compressed[:10]) + encode_png_chunk(
        b"IDAT", compressed[10:]
    )
    return (
        b"\x89PNG\r\n\x1a\n"
        + encode_png_chunk(b"IHDR", header)
        + extra
        + idat_chunks
        + encode_png_chunk(b"IEND", b"")
    )


def _inject_edge_cases(rng, rows: list[dict], **edge_cases: list) -> list[dict]:
    for column, values in edge_cases.items():
        for i, value in zip(
            rng.choice(len(rows), 2 * len(values), replace=False), 2 * values
        ):
            rows[i][column] = value
    return rows


def _simulate_delivery(rng, rows: list[dict], timestamp_column: str) -> list[dict]:
    """Add random timestamps within a three-week window, duplicate some rows (one heavily, for skew) and shuffle."""
    start = datetime(2030, 3, 1, tzinfo=UTC)
    rows = [
        {**row, timestamp_column: start + timedelta(hours=int(rng.integers(400)))}
        for row in rows
    ]
    rows += rows[::17] + [rows[3]] * (len(rows) // 3)
    return [rows[i] for i in rng.permutation(len(rows))]


def _kernel_timings(rng) -> list[dict]:
    levels = (
        [[16, 32, 64, 128]] * 2
        + [[16, 32]]
        + [[8, 16, 32]] * 4
        + [[2]]
        + [[1, 2, 4, 8]] * 2
        + [[0, 1]] * 4
    )
    rows = []
    for index in rng.permutation(700).tolist():
        row = {
            name: int(rng.choice(values))
            for name, values in zip(SETTING_COLUMNS, levels)
        }
        run_time = math.exp(
            3.8
            + row["mwg"] / 80
            - row["mdimc"] / 40
            + row["sa"] / 2
            + rng.normal(0, 0.4)
        )
        rows.append(
            {
                "timing_id": index**3 - 50,
                **row,
                "run_time": run_time,
                "index_level_0": index,
            }
        )
    rows += [{**row, "timing_id": 10**12 + i} for i, row in enumerate(rows[:9])]
    return _inject_edge_cases(
        rng,
        rows,
        mwg=[None],
        sb=[None],
        run_time=[*NON_FINITE_VALUES, 0.0, -1.0],
        index_level_0=[None],
    )


def _flower_samples(rng) -> list[dict]:
    class_means = np.array(
        [[5.0, 3.4, 1.5, 0.2], [5.9, 2.8, 4.3, 1.3], [6.6, 3.0, 5.6, 2.0]]
    )
    rows = [
        {
            "sample_id": 3 * i,
            **dict(zip(MEASUREMENT_COLUMNS, rng.normal(class_means[target], 0.25))),
            "target": target,
        }
        for i, target in enumerate(rng.integers(3, size=2803).tolist())
    ]
    return _inject_edge_cases(
        rng,
        rows,
        sepal_width=NON_FINITE_VALUES,
        petal_length=[None, 14.0],
        target=[None, 7, -1],
    )


def _draw_digit(rng, label: int) -> np.ndarray:
    rows, columns = np.indices((28, 28))
    blob_centres = np.random.default_rng(label).uniform(5, 23, (3, 2)) + rng.normal(
        0, 1.0, (3, 2)
    )
    intensity = sum(
        np.exp(-((rows - row) ** 2 + (columns - column) ** 2) / 14)
        for row, column in blob_centres
    )
    return np.clip(300 * intensity, 0, 255).astype(int)


def _digit_images(rng) -> list[dict]:
    rows = [
        {
            "image_id": 5 * i + 1 + i % 3,
            "split": "test" if i % 4 == 0 else "train",
            "label": label,
            "pixels": _draw_digit(rng, label).ravel().tolist(),
        }
        for i, label in enumerate(rng.integers(10, size=440).tolist())
    ]
    edge_case_pixels = [
        None,
        [],
        [3] * 700,
        [None] + [0] * 783,
        [0] * 784,
        [255] * 784,
        rows[1]["pixels"],
    ]
    return _inject_edge_cases(
        rng, rows, pixels=edge_case_pixels, label=[None, 42], split=["Test", "a/../b"]
    )


def _digit_scans(rng) -> list[dict]:
    files = [
        encode_png(_draw_digit(rng, i % 10), range(5), interlace=i % 7 == 0)
        for i in range(30)
    ]
    # Synthetic test files that are deliberately corrupt or unsupported.
    files += [
        None,
        b"",
        b"not a picture",
        files[0][:-20],
        encode_png(np.zeros((32, 32))),
        encode_png(np.ones((28, 28, 3))),
    ]
    return [
        {
            "scan_id": n,
            "split": ["train", "test"][n % 2],
            "label": n % 10 or None,
            "file_name": f"é{n}.png",
            "png": png,
        }
        for n, png in enumerate(files)
    ]


def _model_tensors(rng, images: list[dict]) -> list[dict]:
    def sample_tensors(scale: float, **shapes) -> dict[str, np.ndarray]:
        return {name: rng.normal(0, scale, shape) for name, shape in shapes.items()}

    def fit_gmm(embeddings: np.ndarray) -> dict[str, np.ndarray]:
        groups = [embeddings[labels == label] for label in range(10)]
        weights = np.array([len(group) for group in groups]) / sum(map(len, groups))
        return {
            "pi": weights,
            "means": [g.mean(axis=0) for g in groups],
            "covs": [np.cov(g.T) for g in groups],
        }

    valid_images = [
        row
        for row in images
        if row["pixels"] and len(row["pixels"]) == 784 and None not in row["pixels"]
    ]
    pixels = np.array([row["pixels"] for row in valid_images], float)
    labels = np.array([row["label"] for row in valid_images])
    pca = {
        "mean": pixels.mean(axis=0),
        "components": np.linalg.svd(pixels - pixels.mean(axis=0), False)[2][:6],
    }
    encoder = {
        **{
            "norm_mean": [30.0],
            "norm_var": [4000.0],
            "norm_weight": [1.1],
            "norm_bias": [0.2],
        },
        **sample_tensors(
            0.3,
            conv1_weight=(2, 1, 3, 3),
            conv1_bias=2,
            conv2_weight=(3, 2, 3, 3),
            conv2_bias=3,
        ),
        **sample_tensors(0.1, w1=(3 * 784, 8), b1=8, w2=(8, 2), b2=2),
    }
    models = {
        "runtime_linear": {**sample_tensors(0.3, weight=14), "bias": [4.2]},
        "runtime_linear_start": {**sample_tensors(1, weight=14), "bias": [0.0]},
        "slow_logistic": sample_tensors(1, beta=15),
        "slow_logistic_start": sample_tensors(1, beta=15),
        "flower_net": sample_tensors(1, w1=(4, 10), b1=10, w2=(10, 3), b2=3),
        "flower_net_start": sample_tensors(1, w1=(4, 10), b1=10, w2=(10, 3), b2=3),
        "pole_policy": sample_tensors(0.4, w1=(4, 24), b1=24, w2=(24, 2), b2=2),
        "digit_pca": pca,
        "digit_gmm": fit_gmm((pixels - pca["mean"]) @ pca["components"].T),
        "digit_encoder": encoder,
        "encoder_gmm": fit_gmm(encode(SimpleNamespace(**encoder), pixels)),
    }
    return [
        {
            "tensor_key": f"{model}/{name}",
            "model_name": model,
            "tensor_name": name,
            "shape": np.shape(tensor),
            "numbers": np.ravel(tensor),
        }
        for model, tensors in models.items()
        for name, tensor in tensors.items()
    ]


def _agent_runs() -> list[dict]:
    columns = "run_id agent discount exploration_prob initial_q batch_size first_seq run_name".split()
    runs = [
        (1, "tabular", 0.999, 0.2, 0.0, 1, 99_700, "long"),
        (2, "value-iteration", 0.9, 0.5, -5.0, 3, 999_900, None),
        (3, "tabular", 0.95, 0.2, 1.0, 2, 19_950, "long"),
        (4, "value-iteration", 0.99, 0.1, 0.0, 0, 1, ""),
        (5, "Tabular", 0.9, 0.2, 0.0, 1, 1, "misspelt"),
        (7, "tabular", 0.9, 0.3, -1.0, 1, 1, "without a log"),
    ]
    return [dict(zip(columns, run)) for run in runs]


def _episodes(rng, episodes_per_run: dict[int, int]):
    """Yield the fields common to all step logs, one dict per step. Run 6 has no matching row in ``agent_runs``."""
    for run_id, n_episodes in episodes_per_run.items():
        for episode in range(n_episodes):
            length = int(rng.integers(1, 18))
            terminates = bool(rng.random() < 0.6)
            for t in range(length):
                step_key = {
                    "run_id": run_id,
                    "episode_id": 3 * episode,
                    "t": t + 195 * (episode % 8 == 7),
                }
                yield {
                    **step_key,
                    "phase": "eval" if episode % 4 == 3 else "train",
                    "terminal": terminates and t == length - 1,
                }


def _transitions(rng) -> list[dict]:
    next_seq, rows, state = (
        {run["run_id"]: run["first_seq"] for run in _agent_runs()} | {6: 1},
        [],
        (8, 10),
    )
    for step in _episodes(rng, {1: 70, 2: 30, 3: 14, 4: 8, 5: 5, 6: 5}):
        next_state = (
            int(rng.integers(7, 11)) + 9 * step["terminal"],
            int(rng.integers(9, 12)),
        )
        rows.append(
            {
                **step,
                "seq": next_seq[step["run_id"]],
                **dict(
                    zip(
                        ["pos_bin", "vel_bin", "next_pos_bin", "next_vel_bin"],
                        state + next_state,
                    )
                ),
                "action": int(rng.integers(3)),
                "reward": -float(rng.random()),
            }
        )
        next_seq[step["run_id"]] += 1
        state = (8, 10) if step["terminal"] else next_state
    rows = [
        row for row in rows if (row["run_id"], row["seq"]) not in [(3, 20_020), (4, 1)]
    ]
    return _inject_edge_cases(
        rng,
        rows,
        action=[None, -1, 3],
        reward=NON_FINITE_VALUES,
        next_pos_bin=[None],
        phase=["Train"],
        t=[-1],
    )


def _car_steps(rng) -> list[dict]:
    rows = [
        {
            **step,
            **{
                f"{prefix}pos": float(rng.uniform(-0.7, -0.3))
                + step["terminal"] * bool(prefix)
                for prefix in ("", "next_")
            },
            **{
                f"{prefix}vel": float(rng.uniform(-0.01, 0.01))
                for prefix in ("", "next_")
            },
            "action": int(rng.integers(3)),
        }
        for step in _episodes(rng, {1: 40, 2: 12, 6: 9})
    ]
    return _inject_edge_cases(
        rng,
        rows,
        pos=[*NON_FINITE_VALUES, -1.2, 0.6],
        next_vel=[*NON_FINITE_VALUES, 0.07],
        action=[None, -1],
    )


def _pole_steps(rng) -> list[dict]:
    rows = [
        {
            **step,
            "obs": rng.normal(0, 1, 4).tolist(),
            "action": int(rng.integers(2)),
            "reward": 1.0,
        }
        for step in _episodes(rng, {1: 30, 2: 22, 3: 5, 4: 4, 6: 4})
    ]
    rows += [
        {**rows[0], "run_id": 5, "phase": "eval", "t": t, "terminal": False}
        for t in range(500)
    ]
    edge_case_obs = [
        None,
        [1.0],
        [0.0] * 5,
        [0.0, None, 0.0, 0.0],
        [math.nan] * 4,
        [math.inf, 0, 0, 0],
        [3e3, -2e3, 0, 1],
    ]
    return _inject_edge_cases(
        rng, rows, obs=edge_case_obs, action=[None, -1, 2], reward=NON_FINITE_VALUES
    )


def _run_metrics(rng) -> list[dict]:
    rows = [
        {
            "run_id": run_id,
            "step": step,
            "metric": metric,
            "reading": float(rng.normal()),
        }
        for run_id, steps in [
            (1, range(1, 260)),
            (1, range(200, 240)),
            (2, range(5, 400, 9)),
            (3, range(1, 4)),
        ]
        for step in steps
        for metric, sample_rate in [
            ("loss", 0.95),
            ("reward", 0.7),
            ("step_time", 0.9),
            ("lr", 0.1),
            ("Loss", 0.2),
        ]
        if rng.random() < sample_rate
    ]
    return _inject_edge_cases(rng, rows, reading=NON_FINITE_VALUES)


def _saved_entries(rng) -> list[dict]:
    states = [
        (position, velocity) for position in range(7, 11) for velocity in range(9, 12)
    ]
    # Synthetic malformed keys; the expressions in them must never be evaluated.
    malformed_keys = [
        "",
        "(8,10)",
        " 8, 10, 1",
        "08, 10, 1",
        "8, 10, 3",
        "(21, 0)",
        "(８, 9)",
        "8, 9, 1\n",
        "(4+4, 9)",
    ]
    malformed_keys += ["print('made up')", "(9999999999, 1)", "-1, 0, 0"]
    entries = []
    for run_id, trial in [(1, 1), (1, 3), (2, 1), (2, 2), (5, 1), (7, 2), (9, 1)]:
        valid_entries = {f"({p}, {v})": float(rng.integers(3)) for p, v in states}
        if run_id != 2:
            valid_entries = {
                f"{p}, {v}, {action}": float(rng.integers(-3, 2))
                for p, v in states
                for action in range(3)
            }
        checkpoint = {
            key: value for key, value in valid_entries.items() if rng.random() < 0.8
        } | dict.fromkeys(malformed_keys, 1.0)
        entries += [
            {
                "run_id": run_id,
                "trial": trial,
                "entry_key": key,
                "entry_value": checkpoint[key],
            }
            for key in checkpoint
        ]
    return _inject_edge_cases(
        rng, entries, entry_value=[*NON_FINITE_VALUES, 1.5, 3.0] * 3
    )


def _decision_edges(rng) -> list[dict]:
    edges = [
        (
            process_id,
            state,
            action,
            int(rng.integers(n_states + 2)),
            float(prob),
            float(rng.integers(-4, 4)) / 2,
        )
        for process_id, n_states in [(1, 40), (2, 6), (3, 1)]
        for state in range(1, n_states + 1)
        for action in range(int(rng.integers(1, 4)))
        for prob in rng.dirichlet([2, 2, 2])
    ]
    slow_converging_loop = [(4, 1, 0, 1, 1.0, 1.0)]
    divergent_loop = [(5, 1, 0, 1, 1.0, 1.0), (5, 1, 0, 1, 0.5, 1.0)]
    tied_actions = [
        (6, 1, action, None, 1.0, reward)
        for action, reward in enumerate([2.0, 2.0, 1.0])
    ]
    columns = "process_id state_id action next_state_id prob reward".split()
    rows = [dict(zip(columns, edge)) for edge in edges]
    rows = _inject_edge_cases(
        rng,
        rows,
        prob=[*NON_FINITE_VALUES, 1.5, -0.1],
        reward=NON_FINITE_VALUES,
        next_state_id=[None],
    )
    return (
        rows
        + rows[:20]
        + [
            dict(zip(columns, edge))
            for edge in slow_converging_loop + divergent_loop + tied_actions
        ]
    )
