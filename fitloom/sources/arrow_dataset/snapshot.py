"""Load and atomically publish the metadata of a dataset directory.

A root JSON file lists the splits. Each split directory has one JSON file listing its Arrow files and another
describing their schema. Multiple files can't be replaced atomically, so a commit first writes the entire new
snapshot to the root file with a single rename, then updates the per-split files. Until that finishes, the root file
lists no splits, so tools unaware of this protocol can't read a mix of versions either.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType

from fitloom.sources.arrow_dataset.features import Features, features_to_arrow_schema
from fitloom.sources.arrow_dataset.streams import find_byte_ranges

# Metadata file names defined by the dataset format.
SPLITS_FILE = "dataset_dict.json"
STATE_FILE = "state.json"
INFO_FILE = "dataset_info.json"

# Target number of bytes read per task.
TASK_BYTES = 128 * 2**20

# Every manifest entry has a ``filename``. Files written by this package also have ``num_rows``, ``num_bytes`` and
# column statistics in ``columns``. ``measure`` adds the current ``size``; ``index`` adds byte ranges as ``stretches``.
FileEntry = dict[str, Any]


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def split_dir_name(split: str) -> str:
    """Escape a split name for use as a directory name, preventing path traversal."""
    return quote(split, safe="").replace(".", "%2E") or "%"


@dataclass(frozen=True)
class Snapshot:
    """A dataset version. ``splits`` is a JSON-serializable map of split name to ``features`` and ``files``."""

    uri: str
    splits: dict[str, dict[str, Any]]

    @classmethod
    def load(cls, uri: str) -> Snapshot:
        """Load the current snapshot, retrying if a concurrent commit occurs between reads."""
        file_system, root = resolve_uri(uri)

        def read_json(*path_parts: str) -> Any:
            with file_system.open_input_stream("/".join([root, *path_parts])) as stream:
                return json.loads(stream.read())

        def read_split(folder: str) -> dict[str, Any]:
            return {
                "features": read_json(folder, INFO_FILE)["features"],
                "files": read_json(folder, STATE_FILE)["_data_files"],
            }

        while "pending" not in (root_metadata := read_json(SPLITS_FILE)):
            splits = {
                name: read_split(split_dir_name(name))
                for name in root_metadata["splits"]
            }
            if read_json(SPLITS_FILE) == root_metadata:
                return cls(uri, splits)
        return cls(uri, root_metadata["pending"])

    def publish(self) -> None:
        """Commit this snapshot as the dataset's current version."""
        version = uuid.uuid4().hex
        counts = {
            name: {"name": name, "num_examples": self.count(name)}
            for name in self.splits
        }
        manifests = {
            name: [_to_manifest_entry(file) for file in self.files(name)]
            for name in self.splits
        }
        pending = {
            name: {**split, "files": manifests[name]}
            for name, split in self.splits.items()
        }
        self._replace("", SPLITS_FILE, {"splits": [], "pending": pending})
        for name, split in self.splits.items():
            self._replace(
                split_dir_name(name),
                INFO_FILE,
                {"features": split["features"], "splits": counts},
            )
            self._replace(
                split_dir_name(name),
                STATE_FILE,
                _build_split_state(name, manifests[name], version),
            )
        self._replace(
            "", SPLITS_FILE, {"splits": list(self.splits), "version": version}
        )

    def files(self, split: str) -> list[FileEntry]:
        return self.splits[split]["files"]

    def count(self, split: str) -> int:
        """Return the row count of a split, which must have been indexed or written by this package."""
        return sum(file["num_rows"] for file in self.files(split))

    def features(self, splits: Sequence[str]) -> Features:
        """Return the features of the given splits, which must exist and have matching schemas."""
        if not splits or not set(splits) <= set(self.splits):
            raise ValueError(
                f"the dataset has no split {' or '.join(map(repr, splits))}, only {list(self.splits)}"
            )
        first, *others = (self.splits[split]["features"] for split in splits)
        if any(
            set(features_to_arrow_schema(other)) != set(features_to_arrow_schema(first))
            for other in others
        ):
            raise ValueError(f"the splits {list(splits)} differ in their columns")
        return first

    def schema(
        self, splits: Sequence[str], columns: Sequence[str] | None = None
    ) -> pa.Schema:
        """Return the stored Arrow schema for the given columns (all by default)."""
        features = self.features(splits)
        if unknown := [name for name in columns or () if name not in features]:
            raise ValueError(
                f"the dataset has no columns {unknown}, only {list(features)}"
            )
        return features_to_arrow_schema(
            {name: features[name] for name in columns or features}
        )

    def measure(self, splits: Sequence[str]) -> int:
        """Return the splits' size in bytes. Raise on missing files and drop stale stats if a file's size changed."""
        file_system, root = resolve_uri(self.uri)
        files = self._by_path(splits)
        unmeasured = [(path, file) for path, file in files if "size" not in file]
        file_infos = file_system.get_file_info(
            [f"{root}/{path}" for path, _ in unmeasured]
        )
        for (_, file), info in zip(unmeasured, file_infos):
            if info.type != FileType.File:
                raise FileNotFoundError(
                    f"the dataset lists {info.path}, which is missing"
                )
            file["size"] = info.size
            if file.get("num_bytes") != info.size:
                for stale_key in ("num_bytes", "num_rows", "columns"):
                    file.pop(stale_key, None)
        return sum(file["size"] for _, file in files)

    def index(
        self,
        splits: Sequence[str],
        task_bytes: int,
        mapper: Callable[..., Iterable] = map,
    ) -> None:
        """Divide the splits' files into byte ranges. ``mapper`` scans files that are large or have no row count."""
        self.measure(splits)
        files_to_scan = []
        for path, file in self._by_path(splits):
            if "num_rows" in file and file["size"] < 2 * task_bytes:
                file.setdefault("stretches", [[0, file["size"], file["num_rows"]]])
            elif "stretches" not in file:
                files_to_scan.append((path, file))
        if files_to_scan:
            paths, files = zip(*files_to_scan)
            for file, ranges in zip(
                files,
                mapper(partial(_find_file_byte_ranges, self.uri, task_bytes), paths),
            ):
                file.update(
                    stretches=ranges,
                    num_rows=sum(count for _, _, count in ranges),
                    num_bytes=file["size"],
                )

    def _by_path(self, splits: Sequence[str]) -> list[tuple[str, FileEntry]]:
        return [
            (f"{split_dir_name(split)}/{file['filename']}", file)
            for split in splits
            for file in self.files(split)
        ]

    def _replace(self, folder: str, name: str, content: Any) -> None:
        file_system, root = resolve_uri(self.uri)
        folder = f"{root}/{folder}".rstrip("/")
        file_system.create_dir(folder)
        with file_system.open_output_stream(
            temp_path := f"{folder}/.draft-{uuid.uuid4().hex}"
        ) as stream:
            stream.write(json.dumps(content, indent=2).encode())
        file_system.move(temp_path, f"{folder}/{name}")


def _find_file_byte_ranges(uri: str, stretch_bytes: int, path: str) -> list[list[int]]:
    file_system, root = resolve_uri(uri)
    with file_system.open_input_file(f"{root}/{path}") as file:
        try:
            return find_byte_ranges(file, stretch_bytes)
        except ValueError as error:
            raise ValueError(f"{root}/{path}: {error}") from None


def _to_manifest_entry(file: FileEntry) -> FileEntry:
    return {
        key: value for key, value in file.items() if key not in ("size", "stretches")
    }


def _build_split_state(
    split: str, files: list[FileEntry], version: str
) -> dict[str, Any]:
    """Build a split's ``state.json`` content, with defaults for the formatting fields that other tools require."""
    formatting = {
        "_format_columns": None,
        "_format_kwargs": {},
        "_format_type": None,
        "_output_all_columns": False,
    }
    return {
        "_data_files": files,
        "_fingerprint": version[:16],
        **formatting,
        "_split": split,
    }
