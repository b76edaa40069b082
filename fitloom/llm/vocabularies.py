"""Vocabulary files for pretrained tokenizers. The driver reads them and ships their contents to tasks."""

from __future__ import annotations

import os
from pathlib import Path

from fitloom.sources.folders import Location


def vocabulary_path(name: Location) -> Path:
    """Resolve a relative path against ``TOKENIZER_DIR``, if set. Absolute paths are returned unchanged."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), name)
