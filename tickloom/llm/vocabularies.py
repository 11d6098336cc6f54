"""Helpers for loading public tokenizer files."""

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 64 * 1024 * 1024


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    return str(Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name))


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file's bytes so that executors do not need access to the path."""
    file = Path(path)
    if file.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(
            f"{path} has more than {MAX_FILE_BYTES} bytes: is it a tokenizer file?"
        )
    return spark.sparkContext.broadcast(file.read_bytes())
