"""Locate tokenizer files and broadcast them to the executors."""

from __future__ import annotations

import os

from pyspark import Broadcast
from pyspark.sql import SparkSession

from touchledger.storage import Location

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path to ``name`` in ``directory``, which defaults to the local ``TOKENIZER_DIR``."""
    if directory is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise RuntimeError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return f"{directory or 'file://' + os.path.abspath(os.environ[TOKENIZER_DIR_ENV_VAR])}/{name}"


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a tokenizer file. Its size is independent of the corpus."""
    return spark.sparkContext.broadcast(Location(spark, path).require().read_text())
