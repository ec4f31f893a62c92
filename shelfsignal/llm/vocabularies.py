"""Locate tokenizer files, and cache the objects built from them in each Python worker."""

import os
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

from pyspark.sql import SparkSession

Built = TypeVar("Built")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_cached_loader(
    spark: SparkSession, path: str, build: Callable[[bytes], Built]
) -> Callable[[], Built]:
    """Return a loader for use in tasks that applies ``build`` to a vocabulary file and caches the result.

    The file is broadcast, so it only has to exist on the driver. Workers reuse broadcast values across tasks, so the
    result cached in the broadcast value is reused too.
    """
    broadcast = spark.sparkContext.broadcast({"file": Path(path).read_bytes()})

    def load() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value["file"])
        return broadcast.value["built"]

    return load
