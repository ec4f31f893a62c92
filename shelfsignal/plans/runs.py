"""Run manifests that prevent reusing an output directory with different inputs or settings."""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from shelfsignal.operators.combining import union_all
from shelfsignal.sources import storage
from shelfsignal.sources.scratch import scratch_scope


def compute_fingerprint(dfs: Sequence[DataFrame]) -> str:
    """Hash the names, sizes and modification times of the DataFrames' input files without reading their contents."""
    files_df = storage.describe_files(union_all(*(df.select() for df in dfs))).coalesce(
        1
    )
    return (
        files_df.agg(F.hex(bit_xor(xxhash64(*files_df.columns)))).collect()[0][0]
        or "no files"
    )


@contextmanager
def run_in(
    output: str, job: str, inputs: Sequence[DataFrame], settings: object = None
) -> Iterator[None]:
    """Run a job that writes to ``output``, and remove its intermediate tables afterwards.

    A retry reuses the completed output of the first attempt, which is only safe with the same inputs and settings.
    The first attempt records them in a manifest, and a retry that doesn't match raises ``FileExistsError``.
    """
    spark = inputs[0].sparkSession
    manifest_path = f"{output}/_{job}.json"
    manifest = json.dumps(
        {"inputs": compute_fingerprint(inputs), "settings": repr(settings)}, indent=2
    ).encode()
    if not storage.exists(spark, manifest_path):
        storage.write_bytes(spark, manifest_path, manifest)
    elif storage.read_bytes(spark, manifest_path) != manifest:
        raise FileExistsError(
            f"{output} belongs to a run with other inputs or settings; use a new folder"
        )
    with scratch_scope(spark):
        yield
