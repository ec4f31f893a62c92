"""Intermediate tables in the cluster's shared checkpoint directory.

Results that are read multiple times are materialized as Parquet. This truncates lineage, survives executor loss,
enables column pruning and gives the planner size statistics.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelfsignal.sources import storage

_session_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to the system temp directory in local mode only."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def _get_current_folder(spark: SparkSession) -> str:
    if scope_dir := _scope_folder.get():
        return scope_dir
    scratch_root = _get_scratch_root(spark)
    cache_key = (spark.sparkContext.applicationId, scratch_root)
    if cache_key not in _session_folders:
        _session_folders[cache_key] = storage.make_session_folder(spark, scratch_root)
    return _session_folders[cache_key]


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path that is cleaned up when the application or the enclosing ``scratch_scope`` exits."""
    return f"{_get_current_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables created in the block so they do not accumulate in long-running jobs."""
    with storage.temporary_path(
        spark, _get_current_folder(spark), "scope"
    ) as scope_dir:
        token = _scope_folder.set(scope_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(
    df: DataFrame,
    name: str,
    spark: SparkSession | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Eagerly write ``df`` to a scratch table and read it back using ``spark`` (by default, ``df``'s session)."""
    spark = spark or df.sparkSession
    path = scratch_path(spark, name)
    storage.write_parquet(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path)
