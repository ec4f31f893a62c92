"""Filesystem helpers for publishing outputs atomically.

Each output is written to a hidden staging path next to its destination and then renamed. Outputs are never
overwritten, so an interrupted job can be rerun safely. Object stores rename a directory file by file in arbitrary
order, so the success marker also records the expected size in bytes, and a smaller directory is rejected.
"""

import json
import logging
import posixpath
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"
SCHEMA_FILE = "_schema.json"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, as resolved by Spark."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in ``folder`` (empty if it is missing), skipping hidden entries such as staging paths."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob ``pattern``."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def describe_files(df: DataFrame) -> DataFrame:
    """Return the path, length and modification time of each input file of ``df``.

    The paths stay in the JVM because fetching them costs one Py4J call each.
    """
    spark = df.sparkSession
    files_jdf = (
        spark._jsparkSession.read().format("binaryFile").load(df._jdf.inputFiles())
    )
    return DataFrame(files_jdf, spark).drop("content")


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def make_session_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory under ``parent`` that is deleted when the application exits."""
    session_dir = posixpath.join(parent, f"shelfsignal-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, session_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return session_dir


@contextmanager
def temporary_path(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a unique path under ``parent`` and recursively delete it on exit."""
    path = posixpath.join(parent, f"{prefix}-{uuid.uuid4().hex}")
    try:
        yield path
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)


def _create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file as part of a staged output."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def _get_size_excluding_marker(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    marker = hadoop_path.suffix(f"/{SUCCESS_MARKER}")
    marker_bytes = fs.getFileStatus(marker).getLen() if fs.exists(marker) else 0
    return fs.getContentSummary(hadoop_path).getLength() - marker_bytes


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the staged file or directory ``draft`` to ``path``, which must not already exist."""
    fs, target = _get_fs_and_path(spark, path)
    if fs.exists(target):
        raise FileExistsError(f"{path} exists already, and outputs are never replaced")
    _, source = _get_fs_and_path(spark, draft)
    if fs.getFileStatus(source).isDirectory():
        _create_file(
            spark,
            f"{draft}/{SUCCESS_MARKER}",
            b"%d" % _get_size_excluding_marker(spark, draft),
        )
    if not fs.rename(source, target):
        raise OSError(f"could not rename {draft} to {path}")


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path and publish it to ``path`` if the block succeeds."""
    with temporary_path(
        spark, posixpath.dirname(path.rstrip("/")), "_draft"
    ) as staging_path:
        yield staging_path
        publish(spark, staging_path, path)


def is_published(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` is already published. Raise if it exists but is not a complete output."""
    if not exists(spark, folder):
        return False
    marker = f"{folder}/{SUCCESS_MARKER}"
    if not exists(spark, marker) or _get_size_excluding_marker(spark, folder) < int(
        read_bytes(spark, marker) or 0
    ):
        raise FileExistsError(f"{folder} exists, but is not a finished output")
    log.warning("Keeping %s, which an earlier attempt finished", folder)
    return True


def write_parquet(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``rows`` to a new directory, with Parquet options tuned to the schema."""
    # Positions and numeric IDs have high cardinality, so dictionary encoding only slows the write.
    id_cols = [
        name
        for name, dtype in rows.dtypes
        if dtype == "bigint" and name.endswith(("_pos", "_id", "_no"))
    ]
    options = {f"parquet.enable.dictionary#{name}": "false" for name in id_cols}
    if id_cols:
        # These values are mostly zero bytes, which Zstandard compresses better than Snappy even at its fastest level.
        options |= {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
    if "binary" in dict(rows.dtypes).values():
        # A single value can be megabytes, so do not buffer the default 100 rows before checking the page size.
        options["parquet.page.size.row.check.min"] = "1"
    rows.write.options(**options).partitionBy(*partition_by).parquet(path)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish ``rows`` as Parquet unless already published, and return the stored table."""
    return write_once(rows.sparkSession, lambda: rows, path, partition_by)


def write_once(
    spark: SparkSession,
    build: Callable[[], DataFrame],
    path: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Like ``write_table``, but call ``build`` only when needed, so reruns also skip any Spark jobs it triggers."""
    if not is_published(spark, path):
        rows = build()
        with publishing(spark, path) as staging_path:
            write_parquet(rows, staging_path, partition_by)
            _create_file(
                spark, f"{staging_path}/{SCHEMA_FILE}", rows.schema.json().encode()
            )
    return read_published_table(spark, path)


def read_published_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a published table with its original schema and column order, even if it is partitioned or empty."""
    schema = StructType.fromJson(json.loads(read_bytes(spark, f"{path}/{SCHEMA_FILE}")))
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def write_json_lines(rows: DataFrame, path: str) -> DataFrame:
    """Publish ``rows`` as JSON Lines unless already published, and return the stored table."""
    spark = rows.sparkSession
    if not is_published(spark, path):
        with publishing(spark, path) as staging_path:
            rows.write.json(staging_path)
    return spark.read.schema(rows.schema).json(path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Publish a small file."""
    with publishing(spark, path) as staging_path:
        _create_file(spark, staging_path, content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())
