"""Write CSV files stored in a table to the landing directories read by file-based jobs."""

import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, regexp_extract

from shelfsignal.sources import storage


def _write_texts(files: DataFrame, landing_dir: str, name_col: Column) -> None:
    """Write each ``csv_text`` byte for byte to a file named by ``name_col`` in ``landing_dir``, unless it exists.

    Executors write the files directly because Spark's text sink would append a newline. Each file is staged and
    then renamed, so readers never see a partial file and task retries are idempotent.
    """
    uri = storage.resolve_uri(files.sparkSession, landing_dir).replace(
        "s3a://", "s3://", 1
    )

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for file_name, text in zip(batch["name"].to_pylist(), batch["csv_text"]):
                staging_path = f"{root}/_draft-{uuid.uuid4().hex}"
                path = f"{root}/{file_name}"
                if not fs.get_file_info(path).is_file:
                    with fs.open_output_stream(staging_path) as stream:
                        stream.write(text.as_buffer())
                    fs.move(staging_path, path)
            yield batch.select(["name"])

    written = files.select(name_col.alias("name"), "csv_text").mapInArrow(
        write_batches, "name string"
    )
    written.write.format("noop").mode("append").save()


def land_files(files: DataFrame, landing_dir: str) -> None:
    """Write each file to ``<landing_dir>/<file_id>.csv``."""
    storage.make_folder(files.sparkSession, landing_dir)
    _write_texts(files, landing_dir, format_string("%d.csv", "file_id"))


def land_files_by_kind(
    files: DataFrame, landing_dir: str, kinds: Sequence[str]
) -> dict[str, str]:
    """Write files of the given kinds to ``<landing_dir>/<file_kind>/<file_id>.csv``; return each kind's directory."""
    dirs_by_kind = {kind: f"{landing_dir}/{kind}" for kind in kinds}
    for path in dirs_by_kind.values():
        storage.make_folder(files.sparkSession, path)
    selected_files = files.where(col("file_kind").isin(*kinds))
    _write_texts(
        selected_files, landing_dir, format_string("%s/%d.csv", "file_kind", "file_id")
    )
    return dirs_by_kind


def landed_file_id(path: Column) -> Column:
    """Extract the numeric file ID from the path of a landed file."""
    return regexp_extract(path, r"/(-?[0-9]+)\.csv\z", 1).cast("long")
