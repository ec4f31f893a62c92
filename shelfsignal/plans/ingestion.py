"""Jobs that ingest CSV files into tables."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from shelfsignal.operators.ordering import with_row_number
from shelfsignal.plans.runs import run_in
from shelfsignal.schema import ROW_KEY
from shelfsignal.session import run_concurrently
from shelfsignal.sources import csv_files, storage
from shelfsignal.sources.csv_layouts import LAYOUTS
from shelfsignal.sources.landing import land_files_by_kind, landed_file_id
from shelfsignal.sources.scratch import scratch_path
from shelfsignal.sources.tables import RatingInputs, read_inputs

# Default file names of the three exports, by kind.
EXPORT_NAMES = {
    "books": "Books.csv",
    "ratings": "Books-Ratings.csv",
    "users": "Users.csv",
}


def write_records(records: DataFrame, path: str) -> DataFrame:
    """Write parsed records in one pass, partitioned by status, and read back the accepted ones.

    Accepted records go to ``status=accepted``. Rejects are quarantined with their raw text, one partition per reason.
    """
    return csv_files.accepted(
        storage.write_table(records, path, partition_by=["status"])
    )


def load_files(
    spark: SparkSession,
    source: str,
    kind: str,
    path: str,
    identify: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Parse the files at ``source`` and write their records as ``write_records`` does, unless already written."""
    parse = partial(csv_files.parse_files, spark, source, kind, identify)
    return csv_files.accepted(
        storage.write_once(spark, parse, path, partition_by=["status"])
    )


def import_exports(
    spark: SparkSession,
    paths: Mapping[str, str],
    output: str,
    identify: Callable[[Column], Column] | None = None,
) -> RatingInputs:
    """Ingest CSV exports into the three input tables, written to ``output`` together with the rejected records.

    ``paths`` maps 'books', 'ratings' and 'users' to a file or directory. Accepted records get zero-based row numbers,
    ordered by file and then by position in the file. Files are ordered by path, or by ``identify(path)`` if given.
    """

    def load_with_row_numbers(kind: str, position_column: str) -> DataFrame:
        records = load_files(
            spark, paths[kind], kind, f"{output}/records/{kind}", identify
        )
        return with_row_number(records, ["file_id", "record_no"], position_column).drop(
            "file_id", "record_no"
        )

    load_tasks = (
        partial(
            storage.write_once,
            spark,
            partial(load_with_row_numbers, kind, position_column),
            f"{output}/{table}.parquet",
        )
        for kind, table, position_column in zip(
            EXPORT_NAMES, RatingInputs._fields, ROW_KEY
        )
    )
    with run_in(output, "import", [spark.read.text(list(paths.values()))]):
        return RatingInputs(*run_concurrently(spark, *load_tasks))


def import_deliveries(files: DataFrame, output: str) -> RatingInputs:
    """Land a DataFrame of incoming files in ``<output>/landed`` and ingest them, in order, into ``<output>/inputs``."""
    landing_dirs = land_files_by_kind(files, f"{output}/landed", list(LAYOUTS))
    return import_exports(
        files.sparkSession, landing_dirs, f"{output}/inputs", landed_file_id
    )


def open_inputs(
    spark: SparkSession, input_dir: str, import_to: str | None = None
) -> RatingInputs:
    """Read the Parquet input tables in ``input_dir``, falling back to ingesting its three CSV exports."""
    if storage.exists(spark, f"{input_dir}/ratings.parquet"):
        return read_inputs(spark, input_dir)
    paths = {kind: f"{input_dir}/{name}" for kind, name in EXPORT_NAMES.items()}
    return import_exports(spark, paths, import_to or scratch_path(spark, "imported"))


def build_load_report(files: DataFrame) -> DataFrame:
    """Count total, accepted and rejected records per incoming file. Files without records get zero counts.

    ``n_bad_number`` covers every rejection reason other than ``too_wide``, including unclosed quotes.
    """
    supported_files = files.where(col("file_kind").isin(*LAYOUTS))
    status_groups = {
        "n_accepted": ["accepted"],
        "n_too_wide": ["too_wide"],
        "n_bad_number": ["bad_number", "unclosed_quote"],
    }
    count_exprs = (
        count_if(col("status").isin(statuses)).alias(name)
        for name, statuses in status_groups.items()
    )
    counts = (
        csv_files.get_record_statuses(supported_files)
        .groupBy("file_id")
        .agg(count("*").alias("n_records"), *count_exprs)
    )
    return (
        supported_files.select("file_id", "file_kind")
        .join(counts, "file_id", "left")
        .fillna(0)
    )
