"""Queries that ingest the delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession

from shelfsignal.plans import exports, ingestion
from shelfsignal.plans.incremental import ItemStatistics, StoredCatalogue
from shelfsignal.sources.csv_files import parse_texts
from shelfsignal.sources.scratch import scratch_path
from shelfsignal.sources.tables import read_table


def _load_records(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    records_df = parse_texts(read_table(spark, data_dir, "csv_files"), kind)
    return ingestion.write_records(records_df, scratch_path(spark, kind))


def load_books_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load book records as untrimmed strings, rejecting those with too many fields."""
    return _load_records(spark, data_dir, "books")


def load_ratings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed rating records, rejecting those with too many fields or malformed numbers."""
    return _load_records(spark, data_dir, "ratings")


def load_readers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed user records, rejecting those with too many fields or malformed numbers."""
    return _load_records(spark, data_dir, "users")


def csv_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's total, accepted and rejected record counts, with rejections broken down by reason."""
    return ingestion.build_load_report(read_table(spark, data_dir, "csv_files"))


def csv_files_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the deliveries as files, ingest them in delivery order, and write their feature table."""
    output_dir = scratch_path(spark, "deliveries")
    inputs = ingestion.import_deliveries(
        read_table(spark, data_dir, "csv_files"), output_dir
    )
    return exports.write_features(inputs, output_dir)


def merge_catalogue_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the catalogue table, merge the delivered book files into it, and return the updated table."""
    catalogue = StoredCatalogue(spark, scratch_path(spark, "catalogue"))
    catalogue.start_from(read_table(spark, data_dir, "books"))
    catalogue.merge(read_table(spark, data_dir, "csv_files"))
    return catalogue.table.read()


def upsert_item_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize per-book rating counts, upsert the delivered ratings, and refresh target encoding and popularity."""
    statistics = ItemStatistics(spark, scratch_path(spark, "item-statistics"))
    statistics.start_from(read_table(spark, data_dir, "ratings"))
    statistics.add(read_table(spark, data_dir, "csv_files"))
    return statistics.read()
