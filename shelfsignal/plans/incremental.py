"""Tables updated incrementally from incoming files. Each step is idempotent and safe to retry after an interruption."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfsignal.operators import encoding
from shelfsignal.operators.catalogue import build_catalogue
from shelfsignal.operators.cleaning import label_explicit_ratings
from shelfsignal.operators.ordering import first_per_key
from shelfsignal.sources.commits import AppendTable, KeyedTable
from shelfsignal.sources.csv_files import accepted, parse_texts
from shelfsignal.sources.scratch import materialize, scratch_scope


class StoredCatalogue:
    """Append-only book catalogue that keeps the first record for each ``item_id``."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "item_id string, title string, author string, publisher string, file_id long, record_no long"
        self.table = AppendTable(spark, path, schema)

    def start_from(self, books: DataFrame) -> None:
        """Initialize the catalogue from the books export, with null ``file_id`` and ``record_no``."""
        null_lineage = dict.fromkeys(("file_id", "record_no"), lit(None).cast("long"))
        self.table.commit(
            0, build_catalogue(books.dropna(subset="item_id")).withColumns(null_lineage)
        )

    def merge(self, files: DataFrame) -> None:
        """Insert the first incoming record for each ``item_id`` that is not already in the catalogue."""
        incoming = accepted(parse_texts(files, "books")).dropna(subset="item_id")
        deduplicated = first_per_key(incoming, ["item_id"], ["file_id", "record_no"])
        self.table.commit(
            self.table.next_number(),
            deduplicated.join(self.table.read(), "item_id", "anti"),
        )


class ItemStatistics:
    """Running rating counts per book, used to derive target encoding and popularity without rescanning old ratings."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark,
            path,
            "item_id string, n_rows long, n_liked long, n_new long",
            key=["item_id"],
        )

    @staticmethod
    def _counts(ratings: DataFrame) -> DataFrame:
        return (
            label_explicit_ratings(ratings)
            .groupBy("item_id")
            .agg(*encoding.label_counts())
        )

    def start_from(self, ratings: DataFrame) -> None:
        """Initialize the counts from the ratings export."""
        self.table.commit(
            0, self._counts(ratings).withColumn("n_new", lit(0).cast("long"))
        )

    def add(self, files: DataFrame) -> None:
        """Increment the counts from rating files whose ``file_id`` has not been processed yet."""
        with scratch_scope(self.table.spark):
            new_files = files.where("file_kind = 'ratings'").join(
                self.table.applied_files(), "file_id", "anti"
            )
            counts = self._counts(
                accepted(parse_texts(new_files, "ratings"))
            ).withColumn("n_new", col("n_rows"))
            self.table.add(
                self.table.next_number(),
                materialize(counts, "increments"),
                files=new_files,
            )

    def read(self) -> DataFrame:
        """Return the current counts with the derived ``item_te`` and ``item_popularity`` columns."""
        counts = self.table.read()
        encoded = encoding.encoding_table(
            counts, "item_id", encoding.compute_prior(counts)
        )
        return encoding.with_popularity(encoded, encoding.most_rows(counts))
