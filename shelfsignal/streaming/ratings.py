"""Streaming jobs that incrementally update reader histories and target encodings as ratings arrive.

These jobs count every explicit rating. They do not join to readers or apply the train/test split.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.streaming import StreamingQuery

from shelfsignal.operators import encoding
from shelfsignal.operators.cleaning import label_explicit_ratings, clean_books
from shelfsignal.operators.history import extend_history, compute_final_states
from shelfsignal.sources import csv_files
from shelfsignal.sources.commits import AppendTable, KeyedTable
from shelfsignal.sources.landing import landed_file_id
from shelfsignal.sources.scratch import materialize
from shelfsignal.streaming import runner

FILES_PER_BATCH = 10_000


class RatingFileStream:
    """Ingests each ``<file_id>.csv`` once: explicit ratings go to ``table``, malformed records to ``rejects``."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        lineage_schema = "file_id long, record_no long"
        rating_schema = "user_id long, item_id string, rating double, label int"
        self.table = AppendTable(
            spark, f"{output}/ratings", f"{lineage_schema}, {rating_schema}"
        )
        self.rejects = AppendTable(
            spark,
            f"{output}/rejects",
            f"{lineage_schema}, record string, status string",
        )

    def start(self, landing_dir: str, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from the checkpoint if one exists.

        The stream only discovers new files. The CSV reader then parses them, so large files are split across tasks.
        """
        listing_schema = (
            "path string, modificationTime timestamp, length long, content binary"
        )
        reader = self.spark.readStream.format("binaryFile").schema(listing_schema)
        new_files_df = reader.load(
            landing_dir, maxFilesPerTrigger=FILES_PER_BATCH, pathGlobFilter="*.csv"
        )
        return runner.start(
            new_files_df.select("path", "length"),
            self.table,
            self._take_in,
            every=every,
        )

    def _take_in(self, batch_id: int, new_files_df: DataFrame) -> None:
        # Safe to collect: only the paths and sizes of at most FILES_PER_BATCH files.
        file_sizes = dict(new_files_df.collect())
        max_file_size = max(file_sizes.values(), default=0)
        records_df = csv_files.parse_files(
            self.spark, list(file_sizes), "ratings", landed_file_id, max_file_size
        )
        records_df = materialize(records_df, "records")
        self.rejects.commit(batch_id, csv_files.get_rejected_records(records_df))
        self.table.commit(
            batch_id, label_explicit_ratings(csv_files.accepted(records_df))
        )


class ReaderStateStream:
    """Maintains per-reader counts, smoothed like rate and last label in ``table``. Ratings may arrive out of order."""

    def __init__(self, spark: SparkSession, output: str):
        schema = "user_id long, n_rows long, n_liked long, like_rate double, prev_label double"
        self.table = KeyedTable(spark, output, schema, key=["user_id"])

    def start(self, ratings_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from the checkpoint if one exists."""
        states_df = compute_final_states(
            label_explicit_ratings(ratings_df), order=["rating_pos"]
        )
        return runner.start(states_df, self.table, mode="update", every=every)


class ReaderHistoryStream:
    """Appends each rating to ``table`` with its reader's history. Batches must arrive in ``rating_pos`` order.

    A per-key stateful function would send all ratings for a hot reader key through one task. State is stored in a
    table instead, and each batch is processed with running totals that split hot keys across tasks.
    """

    def __init__(self, spark: SparkSession, output: str):
        schema = "rating_pos long, user_id long, label int, n_before long, prev_label double, like_rate double"
        self.table = AppendTable(spark, f"{output}/history", schema)
        state_schema = "user_id long, n_rows long, n_liked long, prev_label double"
        self.states = KeyedTable(
            spark, f"{output}/states", state_schema, key=["user_id"]
        )

    def start(self, ratings_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from the checkpoint if one exists."""
        labelled_df = label_explicit_ratings(ratings_df).select(
            "rating_pos", "user_id", "label"
        )
        return runner.start(labelled_df, self.states, self._extend, every=every)

    def _extend(self, batch_id: int, batch_df: DataFrame) -> None:
        history_df, states_df = extend_history(
            materialize(batch_df, "ratings"),
            partial(self.states.lookup, before=batch_id),
        )
        self.table.commit(batch_id, history_df)
        self.states.commit(batch_id, states_df)


class EncodingStream:
    """Maintains label counts per author, publisher and book in ``table`` by joining ratings to static book data."""

    def __init__(self, books: DataFrame, output: str):
        self.books = clean_books(books).select(*encoding.TARGET_ENCODED_COLUMNS)
        schema = "column_name string, key_value string, n_rows long, n_liked long"
        self.table = KeyedTable(
            books.sparkSession, output, schema, key=["column_name", "key_value"]
        )

    def start(self, ratings_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from the checkpoint if one exists."""
        return runner.start(
            label_explicit_ratings(ratings_df).select("item_id", "label"),
            self.table,
            self._count,
            every=every,
        )

    def _count(self, batch_id: int, batch_df: DataFrame) -> None:
        # Pre-aggregate to one row per book so that bestsellers do not skew the join.
        book_counts_df = self.books.join(
            batch_df.groupBy("item_id").agg(*encoding.label_counts()), "item_id"
        )
        self.table.add(
            batch_id, materialize(encoding.roll_up_all(book_counts_df), "increments")
        )

    def encodings(self) -> DataFrame:
        """Return the counts with ``target_encoding``, computed on read because every rating changes the prior."""
        counts_df = self.table.read()
        prior = encoding.compute_prior(counts_df.where("column_name = 'publisher'"))
        smoothing = coalesce(
            *(
                when(col("column_name") == column, k)
                for column, k in encoding.SMOOTHING.items()
            )
        )
        like_rate = encoding.smoothed_like_rate(
            col("n_liked"), col("n_rows"), prior, smoothing
        )
        return counts_df.withColumn("target_encoding", like_rate)
