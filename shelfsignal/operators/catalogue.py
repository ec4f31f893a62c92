"""The book catalogue used for title search."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from shelfsignal.operators import sizing
from shelfsignal.operators.combining import union_all
from shelfsignal.operators.ordering import first_per_key
from shelfsignal.sources.scratch import materialize

CATALOGUE_COLUMNS = ("item_id", "title", "author", "publisher")


def build_catalogue(books: DataFrame) -> DataFrame:
    """Deduplicate the raw export by ``item_id``, keeping the first row unchanged. Null IDs count as one key.

    For a large export, only the key hashes and then the rows with duplicate hashes are shuffled. Falls back to a
    full shuffle if there are too many duplicate hashes to broadcast.
    """
    books = books.select("item_pos", *CATALOGUE_COLUMNS)
    if (
        0
        <= sizing.broadcast_threshold(books.sparkSession)
        < sizing.estimate_size_bytes(books)
    ):
        hash_counts_df = books.groupBy(xxhash64("item_id").alias("_hash")).count()
        dup_hashes_df = materialize(
            hash_counts_df.where("count > 1").select("_hash"), "repeated-books"
        )
        if sizing.fits_broadcast(dup_hashes_df):
            join_cond = xxhash64("item_id") == col("_hash")
            unique_df, dups_df = (
                books.join(broadcast(dup_hashes_df), join_cond, how)
                for how in ("anti", "semi")
            )
            return union_all(
                unique_df, first_per_key(dups_df, ["item_id"], ["item_pos"])
            )
    return first_per_key(books, ["item_id"], ["item_pos"])
