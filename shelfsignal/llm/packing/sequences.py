"""Pack the token chunks of a corpus into training sequences.

Only a length histogram is collected to the driver. Chunks are numbered within each size bucket, and that number and
the packing strategies determine a chunk's sequence, so no task has to bin-pack a list of chunks.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    lit,
    monotonically_increasing_id,
    octet_length,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from shelfsignal.llm.expressions import concat_bytes
from shelfsignal.llm.packing.recipes import PackingStrategy, choose_packing_strategies
from shelfsignal.llm.packing.tokens import tokenize_into_chunks
from shelfsignal.operators.ordering import with_running_totals
from shelfsignal.session import create_small_df
from shelfsignal.sources.scratch import materialize

SMALLEST_RANGE_ROWS = 500


@dataclass(frozen=True)
class PackingSettings:
    """Settings for packing sequences of at most ``window`` tokens, with ``end_id`` appended to every document.

    Lengths are rounded up into at most ``n_sizes`` size buckets, and fitted strategies combine at most ``depth``
    chunks. Finer buckets waste fewer tokens per chunk, but the strategy count grows as ``n_sizes ** (depth - 1)``.
    """

    window: int = 2048
    end_id: int = 1
    depth: int = 3
    n_sizes: int = 256

    def __post_init__(self):
        if min(self.window, self.depth, self.n_sizes) < 1:
            raise ValueError("window, depth and n_sizes must be positive")


def _iter_slots(
    strategies: Sequence[tuple[PackingStrategy, int]],
) -> Iterator[tuple[int, ...]]:
    """Yield the chunk number range and target sequences for each size in each strategy."""
    next_number, next_sequence = Counter(), 0
    for strategy, repeats in strategies:
        for size, count in Counter(strategy).items():
            yield size, next_number[size], next_number[
                size
            ] + count * repeats - 1, next_sequence, repeats
            next_number[size] += count * repeats
        next_sequence += repeats


def _plan_layout(chunks: DataFrame, settings: PackingSettings) -> DataFrame:
    """Return the ``piece_id``, ``sequence_id`` and ``offset`` of every chunk, without reading its token ids."""
    capacity = min(settings.n_sizes, settings.window)
    size = ceil(col("length") * capacity / settings.window).alias("size")
    bucketed = chunks.select(
        "piece_id",
        "length",
        size,
        xxhash64("doc_id", "start", "ids_crc32").alias("lot"),
    )
    histogram = dict(bucketed.groupBy("size").count().collect())
    strategies = choose_packing_strategies(histogram, capacity, settings.depth)

    # The bucket count bounds the number and length of the strategies, so the slot table is safe to broadcast.
    schema = "size long, first_number long, last_number long, first_sequence long, repeats long"
    slots = broadcast(
        create_small_df(chunks.sparkSession, _iter_slots(strategies), schema)
    )
    numbered = with_running_totals(
        bucketed,
        "size",
        ["lot", "piece_id"],
        {"number": lit(1)},
        n_rows=sum(histogram.values()),
        smallest_range=SMALLEST_RANGE_ROWS,
    )
    sequence_id = col("first_sequence") + (col("number") - col("first_number")) % col(
        "repeats"
    )
    end_offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(desc("size"), "number")
    )
    return (
        numbered.join(slots, "size")
        .where(col("number").between(col("first_number"), col("last_number")))
        .withColumn("sequence_id", sequence_id)
        .select("piece_id", "sequence_id", (end_offset - col("length")).alias("offset"))
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Tokenize every row of ``docs`` (doc_id, text) and assign each token to exactly one sequence.

    Only documents longer than the window are split, into full windows plus a remainder. A null text is treated as
    empty and yields only the end id. Duplicate rows are each packed, null doc_ids are preserved, and other columns
    are ignored.

    Returns one row per chunk: doc_id, ``start`` (token offset within the document), ``length``, ``ids_crc32`` (over
    little-endian 32-bit ids), ``doc_tokens``, ``sequence_id`` and ``offset`` (both contiguous from 0), and ``ids``
    as little-endian 16-bit integers, or 32-bit for a larger vocabulary.
    """
    chunks = tokenize_into_chunks(
        docs, tokenizer_path, settings.window, settings.end_id
    )
    # Generate piece_id in the task that writes it, so a retry cannot assign the same id to two chunks.
    chunks = materialize(
        chunks.withColumn("piece_id", monotonically_increasing_id()), "token-pieces"
    )
    packed = chunks.join(_plan_layout(chunks, settings), "piece_id")
    return packed.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def assemble_sequences(
    chunks: DataFrame, window: int = PackingSettings.window
) -> DataFrame:
    """Return one row per sequence: ``ids`` zero-padded to ``window``, and its chunks' ``doc_ids`` and ``lengths``.

    A trainer needs the lengths to mask attention across document boundaries.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    bytes_per_id = (octet_length(col("pieces")[0].ids) / col("pieces")[0].length).cast(
        "int"
    )
    ids = rpad(
        concat_bytes(col("pieces.ids")), window * bytes_per_id, lit(b"\0")
    ).alias("ids")
    doc_ids = col("pieces.doc_id").alias("doc_ids")
    lengths = col("pieces.length").alias("lengths")
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select("sequence_id", ids, doc_ids, lengths)
    )
