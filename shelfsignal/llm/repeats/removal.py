"""Spark job that parses a corpus, builds a sharded suffix array and removes duplicate substrings.

1. Hash-partition documents into blocks of a few megabytes. This is the only shuffle of the text; three steps read it.
2. Parse each block and count triggers across the corpus. A trigger that occurs once cannot be part of a duplicate.
3. Shuffle the remaining phrases to shards by trigger. Phrases with a hot trigger are shuffled per window to avoid
   skew, so a line that appears in every document does not end up in a single task.
4. Build each shard's part of the suffix array and shuffle the duplicate spans back to their blocks.

Many records are packed into each row, and every step deduplicates its records locally before the shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod

from shelfsignal.functions.numbers import sum_or_zero
from shelfsignal.llm.arrays import (
    slice_by_size,
    batch_by_size,
    lengths_to_offsets,
    pack_by_target,
    concat_ranges,
    unpack_records,
    iter_utf8_bytes,
)
from shelfsignal.llm.expressions import null_to_empty
from shelfsignal.llm.repeats.parsing import Block, Parser
from shelfsignal.llm.repeats.suffixes import (
    SPAN_DTYPE,
    deduplicate_occurrences,
    merge_spans,
    find_duplicate_spans,
)

TRIGGER_COUNT_DTYPE = np.dtype([("trigger", "<u8"), ("block", "<i4"), ("count", "<i4")])
ROW_OVERHEAD_BYTES = 64
BLOCKS_PER_SHARD = 4
OCCURRENCE_BATCH_SIZE = 200_000
WINDOW_BATCH_SIZE = 400_000

PACKED_RECORDS_SCHEMA = "target int, records binary"
SHARD_INPUT_SCHEMA = pa.schema(
    {"target": pa.int32(), "records": pa.binary(), "spans": pa.binary()}
)
RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, length: long>>, kept binary"


@dataclass(frozen=True)
class RepeatSettings:
    """``min_bytes`` is the shortest duplicate to remove. The other settings tune partitioning, not results."""

    min_bytes: int = 100
    block_bytes: int = 4 << 20
    common_trigger_count: int = 1 << 14

    def __post_init__(self):
        if not 8 <= self.min_bytes <= 10_000:
            raise ValueError("min_bytes must lie between 8 and 10,000")


def _pack_records(records: np.ndarray, targets: np.ndarray) -> pa.Table:
    return pa.table(list(pack_by_target(records, targets)), ["target", "records"])


def _load_block(docs: pa.Table) -> tuple[pa.Array, Block]:
    """Return the doc_id column and the block, sorted so every step sees the same layout regardless of shuffle order."""
    docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    texts = list(iter_utf8_bytes(docs["text"]))
    doc_ids = docs["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
    offsets = lengths_to_offsets(np.fromiter(map(len, texts), np.int64))
    return docs["doc_id"], Block(
        docs["block"][0].as_py(),
        doc_ids,
        offsets,
        np.frombuffer(b"".join(texts), np.uint8),
    )


def _remove_spans(block: Block, spans: np.ndarray) -> dict[str, pa.Array]:
    """Return each document's size, removed spans and remaining bytes. Spans are split at document boundaries."""
    first, last = (
        np.searchsorted(block.offsets, pos, "right") - 1
        for pos in (spans["start"], spans["end"] - 1)
    )
    doc_idx = concat_ranges(first, last - first + 1)
    starts = np.maximum(
        np.repeat(spans["start"], last - first + 1), block.offsets[doc_idx]
    )
    ends = np.minimum(
        np.repeat(spans["end"], last - first + 1), block.offsets[doc_idx + 1]
    )
    doc_idx, starts, ends = (
        column[starts < ends] for column in (doc_idx, starts, ends)
    )

    removed_spans = pa.StructArray.from_arrays(
        [starts - block.offsets[doc_idx], ends - starts], ["start", "length"]
    )
    span_offsets = np.searchsorted(doc_idx, np.arange(len(block.offsets)))
    kept_offsets = block.offsets - lengths_to_offsets(ends - starts)[span_offsets]
    kept_bytes = b"".join(
        block.data[start:end]
        for start, end in zip([0, *ends], [*starts, len(block.data)])
    )
    return {
        "n_bytes": pa.array(np.diff(block.offsets)),
        "removed": pa.ListArray.from_arrays(
            pa.array(span_offsets, pa.int32()), removed_spans
        ),
        "kept": pa.array(
            [
                kept_bytes[start:end]
                for start, end in zip(kept_offsets, kept_offsets[1:])
            ],
            pa.binary(),
        ),
    }


@dataclass(frozen=True)
class _DedupTasks:
    """Executor-side steps that each process one block or shard."""

    parser: Parser
    n_shards: int
    common_count: int

    def list_triggers(self, docs: pa.Table) -> pa.Table:
        _, block = _load_block(docs)
        triggers = np.concatenate(
            [
                np.empty(0, np.uint64),
                *(phrases.trigger for phrases in self.parser.parse(block)),
            ]
        )
        triggers, counts = np.unique(triggers, return_counts=True)
        records = np.empty(len(triggers), TRIGGER_COUNT_DTYPE)
        records["trigger"], records["block"], records["count"] = (
            triggers,
            block.number,
            counts,
        )
        return _pack_records(records, triggers % self.n_shards)

    def total_triggers(self, partial_counts: pa.Table) -> pa.Table:
        """Return the corpus-wide counts of each block's repeated triggers, capped at ``common_count``."""
        records = unpack_records(partial_counts["records"], TRIGGER_COUNT_DTYPE)
        group_idx = np.unique(records["trigger"], return_inverse=True)[1]
        totals = np.bincount(group_idx, records["count"])[group_idx]
        repeated_triggers = records[totals > 1]
        repeated_triggers["count"] = np.minimum(totals[totals > 1], self.common_count)
        return _pack_records(repeated_triggers, repeated_triggers["block"])

    def _shared_phrases(
        self, block: Block, repeated_triggers: np.ndarray
    ) -> Iterator[np.ndarray]:
        triggers = np.sort(repeated_triggers["trigger"])
        contexts = self.parser.contexts(block)
        for phrases in self.parser.parse(block) if len(repeated_triggers) else ():
            is_repeated = (
                triggers[np.searchsorted(triggers, phrases.trigger) % len(triggers)]
                == phrases.trigger
            )
            yield self.parser.spell_out(phrases.where(is_repeated), block, contexts)

    def send_phrases(self, docs: pa.Table, total_counts: pa.Table) -> pa.Table:
        """Pack a block's occurrences by target shard, along with the duplicate spans already found locally."""
        _, block = _load_block(docs)
        repeated_triggers = unpack_records(total_counts["records"], TRIGGER_COUNT_DTYPE)
        hot_triggers = repeated_triggers["trigger"][
            repeated_triggers["count"] >= self.common_count
        ]
        packed_tables = [SHARD_INPUT_SCHEMA.empty_table()]
        local_spans = []
        for batch_group in batch_by_size(
            self._shared_phrases(block, repeated_triggers), OCCURRENCE_BATCH_SIZE
        ):
            occurrences, spans = deduplicate_occurrences(
                self.parser, np.concatenate(batch_group)
            )
            is_hot = np.isin(occurrences["route"], hot_triggers)
            occurrences = np.concatenate(
                [occurrences[~is_hot], self.parser.split_windows(occurrences[is_hot])]
            )
            packed_tables.append(
                _pack_records(occurrences, occurrences["route"] % self.n_shards)
            )
            local_spans.append(spans)
        spans = merge_spans(*local_spans)
        packed_tables.append(
            _pack_records(spans, spans["block"] % self.n_shards).rename_columns(
                ["target", "spans"]
            )
        )
        return pa.concat_tables(packed_tables, promote_options="default")

    def sort_shard(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Yield a shard's duplicate spans, deduplicating incrementally to keep only distinct occurrences in memory."""
        distinct = np.empty(0, self.parser.occurrence_type)
        for batch_group in batch_by_size(
            batches, OCCURRENCE_BATCH_SIZE * distinct.itemsize, lambda b: b.nbytes
        ):
            packed = pa.Table.from_batches(batch_group)
            combined = np.concatenate(
                [distinct, unpack_records(packed["records"], distinct.dtype)]
            )
            distinct, spans = deduplicate_occurrences(self.parser, combined)
            yield merge_spans(spans, unpack_records(packed["spans"], SPAN_DTYPE))

        distinct = distinct[np.argsort(distinct["route"])]
        _, starts, counts = np.unique(
            distinct["route"], return_index=True, return_counts=True
        )
        starts, counts = starts[counts > 1], counts[counts > 1]
        slices = slice_by_size(
            counts * (self.parser.longest_lead + 1), WINDOW_BATCH_SIZE
        )
        yield merge_spans(
            *(
                find_duplicate_spans(
                    self.parser, distinct[concat_ranges(starts[s], counts[s])]
                )
                for s in slices
            )
        )


def remove_repeats(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    Texts are compared as UTF-8 bytes. Matches are found in the original input and never cross document boundaries.
    Corpus order is by doc_id (nulls last), then by offset within the document. Rows that share a doc_id are ordered
    by text, so a duplicate row counts as a later occurrence. Null text is treated as empty.

    For each row of ``docs`` (doc_id, text), returns doc_id, ``n_bytes``, the maximal ``removed`` spans (start,
    length) and the ``kept`` bytes. ``kept`` is binary because a span may end inside a multi-byte character.
    """
    texts = docs.select(col("doc_id").cast("long"), null_to_empty("text").alias("text"))
    n_bytes = texts.agg(sum_or_zero(octet_length("text") + ROW_OVERHEAD_BYTES)).first()[
        0
    ]
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(n_bytes / settings.block_bytes), parallelism)
    n_shards = max(math.ceil(n_blocks / BLOCKS_PER_SHARD), parallelism)
    tasks = _DedupTasks(
        Parser(settings.min_bytes), n_shards, settings.common_trigger_count
    )

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for spans in tasks.sort_shard(batches):
            yield from _pack_records(spans, spans["block"]).to_batches()

    def remove_block_spans(block_docs: pa.Table, spans: pa.Table) -> pa.Table:
        doc_ids, block = _load_block(block_docs)
        return pa.table(
            {"doc_id": doc_ids}
            | _remove_spans(
                block, merge_spans(unpack_records(spans["records"], SPAN_DTYPE))
            )
        )

    blocks = texts.withColumn("block", pmod(F.hash("doc_id"), lit(n_blocks))).groupBy(
        "block"
    )
    triggers = blocks.applyInArrow(
        lambda rows: tasks.list_triggers(rows), PACKED_RECORDS_SCHEMA
    )
    totals = triggers.groupBy("target").applyInArrow(
        lambda rows: tasks.total_triggers(rows), PACKED_RECORDS_SCHEMA
    )
    phrases = blocks.cogroup(totals.groupBy("target")).applyInArrow(
        lambda rows, counts: tasks.send_phrases(rows, counts),
        f"{PACKED_RECORDS_SCHEMA}, spans binary",
    )
    spans = phrases.groupBy("target").applyInArrow(find_spans, PACKED_RECORDS_SCHEMA)
    return blocks.cogroup(spans.groupBy("target")).applyInArrow(
        remove_block_spans, RESULT_SCHEMA
    )
