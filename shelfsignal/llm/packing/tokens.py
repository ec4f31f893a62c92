"""Tokenize documents into chunks that each fit a context window."""

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from shelfsignal.llm.arrays import batch_by_size, iter_utf8_bytes
from shelfsignal.llm.packing.encoder import TextEncoder
from shelfsignal.llm.vocabularies import broadcast_cached_loader

TEXT_BATCH_BYTES = 1 << 17

CHUNK_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "start", "length", "ids_crc32", "doc_tokens"], pa.int64())
    | {"ids": pa.binary()}
)


def _split_into_chunks(
    doc_id: int | None, ids: np.ndarray, window: int
) -> Iterator[tuple]:
    for start in range(0, len(ids), window):
        chunk = ids[start : start + window]
        yield doc_id, start, len(chunk), zlib.crc32(chunk.astype("<u4")), len(
            ids
        ), chunk.tobytes()


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_path: str, window: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the ids into full windows plus a remainder.

    Returns one row per chunk, with the columns of ``CHUNK_SCHEMA``.
    """
    get_encoder = broadcast_cached_loader(
        docs.sparkSession, tokenizer_path, TextEncoder
    )

    def iter_chunks(batch: pa.RecordBatch) -> Iterator[tuple]:
        encoder = get_encoder()
        doc_ids = iter(batch["doc_id"].to_pylist())
        end_token = np.array([end_id], encoder.id_type)
        for texts in batch_by_size(iter_utf8_bytes(batch["text"]), TEXT_BATCH_BYTES):
            for ids in encoder.encode(texts):
                yield from _split_into_chunks(
                    next(doc_ids), np.concatenate([ids, end_token]), window
                )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = chain.from_iterable(map(iter_chunks, batches))
        for rows in batch_by_size(
            chunks, 16 * TEXT_BATCH_BYTES, lambda chunk: len(chunk[-1])
        ):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=CHUNK_SCHEMA)

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize, from_arrow_schema(CHUNK_SCHEMA)
    )
