"""Format conversations for fine-tuning by concatenating token ids rather than text.

A turn is ``<|im_start|>role<|im_sep|>text<|im_end|>``. Roles and texts are encoded separately as ordinary text, and
special tokens are inserted as reserved ids, so content cannot inject a special token and no token crosses a loss
mask boundary. Control strings in content are also escaped, which keeps the decoded text unambiguous.
"""

import base64
import re
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    floor,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from shelfsignal.llm.arrays import lengths_to_offsets
from shelfsignal.llm.expressions import null_to_empty
from shelfsignal.llm.vocabularies import broadcast_cached_loader
from shelfsignal.operators.combining import union_all
from shelfsignal.operators.ordering import with_row_number
from shelfsignal.sources.scratch import materialize

MARKERS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
# Pre-tokenization pattern used by GPT-2-style byte-level BPE tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Encode text in chunks, split at word boundaries where possible, since a very long word would stall the encoder.
MAX_CHUNK_CHARS = 10_000
CHUNK_PATTERN = re.compile(
    rf".{{1,{MAX_CHUNK_CHARS}}}(?= \S|\Z)|.{{1,{MAX_CHUNK_CHARS}}}", re.DOTALL
)
ROLE_CACHE_SIZE = 64
SEGMENTS_PER_TURN, TEXT_SEGMENT = 5, 3

Turn = tuple[str, str]
ENCODED_SCHEMA = "input_ids array<int>, loss_mask array<boolean>"
DECODED_SCHEMA = "turns array<struct<role: string, text: string>>, loss_text string, formatted string"


@dataclass(frozen=True)
class ChatTemplate:
    """Tokenizer and loss mask settings. Special token ids follow the last id in the ``.tiktoken`` vocabulary.

    The loss covers the texts of ``loss_roles`` and, with ``loss_on_end``, their end tokens. A conversation with
    more than ``max_turns`` turns is split across multiple rows.
    """

    vocabulary_path: str
    split_pattern: str = SPLIT_PATTERN
    loss_roles: Collection[str] = ("assistant",)
    loss_on_end: bool = False
    max_turns: int = 1024


def escape(text: str) -> str:
    """Insert a backslash into every ``<|``. Already escaped sequences get one more, so escaping is reversible."""
    return re.sub(r"<(\\*+)\|", r"<\\\1|", text) if "|" in text else text


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*+)\|", r"<\1|", text) if "|" in text else text


class ChatCodec:
    """Encodes turns as token ids and a loss mask, and decodes them back."""

    def __init__(self, template: ChatTemplate, vocabulary: bytes):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocabulary.splitlines())
        }
        special_tokens = {
            marker: token_id
            for token_id, marker in enumerate(MARKERS, max(ranks.values()) + 1)
        }
        self.start_id, self.separator_id, self.end_id = special_tokens.values()
        self._template = template
        self._encoding = tiktoken.Encoding(
            "chat",
            pat_str=template.split_pattern,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        self._encode_role = lru_cache(ROLE_CACHE_SIZE)(self._encode)

    def _encode(self, content: str) -> list[int]:
        escaped = escape(content)
        encode = self._encoding.encode_ordinary
        if len(escaped) <= MAX_CHUNK_CHARS:
            return encode(escaped)
        return list(chain.from_iterable(map(encode, CHUNK_PATTERN.findall(escaped))))

    def assemble(self, turns: Sequence[Turn]) -> tuple[np.ndarray, np.ndarray]:
        """Encode the turns and return their token ids and per-token loss mask."""
        segments = []
        start = [self.start_id]
        separator = [self.separator_id]
        end = [self.end_id]
        for role, text in turns:
            segments += (
                start,
                self._encode_role(role),
                separator,
                self._encode(text),
                end,
            )
        offsets = lengths_to_offsets(np.fromiter(map(len, segments), np.int64))
        loss_turns = np.flatnonzero(
            [role in self._template.loss_roles for role, _ in turns]
        )
        loss_segments = loss_turns * SEGMENTS_PER_TURN + TEXT_SEGMENT
        mask_deltas = np.zeros(offsets[-1] + 1, np.int8)
        mask_deltas[offsets[loss_segments]] += 1
        mask_deltas[offsets[loss_segments + 1 + self._template.loss_on_end]] -= 1
        return (
            np.fromiter(chain.from_iterable(segments), np.int32),
            np.cumsum(mask_deltas[:-1]) > 0,
        )

    def read(self, ids: np.ndarray, mask: np.ndarray) -> dict:
        """Decode token ids and a loss mask into the fields of DECODED_SCHEMA."""
        id_list = ids.tolist()
        is_special = ids >= self.start_id

        def decode_span(start: int, end: int) -> str:
            return unescape(self._encoding.decode(id_list[start:end]))

        special_positions = (
            np.flatnonzero(is_special).reshape(-1, len(MARKERS)).tolist()
        )
        is_loss_text = np.concatenate([[False], mask & ~is_special, [False]])
        loss_spans = (
            np.flatnonzero(is_loss_text[1:] != is_loss_text[:-1])
            .reshape(-1, 2)
            .tolist()
        )
        return {
            "turns": [
                {"role": decode_span(start + 1, sep), "text": decode_span(sep + 1, end)}
                for start, sep, end in special_positions
            ],
            "loss_text": "".join(decode_span(start, end) for start, end in loss_spans),
            "formatted": self._encoding.decode(id_list),
        }


def _split_conversations(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add each turn's ``part`` and its conversation's ``n_parts``. Only long conversations need row numbers."""
    turn_counts = turns.groupBy(col("conv_id").alias("long_id")).count()
    long_convs = materialize(
        turn_counts.where(col("count") > max_turns), "long-conversations"
    )
    single_part_cols = {"part": lit(0).cast("long"), "n_parts": lit(1).cast("long")}
    if long_convs.isEmpty():
        return turns.withColumns(single_part_cols)
    is_long = col("conv_id").eqNullSafe(col("long_id"))
    long_turns = materialize(turns.join(long_convs, is_long), "long-conversation-turns")
    part_cols = {
        "part": floor(col("number") / max_turns),
        "n_parts": ceil(col("count") / max_turns),
    }
    split_turns = with_row_number(
        long_turns, ["place"], "number", key="conv_id"
    ).withColumns(part_cols)
    return union_all(
        turns.join(long_convs, is_long, "anti").withColumns(single_part_cols),
        split_turns.select(*turns.columns, *part_cols),
    )


def format_conversations(df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Encode ``df`` (conv_id, turn, role, text) into conv_id, part, n_parts, ``input_ids`` and ``loss_mask``.

    Every row is a turn, including duplicates. Turns are ordered by ``turn`` with nulls last, breaking ties by role
    and then by text hash. A null role or text is treated as empty, rows with a null conv_id form one conversation,
    and other columns are ignored. Concatenating a conversation's parts gives exactly its full token sequence.
    """
    role = null_to_empty("role").alias("role")
    text = null_to_empty("text").alias("text")
    sort_key = struct(
        col("turn").isNull().alias("is_last"),
        "turn",
        role,
        xxhash64(text).alias("text_hash"),
    )
    turns = _split_conversations(
        df.select("conv_id", sort_key.alias("place"), text), template.max_turns
    )
    sorted_turns = sort_array(collect_list(struct("place", "text"))).alias("turns")
    get_codec = broadcast_cached_loader(
        df.sparkSession, template.vocabulary_path, partial(ChatCodec, template)
    )

    def encode_batch(roles: pa.Array, texts: pa.Array) -> pa.Array:
        codec = get_codec()
        ids, masks = zip(
            *(
                codec.assemble(list(zip(r.as_py(), t.as_py())))
                for r, t in zip(roles, texts)
            )
        )
        return pa.StructArray.from_arrays(
            [pa.array(ids), pa.array(masks)], ["input_ids", "loss_mask"]
        )

    encoded = arrow_udf(encode_batch, ENCODED_SCHEMA)(
        col("turns.place.role"), col("turns.text")
    )
    parts = turns.groupBy("conv_id", "part", "n_parts").agg(sorted_turns)
    return parts.withColumn("assembled", encoded).select(
        "conv_id", "part", "n_parts", "assembled.*"
    )


def decode_conversations(formatted_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Decode the output of ``format_conversations`` to inspect the model's inputs and training targets.

    Returns conv_id, part, n_parts, the unescaped ``turns`` and ``loss_text``, and the ``formatted`` text.
    """
    get_codec = broadcast_cached_loader(
        formatted_df.sparkSession,
        template.vocabulary_path,
        partial(ChatCodec, template),
    )

    def iter_arrays(column: pa.Array) -> Iterator[np.ndarray]:
        return (row.values.to_numpy(zero_copy_only=False) for row in column)

    def decode_batch(ids: pa.Array, masks: pa.Array) -> pa.Array:
        turn_type = pa.struct({"role": pa.string(), "text": pa.string()})
        decoded_type = pa.struct(
            {
                "turns": pa.list_(turn_type),
                "loss_text": pa.string(),
                "formatted": pa.string(),
            }
        )
        return pa.array(
            list(map(get_codec().read, iter_arrays(ids), iter_arrays(masks))),
            decoded_type,
        )

    decoded_df = formatted_df.withColumn(
        "decoded", arrow_udf(decode_batch, DECODED_SCHEMA)("input_ids", "loss_mask")
    )
    return decoded_df.select("conv_id", "part", "n_parts", "decoded.*")
