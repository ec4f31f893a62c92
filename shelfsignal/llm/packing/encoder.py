"""Tokenize texts with a ``tokenizers`` file, caching token ids per word."""

import os
from collections.abc import Iterable, Sequence
from itertools import chain
from string import ascii_letters, punctuation

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer

from shelfsignal.functions.text import ASCII_SPACE
from shelfsignal.llm.arrays import lengths_to_offsets, concat_ranges

# The cache has 2 ** SLOT_BITS slots of about 50 bytes. Each holds one word shorter than KEY_BYTES bytes.
SLOT_BITS = 21
KEY_BYTES = 24
IDS_PER_SLOT = 11
LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]
PROBE_TEXT = f"It's 12 o'clock,\tNAÏVE  café\nthe end... i.e. {'a'.join(punctuation)}"

# Row n masks all but the first n bytes of a key with 0xFF, which never occurs in UTF-8.
_PADDING = np.triu(np.full((KEY_BYTES + 1, KEY_BYTES), 0xFF, np.uint8)).view(np.uint64)
_MULTIPLIERS = np.random.default_rng(0).integers(
    1 << 64, size=KEY_BYTES // 8, dtype=np.uint64
) | np.uint64(1)


def _build_byte_lookup(characters: Iterable[str]) -> np.ndarray:
    return np.isin(np.arange(256), list(map(ord, characters)))


def _map_letters_to_symbols(tokenizer: Tokenizer) -> dict[str, str]:
    """Map each Latin letter to its normalized, pre-tokenized form, if that form is a single pre-token."""
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return {}
    normalized = map(tokenizer.normalizer.normalize_str, LATIN_LETTERS)
    pre_tokenized = zip(
        LATIN_LETTERS, map(tokenizer.pre_tokenizer.pre_tokenize_str, normalized)
    )
    return {
        letter: pre_tokens[0][0]
        for letter, pre_tokens in pre_tokenized
        if len(pre_tokens) == 1
    }


class TextEncoder:
    """Caching encoder that produces exactly the same token ids as the underlying ``tokenizers`` file.

    Ids are little-endian integers: 16-bit if the vocabulary fits, otherwise 32-bit.

    If the tokenizer drops whitespace and splits letters from punctuation, a text's ids are the concatenated ids of
    its words. Only words missing from a fixed-size cache are then encoded, and letter-only words go directly to the
    tokenizer's model. A probe text checks this assumption; if it fails, texts are encoded whole without the cache.
    """

    def __init__(self, tokenizer_json: bytes):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_type = np.dtype(
            "<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        )

        symbols = _map_letters_to_symbols(self._tokenizer)
        self._letters = frozenset(symbols)
        self._to_symbols = str.maketrans(symbols)
        added_token_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._is_space = _build_byte_lookup(ASCII_SPACE)
        self._is_letter = _build_byte_lookup(ascii_letters)
        self._is_mark = _build_byte_lookup(set(punctuation) - set(added_token_chars))
        slot_dtype = [
            ("key", np.uint64, KEY_BYTES // 8),
            ("count", self.id_type),
            ("ids", self.id_type, IDS_PER_SLOT),
        ]
        self._cache = np.zeros(1 << SLOT_BITS, slot_dtype)
        if self.encode([PROBE_TEXT.encode()])[0].tolist() != self._encode_whole(
            PROBE_TEXT
        ):
            self._cache = None

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids of each UTF-8 text."""
        if self._cache is None:
            return [
                np.array(
                    self._encode_whole(text.decode(errors="replace")), self.id_type
                )
                for text in texts
            ]
        joined = b" ".join([b"", *texts, b" " * KEY_BYTES])
        starts, ends = self._find_words(np.frombuffer(joined, np.uint8))
        ids, counts = self._ids_of_words(joined, starts, ends)
        first_word_indices = np.searchsorted(
            starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        return np.split(ids, lengths_to_offsets(counts)[first_word_indices])[1:-1]

    def _encode_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _find_words(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of each word.

        ``data`` must begin and end with a space. Punctuation after a letter starts a new word.
        """
        is_space = self._is_space.take(data)
        punct_offsets = np.flatnonzero(self._is_mark.take(data))
        splits = punct_offsets[self._is_letter[data[punct_offsets - 1]]]
        bounds = np.sort(
            np.concatenate(
                [np.flatnonzero(is_space[1:] != is_space[:-1]) + 1, splits, splits]
            ),
            kind="stable",
        )
        return bounds[::2], bounds[1::2]

    def _encode_words(
        self, words: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode each distinct word once; return a flat id array and each input word's offset and token count."""
        word_to_index: dict[bytes, int] = {}
        inverse = np.array(
            [word_to_index.setdefault(word, len(word_to_index)) for word in words],
            np.int64,
        )
        tokenize = self._tokenizer.model.tokenize
        encoded = [
            (
                [token.id for token in tokenize(word.translate(self._to_symbols))]
                if self._letters.issuperset(word)
                else self._encode_whole(word)
            )
            for word in (
                word_bytes.decode(errors="replace") for word_bytes in word_to_index
            )
        ]
        counts = np.fromiter(map(len, encoded), np.int64)
        return (
            np.fromiter(chain.from_iterable(encoded), self.id_type),
            lengths_to_offsets(counts)[inverse],
            counts[inverse],
        )

    def _ids_of_words(
        self, text: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-word token counts. Caching a word evicts its slot's old entry."""
        fits_key = ends - starts < KEY_BYTES
        keys = sliding_window_view(np.frombuffer(text, np.uint8), KEY_BYTES)[
            starts
        ].view(np.uint64)
        keys |= _PADDING.take(ends - starts, axis=0, mode="clip")
        slots = (keys @ _MULTIPLIERS >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        cached = self._cache.take(slots)
        misses = np.flatnonzero(~fits_key | (cached["key"] != keys).any(axis=1))
        words = [
            text[start:end]
            for start, end in zip(starts[misses].tolist(), ends[misses].tolist())
        ]
        new_ids, new_offsets, new_counts = self._encode_words(words)

        cacheable = fits_key[misses] & (new_counts <= IDS_PER_SLOT)
        entries = np.empty(cacheable.sum(), self._cache.dtype)
        entries["key"], entries["count"] = (
            keys[misses[cacheable]],
            new_counts[cacheable],
        )
        entries["ids"] = sliding_window_view(
            np.pad(new_ids, (0, IDS_PER_SLOT)), IDS_PER_SLOT
        )[new_offsets[cacheable]]
        self._cache[slots[misses[cacheable]]] = entries

        offsets = len(new_ids) + IDS_PER_SLOT * np.arange(len(starts))
        counts = cached["count"].astype(np.int64)
        offsets[misses], counts[misses] = new_offsets, new_counts
        return (
            np.append(new_ids, cached["ids"]).take(concat_ranges(offsets, counts)),
            counts,
        )
