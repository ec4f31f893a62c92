"""Prefix-free parsing (Boucher et al., 2019), which splits bytes into phrases that end in trigger strings.

A phrase runs from just after the start of one trigger to the end of the next. Whether a string is a trigger depends
only on its bytes, so no phrase suffix that contains a whole trigger is a proper prefix of another.

The standard trigger condition (a rolling hash equal to 0 modulo p) does not bound phrase length. Here a string is a
trigger if its minimum rolling hash is at either end. Every match window therefore contains a trigger, at the same
offset in identical windows, so Spark can co-locate identical windows by shuffling on their first trigger.

A window belongs to the phrase that ends in its first trigger. Its *lead* is the number of bytes before that trigger.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelfsignal.llm.arrays import concat_ranges

TRIGGER_HASH_BYTES = 4
BATCH_BYTES = 1 << 18
# Fibonacci hashing: odd multipliers derived from the golden ratio spread nearby values across all bits.
SPREAD_32 = np.uint32(0x9E3779B1)
SPREAD_64 = np.uint64(0x9E3779B97F4A7C15)


class Block(NamedTuple):
    """Whole documents concatenated in corpus order. ``offsets`` holds each start offset, then the end offset."""

    number: int
    doc_ids: np.ndarray
    offsets: np.ndarray
    data: np.ndarray


class Phrases(NamedTuple):
    """Parsed phrases as columns: document index, offset and hash of the closing trigger, and window lead range."""

    document: np.ndarray
    at: np.ndarray
    trigger: np.ndarray
    min_lead: np.ndarray
    max_lead: np.ndarray

    def where(self, mask: np.ndarray) -> "Phrases":
        return Phrases(*(column[mask] for column in self))


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Hash each byte row to 64 bits, for partitioning and prefiltering only. Equality is checked on the bytes."""
    words = np.pad(rows, [(0, 0), (0, -rows.shape[1] % 8)]).view("<u8")
    hashes = np.zeros(len(rows), np.uint64)
    for column in words.T:
        hashes = (hashes ^ column) * SPREAD_64
        hashes ^= hashes >> np.uint64(32)
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


@dataclass(frozen=True)
class Parser:
    """Prefix-free parser for match windows of ``window`` bytes."""

    window: int

    @property
    def trigger_bytes(self) -> int:
        """The maximum trigger length that still guarantees a trigger in every window."""
        return (self.window + TRIGGER_HASH_BYTES + 1) // 2

    @property
    def longest_lead(self) -> int:
        return self.trigger_bytes - TRIGGER_HASH_BYTES - 1

    @property
    def occurrence_type(self) -> np.dtype:
        """The dtype of a phrase occurrence. ``bytes`` holds the phrase and the following bytes its windows cover.

        The trigger starts at column ``longest_lead``. Bytes not covered by any window are zeroed.
        """
        content = [
            ("min_lead", "<i2"),
            ("max_lead", "<i2"),
            ("bytes", "u1", self.longest_lead + self.window),
        ]
        return np.dtype(
            [
                ("route", "<u8"),
                ("doc_id", "<i8"),
                ("block", "<i4"),
                ("at", "<i8"),
                ("content", content),
            ]
        )

    def find_triggers(self, data: np.ndarray) -> np.ndarray:
        """Return the start offset of each trigger. ``data`` must be at least ``trigger_bytes`` long."""
        # Overlapping little-endian reads compute the base-256 rolling hash for all offsets at once.
        hashes = (
            np.ndarray(len(data) - TRIGGER_HASH_BYTES + 1, "<u4", data, strides=1)
            * SPREAD_32
        )
        last = self.trigger_bytes - TRIGGER_HASH_BYTES
        return np.flatnonzero(
            np.minimum(hashes[:-last], hashes[last:])
            == _sliding_minimum(hashes, last + 1)
        )

    def parse(self, block: Block) -> Iterator[Phrases]:
        """Parse the block in batches, yielding the phrases that have at least one window within their document."""
        previous_offset = -1
        for start in range(0, len(block.data) - self.trigger_bytes + 1, BATCH_BYTES):
            offsets = start + self.find_triggers(
                block.data[start : start + BATCH_BYTES + self.trigger_bytes - 1]
            )
            boundaries = np.append(previous_offset, offsets)
            previous_offset = boundaries[-1]
            doc_idx = np.searchsorted(block.offsets, offsets, "right") - 1
            max_lead = offsets - np.maximum(boundaries[:-1] + 1, block.offsets[doc_idx])
            min_lead = np.maximum(offsets + self.window - block.offsets[doc_idx + 1], 0)
            trigger_hashes = hash_rows(
                sliding_window_view(block.data, self.trigger_bytes)[offsets]
            )
            yield Phrases(doc_idx, offsets, trigger_hashes, min_lead, max_lead).where(
                min_lead <= max_lead
            )

    def contexts(self, block: Block) -> np.ndarray:
        """Return a sliding window view in which row ``i`` holds the bytes around a trigger at offset ``i``."""
        padded = np.pad(block.data, (self.longest_lead, self.window))
        return sliding_window_view(padded, self.longest_lead + self.window)

    def spell_out(
        self, phrases: Phrases, block: Block, contexts: np.ndarray
    ) -> np.ndarray:
        """Build an occurrence record for each phrase, using its trigger hash as the shuffle key (``route``)."""
        occurrences = np.empty(len(phrases.at), self.occurrence_type)
        occurrences["route"], occurrences["at"] = phrases.trigger, phrases.at
        occurrences["doc_id"], occurrences["block"] = (
            block.doc_ids[phrases.document],
            block.number,
        )
        occurrences["content"]["bytes"] = contexts[phrases.at]
        self._narrow(occurrences["content"], phrases.min_lead, phrases.max_lead)
        return occurrences

    def split_windows(self, occurrences: np.ndarray) -> np.ndarray:
        """Explode occurrences into one per window, keyed by content hash so only identical windows are grouped."""
        occurrence_idx, lead = enumerate_windows(occurrences["content"])
        windows = occurrences[occurrence_idx]
        self._narrow(windows["content"], lead, lead)
        windows["route"] = hash_rows(windows["content"]["bytes"])
        return windows

    def _narrow(
        self, content: np.ndarray, min_lead: np.ndarray, max_lead: np.ndarray
    ) -> None:
        content["min_lead"], content["max_lead"] = min_lead, max_lead
        relative_offsets = np.arange(-self.longest_lead, self.window, dtype=np.int16)
        start = -content["max_lead"][:, None]
        end = self.window - content["min_lead"][:, None]
        content["bytes"] *= (start <= relative_offsets) & (relative_offsets < end)


def enumerate_windows(content: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the occurrence index and lead of every window in the given occurrence contents."""
    counts = content["max_lead"].astype(np.int64) - content["min_lead"] + 1
    return np.repeat(np.arange(len(content)), counts), concat_ranges(
        content["min_lead"], counts
    )
