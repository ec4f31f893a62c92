"""Suffix sorting for a text, using the suffix arrays of its phrase dictionary and its parse.

A text suffix is a phrase suffix followed by a parse suffix. Phrase suffixes are prefix-free, so text suffixes can be
ordered by phrase suffix, with ties broken by parse suffix. Each distinct phrase is sorted only once, which makes
repetitive text cheap to process. Suffixes are compared only up to the match window length, because later bytes
cannot affect which windows are equal.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelfsignal.llm.arrays import lengths_to_offsets, concat_ranges
from shelfsignal.llm.repeats.parsing import Parser, enumerate_windows

SPAN_DTYPE = np.dtype([("block", "<i4"), ("start", "<i8"), ("end", "<i8")])


class SuffixArray(NamedTuple):
    """Windows in lexicographic order: occurrence index, lead, and whether each equals the previous window."""

    owner: np.ndarray
    lead: np.ndarray
    equals_previous: np.ndarray


def _as_strings(rows: np.ndarray) -> np.ndarray:
    """View each byte row as a fixed-width string that sorts lexicographically."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def _rank_suffixes(rows: np.ndarray) -> np.ndarray:
    """Return the inverse suffix array of suffixes given as byte rows. Equal suffixes share a rank."""
    return np.unique(_as_strings(rows), return_inverse=True)[1]


def _rank_phrase_suffixes(
    parser: Parser, phrases: np.ndarray, phrase_idx: np.ndarray, lead: np.ndarray
) -> np.ndarray:
    """Return the rank of each window's phrase suffix in the suffix array of the distinct ``phrases``."""
    _, first_idx, dictionary_idx = np.unique(
        _as_strings(phrases), return_index=True, return_inverse=True
    )
    dictionary = phrases[first_idx]
    width = phrases.shape[1]
    n_suffixes = np.zeros(len(dictionary), np.int64)
    np.maximum.at(n_suffixes, dictionary_idx[phrase_idx], lead + 1)
    entries = np.repeat(np.arange(len(dictionary)), n_suffixes)
    columns = parser.longest_lead - concat_ranges(np.zeros_like(n_suffixes), n_suffixes)
    suffixes = sliding_window_view(
        np.pad(dictionary, [(0, 0), (0, width)]), width, axis=1
    )[entries, columns]
    return _rank_suffixes(suffixes)[
        lengths_to_offsets(n_suffixes)[dictionary_idx[phrase_idx]] + lead
    ]


def sort_windows(parser: Parser, occurrences: np.ndarray) -> SuffixArray:
    """Sort windows by dictionary suffix rank, then parse suffix rank, and flag adjacent duplicates."""
    occurrence_idx, lead = enumerate_windows(occurrences["content"])
    phrases, tails = np.hsplit(
        occurrences["content"]["bytes"], [parser.longest_lead + parser.trigger_bytes]
    )
    dictionary_rank = _rank_phrase_suffixes(parser, phrases, occurrence_idx, lead)
    parse_rank = _rank_suffixes(tails)
    order = np.argsort(dictionary_rank * len(occurrences) + parse_rank[occurrence_idx])
    occurrence_idx = occurrence_idx[order]
    lead = lead[order]
    dictionary_rank = dictionary_rank[order]

    tie_idx = np.flatnonzero(dictionary_rank[1:] == dictionary_rank[:-1]) + 1
    mismatches = tails[occurrence_idx[tie_idx]] != tails[occurrence_idx[tie_idx - 1]]
    common_prefix_len = np.where(
        mismatches.any(axis=1), mismatches.argmax(axis=1), mismatches.shape[1]
    )
    equals_previous = np.zeros(len(order), bool)
    equals_previous[tie_idx] = (
        lead[tie_idx] + parser.trigger_bytes + common_prefix_len >= parser.window
    )
    return SuffixArray(occurrence_idx, lead, equals_previous)


def sort_by_corpus_position(occurrences: np.ndarray) -> np.ndarray:
    return occurrences[
        np.lexsort([occurrences["at"], occurrences["block"], occurrences["doc_id"]])
    ]


def merge_spans(*span_arrays: np.ndarray) -> np.ndarray:
    """Merge overlapping and adjacent spans, and return them ordered by block and start offset."""
    spans = np.concatenate([np.empty(0, SPAN_DTYPE), *span_arrays])
    spans = spans[np.lexsort([spans["start"], spans["block"]])]
    # Put the block number in the high bits so that a single running maximum works across all blocks.
    block_base = spans["block"].astype(np.int64) << 32
    max_end = np.maximum.accumulate(block_base + spans["end"])
    group_starts = np.flatnonzero(
        block_base + spans["start"] > np.append(-1, max_end)[:-1]
    )
    merged = spans[group_starts]
    merged["end"] = np.maximum.reduceat(spans["end"], group_starts)
    return merged


def _build_spans(
    blocks: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    spans = np.empty(len(blocks), SPAN_DTYPE)
    spans["block"], spans["start"], spans["end"] = blocks, starts, ends
    return merge_spans(spans)


def deduplicate_occurrences(
    parser: Parser, occurrences: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate by content, returning the first occurrences and the spans covering all windows of the duplicates.

    Safe to apply repeatedly, and to any subset of the occurrences, before suffix sorting.
    """
    occurrences = sort_by_corpus_position(occurrences)
    content = np.ascontiguousarray(occurrences["content"])
    first_idx = np.unique(content.view(f"S{content.itemsize}"), return_index=True)[1]
    duplicates = np.delete(occurrences, first_idx)
    start, last_start = (
        duplicates["at"] - duplicates["content"][field]
        for field in ("max_lead", "min_lead")
    )
    return occurrences[first_idx], _build_spans(
        duplicates["block"], start, last_start + parser.window
    )


def find_duplicate_spans(parser: Parser, occurrences: np.ndarray) -> np.ndarray:
    """Return the spans of all but the earliest window in each group of equal windows in the suffix array."""
    occurrences = sort_by_corpus_position(occurrences)
    occurrence_idx, lead, equals_previous = sort_windows(parser, occurrences)
    earliest_idx = np.minimum.reduceat(occurrence_idx, np.flatnonzero(~equals_previous))
    is_duplicate = occurrence_idx != earliest_idx[np.cumsum(~equals_previous) - 1]
    starts = occurrences["at"][occurrence_idx[is_duplicate]] - lead[is_duplicate]
    return _build_spans(
        occurrences["block"][occurrence_idx[is_duplicate]],
        starts,
        starts + parser.window,
    )
