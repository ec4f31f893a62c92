"""Find feature interactions that explain a model's errors, even if each feature is uninformative or rare alone."""

from typing import NamedTuple

import numpy as np

from shelfsignal.llm.arrays import slice_by_size, lengths_to_offsets, concat_ranges
from shelfsignal.llm.toxicity.machine import SLICE_ENTRIES, SparseRows


class FeaturePair(NamedTuple):
    """A candidate interaction between two features.

    ``gain`` is the loss reduction from shifting predictions in the direction of ``sign`` for rows that contain both.
    """

    gain: float
    one: int
    other: int
    sign: float


def log_likelihood_ratio(
    n: np.ndarray, observed: np.ndarray, expected: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood ratio of ``observed`` versus ``expected`` positive labels among ``n`` rows."""
    class_counts = ((observed, expected), (n - observed, n - expected))
    return sum(
        count * np.log(np.maximum(count, 1e-9) / np.maximum(mean, 1e-9))
        for count, mean in class_counts
    )


def _compute_row_stats(labels: np.ndarray, losses: np.ndarray) -> np.ndarray:
    """Return each row's contribution to the three arguments of ``log_likelihood_ratio``."""
    return np.stack(
        [np.ones_like(labels), labels, np.abs(1 - labels - np.exp(-losses))]
    )


def compute_pair_gain(
    pair: FeaturePair,
    rows: SparseRows,
    n_features: int,
    labels: np.ndarray,
    losses: np.ndarray,
) -> float:
    """Recompute a candidate pair's gain from the current ``losses``."""
    match_counts = np.bincount(
        rows.only(np.array([pair.one, pair.other]), n_features).row,
        minlength=rows.n_rows,
    )
    return log_likelihood_ratio(
        *_compute_row_stats(labels, losses)[:, match_counts == 2].sum(axis=1)
    )


def _merge_duplicate_rows(
    rows: SparseRows, n_features: int, row_stats: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate rows. Return the entries' sorted row and feature ids, and ``row_stats`` summed over duplicates."""
    row_hashes = np.zeros(rows.n_rows, np.uint64)
    np.add.at(
        row_hashes, rows.row, np.random.PCG64(0).random_raw(n_features)[rows.feature]
    )
    _, first_rows, group_ids = np.unique(
        row_hashes, return_index=True, return_inverse=True
    )
    keep_mask = (first_rows[group_ids] == np.arange(rows.n_rows))[rows.row]
    row_ids = rows.row[keep_mask]
    feature_ids = rows.feature[keep_mask]
    row_stats = np.stack(
        [np.bincount(first_rows[group_ids], stat, rows.n_rows) for stat in row_stats]
    )
    return row_ids, feature_ids[np.lexsort((feature_ids, row_ids))], row_stats


def find_candidate_interactions(
    rows: SparseRows,
    n_features: int,
    labels: np.ndarray,
    losses: np.ndarray,
    min_gain: float,
) -> list[FeaturePair]:
    """Return each feature's best pair with a more frequent feature, if its gain exceeds ``min_gain``, best first.

    A pair's gain is bounded by the larger per-class loss of the rows that contain it. Features whose bound does not
    exceed ``min_gain`` are therefore pruned, and all pairs of the remaining features are counted exactly.
    """
    gain_bounds = np.maximum(
        *(
            rows.totals_by_feature(losses * (labels == label), n_features)
            for label in (0, 1)
        )
    )
    candidates = np.flatnonzero(gain_bounds > min_gain)
    counts = rows.totals_by_feature(np.ones_like(labels), n_features)
    candidates = candidates[np.argsort(-counts[candidates], kind="stable")]
    row_ids, feature_ids, row_stats = _merge_duplicate_rows(
        rows.only(candidates, n_features),
        len(candidates),
        _compute_row_stats(labels, losses),
    )
    row_starts = lengths_to_offsets(np.bincount(row_ids, minlength=rows.n_rows))
    entries_by_feature = np.argsort(feature_ids, kind="stable")
    feature_starts = lengths_to_offsets(np.bincount(feature_ids))

    pairs = []
    for feature in range(1, len(candidates)):
        entries = entries_by_feature[
            feature_starts[feature] : feature_starts[feature + 1]
        ]
        feature_rows = row_ids[entries]
        n_more_frequent = entries - row_starts[feature_rows]
        pair_stats = np.zeros((len(row_stats), feature))
        for chunk in slice_by_size(n_more_frequent, SLICE_ENTRIES):
            partners = feature_ids[
                concat_ranges(row_starts[feature_rows[chunk]], n_more_frequent[chunk])
            ].astype(np.intp)
            for total, stat in zip(pair_stats, row_stats):
                total += np.bincount(
                    partners,
                    np.repeat(stat[feature_rows[chunk]], n_more_frequent[chunk]),
                    feature,
                )
        cooccurring = np.flatnonzero(pair_stats[0])
        gains = log_likelihood_ratio(*pair_stats[:, cooccurring])
        if gains.max(initial=0) > min_gain:
            best_partner = cooccurring[gains.argmax()]
            _, observed, expected = pair_stats[:, best_partner]
            pairs.append(
                FeaturePair(
                    gains.max(),
                    candidates[feature],
                    candidates[best_partner],
                    np.sign(observed - expected),
                )
            )
    return sorted(pairs, reverse=True)
