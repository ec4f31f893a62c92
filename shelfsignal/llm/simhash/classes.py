"""Clustering of documents whose fingerprints are near duplicates, directly or transitively."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from shelfsignal.llm.simhash.components import connected_components
from shelfsignal.llm.simhash.fingerprints import simhash
from shelfsignal.llm.simhash.pivots import find_near_duplicate_pairs
from shelfsignal.llm.tables import to_keyed_rows, row_key
from shelfsignal.sources.scratch import materialize


@dataclass(frozen=True)
class SimHashSettings:
    """``shingle_words`` and ``max_distance`` define a near duplicate. The other settings only tune the search."""

    shingle_words: int = 3
    max_distance: int = 2
    n_pivots: int = 32
    cell_size: int = 2048

    def __post_init__(self):
        if min(self.shingle_words, self.n_pivots) < 1 or self.max_distance < 0:
            raise ValueError(
                "shingle_words and n_pivots must be positive, and max_distance must not be negative"
            )
        if self.cell_size < 2 ** (self.max_distance + 1):
            raise ValueError(
                "cells cannot be split into fewer than 2 ** (max_distance + 1) fingerprints"
            )


def _compute_fingerprints(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    fingerprint = simhash("text", settings.shingle_words).alias("fingerprint")
    return materialize(docs.select(row_key(), fingerprint), "fingerprints")


def _find_cluster_representatives(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``leader``, the row key of the first document in its cluster.

    Exact duplicates share a fingerprint, so any number of them enters the pair search as a single row.
    """
    sort_key = struct(col("key.doc_id").isNull().alias("lacks_id"), "key")
    distinct = fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    distinct = materialize(distinct, "distinct-fingerprints")
    edges = find_near_duplicate_pairs(
        distinct.select("fingerprint"),
        settings.max_distance,
        settings.n_pivots,
        settings.cell_size,
    )
    roots = connected_components(edges).toDF("fingerprint", "root")
    cluster_min_keys = (
        distinct.join(roots, "fingerprint")
        .groupBy("root")
        .agg(F.min("first").alias("class_first"))
    )
    joined = distinct.join(roots.join(cluster_min_keys, "root"), "fingerprint", "left")
    # Materialize so the join with the documents stays a plain join, where Spark can split a skewed fingerprint.
    return materialize(
        joined.select(
            "fingerprint", coalesce("class_first", "first")["key"].alias("leader")
        ),
        "leaders",
    )


def near_duplicate_classes(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return doc_id, ``fingerprint`` and ``component_id`` for each row of ``docs`` (doc_id, text).

    Fingerprints at most ``max_distance`` bits apart are connected. ``component_id`` is the smallest doc_id in the
    connected component, or null if all its ids are null. Null and blank texts have fingerprint 0 and are clustered
    like any other. Duplicate rows are preserved, and other columns are ignored.
    """
    fingerprints = _compute_fingerprints(docs, settings)
    clustered = fingerprints.join(
        _find_cluster_representatives(fingerprints, settings), "fingerprint"
    )
    return clustered.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the smallest doc_id (nulls last), with all its columns.

    The texts are shuffled once, in a join where Spark can split skewed partitions. Only representatives with
    duplicate rows also go through an aggregation, which first deduplicates them within each task.
    """
    fingerprints = _compute_fingerprints(docs, settings)
    kept_keys = (
        _find_cluster_representatives(fingerprints, settings)
        .select(col("leader").alias("key"))
        .distinct()
    )
    key_counts = materialize(
        fingerprints.groupBy("key").count().join(kept_keys, "key", "semi"), "kept-keys"
    )

    def filter_by_keys(keys: DataFrame) -> DataFrame:
        # Use a sort-merge join: the keys grow with the corpus, so they must not be broadcast.
        return to_keyed_rows(docs).join(keys.hint("merge"), "key", "semi")

    rows = filter_by_keys(key_counts.where(col("count") == 1))
    duplicate_keys = key_counts.where(col("count") > 1)
    if not duplicate_keys.isEmpty():
        rows = rows.union(filter_by_keys(duplicate_keys).dropDuplicates(["key"]))
    return rows.select("row.*")
