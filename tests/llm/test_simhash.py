import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import xxhash

from shelfsignal.llm import queries
from shelfsignal.llm.simhash import drop_near_duplicates, near_duplicate_classes
from shelfsignal.llm.simhash.components import connected_components
from shelfsignal.llm.simhash.pivots import (
    choose_pivots,
    find_near_duplicate_pairs,
    find_candidate_pairs,
)
from shelfsignal.session import create_small_df
from tests.llm.corpus import EDGE_CASE_DOCUMENTS
from tests.support import get_executed_plan

UINT64_MASK = 2**64 - 1


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return components


def all_close_pairs(hashes, max_distance=2) -> set:
    return {
        frozenset(p)
        for p in combinations(hashes, 2)
        if ((p[0] ^ p[1]) & UINT64_MASK).bit_count() <= max_distance
    }


def expected_rows(docs) -> Counter:
    rows = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in docs]
    fingerprints = {fingerprint for _, fingerprint in rows}
    components = reference_components(fingerprints, all_close_pairs(fingerprints))

    def get_min_doc_id(fingerprint):
        return min(
            (
                doc_id
                for doc_id, other in rows
                if other in components[fingerprint] and doc_id is not None
            ),
            default=None,
        )

    return Counter(
        (doc_id, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for doc_id, fingerprint in rows
    )


def test_query_matches_brute_force(spark, corpus_dir, corpus):
    actual = Counter(
        map(tuple, queries.near_duplicate_classes(spark, corpus_dir).collect())
    )
    assert actual == expected_rows((doc["doc_id"], doc["text"]) for doc in corpus)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    actual = Counter(
        (i, f"{value & UINT64_MASK:016x}", c)
        for i, value, c in near_duplicate_classes(odd_docs).collect()
    )
    assert actual == expected_rows(EDGE_CASE_DOCUMENTS)
    assert near_duplicate_classes(no_docs).isEmpty()


def test_keeps_exactly_one_row_per_duplicate_class(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 4, 5, 5, None, -(2**63), 7, 8, 9]
    )


def test_dense_clusters_are_partitioned_without_losing_pairs(spark):
    rng, fingerprints = random.Random(0), set()
    for centre in (0, -1, rng.getrandbits(63)):
        for _ in range(150):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, 4))
            )
            fingerprints.add(((centre ^ flip_mask) + 2**63) % 2**64 - 2**63)
    fingerprints_df = create_small_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    pairs_df = find_near_duplicate_pairs(fingerprints_df, 2, 16, cell_size=40)
    assert set(map(frozenset, pairs_df.collect())) == all_close_pairs(fingerprints)
    assert not re.search("Cartesian|NestedLoop", get_executed_plan(pairs_df))


def test_pivots_prune_most_distant_pairs_without_false_negatives():
    fingerprints = np.random.default_rng(1).integers(2**64, size=400, dtype=np.uint64)
    fingerprints = np.concatenate(
        [fingerprints, fingerprints[:50] ^ np.uint64(0b10101)]
    )
    pairs = find_candidate_pairs(
        fingerprints, np.zeros(len(fingerprints), int), choose_pivots(32), 3
    )
    candidates = {
        frozenset(pair)
        for left, right in pairs
        for pair in zip(left.tolist(), right.tolist())
    }
    assert (
        all_close_pairs(fingerprints.tolist(), 3) <= candidates and len(candidates) < 55
    )


def test_connected_components_merges_chains_and_stars_across_tasks(spark):
    rng = random.Random(2)
    edges = [(node, node + 1) for node in range(150)] + [
        (1000, leaf) for leaf in range(1001, 1100)
    ]
    edges += [tuple(rng.sample(range(-200, -1), 2)) for _ in range(100)]
    roots = connected_components(
        create_small_df(spark, edges, "left long, right long"), links_per_task=60
    ).collect()
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert len(roots) == len(expected) and len({row.root for row in roots}) == len(
        set(expected.values())
    )
    assert all(row.root in expected[row.node] for row in roots)
