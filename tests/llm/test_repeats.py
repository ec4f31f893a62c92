import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfsignal.llm.queries import repeated_passages
from shelfsignal.llm.repeats import RepeatSettings, remove_repeats
from shelfsignal.llm.repeats.parsing import Block, Parser
from shelfsignal.llm.repeats.suffixes import sort_windows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents, make_text


def deduplicate_brute_force(docs, window_size: int) -> Counter:
    """Return (doc_id, n_bytes, removed runs, kept bytes) per document, using a set of all previously seen windows."""
    seen, rows = set(), Counter()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, *_ in docs]
    for doc_id, data in sorted(
        encoded, key=lambda doc: (doc[0] is None, doc[0] or 0, doc[1])
    ):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                removal_mask[start : start + window_size] = b"x" * window_size
            seen.add(data[start : start + window_size])
        runs = tuple(
            (run.start(), len(run[0])) for run in re.finditer(b"x+", removal_mask)
        )
        rows[
            doc_id,
            len(data),
            runs,
            bytes(byte for byte, removed in zip(data, removal_mask) if not removed),
        ] += 1
    return rows


def collect_rows(df) -> Counter:
    return Counter(
        (row[0], row[1], tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in df.collect()
    )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.sampled_from([b"a", b"\0", b"\xff", b"abab", b"banana"]), min_size=30),
    st.integers(8, 25),
)
def test_builds_suffix_array_from_dictionary_and_parse(parts, window_size):
    data = b"".join(parts)
    parser = Parser(window_size)
    block = Block(
        0, np.array([0]), np.array([0, len(data)]), np.frombuffer(data, np.uint8)
    )
    occurrences = np.concatenate(
        [
            parser.spell_out(p, block, parser.contexts(block))
            for p in parser.parse(block)
        ]
    )
    occurrence_indices, offsets, equals_previous = sort_windows(parser, occurrences)
    starts = occurrences["at"][occurrence_indices] - offsets
    windows = [data[start : start + window_size] for start in starts]
    assert sorted(starts) == list(
        range(len(data) - window_size + 1)
    ) and windows == sorted(windows)
    assert equals_previous.tolist() == [
        previous == current for previous, current in zip([None, *windows], windows)
    ]


def test_query_matches_brute_force(spark, corpus_dir, corpus):
    expected = deduplicate_brute_force(
        [(doc["doc_id"], doc["text"]) for doc in corpus], 100
    )
    digests = [
        (i, n, n - len(kept), len(runs), hashlib.sha256(kept).hexdigest())
        for i, n, runs, kept in expected
    ]
    assert sorted(map(tuple, repeated_passages(spark, corpus_dir).collect())) == sorted(
        digests
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert collect_rows(remove_repeats(odd_docs)) == deduplicate_brute_force(
        EDGE_CASE_DOCUMENTS, 100
    )
    assert remove_repeats(no_docs).isEmpty()


def test_repeat_must_reach_min_length_within_one_document(spark):
    passage = "".join(random.Random(0).choices("abcdefgh", k=100))
    texts = [
        passage[:50],
        passage[50:],
        passage,
        f"1{passage[:99]}2",
        f"3{passage}4",
        "x" * 100,
        "y" * 101,
    ]
    removed = {
        row.doc_id: list(map(tuple, row.removed))
        for row in remove_repeats(make_documents(spark, texts)).collect()
    }
    assert removed == {0: [], 1: [], 2: [], 3: [], 4: [(1, 100)], 5: [], 6: [(1, 100)]}


@pytest.mark.parametrize(
    "how",
    [RepeatSettings(9), RepeatSettings(30, 2000, 3), RepeatSettings(100, 5000, 2)],
)
def test_result_is_independent_of_block_size_and_frequent_trigger_handling(spark, how):
    rng = random.Random(how.min_bytes)
    source_text = make_text(150, 0)

    def sample_excerpt() -> str:
        start = rng.randrange(len(source_text))
        return source_text[
            start : start + rng.randrange(3 * how.min_bytes)
        ] * rng.choice([1, 1, 1, 4])

    texts = [
        "".join(sample_excerpt() for _ in range(rng.randrange(5))) for _ in range(150)
    ]
    assert collect_rows(
        remove_repeats(make_documents(spark, texts), how)
    ) == deduplicate_brute_force(enumerate(texts), how.min_bytes)
