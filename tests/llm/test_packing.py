import zlib
from collections import Counter
from itertools import groupby
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfsignal.llm.packing import (
    PackingSettings,
    assemble_sequences,
    encoder,
    pack_documents,
    sequences,
)
from shelfsignal.llm.packing.recipes import (
    choose_packing_strategies,
    enumerate_exact_strategies,
    non_negative_least_squares,
)
from shelfsignal.llm.queries import packing_layout
from shelfsignal.llm.settings import PACKING_TOKENIZER
from shelfsignal.llm.vocabularies import vocabulary_path
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents, make_text


@pytest.fixture(scope="module")
def path() -> str:
    return vocabulary_path(PACKING_TOKENIZER)


def check_packing(chunks, docs, tokenizer_path: str, window: int) -> float:
    """Assert that chunks cover every token once and are contiguous in each sequence. Return the mean fill ratio."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = Counter()
    for doc_id, text, *_ in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), window):
            chunk = ids[start : start + window]
            expected[doc_id, start, len(chunk), zlib.crc32(chunk), len(ids)] += 1
    assert Counter(tuple(chunk[:5]) for chunk in chunks) == expected

    sorted_chunks = sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset))
    fill_ratios = []
    for sequence_id, sequence_chunks in groupby(
        sorted_chunks, lambda chunk: chunk.sequence_id
    ):
        offsets, lengths = np.array(
            [(chunk.offset, chunk.length) for chunk in sequence_chunks]
        ).T
        assert (
            sequence_id == len(fill_ratios)
            and (offsets == lengths.cumsum() - lengths).all()
            and lengths.sum() <= window
        )
        fill_ratios.append(lengths.sum() / window)
    return np.mean(fill_ratios)


def test_packing_layout_covers_every_token_once_with_little_padding(
    spark, corpus_dir, corpus, path
):
    docs = [(doc["doc_id"], doc["text"]) for doc in corpus]
    assert (
        check_packing(packing_layout(spark, corpus_dir).collect(), docs, path, 2048)
        > 0.98
    )


def test_packs_edge_case_rows_and_empty_input(odd_docs, no_docs, path):
    check_packing(
        pack_documents(odd_docs, path, PackingSettings(window=300)).collect(),
        EDGE_CASE_DOCUMENTS,
        path,
        300,
    )
    assert pack_documents(no_docs, path).isEmpty()


def test_packs_and_assembles_skewed_lengths_with_range_partitioning(
    spark, path, monkeypatch
):
    monkeypatch.setattr(sequences, "SMALLEST_RANGE_ROWS", 20)
    texts = [make_text(3, 0)] * 150 + [
        make_text(1 + seed % 20, seed) for seed in range(150)
    ]
    packed_df = pack_documents(
        make_documents(spark, texts), path, PackingSettings(window=64)
    )
    chunks = packed_df.collect()
    assert check_packing(chunks, enumerate(texts), path, 64) > 0.9
    for sequence in assemble_sequences(packed_df, 64).collect():
        sequence_chunks = sorted(
            (c for c in chunks if c.sequence_id == sequence.sequence_id),
            key=lambda chunk: chunk.offset,
        )
        assert sequence.ids == b"".join(chunk.ids for chunk in sequence_chunks).ljust(
            128, b"\0"
        )
        assert list(zip(sequence.doc_ids, sequence.lengths)) == [
            (chunk.doc_id, chunk.length) for chunk in sequence_chunks
        ]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_cached_encoder_matches_tokenizer_despite_evictions(name, monkeypatch):
    monkeypatch.setattr(encoder, "SLOT_BITS", 4)
    tokenizer_json = Path(vocabulary_path(name)).read_bytes()
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    cached_encoder = encoder.TextEncoder(tokenizer_json)
    edge_cases = [
        " ",
        "\n",
        "\x0b",
        "\x1c",
        "\x85",
        "\xa0",
        "́",
        "'s",
        "ΟΣ",
        "İ",
        "<|endoftext|>",
        "word",
        "\0",
    ]
    edge_cases += [
        ".",
        "'",
        "<",
        "|",
        "Éß",
        "a" * 23,
        "0123456789",
        "".join(encoder.LATIN_LETTERS).replace("İ", ""),
    ]

    @settings(deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(edge_cases) | st.text(max_size=4)).map("".join)
        )
    )
    def check_ids_match(texts):
        actual = [
            ids.tolist()
            for ids in cached_encoder.encode([text.encode() for text in texts])
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    check_ids_match()


@pytest.mark.parametrize("seed", range(5))
def test_nnls_solution_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(3, size=(12, 30)).astype(float)
    target = rng.normal(3, 4, 12)
    solution = non_negative_least_squares(matrix, target)
    neg_gradient = (target - matrix @ solution) @ matrix
    assert (
        solution.min() >= 0
        and neg_gradient.max() < 1e-7
        and np.allclose(neg_gradient[solution > 0], 0)
    )


def test_nnls_finds_perfect_packing_where_greedy_fails():
    assert list(enumerate_exact_strategies([5, 4, 3, 2], 10, 3)) == [
        (5, 5),
        (5, 3, 2),
        (4, 4, 2),
        (4, 3, 3),
    ]
    assert choose_packing_strategies(
        {4: 10**9, 3: 2 * 10**9}, room=10, depth=3
    ) == [((4, 3, 3), 10**9)]


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 10**10)), st.integers(1, 4))
def test_strategies_allocate_exactly_one_slot_per_chunk(histogram, depth):
    slot_counts = Counter()
    for strategy, repeats in choose_packing_strategies(histogram, 32, depth):
        assert sum(strategy) <= 32 and repeats > 0
        slot_counts.update(
            {size: count * repeats for size, count in Counter(strategy).items()}
        )
    assert slot_counts == Counter(histogram)
