import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfsignal.llm.queries import toxicity_scores
from shelfsignal.llm.toxicity import ToxicitySettings, drop_toxic, fit_toxicity
from shelfsignal.llm.toxicity.machine import FactorizationMachine, SparseRows
from shelfsignal.session import create_small_df
from tests.llm.corpus import make_documents, make_text

LABEL_SCHEMA = "doc_id long, toxic int"
ROWS = SparseRows(
    3,
    np.array([0, 0, 0, 2, 2]),
    np.array([0, 1, 3, 1, 2]),
    np.array([1, 0.5, 2, 1, 0.3]),
)


def test_factorization_machine_matches_pairwise_sum_and_numerical_gradient():
    parameters = np.random.default_rng(0).normal(size=(3, 4))
    labels = np.array([1, 0, 1])
    model = FactorizationMachine(0.2, parameters)
    scaled = parameters[:, [0, 1, 3]] * [1, 0.5, 2]
    logit = (
        0.2
        + scaled[0].sum()
        + sum(left @ right for left, right in combinations(scaled[1:].T, 2))
    )
    assert model.probabilities(ROWS)[:2] == pytest.approx(
        1 / (1 + np.exp([-logit, -0.2]))
    )

    def log_loss(perturbed: np.ndarray) -> float:
        return -np.log(
            np.abs(
                1 - labels - FactorizationMachine(0.2, perturbed).probabilities(ROWS)
            )
        ).mean()

    deltas = 1e-6 * np.eye(parameters.size).reshape(-1, *parameters.shape)
    numerical_gradient = [
        (log_loss(parameters + delta) - log_loss(parameters - delta)) / 2e-6
        for delta in deltas
    ]
    assert model.gradient(ROWS, labels)[1].ravel() == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_learns_word_interactions_that_a_linear_model_cannot(spark):
    # Synthetic abuse of fictional groups: each word is toxic with one group and harmless with the other (XOR).
    pair_labels = {
        ("slimy", "glorps"): 1,
        ("dusty", "zibbs"): 1,
        ("slimy", "zibbs"): 0,
        ("dusty", "glorps"): 0,
    }
    samples = random.Random(0).choices(list(pair_labels), k=800)
    docs = make_documents(
        spark,
        [
            f"{word} {make_text(6, seed)} {group}"
            for seed, (word, group) in enumerate(samples)
        ],
    )
    labels = create_small_df(
        spark,
        [(doc_id, pair_labels[pair]) for doc_id, pair in enumerate(samples[:600])],
        LABEL_SCHEMA,
    )

    def compute_held_out_accuracy(n_factors: int) -> float:
        score_col = fit_toxicity(
            docs, labels, ToxicitySettings(n_factors=n_factors)
        ).score("text")
        scored_rows = docs.where("doc_id >= 600").select("doc_id", score_col).collect()
        return np.mean(
            [
                (score >= 0.5) == pair_labels[samples[doc_id]]
                for doc_id, score in scored_rows
            ]
        )

    assert compute_held_out_accuracy(8) > 0.97 and compute_held_out_accuracy(0) < 0.8


@pytest.mark.parametrize("n_copies", [0, 1_500])
def test_learns_rare_pairs_of_neutral_words_in_typical_length_texts(spark, n_copies):
    # Synthetic abuse. Each paired word appears in 2% of the 3,000 texts, with a 20% toxic rate equal to the base rate.
    counts = {
        "slimy glorps": 12,
        "dusty zibbs": 12,
        "slimy zibbs": 48,
        "dusty glorps": 48,
        "snarfle": 576,
        "": 2_304,
    }
    toxic_suffixes = {"slimy glorps", "dusty zibbs", "snarfle"}
    suffixes = list(Counter(counts).elements())
    texts = [
        f"{make_text(250, seed)} {suffix}" for seed, suffix in enumerate(suffixes)
    ] + [make_text(600, 9_000)] * n_copies
    labels = [
        (doc_id, int(suffix in toxic_suffixes))
        for doc_id, suffix in enumerate(suffixes + [""] * n_copies)
    ]
    model = fit_toxicity(
        make_documents(spark, texts), create_small_df(spark, labels, LABEL_SCHEMA)
    )

    test_suffixes = [*counts, "slimy", "glorps"] * 10
    docs = make_documents(
        spark,
        [
            f"{make_text(250, 5_000 + seed)} {suffix}"
            for seed, suffix in enumerate(test_suffixes)
        ],
    )
    retained_counts = Counter(
        test_suffixes[row.doc_id] for row in drop_toxic(docs, model).collect()
    )
    assert retained_counts == Counter(
        suffix for suffix in test_suffixes if suffix not in toxic_suffixes
    )


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, data_root, tmp_path
):
    data_dir = data_root / "sf0.01"
    labels = pq.read_table(data_dir / "labels.parquet").to_pandas()
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    labels.assign(toxic=labels.toxic.mask(held_out, 1 - labels.toxic)).to_parquet(
        tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")

    scores = sorted(toxicity_scores(spark, str(data_dir)).collect())
    assert scores == sorted(toxicity_scores(spark, str(tmp_path)).collect())
    y_true = dict(zip(labels.doc_id[held_out], labels.toxic[held_out]))
    confusion = Counter(
        (y_true[row.doc_id], row.predicted)
        for row in scores
        if row.doc_id in y_true and row.held_out
    )
    assert (
        confusion.total() == len(y_true)
        and confusion[1, 1] > confusion[1, 0]
        and confusion[0, 1] <= 1
    )


def test_handles_edge_cases_and_toxicity_at_end_of_long_text(spark, odd_docs, no_docs):
    texts = [
        make_text(30, seed) + " blorking snarfle" * (seed % 4 == 0)
        for seed in range(200)
    ]
    labels = [(seed, int(seed % 4 == 0)) for seed in range(200)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (4, 0),
        (999, 1),
    ]
    labels = create_small_df(spark, labels, LABEL_SCHEMA)
    model = fit_toxicity(
        make_documents(spark, texts), labels, ToxicitySettings(max_training_rows=150)
    )
    assert Counter(drop_toxic(odd_docs, model).collect()) == Counter(odd_docs.collect())
    assert drop_toxic(
        make_documents(spark, [make_text(5000, 1) + " BLORKED, snarfle!"]), model
    ).isEmpty()

    assert drop_toxic(no_docs, fit_toxicity(odd_docs, labels)).isEmpty()
    assert (
        drop_toxic(odd_docs, fit_toxicity(no_docs, labels)).count() == odd_docs.count()
    )
