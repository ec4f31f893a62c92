"""Train a toxicity classifier on the terms and term pairs of labelled documents, and apply it to a corpus."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    concat,
    lit,
    lower,
    substring,
    transform,
    xxhash64,
)

from shelfsignal.llm.arrays import flatten
from shelfsignal.llm.expressions import find_all, let
from shelfsignal.llm.toxicity.fitting import Penalties, fit_factorization_machine
from shelfsignal.llm.toxicity.machine import FactorizationMachine, SparseRows
from shelfsignal.sources.scratch import materialize

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Word prefixes of these lengths serve as stems, so that the model generalises across inflections.
STEM_CHARS = (5, 6)
THRESHOLD = 0.5
MODEL_SCHEMA = "bias double, buckets array<int>, parameters array<double>"


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters for the toxicity model.

    Attributes:
        max_training_rows: Maximum number of labelled documents to train on. Larger inputs are sampled by doc_id hash.
        weight_penalty: Scales the L1 penalty on a term's weight, which is higher for terms more likely to be noise.
        factor_penalty: Penalty per term with non-zero factors. Twice this must exceed the gain of any spurious pair.
        square_penalty: L2 penalty on the weights and factors. All three penalties are added to the total loss, so
            their effect weakens as the training set grows.
    """

    max_training_rows: int = 40_000
    n_factors: int = 8
    weight_penalty: float = 1.0
    factor_penalty: float = 10.0
    square_penalty: float = 0.03
    seed: int = 42


def hash_terms(text: Column | str) -> Column:
    """Return the distinct 32-bit hash buckets of all lower-cased words in a text and of their stems."""

    def hash_stems(words: Column, length: int) -> Column:
        return transform(words, lambda word: F.hash(substring(word, 1, length)))

    def hash_words_and_stems(words: Column) -> Column:
        word_hashes = transform(words, lambda word: F.hash(word))
        return array_distinct(
            concat(word_hashes, *(hash_stems(words, length) for length in STEM_CHARS))
        )

    return let(
        array_distinct(find_all(lower(text), TERM_PATTERN)), hash_words_and_stems
    )


def _build_binary_features(
    n_rows: int, row_ids: np.ndarray, feature_ids: np.ndarray
) -> SparseRows:
    """Build binary term features. They are not length-normalised, so a long text cannot dilute a term."""
    return SparseRows(n_rows, row_ids, feature_ids, np.ones(len(row_ids), np.int8))


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the hash buckets with non-zero parameters, and a factorization machine with a column for each."""

    buckets: np.ndarray
    machine: FactorizationMachine

    def score(self, text: Column | str) -> Column:
        """Return the toxicity probability. Texts that are null, empty or have no known terms get the bias-only score."""

        def score_batch(terms: pa.Array) -> pa.Array:
            buckets, row_ids = flatten(terms)
            feature_ids = (
                pc.index_in(buckets, pa.array(self.buckets)).fill_null(-1).to_numpy()
            )
            rows = _build_binary_features(
                len(terms), row_ids[feature_ids >= 0], feature_ids[feature_ids >= 0]
            )
            return pa.array(self.machine.probabilities(rows))

        return arrow_udf(score_batch, "double")(hash_terms(text))


def _sample_training_rows(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample up to ``max_training_rows`` documents, returning ``toxic``, ``terms`` and the hash sort key ``lot``."""
    sort_key = xxhash64("doc_id", lit(settings.seed)).alias("lot")
    valid_labels = labels.where(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
    sampled = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(sort_key)
        .limit(settings.max_training_rows)
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    return materialize(
        labelled.select(sort_key, "toxic", hash_terms("text").alias("terms")),
        "toxicity-training",
    )


def _fit_sample(
    batches: Iterator[pa.RecordBatch], settings: ToxicitySettings
) -> Iterator[pa.RecordBatch]:
    """Fit on the full sample of ``toxic`` and ``terms``, and yield the model as a single MODEL_SCHEMA row."""
    batches = list(batches)
    labels = pa.chunked_array(
        [batch["toxic"] for batch in batches], pa.float64()
    ).to_numpy()
    lengths = pa.chunked_array(
        [batch["terms"].value_lengths() for batch in batches], pa.int32()
    ).to_numpy()
    terms = pa.chunked_array(
        [batch["terms"].flatten() for batch in batches], pa.int32()
    ).combine_chunks()
    batches.clear()
    terms = terms.dictionary_encode()

    row_ids = np.repeat(np.arange(len(labels), dtype=np.int32), lengths)
    rows = _build_binary_features(len(labels), row_ids, terms.indices.to_numpy())
    buckets = terms.dictionary.to_numpy()
    penalties = Penalties(
        settings.weight_penalty, settings.factor_penalty, settings.square_penalty
    )
    features, machine = fit_factorization_machine(
        rows, len(buckets), labels, settings.n_factors, penalties, settings.seed
    )
    model_row = {
        "bias": [machine.bias],
        "buckets": [buckets[features]],
        "parameters": [machine.parameters.ravel()],
    }
    yield pa.record_batch(model_row)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model to the texts of ``docs`` (doc_id, text) that have ``labels`` (doc_id, toxic).

    All terms in the sample and all their pairwise interactions are considered. Training runs in a single task, and
    only the model is collected. Labels other than 0 and 1 are ignored, and a document with conflicting labels counts
    as toxic. With no labelled documents, the model has an empty vocabulary and flags nothing as toxic.
    """
    training = _sample_training_rows(docs, labels, settings)
    sample = (
        training.orderBy(*training.columns)
        .limit(settings.max_training_rows)
        .coalesce(1)
    )
    sample = sample.select(col("toxic").cast("double"), "terms")
    [model_row] = sample.mapInArrow(
        partial(_fit_sample, settings=settings), MODEL_SCHEMA
    ).collect()
    parameters = np.reshape(
        model_row.parameters, (1 + settings.n_factors, len(model_row.buckets))
    )
    return ToxicityModel(
        np.array(model_row.buckets, np.int32),
        FactorizationMachine(model_row.bias, parameters),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose text scores below ``threshold``, with all columns. Each row is scored independently."""
    return docs.where(model.score("text") < threshold)
