"""Pipeline from raw documents to packed training sequences: filter, deduplicate, pseudonymize, mix and pack.

Every stage is a function of (spark, docs, sf_dir), where ``sf_dir`` is the directory of input tables. Each stage
receives the previous stage's full output, and all but the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfsignal.llm import mixing, packing, pii, settings, simhash, toxicity
from shelfsignal.llm.queries import toxicity_model
from shelfsignal.llm.tables import read_documents
from shelfsignal.llm.vocabularies import vocabulary_path
from shelfsignal.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``."""
    return toxicity.drop_toxic(docs, toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster. Null and blank texts form a single cluster."""
    return simhash.drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and update ``n_chars`` for the modified texts."""
    return pii.pseudonymize(
        docs, settings.get_surrogate_secret(spark), length_column="n_chars"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to their source weights. Copies keep their doc_id."""
    return mixing.mix_documents(docs, settings.SOURCE_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including copies, and return token id chunks with their positions in the sequences."""
    return packing.pack_documents(docs, vocabulary_path(settings.PACKING_TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", replace_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
