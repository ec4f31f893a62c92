"""Production settings shared by the predefined queries and the corpus pipeline."""

import logging

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, crc32

from shelfsignal.llm.mixing import MixSettings, round_robin_weights

log = logging.getLogger(__name__)

PACKING_TOKENIZER = "word_bpe_49k.json"
CHAT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SOURCE_MIX = MixSettings(round_robin_weights([3, 1, 2]), volume=1.5, max_epochs=2)

SECRET_CONFIG_KEY = "spark.shelfsignal.pii.secret"
INSECURE_DEFAULT_SECRET = "not a secret"
FOLDS = 5


def get_surrogate_secret(spark: SparkSession) -> str:
    """Return the PII surrogate secret from SECRET_CONFIG_KEY, or a public default suitable only for testing."""
    if secret := spark.conf.get(SECRET_CONFIG_KEY, None):
        return secret
    log.warning(
        "%s is not set, so anybody can recompute the surrogates from guessed values",
        SECRET_CONFIG_KEY,
    )
    return INSECURE_DEFAULT_SECRET


def is_held_out() -> Column:
    """Return whether a row's doc_id is in the 20% holdout set, whose labels must not be used for training."""
    return crc32(col("doc_id").cast("string")) % FOLDS == 0
