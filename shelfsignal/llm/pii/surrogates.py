"""Assign a unique surrogate to every PII entity in a corpus."""

import hashlib
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    repeat,
    reverse,
    row_number,
    sha2,
)

from shelfsignal.llm.expressions import let
from shelfsignal.llm.pii import drawing
from shelfsignal.llm.pii.kinds import SurrogateContext, dispatch_by_kind
from shelfsignal.operators.combining import union_all
from shelfsignal.sources.scratch import materialize

# After this many collisions an entity's format has few unused values left, so each further attempt adds a digit.
FORMAT_PRESERVING_ATTEMPTS = 12


def _generate_candidate(secret: str) -> Column:
    """Derive a candidate surrogate from a row's ``kind``, ``value`` and ``attempt``, keyed by ``secret``."""
    key = lit(hashlib.sha256(secret.encode()).hexdigest())
    value, attempt = col("value"), col("attempt")

    def derive_seed(*parts: Column) -> Column:
        return sha2(
            concat(key, sha2(concat_ws("\0", key, col("kind"), *parts), 256)), 256
        )

    def build_candidate(seed: Column) -> Column:
        base_surrogate = dispatch_by_kind(
            lambda kind: kind.surrogate(
                SurrogateContext(value, seed, attempt, derive_seed)
            )
        )
        extra_digits = drawing.randomize_characters(
            repeat(lit("0"), attempt + 1 - FORMAT_PRESERVING_ATTEMPTS), reverse(seed)
        )
        return concat(base_surrogate, extra_digits)

    return let(derive_seed(value, attempt.cast("string")), build_candidate)


def assign_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """Add a ``surrogate`` to each of the distinct ``entities`` (kind, value).

    Surrogates are unique and never equal any entity's real value. When candidates collide, the first entity in
    (kind, value) order keeps the candidate and the others retry.
    """
    candidate = _generate_candidate(secret).alias("surrogate")
    # Real values and assigned surrogates have a null kind and value here, so they sort ahead of every new candidate.
    is_first_ranked = (
        row_number().over(Window.partitionBy("surrogate").orderBy("kind", "value")) == 1
    )
    real_values = entities.select(col("value").alias("surrogate"))
    pending, assigned_dfs = entities, []
    for attempt in count():
        candidates = pending.withColumn("attempt", lit(attempt)).select(
            "kind", "value", candidate
        )
        combined = union_all(
            candidates, real_values, *(df.select("surrogate") for df in assigned_dfs)
        )
        ranked = materialize(
            combined.withColumn("won", is_first_ranked).where(col("kind").isNotNull()),
            "surrogates",
        )
        assigned_dfs.append(ranked.where("won").drop("won"))
        pending = ranked.where(~col("won"))
        if pending.isEmpty():
            return union_all(*assigned_dfs)
