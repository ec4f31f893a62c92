"""Detect PII mentions in a corpus and replace them with surrogates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    when,
)

from shelfsignal.llm.expressions import find_all, let
from shelfsignal.llm.pii.drawing import interleave
from shelfsignal.llm.pii.kinds import (
    dispatch_by_kind,
    classify_mention,
    build_mention_pattern,
    extract_name_words,
)
from shelfsignal.llm.pii.surrogates import assign_surrogates
from shelfsignal.llm.tables import to_keyed_rows, row_key
from shelfsignal.sources.scratch import materialize


def _detect_mentions(docs: DataFrame) -> DataFrame:
    """Return the row ``key``, ``names`` and ``mentions`` of each distinct document that contains PII."""
    detection = let(
        extract_name_words("text"),
        lambda names: struct(
            names.alias("names"),
            find_all("text", build_mention_pattern(names)).alias("mentions"),
        ),
    )
    # The inline generator blocks predicate pushdown, which would run the regexes on every text a second time.
    return (
        docs.select(row_key(), inline(array(detection)))
        .where(size("mentions") > 0)
        .distinct()
    )


def _build_replacements(docs: DataFrame, secret: str) -> DataFrame:
    """Return the row ``key``, ``names``, ordered ``replacements`` and their ``kinds`` for each document with PII."""
    detections = materialize(_detect_mentions(docs), "personal-data")
    mentions = detections.select(
        "key", posexplode("mentions").alias("place", "mention")
    )
    mentions = materialize(
        mentions.withColumn("kind", classify_mention(col("mention"))), "mentions"
    )
    mentions = mentions.withColumn(
        "value", dispatch_by_kind(lambda kind: kind.value(col("mention")))
    )
    surrogates = assign_surrogates(
        materialize(mentions.select("kind", "value").distinct(), "entities"), secret
    )

    formatted_surrogate = dispatch_by_kind(
        lambda kind: kind.spell(col("surrogate"), col("mention"))
    )
    sorted_replacements = sort_array(
        collect_list(struct("place", formatted_surrogate.alias("text")))
    )
    replacements = (
        mentions.join(surrogates, ["kind", "value"])
        .groupBy("key")
        .agg(
            sorted_replacements["text"].alias("replacements"),
            sort_array(collect_set("kind")).alias("kinds"),
        )
    )
    return materialize(
        replacements.join(detections.select("key", "names"), "key"), "edits"
    )


def _apply_replacements(docs: DataFrame, secret: str) -> DataFrame:
    if not secret:
        raise ValueError(
            "surrogates need a secret; without one, anybody could recompute them from guessed values"
        )
    original_text = col("row.text")
    rewritten_text = interleave(
        split(original_text, build_mention_pattern(col("names"))), col("replacements")
    )
    text = when(col("replacements").isNotNull(), rewritten_text).otherwise(
        original_text
    )
    # Avoid a broadcast join: replacements grow with the corpus and compress too well for file size to be a safe bound.
    joined = to_keyed_rows(docs).join(
        _build_replacements(docs, secret).hint("merge"), "key", "left"
    )
    return joined.withColumn("row", col("row").withField("text", text))


def pseudonymize(
    docs: DataFrame, secret: str, length_column: str | None = None
) -> DataFrame:
    """Replace every PII mention in ``docs`` (doc_id, text) with a surrogate.

    Each entity gets one unique surrogate across the corpus, formatted to match each mention. Null texts and texts
    without mentions are unchanged, and duplicate rows are preserved. The only other column that changes is
    ``length_column``, which is set to the length in code points of each rewritten text.

    A hash of ``secret`` appears as a literal in the query plan and raw mentions are written to the scratch directory,
    so protect the event logs and that directory like the corpus itself.
    """
    rewritten = _apply_replacements(docs, secret)
    row = col("row")
    if length_column in docs.columns:
        length = when(col("replacements").isNotNull(), F.length(row.text)).otherwise(
            row[length_column]
        )
        rewritten = rewritten.withColumn("row", row.withField(length_column, length))
    return rewritten.select("row.*")


def pseudonymize_with_counts(docs: DataFrame, secret: str) -> DataFrame:
    """Like ``pseudonymize``, but return doc_id, text, ``n_replaced`` and the sorted ``kinds`` that were replaced."""
    n_replaced = (
        coalesce(array_size("replacements"), lit(0)).cast("long").alias("n_replaced")
    )
    kinds = coalesce("kinds", array()).alias("kinds")
    return _apply_replacements(docs, secret).select(
        "row.doc_id", "row.text", n_replaced, kinds
    )
