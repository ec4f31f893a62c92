"""Mix sources to target weights by systematic sampling (Madow, 1949), using only built-in functions.

A source's documents are assigned consecutive intervals, each as long as the document's expected number of copies.
The intervals are shifted by one random offset, and a document is emitted once per integer in its interval. Documents
are ordered by size, so the sample is stratified by size and the sampled word count differs from the target by less
than the length of the source's longest document.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    get,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from shelfsignal.functions.numbers import ratio_or_zero, sum_or_zero
from shelfsignal.llm.expressions import WORD_PATTERN, count_matches
from shelfsignal.llm.tables import to_keyed_rows, row_key
from shelfsignal.operators.ordering import with_row_number, with_running_totals
from shelfsignal.operators.skew import lookup_join
from shelfsignal.sources.scratch import materialize

# Expected copy counts are fixed-point in units of 1 / COPY_SCALE, so prefix sums are exact in any summation order.
COPY_SCALE = 1 << 24
SMALLEST_RANGE_ROWS = 1_000

# Adds a non-negative ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source in ``weights``, falling back to ``default``."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("weights must not be negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(float(default))))

    return add_weights


def round_robin_weights(cycle: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``cycle`` round-robin to the sources in code point order, nulls last."""
    if min(cycle) < 0:
        raise ValueError("weights must not be negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = with_row_number(
            sources.withColumn("is_null", col("source").isNull()),
            ["is_null", "source"],
            "place",
        )
        weight = get(
            lit([float(weight) for weight in cycle]),
            (col("place") % len(cycle)).cast("int"),
        )
        return numbered.select(*sources.columns, weight.alias("weight"))

    return add_weights


@dataclass(frozen=True)
class MixSettings:
    """Source mixing settings.

    A budget of ``volume`` times the corpus word count is allocated to sources by weight, with each source capped at
    ``max_epochs`` times its own word count.
    """

    weighting: Weighting
    volume: float = 1.0
    max_epochs: float = 2.0
    seed: int = 42


def _with_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add each source's ``target`` word count by water-filling: excess from capped sources is reallocated by weight."""
    cap = col("source_size") * float(settings.max_epochs)
    level = 0.0
    while True:
        is_capped = col("weight") * level >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            sum_or_zero("source_size"),
            sum_or_zero(when(is_capped, col("source_size"))),
            sum_or_zero(when(~is_capped, col("weight").cast("decimal(28, 12)"))),
        ).first()
        remaining_budget = (
            settings.volume * total_words - settings.max_epochs * capped_words
        )
        if not uncapped_weight or remaining_budget / float(uncapped_weight) <= level:
            return sources.withColumn("target", least(cap, col("weight") * level))
        level = remaining_budget / float(uncapped_weight)


def _build_sampling_plan(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Return one row per distinct row ``key``, with its ``n_rows``, size statistics and interval ``start``.

    The key's rows occupy consecutive intervals from ``start``, each of length ``expected``.
    """
    sizes = docs.select(
        row_key("source"), count_matches("text", WORD_PATTERN).alias("size")
    )
    key_stats = sizes.groupBy("key", "size").agg(count("*").alias("n_rows"))
    key_hash = xxhash64("key", lit(settings.seed))
    key_stats = materialize(
        key_stats.withColumns({"source": col("key.source"), "lot": key_hash}),
        "document-sizes",
    )

    sources = key_stats.groupBy("source").agg(
        F.sum(col("size") * col("n_rows")).alias("source_size")
    )
    weighted = materialize(
        settings.weighting(materialize(sources, "source-sizes")), "source-weights"
    )
    key_stats = lookup_join(
        key_stats,
        _with_targets(weighted, settings),
        "source",
        row_id="lot",
        null_safe=True,
    )

    expected = F.round(
        ratio_or_zero(col("target"), col("source_size")) * COPY_SCALE
    ).cast("long")
    lengths = {"before": col("n_rows") * expected}
    intervals = with_running_totals(
        key_stats,
        "source",
        ["size", "lot"],
        lengths,
        smallest_range=SMALLEST_RANGE_ROWS,
    )
    start = col("before") + pmod(
        xxhash64("source", lit(settings.seed)), lit(COPY_SCALE)
    )
    return intervals.withColumns({"start": start, "expected": expected})


def _count_copies(place: Column | int, n_rows: Column | int = 1) -> Column:
    """Return the total copy count for ``n_rows`` consecutive rows of a key, starting at index ``place``."""
    start = col("start") + col("expected") * place
    return _whole_copies(start + col("expected") * n_rows) - _whole_copies(start)


def _whole_copies(position: Column) -> Column:
    return shiftright(position, COPY_SCALE.bit_length() - 1)


def _repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    return df.withColumn(
        "_repeat", explode(array_repeat(lit(0), col(count_col).cast("int")))
    ).drop("_repeat")


def plan_mix(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute how many times each row of ``docs`` (doc_id, text, source) is sampled.

    Returns each row's doc_id, ``size`` in words, ``source_size``, its source's ``target``, ``taken`` (words sampled
    from the row), ``source`` and ``copies``. A null text has size 0, null is treated as a regular source, and a source
    with no words contributes nothing. Duplicate rows are sampled individually. The sample depends only on the rows
    and the seed. Other columns are ignored.
    """
    row_indices = explode(sequence(lit(0), col("n_rows") - 1))
    plan = (
        _build_sampling_plan(docs, settings)
        .withColumn("place", row_indices)
        .withColumn("copies", _count_copies(col("place")))
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "key.doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def _with_row_numbers(df: DataFrame) -> DataFrame:
    """Number the rows within each key by content hash, so partitioning only breaks ties between identical rows."""
    sort_cols = {
        "variant": xxhash64(col("row").cast("string")),
        "serial": monotonically_increasing_id(),
    }
    materialized = materialize(df.withColumns(sort_cols), "repeated-rows")
    return with_running_totals(
        materialized,
        "lot",
        list(sort_cols),
        {"place": lit(1)},
        smallest_range=SMALLEST_RANGE_ROWS,
    )


def mix_documents(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Repeat each row of ``docs`` by its copy count from ``plan_mix``, leaving all columns unchanged."""
    total_copies = _count_copies(0, col("n_rows"))
    n_rows = col("n_rows")
    plan = materialize(
        _build_sampling_plan(docs, settings)
        .where(total_copies > 0)
        .select("key", "lot", "n_rows", "start", "expected"),
        "draw",
    )
    # A key's rows need row numbers only if their copy counts differ.
    keyed_rows = to_keyed_rows(docs, "source")
    is_uniform = total_copies % n_rows == 0
    sampled = keyed_rows.join(
        plan.where(is_uniform).select("key", _count_copies(0).alias("copies")), "key"
    ).select("row", "copies")
    if not (nonuniform := plan.where(~is_uniform)).isEmpty():
        sampled = sampled.union(
            _with_row_numbers(keyed_rows.join(nonuniform, "key")).select(
                "row", _count_copies(col("place"))
            )
        )
    return _repeat_rows(sampled, "copies").select("row.*")
