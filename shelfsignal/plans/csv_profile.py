"""Data profiling for all columns of the CSV exports, including those the model does not use."""

from collections import Counter
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    count,
    explode,
    get,
    xxhash64,
)

from shelfsignal.functions.numbers import sum_or_zero
from shelfsignal.operators.joining import with_match_counts
from shelfsignal.operators.profiling import PREVIEW_ROWS
from shelfsignal.operators.skew import lookup_join
from shelfsignal.plans.ingestion import EXPORT_NAMES
from shelfsignal.session import run_concurrently, create_small_df
from shelfsignal.sources import csv_files
from shelfsignal.sources.csv_layouts import LAYOUTS
from shelfsignal.sources.scratch import materialize, scratch_scope
from shelfsignal.sources.tables import RatingInputs

PROFILE_SCHEMA = "dataset string, column_name string, n_rows long, n_cols int, n_null long, preview array<string>"
# The joined dataset takes its join keys from the ratings, so these duplicate columns are excluded.
_JOIN_KEYS = {("books", "ISBN"), ("users", "User-ID")}


def _read_export(
    spark: SparkSession,
    path: str,
    kind: str,
    identify: Callable[[Column], Column] | None,
) -> tuple[list[str], DataFrame]:
    """Return the column names from all headers, declared ones first, and the accepted records with all their cells."""
    records = materialize(
        csv_files.read_records(spark, path, kind, identify), f"{kind}-records"
    )
    header_names = (
        records.where("record_no = 0")
        .select(explode("header.names"))
        .distinct()
        .collect()
    )
    names = dict.fromkeys(
        [
            *(column.header for column in LAYOUTS[kind].columns),
            *sorted(row[0] for row in header_names),
        ]
    )
    accepted = csv_files.accepted(
        csv_files.cast_records(records, LAYOUTS[kind], with_cells=True)
    )
    return list(names), materialize(
        accepted.withColumn("row_id", xxhash64("file_id", "record_no")), kind
    )


def _with_join_multiplicity(exports: RatingInputs) -> list[DataFrame]:
    """Add ``copies``, the number of joined rows each record contributes to, without computing the full join."""
    ratings = with_match_counts(
        exports._replace(
            ratings=exports.ratings.withColumnRenamed("row_id", "rating_pos")
        )
    )
    ratings = materialize(ratings, "matched-ratings")

    def with_multiplicity(
        table: DataFrame, key: str, match_count_column: str
    ) -> DataFrame:
        multiplicity = ratings.groupBy(key).agg(
            F.sum(match_count_column).alias("copies")
        )
        return lookup_join(
            table, multiplicity, key, "left", row_id="row_id", null_safe=True
        )

    return [
        with_multiplicity(exports.books, "item_id", "n_readers"),
        ratings.withColumn("copies", col("n_books") * col("n_readers")),
        with_multiplicity(exports.readers, "user_id", "n_books"),
    ]


def _count_non_null(records: DataFrame) -> tuple[Counter, Counter]:
    """Count non-null values per column, before and after the join. The None key holds the total row count."""
    non_null_names = array_distinct(
        F.filter("names", lambda _, index: get("cells", index).isNotNull())
    )
    by_name = records.select(
        explode(array_append(non_null_names, None)).alias("name"), "copies"
    ).groupBy("name")
    counts = by_name.agg(count("*"), sum_or_zero("copies")).collect()
    return Counter({name: n for name, n, _ in counts}), Counter(
        {name: n for name, _, n in counts}
    )


def _collect_preview_records(records: DataFrame) -> list[dict[str, str | None]]:
    preview = records.orderBy("file_id", "record_no").limit(PREVIEW_ROWS)
    return [dict(zip(row.names, row.cells)) for row in preview.collect()]


def profile_exports(
    spark: SparkSession,
    paths: Mapping[str, str],
    identify: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Profile the shape and per-column null counts of the three exports and their join, with previews of the exports.

    See ``import_exports`` for ``paths`` and ``identify``. Columns are inferred from the headers, and a column missing
    from a file counts as null. In the join, column names shared by several exports are suffixed with the export kind.
    """
    with scratch_scope(spark):
        read_tasks = (
            partial(_read_export, spark, paths[kind], kind, identify)
            for kind in EXPORT_NAMES
        )
        names, tables = zip(*run_concurrently(spark, *read_tasks))
        weighted = _with_join_multiplicity(RatingInputs(*tables))
        counts = run_concurrently(
            spark, *(partial(_count_non_null, table) for table in weighted)
        )
        previews = run_concurrently(
            spark, *(partial(_collect_preview_records, table) for table in tables)
        )

    rows, joined_stats = [], []
    for kind, columns, (source_counts, joined_counts), preview in zip(
        EXPORT_NAMES, names, counts, previews
    ):
        for name in columns:
            rows.append(
                (
                    kind,
                    name,
                    source_counts[None],
                    len(columns),
                    source_counts[None] - source_counts[name],
                    [row.get(name) for row in preview],
                )
            )
            if (kind, name) not in _JOIN_KEYS:
                joined_stats.append(
                    (
                        kind,
                        name,
                        joined_counts[None],
                        joined_counts[None] - joined_counts[name],
                    )
                )
    name_counts = Counter(name for _, name, *_ in joined_stats)
    for kind, name, n_rows, n_null in joined_stats:
        rows.append(
            (
                "joined",
                name if name_counts[name] == 1 else f"{name} ({kind})",
                n_rows,
                len(joined_stats),
                n_null,
                [],
            )
        )
    return create_small_df(spark, rows, PROFILE_SCHEMA)
