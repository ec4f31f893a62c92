"""Queries that run each corpus operator with production settings on its full input table in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, sha2, size

from shelfsignal.llm import (
    mixing,
    packing,
    pii,
    quality,
    repeats,
    settings,
    simhash,
    toxicity,
    warc,
)
from shelfsignal.llm.expressions import hex64
from shelfsignal.llm.tables import read_documents, read_table
from shelfsignal.llm.vocabularies import vocabulary_path
from shelfsignal.sources.scratch import materialize, scratch_path


def quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, the rules it fails, and whether it is kept."""
    cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return quality.evaluate_quality(read_documents(spark, data_dir)).select(
        *cols, "failed_rules"
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, plus replacement counts by PII type."""
    return pii.pseudonymize_with_counts(
        read_documents(spark, data_dir), settings.get_surrogate_secret(spark)
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and its cluster's smallest doc_id, linking hashes at most two bits apart."""
    clusters = simhash.near_duplicate_classes(read_documents(spark, data_dir))
    return clusters.withColumn("fingerprint", hex64(col("fingerprint")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate byte and span counts, and the SHA-256 of its deduplicated text."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk of each tokenized document, with its checksum and position in a 2,048-token sequence."""
    docs = read_documents(spark, data_dir)
    return packing.pack_documents(
        docs, vocabulary_path(settings.PACKING_TOKENIZER)
    ).drop("ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled from each document for a source-weighted mix of 1.5 times the corpus size."""
    return mixing.plan_mix(read_documents(spark, data_dir), settings.SOURCE_MIX)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read back each page's payload size, digest and record type."""
    archive_dir = scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    stats = {
        "payload_bytes": octet_length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    records = warc.read_records(spark, archive_dir).withColumns(stats)
    records = records.select(
        "record_id", "refers_to_id", "page_id", *stats, "record_type", "problem"
    ).distinct()
    resolved = warc.resolve_revisits(
        materialize(records, "archived-records"), list(stats)
    )
    return resolved.select("page_id", *stats, "record_type", "refers_to", "problem")


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").where(~settings.is_held_out())
    return toxicity.fit_toxicity(read_documents(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    score = toxicity_model(spark, data_dir).score("text").alias("score")
    scored = read_documents(spark, data_dir).select(
        "doc_id", settings.is_held_out().alias("held_out"), score
    )
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )
