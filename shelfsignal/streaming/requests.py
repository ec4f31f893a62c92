"""Streaming jobs for serving predictions and monitoring requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, hour, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from shelfsignal.operators.answers import ANSWER_SCHEMA, answer_matched, match_requests
from shelfsignal.operators.requests import parse_requests, without_redeliveries
from shelfsignal.operators.title_search import OUTCOME_SCHEMA, search_titles
from shelfsignal.plans.runs import compute_fingerprint
from shelfsignal.sources.bundle import load_bundle
from shelfsignal.sources.commits import AppendTable, KeyedTable
from shelfsignal.sources.scratch import materialize
from shelfsignal.streaming import runner


class AnswerStream:
    """Answers each incoming request exactly once using a saved bundle, and appends the answers to ``table``.

    Title search results are cached in ``searched``, so the catalogue is scanned only for new titles.
    """

    def __init__(
        self,
        spark: SparkSession,
        bundle_dir: str,
        output: str,
        mode: str = "regex",
        model: str | None = None,
    ):
        self.bundle = load_bundle(spark, bundle_dir).using(model)
        self.mode = mode
        self.table = AppendTable(spark, output, ANSWER_SCHEMA)
        # Key the cache by mode and catalogue: restarting with a newer bundle or another mode invalidates old results.
        cache_path = f"{output}/_searched/{mode}-{compute_fingerprint([self.bundle.lookups.catalogue])}"
        self.searched = KeyedTable(spark, cache_path, OUTCOME_SCHEMA, key=["title"])

    def start(self, requests_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from the checkpoint if one exists."""
        return runner.start(
            without_redeliveries(requests_df), self.table, self._answer, every=every
        )

    def _answer(self, batch_id: int, batch_df: DataFrame) -> None:
        matched_df = match_requests(
            batch_df, self.bundle.lookups.catalogue, self.mode, self._search_new_titles
        )
        self.table.commit(batch_id, answer_matched(matched_df, self.bundle))

    def _search_new_titles(
        self, queries_df: DataFrame, catalogue_df: DataFrame, mode: str
    ) -> DataFrame:
        commit_id = self.searched.next_number()
        titles_df = queries_df.select("title").distinct()
        cached_df = materialize(
            self.searched.lookup(titles_df, before=commit_id), "known-titles"
        )
        new_results_df = search_titles(
            titles_df.join(cached_df, "title", "anti"), catalogue_df, mode
        )
        self.searched.commit(commit_id, new_results_df)
        return cached_df.unionByName(new_results_df)


class OutcomeStream:
    """Maintains hourly counts of valid requests, and of rejected requests by error code, in ``table``."""

    def __init__(self, spark: SparkSession, output: str):
        schema = "request_date date, request_hour int, outcome string, n_requests long"
        self.table = KeyedTable(
            spark, output, schema, key=["request_date", "request_hour", "outcome"]
        )

    def start(self, requests_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query or resume from its checkpoint. Requests are counted by event time, with no lateness limit."""
        parsed_df = parse_requests(requests_df.where(isnotnull("received_at")))
        # Validate before deduplicating to keep request bodies out of the shuffle.
        outcomes_df = parsed_df.select(
            "request_id",
            col("received_at").cast("date").alias("request_date"),
            hour("received_at").alias("request_hour"),
            coalesce("error_code", lit("valid")).alias("outcome"),
        )
        counts_df = (
            without_redeliveries(outcomes_df)
            .groupBy(*self.table.key)
            .agg(count("*").alias("n_requests"))
        )
        return runner.start(counts_df, self.table, mode="update", every=every)
