"""Command-line interface with one subcommand per job. Paths may be anything that Spark can read and write.

Each job is a function that takes the SparkSession followed by its CLI arguments. Its parameter names are looked up
in POSITIONAL_ARGS and FLAGS, and its docstring is used as the help text.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelfsignal.models.networks import ARCHITECTURES, CANDIDATE_ARCHITECTURES
from shelfsignal.models.schedule import Schedule
from shelfsignal.models.shards import ShardSizing
from shelfsignal.models.training import TrainingSettings
from shelfsignal.operators.matching import MATCHERS
from shelfsignal.operators.splitting import StableSplitter, StratifiedSplitter
from shelfsignal.plans import exports, modelling, predicting, serving
from shelfsignal.plans.csv_profile import profile_exports
from shelfsignal.plans.incremental import ItemStatistics, StoredCatalogue
from shelfsignal.plans.ingestion import EXPORT_NAMES, open_inputs
from shelfsignal.plans.preparation import PreparationSettings
from shelfsignal.queries.index import queries_by_name
from shelfsignal.schema import ARRIVAL_ORDER, HELD_OUT_SPLITS, ROW_KEY, SEED
from shelfsignal.session import get_session
from shelfsignal.sources.landing import landed_file_id
from shelfsignal.sources.storage import list_names, publishing, write_parquet
from shelfsignal.sources.tables import read_files
from shelfsignal.sources.weights import load_networks
from shelfsignal.streaming.ratings import (
    EncodingStream,
    RatingFileStream,
    ReaderHistoryStream,
    ReaderStateStream,
)
from shelfsignal.streaming.requests import AnswerStream, OutcomeStream
from shelfsignal.streaming.runner import BATCH_BYTES, small_files_conf, read_stream

SPLITTER_CLASSES = {"exact": StratifiedSplitter, "stable": StableSplitter}
HISTORY_ORDERS = {"catalogue": ROW_KEY, "arrival": ARRIVAL_ORDER}
MAX_DISPLAY_ROWS = 100

# Argument definitions for argparse, keyed by job parameter name.
POSITIONAL_ARGS = {
    "inputs": {"help": "a folder with the Parquet tables or the three CSV exports"},
    "output": {
        "help": "the folder of this run; give it again to carry on after a stop"
    },
    "bundle": {"help": "the folder of a scoring bundle"},
    "run": {"help": "the output folder of a finished training run"},
    "landed": {
        "help": "a folder with the subfolders books, ratings and users, holding files named <file_id>.csv"
    },
    "csv_folder": {"help": "a folder with the three CSV exports"},
    "weights": {"help": "a table of stored networks, one row per tensor"},
    "requests": {"help": "files with rows of request_id, received_at and request_body"},
    "ratings": {"help": "files with rows of rating_pos, user_id, item_id and rating"},
    "deliveries": {
        "help": "a Parquet table of delivered CSV files: file_id, file_kind and csv_text"
    },
    "inbox": {"help": "the folder where files named <file_id>.csv land"},
    "name": {
        "choices": queries_by_name(),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "title": {"help": "the book's title, or part of it"},
    "author": {"help": "the author's name, spelt as in the catalogue"},
    "year": {"help": "the year of publication"},
    "publisher": {"help": "the publisher's name, spelt as in the catalogue"},
    "age": {"help": "the reader's age"},
}
FLAGS = {
    "split": (
        "--split",
        {
            "default": "exact",
            "choices": SPLITTER_CLASSES,
            "help": "'stable' keeps rows in their split",
        },
    ),
    "history_order": (
        "--history-order",
        {"default": "catalogue", "choices": HISTORY_ORDERS},
    ),
    "scale_on": (
        "--scale-on",
        {
            "default": "all",
            "choices": ["all", "train"],
            "help": "the rows that set bounds",
        },
    ),
    "seed": ("--seed", {"default": SEED, "type": int}),
    "networks": (
        "--networks",
        {
            "default": [arch.name for arch in CANDIDATE_ARCHITECTURES],
            "nargs": "+",
            "choices": ARCHITECTURES,
        },
    ),
    "epochs": (
        "--epochs",
        {"default": Schedule.max_epochs, "type": int, "help": "the most epochs to run"},
    ),
    "choose_on": (
        "--choose-on",
        {
            "default": "test",
            "choices": HELD_OUT_SPLITS,
            "help": "the split whose F1 decides",
        },
    ),
    "shards": (
        "--shards",
        {
            "type": int,
            "help": "tasks per epoch; more are faster, but each makes fewer steps",
        },
    ),
    "model": (
        "--model",
        {
            "choices": ARCHITECTURES,
            "help": "the network to answer with; by default the best",
        },
    ),
    "ages": ("--ages", {"default": predicting.READER_AGES, "type": int, "nargs": "+"}),
    "top": (
        "--top",
        {
            "default": predicting.NUM_RECOMMENDATIONS,
            "type": int,
            "help": "the books to name for each age",
        },
    ),
    "batch_bytes": (
        "--batch-bytes",
        {"default": BATCH_BYTES, "type": int, "help": "input per micro-batch"},
    ),
    "ordered_batch_bytes": (
        "--batch-bytes",
        {
            "type": int,
            "help": "input per micro-batch; only for files whose ages follow rating_pos. By default all",
        },
    ),
    "search": (
        "--search",
        {"default": "regex", "choices": MATCHERS, "help": "how typed titles are read"},
    ),
    "file_format": ("--format", {"default": "parquet", "choices": ["parquet", "json"]}),
    "every": (
        "--every",
        {
            "help": "keep polling at an interval such as '30 seconds'; by default stop when caught up"
        },
    ),
    "save_to": (
        "--save-to",
        {
            "help": "write the result to this new folder instead of showing its first rows"
        },
    ),
}


def _build_preparation_settings(
    split: str, history_order: str, scale_on: str, seed: int
) -> PreparationSettings:
    return PreparationSettings(
        splitter=SPLITTER_CLASSES[split](seed),
        history_order=HISTORY_ORDERS[history_order],
        scale_on_train=scale_on == "train",
    )


def _show_reports(spark: SparkSession, output: str) -> None:
    for name in list_names(spark, f"{output}/reports"):
        print(name)
        spark.read.parquet(f"{output}/reports/{name}").show(
            MAX_DISPLAY_ROWS, truncate=False
        )


def profile(spark, csv_folder):
    """Show the size, nulls and first values of every column of the CSV exports and of their join."""
    paths = {kind: f"{csv_folder}/{name}" for kind, name in EXPORT_NAMES.items()}
    profile_exports(spark, paths).show(MAX_DISPLAY_ROWS, truncate=False)


def clean(spark, inputs, output):
    """Write the cleaned, labelled ratings."""
    exports.write_cleaned(
        open_inputs(spark, inputs, import_to=f"{output}/inputs"), output
    )
    _show_reports(spark, output)


def prepare(spark, inputs, output, split, history_order, scale_on, seed):
    """Write the feature table and the data reports."""
    settings = _build_preparation_settings(split, history_order, scale_on, seed)
    exports.write_features_and_reports(
        open_inputs(spark, inputs, import_to=f"{output}/inputs"), output, settings
    )
    _show_reports(spark, output)


def train(
    spark,
    inputs,
    output,
    split,
    history_order,
    scale_on,
    seed,
    networks,
    epochs,
    shards,
    choose_on,
):
    """Train and compare the networks, and save them as a scoring bundle."""
    settings = modelling.RunSettings(
        preparation=_build_preparation_settings(split, history_order, scale_on, seed),
        training=TrainingSettings(Schedule(max_epochs=epochs), seed=seed),
        sharding=(
            ShardSizing(fewest_rows=1, preferred_count=shards)
            if shards
            else ShardSizing()
        ),
        architectures=[ARCHITECTURES[name] for name in dict.fromkeys(networks)],
        choose_on=choose_on,
    )
    modelling.train_and_select(
        open_inputs(spark, inputs, import_to=f"{output}/inputs"), output, settings
    )
    _show_reports(spark, output)


def rebundle(spark, inputs, weights, bundle):
    """Save a scoring bundle with recomputed encodings and two stored networks, without retraining."""
    networks = load_networks(read_files(spark, weights, "network_weights"))
    modelling.bundle_best_model(open_inputs(spark, inputs), networks, bundle)


def ask(spark, bundle, title, author, year, publisher, age, search, model):
    """Print whether a reader of the given age is predicted to like a book."""
    print(
        serving.ask(spark, bundle, title, author, year, publisher, age, search, model)
    )


def answer(spark, bundle, requests, output, file_format, search, model):
    """Score a table of requests with a scoring bundle, and quarantine the invalid ones."""
    requests_df = read_files(spark, requests, "predict_requests", file_format)
    serving.write_rejections(requests_df, output)
    serving.write_responses(
        serving.write_answers(requests_df, bundle, output, search, model), output
    ).show(truncate=False)


def score_landed(spark, run, inputs, landed, output):
    """Write a trained model's prediction and the true label for each newly landed rating."""
    paths = {kind: f"{landed}/{kind}" for kind in EXPORT_NAMES}
    base_tables = open_inputs(spark, inputs, import_to=f"{output}/inputs")
    predicting.score_landed_files(
        base_tables, paths, run, output, landed_file_id
    ).show()


def recommend(spark, run, inputs, output, ages, top):
    """Write the top book recommendations for cold-start readers, by age."""
    books = open_inputs(spark, inputs, import_to=f"{output}/inputs").books
    predicting.write_recommendations(books, run, output, ages, top).orderBy(
        "reader_age", "place"
    ).show(MAX_DISPLAY_ROWS)


def merge(spark, inputs, deliveries, output):
    """Merge delivered files into the stored catalogue and per-book statistics, both initialized from the inputs."""
    books, ratings, _ = open_inputs(spark, inputs, import_to=f"{output}/inputs")
    files = read_files(spark, deliveries, "csv_files")
    catalogue = StoredCatalogue(spark, f"{output}/catalogue")
    catalogue.start_from(books)
    catalogue.merge(files)
    statistics = ItemStatistics(spark, f"{output}/item_statistics")
    statistics.start_from(ratings)
    statistics.add(files)


def serve(
    spark, bundle, requests, output, file_format, search, model, batch_bytes, every
):
    """Stream: score each incoming request once."""
    stream = read_stream(spark, requests, "predict_requests", file_format, batch_bytes)
    AnswerStream(spark, bundle, f"{output}/answers", search, model).start(
        stream, every
    ).awaitTermination()


def monitor(spark, requests, output, file_format, batch_bytes, every):
    """Stream: count valid and rejected requests per hour."""
    stream = read_stream(spark, requests, "predict_requests", file_format, batch_bytes)
    OutcomeStream(spark, output).start(stream, every).awaitTermination()


def take_in(spark, inbox, output, every):
    """Stream: append explicit ratings from incoming CSV files to a table."""
    with small_files_conf(spark):
        RatingFileStream(spark, output).start(inbox, every).awaitTermination()


def track_readers(spark, ratings, output, file_format, batch_bytes, every):
    """Stream: maintain each reader's like rate and latest label."""
    stream = read_stream(spark, ratings, "ratings", file_format, batch_bytes)
    ReaderStateStream(spark, output).start(stream, every).awaitTermination()


def track_history(spark, ratings, output, file_format, ordered_batch_bytes, every):
    """Stream: enrich each incoming rating with its reader's history."""
    stream = read_stream(spark, ratings, "ratings", file_format, ordered_batch_bytes)
    ReaderHistoryStream(spark, output).start(stream, every).awaitTermination()


def track_encodings(spark, inputs, ratings, output, file_format, batch_bytes, every):
    """Stream: maintain the counts used for the author, publisher and book encodings."""
    stream = read_stream(spark, ratings, "ratings", file_format, batch_bytes)
    EncodingStream(open_inputs(spark, inputs).books, output).start(
        stream, every
    ).awaitTermination()


def query(spark, name, inputs, save_to):
    """Run one of the predefined queries."""
    result = queries_by_name()[name](spark, inputs)
    if save_to is None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
        return
    with publishing(spark, save_to) as staging_path:
        write_parquet(result, staging_path)


BATCH_JOBS = (
    profile,
    clean,
    prepare,
    train,
    rebundle,
    ask,
    answer,
    score_landed,
    recommend,
    merge,
    query,
)
STREAMING_JOBS = (
    serve,
    monitor,
    take_in,
    track_readers,
    track_history,
    track_encodings,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfsignal", description="Predict whether a reader will like a book."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in (*BATCH_JOBS, *STREAMING_JOBS):
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name in list(inspect.signature(job).parameters)[1:]:
            if name in FLAGS:
                flag, kwargs = FLAGS[name]
                subparser.add_argument(flag, dest=name, **kwargs)
            else:
                subparser.add_argument(name, **POSITIONAL_ARGS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfsignal").setLevel(logging.INFO)
    options.pop("job")(get_session(), **options)
