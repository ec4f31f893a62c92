"""Jobs that train or compare the networks and save the best one as a scoring bundle."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfsignal.models.fits import Fit
from shelfsignal.models.networks import CANDIDATE_ARCHITECTURES, Architecture, Network
from shelfsignal.models.scoring import score
from shelfsignal.models.shards import ShardSizing, pack_shards
from shelfsignal.models.training import Trainer, TrainingSettings
from shelfsignal.operators import evaluation
from shelfsignal.operators.catalogue import build_catalogue
from shelfsignal.operators.combining import union_all
from shelfsignal.operators.splitting import SplitSizes
from shelfsignal.plans.exports import store_features
from shelfsignal.plans.preparation import Preparation, PreparationSettings
from shelfsignal.plans.reports import Report, data_reports, store_reports
from shelfsignal.plans.runs import run_in
from shelfsignal.schema import ROW_KEY
from shelfsignal.session import run_concurrently
from shelfsignal.sources import storage
from shelfsignal.sources.bundle import Lookups, ScoringBundle, save_bundle
from shelfsignal.sources.rating_state import RatingState, save_rating_state
from shelfsignal.sources.scratch import scratch_scope
from shelfsignal.sources.tables import RatingInputs
from shelfsignal.sources.weights import build_weights_table

# Baseline feature that ranks rows without any training. A network must outperform it to be useful.
BASELINE_SCORE_COLUMN = "like_rate"


@dataclass(frozen=True)
class RunSettings:
    """Configuration for a training run. Selecting the model on 'val' avoids an optimistically biased test score."""

    preparation: PreparationSettings = field(default_factory=PreparationSettings)
    training: TrainingSettings = TrainingSettings()
    sharding: ShardSizing = ShardSizing()
    architectures: Sequence[Architecture] = CANDIDATE_ARCHITECTURES
    choose_on: str = "test"


def build_lookups(preparation: Preparation) -> Lookups:
    """Build the bounds, prior, encodings and catalogue used to featurise requests."""
    encodings = preparation.encoding_tables()
    return Lookups(
        preparation.bounds,
        preparation.sizes.prior,
        encodings,
        build_catalogue(preparation.inputs.books),
    )


def build_rating_state(preparation: Preparation) -> RatingState:
    """Build the state used to featurise new ratings: cleaning rules, imputation values and reader histories."""
    fill_values = {
        column: fill.value for column, fill in preparation.census.fills.items()
    }
    return RatingState(
        preparation.settings.rules, fill_values, preparation.stored_reader_states
    )


def compute_confusion_counts(
    features: DataFrame, networks: Sequence[Network], splits: Sequence[str] = ("test",)
) -> DataFrame:
    """Score the same rows with every network in one pass, and return the confusion counts."""
    return evaluation.confusion_counts(
        score(features, networks), [network.name for network in networks], splits
    )


def fit_networks(
    features: DataFrame,
    sizes: SplitSizes,
    settings: RunSettings = RunSettings(),
    checkpoint_dir: str | None = None,
) -> list[Fit]:
    """Train all architectures concurrently on the same shards."""
    shards = pack_shards(features, sizes, settings.sharding)
    trainers = [
        Trainer(
            architecture,
            shards,
            settings.training,
            checkpoint_dir and f"{checkpoint_dir}/{architecture.name}",
        )
        for architecture in settings.architectures
    ]
    return run_concurrently(
        features.sparkSession, *(trainer.fit for trainer in trainers)
    )


def write_predictions(
    features: DataFrame, networks: Sequence[Network], output: str
) -> DataFrame:
    """Write each network's predicted probabilities for the given rows to ``<output>/predictions``."""
    columns = (
        *ROW_KEY,
        "split",
        "label",
        BASELINE_SCORE_COLUMN,
        *(network.name for network in networks),
    )
    return storage.write_table(
        score(features, networks).select(*columns), f"{output}/predictions"
    )


def build_model_reports(
    fits: Sequence[Fit],
    predictions: DataFrame,
    counts: DataFrame,
    sizes: SplitSizes,
    selection_split: str,
) -> dict[str, Report]:
    """Build the model comparison, training history and test set evaluation reports."""
    spark = counts.sparkSession
    names = [fit.best.name for fit in fits]
    summaries = union_all(*(fit.summary(spark, sizes) for fit in fits))
    return {
        "model_comparison": lambda: summaries.join(
            evaluation.compare_models(counts, selection_split), "model_name"
        ),
        "training_history": lambda: union_all(*(fit.history(spark) for fit in fits)),
        "confusion_matrix": lambda: evaluation.confusion_matrix(counts),
        "classification_report": lambda: evaluation.classification_report(counts),
        "roc_auc": lambda: evaluation.compute_roc_auc(
            predictions.where("split = 'test'"), [*names, BASELINE_SCORE_COLUMN]
        ),
        "prediction_sample": lambda: evaluation.prediction_sample(
            evaluation.select_first_test_rows(predictions), names
        ),
    }


def _build_bundle(
    preparation: Preparation, networks: Sequence[Network], best_model_name: str
) -> ScoringBundle:
    return ScoringBundle(
        networks[0], build_lookups(preparation), tuple(networks[1:])
    ).using(best_model_name)


def train_and_select(
    inputs: RatingInputs, output: str, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Prepare the ratings, then train, evaluate and bundle the networks. Return the model comparison.

    Writes ``features``, ``training_state``, ``networks``, ``predictions``, ``reports``, ``bundle`` and
    ``rating_state`` under ``output``. A rerun with the same directory skips completed steps and resumes training
    each network from its last epoch.
    """
    spark = inputs.ratings.sparkSession
    success_marker = f"{output}/_trained"
    with run_in(output, "preparation", inputs, settings.preparation), run_in(
        output, "training", inputs, settings
    ):
        if storage.exists(spark, success_marker):
            return storage.read_published_table(
                spark, f"{output}/reports/model_comparison"
            )
        preparation = Preparation(inputs, settings.preparation)
        features = store_features(preparation, output)
        sizes = preparation.sizes
        fits, *_ = run_concurrently(
            spark,
            lambda: fit_networks(features, sizes, settings, f"{output}/training_state"),
            lambda: store_reports(spark, data_reports(preparation, features), output),
            lambda: save_rating_state(
                build_rating_state(preparation), f"{output}/rating_state"
            ),
        )

        networks = [fit.best for fit in fits]
        eval_splits = sorted({"test", settings.choose_on})
        predictions = write_predictions(
            features.where(col("split").isin(eval_splits)), networks, output
        )
        counts = evaluation.confusion_counts(
            predictions, [network.name for network in networks], eval_splits
        )
        bundle = _build_bundle(
            preparation,
            networks,
            evaluation.select_best_model(counts, settings.choose_on),
        )
        reports, *_ = run_concurrently(
            spark,
            lambda: store_reports(
                spark,
                build_model_reports(
                    fits, predictions, counts, sizes, settings.choose_on
                ),
                output,
            ),
            lambda: storage.write_table(
                build_weights_table(spark, networks), f"{output}/networks"
            ),
            lambda: save_bundle(bundle, f"{output}/bundle"),
        )
        storage.write_bytes(spark, success_marker, b"")
        return reports["model_comparison"]


def bundle_best_model(
    inputs: RatingInputs,
    networks: Sequence[Network],
    bundle_dir: str,
    state_dir: str | None = None,
) -> None:
    """Bundle trained ``networks``, making the one with the highest test F1 on ``inputs`` the default.

    If ``state_dir`` is given, the rating state from the same preparation is saved there.
    """
    preparation = Preparation(inputs)
    with scratch_scope(preparation.spark):
        if not storage.is_published(preparation.spark, bundle_dir):
            counts = compute_confusion_counts(preparation.features(["test"]), networks)
            save_bundle(
                _build_bundle(
                    preparation, networks, evaluation.select_best_model(counts, "test")
                ),
                bundle_dir,
            )
        if state_dir and not storage.is_published(preparation.spark, state_dir):
            save_rating_state(build_rating_state(preparation), state_dir)
