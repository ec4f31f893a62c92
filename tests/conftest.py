import os
from pathlib import Path

import pytest

from shelfsignal.operators import ordering, sizing, skew
from shelfsignal.queries.features_sql import FEATURE_TABLE
from shelfsignal.session import get_session
from tests import brute_force
from tests.odd_rows import write_with_edge_cases
from tests.support import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Generated code that is too large to compile should fail a test, not silently run slowly.
            "spark.sql.codegen.fallback": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data_root, tmp_path_factory) -> Tables:
    """Tables at the smallest scale factor, with edge-case rows and hot keys added."""
    data_dir = tmp_path_factory.mktemp("tables")
    write_with_edge_cases(data_root / "sf0.001", data_dir)
    return Tables(data_dir)


@pytest.fixture(scope="session")
def larger_tables(data_root) -> Tables:
    """Tables with enough ratings to train the networks."""
    return Tables(data_root / "sf0.01")


@pytest.fixture(scope="session")
def scored_features(tables):
    """The SQL reference feature table, with brute-force probabilities from both stored networks."""
    features_df = tables.sql(FEATURE_TABLE)
    return features_df.assign(
        **brute_force.probabilities(tables.read("network_weights"), features_df)
    )


@pytest.fixture(scope="session")
def expected_answers(tables, scored_features):
    return brute_force.answers(tables, brute_force.best_model(scored_features))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-table code paths on small data: salted shuffle joins and keys split into ranges."""
    monkeypatch.setattr(ordering, "SMALLEST_RANGE_ROWS", 3)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def little_broadcast(monkeypatch):
    """Limit explicit broadcasts to 30 kB and treat the auto-broadcast threshold as zero."""
    monkeypatch.setattr(sizing, "broadcast_threshold", lambda spark: 0)
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 30_000)


@pytest.fixture
def shuffled_keys(little_broadcast, monkeypatch) -> dict[str, list]:
    """Record the join keys of the rows that lookups shuffle, grouped by key column."""
    keys_by_column = {}
    original_hot_keys = skew.hot_keys

    def spy_hot_keys(keys_df, other_side):
        keys_by_column.setdefault(keys_df.columns[0], []).extend(
            key for (key,) in keys_df.collect()
        )
        return original_hot_keys(keys_df, other_side)

    monkeypatch.setattr(skew, "hot_keys", spy_hot_keys)
    return keys_by_column
