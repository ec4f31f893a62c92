"""Read and write network weights as a table with one row per tensor."""

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfsignal.models.networks import CANDIDATE_ARCHITECTURES, Architecture, Network
from shelfsignal.schema import TABLE_SCHEMAS
from shelfsignal.session import create_small_df
from shelfsignal.sources.tables import read_table


def tensor_path(architecture: Architecture, layer: str, tensor: str) -> str:
    """Return the key that identifies a tensor in the weights table."""
    return f"{architecture.name}/{layer}/{tensor}"


def build_weights_table(spark: SparkSession, networks: Iterable[Network]) -> DataFrame:
    """Build a DataFrame of the networks' tensors, each flattened in row-major order."""
    rows = [
        (
            tensor_path(network.architecture, layer, tensor),
            network.name,
            layer,
            tensor,
            shape,
            network.weights[span],
        )
        for network in networks
        for layer, tensor, shape, span in network.architecture.tensors()
    ]
    return create_small_df(spark, rows, TABLE_SCHEMAS["network_weights"]).coalesce(1)


def load_networks(
    df: DataFrame, architectures: Sequence[Architecture] = CANDIDATE_ARCHITECTURES
) -> list[Network]:
    """Load networks from a weights table, collecting only the required tensors and validating their shapes."""
    required_paths = [
        tensor_path(arch, layer, tensor)
        for arch in architectures
        for layer, tensor, *_ in arch.tensors()
    ]
    rows_by_path = {
        row.tensor_path: row
        for row in df.where(col("tensor_path").isin(required_paths)).collect()
    }
    networks = []
    for architecture in architectures:
        weights = np.empty(architecture.n_weights)
        for layer, tensor, shape, span in architecture.tensors():
            path = tensor_path(architecture, layer, tensor)
            row = rows_by_path.get(path)
            if (
                row is None
                or tuple(row.dims) != shape
                or len(row.weights) != len(weights[span])
            ):
                raise ValueError(
                    f"The weights table has no tensor {path} of shape {shape}"
                )
            weights[span] = row.weights
        networks.append(Network(architecture, weights))
    return networks


def read_networks(
    spark: SparkSession,
    data_dir: str,
    architectures: Sequence[Architecture] = CANDIDATE_ARCHITECTURES,
) -> list[Network]:
    """Read networks from the ``network_weights`` table in ``data_dir``."""
    return load_networks(read_table(spark, data_dir, "network_weights"), architectures)
