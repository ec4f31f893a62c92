"""Versioned Parquet tables for incremental jobs.

Each commit is an immutable, atomically published ``commit=<version>`` directory, so retrying a version after a
failure is idempotent. Versions are contiguous from 0, so a commit can be found without listing the others.
"""

from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from shelfsignal.session import create_small_df
from shelfsignal.sources import storage

SNAPSHOT_EVERY = 16


class AppendTable:
    """An append-only table whose contents are the union of all commits."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names

    def _folder(self, version: int | str) -> str:
        return f"{self.path}/commit={version}"

    def _scan(self, versions: Sequence[int | str]) -> DataFrame:
        schema = f"{self.schema}, commit long"
        if not versions:
            return create_small_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*map(self._folder, versions))
        )

    def has(self, version: int) -> bool:
        """Return whether ``version`` is committed. Raise if its directory was only partially published."""
        return storage.is_published(self.spark, self._folder(version))

    def next_number(self) -> int:
        """Find the next unused version number by binary search."""
        return bisect_left(
            range(1 << 32),
            True,
            key=lambda n: not storage.exists(self.spark, self._folder(n)),
        )

    def commit(
        self, version: int, df: DataFrame, files: DataFrame | None = None
    ) -> None:
        """Atomically commit ``df`` along with the ``file_id`` values of its source ``files``, if given."""
        if storage.is_published(self.spark, self._folder(version)):
            return
        with storage.publishing(self.spark, self._folder(version)) as staging_path:
            storage.write_parquet(df.select(*self.columns), staging_path)
            if files is not None:
                files.select("file_id").write.parquet(f"{staging_path}/_files")

    def applied_files(self) -> DataFrame:
        """Return the IDs of the source files recorded across all commits."""
        manifest_glob = f"{self._folder('*')}/_files/*.parquet"
        schema = "file_id long"
        if not storage.glob_exists(self.spark, manifest_glob):
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(manifest_glob)

    def read(self) -> DataFrame:
        """Return all committed rows."""
        return self._scan(
            ["*"] if storage.exists(self.spark, self._folder(0)) else []
        ).drop("commit")


class KeyedTable(AppendTable):
    """A merge-on-read table. Commits upsert only the changed rows, and reads return the latest row per key.

    A full snapshot is written every SNAPSHOT_EVERY commits, after which older commits are no longer read.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.values = [name for name in self.columns if name not in key]

    def commit(
        self, version: int, df: DataFrame, files: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, whose keys must be unique and non-null."""
        if version and version % SNAPSHOT_EVERY == 0:
            updates = df.select(*self.columns, lit(version).alias("commit"))
            df = self._latest(self._history(version).unionByName(updates))
        super().commit(version, df, files)

    def add(
        self, version: int, increments: DataFrame, files: DataFrame | None = None
    ) -> None:
        """Add ``increments`` to the stored counts by key and commit the totals. ``increments`` is read twice."""
        counts = self.lookup(increments, before=version).unionByName(increments)
        self.commit(
            version,
            counts.groupBy(*self.key).agg(
                *(F.sum(name).alias(name) for name in self.values)
            ),
            files,
        )

    def lookup(self, keys: DataFrame, before: int) -> DataFrame:
        """Return the latest rows for ``keys`` prior to version ``before``, so a retried commit sees the same state."""
        return self._latest(self._history(before).join(keys, self.key, "semi"))

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(self._history(self.next_number()))

    def _history(self, before: int) -> DataFrame:
        snapshot_version = max(before - 1, 0) // SNAPSHOT_EVERY * SNAPSHOT_EVERY
        return self._scan(range(snapshot_version, before))

    def _latest(self, history: DataFrame) -> DataFrame:
        latest_values = (max_by(name, "commit").alias(name) for name in self.values)
        return history.groupBy(*self.key).agg(*latest_values).select(*self.columns)
