"""Parquet tables with exactly-once writes of named batches.

Each batch writes to its own folder, ``<path>/<number>-<batch>/part=<month>/``, and is committed
once Spark writes its ``_SUCCESS`` marker. Nothing is modified in place, so batches are atomic even
if the job is interrupted, and the folder names serve as the commit log.
Only one job may write to a table at a time. It deletes its own partitions once a later batch
supersedes them, but never deletes those written by earlier runs.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.sources.small_tables import create_small_dataframe
from shelfcast.sources.storage import (
    is_complete,
    list_folder,
    materialize,
    remove_run_folder,
)

# A change log writes a full snapshot in its first batch and then at this interval.
BATCHES_PER_SNAPSHOT = 16

_PART = "part"


class BatchLog:
    """An append-only log of batches, optionally partitioned by the month of a date column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        by_month_of: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.by_month_of = by_month_of
        self._folders: dict[str, dict[str, str]] = {}
        self._written_here: set[str] = set()
        for name in list_folder(spark, path):
            if is_complete(spark, f"{path}/{name}"):
                self._record(name)

    def batches(self) -> list[str]:
        """Return the names of committed batches, oldest first."""
        return list(self._folders)

    def months_of(self, batch: str) -> set[str]:
        """Return the month partitions written by ``batch``, as ``yyyy-MM``."""
        return set(self._folders[batch])

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally limited to the partitions in ``months``."""
        folders = [
            folder
            for month, folder in self._live()
            if months is None or month in months
        ]
        return self._read(folders)

    def rows_of(self, batches: Collection[str]) -> DataFrame:
        """Read the rows written by ``batches``."""
        return self._read(
            [folder for batch in batches for folder in self._folders[batch].values()]
        )

    def write(self, batch: str, df: DataFrame) -> None:
        """Write ``df`` as ``batch``, unless that batch is already committed."""
        if batch in self._folders:
            return
        output_df = df.select(*self.schema.names, self._month().alias(_PART))
        if self.by_month_of:
            # Rebalance to avoid small files while still writing large months in parallel.
            output_df = output_df.hint("rebalance", _PART)
        name = f"{len(self._folders):09d}-{batch}"
        writer = output_df.write.partitionBy(_PART).option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(f"{self.path}/{name}", mode="overwrite")
        self._record(name)

        self._written_here |= set(self._folders[batch].values())
        for folder in self._written_here - {folder for _, folder in self._live()}:
            remove_run_folder(self.spark, folder)
            self._written_here.remove(folder)
            self._record(folder.split("/")[-2])

    def pattern(self) -> str:
        """Return a glob of partition folders, safe to stream only while no batch is incomplete."""
        return f"{self.path}/*/{_PART}=*"

    def superseded(self) -> list[str]:
        """Return superseded partition folders from earlier runs for a retention job to delete."""
        return sorted(
            folder for _, folder in set(BatchLog._live(self)) - set(self._live())
        )

    def _live(self) -> list[tuple[str, str]]:
        """Return ``(month, folder)`` for each active partition, oldest first."""
        return [
            entry
            for partitions in self._folders.values()
            for entry in partitions.items()
        ]

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _month(self) -> Column:
        return (
            F.date_format(self.by_month_of, "yyyy-MM")
            if self.by_month_of
            else F.lit("all")
        )

    def _record(self, name: str) -> None:
        folder = f"{self.path}/{name}"
        self._folders[name.partition("-")[2]] = {
            part.partition("=")[2]: f"{folder}/{part}"
            for part in list_folder(self.spark, folder)
        }


class StoredTable(BatchLog):
    """A copy-on-write table with one row per ``key``.

    Each batch rewrites the month partitions it changes, and reads use the latest version of each.
    ``by_month_of`` must be part of the key so that rows never move between partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        by_month_of: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema, by_month_of)
        self.key = list(key)

    def upsert(self, batch: str, changes: DataFrame) -> None:
        """Upsert ``changes``, which must contain one row per key."""
        changes = materialize(changes)
        months = {
            month for (month,) in changes.select(self._month()).distinct().collect()
        }
        self.write(batch, _upsert_changes(self.read(months), changes, self.key))

    def _live(self) -> list[tuple[str, str]]:
        return list(dict(super()._live()).items())


class ChangeLog(BatchLog):
    """A merge-on-read table with one row per ``key``, suited to small, scattered updates.

    Each batch stores only changed rows, and reads return the latest row per key. Periodic
    full snapshots bound the number of folders to read.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
    ) -> None:
        super().__init__(spark, path, schema)
        self.key = list(key)

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the latest row for each key."""
        versions = super().read(months)
        if len(self._live()) < 2:
            return versions
        values = F.struct(*(name for name in self.schema.names if name not in self.key))
        latest_values = F.max_by(values, "_metadata.file_path").alias("newest")
        latest_df = (
            versions.groupBy(*self.key).agg(latest_values).select(*self.key, "newest.*")
        )
        return latest_df.select(*self.schema.names)

    def upsert(self, batch: str, changes: DataFrame) -> None:
        """Upsert ``changes``, which must contain one row per key."""
        if self._live() and len(self._folders) % BATCHES_PER_SNAPSHOT == 0:
            changes = _upsert_changes(self.read(), changes, self.key)
        self.write(batch, changes)

    def merge(
        self,
        batch: str,
        changes: DataFrame,
        resolve: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Call ``resolve`` with the matching stored rows and ``changes``, and upsert the result."""
        matched_df = self.read().join(
            changes.select(*self.key).distinct(), self.key, "semi"
        )
        self.upsert(batch, resolve(matched_df, changes))

    def _live(self) -> list[tuple[str, str]]:
        snapshot_index = (
            max(len(self._folders) - 1, 0)
            // BATCHES_PER_SNAPSHOT
            * BATCHES_PER_SNAPSHOT
        )
        active_batches = list(self._folders.values())[snapshot_index:]
        return [entry for partitions in active_batches for entry in partitions.items()]


def _upsert_changes(
    target_df: DataFrame, changes: DataFrame, key: list[str]
) -> DataFrame:
    return target_df.join(changes, key, "anti").unionByName(
        changes.select(*target_df.columns)
    )
