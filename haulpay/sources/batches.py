"""Crash-safe Parquet datasets that are written incrementally in batches.

Each batch has its own folder and becomes visible only after Spark writes its success marker. Write
cost is proportional to the size of the change, and committed batches are never modified.
Concurrent writers to the same folder are not supported.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulpay.operators.joins import latest, semi_join, anti_join
from haulpay.sources.datasets import create_dataset_writer, archive_previous_attempt
from haulpay.sources.filesystem import (
    list_completed_subfolders,
    literal_path,
    ensure_folder,
    list_matching_names,
)

BUCKET_COLUMN = "bucket"
BUCKETS_SETTING = "spark.haulpay.stateBuckets"
DEFAULT_BUCKETS = 8

_BUCKETS_PREFIX = "buckets-"
_BATCH_PREFIX = "batch-"
_INITIAL_BATCH = -1


def build_arrival_filters(
    rows: DataFrame, arrival_col: str, num_ranges: int
) -> list[Column]:
    """Build filters for up to ``num_ranges`` consecutive time ranges with similar row counts.

    Together the ranges cover all timestamps. Range predicates enable file skipping on an archive
    that is sorted by arrival time.
    """
    arrival_time, bounds = F.col(arrival_col), []
    if num_ranges > 1:
        quantiles = F.percentile_approx(
            arrival_time, [i / num_ranges for i in range(1, num_ranges)]
        )
        # Collect the bounds as strings to avoid time zone conversion on the driver.
        bound_strings = dict.fromkeys(
            rows.agg(quantiles.cast("array<string>")).first()[0] or ()
        )
        bounds = [
            F.lit(value).cast(rows.schema[arrival_col].dataType)
            for value in bound_strings
        ]
    starts = [F.lit(True), *(arrival_time > bound for bound in bounds)]
    ends = [*(arrival_time <= bound for bound in bounds), F.lit(True)]
    return [start & end for start, end in zip(starts, ends, strict=True)]


@dataclass(frozen=True)
class HashBucketer:
    """Assigns rows to ``count`` buckets by hashing the ``key`` column."""

    key: str
    count: int

    def of_row(self) -> Column:
        """Return the bucket ID expression, which is independent of the key's data type."""
        return F.pmod(F.xxhash64(F.col(self.key).cast("string")), F.lit(self.count))


@dataclass(frozen=True)
class BatchedDataset:
    """A dataset stored as one Parquet folder per batch ID, optionally partitioned by bucket."""

    spark: SparkSession
    folder: str
    schema: str
    buckets: HashBucketer | None = None
    _listed_buckets: dict[int, set[int]] = field(
        default_factory=dict, init=False, repr=False
    )

    def batch_ids(self) -> list[int]:
        """Return the IDs of committed batches in ascending order."""
        names = list_completed_subfolders(self.spark, self.folder)
        return sorted(int(name.removeprefix(_BATCH_PREFIX)) for name in names)

    def buckets_in(self, batch_id: int) -> set[int]:
        """Return the non-empty buckets of a committed batch."""
        if batch_id not in self._listed_buckets:
            names = list_matching_names(
                self.spark, self._path(batch_id), f"{BUCKET_COLUMN}=*"
            )
            self._listed_buckets[batch_id] = {
                int(name.partition("=")[2]) for name in names
            }
        return self._listed_buckets[batch_id]

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write a batch and return the stored rows, archiving any previous attempt."""
        columns = [
            F.col(col.name).cast(col.dataType)
            for col in StructType.fromDDL(self.schema)
        ]
        rows = rows.select(*columns)
        path = self._path(batch_id)
        if self.buckets:
            rows = rows.withColumn(BUCKET_COLUMN, self.buckets.of_row())
            rows = rows.hint("rebalance", BUCKET_COLUMN)
        partition_cols = [BUCKET_COLUMN] if self.buckets else None
        archive_previous_attempt(self.spark, self.folder, f"{_BATCH_PREFIX}{batch_id}")
        create_dataset_writer(rows, path).parquet(path, partitionBy=partition_cols)
        return self.read([batch_id])

    def read(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches."""
        return self._read_folders(list(map(self._path, batch_ids)))

    def read_buckets(self, buckets_by_batch: Mapping[int, set[int]]) -> DataFrame:
        """Read only the requested buckets of each batch."""
        folders = []
        for batch_id, buckets in buckets_by_batch.items():
            path = self._path(batch_id)
            if buckets == self.buckets_in(batch_id):
                folders.append(path)
            else:
                folders += [f"{path}/{BUCKET_COLUMN}={bucket}" for bucket in buckets]
        return self._read_folders(folders)

    def _read_folders(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema).filter(F.lit(False))
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(*map(literal_path, folders), recursiveFileLookup=True)

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/{_BATCH_PREFIX}{batch_id}"


class KeyedTable:
    """A merge-on-read table with one row per key, hash-bucketed by the first key column.

    Each bucket consists of a snapshot plus subsequent change batches. A batch reads and writes only
    the buckets it affects. After ``snapshot_every`` batches have changed a bucket, they are
    compacted into a new snapshot to bound read cost. Obsolete folders are left for a retention job
    to remove.

    The bucket count is read from ``BUCKETS_SETTING`` when the table is created and never changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 32,
    ) -> None:
        self.keys = tuple(keys)
        self._snapshot_every = snapshot_every
        self._buckets = HashBucketer(
            self.keys[0], _get_or_init_bucket_count(spark, folder)
        )
        self._snapshots = BatchedDataset(
            spark, f"{folder}/snapshots", schema, self._buckets
        )
        change_schema = f"{schema}, _batch_id bigint, _removed boolean"
        self._changes = BatchedDataset(
            spark, f"{folder}/changes", change_schema, self._buckets
        )

    def exists(self) -> bool:
        """Return whether any snapshot or change batch has been committed."""
        return bool(self._snapshots.batch_ids() or self._changes.batch_ids())

    def create(self, rows: DataFrame) -> None:
        """Write the initial snapshot. If this is never called, the table starts empty."""
        if self.exists():
            raise FileExistsError(self._snapshots.folder)
        self._snapshots.write(_INITIAL_BATCH, rows)

    def next_batch_id(self) -> int:
        """Return the ID that follows the last committed batch."""
        return (
            max(
                [
                    _INITIAL_BATCH,
                    *self._snapshots.batch_ids(),
                    *self._changes.batch_ids(),
                ]
            )
            + 1
        )

    def read(self, within: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally only those matching ``within`` on a key prefix."""
        buckets = set(range(self._buckets.count))
        if within is not None and self.exists():
            buckets = {
                row[0]
                for row in within.select(self._buckets.of_row()).distinct().collect()
            }
        return self._read_buckets(buckets, within)

    def _read_buckets(
        self, buckets: set[int], within: DataFrame | None = None
    ) -> DataFrame:
        snapshot_batches, change_batches = self._live_batches(buckets)
        snapshot = self._snapshots.read_buckets(snapshot_batches)
        changes = self._changes.read_buckets(change_batches)
        if within is not None:
            snapshot = semi_join(snapshot, within)
            changes = semi_join(changes, within)
        if not change_batches:
            return snapshot
        unchanged = anti_join(snapshot, changes.select(*self.keys))
        if len(change_batches) > 1:
            changes = latest(changes, self.keys, ["_batch_id"])
        return unchanged.union(
            changes.filter(~F.col("_removed")).select(*snapshot.columns)
        )

    def merge(self, batch_id: int, rows: DataFrame) -> None:
        """Atomically upsert ``rows``.

        Batch IDs must increase. Already committed batches are skipped, so replays are idempotent.
        """
        self._store(batch_id, rows.withColumn("_removed", F.lit(False)))

    def replace(self, batch_id: int, within: DataFrame, rows: DataFrame) -> None:
        """Upsert ``rows`` like ``merge``, and delete any other rows that match ``within``."""
        incoming = rows.withColumn("_is_new", F.lit(True))
        existing = self.read(within).select(*self.keys, F.lit(False).alias("_is_new"))
        changes = latest(
            incoming.unionByName(existing, allowMissingColumns=True),
            self.keys,
            ["_is_new"],
        )
        self._store(batch_id, changes.withColumn("_removed", ~F.col("_is_new")))

    def _store(self, batch_id: int, changes: DataFrame) -> None:
        if batch_id < self.next_batch_id():
            return
        self._changes.write(batch_id, changes.withColumn("_batch_id", F.lit(batch_id)))
        _, change_batches = self._live_batches(self._changes.buckets_in(batch_id))
        counts = Counter(chain.from_iterable(change_batches.values()))
        if to_compact := {
            bucket for bucket in counts if counts[bucket] >= self._snapshot_every
        }:
            self._snapshots.write(batch_id, self._read_buckets(to_compact))

    def _live_batches(
        self, buckets: set[int]
    ) -> tuple[dict[int, set[int]], dict[int, set[int]]]:
        """Return the buckets' latest snapshots and subsequent changes, as buckets by batch ID."""
        snapshot_ids = set(self._snapshots.batch_ids())
        change_ids = set(self._changes.batch_ids())
        snapshot_batches = {}
        change_batches = {}
        pending = set(buckets)
        for batch_id in sorted(snapshot_ids | change_ids, reverse=True):
            if not pending:
                break
            is_snapshot = batch_id in snapshot_ids
            if is_snapshot and (
                matched := pending & self._snapshots.buckets_in(batch_id)
            ):
                snapshot_batches[batch_id] = matched
                pending -= matched
            if batch_id in change_ids and (
                matched := pending & self._changes.buckets_in(batch_id)
            ):
                change_batches[batch_id] = matched
        return snapshot_batches, change_batches


def _get_or_init_bucket_count(spark: SparkSession, folder: str) -> int:
    """Read the bucket count from the name of an empty marker folder, creating it if missing."""
    if markers := list_matching_names(spark, folder, f"{_BUCKETS_PREFIX}*"):
        return int(markers[0].removeprefix(_BUCKETS_PREFIX))
    if any(
        list_completed_subfolders(spark, f"{folder}/{subdir}")
        for subdir in ("snapshots", "changes")
    ):
        raise ValueError(
            f"{folder} holds a table without buckets; build it anew in another folder"
        )
    num_buckets = int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
    ensure_folder(spark, f"{folder}/{_BUCKETS_PREFIX}{num_buckets}")
    return num_buckets
