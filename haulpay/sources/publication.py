"""Atomically replace all results of a job in its output folder.

Each run writes to its own hidden staging folder, so a failure leaves the published results intact.
A single marker commits the staged results, and the run then switches over in two steps:

1. Move every previous result to this run's folder in the *archive*.
2. Move every staged result to its final path.

Old and new results are therefore never mixed. ``read_published`` follows the marker and reads from
one complete run even if the switch was interrupted; the next run finishes the switch. Superseded
results are retained as an audit trail of what may have been paid. A run also revokes any earlier
uncommitted run, so a zombie attempt cannot overwrite the results of its replacement.

Results are either datasets or individual files written by Python tasks. Each task attempt stages
its files under a unique name and lists them in a dataset whose name ends in ``_index``. Spark
commits the index rows of only one attempt, so a partial file from a lost executor is never
published.
"""

from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, datetime
from types import TracebackType
from typing import Self

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulpay.session import task_count
from haulpay.sources.datasets import (
    create_dataset_writer,
    read_dataset,
    require_only_spark_files,
)
from haulpay.sources.filesystem import (
    TemporaryFolder,
    exists,
    ensure_folder,
    list_matching_names,
    move,
    is_same_filesystem,
    qualify_path,
    task_filesystem,
)

SUPERSEDED_FOLDER = "_superseded"

_PENDING_PREFIX = "_pending-"
_REPLACES, _CLEARED = "_replaces", "_cleared"
# States of a run's marker. Each transition is a rename, so only one of two racing runs can win.
_OPEN = "_open"
_REVOKED = "_revoked"
_COMMITTED = "_committed"
_SWITCHED = "_switched"
_INDEX_SUFFIX = "_index"
_PATH_TRAVERSAL_PATTERN = r"(^|/)\.\.(/|$)"


class ConcurrentRunError(RuntimeError):
    """Raised when a run cannot publish because a later run started in the same output folder."""


class Publication:
    """Context manager that stages a run's results and publishes them if the block succeeds.

    Args:
        spark: The Spark session.
        folder: The output folder. Unrelated contents are left untouched.
        names: All datasets that the job can write. An existing dataset is superseded even if this
            run does not write it, since it would be stale.
        on_progress: Callback invoked with the name of each dataset after it is written.
        archive: Destination for previous results and leftovers from interrupted runs. Must be on
            the same store and volume. Defaults to ``_superseded`` in the output folder.

    Attributes:
        drafts: The run's staging folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        names: Sequence[str],
        on_progress: Callable[[str], None] | None = None,
        archive: str | None = None,
    ) -> None:
        if archive and not is_same_filesystem(spark, folder, archive):
            raise ValueError(f"results cannot be moved from {folder} to {archive}")
        self._spark = spark
        self._folder = qualify_path(spark, folder)
        self._archive = archive
        self._names, self._progress = names, on_progress
        self._schemas: dict[str, StructType] = {}

    def __enter__(self) -> Self:
        for name in self._names:
            require_only_spark_files(self._spark, f"{self._folder}/{name}")
        for pending_run in _StagedRun.pending_in(
            self._spark, self._folder, self._archive
        ):
            pending_run.wind_up()
        prefix = f"{_PENDING_PREFIX}{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-"
        self._own = TemporaryFolder(self._spark, self._folder, prefix)
        self._run = _StagedRun(self._spark, self._folder, self._own.name, self._archive)
        self._run.open()
        self.drafts = self._run.drafts
        return self

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        can_commit = error is None and self._run.has(_OPEN)
        if can_commit:
            self._own.keep()
            self._run.commit(self._names)
            self._run.switch()
        self._own.remove()
        if error is None and not can_commit:
            raise ConcurrentRunError(f"a later run has taken over {self._folder}")

    def write(
        self, df: DataFrame, name: str, partition_by: str | None = None
    ) -> DataFrame:
        """Write a dataset to the staging folder and read it back for use inside the block."""
        path = f"{self.drafts}/{name}"
        create_dataset_writer(df, path).parquet(path, partitionBy=partition_by)
        self._schemas[name] = df.schema
        if self._progress:
            self._progress(name)
        return read_dataset(self._spark, path, df.schema)

    def published(self, name: str) -> DataFrame:
        """Read a dataset that this run published. Call this after the block has exited."""
        return read_dataset(self._spark, f"{self._folder}/{name}", self._schemas[name])


def publish_dataset(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Publish a job's only dataset and read it back."""
    with Publication(df.sparkSession, folder, [name]) as publication:
        publication.write(df, name)
    return publication.published(name)


def read_published(
    spark: SparkSession, folder: str, name: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a dataset from the last committed run. It stays valid until the next run's switch."""
    return read_dataset(spark, resolve_published_path(spark, folder, name), schema)


def resolve_published_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return a dataset's last committed path, which may be in staging after a partial switch."""
    folder = qualify_path(spark, folder)
    for run in _StagedRun.pending_in(spark, folder):
        if run.has(_COMMITTED) and run.has(f"{_REPLACES}/{name}"):
            if not run.has(_CLEARED) or not exists(spark, f"{folder}/{name}"):
                return f"{run.drafts}/{name}"
            if run.has(name):
                raise OSError(f"{folder}/{name} is half moved; run its job again")
    return f"{folder}/{name}"


def list_superseded_folders(
    spark: SparkSession, folder: str, archive: str | None = None
) -> list[str]:
    """List the folders of superseded results, oldest first. Each has the output folder's layout."""
    archive = archive or f"{folder}/{SUPERSEDED_FOLDER}"
    return [
        f"{archive}/{name}"
        for name in sorted(list_matching_names(spark, archive, "[0-9]*"))
    ]


class _StagedRun:
    """The hidden staging folder of one run. Every step is safe to retry after an interruption."""

    def __init__(
        self, spark: SparkSession, folder: str, name: str, archive: str | None
    ) -> None:
        self._spark = spark
        self._folder = folder
        self.drafts = f"{folder}/{name}"
        archive = archive or f"{folder}/{SUPERSEDED_FOLDER}"
        self._replaced = f"{archive}/{name.removeprefix(_PENDING_PREFIX)}"
        self._remains = f"{archive}/{name}"

    @classmethod
    def pending_in(
        cls, spark: SparkSession, folder: str, archive: str | None = None
    ) -> list[Self]:
        names = list_matching_names(spark, folder, f"{_PENDING_PREFIX}*")
        return [cls(spark, folder, name, archive) for name in names]

    def has(self, name: str) -> bool:
        return exists(self._spark, f"{self.drafts}/{name}")

    def open(self) -> None:
        ensure_folder(self._spark, f"{self.drafts}/{_OPEN}")

    def commit(self, names: Sequence[str]) -> None:
        for name in names:
            ensure_folder(self._spark, f"{self.drafts}/{_REPLACES}/{name}")
        self._advance(_OPEN, _COMMITTED)

    def switch(self) -> None:
        names = sorted(
            list_matching_names(self._spark, f"{self.drafts}/{_REPLACES}", "*")
        )
        if not self.has(_CLEARED):
            for name in names:
                self._clear(name)
            ensure_folder(self._spark, f"{self.drafts}/{_CLEARED}")
        for name in filter(self.has, names):
            self._install(name)
        self._advance(_COMMITTED, _SWITCHED)

    def wind_up(self) -> None:
        """Revoke the run if open, or finish its switch if committed, then archive any leftovers."""
        if self.has(_OPEN):
            self._advance(_OPEN, _REVOKED)
        if self.has(_COMMITTED):
            self.switch()
        self._put_aside(self.drafts, self._remains)

    def _advance(self, from_state: str, to_state: str) -> None:
        move(self._spark, f"{self.drafts}/{from_state}", f"{self.drafts}/{to_state}")

    def _clear(self, name: str) -> None:
        old_path = f"{self._folder}/{name}"
        if name.endswith(_INDEX_SUFFIX):
            # Also check the new index, to archive untracked files that occupy its target paths.
            for index_path in (old_path, f"{self.drafts}/{name}"):
                if exists(self._spark, index_path):
                    moves = read_dataset(self._spark, index_path).select("file", "file")
                    self._move_files(moves, self._replaced)
        if exists(self._spark, old_path):
            self._put_aside(old_path, f"{self._replaced}/{name}")

    def _install(self, name: str) -> None:
        staged_path = f"{self.drafts}/{name}"
        final_path = f"{self._folder}/{name}"
        if name.endswith(_INDEX_SUFFIX):
            moves = read_dataset(self._spark, staged_path, "draft string, file string")
            self._move_files(moves, self._folder)
        if not exists(self._spark, final_path):
            move(self._spark, staged_path, final_path)
        else:
            self._move_rest(staged_path, final_path)

    def _move_rest(self, source: str, target: str) -> None:
        """Resume an interrupted move on a store that renames folders one file at a time."""
        existing_names = set(list_matching_names(self._spark, target, "*"))
        for name in list_matching_names(self._spark, source, "*"):
            if name in existing_names:
                self._move_rest(f"{source}/{name}", f"{target}/{name}")
            else:
                move(self._spark, f"{source}/{name}", f"{target}/{name}")

    def _put_aside(self, source: str, target: str) -> None:
        while exists(self._spark, target):
            target += "-rest"
        move(self._spark, source, target)

    def _move_files(self, moves: DataFrame, target_folder: str) -> None:
        """Move files on the executors, given (source, target) path pairs.

        Sources are relative to the output folder and targets are relative to ``target_folder``.
        """
        filesystem, source_root = task_filesystem(self._spark, self._folder)
        _, target_root = task_filesystem(self._spark, target_folder)

        def move_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                source = f"{source_root}/{row['source']}"
                target = f"{target_root}/{row['target']}"
                if filesystem.get_file_info(source).type == fs.FileType.File:
                    filesystem.create_dir(target.rpartition("/")[0])
                    filesystem.move(source, target)
            yield from ()

        moves = moves.toDF("source", "target")
        safe_moves = moves.filter(
            ~F.concat_ws("/", *moves.columns).rlike(_PATH_TRAVERSAL_PATTERN)
        )
        partitioned = safe_moves.repartition(task_count(self._spark), "source")
        partitioned.mapInArrow(move_partition, moves.schema).write.format("noop").mode(
            "append"
        ).save()
