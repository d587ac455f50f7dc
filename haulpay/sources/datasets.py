"""Read and write Parquet datasets: input tables, outputs and staged intermediate results."""

import tempfile
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.types import StructType

from haulpay.rules import STANDARD_POLICY, Policy, Rules
from haulpay.sources.filesystem import (
    TemporaryFolder,
    exists,
    contains_only_spark_output,
    literal_path,
    move,
)

ATTEMPTS_FOLDER = "_attempts"

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Batched datasets rely on the _SUCCESS marker, so it is enabled regardless of the cluster default.
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_SCRATCH_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``.

    The schema is inferred from the files so that a missing column causes an error. With an explicit
    schema, the column would be read as nulls and silently paid as zero.
    """
    return read_dataset(spark, f"{data_dir}/{name}.parquet")


def read_dataset(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the Parquet dataset at ``path``, treating glob characters literally."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(literal_path(path))


def load_rules(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> Rules:
    """Read the three rule tables from a folder."""
    return Rules(
        vehicles=load_table(spark, data_dir, "vehicles"),
        rate_card=load_table(spark, data_dir, "rate_card"),
        entitlements=load_table(spark, data_dir, "entitlements"),
        policy=policy,
    )


def create_dataset_writer(frame: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer for a new dataset, raising FileExistsError if ``path`` already exists."""
    if exists(frame.sparkSession, path):
        raise FileExistsError(f"{path} exists already")
    return frame.write.option(_SUCCESS_MARKER_SETTING, True)


def require_only_spark_files(spark: SparkSession, path: str) -> None:
    """Raise FileExistsError if a dataset's folder contains anything that Spark did not write."""
    if not contains_only_spark_output(spark, path):
        raise FileExistsError(f"{path} holds files that are not an earlier result")


def archive_previous_attempt(spark: SparkSession, folder: str, name: str) -> None:
    """Move any output of an interrupted run to ``_attempts`` so that the write can be retried."""
    if exists(spark, path := f"{folder}/{name}"):
        require_only_spark_files(spark, path)
        move(spark, path, f"{folder}/{ATTEMPTS_FOLDER}/{name}-{uuid4().hex}")


def write_dataset(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a new dataset to ``<folder>/<name>`` and read it back."""
    path = f"{folder}/{name}"
    create_dataset_writer(frame, path).parquet(path)
    return read_dataset(frame.sparkSession, path, frame.schema)


def stage(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame in shared scratch storage and return it with truncated lineage.

    Unlike a cache, the staged copy survives executor loss, and readers get column pruning,
    predicate pushdown and accurate size statistics for join planning.
    """
    return write_dataset(frame, create_scratch_folder(frame.sparkSession), "staged")


def stage_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Stage a DataFrame and return it with the aggregate metrics observed during the write."""
    observation = Observation()
    metric_cols = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return stage(frame.observe(observation, *metric_cols)), observation.get


def stage_pages(
    spark: SparkSession, pages: Iterable[DataFrame], schema: str
) -> DataFrame:
    """Stage DataFrames as one dataset, writing each before fetching the next to limit memory."""
    folder = create_scratch_folder(spark)
    for page in pages:
        page.write.mode("append").parquet(folder)
    return read_dataset(spark, folder, schema)


class IterationStager:
    """Stages each iteration's result and deletes the previous one once the write completes."""

    def __init__(self) -> None:
        self._latest: TemporaryFolder | None = None

    def stage(self, frame: DataFrame) -> DataFrame:
        """Stage a DataFrame. The result of the previous call is no longer readable afterwards."""
        previous, self._latest = self._latest, _create_temporary_folder(
            frame.sparkSession
        )
        staged_df = write_dataset(frame, self._latest.uri, "staged")
        if previous:
            previous.remove()
        return staged_df


def create_scratch_folder(spark: SparkSession) -> str:
    """Make a new folder under ``spark.checkpoint.dir``.

    It lasts until the end of the enclosing ``scratch_scope``, or else of the application.
    """
    return _create_temporary_folder(spark).uri


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data staged within the block on exit, so long-running jobs do not accumulate it."""
    with ExitStack() as scope:
        scope.callback(_SCRATCH_SCOPE.reset, _SCRATCH_SCOPE.set(scope))
        yield


def _create_temporary_folder(spark: SparkSession) -> TemporaryFolder:
    folder = TemporaryFolder(spark, _get_shared_folder(spark))
    if scope := _SCRATCH_SCOPE.get():
        scope.callback(folder.remove)
    return folder


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(_SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {_SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"
