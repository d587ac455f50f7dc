"""Recursively list a folder on any file system that Spark can read, including hidden files.

The traversal is breadth-first and each level is staged, so the full listing is never in memory.

* On local and mounted disks, one task streams each folder's names in pages, and the slower
  ``stat`` calls are distributed across all tasks.
* Other stores support paginated listing only through Hadoop, which Python tasks cannot call, so
  the driver lists them page by page. When a level has at least one folder per task and Arrow can
  access the store, listing runs on the executors, each holding one folder's listing at a time.
"""

import os
import stat
import sys
import time
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from haulpay.operators.joins import lookup_join, anti_join
from haulpay.session import task_count
from haulpay.sources.datasets import stage_with_metrics, stage_pages
from haulpay.sources.filesystem import (
    exists,
    folder_entries,
    is_folder,
    qualify_path,
    task_filesystem,
)

# Pickle this module's helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_SETTING = "spark.haulpay.listingPage"
DEFAULT_PAGE = 10_000

_ExpandFn = Callable[[dict], Iterable[tuple]]
_NAMES = "report_id string, parent string, path string"
_ENTRIES = f"{_NAMES}, is_folder boolean, byte_count bigint, changed_at bigint"
# Worst-case folder timestamp resolution in seconds, for whole-second and sub-second timestamps.
_COARSE_TICK, _FINE_TICK = 2.0, 0.05


class FolderTree:
    """Lists a folder and all of its descendants.

    Each entry has a ``report_id`` (its path relative to the root), ``parent`` (the parent's
    relative path), resolved ``path`` (null if it cannot be opened), ``is_folder``, ``byte_count``
    and ``changed_at``. For folders, ``changed_at`` is set only if the file system updates it
    whenever the folder's entries change.

    Attributes:
        filesystem: Arrow file system used by tasks, or None if only Hadoop can access the paths.
        root: The ``path`` of the root folder.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        if not exists(spark, folder):
            raise FileNotFoundError(folder)
        self.spark = spark
        self._folder = qualify_path(spark, folder)
        self.page = int(spark.conf.get(PAGE_SETTING, str(DEFAULT_PAGE)))
        try:
            self.filesystem, self.root = task_filesystem(spark, folder)
        except OSError:
            self.filesystem, self.root = None, self._folder.rstrip("/")
        self._is_local = isinstance(self.filesystem, fs.LocalFileSystem)
        if self._is_local:
            self.root = os.path.realpath(self.root)

    def top(self) -> DataFrame:
        """Return the root folder as a starting row for ``walk``, with an empty ``report_id``."""
        columns = {"report_id": F.lit(""), "path": F.lit(self.root)}
        root_df = self.spark.range(1, numPartitions=1).withColumns(columns).drop("id")
        return root_df.withColumn("changed_at", F.lit(None).cast("bigint"))

    def files(self) -> DataFrame:
        """Return the entries of all files, or of the root itself if it is a file."""
        if is_folder(self.spark, self._folder):
            return self.walk(self.top(), 1).where("NOT is_folder")
        name = self._folder.rpartition("/")[2]
        return self.top().withColumns(
            {"report_id": F.lit(name), "byte_count": F.lit(0)}
        )

    def walk(
        self, folders: DataFrame, count: int, known: DataFrame | None = None
    ) -> DataFrame:
        """Recursively list the ``count`` given folders, without descending into ``known`` ones.

        An entry reachable through multiple symlinks is listed under one canonical name: its real
        path if that is inside the tree, otherwise the known, shallowest or lexicographically first
        name, in that order. Any other names are returned as files with ``is_alias`` set.

        ``known`` is a result of ``look_up``. If given, listing waits for the file system clock to
        advance past ``changed_at``, so any change the listing misses is guaranteed to update it.
        """
        levels, has_aliases = [], False
        visited = [folders if known is None else known]
        while not levels or count:
            if known is not None:
                _wait_for_mtime_tick(folders)
            level, metrics = self._stage_level(
                self._list(folders, count), visited + levels
            )
            folders = level.where("is_folder")
            count = metrics["folders"]
            if known is not None and count:
                new_folders = anti_join(
                    folders, known.where("is_there").select("report_id", "path")
                )
                folders, count = new_folders, new_folders.count()
            levels.append(level)
            has_aliases |= metrics["aliases"] > 0
        entries = reduce(DataFrame.union, levels)
        return entries if has_aliases else entries.drop("is_alias")

    def look_up(self, folders: DataFrame) -> DataFrame:
        """Return each folder's existence (``is_there``) and ``changed_at`` without listing it.

        A folder counts as existing only if its name still resolves to the same path.
        """
        root, filesystem = self.root, self.filesystem

        def stat_local(folder: dict) -> Iterator[tuple]:
            name, path = folder.values()
            *_, real_path, is_dir, _, changed_at = _build_local_entry(
                name, None, f"{root}/{name}", follow=True
            )
            yield name, path, is_dir and real_path == path, changed_at

        def stat_hdfs(folder: dict) -> Iterator[tuple]:
            info = filesystem.get_file_info(folder["path"])
            yield *folder.values(), info.type == fs.FileType.Directory, info.mtime_ns

        paths_df = folders.select("report_id", "path")
        if not (self._is_local or isinstance(filesystem, fs.HadoopFileSystem)):
            return paths_df.selectExpr(
                "*", "true AS is_there", "bigint(NULL) AS changed_at"
            )
        schema = "report_id string, path string, is_there boolean, changed_at bigint"
        return self._in_tasks(
            paths_df, stat_local if self._is_local else stat_hdfs, schema
        )

    def _list(self, folders: DataFrame, count: int) -> DataFrame:
        folders, filesystem = folders.select("report_id", "path"), self.filesystem
        if self._is_local:
            names = self._in_tasks(folders, names_on_disk, _NAMES, count)
            return self._in_tasks(
                names, lambda name: [_build_local_entry(**name)], _ENTRIES
            )
        if filesystem and count >= task_count(self.spark):
            return self._in_tasks(
                folders, lambda row: _list_arrow_entries(filesystem, row), _ENTRIES
            )

        def list_on_driver() -> Iterator[tuple]:
            for parent, path in folders.toLocalIterator():
                for entry in folder_entries(
                    self.spark, f"{self._folder.rstrip('/')}/{parent}"
                ):
                    yield _build_remote_entry(parent, path, *entry)

        tables = map(
            pa.table, pages(list_on_driver(), _ddl_to_arrow_type(_ENTRIES), self.page)
        )
        page_dfs = (self.spark.createDataFrame(table, _ENTRIES) for table in tables)
        return stage_pages(self.spark, page_dfs, _ENTRIES)

    def _in_tasks(
        self, rows: DataFrame, expand: _ExpandFn, schema: str, count: int = 0
    ) -> DataFrame:
        """Flat-map ``expand`` over the rows, repartitioning first unless the row ``count`` is 1."""
        arrow_type = _ddl_to_arrow_type(schema)
        page_size = self.page

        def expand_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            input_rows = (row for batch in batches for row in batch.to_pylist())
            return pages(
                (result for row in input_rows for result in expand(row)),
                arrow_type,
                page_size,
            )

        partitioned_df = (
            rows
            if count == 1
            else rows.repartition(task_count(self.spark), "report_id")
        )
        return partitioned_df.mapInArrow(expand_partition, schema)

    def _stage_level(
        self, entries: DataFrame, visited: list[DataFrame]
    ) -> tuple[DataFrame, dict]:
        """Stage entries with an ``is_alias`` flag, and count aliases and non-alias folders."""
        path, name = F.col("path"), F.col("report_id")
        is_outside = ~F.concat(path, F.lit("/")).startswith(f"{self.root}/")
        counts = {"folders": "is_folder", "aliases": "is_alias", "outside": is_outside}
        counts = {label: F.count_if(condition) for label, condition in counts.items()}

        is_internal_link = ~is_outside & (
            path != F.concat(F.lit(f"{self.root}/"), name)
        )
        level, metrics = stage_with_metrics(
            _flag_aliases(entries, is_internal_link), **counts
        )
        if not metrics["outside"]:
            return level, metrics
        candidates = [
            df.where(is_outside).select(
                path, F.struct(F.lit(priority), name).alias("claim")
            )
            for priority, df in enumerate([*visited, level])
        ]
        canonical_names = (
            reduce(DataFrame.union, candidates)
            .groupBy(path)
            .agg(F.min("claim").alias("claim"))
        )
        is_duplicate = F.col("is_alias") | (F.col("claim.report_id") != name)
        flagged_df = _flag_aliases(
            lookup_join(level, canonical_names, ["path"]), is_duplicate
        )
        return stage_with_metrics(flagged_df.drop("claim"), **counts)


def pages(
    rows: Iterator[tuple], kind: pa.StructType, size: int
) -> Iterator[pa.RecordBatch]:
    """Lazily group rows into Arrow record batches of up to ``size`` rows."""
    while page := list(islice(rows, size)):
        yield pa.RecordBatch.from_struct_array(pa.array(page, kind))


def names_on_disk(folder: dict) -> Iterator[tuple[str, str, str | None]]:
    """Stream the names in a local folder. Non-UTF-8 names are escaped and have a null path."""
    parent = folder["report_id"]
    try:
        entries = os.scandir(folder["path"].encode())
    except (FileNotFoundError, NotADirectoryError):
        return
    with entries:
        for entry in entries:
            name = entry.name.decode(errors="backslashreplace")
            path = entry.path.decode() if name.encode() == entry.name else None
            yield _join_relative_path(parent, name), parent, path


def _build_local_entry(
    report_id: str, parent: str | None, path: str | None, follow: bool = False
) -> tuple:
    """Build a local path's entry. Broken links, pipes and devices are files with a null path."""
    unreadable_entry = (report_id, parent, None, False, 0, None)
    if path is None:
        return unreadable_entry
    try:
        if follow or stat.S_ISLNK((status := os.lstat(path.encode())).st_mode):
            path = os.path.realpath(path.encode()).decode()
            status = os.lstat(path.encode())
    except (FileNotFoundError, NotADirectoryError, PermissionError, UnicodeDecodeError):
        return unreadable_entry
    if stat.S_ISDIR(status.st_mode):
        # Use ctime because copy tools can backdate a folder's mtime but not its ctime.
        return report_id, parent, path, True, 0, status.st_ctime_ns
    if stat.S_ISREG(status.st_mode):
        return (
            report_id,
            parent,
            path,
            False,
            status.st_size,
            status.st_mtime_ns % 2**63,
        )
    return unreadable_entry


def _list_arrow_entries(filesystem: fs.FileSystem, folder: dict) -> Iterator[tuple]:
    for info in filesystem.get_file_info(
        fs.FileSelector(folder["path"], allow_not_found=True)
    ):
        metadata = (
            info.type == fs.FileType.Directory,
            info.size or 0,
            info.mtime_ns or 0,
        )
        yield _build_remote_entry(
            folder["report_id"], folder["path"], info.base_name, *metadata
        )


def _build_remote_entry(
    parent: str, path: str, name: str, is_dir: bool, size: int, mtime_ns: int
) -> tuple:
    changed_at = None if is_dir else mtime_ns % 2**63
    return (
        _join_relative_path(parent, name),
        parent,
        f"{path}/{name}",
        is_dir,
        size,
        changed_at,
    )


def _join_relative_path(parent: str, name: str) -> str:
    return f"{parent}/{name}" if parent else name


def _flag_aliases(entries: DataFrame, condition: Column) -> DataFrame:
    is_alias = F.coalesce(condition, F.lit(False))
    return entries.withColumns(
        {"is_alias": is_alias, "is_folder": F.col("is_folder") & ~is_alias}
    )


def _wait_for_mtime_tick(folders: DataFrame) -> None:
    is_coarse = folders.agg(
        F.bool_or(F.col("changed_at") % 1_000_000_000 == 0)
    ).first()[0]
    time.sleep(_COARSE_TICK if is_coarse else _FINE_TICK)


def _ddl_to_arrow_type(schema: str) -> pa.StructType:
    return to_arrow_type(StructType.fromDDL(schema))
