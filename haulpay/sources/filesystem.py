"""Hadoop FileSystem helpers for operations that the DataFrame API does not provide."""

import re
from collections.abc import Iterator, Sequence
from contextlib import closing
from uuid import uuid4

from py4j.java_gateway import JavaObject, is_instance_of
from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.errors import IllegalArgumentException
from pyspark.sql import SparkSession

from haulpay.sources.arrow_stores import open_filesystem

# Glob patterns for Spark's part files, marker files and their checksums.
_WRITE_ID_GLOB = "????????-????-????-????-????????????"
_PART_FILE_GLOB = (
    f"part-[0-9]*-{_WRITE_ID_GLOB}{{-,.,_[0-9]*.}}c[0-9][0-9][0-9]{{.csv,*.parquet}}"
)
_SPARK_OUTPUT_GLOB = (
    f"{{{_PART_FILE_GLOB},.{_PART_FILE_GLOB}.crc,_SUCCESS,._SUCCESS.crc,_temporary}}"
)
# Errors on opening a file that a retry would not fix.
_NON_RETRYABLE_EXCEPTIONS = (
    "java.io.FileNotFoundException",
    "java.nio.file.AccessDeniedException",
    "org.apache.hadoop.security.AccessControlException",
)


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path, configured like Spark's own readers and writers."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(_get_hadoop_conf(spark)), hadoop_path


def _get_hadoop_conf(spark: SparkSession) -> JavaObject:
    return spark._jsparkSession.sessionState().newHadoopConf()


class TemporaryFolder:
    """A temporary folder under ``parent``, deleted on request or on application exit.

    It generates a unique name, so cleanup can only ever delete files created by this run.
    """

    def __init__(
        self, spark: SparkSession, parent: str, prefix: str = "haulpay-"
    ) -> None:
        self.name = f"{prefix}{uuid4().hex}"
        self._filesystem, self._location = _resolve_path(spark, f"{parent}/{self.name}")
        self._filesystem.mkdirs(self._location)
        self._filesystem.deleteOnExit(self._location)
        self.uri: str = self._filesystem.makeQualified(self._location).toString()

    def keep(self) -> None:
        """Cancel deletion on application exit."""
        self._filesystem.cancelDeleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._filesystem.delete(self._location, True)
        self.keep()


def literal_path(path: str) -> str:
    """Escape glob characters so Spark's readers do not treat ``[1]`` or ``*`` as patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def task_filesystem(spark: SparkSession, path: str) -> tuple[fs.FileSystem, str]:
    """Return a serializable Arrow file system for Python tasks, and ``path`` resolved within it.

    Hadoop resolves any mount table to the underlying store and supplies the configuration.
    Raises OSError if Arrow cannot access that store.
    """
    filesystem, hadoop_path = _resolve_path(spark, path)
    hadoop_path = filesystem.makeQualified(hadoop_path)
    missing_suffix = ""
    while not (hadoop_path.isRoot() or filesystem.exists(hadoop_path)):
        hadoop_path, missing_suffix = (
            hadoop_path.getParent(),
            f"/{hadoop_path.getName()}{missing_suffix}",
        )
    uri = filesystem.resolvePath(hadoop_path).toUri()
    hadoop_conf = _get_hadoop_conf(spark)
    store_path = uri.getPath().rstrip("/") + missing_suffix
    arrow_fs, root = open_filesystem(
        uri.getScheme(),
        uri.getAuthority() or "",
        store_path,
        hadoop_conf.getPropsWithPrefix,
    )
    arrow_fs.get_file_info(root)
    return arrow_fs, root


def contains_only_spark_output(spark: SparkSession, path: str) -> bool:
    """Return whether a path is missing or is a folder containing only Spark output."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return True
    partitions = list_matching_names(spark, path, "?*=*")
    num_recognised = len(partitions) + len(_glob(spark, path, _SPARK_OUTPUT_GLOB))
    return num_recognised == len(filesystem.listStatus(hadoop_path)) and all(
        contains_only_spark_output(spark, f"{path}/{partition}")
        for partition in partitions
    )


def list_completed_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """List the names of subfolders that contain a ``_SUCCESS`` marker."""
    return [
        status.getPath().getParent().getName()
        for status in _glob(spark, folder, "*/_SUCCESS")
    ]


def list_matching_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names in a folder that match a glob pattern."""
    return [status.getPath().getName() for status in _glob(spark, folder, pattern)]


def folder_entries(
    spark: SparkSession, folder: str
) -> Iterator[tuple[str, bool, int, int]]:
    """Yield ``(name, is_folder, size, mtime_ns)`` for each entry in a folder.

    Listings of remote stores are paginated, and mount points are followed. A missing folder
    yields no entries.
    """
    filesystem, hadoop_path = _resolve_path(spark, folder)
    if filesystem.isDirectory(hadoop_path):
        entries = filesystem.listStatusIterator(hadoop_path)
        while entries.hasNext():
            path = (entry := entries.next()).getPath()
            if not (is_file := entry.isFile()) and entry.isSymlink():
                is_file = (entry := filesystem.getFileStatus(path)).isFile()
            yield path.getName(), not is_file, entry.getLen(), entry.getModificationTime() * 10**6


def file_content(spark: SparkSession, path: str) -> bytes | None:
    """Read a file's bytes. Return None if it is missing, access is denied or Hadoop rejects it."""
    try:
        filesystem, hadoop_path = _resolve_path(spark, path)
        with closing(filesystem.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes())
    except IllegalArgumentException:
        return None
    except Py4JJavaError as error:
        gateway = spark.sparkContext._gateway
        if any(
            is_instance_of(gateway, error.java_exception, cls)
            for cls in _NON_RETRYABLE_EXCEPTIONS
        ):
            return None
        raise


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path: absolute and including the scheme."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def is_same_filesystem(spark: SparkSession, *paths: str) -> bool:
    """Return whether all paths are on the same file system."""
    return (
        len({_resolve_path(spark, path)[0].getUri().toString() for path in paths}) == 1
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing folder."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.isDirectory(hadoop_path)


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    if not filesystem.mkdirs(hadoop_path):
        raise OSError(f"{path} could not be made")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising FileExistsError if the target already exists."""
    (filesystem, src), (_, dst) = _resolve_path(spark, source), _resolve_path(
        spark, target
    )
    if filesystem.exists(dst):
        raise FileExistsError(target)
    if not (filesystem.mkdirs(dst.getParent()) and filesystem.rename(src, dst)):
        raise OSError(f"{source} could not be moved to {target}")


def _glob(spark: SparkSession, folder: str, pattern: str) -> Sequence[JavaObject]:
    filesystem, glob_path = _resolve_path(spark, f"{literal_path(folder)}/{pattern}")
    return filesystem.globStatus(glob_path) or ()
