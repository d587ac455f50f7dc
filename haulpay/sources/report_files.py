"""Read report files from a folder or from a deliveries table.

Both sources represent a file as a row with ``report_id`` (its name) and ``content`` (its bytes).
"""

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulpay.operators.balancing import repartition_by_weight
from haulpay.operators.joins import lookup_join
from haulpay.session import has_full_scan_parallelism, task_count
from haulpay.sources.datasets import stage, stage_pages
from haulpay.sources.filesystem import file_content, literal_path
from haulpay.sources.folder_tree import FolderTree

_BYTES_PER_BATCH = 8 << 20
_BYTES_PER_TASK = 128 << 20
# Estimated cost of opening a file, as the number of bytes that can be parsed in the same time.
_OPENING_BYTES = 4 << 10
_BROADCAST_BYTES = 32 << 20
_CONTENTS = "path string, content binary"
# Matches paths that Spark's readers skip or cannot open.
_REFUSED_BY_SPARK = r"/[._][^/]*\z|\._COPYING_\z|(?s)\A[^/]*+(//[^/]*)?+.*:"


def read_report_folder(
    spark: SparkSession, folder: str, skip: str | None = None
) -> DataFrame:
    """Read a single file, or every file in a folder regardless of name, as one row per file."""
    return read_listed_files(list_report_folder(spark, folder, skip), folder)


def list_report_folder(
    spark: SparkSession, folder: str, skip: str | None = None
) -> DataFrame:
    """List the ``report_id``, ``path`` and ``byte_count`` of every file, on any Hadoop file system.

    Files in subfolders are identified by their path relative to ``folder``, so two depots can use
    the same file name. Spark's built-in listing is unsuitable because it omits empty files and
    names that start with a dot or an underscore. Pass a regular expression as ``skip`` to exclude
    incomplete uploads.
    """
    return build_file_listing(FolderTree(spark, folder).files(), skip)


def build_file_listing(entries: DataFrame, skip: str | None = None) -> DataFrame:
    """Build a file listing from ``FolderTree`` entries.

    Files whose name contains a match for ``skip`` are flagged ``is_skipped``, as are aliases of
    entries that are already listed. Skipped files are audited but not read.
    """
    listing = entries.drop("parent", "is_folder", "changed_at")
    skip_flags = [F.col("report_id").rlike(skip)] if skip else []
    skip_flags += [F.col("is_alias")] if "is_alias" in listing.columns else []
    return (
        listing.withColumn("is_skipped", F.array_max(F.array(*skip_flags)))
        if skip_flags
        else listing
    )


def read_listed_files(listing: DataFrame, folder: str) -> DataFrame:
    """Replace ``path`` and ``byte_count`` with ``content``, null if the file cannot be opened.

    Files are balanced across tasks by size. A transient error, such as a lost connection, fails
    the task so that Spark retries it.
    """
    tree = FolderTree(listing.sparkSession, folder)
    filesystem = tree.filesystem

    def read_content(path: str | None) -> bytes | None:
        if path is None:
            return None
        try:
            with filesystem.open_input_stream(path, compression=None) as file:
                return file.read()
        except (FileNotFoundError, PermissionError):
            return None

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, byte_count = [], 0
            for read_count, path in enumerate(batch["path"].to_pylist(), 1):
                contents.append(read_content(path))
                byte_count += len(contents[-1] or b"")
                if byte_count >= _BYTES_PER_BATCH or read_count == len(batch):
                    files = batch[read_count - len(contents) : read_count].drop_columns(
                        ["path"]
                    )
                    yield files.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, byte_count = [], 0

    if "is_skipped" in listing.columns:
        listing = listing.withColumn(
            "path", F.when(~F.col("is_skipped"), F.col("path"))
        )
    if filesystem is None:
        return _read_via_hadoop(stage(listing), tree.page)
    weight = (
        F.when(F.col("path").isNotNull(), F.col("byte_count")).otherwise(0)
        + _OPENING_BYTES
    )
    balanced = repartition_by_weight(
        listing, "report_id", weight, _BYTES_PER_TASK
    ).drop("byte_count")
    schema = (
        balanced.drop("path").withColumn("content", F.lit(None).cast("binary")).schema
    )
    return balanced.mapInArrow(read_partition, schema)


def _read_via_hadoop(listing: DataFrame, page_size: int) -> DataFrame:
    """Read from a store that Python tasks cannot access, passing pages of paths to Spark's reader.

    Reads run on the executors. The driver fetches only the files that Spark's reader does not
    support (empty files and certain names), a few megabytes at a time.
    """
    spark = listing.sparkSession
    readable = listing.filter(F.col("path").isNotNull())
    is_unsupported = F.col("path").rlike(_REFUSED_BY_SPARK) | (F.col("byte_count") == 0)

    def iter_paths(files: DataFrame) -> Iterator[str]:
        return (row.path for row in files.select("path").toLocalIterator())

    def read_pages() -> Iterator[DataFrame]:
        supported_paths = map(
            literal_path, iter_paths(readable.filter(~is_unsupported))
        )
        while page_paths := list(islice(supported_paths, page_size)):
            yield spark.read.load(page_paths, "binaryFile").select("path", "content")
        buffered_rows, byte_count = [], 0
        for path in iter_paths(readable.filter(is_unsupported)):
            buffered_rows.append((path, content := file_content(spark, path)))
            byte_count += len(content or b"") + _OPENING_BYTES
            if byte_count >= _BYTES_PER_BATCH:
                yield spark.createDataFrame(buffered_rows, _CONTENTS)
                buffered_rows, byte_count = [], 0
        yield spark.createDataFrame(buffered_rows, _CONTENTS)

    # Force a sort-merge join: reports compress so well that Spark could otherwise broadcast them
    # based on their on-disk size.
    contents = stage_pages(spark, read_pages(), _CONTENTS).hint("merge")
    return lookup_join(listing, contents, ["path"]).drop("path", "byte_count")


def deduplicate_files(deliveries: DataFrame) -> DataFrame:
    """Deduplicate deliveries by file name. Deliveries with the same name are treated as copies.

    For a large archive, only the contents of duplicated files are shuffled, provided their IDs are
    few enough to broadcast. A small archive is shuffled in full, which also parallelises parsing.
    """
    if "content" in deliveries.columns and has_full_scan_parallelism(deliveries):
        duplicates = deliveries.groupBy("report_id").count().filter(F.col("count") > 1)
        if (duplicate_ids := _broadcast_ids_if_small(duplicates)) is not None:
            deduplicated = deliveries.join(
                duplicate_ids, "report_id", "left_semi"
            ).dropDuplicates(["report_id"])
            return deliveries.join(duplicate_ids, "report_id", "left_anti").union(
                deduplicated
            )
    return deliveries.dropDuplicates(["report_id"])


def filter_by_report_ids(deliveries: DataFrame, report_ids: DataFrame) -> DataFrame:
    """Filter deliveries to the given report IDs, broadcasting a small ID set to avoid a shuffle."""
    broadcast_ids = _broadcast_ids_if_small(report_ids)
    return deliveries.join(
        report_ids if broadcast_ids is None else broadcast_ids, "report_id", "left_semi"
    )


def decode_reports(files: DataFrame) -> DataFrame:
    """Replace ``content`` with ``byte_count``, ``is_readable`` and the decoded ``html`` text.

    Line endings are normalised to LF. ``html`` is null for invalid UTF-8, because lossy decoding
    could silently corrupt a name or a number. Files with null content are also unreadable, and
    ``is_readable`` is null for skipped files.
    """
    text = F.col("content").cast("string")
    is_readable = F.coalesce(F.is_valid_utf8(text), F.lit(False))
    if "is_skipped" in files.columns:
        is_readable = F.when(~F.col("is_skipped"), is_readable)
    normalised = text
    for line_ending in ("\r\n", "\r"):
        normalised = F.replace(normalised, F.lit(line_ending), F.lit("\n"))
    text = F.when(text.contains("\r"), normalised).otherwise(text)
    decoded_columns = {
        "byte_count": F.octet_length("content").cast("bigint"),
        "is_readable": is_readable,
        "html": F.when(is_readable, text),
    }
    return files.withColumns(decoded_columns).drop("content", "is_skipped")


def _broadcast_ids_if_small(files: DataFrame) -> DataFrame | None:
    report_ids = stage(files.select("report_id"))
    estimated_bytes = (
        report_ids.agg(F.sum(F.octet_length("report_id") + 32)).first()[0] or 0
    )
    return F.broadcast(report_ids) if estimated_bytes <= _BROADCAST_BYTES else None
