"""Incrementally discover files added since the last scan, without reprocessing all earlier ones.

State is tracked per folder rather than per file:

* A *change marker*: the time the folder's entries last changed. A folder with an unchanged marker
  is not listed.
* A *digest* of file names for each hour of modification time. When a folder is listed, only files
  in hours with a new digest are returned.

There is no watermark, so late-arriving files with old timestamps are still discovered. Object
stores have no folder timestamps, so they are listed on every scan and only the digests save work.
"""

import time
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulpay.operators.joins import latest, lookup_join, semi_join, anti_join
from haulpay.sources.batches import KeyedTable
from haulpay.sources.datasets import stage, stage_with_metrics
from haulpay.sources.folder_tree import FolderTree

DEFAULT_CACHE_TTL = timedelta(days=1)

_SCHEMA = (
    "report_id string, path string, root string, is_there boolean, changed_at bigint, "
    "listed_at double, digests array<bigint>"
)
_FOLDER_KEYS = ["report_id", "path"]
_HOUR_NS = 3_600_000_000_000


@dataclass(frozen=True)
class DiscoveryResult:
    """The result of a single scan.

    Attributes:
        files: ``FolderTree`` entries for all new files, plus any other files with the same folder
            and modification hour. None if there are no such files.
        marks: Marker updates to commit after the files are processed. None if nothing changed.
        listed_folders: Number of previously known folders that had to be listed.
    """

    files: DataFrame | None = None
    marks: DataFrame | None = None
    listed_folders: int = 0


class FolderWatcher:
    """Scans for new files under ``watched`` and persists its state in ``folder``.

    ``trust`` is the TTL of a change marker, measured from when its folder was listed. It bounds
    discovery latency on mounted stores that do not update folder timestamps. With a TTL of zero,
    every scan lists all folders.

    A symlinked folder outside the tree keeps the name it was first listed under. Later names remain
    aliases even after the original link is removed, so that its files are not paid twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        watched: str,
        folder: str,
        trust: timedelta = DEFAULT_CACHE_TTL,
    ) -> None:
        self._spark = spark
        self._watched = watched
        self._trust = trust
        self._marks = KeyedTable(spark, folder, _SCHEMA, _FOLDER_KEYS)

    def look(self) -> DiscoveryResult:
        """Scan for new files. The same files are returned again until ``remember`` is called."""
        tree = FolderTree(self._spark, self._watched)
        now = time.time()
        is_present = F.col("is_there")
        is_stale = F.col("is_due")
        counts = {
            "due": F.count_if(is_stale),
            "listed": F.count_if(is_stale & is_present),
        }
        folders, counts = stage_with_metrics(self._known_folders(tree, now), **counts)
        if not counts["due"]:
            return DiscoveryResult()
        stale_folders = folders.filter(is_stale)
        entries = tree.walk(
            stale_folders.filter(is_present), counts["listed"], known=folders
        )

        files = entries.filter("NOT is_folder").selectExpr(
            "*", f"changed_at DIV {_HOUR_NS} AS hour"
        )
        hourly_digests = stage(_compute_hourly_digests(files))
        stored_digests = stale_folders.select(
            "report_id", F.explode("was.digests")
        ).toDF("parent", "digest")
        changed_hours = _stage_if_nonempty(
            anti_join(hourly_digests, stored_digests).drop("digest")
        )
        candidate_files = (
            None
            if changed_hours is None
            else semi_join(files, changed_hours).drop("hour")
        )

        added = anti_join(
            entries.filter("is_folder"),
            folders.filter(is_present).select(*_FOLDER_KEYS),
        )
        added = added.withColumn("is_there", F.lit(True))
        markers = _build_marker_updates(
            stale_folders.unionByName(added, allowMissingColumns=True), hourly_digests
        )
        markers = markers.withColumns(
            {"root": F.lit(tree.root), "listed_at": F.lit(now)}
        )
        return DiscoveryResult(
            candidate_files, _stage_if_nonempty(markers), counts["listed"]
        )

    def remember(self, discovery: DiscoveryResult) -> None:
        """Commit a scan's marker updates to record that its files have been processed."""
        if discovery.marks is not None:
            self._marks.merge(self._marks.next_batch_id(), discovery.marks)

    def _known_folders(self, tree: FolderTree, now: float) -> DataFrame:
        """Return each folder's current state, stored state (``was``) and staleness (``is_due``)."""
        stored = self._marks.read().filter(F.col("root") == tree.root)
        subfolders = stored.filter(F.col("report_id") != "").select(*tree.top().columns)
        previous_state = F.struct(
            "is_there", "changed_at", "listed_at", "digests"
        ).alias("was")
        folders = tree.look_up(tree.top().union(subfolders))
        folders = lookup_join(
            folders, stored.select(*_FOLDER_KEYS, previous_state), _FOLDER_KEYS
        )

        is_within_ttl = F.col("was.listed_at") > now - self._trust.total_seconds()
        is_marker_valid = is_within_ttl & (
            F.col("changed_at") == F.col("was.changed_at")
        )
        has_changed = F.when(F.col("is_there"), ~is_marker_valid.eqNullSafe(True))
        return folders.withColumn(
            "is_due", has_changed.otherwise(F.col("was.is_there"))
        )


def _stage_if_nonempty(df: DataFrame) -> DataFrame | None:
    staged_df, metrics = stage_with_metrics(df, rows=F.count("*"))
    return staged_df if metrics["rows"] else None


def _compute_hourly_digests(files: DataFrame) -> DataFrame:
    names_hash = F.bit_xor(F.xxhash64("report_id"))
    digest = F.xxhash64("hour", F.count("*"), names_hash).alias("digest")
    return files.groupBy("parent", "hour").agg(digest)


def _build_marker_updates(scanned: DataFrame, hourly_digests: DataFrame) -> DataFrame:
    """Build the marker rows to upsert for listed or deleted folders, skipping no-op updates."""
    digests = hourly_digests.groupBy(F.col("parent").alias("report_id"))
    digests = digests.agg(F.sort_array(F.collect_list("digest")).alias("digests"))
    # Deduplicate: a folder that was deleted and recreated during the scan appears twice.
    folders = latest(
        scanned[[*_FOLDER_KEYS, "is_there", "changed_at", "was"]],
        _FOLDER_KEYS,
        ["is_there"],
    )
    has_no_marker = (
        F.col("is_there") & F.col("was.is_there") & F.col("changed_at").isNull()
    )
    is_unchanged = has_no_marker & F.col("digests").eqNullSafe(F.col("was.digests"))
    return (
        lookup_join(folders, digests, ["report_id"])
        .filter(~is_unchanged.eqNullSafe(True))
        .drop("was")
    )
