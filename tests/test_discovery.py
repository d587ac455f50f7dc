"""Tests for which folders are listed and which files are returned by each landing folder scan."""

import os
import time
from datetime import timedelta
from unittest.mock import patch

import pytest

from haulpay.plans.ledger import SettlementLedger
from haulpay.sources.discovery import FolderWatcher
from haulpay.sources.folder_tree import FolderTree
from haulpay.streaming.reports import settle_report_stream
from tests.builders import mounted, make_one_trip_report, write_files


@pytest.fixture
def land(tmp_path):
    def write_reports(*names: str, days_old: float = 0) -> None:
        write_files(
            tmp_path / "in", {name: make_one_trip_report(name) for name in names}
        )
        for name in names:
            os.utime(tmp_path / "in" / name, (time.time() - days_old * 86_400,) * 2)

    return write_reports


@pytest.fixture
def look(spark, tmp_path):
    """Scan with a new watcher; return the discovered names and the count of known folders listed."""

    def scan(
        save_state=True, input_dir=f"{tmp_path}/in", **options
    ) -> tuple[list[str], int]:
        watcher = FolderWatcher(spark, input_dir, f"{tmp_path}/marks", **options)
        discovery = watcher.look()
        discovered_rows = [] if discovery.files is None else discovery.files.collect()
        if save_state:
            watcher.remember(discovery)
        names = (
            row.report_id + "@" * row.asDict().get("is_alias", 0)
            for row in discovered_rows
        )
        return sorted(names), discovery.listed_folders

    return scan


def test_scan_lists_only_changed_folders_and_returns_only_changed_hour_buckets(
    land, look, tmp_path
):
    land("a", "north/04/b", "north/04/c", "south/d", days_old=30)
    expected_full_scan = (["a", "north/04/b", "north/04/c", "south/d"], 1)
    assert look(save_state=False) == look() == expected_full_scan
    assert look() == ([], 0)

    original_stat = (tmp_path / "in/north/04").stat()
    land("north/04/_late", days_old=400)
    os.utime(
        tmp_path / "in/north/04",
        ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns),
    )
    land("south/new/deep/.e")
    assert look() == (["north/04/_late", "south/new/deep/.e"], 2)
    assert look() == ([], 0)
    assert look(trust=timedelta(0)) == ([], 6)


def test_scan_handles_removed_recreated_and_symlinked_folders(land, look, tmp_path):
    land("north/a", "../april/b", "../may/c", days_old=3)
    (tmp_path / "in/latest").symlink_to("../april")
    assert look() == (["latest/b", "north/a"], 1)

    (tmp_path / "in/north").rename(tmp_path / "away")
    (tmp_path / "in/again").symlink_to("../april")
    assert look() == (["again@"], 1)

    land("north/d", days_old=3)
    (tmp_path / "in/next").symlink_to("../may")
    (tmp_path / "in/next").replace(tmp_path / "in/latest")
    discovered, _ = look()
    assert {"latest/c", "north/d"} <= set(discovered) and "again/b" not in discovered
    assert look() == ([], 0)


def test_store_without_folder_timestamps_is_relisted_without_duplicates(
    spark, land, look, tmp_path
):
    land("a", days_old=2)
    with mounted(spark, north=tmp_path / "in") as store:
        assert look(input_dir=f"{store}/") == (["north/a"], 1)
        state_paths = set((tmp_path / "marks").rglob("*"))
        assert look(input_dir=f"{store}/") == ([], 2)
        assert set((tmp_path / "marks").rglob("*")) == state_paths
        land("_b")
        assert look(input_dir=f"{store}/") == (["north/_b"], 2)


def test_idle_trigger_skips_folder_listing_and_ledger_read(
    spark, rules, land, tmp_path
):
    def catch_up():
        job = settle_report_stream(spark, f"{tmp_path}/in", f"{tmp_path}/job", rules)
        job.catch_up()
        return sorted(row.report_id for row in job.result().collect())

    land("a", "north/b")
    assert catch_up() == ["a", "north/b"]
    with (
        patch.object(FolderTree, "walk", side_effect=AssertionError),
        patch.object(SettlementLedger, "_unfinished", side_effect=AssertionError),
        patch.object(
            FolderWatcher, "look", autospec=True, side_effect=FolderWatcher.look
        ) as scan_spy,
    ):
        assert catch_up() == ["a", "north/b"] and scan_spy.called
    land("north/_late", "north/b", days_old=90)
    assert catch_up() == ["a", "north/_late", "north/b"]
