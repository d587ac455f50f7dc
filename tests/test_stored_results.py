"""Incrementally written results must tolerate interruptions, replays and late-arriving data."""

import time
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse
from uuid import uuid4

import pytest
from pytest import approx

from haulpay.plans.concurrency import run_concurrently
from haulpay.plans.ledger import SettlementLedger
from haulpay.plans.payroll import Payroll
from haulpay.plans.trip_store import TripStore
from haulpay.sources.batches import (
    BUCKETS_SETTING,
    BatchedDataset,
    KeyedTable,
    build_arrival_filters,
)
from haulpay.sources.datasets import (
    IterationStager,
    archive_previous_attempt,
    create_scratch_folder,
    scratch_scope,
    stage,
    write_dataset,
)
from tests.builders import (
    UNCLOSED_REPORT,
    make_correction,
    day,
    make_delivery,
    make_one_trip_report,
    settings,
    table,
    trips,
)


def inject_write_failure(monkeypatch, folder_name: str) -> None:
    """Make the next write to the named dataset fail, simulating an application crash."""
    original_write = BatchedDataset.write

    def failing_write(dataset, batch_id, rows):
        if f"/{folder_name}" in dataset.folder:
            monkeypatch.undo()
            raise InterruptedError
        return original_write(dataset, batch_id, rows)

    monkeypatch.setattr(BatchedDataset, "write", failing_write)


def test_stage_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    [uri] = stage(spark.range(5, numPartitions=1)).inputFiles()
    assert Path(urlparse(uri).path).is_relative_to(urlparse(checkpoint_dir).path)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark)


def test_scratch_scope_removes_only_files_staged_in_scope(spark):
    def stage_file():
        [uri] = stage(spark.range(1, numPartitions=1)).inputFiles()
        return Path(urlparse(uri).path)

    outer_path = stage_file()
    with scratch_scope():
        scoped_path = stage_file()
        assert scoped_path.exists()
    assert (outer_path.exists(), scoped_path.exists(), stage_file().exists()) == (
        True,
        False,
        True,
    )


def test_iteration_stager_removes_previous_iteration_after_write(spark):
    stager = IterationStager()
    first_df = stager.stage(spark.range(3, numPartitions=1))
    [uri] = first_df.inputFiles()
    assert stager.stage(first_df.filter("id > 0")).count() == 2
    assert not Path(urlparse(uri).path).exists()


@pytest.mark.parametrize(
    "name",
    [
        "detail",
        "detail/report.xls",
        "detail/2025/report.xls",
        "detail/_notes.txt",
        "detail/part-time drivers.xlsx",
        "detail/part-1.parquet",
        "detail/bucket=1/notes.txt",
    ],
)
def test_output_never_overwrites_unrelated_files(spark, tmp_path, name):
    path = tmp_path / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("kept")
    with pytest.raises(FileExistsError):
        write_dataset(spark.range(1), str(tmp_path), "detail")
    with pytest.raises(FileExistsError):
        archive_previous_attempt(spark, str(tmp_path), "detail")
    assert path.read_text() == "kept"


def test_existing_dataset_is_never_overwritten(spark, tmp_path):
    original_df = write_dataset(spark.range(3), str(tmp_path), "detail")
    with pytest.raises(FileExistsError):
        write_dataset(spark.range(1), str(tmp_path), "detail")
    assert original_df.count() == 3


def test_all_batch_attempts_are_retained_and_only_latest_is_read(spark, tmp_path):
    folder = tmp_path / "ledger [1]"
    written_files = set()
    dataset = BatchedDataset(spark, str(folder), "id bigint")
    for attempt in range(3):
        dataset.write(0, spark.range(attempt, attempt + 1, numPartitions=1))
        written_files |= {file.name for file in (folder / "batch-0").glob("*.parquet")}
    assert dataset.batch_ids() == [0] and dataset.read([0]).collect() == [(2,)]
    assert (
        len(written_files) == 3
        and {file.name for file in folder.rglob("*.parquet")} == written_files
    )


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []

    def run_slow_job():
        time.sleep(0.2)
        results.append(spark.range(3).count())

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, run_slow_job)
    assert results == [3]


@pytest.mark.parametrize(
    ("days", "batch_count"), [(range(10), 3), ([62.1] * 4, 3), ([1], 1), ([], 2)]
)
def test_arrival_filters_select_every_row_once_in_order(spark, days, batch_count):
    trips_df = trips(spark, *({"loaded_at": day(offset)} for offset in days))
    batches = [
        sorted(trips_df.filter(predicate).select("loaded_at").collect())
        for predicate in build_arrival_filters(trips_df, "loaded_at", batch_count)
    ]
    assert len(batches) <= batch_count
    assert [row.loaded_at for batch in batches for row in batch] == list(map(day, days))


@pytest.mark.parametrize("snapshot_every", [2, 100])
def test_keyed_table_upserts_deletes_and_snapshots(spark, tmp_path, snapshot_every):
    schema = "key string, value int"
    keyed_table = KeyedTable(spark, str(tmp_path), schema, ["key"], snapshot_every)

    def make_df(**values):
        return spark.createDataFrame(list(values.items()), schema)

    def make_keys_df(*keys):
        return make_df(**dict.fromkeys(keys)).select("key")

    assert keyed_table.read().collect() == []
    keyed_table.create(make_df(a=1, b=1, c=1))
    keyed_table.replace(0, make_keys_df("b", "c"), make_df(b=2, d=2))
    keyed_table.replace(1, make_keys_df("d"), make_df(b=None))
    keyed_table.merge(1, make_df(a=99))
    keyed_table.merge(2, make_df(c=4))
    assert sorted(keyed_table.read().collect()) == [("a", 1), ("b", None), ("c", 4)]
    assert keyed_table.read(within=make_keys_df("c", "d")).collect() == [("c", 4)]
    assert (tmp_path / "snapshots" / "batch-1").exists() == (snapshot_every == 2)
    with pytest.raises(FileExistsError):
        keyed_table.create(make_df(z=0))


def test_single_report_batch_reads_and_compacts_only_its_bucket(spark, tmp_path):
    def open_table():
        return KeyedTable(
            spark, str(tmp_path), "report_id string, pay int", ["report_id"], 2
        )

    initial_df = spark.range(100).selectExpr("string(id) AS report_id", "0 AS pay")
    with settings(spark, {BUCKETS_SETTING: "5"}):
        open_table().create(initial_df)
    keyed_table = open_table()
    key_df = initial_df.filter("report_id = '7'").select("report_id")
    for batch_id in range(3):
        keyed_table.replace(
            batch_id, key_df, key_df.selectExpr("*", f"{batch_id + 1} AS pay")
        )

    [bucket_name] = [
        bucket.name for bucket in tmp_path.glob("snapshots/batch-1/bucket=*")
    ]
    scanned_dirs = {
        Path(uri).parts[-4:-1] for uri in keyed_table.read(within=key_df).inputFiles()
    }
    assert scanned_dirs == {
        ("snapshots", "batch-1", bucket_name),
        ("changes", "batch-2", bucket_name),
    }
    assert len(list(tmp_path.glob("snapshots/batch--1/bucket=*"))) == 5
    assert dict(keyed_table.read().collect()) == {
        str(n): 3 * (n == 7) for n in range(100)
    }


def test_uncommitted_batch_is_ignored_then_replaced(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    uncommitted_dir = tmp_path / "changes" / "batch-0" / "bucket=3"
    uncommitted_dir.mkdir(parents=True)
    # Simulate a partially written Parquet file.
    (uncommitted_dir / f"part-00000-{uuid4()}.c000.snappy.parquet").write_bytes(b"PAR1")
    assert keyed_table.read().isEmpty()
    keyed_table.merge(keyed_table.next_batch_id(), spark.range(2))
    assert keyed_table.read().count() == 2
    [archived_file] = tmp_path.glob("changes/_attempts/batch-0-*/bucket=3/*.parquet")
    assert archived_file.read_bytes() == b"PAR1"


def test_interrupted_settlement_resumes_and_settles_each_file_once(
    spark, rules, tmp_path, monkeypatch
):
    early_files = [
        make_delivery("a", make_one_trip_report("Driver A")),
        make_delivery("empty", b""),
    ]
    late_files = [
        make_delivery(
            "b",
            make_one_trip_report("Driver A", "Driver B"),
            exported=5,
            fuel_price="10",
        )
    ]
    late_files.append(make_delivery("unclosed", UNCLOSED_REPORT, exported=5))
    indexed_ledger = SettlementLedger(spark, str(tmp_path), index_every=1)
    indexed_ledger.settle(table(spark, "report_files", early_files), rules)
    scanned_files = indexed_ledger._unfinished(
        table(spark, "report_files", early_files)
    ).inputFiles()
    assert scanned_files and all("/finished/" in uri for uri in scanned_files)

    # Redeliver "a" with different content so that reprocessing it would change its total.
    backlog_df = table(
        spark,
        "report_files",
        [make_delivery("a", make_one_trip_report("X", "Y")), *late_files, *late_files],
    )
    inject_write_failure(monkeypatch, "summary")
    with pytest.raises(InterruptedError):
        SettlementLedger(spark, str(tmp_path)).settle_backlog(backlog_df, rules)
    ledger = SettlementLedger(spark, str(tmp_path))
    assert ledger.detail.batch_ids() == [0, 1]
    assert {row.report_id for row in ledger.results().detail.collect()} == {"a"}

    ledger.settle_backlog(backlog_df, rules, files_per_batch=1)
    files_before = set(tmp_path.rglob("*"))
    ledger.settle_backlog(backlog_df, rules)
    assert set(tmp_path.rglob("*")) == files_before
    assert sorted(ledger.progress().collect()) == [
        ("a", "settled", 3, 2, approx(3000)),
        ("b", "settled", 4, 3, approx(2000)),
        ("empty", "no_tables", 0, 0, None),
        ("unclosed", "no_valid_table", 0, 0, None),
    ]
    assert set(ledger.rejections().collect()) == {
        ("empty", None, "no_tables"),
        ("unclosed", None, "no_valid_table"),
        ("unclosed", 0, "no_header"),
    }


def test_payroll_uses_latest_valid_export(spark, rules, tmp_path, monkeypatch):
    payroll = Payroll(spark, str(tmp_path))

    def merge_and_collect(*deliveries):
        payroll.merge(table(spark, "report_files", list(deliveries)), rules)
        return sorted(
            payroll.lines.read().select("depot", "driver", "report_id").collect()
        )

    first_batch = [
        make_delivery("one", make_one_trip_report("A", "B"), exported=1),
        make_delivery("other", make_one_trip_report("C"), exported=1, depot="D2"),
        make_delivery("homeless", make_one_trip_report("Z"), depot=None),
    ]
    assert merge_and_collect(*first_batch) == [
        ("D1", "A", "one"),
        ("D1", "B", "one"),
        ("D2", "C", "other"),
    ]

    second_batch = [
        make_delivery("tie a", make_one_trip_report("A"), exported=3),
        make_delivery("tie b", make_one_trip_report("B", "D"), exported=3),
        make_delivery("newest but empty", b"", exported=9),
        make_delivery("pays nobody", make_one_trip_report(""), exported=3, depot="D2"),
    ]
    inject_write_failure(monkeypatch, "exports")
    with pytest.raises(InterruptedError):
        merge_and_collect(*second_batch)
    expected = [("D1", "B", "tie b"), ("D1", "D", "tie b")]
    assert merge_and_collect(*second_batch) == expected

    stale_delivery = make_delivery(
        "older", make_one_trip_report("C"), exported=2, depot="D2"
    )
    assert merge_and_collect(stale_delivery, *first_batch, *second_batch) == expected
    expected_quarantine = [("homeless", "no_depot"), ("newest but empty", "no_tables")]
    assert sorted(payroll.quarantine.read().collect()) == expected_quarantine


def test_corrections_apply_in_event_time_order(spark, tmp_path):
    store = TripStore(spark, str(tmp_path))
    store.load(trips(spark, {}, {}, {}))
    newer_batch = [
        make_correction(5, row_idx=2, made=2, is_deleted=True),
        make_correction(7, row_idx=3, made=2, km="7", driver=None),
    ]
    older_batch = [
        make_correction(9, row_idx=2, made=1),
        make_correction(6, row_idx=3, made=2, km="6"),
        make_correction(1, row_idx=9, made=0),
    ]
    for batch in (newer_batch, older_batch, newer_batch, older_batch):
        store.merge(table(spark, "trip_corrections", batch))
    assert sorted(
        store.read().select("row_idx", "driver", "km", "correction_id").collect()
    ) == [
        (3, None, "7", 7),
        (4, "Driver A", "440", None),
        (9, "Driver A", "440", 1),
    ]
