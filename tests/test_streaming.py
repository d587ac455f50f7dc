"""Streaming tests. Each job restarts for every input batch and fails once after writing a batch."""

import os
import time
from dataclasses import replace
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pytest import approx

from haulpay.plans.ledger import SettlementLedger
from haulpay.sources.feeds import read_parquet_stream
from haulpay.streaming import reports
from haulpay.streaming import trips as trip_jobs
from haulpay.streaming.job import StreamJob
from tests.builders import (
    make_arrow_table,
    make_correction,
    day,
    make_delivery,
    make_one_trip_report,
    make_trip_rows,
    trips,
)


def run(job: StreamJob, replay: bool = False) -> list:
    """Process all available input. With ``replay``, first fail between batch write and commit."""

    def store_then_fail(batch_df, batch_id):
        job.store_batch(batch_df, batch_id)
        raise InterruptedError

    if replay:
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            replace(job, store_batch=store_then_fail).catch_up()
    job.catch_up()
    return sorted(job.result().collect())


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a factory for functions that ingest rows into a job and return its updated result."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def make_ingest_fn(table_name, build_job, *job_args):
        def ingest(*rows, replay=False):
            pq.write_table(
                make_arrow_table(table_name, list(rows)),
                landing_dir / f"{uuid4()}.parquet",
            )
            stream_df = read_parquet_stream(spark, str(landing_dir), table_name)
            return run(build_job(stream_df, str(tmp_path / "job"), *job_args), replay)

        return ingest

    return make_ingest_fn


def test_later_negative_distance_revokes_km_bonus(feed, rules, tmp_path):
    ingest = feed("trips", trip_jobs.track_km_bonus_progress, rules.entitlements)
    long_trip, ineligible_trip, negative_trip = make_trip_rows(
        {"km": "5,100"}, {"driver": "Nobody"}, {"km": "-150"}
    )
    assert ingest(long_trip, ineligible_trip) == [
        ("r", 0, "Driver A", 1, 5100, 0, 1500)
    ]
    assert ingest(negative_trip, replay=True) == [("r", 0, "Driver A", 2, 4950, 50, 0)]
    assert list(tmp_path.rglob("*.changelog")), "the state should be kept in RocksDB"


def test_late_trip_is_aggregated_into_its_event_time_week(feed, rules):
    ingest = feed("trips", trip_jobs.track_weekly_fuel, rules.vehicles)
    *on_time_trips, late_trip = make_trip_rows(
        {"loaded_at": day(7)},
        {"departed_at": day(70), "loaded_at": day(70), "km_per_l": None},
        {"departed_at": None},
        {"origin": "รถฝึก"},
        {"departed_at": day(6), "loaded_at": day(71), "km_per_l": "", "fuel_l": None},
    )
    ingest(*on_time_trips)
    assert ingest(late_trip, replay=True) == [
        (day(0).date(), "full_23m", 2, 880, 88, 1, 1),
        (day(70).date(), "full_23m", 1, 440, 88, 0, 0),
    ]


def test_out_of_order_trip_updates_adjacent_distance_bands(feed):
    ingest = feed("trips", trip_jobs.track_distance_bands)
    first_trip, late_trip, last_trip = make_trip_rows(
        {"km": "0"}, {"km": "900"}, {"km": "100"}
    )
    assert [row.distance_band for row in ingest(first_trip, last_trip)] == [
        "short_cont",
        "short_cont",
    ]
    assert [row.distance_band for row in ingest(late_trip, replay=True)] == [
        "long",
        "long",
        "short",
    ]


def test_job_is_marked_shared_at_second_earliest_load_time(feed):
    ingest = feed("trips", trip_jobs.track_shared_jobs)
    arrivals = [
        ("j", 5),
        ("", 1),
        ("", 2),
        ("tie", 3),
        ("tie", 3),
        ("j", 9),
        ("j", 7),
        ("j", 1),
    ]
    rows = make_trip_rows(
        *({"job_no": job_no, "loaded_at": day(offset)} for job_no, offset in arrivals)
    )
    tied_job_row = ("r", "tie", 2, day(3), day(3))
    assert ingest(*rows[:5]) == [tied_job_row]
    assert ingest(*rows[5:7], replay=True) == [
        ("r", "j", 3, day(5), day(7)),
        tied_job_row,
    ]
    assert ingest(rows[7]) == [("r", "j", 4, day(1), day(5)), tied_job_row]


def test_corrections_update_co_drivers_and_remove_deleted_drivers(spark, feed, rules):
    shared_job = {"job_no": "shared", "km_per_l": ""}
    base_df = trips(
        spark,
        shared_job,
        shared_job | {"driver": "Driver B"},
        shared_job | {"report_id": "s"},
    )
    ingest = feed("trip_corrections", trip_jobs.track_corrected_summary, base_df, rules)

    def make_summary_row(report_id, driver, bonus):
        return (report_id, driver, approx(bonus), 0, approx(bonus))

    unchanged_row = make_summary_row("s", "Driver A", 3000)
    deletion = make_correction(2, row_idx=3, made=2, is_deleted=True)
    assert ingest(deletion) == [make_summary_row("r", "Driver A", 3000), unchanged_row]
    stale_update = make_correction(1, row_idx=3, made=1, driver="Driver B")
    insertion = make_correction(3, row_idx=9, made=1, driver="Driver C", **shared_job)
    result = ingest(stale_update, insertion, deletion, replay=True)
    assert result == [
        make_summary_row("r", "Driver A", 1500),
        make_summary_row("r", "Driver C", 1500),
        unchanged_row,
    ]


def test_intake_deduplicates_files_regardless_of_lateness(feed):
    ingest = feed("report_files", reports.track_intake_health)
    # The first file's content is deliberately invalid UTF-8.
    corrupt_file = make_delivery("corrupt", b"\xff\xfe", received_at=day(7))
    ingest(corrupt_file, corrupt_file, make_delivery("recent", b"abc", exported=300))
    assert ingest(
        corrupt_file, make_delivery("empty", b"", received_at=day(7.01)), replay=True
    ) == [
        (day(0).date(), 4, 2, 2, 1, 1, 1),
        (day(300).date(), 1, 1, 3, 0, 0, 0),
    ]


def test_each_file_is_settled_exactly_once_regardless_of_age(spark, rules, tmp_path):
    job_dir = str(tmp_path / "job")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def prepare_job(files, days_old, **overrides):
        for name, content in files.items():
            (landing_dir / name).write_bytes(content)
            os.utime(landing_dir / name, (time.time() - days_old * 86_400,) * 2)
        job = reports.settle_report_stream(spark, str(landing_dir), job_dir, rules)
        return replace(job, **overrides)

    def collect_payees(job, replay=False):
        return [(row.report_id, row.driver) for row in run(job, replay)]

    first_batch = {"a (1).xls": make_one_trip_report("A")}
    expected = [("a (1).xls", "A"), ("b", "B")]
    assert (
        collect_payees(prepare_job(first_batch, days_old=1), replay=True)
        == expected[:1]
    )
    assert (
        collect_payees(
            prepare_job({"b": make_one_trip_report("B"), "empty": b""}, days_old=60)
        )
        == expected
    )
    # With a new checkpoint the stream rereads every file, so only the ledger prevents duplicates.
    assert (
        collect_payees(
            prepare_job(
                first_batch, days_old=0, folder=str(tmp_path / "new checkpoint")
            )
        )
        == expected
    )
    ledger = SettlementLedger(spark, job_dir)
    assert ledger.results().file_audit.count() == 3
    assert ledger.rejections().collect() == [("empty", None, "no_tables")]
