"""Tests for listing and reading folders: mount tables, symlinks, pagination and partition balance."""

import tracemalloc
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.errors import IllegalArgumentException
from pyspark.sql import functions as F
from pytest import approx

from haulpay.operators.balancing import repartition_by_weight
from haulpay.plans.settle import export_sheets, settle_report_folder
from haulpay.session import task_count
from haulpay.sources import folder_tree, report_files
from haulpay.sources.arrow_stores import open_filesystem
from haulpay.sources.folder_tree import PAGE_SETTING, FolderTree, names_on_disk, pages
from haulpay.sources.report_files import read_report_folder
from tests.builders import mounted, make_one_trip_report, settings, write_files

FILE_NAMES = [
    "a.xls",
    "_b.xls",
    ".c.xls",
    "_depot/d.xls",
    "e [1] {2}*.xls",
    "f%20g+#?.xls",
    "รายงาน.gz",
]


def collect_file_statuses(settlement) -> dict[str, str]:
    return dict(settlement.file_audit.select("report_id", "status").collect())


def test_settlement_reads_and_writes_through_mount_table(spark, rules, tmp_path):
    valid_files = dict.fromkeys(
        [*FILE_NAMES, "h 14:11.xls"], make_one_trip_report("Driver A")
    )
    write_files(tmp_path / "in", valid_files | {"empty": b""})
    with mounted(spark, payroll=tmp_path) as mount_uri:
        folders = f"{mount_uri}/payroll/in", f"{mount_uri}/payroll/out/april"
        assert isinstance(FolderTree(spark, folders[0]).filesystem, fs.LocalFileSystem)
        result = settle_report_folder(spark, *folders, rules, exports=[export_sheets])
        assert collect_file_statuses(result) == dict.fromkeys(
            valid_files, "settled"
        ) | {"empty": "no_tables"}
    assert len(list((tmp_path / "out/april/sheets").iterdir())) == 2 * len(valid_files)


def test_hadoop_only_filesystem_falls_back_to_paginated_spark_reads(
    spark, rules, tmp_path
):
    files = {
        f"{depot}/{name}": make_one_trip_report(name)
        for depot in "xy"
        for name in FILE_NAMES
    }
    write_files(tmp_path, files | {"x/empty": b"", "y/i.part": b"<ta"})
    with (
        mounted(spark, x=tmp_path / "x", y=tmp_path / "y") as mount_uri,
        settings(spark, {PAGE_SETTING: "6"}),
        patch.object(
            report_files, "file_content", wraps=report_files.file_content
        ) as file_content_spy,
    ):
        assert FolderTree(spark, f"{mount_uri}/").filesystem is None
        result = settle_report_folder(
            spark, f"{mount_uri}/", f"{tmp_path}/out", rules, skip="part$"
        )

        # Hadoop cannot list a file name with a colon. Fail rather than silently skip the file.
        write_files(tmp_path, {"y/h 14:11.xls": b"<p>"})
        with pytest.raises(IllegalArgumentException, match="h 14:11.xls"):
            read_report_folder(spark, f"{mount_uri}/")

    unsettled_statuses = {"x/empty": "no_tables", "y/i.part": "skipped"}
    assert (
        collect_file_statuses(result)
        == dict.fromkeys(files, "settled") | unsettled_statuses
    )
    payees_df = result.summary.filter("row_kind = 'data'").select("report_id", "driver")
    assert dict(payees_df.collect()) == {name: name[2:] for name in files}
    fetched_names = {
        call.args[1].rpartition("/")[2] for call in file_content_spy.call_args_list
    }
    assert fetched_names == {"_b.xls", ".c.xls", "empty"}


def test_wide_remote_directory_levels_are_listed_on_executors(spark, tmp_path):
    files = {
        f"{depot}/{name}": b"x"
        for depot in range(task_count(spark))
        for name in FILE_NAMES[:3]
    }
    write_files(tmp_path / "in", files)
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    with (
        patch.object(folder_tree, "task_filesystem", return_value=(remote_fs, "in")),
        patch.object(
            folder_tree, "folder_entries", wraps=folder_tree.folder_entries
        ) as folder_entries_spy,
    ):
        assert dict(read_report_folder(spark, f"{tmp_path}/in").collect()) == files
    assert folder_entries_spy.call_count == 1


def test_arrow_s3_filesystem_uses_hadoop_bucket_config():
    # The credentials and endpoints are dummy values.
    hadoop_conf = {
        "fs.s3a.access.key": "general",
        "fs.s3a.secret.key": "not a secret",
        "fs.s3a.endpoint": "storage.invalid",
        "fs.s3a.endpoint.region": "nowhere-1",
        "fs.s3a.path.style.access": "true",
        "fs.s3a.bucket.reports.access.key": "own",
        "fs.s3a.bucket.other.endpoint": "elsewhere.invalid",
    }

    def get_conf_by_prefix(prefix: str) -> dict[str, str]:
        return {
            key[len(prefix) :]: hadoop_conf[key]
            for key in hadoop_conf
            if key.startswith(prefix)
        }

    options = {"endpoint_override": "storage.invalid", "region": "nowhere-1"}
    expected = fs.S3FileSystem(access_key="own", secret_key="not a secret", **options)
    assert open_filesystem("s3a", "reports", "/april", get_conf_by_prefix) == (
        expected,
        "reports/april",
    )
    with pytest.raises(OSError, match="no file system"):
        open_filesystem("har", "", "/", get_conf_by_prefix)


def test_symlink_targets_are_settled_once(spark, rules, tmp_path):
    real_paths = ("in/2025/04/a.xls", "depot/b.xls", "depot/sub/c.xls")
    write_files(tmp_path, dict.fromkeys(real_paths, make_one_trip_report("Driver A")))
    symlinks = {
        "in/latest": "2025/04",
        "in/0.xls": "2025/04/a.xls",
        "in/2025/up": "..",
        "in/north": "../depot",
        "in/north again": "../depot",
        "in/part": "../depot/sub",
        "depot/loop": ".",
        "in/broken": "nowhere",
        "in/itself": "itself",
    }
    for link, target in symlinks.items():
        (tmp_path / link).symlink_to(target)
    result = settle_report_folder(spark, f"{tmp_path}/in", f"{tmp_path}/out", rules)
    assert collect_file_statuses(result) == {
        **dict.fromkeys(["2025/04/a.xls", "north/b.xls", "part/c.xls"], "settled"),
        **dict.fromkeys(["latest", "0.xls", "2025/up", "north again"], "alias"),
        **dict.fromkeys(["north/sub", "north/loop"], "alias"),
        **dict.fromkeys(["broken", "itself"], "unreadable"),
    }
    total_bonus_df = result.summary.filter("row_kind = 'data'").agg(
        F.sum("total_bonus")
    )
    assert total_bonus_df.first()[0] == approx(3 * 3000)


def test_flat_folder_listing_memory_is_bounded_by_page_size(tmp_path):
    for i in range(20_000):
        (tmp_path / f"{i:0>100}").touch()
    entry_type = pa.struct(dict.fromkeys(["report_id", "parent", "path"], pa.string()))
    page_iter = pages(
        names_on_disk({"report_id": "", "path": str(tmp_path)}), entry_type, 100
    )
    tracemalloc.start()
    page_sizes = list(map(len, page_iter))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert page_sizes == [100] * 200 and peak_bytes < 20_000 * 100 / 10


def test_skewed_file_sizes_produce_balanced_partitions(spark, tmp_path):
    file_sizes = [600_000 // (1 + rank % 40) for rank in range(40 * task_count(spark))]
    write_files(tmp_path, {str(i): bytes(size) for i, size in enumerate(file_sizes)})
    by_partition = read_report_folder(spark, str(tmp_path)).groupBy(
        F.spark_partition_id()
    )
    partition_sizes = [
        size for _, size in by_partition.agg(F.sum(F.length("content"))).collect()
    ]
    assert sum(partition_sizes) == sum(file_sizes) and len(
        partition_sizes
    ) == task_count(spark)
    assert max(partition_sizes) < 1.2 * sum(file_sizes) / len(partition_sizes)


@pytest.mark.parametrize("rows_per_pack", [10_000, 500])
def test_repartition_by_weight_scales_partition_count_and_limits_skew(
    spark, rows_per_pack
):
    df = spark.range(4000).withColumn("bytes", F.expr("if(id < 100, 400, 10)"))
    balanced_df = repartition_by_weight(df, "id", F.col("bytes"), 790, rows_per_pack)
    partition_sizes = [
        size
        for _, size in balanced_df.groupBy(F.spark_partition_id())
        .sum("bytes")
        .collect()
    ]
    assert balanced_df.rdd.getNumPartitions() >= 100 and sum(partition_sizes) == 79_000
    assert max(partition_sizes) <= 790 + 400 * (1 if rows_per_pack > 4000 else 3)
