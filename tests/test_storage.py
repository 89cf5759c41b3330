from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from session_signals.schemas import DATE, LONG, schema
from session_signals.sources.exports import export_csv
from session_signals.sources.files import Files, JsonLog
from session_signals.sources.lookups import create_local_df
from session_signals.sources.parquet_table import ParquetTable
from session_signals.sources.scratch import (
    materialize,
    materialize_to_parquet,
    new_scratch_path,
    get_scratch_root,
    temporary_scratch,
)
from tests.helpers import crash_before_commit, collect_rows, settings, write_parquet

COUNTS = schema(day=DATE, n=LONG)
OLD, NEW = date(2020, 12, 31), date(2021, 1, 1)


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "a table [1]"), COUNTS, year_of="day")


def create_counts_df(table, *rows):
    return create_local_df(table.spark, rows, COUNTS)


def test_uncommitted_write_is_invisible_and_listed_as_unused(table):
    assert collect_rows(table.read()) == [] and table.unused_folders() == []
    table.append(create_counts_df(table, (OLD, 1)))
    with crash_before_commit(table):
        table.replace(create_counts_df(table, (OLD, 2)))
    assert collect_rows(table.read()) == [(OLD, 1)]
    assert len(table.unused_folders()) == 1


def test_reader_keeps_snapshot_when_table_is_replaced(table):
    table.append(create_counts_df(table, (OLD, 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("n", snapshot_df.n + 1))
    assert (collect_rows(snapshot_df), collect_rows(table.read())) == (
        [(OLD, 1)],
        [(OLD, 2)],
    )


def test_upsert_rewrites_only_affected_year_partitions(table, far_zone):
    table.append(create_counts_df(table, (OLD, 1), (NEW, 1), (date(2021, 6, 1), 1)))
    old_files = set(table.read(years=[2020]).inputFiles())
    for _ in range(2):
        table.upsert(create_counts_df(table, (NEW, 5), (date(2022, 1, 1), 7)), ["day"])
    assert [n for _, n in sorted(collect_rows(table.read()))] == [1, 5, 1, 7]
    assert collect_rows(table.read(years=[2020])) == [(OLD, 1)]
    assert old_files <= set(table.read().inputFiles())

    active_files = {Path(file).name for file in table.read().inputFiles()}
    unused_files = {
        file.name
        for folder in table.unused_folders()
        for file in Path(folder).rglob("*.parquet")
    }
    assert unused_files and unused_files.isdisjoint(active_files)


def test_replace_years_does_not_modify_adopted_file(table, tmp_path):
    path = Path(
        write_parquet(tmp_path / "old.parquet", [(OLD, 1), (NEW, 2), (None, 3)], COUNTS)
    )
    original_bytes = path.read_bytes()
    table.adopt(str(path))
    table.replace_years(create_counts_df(table), [2020])
    assert set(collect_rows(table.read())) == {(NEW, 2), (None, 3)}
    assert path.read_bytes() == original_bytes


def test_unpartitioned_rows_remain_readable(table):
    ParquetTable(table.spark, table.root, COUNTS).append(
        create_counts_df(table, (OLD, 1), (NEW, 2))
    )
    table.replace_years(create_counts_df(table, (OLD, 3)), [2020])
    assert set(collect_rows(table.read())) == {(OLD, 3), (NEW, 2)}
    assert collect_rows(table.read(years=[2021])) == [(NEW, 2)]


def test_second_concurrent_writer_fails(spark, tmp_path):
    first, second = (JsonLog(Files(spark), str(tmp_path)) for _ in range(2))
    first.append({"by": "first"})
    with pytest.raises(Exception, match="already exists"):
        second.append({"by": "second"})
    assert list(second.newest_first()) == [{"by": "first"}]


def test_reopened_log_resumes_after_latest_record(spark, tmp_path):
    for number in range(12):
        log = JsonLog(Files(spark), str(tmp_path))
        assert [record["n"] for record in log.newest_first()] == list(range(number))[
            ::-1
        ]
        log.append({"n": number})


def test_export_does_not_overwrite_non_empty_directory(spark, tmp_path):
    existing_file = tmp_path / "folder" / "precious.txt"
    existing_file.parent.mkdir()
    existing_file.write_text("keep me")
    with pytest.raises(Exception, match="must both be directories"):
        export_csv(spark.range(3), str(existing_file.parent), "id")
    assert existing_file.read_text() == "keep me"


def test_scratch_paths_use_configured_checkpoint_dir(spark):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        get_scratch_root(spark)
        with settings(spark, {"spark.checkpoint.dir": "hdfs://shared/work/"}):
            assert new_scratch_path(spark, "store").startswith(
                "hdfs://shared/work/store-"
            )


def test_temporary_scratch_deletes_only_files_written_in_its_scope(spark):
    outer_df = materialize_to_parquet(spark.range(2))
    with temporary_scratch(spark):
        inner_df = materialize_to_parquet(outer_df)
        materialized_df = materialize(inner_df)
    assert not Files(spark).exists(inner_df.inputFiles()[0])
    assert outer_df.count() == materialize_to_parquet(materialized_df).count() == 2


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
