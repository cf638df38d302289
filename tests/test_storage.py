"""Test that table writes are atomic and intermediate results are written to shared storage."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from matinee.quality.checks import CheckFailed, Unique
from matinee.session import run_concurrently
from matinee.storage import table as table_module
from matinee.storage.scratch import materialize, scratch_path, scratch_scope
from matinee.storage.table import TableSpec
from matinee.storage.warehouse import compact_table
from tests.compare import rows

SPEC = TableSpec("pairs", "Some pairs.", key=("key",), columns={"key": "The key."})


@pytest.fixture
def pairs(frame):
    return lambda *values: frame(list(values), "key long, value string")


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError, match="pairs"):
        warehouse.read("pairs")


def test_reader_keeps_snapshot_when_table_is_replaced(warehouse, pairs):
    table = warehouse.table(SPEC)
    snapshot_df = table.replace(pairs((1, "a")), {"run": 1})
    table.replace(snapshot_df.withColumn("value", F.upper("value")))
    assert (rows(snapshot_df), rows(table.read())) == ([(1, "a")], [(1, "A")])
    assert table.properties() == {"description": "Some pairs.", "owner": SPEC.owner}
    assert table.read().schema["key"].metadata == {"comment": "The key."}
    assert len(table.unused_folders()) == 1


def test_failed_write_is_not_visible_to_readers(spark, warehouse, pairs):
    table = warehouse.table(SPEC)
    table.replace(pairs((1, "a")), {"run": 1})
    failing_df = spark.range(100).select(
        F.col("id").alias("key"),
        F.when(F.col("id") < 99, "b").otherwise(F.raise_error("lost")),
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing_df.toDF("key", "value"), {"run": 2})
    assert (rows(table.read()), table.properties()["run"]) == ([(1, "a")], 1)


@pytest.mark.parametrize("write", ["replace", "append", "upsert"])
def test_failed_quality_check_prevents_commit(warehouse, pairs, write):
    table = warehouse.table(replace(SPEC, checks=(Unique("value"),)))
    table.replace(pairs((1, "a")))
    with pytest.raises(CheckFailed, match=r"unique\(value\)"):
        getattr(table, write)(pairs((2, "a"), (3, "a")))
    assert rows(table.read()) == [(1, "a")]


def test_upsert_replaces_all_rows_per_key_including_null_keys(warehouse, pairs):
    table = warehouse.table(SPEC)
    table.upsert(pairs((None, "a"), (1, "a"), (1, "b"), (2, "a"), (3, "a")))
    table.upsert(
        pairs((None, "b"), (1, "c"), (4, "a"), (4, "b")),
        cleared=pairs((1, None), (2, None)),
    )
    assert rows(table.read()) == [(None, "b"), (1, "c"), (3, "a"), (4, "a"), (4, "b")]
    table.upsert(pairs((2, "back")), cleared=pairs((4, None)))
    table.upsert(pairs())
    assert rows(warehouse.read("pairs")) == [
        (None, "b"),
        (1, "c"),
        (2, "back"),
        (3, "a"),
    ]
    assert rows(table.rows_for(pairs((None, None), (3, None), (9, None)))) == [
        (None, "b"),
        (3, "a"),
    ]


def test_upsert_writes_only_deltas_until_compaction_threshold(
    spark, warehouse, pairs, monkeypatch
):
    monkeypatch.setattr(table_module, "FOLDERS_PER_MERGE", 3)
    table = warehouse.table(SPEC)
    table.replace(pairs(*((key, "a") for key in range(50))).coalesce(1))
    table.upsert(pairs((0, "b")))
    assert spark.read.parquet(f"{table.path}/data/*").count() == 51
    with pytest.raises(ValueError, match="Compact"):
        table.append(pairs((0, "c")))

    table.upsert(pairs((1, "b")), {"run": 3})
    assert rows(table.read())[:3] == [(0, "b"), (1, "b"), (2, "a")]
    assert (len(table.unused_folders()), table.properties()["run"]) == (3, 3)


@pytest.mark.parametrize("write", ["append", "upsert"])
def test_small_writes_are_compacted_without_rewriting_base_files(
    spark, warehouse, pairs, monkeypatch, write
):
    monkeypatch.setattr(table_module, "FOLDERS_PER_MERGE", 3)
    table = warehouse.table(SPEC)
    base_files = table.replace(
        spark.range(50_000).selectExpr("id AS key", "string(id) AS value")
    ).inputFiles()
    delete_kwargs = {"cleared": pairs((0, None))} if write == "upsert" else {}
    getattr(table, write)(pairs((-1, "new")), **delete_kwargs)
    for key in range(-5, -1):
        getattr(table, write)(pairs((key, "new")), {"last": key})
    files = table.read().inputFiles()
    assert set(base_files) <= set(files)
    assert len({Path(uri).parent for uri in files}) <= 4
    assert rows(table.read().where("key <= 0"), "key") == [
        (key,) for key in range(-5, 0 if delete_kwargs else 1)
    ]
    assert table.properties()["last"] == -2


def test_published_view_returns_latest_committed_rows_in_new_session(
    spark, warehouse, pairs
):
    def query_view() -> list[tuple]:
        return rows(spark.newSession().sql("SELECT * FROM shop.pairs"))

    warehouse.publish(SPEC, pairs((None, "a"), (1, "a"), (2, "a")))
    warehouse.open("pairs").publish_as_view("shop")
    warehouse.open("pairs").upsert(
        pairs((None, "b"), (3, "a")), cleared=pairs((2, None))
    )
    warehouse.open("pairs").upsert(pairs((3, "b")))
    warehouse.open("pairs").stage(pairs((9, "half written")))
    assert query_view() == [(None, "b"), (1, "a"), (3, "b")]
    warehouse.publish(SPEC, pairs())
    assert query_view() == []


def test_compact_table_uses_stored_metadata(spark, warehouse, pairs):
    spec = replace(SPEC, partition_by=("key",), owner="finance")
    for value in "ab":
        warehouse.table(spec).append(pairs((1, value), (None, value)), {"batch_id": 7})
    assert rows(compact_table(spark, warehouse.path, "pairs")) == [
        (None, "a"),
        (None, "b"),
        (1, "a"),
        (1, "b"),
    ]
    compacted = warehouse.open("pairs")
    assert (
        compacted.spec,
        compacted.properties()["batch_id"],
        len(compacted.unused_folders()),
    ) == (spec, 7, 2)


def test_only_first_concurrent_writer_commits(warehouse, pairs):
    first, second = (warehouse.table(SPEC).stage(pairs((1, value))) for value in "ab")
    first.publish()
    with pytest.raises(FileExistsError):
        second.publish()
    assert rows(warehouse.read("pairs")) == [(1, "a")]


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = [
        Path(uri.removeprefix("file://"))
        for uri in materialize(spark.range(3)).inputFiles()
    ]
    assert files and all(
        file.is_relative_to(spark.conf.get("spark.checkpoint.dir")) for file in files
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    def write_scratch_files() -> list[Path]:
        return [
            Path(uri.removeprefix("file://"))
            for uri in materialize(spark.range(3)).inputFiles()
        ]

    existing_files = write_scratch_files()
    with scratch_scope(spark):
        (scoped_files,) = run_concurrently(spark, write_scratch_files)
    assert all(file.exists() for file in existing_files + write_scratch_files())
    assert scoped_files and not any(file.exists() for file in scoped_files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    mock_context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, getLocalProperty=lambda _: None
    )
    mock_spark = SimpleNamespace(conf={}, sparkContext=mock_context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(mock_spark, "step")
