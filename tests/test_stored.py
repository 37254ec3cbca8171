"""Test that stored tables commit atomically, need no custom reader and preserve unrelated files."""

from itertools import count
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from staymark.operators.frames import small_table
from staymark.sources.folders import Folder
from staymark.sources.stored import AppendOnlyTable, StoredTable
from staymark.sources.workspace import LOCAL_DIR_ENV_VAR, get_shared_folder
from tests.support import Stopped, assert_same_rows, read_stored, stopped_at_commit


@pytest.fixture
def rows(spark):
    return lambda *values: small_table(spark, values, "key long, value string")


@pytest.fixture
def path(tmp_path):
    return tmp_path / "table"


def test_rerun_replaces_table_and_archives_previous_run(spark, path, rows):
    StoredTable(spark, path).replace(rows((1, "a")))
    rerun_table = StoredTable(spark, path)
    for value in "bcd":
        rerun_table.replace(rows((2, value)), {"value": value})

    assert_same_rows(read_stored(spark, path).collect(), [(2, "d")])
    assert_same_rows(
        read_stored(spark, path.parent / "_versions/table/*").collect(), [(1, "a")]
    )
    assert StoredTable(spark, path).notes == {"value": "d"}


def test_replace_rejects_directory_with_unrelated_files(spark, path, rows):
    path.mkdir()
    (path / "notes.txt").write_text("not a table's")
    with pytest.raises(FileExistsError, match="not a stored result"):
        StoredTable(spark, path).replace(rows((1, "a")))
    assert [file.name for file in path.iterdir()] == ["notes.txt"]


def test_failure_before_commit_preserves_previous_version(spark, path, rows):
    table = StoredTable(spark, path).replace(rows((1, "a")), {"step": 1})
    with stopped_at_commit(path.name):
        table.upsert(rows((1, "b")), ["key"], {"step": 2})
    assert_same_rows(read_stored(spark, path).collect(), [(1, "a")])
    assert StoredTable(spark, path).notes == {"step": 1}


@pytest.mark.parametrize(("renames", "seen"), [(1, "a"), (2, None), (3, "b")])
def test_interrupted_swap_recovers_without_exposing_partial_data(
    spark, path, rows, monkeypatch, renames, seen
):
    table = StoredTable(spark, path).replace(rows((1, "a")))
    move = Folder.move
    counter = count(1)

    def move_and_fail(*args):
        move(*args)
        if next(counter) == renames:
            raise Stopped

    with monkeypatch.context() as patched, pytest.raises(Stopped):
        patched.setattr(Folder, "move", move_and_fail)
        table.replace(rows((1, "b")), {"step": 2})
    if seen is None:
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            read_stored(spark, path)
    else:
        assert read_stored(spark, path).collect() == [(1, seen)]
    assert StoredTable(spark, path).notes == {"step": 2}
    assert read_stored(spark, path).collect() == [(1, "b")]


def test_swap_uses_three_renames_regardless_of_file_count(spark, path, monkeypatch):
    df = spark.range(40, numPartitions=40)
    move = Folder.move
    move_calls = []
    table = StoredTable(spark, path).replace(df)
    monkeypatch.setattr(Folder, "move", lambda *args: move_calls.append(move(*args)))
    assert len(table.replace(df).read().inputFiles()) == 40
    assert len(move_calls) == 3


def test_upsert_replaces_all_rows_for_matching_keys(spark, path, rows):
    table = StoredTable(spark, path)
    table.upsert(rows((1, "a"), (1, "b"), (2, "a"), (3, "a")), ["key"])
    table.upsert(rows((1, "c"), (4, "c")), ["key"])
    table.upsert(rows((4, "d")), ["key"], withdrawn=rows((2, None), (4, None)))
    assert_same_rows(read_stored(spark, path).collect(), [(1, "c"), (3, "a"), (4, "d")])


def test_empty_table_preserves_schema_for_external_readers(spark, path, rows):
    StoredTable(spark, path).replace(rows())
    assert read_stored(spark, path).dtypes == rows().dtypes


def test_append_is_atomic(spark, path, rows):
    table = AppendOnlyTable(spark, path, partition_by="key").append(rows())
    assert table.read().collect() == []
    table.append(rows((1, "a"), (2, "a")), {"batch": 1})
    with stopped_at_commit(path.name):
        table.append(rows((1, "lost")), {"batch": 2})

    reopened = AppendOnlyTable(spark, path, partition_by="key")
    assert (reopened.steps, reopened.notes) == (2, {"batch": 1})
    assert reopened.append(rows((1, "b"))).read(after_step=2).collect() == [(1, "b")]
    stored_df = read_stored(spark, path).select("step", "key", "value")
    assert_same_rows(stored_df.collect(), [(2, 1, "a"), (2, 2, "a"), (3, 1, "b")])


@pytest.mark.parametrize(
    ("kind", "write"), [(StoredTable, "replace"), (AppendOnlyTable, "append")]
)
def test_rejects_concurrent_writer(spark, path, rows, kind, write):
    first_writer = kind(spark, path)
    second_writer = kind(spark, path)
    getattr(first_writer, write)(rows((1, "a")))
    with pytest.raises(FileExistsError, match="another job"):
        getattr(second_writer, write)(rows((2, "b")))
    assert kind(spark, path).read().collect() == [(1, "a")]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, tmp_path).read()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_falls_back_to_env_var_then_warehouse_dir(monkeypatch):
    context = SimpleNamespace(
        master="local", getCheckpointDir=lambda: None, setCheckpointDir=id
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "tables"}
    )
    monkeypatch.setenv(LOCAL_DIR_ENV_VAR, "scratch")
    assert get_shared_folder(session) == "scratch"
    monkeypatch.delenv(LOCAL_DIR_ENV_VAR)
    assert get_shared_folder(session) == "tables/staymark-scratch"


def test_shared_folder_uses_configured_checkpoint_dir():
    set_dirs = []
    context = SimpleNamespace(
        getCheckpointDir=lambda: None, setCheckpointDir=set_dirs.append
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [get_shared_folder(session)] == set_dirs == ["hdfs:///shared"]
