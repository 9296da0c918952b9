from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.errors import MissingInputError
from reelmart.session import create_small_dataframe
from reelmart.storage import table as table_module
from reelmart.storage.files import Folder
from reelmart.storage.scratch import materialize, get_checkpoint_dir
from tests.support import assert_rows


@pytest.fixture
def table(warehouse):
    return warehouse.table("things")


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_dataframe(spark, values, "k INT, v STRING")


def test_unwritten_table_does_not_exist(table):
    assert not table.exists() and not table.has_rows() and table.row_count() == 0
    with pytest.raises(MissingInputError):
        table.read()


def test_empty_table_exists_and_preserves_schema(table, rows):
    table.replace(rows())
    assert table.exists() and not table.has_rows()
    assert table.read().dtypes == [("k", "int"), ("v", "string")]


def test_replace_preserves_snapshot_isolation(table, rows):
    table.replace(rows((1, "old")))
    snapshot_df = table.read()
    table.replace(rows((2, "new")))
    assert_rows(snapshot_df, [(1, "old")])
    assert_rows(table.read(), [(2, "new")])


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.replace(rows((1, "old")))
    failing_df = spark.range(8, numPartitions=8).select(
        F.when(F.col("id") == 7, F.raise_error("stop")).otherwise(1)
    )
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df)
    assert_rows(table.read(), [(1, "old")])


def test_labelled_writes_are_idempotent(table, rows):
    for _ in range(2):
        table.append(rows((1, "a")), "first")
        table.upsert(rows((2, "b")), ["k"], "second")
    assert table.version().number == 2
    assert_rows(table.read(), [(1, "a"), (2, "b")])


def test_upserts_replace_by_key_and_are_compacted(table, rows, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_UPSERTED_PARTS", 3)
    expected = {}
    for step in range(7):
        changes = {step % 3: None if step == 6 else f"v{step}", 10 + step: "new"}
        table.upsert(rows(*changes.items()), ["k"])
        expected |= changes
        assert len(table.version().parts) <= 3
    assert_rows(table.read(), expected.items())
    assert table.row_count() == len(expected)


def test_small_upserts_do_not_rewrite_large_base_part(table, rows, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_UPSERTED_PARTS", 3)
    base_part = table.replace(rows(*[(k, "old") for k in range(20)]))
    for step in range(5):
        table.upsert(rows((step % 2, f"v{step}")), ["k"])
    assert table.version().parts[0] == base_part and len(table.version().parts) == 3
    assert_rows(
        table.read(), [(0, "v4"), (1, "v3"), *[(k, "old") for k in range(2, 20)]]
    )


def test_replaced_and_uncommitted_parts_are_listed_as_unused(warehouse, table, rows):
    unused_parts = [table.replace(rows((1, "a"))), table.write_part(rows((2, "b")))]
    table.replace(rows((3, "c")))
    assert warehouse.unused_parts() == sorted(
        f"{table.path}/{part.folder}" for part in unused_parts
    )


def test_added_columns_read_as_null(table, rows):
    table.replace(rows((1, "a")))
    table.add_columns(StructType.fromDDL("k INT, extra BIGINT NOT NULL"))
    assert_rows(table.read(), [(1, "a", None)])


def test_version_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


@pytest.mark.parametrize("name", ["", "../up", "a b", "1st", "a\n"])
def test_invalid_table_names_are_rejected(warehouse, name):
    with pytest.raises(ValueError):
        warehouse.table(name)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        str(Path(get_checkpoint_dir(spark).removeprefix("file:"))) in file
        for file in files
    )


def test_cluster_requires_configured_checkpoint_dir():
    cluster_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_spark)
