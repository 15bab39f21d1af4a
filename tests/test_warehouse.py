import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from crewledger import Warehouse, session
from crewledger.session import new_scratch_path, create_small_df
from crewledger.sources.manifest import WriteConflict
from crewledger.table import Field, Table
from tests.support import values

UNPARTITIONED_TABLE = Table("plain", [Field("shelf"), Field("item", "int")])
PARTITIONED_TABLE = Table("filed", UNPARTITIONED_TABLE.fields, filed_by="shelf")


@pytest.fixture
def rows(spark):
    return lambda *records: create_small_df(spark, UNPARTITIONED_TABLE.ddl, records)


def test_missing_table_raises_unless_using_read_or_empty(spark, tmp_path):
    store = Warehouse(spark, tmp_path)
    with pytest.raises(FileNotFoundError, match="plain"):
        store.read(UNPARTITIONED_TABLE)
    assert store.read_or_empty(UNPARTITIONED_TABLE).dtypes == [
        ("shelf", "string"),
        ("item", "int"),
    ]


def test_table_can_be_overwritten_with_dataframe_derived_from_itself(
    spark, tmp_path, rows
):
    output_dir = tmp_path / "with space"
    store = Warehouse(spark, {"plain": rows(("a", 1))}, output_dir)
    for _ in range(2):
        store.replace(
            UNPARTITIONED_TABLE,
            store.read(UNPARTITIONED_TABLE).withColumn("item", col("item") + 1),
        )
    assert values(Warehouse(spark, output=output_dir).read(UNPARTITIONED_TABLE)) == [
        ("a", 3)
    ]


def test_transaction_is_atomic(spark, tmp_path, rows):
    store = Warehouse(spark, output=tmp_path)
    store.replace(UNPARTITIONED_TABLE, rows(("a", 1)))
    with pytest.raises(PySparkException), store.update() as txn:
        txn.replace(UNPARTITIONED_TABLE, rows(("a", 2)))
        txn.set_note("progress", 1)
        assert (
            values(txn.read(UNPARTITIONED_TABLE)),
            values(store.read(UNPARTITIONED_TABLE)),
        ) == ([("a", 2)], [("a", 1)])
        txn.replace(
            PARTITIONED_TABLE,
            rows(("a", 2)).withColumn("item", raise_error("disk full").cast("int")),
        )
    assert (
        values(store.read(UNPARTITIONED_TABLE)),
        store.has(PARTITIONED_TABLE),
        store.note("progress"),
    ) == ([("a", 1)], False, None)


def test_concurrent_transactions_conflict_only_on_same_partition(spark, tmp_path, rows):
    store = Warehouse(spark, output=tmp_path)
    with store.update() as txn:
        txn.replace_parts(PARTITIONED_TABLE, rows(("a", 1)))
        store.replace_parts(PARTITIONED_TABLE, rows(("b", 2)))
    with pytest.raises(WriteConflict), store.update() as txn:
        txn.replace_parts(PARTITIONED_TABLE, rows(("a", 3)))
        store.replace_parts(PARTITIONED_TABLE, rows(("a", 4)))
    assert values(store.read(PARTITIONED_TABLE)) == [("a", 4), ("b", 2)]


def test_partition_overwrite_preserves_other_input_partitions(
    spark, tmp_path, rows, caplog
):
    store = Warehouse(
        spark, {"filed": rows(("a/b: c", 1), ("d", 2), ("e", 3), (None, 4))}, tmp_path
    )
    store.replace_parts(PARTITIONED_TABLE, rows(("a/b: c", 5)), ["d"])
    expected = [(None, 4), ("a/b: c", 5), ("e", 3)]
    assert values(store.read(PARTITIONED_TABLE)) == expected
    assert (
        values(store.read_parts(PARTITIONED_TABLE, ["a/b: c", "d", "e"]))
        == expected[1:]
    )
    assert values(Warehouse(spark, output=tmp_path).read(PARTITIONED_TABLE)) == [
        ("a/b: c", 5)
    ]
    assert "left in an input" in caplog.text
    store.take_over(PARTITIONED_TABLE)
    assert values(Warehouse(spark, output=tmp_path).read(PARTITIONED_TABLE)) == expected


def test_overwrite_retains_old_directories_and_lists_them_as_unused(
    spark, tmp_path, rows
):
    store = Warehouse(spark, output=tmp_path)
    first_version_df = store.replace(UNPARTITIONED_TABLE, rows(("a", 1))).rows
    old_dirs = list(store.parts(UNPARTITIONED_TABLE).values())
    store.replace(UNPARTITIONED_TABLE, rows(("a", 2)))
    store.append(UNPARTITIONED_TABLE, rows(("a", 3)))
    assert (
        values(first_version_df, "item"),
        values(store.read(UNPARTITIONED_TABLE), "item"),
    ) == ([1], [2, 3])
    assert store.unused_folders(UNPARTITIONED_TABLE) == old_dirs


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    scratch_path = new_scratch_path(spark)
    assert scratch_path.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_path != new_scratch_path(spark)


def test_scratch_path_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(session, "is_local", lambda _: False)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(spark)
