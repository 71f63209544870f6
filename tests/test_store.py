from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starloom import files
from starloom.files import to_local_path
from starloom.ledger import read_latest_entry
from starloom.parallel import run_together
from starloom.scratch import materialize, scratch_scope, shared_folder
from starloom.warehouse import store
from starloom.warehouse.store import SchemaMismatchError, UnknownTableError, Warehouse
from tests.support import create_df, collect_sorted


def numbers_df(spark, *values):
    return create_df(spark, "n long", [(value,) for value in values])


def test_multi_table_transaction_is_atomic(spark, warehouse):
    warehouse.publish("A", numbers_df(spark, 1))
    with pytest.raises(ZeroDivisionError), warehouse.draft() as txn:
        txn.replace("A", numbers_df(spark, 2))
        txn.replace("B", numbers_df(spark, 3))
        assert collect_sorted(txn.read("A")) == [(2,)]
        raise ZeroDivisionError
    assert collect_sorted(warehouse.read("A")) == [(1,)]
    with pytest.raises(UnknownTableError):
        warehouse.read("B")


def test_replaced_table_stays_readable_and_is_listed_as_unused(spark, warehouse):
    old_df = warehouse.publish("A", numbers_df(spark, 1))
    warehouse.publish("A", numbers_df(spark, 2))
    assert (collect_sorted(old_df), collect_sorted(warehouse.read("A"))) == (
        [(1,)],
        [(2,)],
    )
    (unused_dir,) = warehouse.snapshot().unused_folders()
    assert collect_sorted(spark.read.parquet(unused_dir)) == [(1,)]


def test_second_concurrent_commit_fails(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.draft() as stale_txn:
        stale_txn.replace("A", numbers_df(spark, 1))
        warehouse.publish("A", numbers_df(spark, 2))
    assert collect_sorted(warehouse.read("A")) == [(2,)]


@pytest.mark.parametrize("schema", ["N long", "n int", "n long, extra long"])
def test_append_rejects_schema_mismatch(spark, warehouse, schema):
    warehouse.publish("A", numbers_df(spark, 1))
    with pytest.raises(SchemaMismatchError), warehouse.draft() as txn:
        txn.append("A", create_df(spark, schema, []))


def test_merge_rewrites_only_files_with_matching_keys(spark, tmp_path, many_partitions):
    warehouse = Warehouse(spark, str(tmp_path / "with space"))
    expected = {None: "old"} | dict.fromkeys(range(800), "old")

    def merge_and_verify(changes):
        expected.update(changes)
        with warehouse.draft() as txn:
            txn.merge("A", create_df(spark, "k long, v string", changes.items()), ["k"])
        stored_df = warehouse.read("A")
        assert stored_df.count() == len(expected)
        assert dict(stored_df.collect()) == expected
        return set(stored_df.inputFiles())

    initial_files = merge_and_verify(dict(expected))
    merged_files = merge_and_verify({799: None, 800: "new"})
    assert len(initial_files) == 8
    assert len(initial_files - merged_files) == 1
    assert merged_files < merge_and_verify({900: "only inserted"})
    merge_and_verify({None: "null key", 400: "again", 800: "twice"})


def test_upserts_bound_file_count_without_rewriting_large_directories(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(store, "_FOLDERS_PER_PART", 8)
    partition_expr = F.when(F.col("k") < 0, "low").otherwise("high")
    expected = {}

    def upsert(changes):
        expected.update(changes)
        with warehouse.draft() as txn:
            txn.upsert(
                "A",
                create_df(spark, "k long, v long", changes.items()).coalesce(1),
                partition_expr,
            )
            txn.gather_small_appends()
        return set(txn.read("A").inputFiles())

    initial_files = upsert({key: key * key for key in range(-3, 9000)})
    for i in range(12):
        current_files = upsert({i % 5: i or None, 9000 + i: 0})
        assert initial_files <= current_files and len(current_files) <= 9
    assert dict(warehouse.read("A").collect()) == expected

    with warehouse.draft() as txn:
        txn.compact("A")
    assert len(txn.read("A").inputFiles()) == 2
    assert dict(txn.read("A").collect()) == expected
    assert collect_sorted(txn.read("A", ["low"])) == [(-3, 9), (-2, 4), (-1, 1)]


@pytest.mark.parametrize("entries", [0, 1, 2, 3, 512, 777])
def test_latest_ledger_entry_lookup_is_logarithmic(
    spark, tmp_path, monkeypatch, entries
):
    for version in range(1, entries + 1):
        (tmp_path / f"{version:012}.json").write_text(f'{{"own": {version}}}')
    exists_calls, original_exists = [], files.exists
    monkeypatch.setattr(
        files,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    monkeypatch.delattr(files, "matches")
    assert read_latest_entry(spark, str(tmp_path)) == (
        entries,
        {"own": entries} if entries else {},
    )
    assert len(exists_calls) <= 2 * entries.bit_length() + 1


def test_registered_views_support_sql_lookup_by_string_key(spark, warehouse):
    warehouse.publish("Numbers", numbers_df(spark, 7, 8))
    warehouse.publish("rejected/Numbers", numbers_df(spark, 9))
    snapshot = warehouse.snapshot()
    snapshot.register_views()
    assert snapshot.tables() == ["Numbers"]
    assert collect_sorted(spark.sql("SELECT * FROM NUMBERS WHERE n = '8'")) == [(8,)]
    assert collect_sorted(spark.table("rejected_Numbers")) == [(9,)]


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    def materialize_to_file(df):
        return Path(to_local_path(materialize(df).inputFiles()[0]))

    unscoped_file = materialize_to_file(numbers_df(spark, 1))
    with scratch_scope(spark):
        scoped_files = run_together(
            spark, [lambda: materialize_to_file(numbers_df(spark, 2))] * 2
        )
        assert all(file.exists() for file in scoped_files)
    assert not any(file.exists() for file in scoped_files)
    assert unscoped_file.exists()
    assert unscoped_file.is_relative_to(to_local_path(shared_folder(spark)))


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert shared_folder(configured_spark) == "hdfs:///shared"
