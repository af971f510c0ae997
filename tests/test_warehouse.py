"""Tests for warehouse writes, transaction atomicity, and isolation."""

import json
import os
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import concat, lit, raise_error

from haulbook import Warehouse
from haulbook.sources.stored import MissingTable
from haulbook.sources.warehouse import MAX_PARTITION_FOLDERS, WriteConflict
from tests.support.plans import get_physical_plan
from tests.support.results import force_large_data_paths, values


def create_drivers_df(spark, *ids):
    return spark.createDataFrame(zip(ids), "driver_id long")


def test_transaction_applies_changes_in_order_and_reads_its_own_writes(spark, office):
    store = office(drivers=[{}, {}, {}, {}])
    with store.transaction() as tx:
        tx.update("drivers", create_drivers_df(spark, 1, 2, 99), status=lit("LOA"))
        tx.update(
            "drivers",
            create_drivers_df(spark, 2).withColumn("suffix", lit("!")),
            status=concat("status", "new.suffix"),
        )
        tx.delete("drivers", create_drivers_df(spark, 3, 4))
        tx.append(
            "drivers", create_drivers_df(spark, 4).withColumn("status", lit("Back"))
        )
        assert values(store["drivers"], "status") == ["Available"] * 4
    assert values(store["drivers"], "driver_id", "status", "first_name") == [
        (1, "LOA", "Sam"),
        (2, "LOA!", "Sam"),
        (4, "Back", None),
    ]


def test_failed_write_rolls_back_transaction(spark, office):
    store = office(drivers=[{}])
    with pytest.raises(PySparkException), store.transaction() as tx:
        tx.delete("drivers", create_drivers_df(spark, 1))
        tx.append(
            "notes",
            spark.range(1).select(
                raise_error("disk full").cast("string").alias("note")
            ),
        )
    assert store["drivers"].count() == 1
    assert "notes" not in store
    assert "notes" not in Warehouse(spark, store.root)


def test_update_rewrites_only_affected_partitions_and_preserves_snapshot(spark, office):
    with force_large_data_paths(spark, partition_ids=10):
        store = office(drivers=[{}] * 50)
        snapshot_dir = Path(store.root).with_name("snapshot")
        original_contents = {file: file.read_bytes() for file in snapshot_dir.iterdir()}
        for driver_id in (17, 33, 18):
            with store.transaction() as tx:
                tx.update(
                    "drivers", create_drivers_df(spark, driver_id), status=lit("LOA")
                )
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in Path(store.root).rglob("*.parquet")
        )
        == 30
    )
    assert values(store["drivers"], "driver_id") == list(range(1, 51))
    assert values(store["drivers"].where("status = 'LOA'"), "driver_id") == [17, 18, 33]
    assert not re.search("Join|Exchange", get_physical_plan(store["drivers"]))
    assert {
        file: file.read_bytes() for file in snapshot_dir.iterdir()
    } == original_contents


def test_partitioning_supports_full_int64_id_range(spark, office):
    ids = [-(2**63), -5, 0, 25, 10**12, 2**63 - 1]
    with force_large_data_paths(spark, partition_ids=10):
        store = office(drivers=[{"driver_id": driver_id} for driver_id in ids])
        with store.transaction() as tx:
            tx.update("drivers", create_drivers_df(spark, ids[0]), status=lit("LOA"))
            tx.upsert("drivers", create_drivers_df(spark, ids[-1], 26))
            tx.delete("drivers", create_drivers_df(spark, 0, 10**12))
    expected = [
        (ids[0], "LOA"),
        (-5, "Available"),
        (25, "Available"),
        (26, None),
        (ids[-1], None),
    ]
    assert (
        values(Warehouse(spark, store.root)["drivers"], "driver_id", "status")
        == expected
    )


def test_reopened_warehouse_reads_latest_commit(spark, tmp_path):
    store = Warehouse(spark, tmp_path)
    for commit_count in range(1, 7):
        with store.transaction() as tx:
            tx.append("numbers", spark.range(commit_count, commit_count + 1))
        assert Warehouse(spark, tmp_path)["numbers"].count() == commit_count


def test_commits_do_not_depend_on_working_directory(spark, office):
    root = Path(office(drivers=[{}]).root)
    store = Warehouse(
        spark, os.path.relpath(root), os.path.relpath(root.with_name("snapshot"))
    )
    with store.transaction() as tx:
        tx.append("drivers", create_drivers_df(spark, 2))
    manifest = json.loads(next(root.glob("_commits/*.json")).read_text())
    paths = [manifest["drivers"]["origin"], *manifest["drivers"]["partitions"]["0"]]
    assert [path.startswith(f"file:{root.parent}/") for path in paths] == [True, True]


def test_concurrent_commit_raises_write_conflict(spark, tmp_path):
    with pytest.raises(WriteConflict), Warehouse(spark, tmp_path).transaction() as tx:
        tx.append("numbers", spark.range(5))
        with Warehouse(spark, tmp_path).transaction() as concurrent_tx:
            concurrent_tx.append("numbers", spark.range(2))
    assert Warehouse(spark, tmp_path)["numbers"].count() == 2


def test_rewrite_preserves_rows_and_id_high_water_mark(spark, office):
    store = office(drivers=[{}, {}, {}])
    with store.transaction() as tx:
        tx.update("drivers", create_drivers_df(spark, 1), status=lit("LOA"))
        tx.delete("drivers", create_drivers_df(spark, 3))
    assert values(store["drivers"], "status") == ["LOA", "Available"]
    assert len(store["drivers"].inputFiles()) == 1
    with store.transaction() as tx:
        assert tx.highest_id("drivers") == 3
        tx.append("drivers", create_drivers_df(spark, 9))
        assert tx.highest_id("drivers") == 9


def test_error_message_names_missing_table_or_snapshot(spark, office, tmp_path):
    with pytest.raises(MissingTable, match="no table orders; it has: .*freight_orders"):
        office()["orders"]
    with pytest.raises(MissingTable, match="mistyped"):
        Warehouse(spark, tmp_path, tmp_path / "mistyped")


def test_compaction_limits_folder_count_across_commits(spark, office):
    store = office(drivers=[{}] * 3)
    steps = range(4, MAX_PARTITION_FOLDERS + 6)
    for step in steps:
        with store.transaction() as tx:
            assert tx.highest_id("drivers") == step - 1
            tx.append("steps", spark.range(step, step + 1, numPartitions=1))
            tx.update(
                "drivers", create_drivers_df(spark, 1), status=lit(f"step {step}")
            )
            tx.append("drivers", create_drivers_df(spark, step))
            tx.delete("drivers", create_drivers_df(spark, 2, step))

    assert values(store["steps"], "id") == list(steps)
    assert values(store["drivers"], "driver_id", "status") == [
        (1, f"step {steps[-1]}"),
        (3, "Available"),
    ]
    for name in ("steps", "drivers"):
        assert len({Path(file).parent for file in store[name].inputFiles()}) <= 3


def test_large_table_is_pruned_to_batch_keys_using_current_values(spark, office):
    store = office(
        shipments=[{"driver_id": driver_id} for driver_id in (1, 2, 2, 2, 3, 9)],
        vehicles=[{}],
    )
    with force_large_data_paths(spark), store.transaction() as tx:
        tx.update(
            "shipments",
            spark.createDataFrame([(1, 2), (2, 5)], "shipment_id long, driver_id long"),
        )
        tx.delete("shipments", spark.createDataFrame([(3,)], "shipment_id long"))
        pruned_tables = tx.near(create_drivers_df(spark, 2, 9), "driver_id")
        assert values(pruned_tables["shipments"], "shipment_id") == [1, 4, 6]
        assert pruned_tables["vehicles"].count() == 1
