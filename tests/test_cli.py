"""Tests for the command-line interface."""

import re

import pytest

from haulbook import Warehouse
from haulbook.cli import main
from tests.support.results import values
from tests.support.snapshots import (
    NOW,
    make_requests,
    make_status_event,
    write_snapshot,
)

TABLES = {
    "freight_customers": [{}],
    "freight_orders": [{}],
    "invoices": [{}],
    "drivers": [{"status": "OffDuty"}],
    "bus_events": [make_status_event("InTransit", NOW)],
    "write_requests": make_requests(
        "driver_status", {"driver_id": 1, "new_status": "OnRoute"}
    ),
}


@pytest.fixture
def haulbook(spark, tmp_path):
    path_args = [
        "--snapshot",
        write_snapshot(tmp_path / "snapshot", TABLES),
        "--warehouse",
        str(tmp_path / "warehouse"),
    ]
    return lambda command: main([*command.split(), *path_args])


def test_warehouse_state_persists_across_commands(spark, tmp_path, haulbook, capsys):
    assert haulbook("run recover-drivers --run-date 2025-09-30 --dry-run") == 0
    assert "shift_reset" in capsys.readouterr().out
    assert not (tmp_path / "warehouse").exists()

    haulbook("run recover-drivers --run-date 2025-09-30")
    haulbook("apply change-driver-statuses")
    haulbook(f"apply change-driver-statuses --feed {tmp_path}/snapshot")
    haulbook(f"stream follow-shipments --feed {tmp_path}/snapshot")
    haulbook("migrate copy-customers")

    store = Warehouse(spark, tmp_path / "warehouse")
    assert values(store["drivers"], "status") == ["OnRoute"]
    assert values(store["handled_requests"], "outcome") == ["accepted"]
    assert values(store["freight_orders"], "status") == ["InTransit"]
    assert values(store["customers"], "customer_type") == ["Regular"]


def test_report_is_written_to_output_path(spark, tmp_path, haulbook):
    haulbook(
        f"report revenue-by-period --end 2025-09-30T23:30 --grains Week Month --format csv --output {tmp_path}/out"
    )
    report_df = spark.read.csv(str(tmp_path / "out"), header=True)
    assert values(report_df, "grain", "period") == [("Month", "8"), ("Week", "34")]


def test_detail_report_writes_one_directory_per_part(spark, tmp_path, haulbook):
    haulbook(
        f"report invoice-parts --invoice-id 99 --order-id 1 --output {tmp_path}/out"
    )
    assert values(
        spark.read.parquet(f"{tmp_path}/out/header"), "invoice_id", "sent_date"
    ) == [(1, None)]
    assert spark.read.parquet(f"{tmp_path}/out/payments").isEmpty()


def test_report_reads_published_database_and_applies_order_by(
    tmp_path, haulbook, capsys
):
    haulbook(
        f"run publish-reporting-copy --database published --folder {tmp_path}/copy --buckets 2"
    )
    haulbook(
        "report revenue-by-period --database published --end 2025-09-30 --grains Month Week --order-by grain:desc"
    )
    assert re.findall("Week|Month", capsys.readouterr().out) == ["Week", "Month"]


def test_cutover_check_sets_exit_code(haulbook):
    assert haulbook("run reconcile-balances") == 0
    assert haulbook("run compare-prices") == 1


@pytest.mark.parametrize(
    "command, complaint",
    [
        ("run run-end-of-day", "--run-date"),
        ("run run-end-of-day --run-date tonight", "tonight"),
        ("report nothing", "nothing"),
        ("report collections-list --today 2025-09-30 --min-amount lots", "lots"),
        ("report search-customers --sort-by notes", "sort column must be one of"),
        ("report read-table --table orders", "has no table orders"),
    ],
)
def test_invalid_commands_exit_with_usage_error(haulbook, capsys, command, complaint):
    with pytest.raises(SystemExit, match="2"):
        haulbook(command)
    assert complaint in capsys.readouterr().err
