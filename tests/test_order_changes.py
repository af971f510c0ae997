"""Any job that updates an order must set its last-modified fields, audit the change and publish any new status."""

import pytest
from pyspark.sql.functions import col
from haulbook.plans.migration.loading import export_table, import_table
from haulbook.plans.outboxes import outbox_messages
from haulbook.plans.pricing.jobs import price_orders
from tests.support.results import values
from tests.support.snapshots import NOW


def get_audit_updates(store, *columns):
    return values(store["audit_log"].where(col("action") == "UPDATE"), *columns)


def test_pricing_audits_only_changed_costs(office):
    store = office(
        freight_customers=[{}],
        freight_orders=[{}, {"total_cost": 115}],
        pricing_rules=[{}],
    )
    for _ in range(2):
        price_orders(store, as_of=NOW, force=True)
    assert get_audit_updates(store, "record_id", "new_values", "changed_date") == [
        (1, "Status=Pending;TotalCost=115.00", NOW)
    ]
