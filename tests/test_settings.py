"""Tests for setting precedence, updates, and validation."""

from decimal import Decimal

import pytest
from haulbook.plans.nightly.housekeeping import archive_orders
from haulbook.plans.reports.history import setting_versions
from haulbook.plans.settings import (
    FUEL_SURCHARGE,
    MAX_DRIVING_HOURS,
    PAYMENT_TERMS_DAYS,
    change_setting,
)
from tests.support.results import values
from tests.support.snapshots import NOW, ago


def test_precedence_is_override_then_stored_value_then_default(spark):
    rows = [
        ("FuelSurcharge", "0.18"),
        ("DefaultPaymentTerms", "soon"),
        ("MaxDriverHoursDay", None),
    ]
    tables = {
        "system_settings": spark.createDataFrame(
            rows, "setting_key string, setting_value string"
        )
    }
    assert FUEL_SURCHARGE.value({}) == Decimal("0.15")
    assert FUEL_SURCHARGE.value(tables) == Decimal("0.18")
    assert FUEL_SURCHARGE.value(tables, Decimal(0)) == 0
    assert MAX_DRIVING_HOURS.value(tables) == 10
    with pytest.raises(ValueError, match="DefaultPaymentTerms"):
        PAYMENT_TERMS_DAYS.value(tables)


def test_history_records_changes_and_skips_noop_updates(office):
    store = office()
    for days_ago, value in [(3, "0.18"), (2, "0.18"), (1, "0.2")]:
        change_setting(
            store,
            key="FuelSurcharge",
            value=value,
            as_of=ago(days=days_ago),
            changed_by="finance",
        )
    assert values(store["audit_log"], "old_values") == [None, "FuelSurcharge=0.18"]
    assert values(
        setting_versions(store), "setting_value", "changed_by", "valid_to"
    ) == [
        ("0.18", "finance", ago(days=1)),
        ("0.2", "finance", None),
    ]


@pytest.mark.parametrize(
    "key, value",
    [
        ("Fuel", "1"),
        ("FuelSurcharge", "NaN"),
        ("FuelSurcharge", "-0.1"),
        ("ArchiveDaysOld", "1.5"),
    ],
)
def test_rejects_unknown_keys_and_invalid_values(office, key, value):
    with pytest.raises(ValueError):
        change_setting(office(), key=key, value=value, as_of=NOW)
