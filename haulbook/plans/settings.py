"""Business settings that the operations team can change without a release."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal, InvalidOperation
from typing import Generic, TypeVar

from pyspark.sql.functions import col, lit

from haulbook.functions.columns import require_one_of
from haulbook.plans import audit
from haulbook.plans.requests import SYSTEM_USER
from haulbook.plans.runs import create_single_row_df
from haulbook.sources.schemas import SYSTEM_SETTINGS
from haulbook.sources.snapshot import Tables
from haulbook.sources.warehouse import Warehouse

Number = TypeVar("Number", int, Decimal)


@dataclass(frozen=True)
class Setting(Generic[Number]):
    """A numeric setting, stored as a string under `key` in the settings table."""

    key: str
    kind: Callable[[str], Number]
    default: Number

    def value(self, tables: Tables, override: Number | None = None) -> Number:
        """Resolve the setting in order of precedence: override, stored value, default."""
        if override is not None:
            return self.parse(str(override))
        text = self.stored_text(tables)
        return self.default if text is None else self.parse(text)

    def stored_text(self, tables: Tables) -> str | None:
        if SYSTEM_SETTINGS not in tables:
            return None
        row = tables[SYSTEM_SETTINGS].where(col("setting_key") == self.key).first()
        return row and row.setting_value

    def parse(self, text: str) -> Number:
        """Parse a non-negative number. Raise if invalid, since falling back would bill on unintended terms."""
        try:
            is_valid = 0 <= self.kind(text) < float("inf")
        except (ValueError, InvalidOperation):
            is_valid = False
        if not is_valid:
            raise ValueError(
                f"{self.key} must be a number from 0 up, such as {self.default}; got {text!r}"
            )
        return self.kind(text)


# Supported settings and their defaults. Keys match those in the settings table.
FUEL_SURCHARGE = Setting("FuelSurcharge", Decimal, Decimal("0.15"))
PAYMENT_TERMS_DAYS = Setting("DefaultPaymentTerms", int, 30)
ARCHIVE_AFTER_DAYS = Setting("ArchiveDaysOld", int, 365)
MAX_DRIVING_HOURS = Setting("MaxDriverHoursDay", int, 10)

SETTINGS = {
    setting.key: setting
    for setting in (
        FUEL_SURCHARGE,
        PAYMENT_TERMS_DAYS,
        ARCHIVE_AFTER_DAYS,
        MAX_DRIVING_HOURS,
    )
}


def change_setting(
    store: Warehouse,
    *,
    key: str,
    value: str,
    as_of: datetime,
    changed_by: str = SYSTEM_USER,
) -> None:
    """Validate and upsert a setting's new value, and record the change in the audit log."""
    require_one_of("setting", key, SETTINGS)
    SETTINGS[key].parse(value)
    with store.transaction() as tx:
        old_value = SETTINGS[key].stored_text(tx)
        if old_value == value:
            return
        setting_df = create_single_row_df(
            tx.spark, setting_key=key, setting_value=value
        )
        tx.upsert(SYSTEM_SETTINGS, setting_df)
        new_text, old_text = (
            lit(None if text is None else f"{key}={text}")
            for text in (value, old_value)
        )
        change_df = audit.with_job_metadata(setting_df, as_of, changed_by)
        audit.append_entries(
            tx,
            audit.build_entries(
                change_df, "SystemSettings", "UPDATE", lit(None), new_text, old_text
            ),
        )
