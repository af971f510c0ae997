"""Shared migration helpers: copy missing rows, quarantine invalid rows and reconcile row counts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit

from haulbook.operators.joins import union_by_name
from haulbook.plans.billing.balances import refresh_balances_after_load
from haulbook.sources.warehouse import Transaction

MIGRATION_LOG = "migration_log"


class MigrationError(RuntimeError):
    """Source and target do not reconcile. Raised before the commit, so the target is left unchanged."""


def quarantine_table_name(table: str) -> str:
    return f"{table}_quarantine"


def with_rejection_reason(df: DataFrame, reason: Column | None = None) -> DataFrame:
    """Add a `reason` column holding each row's rejection reason, or null for valid rows."""
    return df.withColumn("reason", lit(reason).cast("string"))


def fit(df: DataFrame) -> DataFrame:
    return df.where(isnull("reason")).drop("reason")


def filter_invalid_rows(df: DataFrame) -> DataFrame:
    return df.where(isnotnull("reason"))


def copy_tables(
    tx: Transaction, tables: Mapping[str, DataFrame], dry_run: bool
) -> DataFrame:
    """Copy each table's valid rows that are missing from the target, and return the logged row counts.

    Each table must have its key as the first column and a `reason` column from validation.
    A dry run only logs how many rows would be added.
    """
    new_rows = {name: tx.unseen(name, fit(df)) for name, df in tables.items()}
    if not dry_run:
        writes = {name: tx.append(name, df) for name, df in new_rows.items()}
        for name, df in tables.items():
            tx.replace(quarantine_table_name(name), filter_invalid_rows(df))
        new_rows = {name: write.rows() for name, write in writes.items()}
        refresh_balances_after_load(tx)

    counts = union_by_name(
        _reconcile_row_counts(tx, name, df, new_rows[name])
        for name, df in tables.items()
    )
    run_metadata = {"dry_run": lit(dry_run), "run_at": lit(tx.started_at)}
    log_df = tx.append(
        MIGRATION_LOG, counts.withColumns(run_metadata), ["table_name", "run_at"]
    ).rows()
    if not dry_run:
        mismatch = log_df.where(
            col("in_target") + col("rejected") != col("source_rows")
        ).first()
        if mismatch:
            raise MigrationError(
                f"target and quarantine do not add up to the source: {mismatch}"
            )
    return log_df


def _reconcile_row_counts(
    tx: Transaction, name: str, source_df: DataFrame, added_df: DataFrame
) -> DataFrame:
    """Return one row of reconciliation counts by looking up each source key in the current target table."""
    key = source_df.columns[0]
    target_keys = (tx[name] if name in tx else source_df.limit(0)).select(
        key, lit(True).alias("is_stored")
    )
    counts = source_df.join(target_keys, key, "left").agg(
        count("*").alias("source_rows"),
        count("reason").alias("rejected"),
        count_if(isnull("reason") & col("is_stored")).alias("in_target"),
    )
    added_count = added_df.agg(count("*")).scalar().alias("added")
    return counts.select(
        lit(name).alias("table_name"),
        "source_rows",
        "rejected",
        added_count,
        "in_target",
    )
