"""Run the nightly steps as a resumable batch.

Each step commits its writes and its checkpoint atomically. On restart, completed steps are skipped
and the rest run, since an interrupted step leaves no partial writes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from haulbook.plans import audit
from haulbook.plans.nightly import steps
from haulbook.plans.runs import (
    JobResult,
    Tally,
    get_completed_job_metrics,
    create_single_row_df,
    record_checkpoint,
)
from haulbook.sources.warehouse import Warehouse

BATCH_TIME = time(23, 30)
END_OF_DAY_REPORTS = "end_of_day_reports"

STEPS: dict[str, steps.Step] = {
    "auto_bill": steps.auto_bill,
    "mark_overdue": steps.mark_overdue,
    "reset_drivers": steps.reset_drivers,
    "count_stale": steps.count_stale,
}


@dataclass(frozen=True)
class StepReport:
    """A step's metrics, from the current attempt if `ran` is true and otherwise from its checkpoint."""

    step: str
    ran: bool
    tally: Tally


def bill_deliveries(
    store: Warehouse, *, run_date: date, dry_run: bool = False
) -> JobResult:
    """Create invoices for unbilled deliveries from the last seven days."""
    return _run_step(store, "auto_bill", steps.auto_bill, run_date, dry_run)


def mark_overdue_invoices(
    store: Warehouse, *, run_date: date, dry_run: bool = False
) -> JobResult:
    """Mark the unpaid invoices that were due before the run date as overdue."""
    return _run_step(store, "mark_overdue", steps.mark_overdue, run_date, dry_run)


def recover_drivers(
    store: Warehouse,
    *,
    run_date: date,
    stuck_after_hours: int | None = None,
    dry_run: bool = False,
) -> JobResult:
    """Reset off-duty drivers, and on-route drivers with no active work, to available."""
    step = partial(steps.reset_drivers, stuck_after_hours=stuck_after_hours)
    return _run_step(store, "reset_drivers", step, run_date, dry_run)


def run_steps(
    store: Warehouse, run_date: date, dry_run: bool = False, force: bool = False
) -> Iterator[StepReport]:
    """Run steps with no checkpoint for the date (all steps if `force` is set), yielding a report for every step."""
    completed_metrics = {} if force else get_completed_job_metrics(store, run_date)
    for name, step in STEPS.items():
        if name in completed_metrics:
            yield StepReport(name, False, completed_metrics[name])
        else:
            yield StepReport(
                name, True, _run_step(store, name, step, run_date, dry_run).tally
            )


def run_end_of_day(
    store: Warehouse, *, run_date: date, dry_run: bool = False, force: bool = False
) -> DataFrame:
    """Run or resume the nightly batch and return its summary. Rerunning a completed date requires `force`."""
    if _is_completed(store, run_date) and not force:
        return _build_run_summary(
            store, run_date, "already_done", dict.fromkeys(STEPS, Tally())
        )
    as_of = datetime.combine(run_date, BATCH_TIME)
    if not dry_run:
        with store.transaction() as tx:
            audit.append_batch_event(
                tx, "EOD_START", _format_run_label(run_date), as_of
            )
    metrics_by_step = {
        report.step: report.tally
        for report in run_steps(store, run_date, dry_run, force)
    }
    summary = _build_run_summary(store, run_date, "completed", metrics_by_step)
    if not dry_run:
        with store.transaction() as tx:
            tx.upsert(END_OF_DAY_REPORTS, summary)
            audit.append_batch_event(
                tx, "EOD_COMPLETE", _format_run_label(run_date), as_of
            )
    return summary


def _run_step(
    store: Warehouse, name: str, step: steps.Step, run_date: date, dry_run: bool
) -> JobResult:
    as_of = datetime.combine(run_date, BATCH_TIME)
    with store.transaction() as tx:
        result = step(tx, as_of, dry_run)
        if not dry_run:
            record_checkpoint(tx, name, run_date, result.tally)
            audit_message = f"{_format_run_label(run_date)};Step={name};Rows={result.tally.rows_affected}"
            audit.append_batch_event(tx, "EOD_STEP", audit_message, as_of)
    return result


def _format_run_label(run_date: date) -> str:
    return f"RunDate={run_date.isoformat()}"


def _is_completed(store: Warehouse, run_date: date) -> bool:
    is_completion_event = (col("action") == "EOD_COMPLETE") & (
        col("new_values") == _format_run_label(run_date)
    )
    return (
        audit.AUDIT_LOG in store
        and not store[audit.AUDIT_LOG].where(is_completion_event).isEmpty()
    )


def _build_run_summary(
    store: Warehouse, run_date: date, outcome: str, metrics_by_step: dict[str, Tally]
) -> DataFrame:
    return create_single_row_df(
        store.spark,
        run_date=run_date,
        outcome=outcome,
        orders_billed=metrics_by_step["auto_bill"].rows_affected,
        amount_billed=metrics_by_step["auto_bill"].amount,
        invoices_overdue=metrics_by_step["mark_overdue"].rows_affected,
        drivers_reset=metrics_by_step["reset_drivers"].rows_affected,
        stale_orders=metrics_by_step["count_stale"].rows_affected,
    )
