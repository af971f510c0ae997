"""Tests for the data written by the billing jobs."""

from datetime import date, datetime

from haulbook.plans.billing.balances import refresh_balances
from haulbook.plans.billing.statements import (
    STATEMENT_LINES,
    issue_statements,
    statement_totals,
)
from tests.support.results import values


def make_payment_request(invoice_id, amount, reference=None):
    return {
        "invoice_id": invoice_id,
        "payment_args": {"amount": amount, "reference_number": reference},
    }


def test_balance_refresh_can_be_limited_to_changed_invoices(office):
    store = office(
        freight_customers=[{"current_balance": 1}] * 2,
        invoices=[{}, {"paid_amount": 130}, {"customer_id": 2}],
    )
    refresh_balances(store, store["invoices"].where("invoice_id = 2"))
    assert values(store["freight_customers"], "current_balance") == [70, 1]


def test_statement_totals_include_closing_and_max_balance(office):
    store = office(
        freight_customers=[{}],
        freight_orders=[{}],
        invoices=[
            {},
            {"total_amount": 20, "invoice_date": datetime(2025, 8, 31, 23, 59)},
        ],
        payments=[{"amount": 40}],
    )
    assert values(
        statement_totals(store, month=date(2025, 8, 9)),
        "closing_balance",
        "max_balance",
    ) == [(80, 100)]


def test_reissuing_statements_overwrites_only_the_target_month(office):
    store = office(
        freight_orders=[{}], invoices=[{}, {}, {"invoice_date": datetime(2025, 9, 1)}]
    )
    issue_statements(store)
    with store.transaction() as tx:
        tx.delete("invoices", tx["invoices"].where("invoice_id <> 2"))

    issue_statements(store, month=date(2025, 8, 15))

    assert values(store[STATEMENT_LINES], "reference", "line_no", "balance") == [
        ("INV-2", 1, 100),
        ("INV-3", 1, 100),
    ]
