"""Tests for customer job output and customer search options."""

import pytest
from haulbook.plans.customers.directory import search_customers
from tests.support.results import values
from tests.support.snapshots import make_requests

CREATE_CUSTOMER_REQUESTS = make_requests(
    "create_customer",
    {"customer_args": {"company_name": " New ", "city": "Ely", "is_active": False}},
    {"customer_args": {"company_name": "Odd", "customer_type": "X", "credit_limit": 0}},
    {"customer_args": {"company_name": "  "}},
    {},
)


def test_search_options(office):
    customers = [
        {"company_name": "100% Oak"},
        {"company_name": "100 Oaks", "customer_type": "P"},
        {"is_active": False},
    ]
    store = office(freight_customers=customers)

    assert values(search_customers(store, term="0% OAK"), "customer_id") == [1]
    assert values(
        search_customers(store, term="0% OAK", wildcards=True), "customer_id"
    ) == [1, 2]
    assert values(
        search_customers(store, customer_type="R", active=False), "customer_id"
    ) == [3]
    assert values(
        search_customers(store, sort_by="customer_id", direction="desc"), "position"
    ) == [3, 2, 1]
    for invalid_options in ({"sort_by": "notes"}, {"direction": "sideways"}):
        with pytest.raises(ValueError):
            search_customers(store, **invalid_options)
