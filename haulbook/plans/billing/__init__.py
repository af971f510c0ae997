"""Invoices, payments, discounts, balances and statements."""
