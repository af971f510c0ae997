"""Apply a mixed batch of write requests with the same result as processing them sequentially.

Requests of different types affect each other: a cancellation frees a driver for a later
assignment, a delivery creates an invoice, and that invoice can cause a later credit check to fail.
Dependencies flow one way through three stages, so each stage processes the whole batch in order:

1. `histories`: the statuses of orders, shipments, drivers and vehicles, which `dispatch` persists;
2. `billing`: costs, invoices and payments;
3. `accounts`: balances, credit checks, and customer patches and deletions.

A caller cannot know the id of a record that has not been created yet. New records therefore get ids that no request
in the batch references, and a request for an unknown id matches nothing, regardless of its position in the batch.
"""
