"""Reference DuckDB SQL that computes the expected results for the billing query tests."""

from haulbook.plans.pricing.sql import PRICED
from haulbook.plans.sql import DEDUPLICATED_REQUESTS

# SELECT expressions for the amounts of a new invoice. Expects an order row with a `price` column.
INVOICE_AMOUNTS = """
    coalesce(nullif(total_cost, 0), price) AS sub_total,
    round(sub_total * discount_pct * 0.01, 2)::DECIMAL(19, 4) AS discount_amount,
    (sub_total - discount_amount)::DECIMAL(19, 4) AS total_amount
"""

INVOICE_CREATION = f"""
    WITH judged AS (
        SELECT r.request_id, r.order_id, r.requested_at, CASE
            WHEN c.customer_id IS NULL THEN 'order_not_found'
            WHEN r.order_id IN (SELECT order_id FROM invoices) THEN 'exists'
            WHEN row_number() OVER (PARTITION BY r.order_id ORDER BY turn) > 1 THEN 'exists'
            ELSE 'created' END AS outcome
        FROM ({DEDUPLICATED_REQUESTS}) r
        LEFT JOIN freight_orders o ON o.order_id = r.order_id
        LEFT JOIN freight_customers c ON c.customer_id = o.customer_id
        WHERE kind = 'create_invoice'
    ), to_price AS (
        SELECT j.request_id, j.requested_at AS priced_at, o.*, c.customer_type
        FROM judged j JOIN freight_orders o USING (order_id) JOIN freight_customers c USING (customer_id)
        WHERE outcome = 'created'
    ), created AS (
        SELECT request_id,
               (SELECT coalesce(max(invoice_id), 0) FROM invoices)
                   + row_number() OVER (ORDER BY priced_at, order_id) AS invoice_id,
               'order:' || order_id AS idempotency_key, {INVOICE_AMOUNTS}, priced_at + INTERVAL 30 DAY AS due_date
        FROM ({PRICED})
    )
    SELECT request_id, order_id, outcome, created.* EXCLUDE (request_id)
    FROM judged LEFT JOIN created USING (request_id)
"""

PAYMENT_POSTING = f"""
    WITH judged AS (
        SELECT r.request_id, r.invoice_id, r.turn, payment_args.amount AS amount, i.status, i.total_amount,
               CASE WHEN i.invoice_id IS NULL THEN 'invoice_not_found' WHEN i.status = 'Void' THEN 'invoice_void'
                    WHEN amount IS NULL THEN 'no_amount' ELSE 'posted' END AS outcome,
               CASE WHEN outcome = 'posted'
                    THEN i.paid_amount + sum(amount) OVER (PARTITION BY r.invoice_id ORDER BY turn) END AS paid
        FROM ({DEDUPLICATED_REQUESTS}) r LEFT JOIN invoices i ON i.invoice_id = r.invoice_id
        WHERE kind = 'process_payment'
    )
    SELECT request_id, invoice_id, amount, outcome, paid::DECIMAL(19, 4) AS paid_after,
           CASE WHEN outcome = 'posted' THEN coalesce(
               last_value(CASE WHEN paid >= total_amount THEN 'Paid' WHEN paid > 0 THEN 'PartialPaid' END IGNORE NULLS)
                   OVER (PARTITION BY invoice_id ORDER BY turn),
               status) END AS status_after
    FROM judged
"""

PAYMENT_REFERENCE_GUARD = f"""
    WITH sent AS (
        SELECT request_id, payment_args.reference_number AS reference_number,
               first_value(request_id) OVER (PARTITION BY reference_number ORDER BY turn) AS earliest
        FROM ({DEDUPLICATED_REQUESTS}) WHERE kind = 'process_payment'
    ), compared AS (
        SELECT *, (SELECT min(payment_id) FROM payments p WHERE p.reference_number = s.reference_number) AS recorded
        FROM sent s
    )
    SELECT request_id, reference_number,
           CASE WHEN coalesce(replace(reference_number, ' ', ''), '') = '' THEN 'missing_reference'
                WHEN recorded IS NOT NULL THEN 'already_recorded'
                WHEN earliest <> request_id THEN 'repeated_in_batch' ELSE 'clear' END AS outcome,
           CASE WHEN outcome = 'already_recorded' THEN recorded END AS existing_payment_id,
           CASE WHEN outcome = 'repeated_in_batch' THEN earliest END AS first_request_id
    FROM compared
"""

DISCOUNT_APPLICATION = f"""
    WITH to_price AS (
        SELECT r.request_id, r.order_id, r.turn, r.discount_pct, r.requested_at AS priced_at, c.customer_type,
               o.total_weight, o.estimated_miles, o.priority, o.is_hazmat,
               CASE WHEN r.discount_pct IS NULL OR r.discount_pct NOT BETWEEN 0 AND 100 THEN 'bad_discount'
                    WHEN c.customer_id IS NULL THEN 'order_not_found' ELSE 'applied' END AS outcome
        FROM ({DEDUPLICATED_REQUESTS}) r
        LEFT JOIN freight_orders o ON o.order_id = r.order_id
        LEFT JOIN freight_customers c ON c.customer_id = o.customer_id
        WHERE kind = 'apply_discount'
    ), newest_open AS (
        SELECT order_id, max(invoice_id) AS invoice_id FROM invoices WHERE status NOT IN ('Paid', 'Void') GROUP BY ALL
    ), applied AS (
        SELECT request_id, price AS new_cost, turn = max(turn) OVER (PARTITION BY order_id) AS is_final, invoice_id,
               CASE WHEN invoice_id IS NOT NULL
                    THEN round(price * discount_pct * 0.01, 2)::DECIMAL(19, 4) END AS discount_amount,
               (price - discount_amount)::DECIMAL(19, 4) AS invoice_total
        FROM ({PRICED}) LEFT JOIN newest_open USING (order_id)
        WHERE outcome = 'applied'
    )
    SELECT request_id, order_id, outcome, applied.* EXCLUDE (request_id)
    FROM to_price LEFT JOIN applied USING (request_id)
"""

OPEN_BALANCES = """
    SELECT customer_id,
           coalesce(sum(total_amount - paid_amount) FILTER (status NOT IN ('Paid', 'Void')), 0)::DECIMAL(19, 4)
               AS open_balance,
           count(*) FILTER (status NOT IN ('Paid', 'Void')) AS open_invoices
    FROM invoices GROUP BY customer_id
"""

CUSTOMER_BALANCE_REFRESH = f"""
    SELECT customer_id, c.current_balance AS old_balance, coalesce(open_balance, c.current_balance) AS current_balance,
           coalesce(open_invoices, 0) AS open_invoices
    FROM freight_customers c LEFT JOIN ({OPEN_BALANCES}) USING (customer_id)
"""

MONTHLY_STATEMENTS = """
    WITH lines AS (
        SELECT 'INV-' || invoice_id AS reference, invoice_id AS id, i.customer_id, invoice_date AS tx_date,
               'Invoice' AS tx_type, 'Delivery: ' || pickup_city || ' to ' || delivery_city AS description,
               total_amount AS charge, 0 AS payment
        FROM invoices i JOIN freight_orders USING (order_id)
        UNION ALL
        SELECT 'PMT-' || payment_id, payment_id, customer_id, payment_date, 'Payment',
               payment_method || coalesce(': ' || reference_number, ''), 0, amount
        FROM payments JOIN invoices USING (invoice_id)
    )
    SELECT reference, customer_id, date_trunc('month', tx_date)::DATE AS statement_month,
           row_number() OVER so_far AS line_no, tx_date, tx_type, description, charge, payment,
           (sum(charge - payment) OVER so_far)::DECIMAL(19, 4) AS balance
    FROM lines
    WINDOW so_far AS (PARTITION BY customer_id, date_trunc('month', tx_date) ORDER BY tx_date, tx_type = 'Payment', id)
"""

MONTHLY_STATEMENT_TOTALS = f"""
    SELECT customer_id, statement_month, last_day(statement_month) AS statement_to, company_name, contact_name,
           address || ', ' || city || ', ' || state || ' ' || zip_code AS billing_address,
           customer_type, credit_limit, current_balance,
           sum(charge)::DECIMAL(19, 4) AS total_charges, sum(payment)::DECIMAL(19, 4) AS total_payments,
           sum(charge - payment)::DECIMAL(19, 4) AS closing_balance, max(balance) AS max_balance
    FROM ({MONTHLY_STATEMENTS}) JOIN freight_customers USING (customer_id)
    GROUP BY ALL
"""
