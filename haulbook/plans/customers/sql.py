"""Reference DuckDB SQL that computes the expected results for the customer query tests."""

from haulbook.plans.sql import DEDUPLICATED_REQUESTS

CUSTOMER_INTAKE = f"""
    WITH sent AS (
        SELECT request_id, requested_at, turn, customer_args.* FROM ({DEDUPLICATED_REQUESTS}) WHERE kind = 'create_customer'
    ), created AS (
        SELECT request_id,
               (SELECT coalesce(max(customer_id), 0) FROM freight_customers)
                   + row_number() OVER (ORDER BY turn) AS customer_id,
               company_name,
               CASE WHEN customer_type IN ('P', 'C', 'G') THEN customer_type ELSE 'R' END AS customer_type,
               coalesce(credit_limit, 5000) AS credit_limit, requested_at AS created_date, true AS is_active
        FROM sent WHERE replace(company_name, ' ', '') <> ''
    )
    SELECT request_id, CASE WHEN customer_id IS NULL THEN 'name_required' ELSE 'created' END AS outcome,
           created.* EXCLUDE (request_id)
    FROM sent LEFT JOIN created USING (request_id)
"""

CUSTOMER_PATCH = f"""
    WITH sent AS (
        SELECT customer_id, turn, notes, customer_args.* FROM ({DEDUPLICATED_REQUESTS}) WHERE kind = 'update_customer'
    ), p AS (
        SELECT customer_id, count(*) AS patches, arg_max(COLUMNS(* EXCLUDE (customer_id, turn)), turn)
        FROM sent GROUP BY customer_id
    )
    SELECT customer_id,
           coalesce(p.company_name, c.company_name) AS company_name,
           coalesce(p.contact_name, c.contact_name) AS contact_name,
           coalesce(p.address, c.address) AS address, coalesce(p.city, c.city) AS city,
           coalesce(p.state, c.state) AS state, coalesce(p.zip_code, c.zip_code) AS zip_code,
           coalesce(p.phone, c.phone) AS phone, coalesce(p.email, c.email) AS email,
           coalesce(p.customer_type, c.customer_type) AS customer_type,
           coalesce(p.credit_limit, c.credit_limit) AS credit_limit, coalesce(p.is_active, c.is_active) AS is_active,
           coalesce(p.notes, c.notes) AS notes, c.sales_rep_name, coalesce(patches, 0) AS patches
    FROM freight_customers c LEFT JOIN p USING (customer_id)
"""

CUSTOMER_DELETE_GUARD = f"""
    WITH accounts AS (
        SELECT customer_id, count(order_id) AS placed
        FROM freight_customers LEFT JOIN freight_orders USING (customer_id) GROUP BY customer_id
    )
    SELECT request_id, customer_id,
           CASE WHEN placed IS NULL THEN 'not_found' WHEN placed > 0 THEN 'has_orders'
                WHEN row_number() OVER (PARTITION BY customer_id ORDER BY turn) > 1 THEN 'not_found'
                ELSE 'deleted' END AS outcome,
           coalesce(placed, 0) AS order_count
    FROM ({DEDUPLICATED_REQUESTS}) LEFT JOIN accounts USING (customer_id)
    WHERE kind = 'delete_customer'
"""

CUSTOMER_LOOKUP = "SELECT * FROM freight_customers WHERE customer_id IN (SELECT customer_id FROM write_requests)"

CUSTOMER_SEARCH = """
    SELECT customer_id, row_number() OVER (ORDER BY lower(company_name), customer_id) AS position, account_num,
           company_name, contact_name, city, state, phone, email, customer_type, current_balance, is_active
    FROM freight_customers
    WHERE is_active AND (company_name ILIKE '%mill%' OR contact_name ILIKE '%mill%' OR phone ILIKE '%mill%')
"""

CUSTOMER_PICKLIST = """
    SELECT customer_id, row_number() OVER (ORDER BY lower(company_name), customer_id) AS position,
           company_name || ' (' || customer_type || ')' AS display
    FROM freight_customers WHERE is_active
"""

DUPLICATE_CUSTOMER_GROUPS = """
    WITH RECURSIVE contacts AS (
        SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits, lower(trim(email, ' ')) AS mail
        FROM freight_customers
    ), links AS (
        SELECT a.customer_id AS one, b.customer_id AS other FROM contacts a JOIN contacts b USING (digits)
        WHERE length(digits) >= 7 AND trim(digits, '0') <> ''
        UNION
        SELECT a.customer_id, b.customer_id FROM contacts a JOIN contacts b USING (mail) WHERE mail LIKE '%@%'
    ), reached AS (
        SELECT customer_id, customer_id AS member FROM contacts
        UNION
        SELECT customer_id, other FROM reached JOIN links ON one = member
    )
    SELECT customer_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY customer_id
"""
