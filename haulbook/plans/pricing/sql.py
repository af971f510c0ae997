"""DuckDB SQL reference implementations of the pricing queries, used for expected results in tests."""

# Adds rule_id and price to a preceding `to_price` CTE, which must provide the price inputs and `priced_at`.
PRICED = """
    SELECT
        t.*,
        r.rule_id,
        coalesce(r.base_rate, 500) + coalesce(t.estimated_miles, 50) * coalesce(r.per_mile_rate, 0.90) AS haulage,
        round(haulage * 1.15, 4) AS with_fuel,
        round((with_fuel + CASE WHEN t.is_hazmat THEN 75 ELSE 0 END)
              * CASE t.priority WHEN 'H' THEN 1.10 WHEN 'U' THEN 1.25 ELSE 1.00 END, 4) AS list_price,
        round(round(list_price * (1 - greatest(t.discount_pct, 0) * 0.01), 4), 2)::DECIMAL(19, 4) AS price
    FROM to_price t
    LEFT JOIN LATERAL (
        SELECT p.rule_id, p.base_rate, p.per_mile_rate
        FROM pricing_rules p
        WHERE p.is_active
          AND p.customer_type = CASE t.customer_type WHEN 'G' THEN 'R' ELSE t.customer_type END
          AND coalesce(t.total_weight, 0) >= p.weight_from AND coalesce(t.total_weight, 0) < p.weight_to
          AND p.effective_date <= t.priced_at AND (p.expiry_date IS NULL OR p.expiry_date > t.priced_at)
        ORDER BY p.effective_date DESC, p.rule_id DESC
        LIMIT 1
    ) r ON true
"""

CURRENT_PRICES = f"""
    WITH to_price AS (
        SELECT o.*, c.customer_type, TIMESTAMP '2025-09-30 23:30:00' AS priced_at
        FROM freight_orders o JOIN freight_customers c USING (customer_id)
    )
    {PRICED}
"""

ORDER_PRICING = f"""
    SELECT order_id, rule_id, price, CASE WHEN total_cost > 0 THEN total_cost ELSE price END AS total_cost
    FROM ({CURRENT_PRICES})
"""

REPRICE_OPEN_ORDERS = f"""
    SELECT order_id, customer_type, total_cost AS old_cost, price AS new_cost,
           (price - coalesce(total_cost, 0))::DECIMAL(19, 4) AS price_change
    FROM ({CURRENT_PRICES})
    WHERE status = 'Pending'
"""

PRICE_SHADOW_COMPARE = f"""
    WITH to_price AS (
        SELECT o.*, c.customer_type, o.order_date AS priced_at
        FROM freight_orders o JOIN freight_customers c USING (customer_id)
    )
    SELECT order_id, order_date, customer_type, total_weight, estimated_miles, priority, is_hazmat, discount_pct,
           rule_id, total_cost AS legacy_cost, price AS new_cost, abs(total_cost - price)::DECIMAL(19, 4) AS difference
    FROM ({PRICED})
    WHERE total_cost IS NULL OR abs(total_cost - price) > 0.01
"""

PRICE_BREAKDOWN = f"""
    SELECT order_id, rule_id, round(haulage, 2)::DECIMAL(19, 4) AS base_cost,
           (round(with_fuel, 2) - base_cost)::DECIMAL(19, 4) AS fuel_surcharge,
           (75 * is_hazmat::INT)::DECIMAL(19, 4) AS hazmat_fee,
           (round(list_price, 2) - base_cost - fuel_surcharge - hazmat_fee)::DECIMAL(19, 4) AS priority_charge,
           (round(list_price, 2) - price)::DECIMAL(19, 4) AS discount_amount, price
    FROM ({CURRENT_PRICES})
"""
