WITH entries AS (
    SELECT order_id, coalesce(price, 0) + coalesce(freight_value, 0) AS charge FROM raw_order_items
    UNION ALL BY NAME
    SELECT order_id, coalesce(payment_value, 0) AS payment FROM raw_payments
), accounts AS (
    SELECT order_id,
           coalesce(sum(charge), 0)::DECIMAL(18, 2) AS billed,
           coalesce(sum(payment), 0)::DECIMAL(18, 2) AS paid,
           (paid - billed)::DECIMAL(18, 2) AS difference,
           CASE WHEN count(charge) = 0 THEN 'no_items' WHEN count(payment) = 0 THEN 'no_payment'
                WHEN paid > billed THEN 'overpaid' WHEN paid < billed THEN 'underpaid' END AS finding
    FROM entries
    GROUP BY order_id
)
SELECT order_id, order_status, billed, paid, difference, finding
FROM accounts LEFT JOIN raw_orders USING (order_id)
WHERE finding IS NOT NULL
