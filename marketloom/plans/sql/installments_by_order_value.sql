WITH bands AS (
    -- A value lies above the interpolated edge of share p if more than p * (n - 1) values are below it.
    SELECT order_id,
           greatest(1, ceil(5 * (rank() OVER (ORDER BY sum(payment_value)) - 1)
                            / greatest(count(*) OVER () - 1, 1)))::INT AS value_band
    FROM raw_payments
    GROUP BY order_id
    HAVING count(payment_value) > 0
)
SELECT value_band,
       payment_type,
       count(DISTINCT order_id) AS orders,
       sum(payment_value)::DECIMAL(18, 2) AS total_value,
       avg(payment_installments) AS avg_installments
FROM raw_payments JOIN bands USING (order_id)
GROUP BY ALL
