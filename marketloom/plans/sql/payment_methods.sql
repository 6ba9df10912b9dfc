SELECT payment_type,
       count(DISTINCT order_id) AS orders,
       sum(payment_value)::DOUBLE AS total_value,
       round(avg(payment_installments)::DECIMAL(38, 9), 1)::DOUBLE AS avg_installments
FROM raw_payments
GROUP BY ALL
