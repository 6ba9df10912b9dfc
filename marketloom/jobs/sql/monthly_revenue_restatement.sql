WITH earlier AS (
    SELECT month, order_id, coalesce(sum(price), 0) AS was FROM sales GROUP BY ALL
), later AS (
    SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, order_id, coalesce(sum(price), 0) AS now
    FROM updated_orders JOIN order_items USING (order_id)
    WHERE order_status = 'delivered'
    GROUP BY ALL
)
SELECT month,
       coalesce(sum(was), 0)::DECIMAL(18, 2) AS revenue_before,
       coalesce(sum(now), 0)::DECIMAL(18, 2) AS revenue_after,
       count(*) - count(was) AS orders_added,
       count(*) - count(now) AS orders_removed
FROM earlier FULL JOIN later USING (month, order_id)
WHERE month IS NOT NULL
GROUP BY month
