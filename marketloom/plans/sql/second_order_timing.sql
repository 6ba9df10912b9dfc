WITH waits AS (
    SELECT floor(epoch(coalesce(next_purchase, latest_purchase) - purchased_at) / 86400)::BIGINT AS wait_days,
           count(*) OVER (ORDER BY wait_days DESC) AS still_waiting,
           next_purchase
    FROM dated_orders
    WHERE nth = 1
)
SELECT wait_days,
       still_waiting,
       count(*) AS returned,
       1 - product(1 - count(*) / still_waiting) OVER (ORDER BY wait_days) AS cumulative_return
FROM waits
WHERE next_purchase IS NOT NULL
GROUP BY wait_days, still_waiting
