SELECT delivery_bucket,
       count(*) AS customers,
       count(*) FILTER (next_purchase <= purchased_at + INTERVAL 180 DAY) AS returned,
       100 * returned / customers AS returned_pct
FROM dated_orders
WHERE nth = 1 AND delay_days IS NOT NULL AND purchased_at <= latest_purchase - INTERVAL 180 DAY
GROUP BY delivery_bucket
