WITH daily AS (
    SELECT category, purchased_at::DATE AS sold_on, coalesce(sum(price), 0) AS amount
    FROM sales JOIN categories USING (product_id)
    WHERE purchased_at IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT category,
           unnest(generate_series(min(sold_on), (SELECT max(sold_on) FROM daily), INTERVAL 1 DAY))::DATE AS day
    FROM daily
    GROUP BY category
)
SELECT category,
       day,
       sum(if(sold_on = day, amount, 0))::DECIMAL(18, 2) AS revenue,
       sum(if(sold_on > day - 7, amount, 0))::DECIMAL(18, 2) AS revenue_7d,
       sum(if(sold_on > day - 28, amount, 0))::DECIMAL(18, 2) AS revenue_28d,
       sum(amount)::DECIMAL(18, 2) AS revenue_to_date
FROM grid JOIN daily USING (category)
WHERE sold_on <= day
GROUP BY category, day
