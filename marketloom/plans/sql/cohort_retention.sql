WITH purchases AS (
    SELECT customer_unique_id,
           price,
           min(purchased_at) OVER (PARTITION BY customer_unique_id) AS joined_at,
           strftime(joined_at, '%Y-%m') AS cohort,
           date_diff('month', joined_at, purchased_at) AS age,
           date_diff('month', joined_at, max(purchased_at) OVER ()) AS last_age
    FROM customer_sales
    WHERE purchased_at IS NOT NULL
), grid AS (
    SELECT cohort, count(DISTINCT customer_unique_id) AS cohort_size, unnest(range(max(last_age) + 1)) AS age
    FROM purchases
    GROUP BY cohort
)
SELECT cohort,
       age::INT AS months_since,
       cohort_size,
       count(DISTINCT customer_unique_id) AS active_customers,
       coalesce(sum(price), 0)::DECIMAL(18, 2) AS revenue,
       100 * active_customers / cohort_size AS retention_pct
FROM grid LEFT JOIN purchases USING (cohort, age)
GROUP BY cohort, age, cohort_size
