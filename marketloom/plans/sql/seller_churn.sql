WITH activity AS (
    SELECT seller_id, month, 12 * year(purchased_at) + month(purchased_at) AS nth, coalesce(sum(price), 0) AS amount
    FROM sales
    WHERE month IS NOT NULL
    GROUP BY ALL
), careers AS (
    SELECT *, list(nth) OVER (PARTITION BY seller_id) AS active_in, nth < max(nth) OVER () AS is_settled FROM activity
)
SELECT month,
       count(*) AS active_sellers,
       count(*) FILTER (nth = list_min(active_in)) AS new_sellers,
       count(*) FILTER (NOT list_contains(active_in, nth - 1)) - new_sellers AS returned_sellers,
       if(is_settled, count(*) FILTER (NOT list_contains(active_in, nth + 1)), NULL) AS lapsed_sellers,
       if(is_settled, sum(if(list_contains(active_in, nth + 1), 0, amount)), NULL)::DECIMAL(18, 2) AS lapsed_revenue
FROM careers
GROUP BY month, is_settled
