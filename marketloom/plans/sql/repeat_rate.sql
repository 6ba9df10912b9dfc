SELECT count(*) AS customers,
       count(*) FILTER (frequency > 1) AS repeat_customers,
       round_even(repeat_customers / nullif(customers, 0) * 100 * 10, 0) / 10 AS repeat_pct
FROM people
