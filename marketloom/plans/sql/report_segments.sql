SELECT segment, count(*) AS customers, round_even(coalesce(sum(monetary), 0)::DOUBLE * 10, 0) / 10 AS total_revenue
FROM people
GROUP BY segment
