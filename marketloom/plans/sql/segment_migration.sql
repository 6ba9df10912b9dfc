SELECT coalesce(earlier.segment, 'New') AS from_segment,
       people.segment AS to_segment,
       count(*) AS customers,
       sum(coalesce(people.monetary, 0) - coalesce(earlier.monetary, 0))::DECIMAL(18, 2) AS added_revenue
FROM people LEFT JOIN (SELECT * FROM segmentations WHERE period = 'earlier') earlier USING (customer_unique_id)
GROUP BY ALL
