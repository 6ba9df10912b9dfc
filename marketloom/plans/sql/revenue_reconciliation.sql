WITH covers AS (
    SELECT price,
           [
               'monthly',
               if(customer_id IN (SELECT customer_id FROM raw_customers), 'customers', ''),
               if(product_id IN (SELECT product_id FROM raw_products), 'categories', ''),
               if(seller_id IN (SELECT seller_id FROM raw_sellers), 'sellers', ''),
               if(month BETWEEN '2017-01' AND '2018-08', 'monthly_chart', '')
           ] AS reports
    FROM sales
)
SELECT report,
       count(*) FILTER (list_contains(reports, report)) AS rows_covered,
       count(*) FILTER (NOT list_contains(reports, report)) AS rows_left_out,
       coalesce(sum(price) FILTER (list_contains(reports, report)), 0)::DECIMAL(18, 2) AS revenue_covered,
       coalesce(sum(price) FILTER (NOT list_contains(reports, report)), 0)::DECIMAL(18, 2) AS revenue_left_out
FROM (SELECT unnest(['monthly', 'customers', 'categories', 'sellers', 'monthly_chart']) AS report)
LEFT JOIN covers ON true
GROUP BY report
