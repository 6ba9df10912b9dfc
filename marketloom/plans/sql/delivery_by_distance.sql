WITH places AS (
    SELECT geolocation_zip_code_prefix AS prefix, radians(geolocation_lat) AS lat, radians(geolocation_lng) AS lng
    FROM geolocation
), shipments AS (
    SELECT delivery_days,
           freight,
           2 * 6371 * asin(sqrt(
               sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lng - a.lng) / 2) ^ 2)) AS km
    FROM (SELECT order_id, seller_id, customer_id, delivery_days, sum(freight_value) AS freight FROM sales GROUP BY ALL)
    LEFT JOIN raw_sellers USING (seller_id)
    LEFT JOIN raw_customers USING (customer_id)
    LEFT JOIN places a ON a.prefix = seller_zip_code_prefix
    LEFT JOIN places b ON b.prefix = customer_zip_code_prefix
)
SELECT coalesce(list_max(list_filter([0, 100, 300, 600, 1000, 2000], lambda edge: edge <= km)), -1) AS band_km,
       count(*) AS shipments,
       avg(km) AS avg_km,
       avg(delivery_days) AS avg_delivery_days,
       avg(freight) AS avg_freight
FROM shipments
GROUP BY band_km
