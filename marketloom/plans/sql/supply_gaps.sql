WITH places AS (
    SELECT geolocation_zip_code_prefix AS prefix, radians(geolocation_lat) AS lat, radians(geolocation_lng) AS lng
    FROM geolocation WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
), demand AS (
    SELECT customer_zip_code_prefix, category, lat, lng, coalesce(sum(price), 0)::DECIMAL(18, 2) AS revenue
    FROM customer_sales JOIN categories USING (product_id) JOIN places ON prefix = customer_zip_code_prefix
    GROUP BY ALL
), suppliers AS (
    SELECT DISTINCT category, seller_id, lat, lng
    FROM sales JOIN categories USING (product_id) JOIN raw_sellers USING (seller_id)
    JOIN places ON prefix = seller_zip_code_prefix
), distances AS (
    SELECT customer_zip_code_prefix, category, revenue,
           2 * 6371 * asin(sqrt(
               sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lng - a.lng) / 2) ^ 2)) AS km
    FROM demand a LEFT JOIN suppliers b USING (category)
)
SELECT customer_zip_code_prefix, category, revenue, min(km) AS nearest_km, count(*) FILTER (km <= 100) AS nearby_sellers
FROM distances
GROUP BY ALL
