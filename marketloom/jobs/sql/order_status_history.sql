WITH changes AS (
    SELECT *,
           row_number() OVER in_time = 1 OR order_status IS DISTINCT FROM lag(order_status) OVER in_time AS is_new
    FROM (SELECT DISTINCT order_id, update_id, updated_at, order_status FROM raw_order_updates)
    WINDOW in_time AS (PARTITION BY order_id ORDER BY updated_at, update_id)
), versions AS (
    SELECT *, (sum(is_new::INT) OVER (PARTITION BY order_id ORDER BY updated_at, update_id))::INT AS version
    FROM changes
)
SELECT order_id,
       version,
       order_status,
       min(updated_at) AS valid_from,
       lead(min(updated_at)) OVER (PARTITION BY order_id ORDER BY version) AS valid_to,
       valid_to IS NULL AS is_current,
       count(*) AS n_updates
FROM versions
GROUP BY order_id, version, order_status
