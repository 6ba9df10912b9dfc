WITH RECURSIVE links(source, target) AS (
    SELECT product_a, product_b FROM product_pairs UNION ALL SELECT product_b, product_a FROM product_pairs
), reached(product_id, origin) AS (
    -- The smallest product of a family is never the larger one of a pair.
    SELECT product_id, product_id FROM baskets WHERE product_id NOT IN (SELECT product_b FROM product_pairs)
    UNION
    SELECT target, origin FROM reached JOIN links ON source = product_id WHERE origin < target
)
SELECT product_id, min(origin) AS family_id, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached
GROUP BY product_id
