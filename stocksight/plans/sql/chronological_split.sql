, p AS (
    SELECT store_id, product_id, CAST(date AS DATE) AS date,
        row_number() OVER (PARTITION BY store_id, product_id ORDER BY date) - 1 AS i,
        count(*) OVER (PARTITION BY store_id, product_id) AS n
    FROM inv_dedup
)
SELECT store_id, product_id, date,
    CASE WHEN i < floor(0.70 * n) THEN 'train' WHEN i < floor(0.85 * n) THEN 'validation' ELSE 'test' END AS split
FROM p
