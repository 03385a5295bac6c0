, p AS (
    SELECT store_id, product_id, CAST(date AS DATE) AS date, units_sold,
        avg(units_sold) OVER (PARTITION BY store_id, product_id) AS mean,
        stddev_pop(units_sold) OVER (PARTITION BY store_id, product_id) AS std
    FROM inv_dedup
)
SELECT *, (units_sold - mean) / (std + 1e-8) AS z FROM p
