, p AS (
    SELECT store_id, product_id, CAST(date AS DATE) AS date, units_sold,
        row_number() OVER (PARTITION BY store_id, product_id ORDER BY date) - 1 AS i,
        count(*) OVER (PARTITION BY store_id, product_id) AS n
    FROM inv_dedup
),
f AS (
    SELECT *, CAST(min(CASE WHEN i < floor(0.7 * n) THEN units_sold END) OVER (PARTITION BY store_id, product_id) AS DOUBLE) AS fit_min,
        CAST(max(CASE WHEN i < floor(0.7 * n) THEN units_sold END) OVER (PARTITION BY store_id, product_id) AS DOUBLE) AS fit_max
    FROM p
)
SELECT store_id, product_id, date, units_sold, fit_min, fit_max,
    CASE WHEN fit_max <> fit_min THEN (units_sold - fit_min) / (fit_max - fit_min) END AS scaled
FROM f
