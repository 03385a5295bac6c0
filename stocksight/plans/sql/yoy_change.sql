, p AS (SELECT store_id, product_id, CAST(date AS DATE) AS date, units_sold FROM inv_dedup)
SELECT store_id, product_id, date,
    (units_sold - lag(units_sold, 365) OVER w) / (lag(units_sold, 365) OVER w + 1) AS yoy
FROM p WINDOW w AS (PARTITION BY store_id, product_id ORDER BY date)
