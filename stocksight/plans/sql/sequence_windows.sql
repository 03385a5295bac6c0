, p AS (SELECT store_id, product_id, CAST(date AS DATE) AS date, CAST(coalesce(units_sold, 0) AS DOUBLE) AS x FROM inv_dedup),
w AS (
    SELECT store_id, product_id, date AS end_date,
        list(x) OVER (PARTITION BY store_id, product_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS history,
        list(x) OVER (PARTITION BY store_id, product_id ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 1 FOLLOWING) AS target
    FROM p
)
SELECT * FROM w WHERE len(history) = 14 AND len(target) = 1
