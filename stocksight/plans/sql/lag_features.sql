, p AS (SELECT store_id, product_id, CAST(date AS DATE) AS date, units_sold FROM inv_dedup),
l AS (
    SELECT *, lag(units_sold, 1) OVER w AS lag_1, lag(units_sold, 7) OVER w AS lag_7, lag(units_sold, 14) OVER w AS lag_14,
        lag(units_sold, 21) OVER w AS lag_21, lag(units_sold, 28) OVER w AS lag_28, lag(units_sold, 30) OVER w AS lag_30,
        lag(units_sold, 60) OVER w AS lag_60, lag(units_sold, 90) OVER w AS lag_90, row_number() OVER w AS rn
    FROM p WINDOW w AS (PARTITION BY store_id, product_id ORDER BY date)
)
SELECT * EXCLUDE (rn) FROM l WHERE rn > 7
