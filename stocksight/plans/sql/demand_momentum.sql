, p AS (SELECT store_id, product_id, CAST(date AS DATE) AS date, units_sold FROM inv_dedup),
m AS (
    SELECT store_id, product_id, date,
        avg(units_sold) OVER (PARTITION BY store_id, product_id ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS avg_7,
        avg(units_sold) OVER (PARTITION BY store_id, product_id ORDER BY date RANGE BETWEEN INTERVAL 13 DAYS PRECEDING AND CURRENT ROW) AS avg_14,
        avg(units_sold) OVER (PARTITION BY store_id, product_id ORDER BY date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW) AS avg_30,
        avg(units_sold) OVER (PARTITION BY store_id, product_id ORDER BY date RANGE BETWEEN INTERVAL 89 DAYS PRECEDING AND CURRENT ROW) AS avg_90
    FROM p
)
SELECT *, avg_7 / (avg_30 + 1e-8) AS trend, avg_30 / (avg_90 + 1e-8) AS seasonality FROM m
