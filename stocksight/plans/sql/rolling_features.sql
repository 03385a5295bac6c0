, p AS (SELECT store_id, product_id, CAST(date AS DATE) AS date, CAST(units_sold AS DOUBLE) AS x FROM inv_dedup)
SELECT store_id, product_id, date,
    avg(x) OVER w7 AS roll_mean_7, coalesce(stddev_samp(x) OVER w7, 0) AS roll_std_7, min(x) OVER w7 AS roll_min_7, max(x) OVER w7 AS roll_max_7,
    avg(x) OVER w14 AS roll_mean_14, coalesce(stddev_samp(x) OVER w14, 0) AS roll_std_14, min(x) OVER w14 AS roll_min_14, max(x) OVER w14 AS roll_max_14,
    avg(x) OVER w30 AS roll_mean_30, coalesce(stddev_samp(x) OVER w30, 0) AS roll_std_30, min(x) OVER w30 AS roll_min_30, max(x) OVER w30 AS roll_max_30,
    avg(x) OVER w60 AS roll_mean_60, coalesce(stddev_samp(x) OVER w60, 0) AS roll_std_60, min(x) OVER w60 AS roll_min_60, max(x) OVER w60 AS roll_max_60
FROM p
WINDOW
    w7 AS (PARTITION BY store_id, product_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
    w14 AS (PARTITION BY store_id, product_id ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
    w30 AS (PARTITION BY store_id, product_id ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING),
    w60 AS (PARTITION BY store_id, product_id ORDER BY date ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)
